"""Report jobs: overlaps, shared addresses, contact quality, funnels, journeys, volume monitors."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast import catalog as cat
from cohortcast.jobs import defaults as d
from cohortcast.operators import audience as aud
from cohortcast.operators import reports
from cohortcast.operators.selection import date_range
from cohortcast.plans import daily
from cohortcast.sources import tables
from cohortcast.sources.locations import new_output


def _recipient_rows(spark: SparkSession, location: str, catalog: DataFrame, run_dates) -> DataFrame:
    """Recipients before they are made distinct, for reports that only count addresses."""
    stages = aud.audience_stages(tables.load_sources(spark, location), catalog, run_dates)
    return stages.judged.where(~F.col("is_excluded"))


def segment_overlap(spark: SparkSession, location: str, run_date: dt.date = d.RUN_DATE) -> DataFrame:
    """Recipients each pair of segments shares on a run date."""
    c = cat.default_catalog(spark)
    return reports.segment_overlap(_recipient_rows(spark, location, c, run_date), c)


def shared_addresses(spark: SparkSession, location: str) -> DataFrame:
    """Normalized addresses held by more than one subscriber."""
    return reports.shared_addresses(tables.load_sources(spark, location).contacts)


def contact_quality_report(spark: SparkSession, location: str) -> DataFrame:
    """Contact rows by the first reason that keeps them out of the audience."""
    src = tables.load_sources(spark, location)
    return reports.contact_quality(src.contacts, src.subscribers)


def eligibility_funnel(spark: SparkSession, location: str, run_date: dt.date = d.RUN_DATE) -> DataFrame:
    """Rows surviving each stage of selection, per segment, to explain small or empty segments."""
    return reports.eligibility_funnel(tables.load_sources(spark, location), cat.default_catalog(spark), [run_date])


def bounce_suppression_report(spark: SparkSession, location: str, run_date: dt.date = d.RUN_DATE) -> DataFrame:
    """Would-be recipients removed by suppression, and those escaping it through case or spacing."""
    src = tables.load_sources(spark, location)
    c = cat.default_catalog(spark)
    stages = aud.audience_stages(src, c, run_date, store=True)
    return reports.bounce_suppression(stages, c, src.hard_bounces, [run_date])


def welcome_journey(
    spark: SparkSession, location: str, first_date: dt.date = d.FIRST_RUN_DATE, last_date: dt.date = d.LAST_RUN_DATE
) -> DataFrame:
    """Each recipient's welcome steps over a run-date range."""
    c = cat.default_catalog(spark)
    return reports.welcome_journey(_recipient_rows(spark, location, c, date_range(first_date, last_date)), c)


def approx_segment_sizes(
    spark: SparkSession, location: str, first_date: dt.date = d.FIRST_RUN_DATE, last_date: dt.date = d.LAST_RUN_DATE
) -> DataFrame:
    """Approximate distinct recipients per run date and segment over a long range."""
    c = cat.default_catalog(spark)
    rows = _recipient_rows(spark, location, c, date_range(first_date, last_date))
    return reports.approx_distinct(rows, ["run_date", "segment_id"], "email", "approx_recipients")


def approx_distinct_bounces(spark: SparkSession, location: str) -> DataFrame:
    """Approximate distinct bounced destinations per bounce day."""
    feed = tables.load_bounce_feed(spark, location)
    return reports.approx_distinct(
        feed, [F.to_date("bounced_at").alias("bounce_date")], "destination", "approx_destinations"
    )


def run_summary(
    spark: SparkSession, location: str, as_of: dt.datetime = d.DAILY_AS_OF, output: str | None = None
) -> DataFrame:
    """Run the daily job, then report per segment what it wrote: recipients, seed fallback,
    exported and registered endpoints, pause flag and send time."""
    c = cat.default_catalog(spark)
    out = output or new_output(spark, "run_summary")
    daily.run_daily(
        spark, tables.load_sources(spark, location), c, tables.load_seeds(spark, location),
        tables.load_ledger(spark, location), as_of, out, d.ZONE,
    )
    return reports.run_summary(daily.RunOutputs(spark, out), c, as_of.date())


def seed_bounce_check(spark: SparkSession, location: str) -> DataFrame:
    """Seed recipients whose address is on the hard-bounce list (seeds skip suppression)."""
    return reports.seed_bounce_check(tables.load_seeds(spark, location), tables.load_sources(spark, location).hard_bounces)
