"""Audience jobs: the shared filters and joins, the ten welcome steps, and the final audience."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast import catalog as cat
from cohortcast.functions import text
from cohortcast.jobs import defaults as d
from cohortcast.operators import audience as aud
from cohortcast.operators import rules, selection
from cohortcast.sources import tables
from cohortcast.sources.local import local_frame


def _sources(spark: SparkSession, location: str) -> tables.Sources:
    return tables.load_sources(spark, location)


def _catalog(spark: SparkSession, catalog: DataFrame | None) -> DataFrame:
    return catalog if catalog is not None else cat.default_catalog(spark)


def _range(first: dt.date, last: dt.date) -> list[dt.date]:
    return selection.date_range(first, last)


def source_load(spark: SparkSession, location: str) -> DataFrame:
    """Validate the five source tables against their declared schemas and count their rows."""
    return tables.source_counts(_sources(spark, location))


def valid_email(spark: SparkSession, location: str) -> DataFrame:
    """Contacts whose address is not empty and contains '@'."""
    return selection.valid_contacts(_sources(spark, location).contacts)


def primary_contact(spark: SparkSession, location: str) -> DataFrame:
    """Contacts that are active, default and of the e-mail contact type."""
    return selection.primary_contacts(_sources(spark, location).contacts)


def person_type_filter(spark: SparkSession, location: str) -> DataFrame:
    """Subscribers of the person types the welcome sequence addresses."""
    return selection.eligible_subscribers(_sources(spark, location).subscribers)


def brand_product(spark: SparkSession, location: str) -> DataFrame:
    """Order lines of the brand's products, matched by the brand's LIKE pattern."""
    return selection.brand_lines(_sources(spark, location).order_lines)


def live_order(spark: SparkSession, location: str) -> DataFrame:
    """Completed, active, new or renewed subscription orders."""
    return selection.live_orders(_sources(spark, location).subscription_orders)


def normalize_email(spark: SparkSession, location: str) -> DataFrame:
    """Each contact's address in the form used for matching and suppression."""
    c = _sources(spark, location).contacts
    return c.select("subscriber_id", "email", text.normalize_email("email").alias("normalized"))


def export_clean(spark: SparkSession, location: str) -> DataFrame:
    """Each contact's address in export form: outer whitespace of any kind removed, lower-cased."""
    c = _sources(spark, location).contacts
    return c.select("subscriber_id", "email", text.export_clean("email", lower=True).alias("address"))


def email_md5(spark: SparkSession, location: str) -> DataFrame:
    """The hash attached to every exported endpoint, per contact."""
    c = _sources(spark, location).contacts
    return c.select("subscriber_id", "email", text.email_md5("email").alias("email_md5"))


def greeting_name(spark: SparkSession, location: str) -> DataFrame:
    """Each subscriber's name as the greeting used in welcome mail."""
    s = _sources(spark, location).subscribers
    return s.select("subscriber_id", "name", text.greeting_name("name").alias("greeting"))


def join_contact_subscriber(spark: SparkSession, location: str) -> DataFrame:
    """Contacts with their subscriber's name and person type (inner join)."""
    src = _sources(spark, location)
    return src.contacts.join(src.subscribers, "subscriber_id").select(
        "subscriber_id", "email", "active", "is_default", "contact_type", "name", "person_type"
    )


def join_contact_line(spark: SparkSession, location: str) -> DataFrame:
    """Contacts with the order lines delivered to them, whoever bought them."""
    src = _sources(spark, location)
    # only the contacts of a task are held in memory; a recipient's lines may be very many
    c, lines = src.contacts.hint("shuffle_hash"), src.order_lines
    return c.join(lines, c["subscriber_id"] == lines["recipient_id"]).select(
        c["subscriber_id"], c["email"], lines["order_id"], lines["product"], lines["product_code"]
    )


def join_line_order(spark: SparkSession, location: str) -> DataFrame:
    """Order lines with their subscription order."""
    src = _sources(spark, location)
    return src.order_lines.join(src.subscription_orders, "order_id").select(
        "order_id", "recipient_id", "product", "product_code",
        "state", "status", "order_type", "subscription_type", "activated_at",
    )


def suppress_bounces(
    spark: SparkSession, location: str, null_aware: bool = True, normalize: bool = False
) -> DataFrame:
    """Contacts whose normalized address is not on the hard-bounce list (SQL NOT IN by default)."""
    src = _sources(spark, location)
    c = src.contacts.select("subscriber_id", "email", text.normalize_email("email").alias("normalized"))
    return selection.suppress(c, src.hard_bounces, "normalized", null_aware=null_aware, normalize=normalize)


def distinct_bounce_destinations(spark: SparkSession, location: str) -> DataFrame:
    """The suppression list: each destination as stored, how often and when it last bounced."""
    feed = tables.load_bounce_feed(spark, location)
    return feed.groupBy("destination").agg(
        F.count(F.lit(1)).alias("n_reports"), F.max("bounced_at").alias("last_bounced_at")
    )


def activation_cohort(
    spark: SparkSession, location: str, run_date: dt.date = d.RUN_DATE, offsets=d.COHORT_OFFSETS
) -> DataFrame:
    """Orders activated exactly n calendar days before the run date, for each day offset n."""
    return rules.activation_cohort(_sources(spark, location).subscription_orders, run_date, list(offsets))


def subscription_type_rule(spark: SparkSession, location: str, catalog: DataFrame | None = None) -> DataFrame:
    """Per catalog segment, the orders whose subscription type passes its allow and deny lists."""
    return rules.orders_by_subscription_rule(_sources(spark, location).subscription_orders, _catalog(spark, catalog))


def product_code_rule(spark: SparkSession, location: str, catalog: DataFrame | None = None) -> DataFrame:
    """Per catalog segment with a plan-code rule, the order lines whose code passes it."""
    return rules.lines_by_product_rule(_sources(spark, location).order_lines, _catalog(spark, catalog))


def eligible_lines(
    spark: SparkSession, location: str, run_date: dt.date = d.RUN_DATE, day_offset: int = d.DAY_OFFSET
) -> DataFrame:
    """Joined rows passing every shared filter and bounce suppression for one run date and offset."""
    src = _sources(spark, location)
    days = selection.cohort_days(spark, [run_date], [day_offset])
    joined = aud.joined_lines(src, days, aggregate=False)
    rows = days.expand(selection.suppress(joined, src.hard_bounces))
    return rows.select(
        "run_date", "subscriber_id", "raw_email", "email", "name", "order_id", "subscription_type", "product_code"
    )


def all_segments(
    spark: SparkSession, location: str, run_date: dt.date = d.RUN_DATE, catalog: DataFrame | None = None
) -> DataFrame:
    """Audience of every catalog segment on one run date."""
    return aud.all_segments(_sources(spark, location), _catalog(spark, catalog), run_date)


def dedupe_recipients(
    spark: SparkSession, location: str, run_date: dt.date = d.RUN_DATE, catalog: DataFrame | None = None
) -> DataFrame:
    """Rule-passing rows collapsed per segment, normalized address and raw name, with line counts."""
    rec = aud.audience_stages(_sources(spark, location), _catalog(spark, catalog), run_date).recipients
    return rec.select("run_date", "segment_id", "email", "name", "n_lines")


def other_plan_holders(
    spark: SparkSession, location: str, run_date: dt.date = d.RUN_DATE, catalog: DataFrame | None = None
) -> DataFrame:
    """Distinct normalized addresses holding a segment's excluded plan in the same cohort."""
    st = aud.audience_stages(_sources(spark, location), _catalog(spark, catalog), run_date)
    if st.holders is None:
        return local_frame(spark, [], "run_date date, segment_id string, email string")
    return st.holders.select("run_date", "segment_id", "email")


def exclude_other_plan(
    spark: SparkSession, location: str, run_date: dt.date = d.RUN_DATE, catalog: DataFrame | None = None
) -> DataFrame:
    """Audit of recipients dropped because they also hold the excluded plan in the same cohort."""
    st = aud.audience_stages(_sources(spark, location), _catalog(spark, catalog), run_date)
    return st.judged.where("is_excluded").select("run_date", "segment_id", "raw_email", "email").distinct()


def _segment(spark: SparkSession, location: str, segment_id: str, run_date: dt.date) -> DataFrame:
    one = cat.default_catalog(spark).where(F.col("segment_id") == segment_id)
    return aud.all_segments(_sources(spark, location), one, run_date).select("email", "greeting")


def segment_a1(spark: SparkSession, location: str, run_date: dt.date = d.RUN_DATE) -> DataFrame:
    """Recipients of '1 de 7 segmentoA': activated 1 day before; not FIDE, UNIV or CORTESIA."""
    return _segment(spark, location, "a1", run_date)


def segment_b1(spark: SparkSession, location: str, run_date: dt.date = d.RUN_DATE) -> DataFrame:
    """Recipients of '1 de 7 segmentoB': activated 1 day before; FIDELIZACION only."""
    return _segment(spark, location, "b1", run_date)


def segment_b2a(spark: SparkSession, location: str, run_date: dt.date = d.RUN_DATE) -> DataFrame:
    """Recipients of '2 de 7 segmentoB (tipo 1)': 2 days; not UNIV; a DIGITAL_SIN_CLUB line."""
    return _segment(spark, location, "b2a", run_date)


def segment_b2b(spark: SparkSession, location: str, run_date: dt.date = d.RUN_DATE) -> DataFrame:
    """Recipients of '2 de 7 segmentoB (tipo 2)': 2 days; DIGITAL_CON_CLUB, minus DIGITAL_IMPRESO holders."""
    return _segment(spark, location, "b2b", run_date)


def segment_b2c(spark: SparkSession, location: str, run_date: dt.date = d.RUN_DATE) -> DataFrame:
    """Recipients of '2 de 7 segmentoB (tipo 3)': 2 days; not UNIV; a DIGITAL_CLUB_IMPRESO line."""
    return _segment(spark, location, "b2c", run_date)


def segment_b3(spark: SparkSession, location: str, run_date: dt.date = d.RUN_DATE) -> DataFrame:
    """Recipients of '3 de 7 segmentoB': activated 3 days before; not UNIV."""
    return _segment(spark, location, "b3", run_date)


def segment_b4(spark: SparkSession, location: str, run_date: dt.date = d.RUN_DATE) -> DataFrame:
    """Recipients of '4 de 7 segmentoB': activated 4 days before; not UNIV."""
    return _segment(spark, location, "b4", run_date)


def segment_b5(spark: SparkSession, location: str, run_date: dt.date = d.RUN_DATE) -> DataFrame:
    """Recipients of '5 de 7 segmentoB (condición especial)': 5 days; a line not PLAN_DIGITAL_SIN_CLUB."""
    return _segment(spark, location, "b5", run_date)


def segment_b6(spark: SparkSession, location: str, run_date: dt.date = d.RUN_DATE) -> DataFrame:
    """Recipients of '6 de 7 segmentoB': activated 12 days before; not UNIV."""
    return _segment(spark, location, "b6", run_date)


def segment_b7(spark: SparkSession, location: str, run_date: dt.date = d.RUN_DATE) -> DataFrame:
    """Recipients of '7 de 7 segmentoB': activated 19 days before; not UNIV."""
    return _segment(spark, location, "b7", run_date)


def seed_normalize(spark: SparkSession, location: str) -> DataFrame:
    """The seed recipients as fallback audience rows."""
    return cat.seed_recipients(tables.load_seeds(spark, location))


def seed_fallback(
    spark: SparkSession,
    location: str,
    first_date: dt.date = d.FIRST_RUN_DATE,
    last_date: dt.date = d.LAST_RUN_DATE,
    catalog: DataFrame | None = None,
) -> DataFrame:
    """Final audience over a run-date range: empty segments receive the seed recipients."""
    c = _catalog(spark, catalog)
    dates = _range(first_date, last_date)
    return aud.final_audience(_sources(spark, location), c, tables.load_seeds(spark, location), dates)


def segment_sizes(
    spark: SparkSession,
    location: str,
    first_date: dt.date = d.FIRST_RUN_DATE,
    last_date: dt.date = d.LAST_RUN_DATE,
    catalog: DataFrame | None = None,
) -> DataFrame:
    """Recipient counts per run date and segment, empty segments included, before and after fallback."""
    c = _catalog(spark, catalog)
    dates = _range(first_date, last_date)
    audience = aud.all_segments(_sources(spark, location), c, dates)
    return aud.segment_sizes(audience, c, tables.load_seeds(spark, location), dates)
