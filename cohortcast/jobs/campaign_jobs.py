"""Campaign jobs: endpoint records, endpoint files, the registry, segment definitions and plans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast import catalog as cat
from cohortcast.jobs import defaults as d
from cohortcast.operators import audience as aud
from cohortcast.operators import campaigns as camp
from cohortcast.plans.daily import RunOutputs
from cohortcast.sources import tables
from cohortcast.sources.locations import new_output


def _final(spark: SparkSession, location: str, run_dates: list[dt.date], catalog: DataFrame) -> DataFrame:
    return aud.final_audience(tables.load_sources(spark, location), catalog, tables.load_seeds(spark, location), run_dates)


def _sizes(spark: SparkSession, location: str, run_date: dt.date, catalog: DataFrame) -> DataFrame:
    """Segment sizes of a run date, without storing its audience."""
    audience = aud.all_segments(tables.load_sources(spark, location), catalog, run_date)
    return aud.segment_sizes(audience, catalog, tables.load_seeds(spark, location), run_date)


def endpoint_rows(
    spark: SparkSession, location: str, run_date: dt.date = d.RUN_DATE, token_date: dt.date | None = None
) -> DataFrame:
    """Tagged endpoint records of a run date's final audience, one per recipient row."""
    c = cat.default_catalog(spark)
    return camp.endpoint_rows(_final(spark, location, [run_date], c), c, token_date)


def _export(
    spark, location, outputs: RunOutputs, run_dates, catalog, token_date=None, files_per_segment: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Export the run dates' endpoints; returns the files written and the final audience."""
    final = _final(spark, location, run_dates, catalog)
    endpoints = camp.endpoint_rows(final, catalog, token_date)
    folder = camp.export_endpoints(endpoints, outputs.exports, camp.batch_slots(catalog, run_dates), files_per_segment)
    return outputs.exports.read_folder(folder), final


def endpoint_export(
    spark: SparkSession,
    location: str,
    run_date: dt.date = d.RUN_DATE,
    token_date: dt.date | None = None,
    output: str | None = None,
    files_per_segment: int = 1,
) -> DataFrame:
    """Write one quoted CSV file per non-empty segment of the run date; list the files written."""
    outputs = RunOutputs(spark, output or new_output(spark, "endpoint_export"))
    catalog = cat.default_catalog(spark)
    return camp.exported_files(_export(spark, location, outputs, [run_date], catalog, token_date, files_per_segment)[0])


def _registry_over(
    spark, location, outputs: RunOutputs, run_dates: list[dt.date], catalog, token_date=None
) -> tuple[DataFrame, DataFrame]:
    """Export and import the run dates; returns the whole registry and the final audience."""
    files, final = _export(spark, location, outputs, run_dates, catalog, token_date)
    return camp.import_endpoints(camp.read_exports(files, catalog), outputs.registry), final


def endpoint_import(
    spark: SparkSession,
    location: str,
    run_date: dt.date = d.RUN_DATE,
    days: int = 2,
    output: str | None = None,
) -> DataFrame:
    """Export the endpoints of the ``days`` run dates ending at ``run_date`` and import them.

    Returns the whole registry afterwards.
    """
    outputs = RunOutputs(spark, output or new_output(spark, "endpoint_import"))
    run_dates = [run_date - dt.timedelta(days=i) for i in reversed(range(days))]
    return _registry_over(spark, location, outputs, run_dates, cat.default_catalog(spark))[0]


def segment_definitions(
    spark: SparkSession, location: str, as_of: dt.datetime | None = None, token_date: dt.date | None = None
) -> DataFrame:
    """Definitions pointing each non-empty segment at the day's batch token."""
    as_of = as_of or d.as_of_for(d.RUN_DATE)
    c = cat.default_catalog(spark)
    sizes = _sizes(spark, location, as_of.date(), c)
    return camp.segment_definitions(sizes, c, as_of, token_date)


def campaign_plan(
    spark: SparkSession, location: str, as_of: dt.datetime | None = None, zone: str = d.ZONE
) -> DataFrame:
    """Campaign state per segment: paused when empty, else scheduled."""
    as_of = as_of or d.as_of_for(d.RUN_DATE)
    c = cat.default_catalog(spark)
    sizes = _sizes(spark, location, as_of.date(), c)
    return camp.campaign_plan(sizes, c, as_of, zone)


def segment_members(
    spark: SparkSession,
    location: str,
    as_of: dt.datetime | None = None,
    days: int = 2,
    token_date: dt.date | None = None,
    output: str | None = None,
) -> DataFrame:
    """Registry endpoints the run's segment definitions select.

    The registry holds the ``days`` run dates ending at as_of's date. With a frozen
    ``token_date`` every day shares one token, so all of those days' endpoints are selected.
    """
    as_of = as_of or d.as_of_for(d.RUN_DATE)
    c = cat.default_catalog(spark)
    outputs = RunOutputs(spark, output or new_output(spark, "segment_members"))
    run_dates = [as_of.date() - dt.timedelta(days=i) for i in reversed(range(days))]
    registry, final = _registry_over(spark, location, outputs, run_dates, c, token_date)
    sizes = camp.sizes_of_final(final.where(F.col("run_date") == F.lit(as_of.date())), c, [as_of.date()])
    return camp.segment_members(registry, camp.segment_definitions(sizes, c, as_of, token_date))


def registry_batches(
    spark: SparkSession, location: str, run_date: dt.date = d.RUN_DATE, days: int = 2, output: str | None = None
) -> DataFrame:
    """Import the ``days`` run dates ending at ``run_date``, then audit the registry per batch."""
    outputs = RunOutputs(spark, output or new_output(spark, "registry_batches"))
    run_dates = [run_date - dt.timedelta(days=i) for i in reversed(range(days))]
    registry, _ = _registry_over(spark, location, outputs, run_dates, cat.default_catalog(spark))
    return camp.registry_batches(registry)
