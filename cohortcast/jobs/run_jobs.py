"""Run jobs: the whole daily job, its preview, restart, backfill, audience snapshot and loop."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast import catalog as cat
from cohortcast.jobs import defaults as d
from cohortcast.operators import audience as aud
from cohortcast.plans import daily
from cohortcast.sources import tables
from cohortcast.sources.locations import new_output


def _inputs(spark: SparkSession, location: str):
    return (
        tables.load_sources(spark, location),
        cat.default_catalog(spark),
        tables.load_seeds(spark, location),
        tables.load_ledger(spark, location),
    )


def daily_welcome_run(
    spark: SparkSession,
    location: str,
    as_of: dt.datetime = d.DAILY_AS_OF,
    force: bool = False,
    output: str | None = None,
) -> DataFrame:
    """The whole daily job; returns the day's endpoint rows, or no rows when a gate fails."""
    sources, catalog, seeds, ledger = _inputs(spark, location)
    out = output or new_output(spark, "daily_welcome_run")
    return daily.run_daily(spark, sources, catalog, seeds, ledger, as_of, out, d.ZONE, force=force).endpoints


def default_brands(spark: SparkSession) -> list[daily.Brand]:
    """Two brands with the same welcome steps and service ids of their own."""
    marca = daily.Brand("Marca", cat.DEFAULT_POLICY, cat.default_catalog(spark), daily.Jobs())
    revista = daily.Brand(
        "Revista",
        replace(cat.DEFAULT_POLICY, product_pattern="%REVISTA%"),
        cat.default_catalog(spark, "project-revista", "revista-"),
        daily.Jobs(welcome="Bienvenida nuevos clientes [Revista]"),
    )
    return [marca, revista]


def brand_welcome_runs(
    spark: SparkSession,
    location: str,
    as_of: dt.datetime = d.DAILY_AS_OF,
    force: bool = False,
    brands: list[daily.Brand] | None = None,
    output: str | None = None,
) -> DataFrame:
    """The daily job of several brands; the endpoint rows of those whose gates let them run."""
    sources, _, seeds, ledger = _inputs(spark, location)
    out = output or new_output(spark, "brand_welcome_runs")
    results = daily.run_brands(spark, sources, brands or default_brands(spark), seeds, ledger, as_of, out, zone=d.ZONE, force=force)
    return reduce(DataFrame.unionAll, (r.endpoints.select(F.lit(name).alias("brand"), "*") for name, r in results.items()))


def daily_dry_run(spark: SparkSession, location: str, as_of: dt.datetime = d.DAILY_AS_OF, force: bool = False) -> DataFrame:
    """Preview of a daily run: the same gate decisions and endpoint rows, nothing written."""
    sources, catalog, seeds, ledger = _inputs(spark, location)
    out = new_output(spark, "daily_dry_run")
    return daily.run_daily(spark, sources, catalog, seeds, ledger, as_of, out, d.ZONE, force=force, dry_run=True).endpoints


def daily_run_restart(
    spark: SparkSession,
    location: str,
    as_of: dt.datetime = d.DAILY_AS_OF,
    stopped_after: str = "export",
    output: str | None = None,
) -> DataFrame:
    """A run stopped after ``stopped_after``, then run again for the same as_of.

    The restart replaces whatever the stopped run wrote; its endpoint rows are returned.
    """
    sources, catalog, seeds, ledger = _inputs(spark, location)
    out = output or new_output(spark, "daily_run_restart")
    daily.run_daily(spark, sources, catalog, seeds, ledger, as_of, out, d.ZONE, stop_after=stopped_after)
    return daily.run_daily(spark, sources, catalog, seeds, ledger, as_of, out, d.ZONE).endpoints


def dated_backfill(
    spark: SparkSession,
    location: str,
    first_date: dt.date = d.FIRST_RUN_DATE,
    last_date: dt.date = d.LAST_RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Final audiences of every run date in the range, written to the audience table."""
    sources, catalog, seeds, _ = _inputs(spark, location)
    out = output or new_output(spark, "dated_backfill")
    return daily.backfill(spark, sources, catalog, seeds, first_date, last_date, out)


def audience_snapshot(
    spark: SparkSession, location: str, run_date: dt.date = d.RUN_DATE, output: str | None = None
) -> DataFrame:
    """Write a run date's final audience to the audience table, replacing that date's rows."""
    sources, catalog, seeds, _ = _inputs(spark, location)
    outputs = daily.RunOutputs(spark, output or new_output(spark, "audience_snapshot"))
    final = aud.final_audience(sources, catalog, seeds, [run_date])
    return daily.write_audience(outputs, final, [run_date])


def daily_loop_replay(
    spark: SparkSession,
    location: str,
    first_day: dt.date = d.LOOP_FIRST_DAY,
    last_day: dt.date = d.LOOP_LAST_DAY,
    check_upstream: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Replay the daily job over a range of days, carrying the ledger; one row per day."""
    sources, catalog, seeds, ledger = _inputs(spark, location)
    out = output or new_output(spark, "daily_loop_replay")
    return daily.loop_replay(
        spark, sources, catalog, seeds, ledger, first_day, last_day, out, d.RUN_TIME, check_upstream
    )
