"""Ledger jobs: lookups, the two gates, recording a run, and the clock labels a run produces."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cohortcast import catalog as cat
from cohortcast.functions import clock
from cohortcast.jobs import defaults as d
from cohortcast.operators import ledger as led
from cohortcast.sources import tables
from cohortcast.sources.locations import new_output
from cohortcast.plans.run_ledger import RunLedger
from cohortcast.sources.warehouse import Database

# When the ledger-upsert job is run without arguments: a run of 42 min 41.25 s.
UPSERT_START = d.DAILY_AS_OF
UPSERT_END = d.DAILY_AS_OF + dt.timedelta(minutes=42, seconds=41, milliseconds=250)


def _ledger(spark: SparkSession, location: str) -> DataFrame:
    return tables.load_ledger(spark, location)


def ledger_lookup(
    spark: SparkSession, location: str, jobs: tuple[str, ...] = (cat.UPSTREAM_JOB, cat.WELCOME_JOB)
) -> DataFrame:
    """Latest recorded run and row count of each requested job."""
    return led.ledger_lookup(_ledger(spark, location), jobs)


def upstream_gate(spark: SparkSession, location: str, as_of: dt.datetime = d.DAILY_AS_OF) -> DataFrame:
    """Whether the upstream load job recorded a run on as_of's date."""
    return led.upstream_gate(_ledger(spark, location), as_of)


def once_a_day_gate(
    spark: SparkSession, location: str, as_of: dt.datetime = d.DAILY_AS_OF, force: bool = False
) -> DataFrame:
    """Whether the welcome job may run at as_of."""
    return led.once_a_day_gate(_ledger(spark, location), as_of, force=force)


def ledger_upsert(
    spark: SparkSession,
    location: str,
    start: dt.datetime = UPSERT_START,
    end: dt.datetime = UPSERT_END,
    output: str | None = None,
) -> DataFrame:
    """Take the ledger over into a table and record a finished welcome run there; returns the whole ledger."""
    ledger = RunLedger(Database(spark, output or new_output(spark, "ledger_upsert")))
    ledger.take_over(_ledger(spark, location))
    ledger.record(start, end)
    return ledger.read()


def same_day(spark: SparkSession, location: str, as_of: dt.datetime = d.DAILY_AS_OF) -> DataFrame:
    """Whether each job's last run falls on as_of's calendar date."""
    lg = _ledger(spark, location)
    return lg.select("job_name", "last_run_at", clock.same_day("last_run_at", clock.ntz_literal(as_of)).alias("same_day"))


def send_time(spark: SparkSession, location: str, zone: str = d.ZONE) -> DataFrame:
    """The send time a run at each recorded time would schedule."""
    lg = _ledger(spark, location)
    return lg.select("job_name", "last_run_at", clock.send_time("last_run_at", zone).alias("send_time"))


def schedule_end(spark: SparkSession, location: str) -> DataFrame:
    """The schedule end a run at each recorded time would set: two calendar months later."""
    lg = _ledger(spark, location)
    return lg.select("job_name", "last_run_at", clock.schedule_end("last_run_at").alias("schedule_end"))


def utc_offset_label(spark: SparkSession, location: str, zone: str = d.ZONE) -> DataFrame:
    """The zone label a schedule made at each recorded time would carry."""
    lg = _ledger(spark, location)
    return lg.select("job_name", "last_run_at", clock.utc_offset_label("last_run_at", zone).alias("label"))


def next_run_time(spark: SparkSession, location: str) -> DataFrame:
    """05:16 on the day after each recorded run."""
    lg = _ledger(spark, location)
    return lg.select("job_name", "last_run_at", clock.next_run_time("last_run_at").alias("next_run"))


def elapsed_label(spark: SparkSession, location: str) -> DataFrame:
    """Run-time labels for the span between each job's last and next run."""
    lg = _ledger(spark, location)
    return lg.select(
        "job_name", "last_run_at", "next_run_at", clock.elapsed_label("last_run_at", "next_run_at").alias("elapsed")
    )


def time_labels(spark: SparkSession, location: str, zone: str = d.ZONE) -> DataFrame:
    """ISO UTC, ISO local with offset, and plain local text of each recorded time."""
    lg = _ledger(spark, location)
    return lg.select(
        "job_name",
        "last_run_at",
        clock.iso_utc("last_run_at", zone).alias("iso_utc"),
        clock.iso_local("last_run_at", zone).alias("iso_local"),
        clock.local_label("last_run_at").alias("local_label"),
    )
