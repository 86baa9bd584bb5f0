"""The run ledger: lookups by job name, the two gates of the daily job, and the upsert of a run.

Job names are compared exactly (case and trailing spaces count). A job may have several rows;
reads take the latest recorded run and an update changes every row of the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast import catalog as cat
from cohortcast.sources.local import local_frame
from cohortcast.functions.clock import elapsed_label, next_run_time, ntz_literal, same_day


def _names(spark: SparkSession, jobs: list[str] | tuple[str, ...]) -> DataFrame:
    return local_frame(spark, [(j,) for j in dict.fromkeys(jobs)], "job_name string")


def ledger_lookup(ledger: DataFrame, jobs: list[str] | tuple[str, ...]) -> DataFrame:
    """Latest recorded run and row count of each requested job that has ledger rows."""
    names = F.broadcast(_names(ledger.sparkSession, jobs))
    return (
        ledger.join(names, "job_name", "left_semi")
        .groupBy("job_name")
        .agg(F.max("last_run_at").alias("last_run_at"), F.count(F.lit(1)).alias("n_rows"))
    )


def _latest(ledger: DataFrame, jobs: list[str] | tuple[str, ...]) -> DataFrame:
    names = _names(ledger.sparkSession, jobs)
    return names.join(ledger_lookup(ledger, jobs), "job_name", "left").select("job_name", "last_run_at")


def upstream_gate(
    ledger: DataFrame, as_of: dt.datetime, jobs: list[str] | tuple[str, ...] = (cat.UPSTREAM_JOB,)
) -> DataFrame:
    """Whether each upstream job recorded a run on as_of's calendar date; missing or NULL is not fresh."""
    return _latest(ledger, jobs).select(
        "job_name", "last_run_at", same_day("last_run_at", ntz_literal(as_of)).alias("is_fresh")
    )


def once_a_day_gate(
    ledger: DataFrame,
    as_of: dt.datetime,
    jobs: list[str] | tuple[str, ...] = (cat.WELCOME_JOB,),
    force: bool = False,
) -> DataFrame:
    """Whether each job may run now: not when it already recorded a run today, unless forced."""
    ran = same_day("last_run_at", ntz_literal(as_of))
    return _latest(ledger, jobs).select(
        "job_name", ran.alias("ran_today"), (F.lit(force) | ~ran).alias("is_due")
    )


def upsert_ledger(
    ledger: DataFrame,
    start: dt.datetime,
    end: dt.datetime,
    job_name: str = cat.WELCOME_JOB,
    language: str = cat.WELCOME_LANGUAGE,
    frequency: str = cat.WELCOME_FREQUENCY,
    comment: str = cat.WELCOME_COMMENT,
) -> DataFrame:
    """The ledger after recording a finished run of ``job_name``.

    Every row of a known job gets the run's end, elapsed label, next planned run and comment,
    and keeps its language and frequency; an unknown job gets one new row. Other jobs' rows
    are unchanged and repeats are kept, so repeating the same call gives the same ledger.
    """
    finished = ntz_literal(end)
    elapsed = elapsed_label(ntz_literal(start), finished)
    next_run = next_run_time(finished)
    mine = F.col("job_name") == F.lit(job_name)
    updated = ledger.select(
        "job_name",
        "language",
        F.when(mine, finished).otherwise(F.col("last_run_at")).alias("last_run_at"),
        F.when(mine, elapsed).otherwise(F.col("elapsed")).alias("elapsed"),
        "frequency",
        F.when(mine, next_run).otherwise(F.col("next_run_at")).alias("next_run_at"),
        F.when(mine, F.lit(comment)).otherwise(F.col("comment")).alias("comment"),
    )
    new_row = ledger.sparkSession.range(1).select(
        F.lit(job_name).alias("job_name"),
        F.lit(language).alias("language"),
        finished.alias("last_run_at"),
        elapsed.alias("elapsed"),
        F.lit(frequency).alias("frequency"),
        next_run.alias("next_run_at"),
        F.lit(comment).alias("comment"),
    )
    inserted = new_row.join(ledger.select("job_name").where(mine), "job_name", "left_anti")
    return updated.unionByName(inserted)
