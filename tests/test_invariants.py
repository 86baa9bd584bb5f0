"""Invariants that hold on any tables: evaluating steps together equals evaluating them apart."""

import collections
import datetime as dt
import tempfile

from pyspark.sql import functions as F

from cohortcast import catalog as cat
from cohortcast.jobs import audience_jobs
from cohortcast.operators import audience as aud
from cohortcast.plans import daily
from cohortcast.sources import tables
from tests.compare import spark_rows

DAY = dt.date(2024, 2, 7)


def rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_all_segments_is_union_of_single_steps(spark, sf0001):
    together = rows(audience_jobs.all_segments(spark, sf0001, run_date=DAY).select("segment_id", "email", "greeting"))
    apart = collections.Counter()
    for sid, *_ in cat.DEFAULT_SEGMENTS:
        one = getattr(audience_jobs, f"segment_{sid}")(spark, sf0001, run_date=DAY)
        apart.update(rows(one.select(F.lit(sid).alias("segment_id"), "email", "greeting")))
    assert together == apart and sum(together.values()) > 0


def test_step_b1_is_within_a1(spark, sf001):
    for day in (dt.date(2024, 2, 6), dt.date(2024, 3, 1)):
        a1 = set(rows(audience_jobs.segment_a1(spark, sf001, run_date=day)))
        b1 = set(rows(audience_jobs.segment_b1(spark, sf001, run_date=day)))
        assert b1 <= a1


def test_many_dates_equal_single_dates(spark, sf0001):
    src = tables.load_sources(spark, sf0001)
    c = cat.default_catalog(spark)
    seeds = tables.load_seeds(spark, sf0001)
    days = [dt.date(2024, 1, 5), dt.date(2024, 2, 6), dt.date(2024, 3, 20)]
    together = rows(aud.final_audience(src, c, seeds, days))
    apart = collections.Counter()
    for d in days:
        apart.update(rows(aud.final_audience(src, c, seeds, [d])))
    assert together == apart


def test_repeating_a_run_changes_nothing(spark, sf0001):
    out = tempfile.mkdtemp(prefix="rerun-", dir="/tmp")
    src = tables.load_sources(spark, sf0001)
    c = cat.default_catalog(spark)
    seeds = tables.load_seeds(spark, sf0001)
    ledger = tables.load_ledger(spark, sf0001)
    as_of = dt.datetime(2024, 3, 31, 5, 16)
    daily.run_daily(spark, src, c, seeds, ledger, as_of, out, finished_at=as_of)
    outputs = daily.RunOutputs(spark, out)
    first = [spark_rows(t.read()) for t in (outputs.audience, outputs.registry, outputs.definitions, outputs.plan)]
    first_ledger = spark_rows(outputs.ledger.read())
    daily.run_daily(spark, src, c, seeds, ledger, as_of, out, finished_at=as_of, force=True)
    second = [spark_rows(t.read()) for t in (outputs.audience, outputs.registry, outputs.definitions, outputs.plan)]
    assert first == second
    assert spark_rows(outputs.ledger.read()) == first_ledger
