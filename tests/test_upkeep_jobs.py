"""Loads, masked copies and checks: equal to their reference SQL, and fit for the jobs that follow."""

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from cohortcast import catalog as cat
from cohortcast.jobs import audience_jobs, audience_sql, campaign_sql, run_jobs, upkeep_jobs
from cohortcast.jobs import defaults as d
from cohortcast.operators import audience as aud
from cohortcast.plans import daily
from cohortcast.plans.order_history import OrderHistory
from cohortcast.sources import tables
from cohortcast.sources.tables import SchemaError
from cohortcast.sources.warehouse import Database
from tests.compare import assert_same, spark_rows

CASES = [
    (upkeep_jobs.source_tables_refresh, upkeep_jobs.TABLE_SIZES),
    (upkeep_jobs.masked_test_tables, upkeep_jobs.MASKED_TEST_TABLES),
    (upkeep_jobs.catalog_change_preview, upkeep_jobs.CATALOG_CHANGE_PREVIEW),
    (upkeep_jobs.bounce_recovery, upkeep_jobs.BOUNCE_RECOVERY),
    (upkeep_jobs.source_integrity_audit, upkeep_jobs.SOURCE_INTEGRITY_AUDIT),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, query):
    location = request.getfixturevalue(which)
    assert_same(job(spark, location), location, audience_sql.render(query, **audience_sql.date_params(d.RUN_DATE)))


def test_loaded_tables_serve_audiences_by_name(spark, sf001, tmp_path):
    out = str(tmp_path / "warehouse")
    for _ in range(2):  # loading the same files again gives the same tables
        upkeep_jobs.source_tables_refresh(spark, sf001, output=out)
    name = Database(spark, out).name
    assert spark_rows(audience_jobs.all_segments(spark, name)) == spark_rows(audience_jobs.all_segments(spark, sf001))
    assert spark.table(f"{name}.hard_bounces").columns == ["destination", "bounced_at"]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = io.StringIO()
        with contextlib.redirect_stdout(plan):
            audience_jobs.join_contact_subscriber(spark, name).explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan.getvalue() and "Exchange" not in plan.getvalue()


def test_a_faulty_delivery_changes_nothing(spark, sf0001, tmp_path):
    out = str(tmp_path / "warehouse")
    upkeep_jobs.source_tables_refresh(spark, sf0001, output=out)
    before = daily.RunOutputs(spark, out).ledger.read().collect()
    faulty = tmp_path / "delivered"
    for name in [*tables.schemas.SOURCE_SCHEMAS, "run_ledger"]:
        df = spark.read.parquet(f"{sf0001}/{name}.parquet")
        (df.drop("destination") if name == "hard_bounces" else df.limit(1)).write.parquet(f"{faulty}/{name}.parquet")
    with pytest.raises(SchemaError, match="hard_bounces"):
        upkeep_jobs.source_tables_refresh(spark, str(faulty), start=dt.datetime(2024, 5, 1), end=dt.datetime(2024, 5, 1), output=out)
    assert spark.table(f"{Database(spark, out).name}.contacts").count() == spark.read.parquet(f"{sf0001}/contacts.parquet").count()
    assert sorted(map(str, daily.RunOutputs(spark, out).ledger.read().collect())) == sorted(map(str, before))


def _endpoints(day: dt.date) -> str:
    return audience_sql.render(campaign_sql.ENDPOINT_ROWS, **audience_sql.date_params(day), as_of=day, display_time=day)


def test_days_with_a_load_are_mailed_once(spark, sf001, tmp_path):
    out = str(tmp_path / "days")
    registry = upkeep_jobs.load_and_welcome_days(spark, sf001, output=out)
    first, _, third = upkeep_jobs.OPERATED_DAYS
    for day in (first, third):
        assert_same(registry.where(F.col("run_date") == F.lit(day)), sf001, _endpoints(day))
    assert {r[0] for r in registry.select("run_date").distinct().collect()} == {first, third}
    entry = daily.RunOutputs(spark, out).ledger.read().where(F.col("job_name") == cat.WELCOME_JOB).first()
    assert entry["last_run_at"] == dt.datetime(2024, 4, 3, 5, 30)


def test_consecutive_days_run_when_the_given_ledger_has_the_load(spark, sf0001, tmp_path):
    ledger = spark.read.parquet(f"{sf0001}/run_ledger.parquet")
    src, c, seeds = tables.load_sources(spark, sf0001), cat.default_catalog(spark), tables.load_seeds(spark, sf0001)
    brands = run_jobs.default_brands(spark)
    for day in range(1, 4):
        as_of = dt.datetime(2024, 5, day, 5, 16)
        loaded = F.when(F.col("job_name") == cat.UPSTREAM_JOB, F.lit(as_of - dt.timedelta(hours=1)).cast("timestamp_ntz"))
        given = ledger.withColumn("last_run_at", F.coalesce(loaded, F.col("last_run_at")))
        one = lambda: daily.run_daily(spark, src, c, seeds, given, as_of, str(tmp_path / "one"))
        both = lambda: daily.run_brands(spark, src, brands, seeds, given, as_of, str(tmp_path / "both"))
        assert one().ran and not one().ran
        assert all(r.ran for r in both().values()) and not any(r.ran for r in both().values())


def test_masking_keeps_every_audience_size(spark, sf001, tmp_path):
    out = str(tmp_path / "copy")
    upkeep_jobs.masked_test_tables(spark, sf001, output=out)
    days = [dt.date(2024, 2, 6), dt.date(2024, 2, 7), dt.date(2024, 3, 1)]
    sizes = lambda location: spark_rows(
        aud.all_segments(tables.load_sources(spark, location), cat.default_catalog(spark), days).groupBy("run_date", "segment_id").count()
    )
    assert sizes(Database(spark, out).name) == sizes(sf001)


def test_catalogs_swapped_or_equal(spark, sf001):
    current, new = cat.default_catalog(spark), upkeep_jobs.proposed_catalog(spark)
    forth = upkeep_jobs.catalog_change_preview(spark, sf001, current, new)
    back = upkeep_jobs.catalog_change_preview(spark, sf001, new, current)
    other = F.when(F.col("change") == "added", "removed").otherwise("added")
    assert spark_rows(back.withColumn("change", other)) == spark_rows(forth)
    assert upkeep_jobs.catalog_change_preview(spark, sf001, new, new).isEmpty()


def test_orders_as_they_were_delivered(spark, tmp_path):
    row = lambda i, state, day=None: (i, state, "ACTIVO", "NUEVO", None, day and dt.datetime(2024, 1, day))
    deliveries = [[row(1, "IP"), row(2, "CO", 3), row(2, "CO", 3)], [row(1, "CO", 9), row(2, "CO", 3)], [], [row(1, "CO", 9), row(3, "DR")]]
    days = [dt.date(2024, 1, n + 10) for n in range(4)]
    history = OrderHistory(Database(spark, str(tmp_path)))
    for day, rows in zip(days, deliveries):
        for _ in range(2):  # a delivery taken in again changes nothing
            history.take_in(spark.createDataFrame(rows, tables.schemas.SUBSCRIPTION_ORDERS), day)
    for day, rows in zip(days, deliveries):
        assert sorted(map(str, map(tuple, history.orders_on(day).collect()))) == sorted(map(str, rows))
        assert sorted(map(str, map(tuple, history.orders_on(day + dt.timedelta(hours=12)).collect()))) == sorted(map(str, rows))
    got = sorted((r["order_id"], r["n_copies"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day) for r in history.versions().collect())
    assert got == [(1, 1, 10, 11), (1, 1, 11, 12), (1, 1, 13, None), (2, 1, 11, 12), (2, 2, 10, 11), (3, 1, 13, None)]
