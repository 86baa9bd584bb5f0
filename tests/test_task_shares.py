"""Large steps share their rows among all shuffle partitions, and move and store no more than they need."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cohortcast import catalog as cat
from cohortcast.jobs import audience_jobs, coverage_jobs, stream_jobs, upkeep_jobs
from cohortcast.operators import audience as aud
from cohortcast.operators import checks
from cohortcast.operators.selection import EveryDay, cohort_days, date_range, days_after, mark_bounced, suppress
from cohortcast.sources import partitions, tables
from cohortcast.sources.locations import shared_folder
from cohortcast.sources.warehouse import Database, replace_tables

DATES = date_range(dt.date(2024, 2, 1), dt.date(2024, 2, 20))


def tasks(df, of=F.spark_partition_id):
    return df.select(of()).distinct().count()


def stored(spark):
    folder = f"{shared_folder(spark)}/cohortcast"
    return set(os.listdir(folder.removeprefix("file:"))) if os.path.isdir(folder.removeprefix("file:")) else set()


def test_audit_is_shared(spark, sf001):
    assert tasks(upkeep_jobs.source_integrity_audit(spark, sf001).where("problem = 'repeated_line'")) > 1


def test_audience_is_shared(spark, sf001):
    assert tasks(aud.all_segments(tables.load_sources(spark, sf001), cat.default_catalog(spark), DATES)) > 1


def test_buckets_are_written_by_several_tasks(spark, sf001, tmp_path):
    database = Database(spark, str(tmp_path / "warehouse"))
    lines = tables.load_sources(spark, sf001).order_lines
    replace_tables(database, {"order_lines": lines}, {"order_lines": (2, "order_id")})
    loaded = spark.table(database.table("order_lines"))
    assert tasks(loaded, F.input_file_name) > 2 and loaded.count() == lines.count()


def test_backfilled_recipients_are_shared(spark, sf001):
    final = aud.final_audience(tables.load_sources(spark, sf001), cat.default_catalog(spark), tables.load_seeds(spark, sf001), DATES)
    assert tasks(final.where("NOT is_seed"), F.input_file_name) > 1


@pytest.mark.parametrize("days", [cohort_days, days_after])
def test_contacts_are_joined_by_all_tasks(spark, sf001, days):
    sources, catalog = tables.load_sources(spark, sf001), cat.default_catalog(spark)
    assert tasks(aud.joined_lines(sources, days(spark, DATES, aud.catalog_offsets(catalog)))) > 1


def test_long_bounce_lists_are_matched_by_all_tasks(spark, sf001):
    sources, threshold = tables.load_sources(spark, sf001), "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        assert tasks(suppress(sources.contacts, sources.hard_bounces)) > 1
        assert tasks(mark_bounced(sources.contacts, sources.hard_bounces).where("is_bounced")) > 1
    finally:
        spark.conf.set(threshold, before)


def test_recipients_before_fallback_are_shared(spark, sf001):
    seeds = tables.load_seeds(spark, sf001)
    final = aud.final_audience(tables.load_sources(spark, sf001), cat.default_catalog(spark), seeds, DATES, stored=False)
    assert tasks(final.where("NOT is_seed")) > 1


def test_steps_after_activation_days_are_shared(spark, sf001):
    catalog = cat.default_catalog(spark)
    days = days_after(spark, DATES, aud.catalog_offsets(catalog))
    assert tasks(aud.all_segments(tables.load_sources(spark, sf001), catalog, days)) > 1


def test_only_contacts_are_held_in_memory(spark, sf001, capsys):
    audience_jobs.join_contact_line(spark, sf001).explain()
    assert "ShuffledHashJoin" in capsys.readouterr().out


@pytest.mark.parametrize("job", [coverage_jobs.uncovered_subscribers, upkeep_jobs.catalog_change_preview])
def test_steps_are_judged_without_stored_rows(spark, sf001, job):
    before = stored(spark)
    job(spark, sf001).count()
    assert stored(spark) == before


def test_late_orders_are_found_without_stored_rows(spark, sf001):
    before, sources = stored(spark), tables.load_sources(spark, sf001)
    orders = sources.subscription_orders.withColumn("arrived_on", F.date_add(F.to_date("activated_at"), 3))
    late = tables.Sources(**(sources.tables() | {"subscription_orders": orders}))
    assert checks.late_order_catchup(late, cat.default_catalog(spark)).count() > 0 and stored(spark) == before


def test_a_step_moved_to_another_day(spark, sf0001):
    sources, current = tables.load_sources(spark, sf0001), cat.default_catalog(spark)
    new = current.withColumn("day_offset", F.when(F.col("segment_id") == "b3", 4).otherwise(F.col("day_offset")))
    slot = ["run_date", "segment_id", "email"]
    was, becomes = (
        {tuple(r) for r in aud.all_segments(sources, c, EveryDay(tuple(aud.catalog_offsets(c)))).select(*slot).collect()} for c in (current, new)
    )
    found = {tuple(r) for r in checks.catalog_change(sources, current, new).collect()}
    assert found == {(*r, "removed") for r in was - becomes} | {(*r, "added") for r in becomes - was} and found


def test_joins_move_each_address_once(spark, sf0001):
    contacts, _ = aud.reachable_people(tables.load_sources(spark, sf0001))
    assert contacts.columns == ["subscriber_id", "raw_email"]


def written_by_task(df):
    """Rows that each task wrote, by the number in its files' names."""
    task = F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1)
    return [n for _, n in df.groupBy(task.alias("task")).count().collect()]


def test_a_large_slot_is_written_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 100)
    rows = spark.range(2000).select("id", F.when(F.col("id") < 1500, "a").otherwise(F.col("id").cast("string").substr(1, 2)).alias("slot"))
    sizes = dict(map(tuple, rows.groupBy("slot").count().collect()))
    shared = partitions.share(rows, "slot", sizes)
    by_task = [n for _, n in shared.groupBy(F.spark_partition_id()).count().collect()]
    assert len(by_task) == 20 and max(by_task) < 150 and sorted(shared.collect()) == sorted(rows.collect())


def test_tasks_write_a_bounded_number_of_arrived_orders(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 100)
    out = str(tmp_path / "planned")
    planned = written_by_task(stream_jobs.audience_on_activation(spark, sf0001, out))
    orders = written_by_task(spark.table(Database(spark, out).table("arrived_orders")))
    assert max(orders) < 150 and len(planned) > 8 and max(planned) < sum(planned) / 4
