"""What runs leave behind: handed-over files, restarts, brands, streams. All names and addresses are made up."""

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cohortcast import catalog as cat
from cohortcast import schemas
from cohortcast.operators import reports
from cohortcast.plans import daily
from cohortcast.plans.run_ledger import RunLedger
from cohortcast.sources import tables
from cohortcast.sources.local import local_frame
from cohortcast.sources.warehouse import Database
from cohortcast.streaming import bounces
from cohortcast.streaming.feeds import read_feed, table_feed
from tests.test_edge_cases import R, at, make_sources

AS_OF = dt.datetime.combine(R, dt.time(5, 16))


def folder() -> str:
    return tempfile.mkdtemp(prefix="outputs-", dir="/tmp")


def ledger(spark, upstream=cat.UPSTREAM_JOB):
    return local_frame(spark, [(upstream, "SQL", AS_OF, "00:10:00", "Diaria", AS_OF, None)], schemas.RUN_LEDGER)


def run(spark, src, out, seeds=(), **options):
    options.setdefault("catalog", cat.default_catalog(spark))
    seeds = local_frame(spark, list(seeds), "email string, name string")
    log = options.pop("ledger", None) or ledger(spark)
    return daily.run_daily(spark, src, options.pop("catalog"), seeds, log, AS_OF, out, **options)


def test_rerun_hands_over_new_rows_only(spark):
    out = folder()
    two = [(1, "ana@x.com", "Y", "Y", "03"), (2, "bea@x.com", "Y", "Y", "03")]
    lines = [(100, i, "PRODUCTO_MARCA", "DIGITAL_SIN_CLUB") for i in (1, 2)]
    people = [(1, "ana", "N"), (2, "bea", "N")]
    first = run(spark, make_sources(spark, two, people, lines), out)
    second = run(spark, make_sources(spark, two, people, lines, bounces=["ana@x.com"]), out, force=True)
    read = lambda r: {x["Address"] for x in spark.read.option("header", True).csv(r.export_folder).collect()}
    assert read(first) == {"ana@x.com", "bea@x.com"} and read(second) == {"bea@x.com"}
    emptied = run(spark, make_sources(spark, two, people, lines, bounces=["ana@x.com", "bea@x.com"]), out, force=True)
    assert not glob.glob(f"{emptied.export_folder}/**/*.csv", recursive=True)


def test_restart_after_changed_inputs_equals_a_fresh_run(spark):
    restarted, fresh = folder(), folder()
    run(spark, make_sources(spark), restarted, stop_after="import")
    changed = make_sources(spark, bounces=["ana@x.com"])
    run(spark, changed, restarted)
    run(spark, changed, fresh)
    a, b = daily.RunOutputs(spark, restarted), daily.RunOutputs(spark, fresh)
    for name in ("audience", "registry", "definitions", "plan"):
        assert sorted(map(str, getattr(a, name).read().collect())) == sorted(map(str, getattr(b, name).read().collect()))
    assert a.registry.read().count() == 0
    ended = b.ledger.read().where(F.col("job_name") == cat.WELCOME_JOB).first()
    assert ended["last_run_at"] > AS_OF and ended["elapsed"] != "00:00:00.000"


def test_gates_come_before_the_catalog(spark):
    broken = cat.default_catalog(spark).drop("template")
    stale = ledger(spark, upstream="another load")
    assert not run(spark, make_sources(spark), folder(), catalog=broken, ledger=stale).ran


def test_second_brand_has_its_own_products_and_ledger_name(spark):
    src = make_sources(spark, lines=[(100, 1, "OTRA_MARCA PLUS", "DIGITAL_SIN_CLUB")])
    out, jobs = folder(), daily.Jobs("load b", "welcome b")
    policy = cat.Policy(product_pattern="%OTRA_MARCA%")
    own = run(spark, src, out, ledger=ledger(spark, "load b"), jobs=jobs, policy=policy, files_per_segment=2)
    assert [r["address"] for r in own.endpoints.collect()] == ["ana@x.com"]
    assert daily.RunOutputs(spark, out).ledger.read().where("job_name = 'welcome b'").count() == 1
    assert run(spark, src, folder()).endpoints.count() == 0


def test_missing_committed_data_is_an_error(spark):
    log = RunLedger(Database(spark, folder()))
    assert log.read().count() == 0
    log.record(AS_OF, AS_OF)
    assert log.read().count() == 1
    entry = log.table.read().first()["entry"]
    spark.sql(f"ALTER TABLE {log.table.sql_name} PARTITION (entry = '{entry}') SET LOCATION '{folder()}/never-written'")
    with pytest.raises(LookupError):
        log.read()


def test_suppression_list_refuses_another_bucket_count(spark):
    table = bounces.suppression_list_table(spark, folder())
    totals = local_frame(spark, [(f"a{i}@x.com", 1, at(1)) for i in range(40)], bounces.SUPPRESSION_LIST)
    bounces.publish_changes(table, totals, buckets=4)
    bounces.publish_changes(table, totals, buckets=4)
    assert table.read().count() == 40
    with pytest.raises(ValueError, match="number of buckets"):
        bounces.publish_changes(table, totals, buckets=16)


def test_feed_reads_no_neighbours(spark, sf0001):
    root = folder()
    rows = tables.load_bounce_feed(spark, sf0001)
    for name in ("hard_bounces.parquet", "hard_bounces.parquet.bak"):
        rows.write.parquet(os.path.join(root, name))
    query = read_feed(spark, table_feed(root, "hard_bounces"), schemas.HARD_BOUNCES_FEED).writeStream.format("memory").queryName("feed").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("feed").count() == rows.count() > 0


def test_sketches_count_empty_strings(spark):
    values = local_frame(spark, [("",), ("a",), ("b",), (None,)], "v string")
    assert reports.approx_distinct(values, [], "v", "n").first()["n"] == 3


def test_sources_by_table_name(spark, sf0001):
    names = {t: f"own_{t}" for t in schemas.SOURCE_SCHEMAS}
    for table, name in names.items():
        spark.read.parquet(os.path.join(sf0001, f"{table}.parquet")).createOrReplaceTempView(name)
    by_name, by_path = tables.load_source_tables(spark, names), tables.load_sources(spark, sf0001)
    assert by_name.contacts.schema == by_path.contacts.schema and by_name.contacts.count() == by_path.contacts.count() > 0
