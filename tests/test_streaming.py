"""Streaming jobs: final results equal the batch answers, and a restart neither loses nor
double-counts rows when files keep arriving."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cohortcast import catalog as cat
from cohortcast.jobs import audience_sql, report_sql, stream_jobs
from cohortcast.operators import audience as aud
from cohortcast.sources import tables
from cohortcast.streaming import activations, bounces, on_activation
from tests.compare import assert_same, spark_rows


def _split_feed(location: str, table: str, parts: int) -> tuple[str, list[str]]:
    """Cut a table into ``parts`` files in arrival order; return an empty feed folder and the files."""
    rows = pq.read_table(os.path.join(location, f"{table}.parquet"))
    staging = tempfile.mkdtemp(prefix="feed-staging-", dir="/tmp")
    size = -(-rows.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(staging, f"part-{i:03d}.parquet")
        pq.write_table(rows.slice(i * size, size), path)
        files.append(path)
    return tempfile.mkdtemp(prefix="feed-", dir="/tmp"), files


def _arrive(feed: str, path: str) -> None:
    os.link(path, os.path.join(feed, os.path.basename(path)))


def test_bounce_stream_equals_batch(spark, sf001):
    out = tempfile.mkdtemp(prefix="stream-out-", dir="/tmp")
    got = stream_jobs.bounce_stream_suppression(spark, sf001, output=out)
    assert_same(got, sf001, audience_sql.render(audience_sql.DISTINCT_BOUNCE_DESTINATIONS))


def test_bounce_stream_restart_counts_each_row_once(spark, sf001):
    feed, files = _split_feed(sf001, "hard_bounces", 4)
    out = tempfile.mkdtemp(prefix="stream-out-", dir="/tmp")
    for f in files[:2]:
        _arrive(feed, f)
    first = bounces.refresh_suppression_list(spark, feed, out, max_files_per_trigger=1)
    assert first.agg(F.sum("n_reports")).first()[0] < spark.read.parquet(f"{sf001}/hard_bounces.parquet").count()
    for f in files[2:]:
        _arrive(feed, f)
    final = bounces.refresh_suppression_list(spark, feed, out, max_files_per_trigger=1)
    assert_same(final, sf001, audience_sql.render(audience_sql.DISTINCT_BOUNCE_DESTINATIONS))
    again = bounces.refresh_suppression_list(spark, feed, out)
    assert spark_rows(again) == spark_rows(final)


def test_activation_counts_over_growing_feed(spark, sf001):
    feed, files = _split_feed(sf001, "subscription_orders", 3)
    out = tempfile.mkdtemp(prefix="stream-out-", dir="/tmp")
    _arrive(feed, files[0])
    activations.refresh_activation_counts(spark, feed, out)
    for f in files[1:]:
        _arrive(feed, f)
    final = activations.refresh_activation_counts(spark, feed, out, max_files_per_trigger=1)
    assert_same(final, sf001, audience_sql.render(report_sql.ACTIVATION_STREAM_COUNTS))


def test_audience_on_activation_matches_daily_audiences(spark, sf0001):
    feed, files = _split_feed(sf0001, "subscription_orders", 3)
    out = tempfile.mkdtemp(prefix="stream-out-", dir="/tmp")
    for f in files:
        _arrive(feed, f)
    src = tables.load_sources(spark, sf0001)
    catalog = cat.default_catalog(spark)
    planned = on_activation.refresh_planned_audience(spark, src, catalog, feed, out, max_files_per_trigger=1)
    days = {
        r[0] for r in src.subscription_orders.where(F.col("activated_at").isNotNull()).select(F.to_date("activated_at")).distinct().collect()
    }
    offsets = aud.catalog_offsets(catalog)
    run_dates = sorted({d + dt.timedelta(days=n) for d in days for n in offsets})
    expected = aud.all_segments(src, catalog, run_dates)
    assert spark_rows(planned) == spark_rows(expected)
