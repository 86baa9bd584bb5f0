"""The load before the daily job: delivered files become the tables that audiences read by name."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast import catalog as cat
from cohortcast import schemas
from cohortcast.plans import daily
from cohortcast.sources import tables
from cohortcast.sources.partitions import spread
from cohortcast.sources.warehouse import Database, replace_tables

#: The column each table is joined by. Tables bucketed by it can be joined where they lie;
#: audiences deal out lines and orders anew, so that no task has to hold a whole bucket.
BUCKETED_BY = {
    "contacts": "subscriber_id",
    "subscribers": "subscriber_id",
    "order_lines": "order_id",
    "subscription_orders": "order_id",
    "hard_bounces": "destination",
}
# One bucket is read by one task, so large tables need more; all get the same number.
BUCKETS = 16


def load_tables(database: Database, delivered: dict[str, DataFrame], buckets: int = BUCKETS) -> None:
    """Replace the source tables of ``database`` by the delivered ones, every column and row kept.

    All are validated before any is written, and all written before any is replaced.
    """
    for name, schema in schemas.SOURCE_SCHEMAS.items():
        tables.conform(delivered[name], schema, name)
    replace_tables(database, delivered, {name: (buckets, BUCKETED_BY[name]) for name in delivered})


def delivered_tables(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    return {name: tables.delivered_table(spark, location, name) for name in schemas.SOURCE_SCHEMAS}


def refresh(
    outputs: daily.RunOutputs, delivered: dict[str, DataFrame], start: dt.datetime, end: dt.datetime, buckets: int = BUCKETS
) -> None:
    """Load the delivered tables, then record the load, which the daily job waits for."""
    load_tables(outputs.database, delivered, buckets)
    outputs.ledger.record(start, end, cat.UPSTREAM_JOB)


def table_sizes(loaded: dict[str, DataFrame]) -> DataFrame:
    """Rows of each table, and how many of them repeat another row in every column."""

    def sizes(name: str, df: DataFrame) -> DataFrame:
        n = F.col("count")
        counted = spread(df, *df.columns).groupBy(*df.columns).count().agg(F.sum(n).alias("n"), F.sum(n - 1).alias("again"))
        zero = F.lit(0).cast("long")
        return counted.select(F.lit(name).alias("table_name"), F.coalesce("n", zero).alias("n_rows"), F.coalesce("again", zero).alias("n_repeats"))

    return reduce(DataFrame.unionByName, (sizes(name, df) for name, df in loaded.items()))


def operate_days(
    outputs: daily.RunOutputs,
    delivered: dict[str, DataFrame],
    catalog: DataFrame,
    seeds: DataFrame,
    days: list[dt.date],
    without_load: set[dt.date],
    loads: tuple[dt.time, dt.time],
    starts: list[dt.time],
    takes: dt.timedelta,
) -> DataFrame:
    """Load the tables and start the daily job on each of ``days``, all into the same outputs.

    The load runs between the two times of ``loads``, but on days ``without_load``; the job is tried
    at each of ``starts`` and ends after ``takes``. It reads the loaded tables by name and judges
    its gates by the one ledger that both jobs write. Returns the endpoint registry.
    """
    spark, database = outputs.spark, outputs.database
    for day in days:
        if day not in without_load:
            refresh(outputs, delivered, *(dt.datetime.combine(day, t) for t in loads))
        for start in starts:
            as_of = dt.datetime.combine(day, start)
            daily.run_daily(
                spark, lambda: tables.load_sources(spark, database.name), catalog, seeds, None, as_of, database.output,
                finished_at=as_of + takes,
            )
    return outputs.registry.read()
