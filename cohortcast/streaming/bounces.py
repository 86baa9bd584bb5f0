"""The suppression list kept current from the hard-bounce feed.

Per destination as stored: how many reports and the latest report time. Every row counts
however late or out of order its time is; there is no watermark, and the state holds one row
per destination, the size of the list itself.

Each trigger emits only the destinations whose totals changed. The published list is split
into hash buckets of destinations; a trigger rewrites just the buckets it touched (their
current rows, minus the changed destinations, plus the new totals) and then points the catalog at
them, so publishing costs the touched buckets, not the whole list, and a replayed trigger writes the
same result again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortcast import schemas
from cohortcast.sources.local import local_frame
from cohortcast.sources.warehouse import Database, OutputTable
from cohortcast.streaming.feeds import read_feed, run_available

SUPPRESSION_LIST = T.StructType(
    [
        T.StructField("destination", T.StringType(), True),
        T.StructField("n_reports", T.LongType(), True),
        T.StructField("last_bounced_at", T.TimestampNTZType(), True),
    ]
)
_PUBLISHED = T.StructType([*SUPPRESSION_LIST.fields, T.StructField("bucket", T.IntegerType(), True)])

# Default number of hash buckets of the published list; a trigger rewrites only the buckets it
# changed. Raise it for large lists that change a little per trigger.
BUCKETS = 16


def _bucket(buckets: int, column: str = "destination"):
    return F.pmod(F.xxhash64(F.col(column)), F.lit(buckets)).cast("int")


def suppression_list_table(spark: SparkSession, out: str) -> OutputTable:
    return OutputTable(Database(spark, out), "suppression_list", _PUBLISHED, keys=("bucket",))


def publish_changes(table: OutputTable, changed: DataFrame, buckets: int = BUCKETS) -> None:
    """Merge changed destination totals into the published list, bucket by bucket.

    Only buckets with a changed destination are read and written. ``buckets`` must stay the same for
    the life of a published list, which keeps the number as a table property; a list published with
    another one is refused, as its destinations lie in other buckets. ``changed`` is read twice, so
    a caller whose rows are costly to make should have persisted them.
    """
    is_new = not table.exists()
    if not is_new and table.spark.sql(f"SHOW TBLPROPERTIES {table.sql_name} ('buckets')").first()["value"] != str(buckets):
        raise ValueError(f"the list was published with another number of buckets than {buckets}")
    changed = changed.withColumn("bucket", _bucket(buckets))
    touched = [r[0] for r in changed.select("bucket").distinct().collect()]
    if not touched and not is_new:
        return
    if not is_new:
        current = table.read().where(F.col("bucket").isin(touched))
        new = changed.select(F.col("destination").alias("_d"))
        unchanged = current.join(new, current["destination"].eqNullSafe(F.col("_d")), "left_anti")
        changed = unchanged.unionByName(changed.select(*_PUBLISHED.fieldNames()))
    table.write(changed, [(b,) for b in touched])
    if is_new:
        table.spark.sql(f"ALTER TABLE {table.sql_name} SET TBLPROPERTIES ('buckets' = '{buckets}')")


def maintain_suppression_list(
    spark: SparkSession,
    feed_path: str,
    out: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    buckets: int = BUCKETS,
):
    """Start the stream that keeps ``<out>/suppression_list`` current; returns the query.

    With ``available_now`` the query processes what has arrived and stops; otherwise it runs
    on ``processing_time`` triggers until stopped.
    """
    feed = read_feed(spark, feed_path, schemas.HARD_BOUNCES_FEED, max_files_per_trigger)
    counts = feed.groupBy("destination").agg(
        F.count(F.lit(1)).alias("n_reports"), F.max("bounced_at").alias("last_bounced_at")
    )
    table = suppression_list_table(spark, out)

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()  # else each use would update the stream's state again
        try:
            publish_changes(table, batch, buckets)
        finally:
            batch.unpersist()

    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{table.database.folder()}/_checkpoints/suppression_list")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def current_suppression_list(spark: SparkSession, out: str) -> DataFrame:
    """The published list; its ``destination`` column is a bounce table for audience runs."""
    return suppression_list_table(spark, out).read().select(*SUPPRESSION_LIST.fieldNames())


def published_suppression_list(spark: SparkSession, out: str) -> DataFrame:
    """The published list as it is now, whatever is published later; raises if there is none."""
    table = suppression_list_table(spark, out)
    if not table.exists():
        raise LookupError(f"no suppression list was ever published in {out}")
    files = table.read().inputFiles()  # a few per bucket
    return spark.read.schema(SUPPRESSION_LIST).parquet(*files) if files else local_frame(spark, [], SUPPRESSION_LIST)


def refresh_suppression_list(spark: SparkSession, feed_path: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every file that has arrived, then return the published list."""
    run_available(maintain_suppression_list(spark, feed_path, out, max_files_per_trigger))
    return current_suppression_list(spark, out)
