"""Live activations counted per day and subscription type, kept current from the orders feed.

Late orders still count in their own activation day; the state is one row per (day, type).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortcast import schemas
from cohortcast.operators.selection import live_orders
from cohortcast.sources.warehouse import Database, OutputTable
from cohortcast.streaming.feeds import read_feed, run_available

ACTIVATION_COUNTS = T.StructType(
    [
        T.StructField("activation_date", T.DateType(), True),
        T.StructField("subscription_type", T.StringType(), True),
        T.StructField("n_orders", T.LongType(), True),
    ]
)


def activation_counts_table(spark: SparkSession, out: str) -> OutputTable:
    return OutputTable(Database(spark, out), "activation_counts", ACTIVATION_COUNTS)


def maintain_activation_counts(
    spark: SparkSession, feed_path: str, out: str, max_files_per_trigger: int | None = None, available_now: bool = True
):
    """Start the stream that keeps ``<out>/activation_counts`` current; returns the query."""
    orders = read_feed(spark, feed_path, schemas.SUBSCRIPTION_ORDERS, max_files_per_trigger)
    counts = (
        live_orders(orders)
        .where(F.col("activated_at").isNotNull())
        .groupBy(F.to_date("activated_at").alias("activation_date"), "subscription_type")
        .agg(F.count(F.lit(1)).alias("n_orders"))
    )
    table = activation_counts_table(spark, out)

    def publish(batch: DataFrame, epoch_id: int) -> None:
        table.write(batch)

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{table.database.folder()}/_checkpoints/activation_counts")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def refresh_activation_counts(spark: SparkSession, feed_path: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    run_available(maintain_activation_counts(spark, feed_path, out, max_files_per_trigger))
    return activation_counts_table(spark, out).read()
