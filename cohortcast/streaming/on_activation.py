"""Welcome-step recipients decided when activations arrive, instead of in the daily batch.

Each micro-batch of the orders feed adds its live orders to those stored for their activation day
(rows carry the number of their batch, so a replayed batch replaces itself), and the steps that
follow the days it touched are decided anew from all orders of those days that have arrived so far,
with contacts, subscribers, lines and bounces as they are at that moment. Orders and decisions are
stored per activation day, because a step draws from one such day: other days are neither read nor
written. Once the feed has fully arrived, the plan equals the daily audiences of its run dates;
before that, a step reflects only the activations known when it was decided, and eligibility is
judged at arrival rather than afresh on the send day.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortcast import schemas
from cohortcast.operators import audience as aud
from cohortcast.operators.selection import days_after, live_orders
from cohortcast.sources.tables import Sources
from cohortcast.sources.warehouse import Database, OutputTable
from cohortcast.streaming.feeds import read_feed, run_available

_DAY = T.StructField("activation_date", T.DateType(), True)
_PLANNED = T.StructType([f for f in schemas.AUDIENCE.fields if f.name != "is_seed"] + [_DAY])
_ARRIVED = T.StructType([*schemas.SUBSCRIPTION_ORDERS.fields, T.StructField("batch_id", T.LongType(), True), _DAY])


def _planned_table(spark: SparkSession, out: str) -> OutputTable:
    return OutputTable(Database(spark, out), "planned_audience", _PLANNED, keys=("activation_date",))


def _orders_by_day(orders: DataFrame) -> Counter:
    return Counter(dict(map(tuple, orders.groupBy("activation_date").count().collect())))


def plan_on_activation(
    spark: SparkSession,
    sources: Sources,
    catalog: DataFrame,
    feed_path: str,
    out: str,
    max_files_per_trigger: int | None = None,
):
    """Start the stream; returns the query. ``sources.subscription_orders`` is ignored: orders
    come from the feed."""
    arrived = OutputTable(Database(spark, out), "arrived_orders", _ARRIVED, keys=("activation_date",))
    planned = _planned_table(spark, out)
    offsets = aud.catalog_offsets(catalog)
    steps = F.broadcast(catalog.select("segment_id", "day_offset"))

    def decide(batch: DataFrame, epoch_id: int) -> None:
        dated = F.year("activated_at") < 9999  # later ones are placeholders; no step ever follows them
        new = live_orders(batch).where(dated).withColumns(
            {"batch_id": F.lit(epoch_id).cast("long"), "activation_date": F.to_date("activated_at")}
        )
        sizes = _orders_by_day(new)
        if not sizes:
            return
        days = list(sizes)
        before = arrived.read().where(F.col("activation_date").isin(days) & (F.col("batch_id") != epoch_id))
        sizes += _orders_by_day(before)
        slots = [(day,) for day in days]
        stored = arrived.read_folder(arrived.write(before.unionByName(new), slots, sizes=sizes))
        now = replace(sources, subscription_orders=stored.drop("batch_id", "activation_date"))
        audience = aud.all_segments(now, catalog, days_after(spark, days, offsets)).join(steps, "segment_id")
        activated = F.date_sub("run_date", F.col("day_offset"))
        # a day has a few recipients for each of its orders
        planned.write(audience.withColumn("activation_date", activated), slots, sizes=sizes)

    orders = read_feed(spark, feed_path, schemas.SUBSCRIPTION_ORDERS, max_files_per_trigger)
    return (
        orders.writeStream.foreachBatch(decide)
        .option("checkpointLocation", f"{arrived.database.folder()}/_checkpoints/planned_audience")
        .trigger(availableNow=True)
        .start()
    )


def planned_audience(spark: SparkSession, out: str) -> DataFrame:
    return _planned_table(spark, out).read().drop("activation_date")


def refresh_planned_audience(
    spark: SparkSession, sources: Sources, catalog: DataFrame, feed_path: str, out: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    run_available(plan_on_activation(spark, sources, catalog, feed_path, out, max_files_per_trigger))
    return planned_audience(spark, out)

