"""What every delivery of the orders held, so that past audiences can use the orders of their time.

Each delivery adds only what it changed: for a row that it holds more or less often than the one
before, how often it holds it now. The state at any date is the latest such count of each row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortcast import schemas
from cohortcast.sources.warehouse import Database, OutputTable

_ROW = schemas.SUBSCRIPTION_ORDERS.fieldNames()
_CHANGES = T.StructType(
    [*schemas.SUBSCRIPTION_ORDERS.fields, T.StructField("n_copies", T.LongType()), T.StructField("delivered_on", T.DateType())]
)


class OrderHistory:
    """The deliveries of the orders, kept in ``database``."""

    def __init__(self, database: Database):
        self.table = OutputTable(database, "order_changes", _CHANGES, keys=("delivered_on",))

    def _counts(self, before: F.Column) -> DataFrame:
        """How often each row was held after the last of the deliveries that ``before`` selects."""
        changes = self.table.read().where(before)
        return changes.groupBy(*_ROW).agg(F.max_by("n_copies", "delivered_on").alias("n_copies"))

    def take_in(self, orders: DataFrame, delivered_on: dt.date) -> None:
        """Add a delivery later than all others, or replace the last one."""
        held = self._counts(F.col("delivered_on") < F.lit(delivered_on)).select(*_ROW, F.col("n_copies").alias("was"), F.lit(0).alias("now"))
        given = orders.select(*_ROW, F.lit(0).cast("long").alias("was"), F.lit(1).alias("now"))
        counts = held.unionByName(given).groupBy(*_ROW).agg(F.sum("was").alias("was"), F.sum("now").alias("n_copies"))
        changes = counts.where("was != n_copies").select(*_ROW, "n_copies", F.lit(delivered_on).alias("delivered_on"))
        self.table.write(changes, [(delivered_on,)])

    def versions(self) -> DataFrame:
        """Each row with how often, from and until when it was held; ``valid_to`` is NULL while it is."""
        following = F.lead("delivered_on").over(Window.partitionBy(*_ROW).orderBy("delivered_on"))
        return (
            self.table.read().withColumn("valid_to", following).where("n_copies > 0")
            .select(*_ROW, "n_copies", F.col("delivered_on").alias("valid_from"), "valid_to")
        )

    def orders_on(self, date: dt.date) -> DataFrame:
        """The orders as the last delivery up to ``date`` held them, for use as a source table."""
        held = self._counts(F.col("delivered_on") <= F.lit(date))
        return held.withColumn("copy", F.explode(F.sequence(F.lit(1), "n_copies"))).where("n_copies > 0").select(*_ROW)
