"""Segment rules applied to single tables, for auditing one rule at a time.

The catalog is configuration (a handful of rows). It reaches each row as one array value, so
every row is tested against every rule inside a single scan, with no join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.catalog import list_rule
from cohortcast.operators.selection import cohort_days


def catalog_array(catalog: DataFrame, *columns: str) -> Column:
    """The catalog rows as one array of structs, evaluated once as a scalar subquery."""
    return catalog.agg(F.collect_list(F.struct(*columns)).alias("rules")).scalar()


def orders_by_subscription_rule(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per catalog segment and order whose subscription type passes the segment's lists."""
    rules = catalog_array(catalog, "segment_id", "subscription_in", "subscription_not_in")
    paired = orders.select(F.explode(rules).alias("r"), "order_id", "subscription_type")
    passing = list_rule(F.col("subscription_type"), F.col("r.subscription_in"), F.col("r.subscription_not_in"))
    return paired.where(passing).select("r.segment_id", "order_id", "subscription_type")


def lines_by_product_rule(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per segment with a plan-code rule and order line whose code passes it."""
    with_rule = catalog.where(F.col("product_in").isNotNull() | F.col("product_not_in").isNotNull())
    rules = catalog_array(with_rule, "segment_id", "product_in", "product_not_in")
    paired = lines.select(F.explode(rules).alias("r"), "order_id", "recipient_id", "product_code")
    passing = list_rule(F.col("product_code"), F.col("r.product_in"), F.col("r.product_not_in"))
    return paired.where(passing).select("r.segment_id", "order_id", "recipient_id", "product_code")


def activation_cohort(orders: DataFrame, run_date: dt.date, offsets: list[int]) -> DataFrame:
    """Orders activated exactly ``n`` calendar days before ``run_date``, for each offset ``n``."""
    days = cohort_days(orders.sparkSession, [run_date], offsets)
    dated = orders.where(days.activation_window()).withColumn("activation_date", F.to_date("activated_at"))
    keys = F.broadcast(days.keys.select("activation_date", "day_offset"))
    return dated.join(keys, "activation_date").select("order_id", "activated_at", "activation_date", "day_offset")
