"""Connected components of a link table, by joins only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.sources.locations import materialize


def _drawn(column: str, turn: int) -> Column:
    """Place of an id in the order of a round; comparing it compares hashes, then ids."""
    return F.struct(F.xxhash64(F.col(column), F.lit(turn)).alias("draw"), F.col(column).alias("id"))


def connected_components(links: DataFrame) -> DataFrame:
    """For every id in ``links`` (columns ``a`` and ``b``) the smallest id reachable from it.

    Each round, every id joins the neighbour that comes first in an order drawn anew for the
    round, and the links are rewritten between the ids joined to. That removes a fixed share of
    the ids on average, so the number of rounds grows with the logarithm of the largest
    component. What a round makes is written to the shared folder, which also cuts the lineage.
    Returns ``id`` and ``component``; a link with a null or with equal ends adds nothing.
    """
    edges = materialize(links.where("a != b").select("a", "b").distinct(), "links")
    roots = edges.select(F.col("a").alias("id")).union(edges.select("b")).distinct().withColumn("root", F.col("id"))
    turn = 0
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        joins = materialize(
            both.groupBy("a")
            .agg(F.min(_drawn("b", turn)).alias("first"))
            .select(F.col("a").alias("was"), F.least("first", _drawn("a", turn))["id"].alias("now")),
            "joins",
        )
        to_a, to_b = joins.toDF("a", "a_now"), joins.toDF("b", "b_now")
        edges = materialize(
            edges.join(to_a, "a").join(to_b, "b").where("a_now != b_now")
            .select(F.least("a_now", "b_now").alias("a"), F.greatest("a_now", "b_now").alias("b")).distinct(),
            "links",
        )
        roots = materialize(
            roots.join(joins.toDF("root", "now"), "root", "left").select("id", F.coalesce("now", "root").alias("root")),
            "roots",
        )
        turn += 1
    smallest = roots.groupBy("root").agg(F.min("id").alias("component"))
    return roots.join(smallest, "root").select("id", "component")
