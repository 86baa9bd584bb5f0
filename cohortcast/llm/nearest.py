"""Nearest vectors by cosine, from graph indexes over shards of a table.

Rows are dealt to shards of a bounded size by a hash of their ids. Each shard gets its own graph
and a partition of its own. Queries are packed into blocks and sent to all shards, a bounded amount
at a time, and the best of all shards are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.llm.vector_graph import beam_search, build_graph
from cohortcast.sources.locations import materialize


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or empty, all parts finite, not all zero."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def _packed(group: pd.DataFrame) -> tuple[bytes, bytes]:
    """Ids and vectors of a group's rows, in the order of the ids."""
    group = group.sort_values("id", kind="stable")
    return group["id"].to_numpy(np.int64).tobytes(), np.stack(group["vector"].to_numpy()).astype(np.float64).tobytes()


def _unpacked(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    return ids, np.frombuffer(vectors, np.float64).reshape(len(ids), -1)


def _directions(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))).astype(np.float32)


def build_index(vectors: DataFrame, id_col: str, vector_col: str, shard_rows: int = 16_384) -> DataFrame:
    """One row per shard: its ids, vectors, graph and entries. Vectors of different length are in
    different shards. Vectors of equal direction are one node of a graph, so copies don't crowd out
    its edges. ``copy`` numbers the rows of exactly equal vectors from 0, smallest ids first."""
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(
        usable(F.col("vector")) & F.col("id").isNotNull()
    )
    shards = rows.count() // shard_rows + 1

    def build(group: pd.DataFrame) -> pd.DataFrame:
        ids, packed = _packed(group)
        _, own = _unpacked(ids, packed)
        _, first, node = np.unique(_directions(own), axis=0, return_index=True, return_inverse=True)
        graph, entries = build_graph(_directions(own[first]))
        same = np.unique(own, axis=0, return_inverse=True)[1].ravel()
        order, copy = np.argsort(same, kind="stable"), np.empty(len(same), np.int64)
        copy[order] = np.arange(len(same)) - np.searchsorted(same[order], same[order])
        parts = [a.astype(np.int32).tobytes() for a in (first, node.ravel(), copy, graph, entries)]
        return pd.DataFrame([[group["size"].iloc[0], group["shard"].iloc[0], ids, packed, *parts]])

    dealt = rows.distinct().withColumns({"size": F.size("vector"), "shard": F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")})
    schema = "size int, shard int, ids binary, vectors binary, first binary, node binary, copy binary, graph binary, entries binary"
    spread = dealt.repartition(shards, "size", "shard")  # by rows, not bytes: building a graph is work, however small its vectors
    return materialize(spread.groupBy("size", "shard").applyInPandas(build, schema), "vector-index")


def nearest(
    queries: DataFrame, vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 5, beam: int = 128, block_rows: int = 1024, pass_bytes: int = 64 << 20
) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for each row of ``queries``, itself left out.

    Returns ``query_id``, ``rank`` from 1, the id and ``score``, the cosine of the original
    vectors in double precision; ties go to the smaller id. Vectors without a direction (null,
    empty, zero, or with null or non-finite parts) and rows without an id take no part; vectors
    only meet others of their length. Rows repeated under one id count once, with the best score.
    The index is read once for every ``pass_bytes`` of queries, which is what a task gets at a time.
    """
    index = build_index(vectors, id_col, vector_col)
    asked = queries.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(
        usable(F.col("vector")) & F.col("id").isNotNull()
    )
    blocks = asked.count() // block_rows + 1

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([[group["size"].iloc[0], group["block"].iloc[0], *_packed(group)]])

    dealt = asked.withColumns({"size": F.size("vector"), "block": F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks))})
    packed = materialize(
        dealt.groupBy("size", "block").applyInPandas(pack, "size int, block long, q_ids binary, q_vectors binary"), "queries"
    )
    passes = (packed.agg(F.sum(F.length("q_vectors"))).first()[0] or 0) // pass_bytes + 1

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                yield _search_shard(row, k, beam)

    shards = index.repartition(index.count() + 1, "size", "shard")
    parts = (F.broadcast(packed.where(F.col("block") % passes == i)) for i in range(passes))
    pairs = reduce(DataFrame.unionAll, (shards.join(p, "size").select("q_ids", "q_vectors", *index.columns[2:]) for p in parts))
    found = pairs.mapInPandas(search, "query_id long, id long, score double").groupBy("query_id", "id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")


def _search_shard(row, k: int, beam: int) -> pd.DataFrame:
    """The ``k`` best of a shard for each query of a block, by their exact cosines."""
    ids, own = _unpacked(row.ids, row.vectors)
    q_ids, asked = _unpacked(row.q_ids, row.q_vectors)
    first, node, copy, entries = (np.frombuffer(b, np.int32) for b in (row.first, row.node, row.copy, row.entries))
    graph = np.frombuffer(row.graph, np.int32).reshape(len(first), -1)
    near, _ = beam_search(_directions(own[first]), graph, entries, _directions(asked), beam)
    # the rows of each node; beyond k + 1 equal vectors none can be among the k best
    kept = np.flatnonzero(copy <= k)
    by_node = kept[np.argsort(node[kept], kind="stable")]
    begin = np.searchsorted(node[by_node], np.arange(len(first) + 1))
    lengths = np.sqrt((own * own).sum(axis=1))

    def best_of(rows: np.ndarray, query: int, vector: np.ndarray) -> pd.DataFrame:
        rows = rows[ids[rows] != query]
        score = (own[rows] * vector).sum(axis=1) / (lengths[rows] * np.sqrt((vector * vector).sum()))
        order = np.lexsort((ids[rows], -score))
        best = order[np.sort(np.unique(ids[rows[order]], return_index=True)[1])[:k]]  # each id once
        return pd.DataFrame({"query_id": query, "id": ids[rows[best]], "score": score[best]})

    out = []
    for query, vector, nodes in zip(q_ids, asked, near):
        found = best_of(np.concatenate([by_node[begin[n] : begin[n + 1]] for n in nodes[nodes >= 0]]), query, vector)
        # where few ids fill all nodes found, the whole shard is compared
        out.append(found if len(found) == k else best_of(kept, query, vector))
    return pd.concat(out)
