"""A prefix tree of conversations: which beginnings they share, and what sharing them would save.

Distinct conversations are split into ranges of their order, and each range becomes a ternary search
tree in one task. Conversations with a common beginning are neighbours, so only the beginnings of a
range's first and last conversation can go on in another range: these boundary nodes are merged
afterwards, all others are complete.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from cohortcast.sources.locations import materialize

#: Conversation ids that one row of text holds while the ids of a long list are put together.
IDS_PER_PIECE = 50_000

_NODE = T.StructType(
    [T.StructField("node", T.BinaryType()), T.StructField("parent", T.BinaryType())]
    + [T.StructField(c, T.LongType()) for c in ("path", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "words", "saved")]
    + [T.StructField("ends", T.StringType())]
)
_NO_ENDS = hashlib.sha256(b"").hexdigest()


def sequences(turns: DataFrame) -> DataFrame:
    """Each conversation's turns in order, as ``turns``: an array of 128-bit digests with word counts.

    ``turns`` has conv_id, turn, role and text. Turns without a number come first; where numbers are
    equal, role and text decide. A null role or text counts as empty. A turn takes about 50 bytes,
    and a conversation has to fit into a task's memory.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    spaced = F.trim(F.translate(text, "\t\n\x0b\f\r", " " * 5))
    n_words = F.when(spaced == "", 0).otherwise(F.size(F.split(spaced, " +"))).cast("long")
    # The start of a text nearly always decides between equal numbers; digests settle the rest.
    order = [F.col("turn").isNotNull().alias("numbered"), F.col("turn"), role.alias("role"), F.substring(text, 1, 32).alias("start")]
    digest = [F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit("second"), role, text).alias("b"), n_words.alias("words")]
    grouped = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(*order, *digest))).alias("t"))
    return grouped.select("conv_id", F.transform("t", lambda t: F.struct(t["a"], t["b"], t["words"])).alias("turns"))


def _ends(conversations: DataFrame) -> DataFrame:
    """For each sequence (``key``) the SHA-256 of its conversation ids, ascending and comma-joined.

    Ids are put together in pieces by all tasks, so that a sequence that very many conversations have
    costs the task that ends up with it a few pieces only.
    """

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, rows = None, [], []

        def close():
            if ids:
                rows.append((key, ids[0], ",".join(map(str, ids))))

        for batch in batches:
            for k, i in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if k != key or len(ids) == IDS_PER_PIECE:
                    close()
                    key, ids = k, []
                ids.append(i)
            yield from _record(rows, "key", "first", "ids")
        close()
        yield from _record(rows, "key", "first", "ids")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state, rows = None, None, []
        for batch in batches:
            for k, piece in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if state is not None and k == key:
                    state.update(b",")
                else:
                    if state is not None:
                        rows.append((key, state.hexdigest()))
                    key, state = k, hashlib.sha256()
                state.update(piece.encode())
            yield from _record(rows, "key", "ends")
        if state is not None:
            rows.append((key, state.hexdigest()))
        yield from _record(rows, "key", "ends")

    ids = conversations.select("key", "conv_id").repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    pieces = ids.mapInArrow(join_ids, "key string, first long, ids string")
    return pieces.repartition("key").sortWithinPartitions("key", "first").mapInArrow(digest, "key string, ends string")


def _record(rows: list[tuple], *names: str) -> Iterator[pa.RecordBatch]:
    """The rows as a batch, which empties the list; nothing if there are none."""
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=list(names))
        rows.clear()


class _Tree:
    """A ternary search tree over sequences of small numbers.

    A cell holds one turn: ``less`` and ``more`` lead to the alternatives to it, ``under`` to what
    follows it. Lists by cell number; 0 stands for the root, which has no turn, and for no cell.
    """

    def __init__(self):
        self.turn, self.less, self.more, self.under, self.parent, self.depth = [-1], [0], [0], [0], [0], [0]

    def _cell(self, turn: int, parent: int) -> int:
        for column, value in ((self.turn, turn), (self.less, 0), (self.more, 0), (self.under, 0), (self.parent, parent)):
            column.append(value)
        self.depth.append(self.depth[parent] + 1)
        return len(self.turn) - 1

    def insert(self, sequence: list[int]) -> int:
        """Add a sequence; returns the cell of its last turn."""
        at = 0
        for turn in sequence:
            links, link = self.under, at
            cell = links[link]
            while cell and self.turn[cell] != turn:
                links, link = (self.less if turn < self.turn[cell] else self.more), cell
                cell = links[link]
            if not cell:
                cell = links[link] = self._cell(turn, at)
            at = cell
        return at

    def insert_balanced(self, ordered: list[list[int]]) -> list[int]:
        """Add sequences given in order, each range's median before its halves, so that the
        alternatives to a turn form a balanced tree; returns their last cells."""
        last = [0] * len(ordered)
        ranges = [(0, len(ordered))]
        while ranges:
            start, end = ranges.pop()
            if start < end:
                middle = (start + end) // 2
                last[middle] = self.insert(ordered[middle])
                ranges += [(start, middle), (middle + 1, end)]
        return last

    def path(self, cell: int) -> list[int]:
        """The cells from the root to ``cell``."""
        cells = [cell]
        while cell:
            cell = self.parent[cell]
            cells.append(cell)
        return cells[::-1]


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one range of sequences; boundary nodes carry a key, others are complete."""
    rows = [row for batch in batches for row in zip(*(batch.column(i).to_pylist() for i in range(4)))]
    if not rows:
        return
    names = {turn: i for i, turn in enumerate(sorted({(t["a"], t["b"], t["words"]) for row in rows for t in row[0]}))}
    coded = sorted(([names[t["a"], t["b"], t["words"]] for t in turns], i) for i, (turns, *_) in enumerate(rows))
    tree = _Tree()
    last = tree.insert_balanced([sequence for sequence, _ in coded])
    turns = list(names)
    size = len(tree.turn)
    conv, n_convs, children, leaves, saved = [None] * size, [0] * size, [0] * size, [0] * size, [0] * size
    ends: list[str | None] = [None] * size
    for cell, (_, i) in zip(last, coded):
        _, conv[cell], n_convs[cell], ends[cell] = rows[i]

    paths = [tree.path(last[0]), tree.path(last[-1])]
    sides = [set(path) for path in paths]
    words = [turns[t][2] if t >= 0 else 0 for t in tree.turn]
    for cell in range(size - 1, -1, -1):  # cells are numbered after their parents
        inner = cell not in sides[0] and cell not in sides[1]
        if inner:
            leaves[cell] += not children[cell]
            saved[cell] += (n_convs[cell] - 1) * words[cell]
        if cell:
            up = tree.parent[cell]
            n_convs[up] += n_convs[cell]
            conv[up] = conv[cell] if conv[up] is None else min(conv[up], conv[cell])
            if inner:  # so a boundary node has only what hangs below it beside the boundary
                children[up] += 1
                leaves[up] += leaves[cell]
                saved[up] += saved[cell]

    keys = [{}, {}]
    for side, path in enumerate(paths):
        state = hashlib.md5()
        for cell in path:
            state.update(repr(turns[tree.turn[cell]]).encode() if cell else b"")
            keys[side][cell] = state.digest()
    key_of = keys[1] | keys[0]
    first_path = 2 * TaskContext.get().partitionId()
    made: list[tuple] = []
    schema = to_arrow_schema(_NODE)

    def node(cell: int, path: int | None, counted: bool = True) -> None:
        parent = tree.parent[cell]
        above = key_of.get(parent) if cell else None
        counts = (n_convs[cell], children[cell], leaves[cell], words[cell], saved[cell]) if counted else (0, 0, 0, words[cell], 0)
        parent_conv = conv[parent] if cell and above is None else None
        made.append((key_of.get(cell), above, path, tree.depth[cell], conv[cell], parent_conv, *counts, ends[cell]))

    for side, path in enumerate(paths):
        for cell in path:
            node(cell, first_path + side, counted=side == 0 or cell not in sides[0])
    for cell in range(size):
        if cell not in key_of:
            node(cell, None)
        if made and (len(made) >= 20_000 or cell == size - 1):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*made), schema)], schema=schema)
            made.clear()


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """The nodes of the tree of all ``conversations``, which ``sequences`` gives.

    A node is a beginning that one or more conversations have in common; the root is the empty one.
    Returns for each: conv_id, the smallest of its conversations, which together with depth names it;
    depth; parent_conv_id; n_convs; n_children; n_leaves, the nodes without children in its subtree;
    saved_tokens, the words that its subtree would save if each node were stored once; and
    ends_sha256, a digest of the ids of the conversations that end there. Without any conversation
    there is no node.
    """
    key = F.concat_ws("-", F.hex(F.xxhash64("turns")), F.hex(F.xxhash64(F.lit("second"), "turns")))
    stored = materialize(conversations.select("conv_id", "turns", key.alias("key")), "turn-sequences")
    distinct = (
        stored.groupBy("key")
        .agg(F.any_value("turns").alias("turns"), F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n"))
        .join(_ends(stored), "key")
        .select("turns", "conv_id", "n", "ends")
    )
    nodes = materialize(distinct.repartitionByRange("turns").mapInArrow(_shard_nodes, _NODE), "turn-trie")

    edge = nodes.where("path IS NOT NULL")
    merged = edge.groupBy("node").agg(
        F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.max("words").alias("words"),
        F.max("ends").alias("ends"), F.min("path").alias("owner"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")],
    )
    below = merged.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_below"))
    merged = materialize(
        merged.join(below, "node", "left")
        .withColumn("n_children", F.col("n_children") + F.coalesce("n_below", F.lit(0)))
        .withColumn("n_leaves", F.col("n_leaves") + (F.col("n_children") == 0).cast("long"))
        .withColumn("saved", F.col("saved") + (F.col("n_convs") - 1) * F.col("words")),
        "boundary-nodes",
    )
    # A node adds to all nodes above it. It does so along one of the boundary paths it lies on: sums
    # from the far end of each path, added up over the paths through a node, count it once.
    upwards = Window.partitionBy("path").orderBy(F.desc("depth"))
    shares = edge.select("node", "path").join(merged.select("node", "owner", "depth", "n_leaves", "saved"), "node")
    added = [F.sum(F.when(F.col("path") == F.col("owner"), F.col(c)).otherwise(0)).over(upwards).alias(c) for c in ("n_leaves", "saved")]
    totals = shares.select("node", *added).groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved"))
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    whole = merged.drop("n_leaves", "saved").join(totals, "node").withColumn("parent_conv_id", F.lit(None).cast("long"))
    columns = ["conv_id", "depth", "parent", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends"]
    hanging = nodes.where("path IS NULL AND parent IS NOT NULL").select(*columns).unionByName(whole.select(*columns))
    placed = hanging.join(parents, "parent", "left").withColumn("parent_conv_id", F.col("above")).select(*columns)
    return nodes.where("path IS NULL AND parent IS NULL").select(*columns).unionByName(placed).select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved").alias("saved_tokens"), F.coalesce("ends", F.lit(_NO_ENDS)).alias("ends_sha256"),
    )
