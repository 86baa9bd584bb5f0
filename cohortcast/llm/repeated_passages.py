"""Removing passages that an earlier document already has.

Documents are cut into blocks of word windows, which are matched by hash over the whole corpus.
Where only a part of a block is repeated, because the texts part there, its windows are looked up
one by one. The words of all windows that an earlier document has are merged into spans, so a span
reaches exactly as far as the texts agree, and can join passages of different earlier documents.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortcast.llm.passages import Passages
from cohortcast.llm.rows import append_columns
from cohortcast.sources.locations import materialize

_LONGS = T.ArrayType(T.LongType())
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _index(docs: DataFrame, size: int) -> DataFrame:
    """Anchor and context of every block of every document, without repeats inside a document."""

    def start():
        passages = Passages(size)

        def step(texts):
            anchors, contexts = [], []
            for text in texts:
                blocks = passages.blocks(text.split())
                if blocks is None:
                    anchors.append([])
                    contexts.append([])
                    continue
                distinct, at = np.unique(blocks.contexts, return_index=True)
                anchors.append(blocks.anchors[at].view(np.int64))
                contexts.append(distinct.view(np.int64))
            return anchors, contexts

        return step

    fields = T.StructType([T.StructField("anchors", _LONGS), T.StructField("contexts", _LONGS)])
    parsed = append_columns(docs.dropna(), "text", fields, start, ["id"]).where("size(anchors) > 0")
    blocks = parsed.select("id", F.explode(F.arrays_zip("anchors", "contexts")).alias("b"))
    return blocks.select("id", F.col("b.anchors").alias("anchor"), F.col("b.contexts").alias("context"))


def _windows(docs: DataFrame, size: int) -> DataFrame:
    """Every window of the blocks whose contexts the column ``contexts`` lists."""

    def start():
        passages = Passages(size)

        def step(texts, wanted):
            out = []
            for text, contexts in zip(texts, wanted):
                words = text.split()
                inside = _covered_windows(passages, words, contexts)
                out.append(np.unique(passages.windows(words)[inside]).view(np.int64))
            return [out]

        return step

    fields = T.StructType([T.StructField("windows", _LONGS)])
    found = append_columns(docs, ["text", "contexts"], fields, start, ["id"])
    return found.select("id", F.explode("windows").alias("window"))


def _covered_windows(passages: Passages, words: list[bytes], contexts: list[int]) -> np.ndarray:
    """For each window whether its block has one of the contexts."""
    blocks = passages.blocks(words)
    chosen = np.isin(blocks.contexts, np.array(contexts, np.int64).view(np.uint64))
    return np.repeat(chosen, np.diff(np.append(blocks.starts, blocks.windows)))


def repeats(docs: DataFrame, size: int) -> DataFrame:
    """What an earlier document has: per ``id`` the ``contexts`` of blocks and single ``windows``.

    A block needs its windows looked up only if its anchor also stands in other contexts, and
    then only in the first document of each context: later ones have the whole block from it.
    Minima are taken before and after each shuffle, so a passage that a third of all documents
    share meets as one row per task. They are written before they are joined: Spark then sends
    few ones to every task, and otherwise splits the rows of a frequent passage over many tasks,
    which it can't do when the join takes over the partitioning of an aggregate.
    """
    blocks = materialize(_index(docs, size), "passage-blocks")
    anchors = materialize(
        blocks.groupBy("anchor")
        .agg(F.min("id").alias("lo"), F.max("id").alias("hi"), (F.min("context") != F.max("context")).alias("mixed"))
        .where("lo < hi")
        .select("anchor", "mixed"),
        "shared-anchors",
    )
    shared = materialize(blocks.join(anchors, "anchor"), "shared-blocks")
    firsts = materialize(shared.groupBy("context").agg(F.min("id").alias("first")), "first-blocks")
    judged = materialize(
        shared.join(firsts, "context").where("id > first or mixed").select("id", "context", (F.col("id") > F.col("first")).alias("copied")),
        "judged-blocks",
    )
    open_blocks = judged.where("not copied").groupBy("id").agg(F.collect_list("context").alias("contexts"))
    windows = materialize(_windows(docs.join(open_blocks, "id"), size), "open-windows")
    earliest = materialize(
        windows.groupBy("window").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).where("lo < hi").select("window", "lo"), "shared-windows"
    )
    found = judged.where("copied").select("id", "context", F.lit(None).cast("long").alias("window")).unionAll(
        windows.join(earliest, "window").where("id > lo").select("id", F.lit(None).cast("long"), "window")
    )
    return found.groupBy("id").agg(F.collect_list("context").alias("contexts"), F.collect_list("window").alias("windows"))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 50) -> DataFrame:
    """``docs`` with every passage cut that a document with a smaller id has too.

    A passage is ``size`` or more consecutive words (runs of anything but ASCII white space) and
    is judged on the texts as given, not on what is left of them. Adds ``n_words`` of the text as
    given, ``removed`` (the spans: first word and word after the last, in order, not
    touching) and ``n_removed``; ``text`` keeps its spacing between the words that stay.

    Null texts stay null with no words. Rows with a null id or an id of their own kind are never
    earlier than one another: repeated rows of one id lose nothing to each other, and rows
    without an id neither lose nor take anything.
    """
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = repeats(plain, size).withColumnRenamed("id", "_of").withColumnsRenamed({"contexts": "_contexts", "windows": "_windows"})
    joined = docs.join(found, docs[id_col] == found["_of"], "left").drop("_of")

    def start():
        passages = Passages(size)

        def step(texts, contexts, windows):
            rows = [_cut(passages, *row) for row in zip(texts, contexts, windows)]
            return list(zip(*rows)) or [[], [], [], []]

        return step

    span = T.StructType([T.StructField("first", T.LongType()), T.StructField("end", T.LongType())])
    fields = T.StructType(
        [
            T.StructField(text_col, T.StringType()),
            T.StructField("n_words", T.LongType()),
            T.StructField("n_removed", T.LongType()),
            T.StructField("removed", T.ArrayType(span)),
        ]
    )
    return append_columns(joined, [text_col, "_contexts", "_windows"], fields, start, docs.columns)


def _cut(passages: Passages, text: bytes | None, contexts: list[int] | None, windows: list[int] | None) -> tuple:
    words = (text or b"").split()
    if not (contexts or windows):
        return text, len(words), 0, []
    repeated = _covered_windows(passages, words, contexts)
    repeated |= np.isin(passages.windows(words), np.array(windows, np.int64).view(np.uint64))
    change = np.zeros(len(words) + 1, np.int64)
    at = np.flatnonzero(repeated)
    np.add.at(change, at, 1)
    np.add.at(change, at + passages.size, -1)
    gone = np.concatenate(([False], np.cumsum(change[:-1]) > 0, [False]))
    edges = np.flatnonzero(gone[1:] != gone[:-1]).reshape(-1, 2)
    places = [m.start() for m in _WORD.finditer(text)] + [len(text)]
    kept, end = [], 0
    for first, after in edges.tolist():
        kept.append(text[end : places[first]])
        end = places[after]
    kept.append(text[end:])
    return b"".join(kept), len(words), int((edges[:, 1] - edges[:, 0]).sum()), [(a, b) for a, b in edges.tolist()]
