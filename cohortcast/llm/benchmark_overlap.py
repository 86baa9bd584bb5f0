"""Finding benchmark items inside documents.

An item's windows of consecutive words are joined to documents by prefix filtering. A window can
only stand in a document that has all of its shingles, so it is enough to look for one: the
shingle that is rarest in the corpus. Its place in the window says where the window would begin;
windows that would not fit into the document there are dropped, the others compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortcast.llm.rows import WORDS, append_columns

SHINGLE = 3

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


@dataclass
class ItemWindows:
    """The distinct windows of some items, as numbers of their words; 0 is any other word."""

    vocabulary: dict[bytes, int]
    windows: np.ndarray  # one row each, filled up with -1
    lengths: np.ndarray
    items: list[list[str]]  # ids of the items that have the window

    def numbers(self, words: list[bytes]) -> np.ndarray:
        known = self.vocabulary.get
        return np.fromiter((known(w, 0) for w in words), np.int32, len(words))


def read_windows(items: list[tuple[str, bytes]], size: int) -> ItemWindows:
    """Windows of ``size`` words; an item of fewer words is one window, one without words none."""
    vocabulary: dict[bytes, int] = {}
    found: dict[tuple[int, ...], set[str]] = {}
    for item, text in items:
        row = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in text.translate(WORDS).split()]
        for i in range(max(1, len(row) - size + 1) if row else 0):
            found.setdefault(tuple(row[i : i + size]), set()).add(item)
    windows = np.full((len(found), size), -1, np.int32)
    for i, w in enumerate(found):
        windows[i, : len(w)] = w
    return ItemWindows(vocabulary, windows, np.array([len(w) for w in found], np.int64), [sorted(v) for v in found.values()])


def _shingles(numbers: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the shingles made of known words only, and their hashes."""
    n = len(numbers) - length + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    parts = [numbers[i : i + n] for i in range(length)]
    at = np.flatnonzero(np.logical_and.reduce([p > 0 for p in parts]))
    hashes = sum((p[at].astype(np.uint64) * m for p, m in zip(parts, _MIX)), np.full(len(at), length, np.uint64))
    return at, hashes


def _window_shingles(found: ItemWindows) -> Iterator[tuple[int, int, np.ndarray]]:
    """For each window its shingle length and the hashes of its shingles."""
    for i, (row, length) in enumerate(zip(found.windows, found.lengths.tolist())):
        width = min(SHINGLE, length)
        yield i, width, _shingles(row[:length], width)[1]


def corpus_counts(docs: DataFrame, text_col: str, found: ItemWindows) -> tuple[np.ndarray, np.ndarray]:
    """How often each shingle of the windows stands in all documents: sorted hashes and counts."""
    wanted: dict[int, set[int]] = {}
    for _, width, hashes in _window_shingles(found):
        wanted.setdefault(width, set()).update(hashes.tolist())
    known = np.array(sorted(set().union(*wanted.values())), np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known), np.int64)
        for batch in batches:
            for text in batch.column(0).cast(pa.large_binary()).to_pylist():
                numbers = found.numbers(text.translate(WORDS).split())
                for width in wanted:
                    hashes = _shingles(numbers, width)[1]
                    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                    total += np.bincount(at[known[at] == hashes], minlength=len(known))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["at", "n"])

    counts = np.zeros(len(known), np.int64)
    if len(known):
        rows = docs.select(text_col).dropna().mapInArrow(count, "at long, n long")
        summed = rows.groupBy("at").agg(F.sum("n").alias("n")).toPandas()
        counts[summed["at"].to_numpy(int)] = summed["n"].to_numpy(int)
    return known, counts


@dataclass
class RareIndex:
    """Windows by the hash of their rarest shingle, in the order of those hashes."""

    hashes: np.ndarray
    windows: np.ndarray
    offsets: np.ndarray
    widths: tuple[int, ...]


def index_by_rarest(found: ItemWindows, known: np.ndarray, counts: np.ndarray) -> RareIndex:
    rows = []
    for i, width, hashes in _window_shingles(found):
        offset = int(np.argmin(counts[np.searchsorted(known, hashes)]))
        rows.append((int(hashes[offset]), i, offset, width))
    rows.sort()
    columns = list(zip(*rows)) or [(), (), (), ()]
    return RareIndex(np.array(columns[0], np.uint64), np.array(columns[1], int), np.array(columns[2], int), tuple(set(columns[3])))


def occurrences(numbers: np.ndarray, found: ItemWindows, rare: RareIndex) -> tuple[np.ndarray, np.ndarray]:
    """Every place where a window stands: its first word there, and the window."""
    starts, windows = [np.zeros(0, int)], [np.zeros(0, int)]
    for width in rare.widths:
        at, hashes = _shingles(numbers, width)
        low, high = np.searchsorted(rare.hashes, hashes), np.searchsorted(rare.hashes, hashes, "right")
        n = high - low
        if not n.any():
            continue
        entry = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        window = rare.windows[entry]
        start = np.repeat(at, n) - rare.offsets[entry]
        fits = (start >= 0) & (start + found.lengths[window] <= len(numbers))
        start, window = start[fits], window[fits]
        padded = np.concatenate([numbers, np.zeros(found.windows.shape[1], np.int32)])
        there = padded[start[:, None] + np.arange(found.windows.shape[1])]
        same = ((there == found.windows[window]) | (found.windows[window] < 0)).all(axis=1)
        starts.append(start[same])
        windows.append(window[same])
    return np.concatenate(starts), np.concatenate(windows)


def _item_blocks(items: DataFrame, id_col: str, text_col: str, block_bytes: int) -> Iterator[list[tuple[str, bytes]]]:
    """The items in blocks of about ``block_bytes`` of text, each read to the driver in turn."""
    rows = items.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).cast("binary").alias("text")).dropna()
    total = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    for i in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == i)
        yield [(r["id"], bytes(r["text"])) for r in part.toLocalIterator()]


def find_items(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    size: int = 10,
    block_bytes: int = 4 << 20,
    keep: list[str] | None = None,
) -> DataFrame:
    """``docs`` with ``n_words``, ``hits`` and ``items``: where windows of the items occur.

    Words are runs of ASCII letters and digits and of other characters, with A-Z in lower case.
    ``hits`` are the stretches of words (first, word after the last) inside any occurrence of a
    window of ``size`` words; ``items`` the ids, as sorted strings, of the items they come from.
    Null and empty texts have no words; items without an id or a word are never found; repeated
    items count once. The items are taken in blocks of bounded size, whose index
    takes about 400 MB in a task and on the driver; one more block is one more pass over the rows, without a shuffle.
    """
    span = T.StructType([T.StructField("first", T.LongType()), T.StructField("end", T.LongType())])
    fields = T.StructType(
        [
            T.StructField("n_words", T.LongType()),
            T.StructField("hits", T.ArrayType(span)),
            T.StructField("items", T.ArrayType(T.StringType())),
        ]
    )
    kept = [c for c in (docs.columns if keep is None else keep) if c not in fields.names]
    texts = docs.select(text_col)
    out = docs.withColumns({"hits": F.lit(None).cast(fields["hits"].dataType), "items": F.lit(None).cast("array<string>")})
    for block in _item_blocks(items, item_col, item_text_col, block_bytes):
        found = read_windows(block, size)
        rare = index_by_rarest(found, *corpus_counts(texts, text_col, found))
        out = append_columns(out, [text_col, "hits", "items"], fields, lambda f=found, r=rare: _search(f, r), [*{**dict.fromkeys(kept), text_col: None}])
    return out.select(*kept, *(f.name for f in fields))


def _search(found: ItemWindows, rare: RareIndex):
    def one(text: bytes | None, hits: list | None, items: list | None) -> tuple:
        words = (text or b"").translate(WORDS).split()
        starts, windows = occurrences(found.numbers(words), found, rare)
        change = np.zeros(len(words) + 1, np.int64)
        for first, last in [(h["first"], h["end"]) for h in hits or []]:
            change[first] += 1
            change[last] -= 1
        np.add.at(change, starts, 1)
        np.add.at(change, starts + found.lengths[windows], -1)
        hit = np.concatenate(([False], np.cumsum(change) > 0))
        spans = np.flatnonzero(hit[1:] != hit[:-1]).reshape(-1, 2).tolist()
        named = set(items or []).union(*(found.items[w] for w in set(windows.tolist())))
        return len(words), [(a, b) for a, b in spans], sorted(named)

    return lambda *columns: list(zip(*map(one, *columns))) or [[], [], []]
