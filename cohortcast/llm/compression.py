"""Quality rules for texts: word and line counts, and how far a text can be compressed.

Repetitive text (boilerplate, tables, padded words) compresses better than prose of its length,
random text (keys, encoded data) worse. What is usual depends on the length, as a compressor has
to see a text before it can save on it, so each length class has limits of its own. Fixed chunks
show a bad part that the whole of a long text would hide, and need one pair of limits only.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortcast.llm.rows import append_columns

#: Size of a chunk; what remains at the end of a text is judged with the whole only.
CHUNK_BYTES = 2048
LEVEL = 3
#: Length classes for each doubling of the length.
CLASSES_PER_DOUBLING = 4
_SYMBOLS = b"#*$%&|<>"

MEASURES = T.StructType(
    [T.StructField(name, T.LongType()) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [T.StructField("length_class", T.IntegerType())]
    + [T.StructField(name, T.DoubleType()) for name in ("ratio", "chunk_low", "chunk_high")]
)


@dataclass(frozen=True)
class Bands:
    """Lowest and highest usual ratio of compressed to original size, by length class and of chunks.

    The defaults let all but extreme texts pass; they are for corpora without rated examples.
    """

    by_length: dict[int, tuple[float, float]] = field(default_factory=dict)
    chunk: tuple[float, float] = (0.1, 0.95)
    other: tuple[float, float] = (0.05, 1.2)

    def of(self, length_class: int) -> tuple[float, float]:
        """Limits of a length class. One without examples gets the limits of the nearest classes
        on both sides together; beyond the last class on a side, the general limit applies."""
        if length_class in self.by_length:
            return self.by_length[length_class]
        shorter = max((c for c in self.by_length if c < length_class), default=None)
        longer = min((c for c in self.by_length if c > length_class), default=None)
        near = [self.other if c is None else self.by_length[c] for c in (shorter, longer)]
        return min(n[0] for n in near), max(n[1] for n in near)


def _repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that the text has twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    total, end = 0, 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            total += start + 3 - max(start, end)
            end = start + 3
    return total


def measure(docs: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with the measures of each text; a null text counts as empty.

    Words are what stands between ASCII white space. Ratios are null where there is nothing to
    compress: that of an empty text, and those of chunks in a text shorter than one.
    """

    def start():
        compressor = zstandard.ZstdCompressor(level=LEVEL)

        def one(text: bytes | None) -> tuple:
            text = text or b""
            words = text.split()
            lines = [line for line in text.split(b"\n") if line.strip()]
            chars = len(b"".join(words).decode("utf-8", "replace"))
            ratio = length_class = low = high = None
            if text:
                ratio = len(compressor.compress(text)) / len(text)
                length_class = int(math.log2(len(text)) * CLASSES_PER_DOUBLING)
            if len(text) >= CHUNK_BYTES:
                starts = range(0, len(text) - CHUNK_BYTES + 1, CHUNK_BYTES)
                sizes = [len(compressor.compress(text[i : i + CHUNK_BYTES])) / CHUNK_BYTES for i in starts]
                low, high = min(sizes), max(sizes)
            symbols = len(text) - len(text.translate(None, _SYMBOLS))
            return len(words), chars, symbols, len(lines) - len(set(lines)), _repeated_words(words), length_class, ratio, low, high

        return lambda texts: list(zip(*map(one, texts))) or [[] for _ in MEASURES]

    return append_columns(docs, "text", MEASURES, start, keep)


def fit_bands(measured: DataFrame, margin: float = 0.01, least: int = 20) -> Bands:
    """Limits that every one of the good texts in ``measured`` keeps, widened by ``margin``.

    Only the extremes of each length class reach the driver, so copies don't shift the limits.
    A class with fewer than ``least`` texts takes its limits from its neighbours.
    """
    classes = (
        measured.where("ratio IS NOT NULL")
        .groupBy("length_class")
        .agg(*[f("ratio") for f in (F.count, F.min, F.max)], F.min("chunk_low"), F.max("chunk_high"))
        .collect()
    )
    by_length = {c: (low - margin, high + margin) for c, n, low, high, *_ in classes if n >= least}
    chunks = [(low, high) for *_, low, high in classes if low is not None]
    if not by_length:
        return Bands()
    if not chunks:
        return Bands(by_length)
    return Bands(by_length, (min(c[0] for c in chunks) - margin, max(c[1] for c in chunks) + margin))


def judge(measured: DataFrame, bands: Bands) -> DataFrame:
    """Adds ``base_failed`` (too short, or half of it repeats itself), ``compression`` ('repetitive',
    'incompressible' or 'usual') and ``kept``."""
    # 64 doublings are more than any text has
    limits = [bands.of(c) for c in range(64 * CLASSES_PER_DOUBLING)]
    low, high = (F.get(F.array(*[F.lit(pair[side]) for pair in limits]), F.col("length_class")) for side in (0, 1))
    repetitive = (F.col("ratio") < low) | F.coalesce(F.col("chunk_low") < bands.chunk[0], F.lit(False))
    random = (F.col("ratio") > high) | F.coalesce(F.col("chunk_high") > bands.chunk[1], F.lit(False))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.withColumns(
        {"base_failed": failed, "compression": F.when(repetitive, "repetitive").when(random, "incompressible").otherwise("usual")}
    ).withColumn("kept", ~F.col("base_failed") & (F.col("compression") == "usual"))
