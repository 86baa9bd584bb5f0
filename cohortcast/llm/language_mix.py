"""Languages of a document as a mixture, inferred from its n-grams.

Each language is a distribution over hashed byte trigrams, counted on labelled documents. A
document is taken as a mixture of languages: expectation-maximisation estimates the proportions,
and the set of languages is the one with the best likelihood after a charge for each member, so
a quoted sentence or a shared word adds no language.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortcast.llm.rows import LOWER, append_columns

#: Trigrams are hashed to this many cells; a model holds one number per language and cell.
CELLS = 1 << 15

#: Language of a text that is null or has no letters.
UNDETERMINED = "und"

_ASCII_LETTER = re.compile(rb"[A-Za-z]")
_LETTER = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of the cells, one row per language; at most languages x CELLS numbers."""

    languages: tuple[str, ...]
    log_prob: np.ndarray


def has_letters(text: bytes) -> bool:
    return bool(_ASCII_LETTER.search(text) or _LETTER.search(text.decode("utf-8", "replace")))


def trigram_cells(text: bytes) -> np.ndarray:
    """Cell of each byte trigram; digits, punctuation and white space count as one separator."""
    b = np.frombuffer(b" " + b" ".join(text.translate(_LETTERS_ONLY).split()) + b" ", np.uint8).astype(np.uint32)
    if len(b) < 3:
        return np.zeros(0, np.uint16)
    return (((b[:-2] * 31 + b[1:-1]) * 1021 + b[2:]) * np.uint32(2654435761) >> 17).astype(np.uint16)


_LETTERS_ONLY = bytes(c if c >= 128 or 97 <= c <= 122 else 32 for c in LOWER)


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document is kept from training: one in ``folds``, by a hash of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count the trigrams of every labelled document per language.

    Rows without a text or a label are left out. Each task sums its documents before anything is
    shuffled; what reaches the driver is one count per language and cell.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()

    def count(batches):
        import pyarrow as pa

        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            for lang, text in zip(batch.column(0).to_pylist(), texts):
                if lang not in sums:
                    sums[lang] = np.zeros(CELLS, np.int64)
                sums[lang] += np.bincount(trigram_cells(text), minlength=CELLS)
        for lang, n in sums.items():
            cells = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(cells)), pa.array(cells), pa.array(n[cells])], names=["lang", "cell", "n"]
            )

    counts = rows.mapInArrow(count, "lang string, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n"))
    found = counts.toPandas()
    languages = tuple(sorted(found["lang"].unique()))
    table = np.full((len(languages), CELLS), 0.5)
    table[found["lang"].map({v: i for i, v in enumerate(languages)}).to_numpy(int), found["cell"].to_numpy(int)] += (
        found["n"].to_numpy(float)
    )
    return LanguageModel(languages, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32))


def _mixture(p: np.ndarray, n: np.ndarray, rounds: int) -> tuple[np.ndarray, float]:
    """Proportions of the columns of ``p`` that explain the counts ``n``, and their log-likelihood."""
    share = np.full(p.shape[1], 1 / p.shape[1])
    for _ in range(rounds):
        moved = share * ((n / (p @ share)) @ p) / n.sum()
        done = np.abs(moved - share).max() < 1e-3
        share = moved
        if done:
            break
    return share, float(n @ np.log(p @ share))


def infer(text: bytes, model: LanguageModel, rounds: int = 30) -> list[tuple[int, float]]:
    """Languages of a text with their proportions, largest first.

    Neighbouring trigrams overlap, so the likelihood counts a third of them, and each language
    after the first has to pay half the logarithm of that number.
    """
    cells, n = np.unique(trigram_cells(text), return_counts=True)
    if not len(cells):
        return []
    log_p = model.log_prob[:, cells].astype(float)
    p, n = np.exp(log_p - log_p.max(axis=0)).T, n / 3
    share, _ = _mixture(p, n, rounds)
    order = np.argsort(-share, kind="stable")
    single = n @ np.log(p)
    first = int(np.argmax(single))
    best, chosen = float(single[first]), [(first, 1.0)]
    for size in range(2, 1 + int((share > 0.01).sum())):
        members = order[:size]
        part, fit = _mixture(p[:, members], n, rounds)
        fit -= (size - 1) * (0.5 * math.log(n.sum() + 1) + 1)
        if fit <= best:
            break
        best, chosen = fit, [(int(members[i]), float(part[i])) for i in np.argsort(-part, kind="stable")]
    return chosen


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``lang_mix``.

    ``lang_pred`` is the language with the largest proportion, ``score`` that proportion, and
    ``lang_mix`` maps every language of the chosen set to its own. A text that is null, empty or
    without letters gets ``und``, 0 and an empty map, as does every text when the model has no
    language. Rows repeated in ``docs`` are repeated in the result.
    """
    fields = T.StructType(
        [
            T.StructField("lang_pred", T.StringType()),
            T.StructField("score", T.DoubleType()),
            T.StructField("lang_mix", T.MapType(T.StringType(), T.DoubleType())),
        ]
    )

    def start():
        def step(texts):
            out = []
            for text in texts:
                mix = infer(text, model) if model.languages and text and has_letters(text) else []
                named = [(model.languages[i], min(1.0, share)) for i, share in mix]
                out.append((*(named[0] if named else (UNDETERMINED, 0.0)), named))
            return list(zip(*out)) or [[], [], []]

        return step

    return append_columns(docs, text_col, fields, start, keep)
