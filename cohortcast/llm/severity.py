"""Severity of toxic language, by ordinal regression on the words of a text.

A cumulative-link model gives every text one score, the sum of the weights of its words, and
compares it with ordered thresholds: the chance of a grade above j is the logistic function of the
score less threshold j. All thresholds share the weights, so what separates clean from mild texts
also helps to tell mild from severe ones. The severity of a text is its expected grade.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortcast.llm.rows import WORDS, append_columns

#: Words are hashed to this many features.
FEATURES = 1 << 18


@dataclass(frozen=True)
class SeverityModel:
    weights: np.ndarray  # FEATURES numbers, most of them 0
    thresholds: np.ndarray  # one fewer than grades, ascending


def word_features(text: bytes) -> np.ndarray:
    """The features of a text: one for each distinct word, in order."""
    hashed = {xxhash.xxh3_64_intdigest(w) % FEATURES for w in set(text.translate(WORDS).split())}
    return np.array(sorted(hashed), np.int32)


def _totals(keys: np.ndarray, values: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Sum of ``values[at]`` for each key, in blocks, so that no copy as long as the data is made."""
    total, block = np.zeros(size), 1 << 20
    for i in range(0, len(keys), block):
        total += np.bincount(keys[i : i + block], values[at[i : i + block]], size)
    return total


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(
    rows: list[np.ndarray], grades: np.ndarray, penalty: float = 0.11, least_texts: int = 5, rounds: int = 300
) -> SeverityModel:
    """Weights and thresholds of highest likelihood, less a charge on the sum of the weights' sizes,
    which leaves most words without a weight. The charge is ``penalty`` over the square root of
    the number of texts, as chance differences between words shrink.

    ``rows`` are the features of each text, ``grades`` whole numbers from 0 without gaps.
    Features of fewer than ``least_texts`` texts get no weight.
    """
    top = int(grades.max(initial=0))
    if top == 0:
        return SeverityModel(np.zeros(FEATURES, np.float32), np.full(1, 30.0))
    charge = penalty / np.sqrt(len(rows))
    lengths = np.array([len(r) for r in rows])
    column = np.concatenate(rows)
    used = np.flatnonzero(np.bincount(column, minlength=FEATURES) >= least_texts)
    place = np.full(FEATURES, -1, np.int32)
    place[used] = np.arange(len(used))
    column = place[column]
    text = np.repeat(np.arange(len(rows), dtype=np.int32), lengths)[column >= 0]
    column = column[column >= 0]

    above = np.array([(grades > j).mean() for j in range(top)])
    # thresholds as the first one and the logarithms of the gaps after it, so they stay in order
    start = -np.log(above / (1 - above))
    params = np.concatenate([np.zeros(len(used)), start[:1], np.log(np.maximum(np.diff(start), 0.05))])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    one = np.arange(len(rows))
    for turn in range(1, rounds + 1):
        w, t = params[: len(used)], params[len(used) :]
        thresholds = np.cumsum(np.concatenate([t[:1], np.exp(t[1:])]))
        score = _totals(text, w, column, len(rows))
        below = np.hstack([np.zeros((len(rows), 1)), _sigmoid(thresholds - score[:, None]), np.ones((len(rows), 1))])
        high, low = below[one, grades + 1], below[one, grades]
        chance = np.maximum(high - low, 1e-9)
        slope = (high + low - 1) / len(rows)
        grad_t = np.array(
            [
                ((below[:, j + 1] * (1 - below[:, j + 1]) / chance) * ((grades == j).astype(float) - (grades == j + 1))).mean()
                for j in range(top)
            ]
        )
        later = np.cumsum(grad_t[::-1])[::-1]
        gradient = np.concatenate(
            [_totals(column, slope, text, len(used)), later[:1], later[1:] * np.exp(t[1:])]
        )
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        step = 0.1 / (np.sqrt(square / (1 - 0.99**turn)) + 1e-4)
        params = params + step * mean / (1 - 0.9**turn)
        w = params[: len(used)]
        params[: len(used)] = np.sign(w) * np.maximum(np.abs(w) - step[: len(used)] * charge, 0)
    weights = np.zeros(FEATURES, np.float32)
    weights[used] = params[: len(used)]
    t = params[len(used) :]
    return SeverityModel(weights, np.cumsum(np.concatenate([t[:1], np.exp(t[1:])])))


def grades_of(rows: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Grades 0, 1 and 2 from yes/no labels: toxic texts that a first fit to the labels scores
    above the median of all toxic texts with toxic words are severe."""
    first = fit(rows, toxic)
    scores = np.array([first.weights[r].sum() for r in rows])
    worded = scores[(toxic > 0) & (scores > 0)]
    return toxic + ((toxic > 0) & (scores > np.median(worded))) if len(worded) else toxic


def train(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", toxic_col: str = "toxic", max_rows: int = 20_000
) -> SeverityModel:
    """Fit to at most ``max_rows`` labelled documents, drawn by a hash of their ids.

    Labels and texts that are null are left out. The drawn ids are few enough to be sent to every
    task, so the documents are scanned, not shuffled; only their features reach the driver.
    """
    drawn = (
        labels.select(F.col(id_col).alias("id"), F.col(toxic_col).cast("int").alias("toxic")).dropna()
        .orderBy(F.xxhash64("id"), "id", "toxic").limit(max_rows)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna().join(F.broadcast(drawn), "id")
    fields = T.StructType([T.StructField("features", T.ArrayType(T.IntegerType()))])
    found = append_columns(texts, "text", fields, lambda: lambda t: [[word_features(x) for x in t]], ["id", "toxic"]).toPandas()
    found = found.sort_values(["id", "toxic"], kind="stable")
    rows, toxic = [np.asarray(r, np.int32) for r in found["features"]], found["toxic"].clip(0, 1).to_numpy(int)
    return fit(rows, grades_of(rows, toxic)) if len(rows) else SeverityModel(np.zeros(FEATURES, np.float32), np.full(1, 30.0))


def rate(docs: DataFrame, model: SeverityModel, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``severity``, ``p_toxic``, ``toxic`` and ``grade``.

    ``severity`` is the expected grade, ``p_toxic`` the chance of any grade above 0, ``toxic``
    whether that is at least one half, and ``grade`` the most likely one. Null and empty texts
    are rated as texts without known words.
    """
    fields = T.StructType(
        [
            T.StructField("severity", T.DoubleType()),
            T.StructField("p_toxic", T.DoubleType()),
            T.StructField("toxic", T.BooleanType()),
            T.StructField("grade", T.IntegerType()),
        ]
    )

    def start():
        def step(texts):
            scores = np.array([model.weights[word_features(t or b"")].sum(dtype=float) for t in texts])
            above = _sigmoid(scores.reshape(-1, 1) - model.thresholds)
            chances = -np.diff(np.hstack([np.ones((len(scores), 1)), above, np.zeros((len(scores), 1))]), axis=1)
            return above.sum(axis=1), above[:, 0], above[:, 0] >= 0.5, chances.argmax(axis=1).astype(np.int32)

        return step

    return append_columns(docs, text_col, fields, start, keep)
