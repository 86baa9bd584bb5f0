"""Conversation trees, compression bands and whitening against slow versions over small tables. All texts are made up."""

import collections
import hashlib
import os
import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortcast.llm import compression, queries, whitening
from cohortcast.llm.turn_trie import prefix_tree, sequences
from tests.llm.rows import documents, with_odd_rows


def slow_tree(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = collections.defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = collections.Counter(p[:-1] for p in members if p)
    leaves, saved = collections.Counter(), collections.Counter()
    for p, cs in members.items():
        n_words = len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) if p else 0
        for d in range(len(p) + 1):
            leaves[p[:d]] += not children[p]
            saved[p[:d]] += (len(cs) - 1) * n_words
    ends = {p: ",".join(str(c) for c in sorted(cs) if len(conversations[c]) == len(p)) for p, cs in members.items()}
    return {
        (min(cs), len(p), min(members[p[:-1]]) if p else None, len(cs), children[p], leaves[p], saved[p], hashlib.sha256(ends[p].encode()).hexdigest())
        for p, cs in members.items()
    }


@pytest.fixture
def many_ranges(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_tree_equals_a_slow_one(spark, many_ranges):
    draw = random.Random(5)
    texts = ["", "yes", "no thanks", " a\tb\n", "ä é", "yes"]
    conversations = {c: [(draw.choice(["user", ""]), draw.choice(texts)) for _ in range(draw.choice([1, 2, 3, 5, 9]))] for c in range(200)}
    conversations |= {1000 + c: [("user", "same")] * 3 for c in range(50)} | {2000: [("user", "long")] * 300}
    rows = [(c, None if i == 0 else i, role or None, text or None, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, saved string")
    got = [tuple(r) for r in prefix_tree(sequences(table)).collect()]
    assert len(got) == len(set(got)) and set(got) == slow_tree(conversations)


def test_tree_of_turnless_conversations_and_of_none(spark):
    table = spark.createDataFrame([(7, 1, "user", "hi")], "conv_id long, turn long, role string, text string")
    turnless = sequences(table).select("conv_id", F.slice("turns", 1, 0).alias("turns"))
    assert [r["depth"] for r in prefix_tree(turnless).collect()] == [0]
    assert prefix_tree(sequences(table.limit(0))).isEmpty()


def slow_measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    often = collections.Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_measures_equal_slow_ones(spark):
    draw = random.Random(1)
    texts = [" ".join(draw.choices(["a", "bé", "#c", "d|\n", "\n", " ", "e\x0b"], k=draw.randrange(60))) for _ in range(80)] + ["x y z x y z " * 9]
    docs = with_odd_rows(documents(spark, texts))
    rows = compression.measure(docs, keep=["text"]).collect()
    assert len(rows) == docs.count()
    assert all(tuple(r[name] for name in compression.MEASURES.names[:5]) == slow_measures(r["text"]) for r in rows)


def prose(draw: random.Random, n: int) -> str:
    words = ["".join(draw.choices("etaoinshrdlucmfwypvbgk", k=draw.randint(2, 9))) for _ in range(400)]
    return " ".join(draw.choices(words, k=n))


def test_bands_keep_prose_and_reject_what_compresses_unusually(spark):
    draw = random.Random(2)
    good = [prose(draw, n) for n in range(60, 1200, 4)]
    bands = compression.fit_bands(compression.measure(documents(spark, good)))
    numbered = " ".join(f"item{i} price{i} unit" for i in range(400))  # no window repeats, yet it is a form
    noise = " ".join("".join(chr(draw.randrange(0x4E00, 0x9FFF)) for _ in range(8)) for _ in range(200))
    late = prose(draw, 1500) + " " + numbered[:6000]  # only chunks show the form at its end
    docs = documents(spark, [*(prose(draw, n) for n in range(100, 1000, 100)), numbered, noise, late, "short", None])
    got = {r["doc_id"]: r for r in compression.judge(compression.measure(docs), bands).collect()}
    assert all(got[i]["kept"] for i in range(9))
    assert [got[i]["compression"] for i in (9, 10, 11)] == ["repetitive", "incompressible", "repetitive"]
    assert got[12]["base_failed"] and got[13]["base_failed"] and not got[13]["kept"]
    unrated = compression.fit_bands(compression.measure(documents(spark, [])))
    assert all(r["kept"] for r in compression.judge(compression.measure(docs.where("doc_id < 9")), unrated).collect())


def whitened(spark, vectors, tmp_path):
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    return queries.whitened_embeddings(spark, str(tmp_path)).collect()


def test_whitening_equals_a_plain_eigendecomposition(spark, tmp_path):
    draw = np.random.default_rng(3)
    vectors = (draw.standard_normal((300, 20)) @ draw.standard_normal((20, 20)) / 4).tolist()
    odd = [None, [], [1.0] * 19 + [None], [float("nan")] * 20, [float("inf")] * 20]
    rows = whitened(spark, vectors + [vectors[0]] * 40 + odd, tmp_path)
    x = np.floor(64 * np.array(vectors)).astype(int) + 1_000_000
    n, mean = len(x), x.mean(axis=0)
    values, components = np.linalg.eigh(np.cov(x.T, bias=True))
    got = np.zeros((340, 16))
    for r in rows:
        got[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["n"] == n and r["identity_error"] < 1e-9
        assert r["explained"] == pytest.approx(values[-r["component"]] / values.sum(), rel=1e-9)
    assert len(rows) == 340 * 16
    want = (x - mean) @ components[:, ::-1][:, :16] / np.sqrt(values[::-1][:16])
    signs = np.sign((got[:n] * want).sum(axis=0))
    assert np.abs(got[:n] * signs - want).max() < 1e-8 and np.abs(got[n:] - got[0]).max() < 1e-12
    exact = {i: int(((n * v.astype(object) - x.astype(object).sum(axis=0)) ** 2).sum()) for i, v in enumerate(x)}
    assert all(r["deviation"] == exact[r["vec_id"]] for r in rows if r["vec_id"] < n)


def test_whitening_with_equal_few_or_no_variances(spark, tmp_path):
    cross = [[1.0, 0.0, 0.0], [-1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, -1.0, 0.0]]  # two equal variances and one of none
    rows = whitened(spark, cross, tmp_path / "cross")
    assert {r["component"] for r in rows} == {1, 2} and rows[0]["identity_error"] < 1e-9
    assert whitened(spark, [[1.0, 2.0]] * 3, tmp_path / "same") == [] == whitened(spark, [None], tmp_path / "none")


def exact_determinant(m):
    """By expansion along the first row, in whole numbers: floats round the last digits of large coefficients."""
    return 1 if not len(m) else sum((-1) ** j * m[0, j] * exact_determinant(np.delete(m[1:], j, axis=1)) for j in range(len(m)))


@pytest.mark.parametrize("size", [1, 2, 7])
def test_exact_polynomials(spark, size):
    draw = np.random.default_rng(size)
    a = draw.integers(-9, 9, (size, size + 1))
    matrix = (a @ a.T).astype(object)
    found = whitening.characteristic_polynomial(spark, matrix)
    assert found == [(-1) ** k * sum(exact_determinant(matrix[np.ix_(c, c)]) for c in combinations(range(size), k)) for k in range(size + 1)]


def test_quality_of_whole_tables(spark, odd):
    rows = queries.document_quality(spark, odd).collect()
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(os.path.join(odd, "documents.parquet")).collect()}
    assert len(rows) >= len(texts) > 0
    for r in rows:
        n, *_, again = want = slow_measures(texts[r["doc_id"]])
        assert tuple(r[name] for name in compression.MEASURES.names[:5]) == want
        assert r["base_failed"] == (n < 50 or 100 * again > 50 * n) and not (r["base_failed"] and r["kept"])
