import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortcast.llm import benchmark_overlap, byte_bpe, language_mix, license_notices, severity
from tests.conftest import data_root
from tests.llm.rows import documents, with_odd_rows

DRAW = random.Random(5)
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def table(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "documents.parquet"))


def test_languages_of_held_out_documents(table):
    docs = table.withColumn("held_out", language_mix.held_out(F.col("doc_id")))
    model = language_mix.train(docs.where("not held_out"))
    found = language_mix.identify(docs.where("held_out"), model)
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    texts = {lang: table.where(F.col("lang") == lang).orderBy("doc_id").first()["text"][:1500] for lang in ("fr", "de")}
    mix = language_mix.infer((texts["fr"] + " " + texts["de"]).encode(), model)
    assert {model.languages[i] for i, _ in mix} == {"fr", "de"} and sum(s for _, s in mix) == pytest.approx(1, abs=0.01)


def test_languages_of_odd_rows(spark):
    docs = with_odd_rows(documents(spark, ["the cat and the dog", "le chat et le chien", "12 34 !?"], ["en", "fr", "en"]))
    model = language_mix.train(docs)
    got = {(r["doc_id"], r["lang_pred"], r["score"] > 0) for r in language_mix.identify(docs, model).collect()}
    assert {(0, "en", True), (1, "fr", True), (2, "und", False), (900, "und", False), (901, "und", False)} <= got
    nothing = language_mix.train(docs.limit(0))
    assert {r["lang_pred"] for r in language_mix.identify(docs, nothing).collect()} == {"und"}
    assert language_mix.identify(docs.limit(0), model).count() == 0


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_benchmark_items_match_all_windows(spark, block_bytes):
    stock = ["alpha", "beta", "the", "of", "é", "x1", "gamma"]
    make = lambda n: " ".join(DRAW.choice(stock) for _ in range(n))
    items = [(i, make(n)) for i, n in enumerate([0, 1, 2, 3, 4, 5, 6, 9, 12])] + [(3, "the end"), (3, "the end"), (None, "alpha"), (50, None)]
    texts = [f"{make(5)}; {DRAW.choice(items[2:9])[1].upper()}! {make(9)}" for _ in range(40)] + ["the End", "unrelated words"]
    docs = with_odd_rows(documents(spark, texts))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = benchmark_overlap.find_items(docs, benchmark, size=4, block_bytes=block_bytes).collect()
    windows: dict[tuple, set] = {}
    for item, text in items:
        w = words_of(text) if item is not None else []
        for i in range(max(1, len(w) - 3) if w else 0):
            windows.setdefault(tuple(w[i : i + 4]), set()).add(str(item))
    assert len(got) == docs.count()
    for r in got:
        w, hit, names = words_of(r["text"]), set(), set()
        for window, own in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    names |= own
        assert r["n_words"] == len(w) and r["items"] == sorted(names)
        assert {i for s in r["hits"] for i in range(s["first"], s["end"])} == hit


def test_benchmark_without_items_or_documents(spark):
    docs = documents(spark, ["some text", None])
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r["hits"] for r in benchmark_overlap.find_items(docs, none).collect()] == [[], []]
    assert benchmark_overlap.find_items(docs.limit(0), docs.selectExpr("doc_id AS item_id", "text")).count() == 0


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_tokens_equal_the_library(tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    with open(tokenizer_file) as f:
        bpe = byte_bpe.ByteBpe(f.read(), leaf=7)
    parts = ["ab", "aaaa", "-=_!", "  \n\t", "éñü漢字", "the ", "<|endoftext|>", "'s're", "0123", "\U0001f600‍", "thhe"]
    texts = ["".join(DRAW.choice(parts) * DRAW.choice([1, 1, 2, 9]) for _ in range(DRAW.randint(0, 40))) for _ in range(800)]
    texts += ["x" * 40_000, "-" * 30_001, " " * 20_000 + "x", "".join(DRAW.choice("abcdef") for _ in range(50_000))]
    for text in texts:
        ids = bpe.encode(text)
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert bpe.decode(ids) == library.decode(ids, skip_special_tokens=False) == text


def test_tokens_of_odd_rows(spark, tokenizer_file):
    docs = with_odd_rows(documents(spark, ["Some text.", "long " * 30_000]))
    got = byte_bpe.encode_texts(docs, tokenizer_file).collect()
    assert len(got) == docs.count() and all(r["exact"] or r["text"] is None for r in got)
    assert [r["n_tokens"] for r in got if r["doc_id"] in (900, 901)] == [0, 0]


def test_notices_with_edits(spark):
    texts = [
        "The MIT License, MIT license.",
        "Permision is hereby granted, free of charge, to any persn obtaining a copy",  # misspelt for the test
        "submit license fees; apache  licenses",
        "x" * 100_000 + " licensed under CC BY-SA 4.0",
    ]
    got = {r["doc_id"]: r for r in license_notices.find_notices(with_odd_rows(documents(spark, texts))).collect()}
    assert [tuple(p) for p in got[0]["phrases"]] == [("mit", 1), ("mit", 3)] and got[0]["score"] == 1
    assert [tuple(n) for n in got[1]["notices"]] == [("mit", 0, 13, 2)] and 0.9 < got[1]["score"] < 1
    assert not got[2]["phrases"] and not got[2]["notices"] and got[2]["score"] == 0
    assert [tuple(n) for n in got[3]["notices"]] == [("cc-by-sa", 1, 8, 0)] and got[3]["phrases"][0]["label"] == "cc-by"
    assert got[900]["n_words"] == got[901]["n_words"] == 0


def test_severity_on_held_out_labels(spark):
    table, labels = (spark.read.parquet(os.path.join(data_root(), "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    model = severity.train(table, labels.where("doc_id % 4 != 0"))
    found = severity.rate(table, model).join(labels.where("doc_id % 4 = 0").withColumnRenamed("toxic", "label"), "doc_id").collect()
    assert np.mean([r["label"] for r in found if r["toxic"]]) > 0.95
    assert np.mean([r["toxic"] for r in found if r["label"]]) > 0.55  # a third of the toxic texts have no toxic word
    assert len(model.thresholds) == 2 and np.all(np.diff(model.thresholds) > 0)
    assert all(0 <= r["severity"] <= 2 for r in found)


def test_severity_without_labels_and_odd_rows(spark):
    docs = with_odd_rows(documents(spark, ["mild words", "more words"]))
    model = severity.train(docs, spark.createDataFrame([(0, None), (None, 1)], "doc_id long, toxic int"))
    assert not any(r["toxic"] for r in severity.rate(docs, model).collect())
