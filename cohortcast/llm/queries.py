"""The subpackage's operators over the tables of a folder, each as (session, folder) -> rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.llm import benchmark_overlap, byte_bpe, compression, language_mix, license_notices, main_text, nearest, repeated_passages, severity, simhash, whitening
from cohortcast.sources.locations import materialize
from cohortcast.sources.tables import table_path


def _table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(location, name))


def near_duplicate_groups(spark: SparkSession, location: str) -> DataFrame:
    """Every document with its fingerprint of three-word shingles and its near-duplicate group."""
    return simhash.near_duplicates(_table(spark, location, "documents"), shingle_words=3, distance=3)


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Language of every document, by a model of the labelled documents that are not held out."""
    docs = _table(spark, location, "documents").withColumn("held_out", language_mix.held_out(F.col("doc_id")))
    model = language_mix.train(docs.where("not held_out"))
    return language_mix.identify(docs, model, keep=["doc_id", "held_out"])


def repeated_passage_removal(spark: SparkSession, location: str) -> DataFrame:
    """How much of every document earlier documents have, and a digest of the words that stay."""
    docs = _table(spark, location, "documents").select("doc_id", "text")
    cut = repeated_passages.remove_repeated_passages(docs, size=50)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"), "removed")


def benchmark_overlap_of_documents(spark: SparkSession, location: str) -> DataFrame:
    """Which benchmark items every document quotes, and how many of its words they cover."""
    docs, items = _table(spark, location, "documents"), _table(spark, location, "benchmark")
    found = benchmark_overlap.find_items(docs, items, size=10, keep=["doc_id"])
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["first"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def document_tokens(spark: SparkSession, location: str, tokenizers: str | None = None) -> DataFrame:
    """Number and digest of every document's tokens, and of the text they decode to.

    ``tokenizers`` is the folder of tokenizer files; it defaults to TOKENIZER_DIR.
    """
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return byte_bpe.token_digests(_table(spark, location, "documents"), file, keep=["doc_id"])


def document_licenses(spark: SparkSession, location: str) -> DataFrame:
    """Licence names in every document, where they stand, and licences its notices point to."""
    found = license_notices.find_notices(_table(spark, location, "documents"), keep=["doc_id"])
    base, own = F.col("phrases.label"), F.col("notices.label")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first_word").alias("first_word"),
        F.array_max("phrases.first_word").alias("last_word"),
        F.concat_ws(",", F.array_sort(F.array_distinct(base))).alias("base_labels"),
        F.concat_ws(",", F.array_sort(F.array_union(base, own))).alias("labels"),
        "score",
        "notices",
    )


def nearest_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """The five nearest rows of every fiftieth embedding."""
    vectors = _table(spark, location, "embeddings").select("vec_id", "embedding")
    return nearest.nearest(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def document_severity(spark: SparkSession, location: str) -> DataFrame:
    """Expected severity of toxic language in every document, by a model of the labelled ones."""
    docs = _table(spark, location, "documents").select("doc_id", "text")
    model = severity.train(docs, _table(spark, location, "labels"))
    return severity.rate(docs, model, keep=["doc_id"])


def page_main_text(spark: SparkSession, location: str) -> DataFrame:
    """The main text of every page, by a model of the pages that mark up their article."""
    pages = _table(spark, location, "pages")
    return main_text.extract_main_text(pages, main_text.train(pages), keep=["page_id", "url"])


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Word and line counts of every document, and whether the quality rules keep it. What
    compression is usual comes from the documents rated good."""
    measured = materialize(compression.measure(_table(spark, location, "documents"), keep=["doc_id"]), "text-measures")
    good = _table(spark, location, "labels").where("quality = 1").select("doc_id").distinct()
    bands = compression.fit_bands(measured.join(good, "doc_id", "left_semi"))
    return compression.judge(measured, bands).drop("length_class")


def whitened_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """Every embedding's value on each of up to sixteen whitened components."""
    gridded = whitening.on_grid(_table(spark, location, "embeddings").select("vec_id", "embedding")).drop("embedding")
    model = whitening.fit(gridded)
    if model is None:
        return gridded.selectExpr(
            "vec_id", "0 AS component", "0L AS n", "0L AS deviation", "0D AS whitened", "0D AS explained", "0D AS identity_error"
        ).where("false")
    shares = F.array(*[F.lit(float(x)) for x in model.explained]).cast("array<double>")
    rows = whitening.whiten(gridded, model).select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("i") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").cast("long").alias("deviation"),
        "whitened",
        F.get(shares, F.col("i")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
