"""A text corpus made ready for training a language model, in stages.

Each stage takes the documents that the one before kept, and is written before the next reads
it, so a stage can be rerun and a lost executor costs no earlier work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.llm import benchmark_overlap, byte_bpe, language_mix, repeated_passages, simhash
from cohortcast.sources.locations import materialize
from cohortcast.sources.tables import table_path


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any text in letters; fill in the language where it is missing.

    Where no document has a language to learn from, none is filled in.
    """
    columns = docs.columns
    model = language_mix.train(docs)
    found = language_mix.identify(docs, model)
    predicted = F.nullif(F.col("lang_pred"), F.lit(language_mix.UNDETERMINED))
    kept = predicted.isNotNull() if model.languages else F.col("text").rlike(r"\p{L}")
    return found.where(kept).withColumn("lang", F.coalesce("lang", predicted)).select(columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, that with the smallest id.

    Rows are told apart by a number of their own, not by their id: a group whose ids are null or
    repeated keeps one row as well.
    """
    columns, row = docs.columns, "_row"
    docs = materialize(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    groups = simhash.near_duplicates(docs, id_col=row, shingle_words=3, distance=3)
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col(row))
    first = groups.join(docs.select(row, "doc_id"), row).groupBy("component_id").agg(F.min_by(row, order).alias(row))
    return docs.join(first, row, "left_semi").select(columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 or more words that an earlier document has; every document stays."""
    cut = repeated_passages.remove_repeated_passages(docs, size=50)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_quotes(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote ten or more consecutive words of a benchmark item, or all of a shorter one."""
    items = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return benchmark_overlap.find_items(docs, items, size=10).where("size(hits) = 0").select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, with what is needed to mix sources and languages."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return byte_bpe.encode_texts(docs, file, keep=["doc_id", "lang", "source"])


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark quotes", drop_benchmark_quotes),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stages applied to the table ``documents`` of a folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs


def pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    return run(spark, sf_dir)
