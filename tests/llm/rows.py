"""Small document tables with the odd rows that every operator has to take."""

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: list[str | None], langs: list[str | None] | None = None) -> DataFrame:
    langs = langs or [None] * len(texts)
    rows = [(i, t, lang, "web", len(t or "")) for i, (t, lang) in enumerate(zip(texts, langs))]
    return spark.createDataFrame(rows, SCHEMA)


def with_odd_rows(docs: DataFrame) -> DataFrame:
    """Adds a null text, an empty and a blank one, a repeated row, a null id, and columns named like results."""
    spark = docs.sparkSession
    first = docs.orderBy("doc_id").first()
    rows = [(900, None, None, None, None), (901, "", "en", "web", 0), (902, " \t\n", "en", "web", 3), tuple(first), (None, "no id here", None, None, 10)]
    more = docs.unionAll(spark.createDataFrame(rows, SCHEMA))
    return more.selectExpr("*", "'x' AS score", "'x' AS n_words", "'x' AS id", "'x' AS fingerprint", "'x' AS hits", "'x' AS removed")
