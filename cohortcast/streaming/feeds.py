"""Streaming reads of source tables and publication of streaming results.

A feed is a folder (or a single file) of Parquet files that grows as files arrive; it is read
with its declared schema, in arrival order. Results are published as tables of the catalog, so
a reader always sees a complete list and a replayed micro-batch replaces what it wrote before.
Progress lives in a checkpoint folder: a restart resumes after the last committed batch, so
rows are neither lost nor counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def read_feed(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files under ``path``; a path ending in ``*`` is a glob."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def table_feed(location: str, table: str) -> str:
    """Feed path of a table in a table location; a glob of exactly that name, because
    a single file can't be the base path of a stream but a glob can, and a folder of parts too."""
    return f"{location.rstrip('/')}/{table}.parque[t]"


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with ``availableNow`` to finish, re-raising its error."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
