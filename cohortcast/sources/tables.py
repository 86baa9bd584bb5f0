"""Reading the source tables with declared column types.

A table location is a folder holding one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of part files), or, without a slash in it, the name of a database in the
session's catalog. Callers that keep their tables elsewhere can build a ``Sources`` from any DataFrames with the declared columns, for example from ``spark.table``
or a JDBC read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortcast import schemas

_WIDENS_TO_LONG = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


class SchemaError(ValueError):
    """A source table lacks a declared column or holds it in a type that cannot be read as declared."""


def table_path(location: str, table: str) -> str:
    return f"{location.rstrip('/')}/{table}.parquet"


def conform(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Check ``df`` against ``schema`` and select the declared columns in their declared types.

    Extra columns are dropped from the result only; row values are never changed. Integral
    columns may be stored narrower than declared; anything else must match exactly.
    """
    found = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in found:
            raise SchemaError(f"table {table}: column {field.name} is missing")
        have = found[field.name]
        if have != field.dataType and not (
            isinstance(field.dataType, T.LongType) and isinstance(have, _WIDENS_TO_LONG)
        ):
            raise SchemaError(
                f"table {table}: column {field.name} is {have.simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
        cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def delivered_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """A table with every column it was delivered with."""
    return spark.read.parquet(table_path(location, table)) if "/" in location else spark.table(f"`{location}`.{table}")


def read_table(spark: SparkSession, location: str, table: str, schema: T.StructType) -> DataFrame:
    """Read one table and validate it against its declared schema."""
    return conform(delivered_table(spark, location, table), schema, table)


@dataclass(frozen=True)
class Sources:
    """The five tables an audience is built from."""

    contacts: DataFrame
    subscribers: DataFrame
    order_lines: DataFrame
    subscription_orders: DataFrame
    hard_bounces: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in schemas.SOURCE_SCHEMAS}


def load_sources(spark: SparkSession, location: str) -> Sources:
    """Read and validate contacts, subscribers, order lines, orders and hard bounces."""
    return Sources(**{t: read_table(spark, location, t, s) for t, s in schemas.SOURCE_SCHEMAS.items()})


def load_source_tables(spark: SparkSession, names: dict[str, str]) -> Sources:
    """The five source tables by name in the session's catalog, so that their bucketing and
    partitioning are used; ``names`` maps each source to its table, for example
    ``{"contacts": "crm.contacts", ...}``."""
    return Sources(**{t: conform(spark.table(names[t]), s, names[t]) for t, s in schemas.SOURCE_SCHEMAS.items()})


def load_bounce_feed(spark: SparkSession, location: str) -> DataFrame:
    """Hard bounces with the time each was reported."""
    return read_table(spark, location, "hard_bounces", schemas.HARD_BOUNCES_FEED)


def load_ledger(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "run_ledger", schemas.RUN_LEDGER)


def load_seeds(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "seed_recipients", schemas.SEED_RECIPIENTS)


def source_counts(sources: Sources) -> DataFrame:
    """One row per validated source table with its row count, repeats included."""
    counts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name, df in sources.tables().items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
