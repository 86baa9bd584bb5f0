"""Small driver-side tables (rule rows, run dates, job names) as local relations.

Built from Arrow, they stay in the plan as literal rows: Spark broadcasts them without
launching a job, and the optimizer can fold them into the queries that use them.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def local_frame(spark: SparkSession, rows: list[tuple], schema: T.StructType | str) -> DataFrame:
    """A DataFrame of ``rows`` with ``schema``, held in the plan as a local relation."""
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    arrow_schema = to_arrow_schema(schema, timestamp_utc=False, prefers_large_types=False)
    names = schema.fieldNames()
    table = pa.Table.from_pylist([dict(zip(names, r)) for r in rows], schema=arrow_schema)
    return spark.createDataFrame(table, schema)
