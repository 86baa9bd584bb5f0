"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables, as multisets."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import os

import duckdb

TABLES = [
    "contacts", "subscribers", "order_lines", "subscription_orders", "hard_bounces", "run_ledger", "seed_recipients",
]


def duck(location: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(location, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=False)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df) -> collections.Counter:
    return collections.Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str) -> collections.Counter:
    rel = con.sql(sql)
    return collections.Counter(tuple(_norm(x) for x in r) for r in rel.fetchall())


def assert_same(df, location: str, sql: str, show: int = 5, may_be_empty: bool = False) -> int:
    got = spark_rows(df)
    want = duck_rows(duck(location), sql)
    if got != want:
        extra = list((got - want).items())[:show]
        missing = list((want - got).items())[:show]
        raise AssertionError(
            f"spark {sum(got.values())} rows, duckdb {sum(want.values())} rows\n"
            f"only in spark: {extra}\nonly in duckdb: {missing}"
        )
    assert got or may_be_empty, "no rows on either side, so nothing was compared"
    return sum(got.values())
