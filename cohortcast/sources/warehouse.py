"""Output tables in the session's catalog, whose writes replace earlier rows without deleting files.

Every write goes to a folder of its own and is seen only once the catalog points there: Spark's
catalog says which rows are current, and a write that stops part way changes nothing. A table
with keys is partitioned by them, and each partition points at the folder that wrote it last, so
replacing a run date touches no other date and readers list only the partitions they ask for.

Names last as long as the catalog does. Jobs that run in processes of their own need a lasting
one, such as a Hive metastore; ``cohortcast.session.build_session`` asks for it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortcast.sources.local import local_frame
from cohortcast.sources.partitions import share, task_count


def _text(value: str) -> str:
    """``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _name(value: str) -> str:
    return "`" + value.replace("`", "``") + "`"


def _literal(value) -> str:
    if isinstance(value, dt.date):
        return f"DATE'{value.isoformat()}'"
    return _text(value) if isinstance(value, str) else str(value)


def _folder_name(key: str, value) -> str:
    """The folder that Spark's writer makes for a partition value."""
    escaped = re.sub(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", str(value))
    return f"{key}={escaped}"


class Database:
    """Where a job's tables are: a database of the catalog, by name, or a folder of its own.

    ``output`` with a slash is a folder; its database is named after it and made at the first write.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output.rstrip("/")
        self.is_folder = "/" in output
        self.name = f"cohortcast_{hashlib.md5(self.output.encode()).hexdigest()[:16]}" if self.is_folder else output

    def folder(self) -> str:
        """The database's folder; makes the database if it is missing."""
        place = f" LOCATION {_text(self.output)}" if self.is_folder else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_name(self.name)}{place}")
        return self.output if self.is_folder else self.spark.catalog.getDatabase(self.name).locationUri.rstrip("/")

    def table(self, name: str) -> str:
        return f"{_name(self.name)}.{_name(name)}"

    def has(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.table(name))

    def new_folder(self, name: str) -> str:
        """An unused folder for one write of the table ``name``."""
        stamp = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        return f"{self.folder()}/{name}/{stamp}"


class OutputTable:
    """A table of ``database`` with the columns of ``schema``, partitioned by ``keys`` if it has any."""

    def __init__(
        self,
        database: Database,
        name: str,
        schema: T.StructType,
        keys: Sequence[str] = (),
        fmt: str = "parquet",
        options: dict[str, str] | None = None,
    ):
        self.database, self.name, self.schema, self.keys = database, name, schema, tuple(keys)
        self.fmt, self.options = fmt, dict(options or {})
        self.spark = database.spark
        self.sql_name = database.table(name)

    def exists(self) -> bool:
        """Whether anything was ever published here."""
        return self.database.has(self.name)

    def read(self) -> DataFrame:
        """The current rows, as the catalog knows them when they are read; none before the first write."""
        if not self.exists():
            return local_frame(self.spark, [], self.schema)
        return self.spark.table(self.sql_name).select(*[_name(f.name) for f in self.schema.fields])

    def read_folder(self, folder: str) -> DataFrame:
        """The rows of one write, whatever is published later."""
        rows = self.spark.read.schema(self.schema).options(**self.options).format(self.fmt).load(folder)
        return rows.select(*[_name(f.name) for f in self.schema.fields])  # the reader puts keys last

    def write(
        self,
        df: DataFrame,
        slots: Sequence[tuple] = (),
        spread: Sequence | None = None,
        only: bool = False,
        sizes: dict | None = None,
    ) -> str:
        """Replace the partitions ``slots`` (tuples of key values; the whole table without keys) by
        the rows of ``df``, which may hold no others. Returns the folder written.

        Slots without rows become empty. With ``only``, other partitions that share a slot's first
        key go as well. ``spread`` (column names or expressions) puts equal rows in one task, for
        one file per folder; otherwise rows are balanced, so that a slot with an outsized share of
        them is split. A task sorts its rows by slot, and balancing gives it Spark's advisory size,
        which takes many times that in memory. Large writes therefore name the ``sizes`` of their
        slots (rows by value of the first key, or numbers in proportion), which bound a task's rows.
        """
        folder = self.database.new_folder(self.name)
        rows = df.select(*[_name(f.name) for f in self.schema.fields])
        if spread:
            rows = rows.repartition(*spread)
        elif sizes:
            rows = share(rows, self.keys[0], sizes)
        elif self.keys:
            rows = rows.hint("rebalance", *self.keys)
        rows.write.options(**self.options).format(self.fmt).partitionBy(*self.keys).save(folder)
        self._create(folder)
        if self.keys:
            self._point(folder, list(dict.fromkeys(slots)), only)
        else:
            self.spark.sql(f"ALTER TABLE {self.sql_name} SET LOCATION {_text(folder)}")
        self.spark.catalog.refreshTable(self.sql_name)
        return folder

    def _create(self, folder: str) -> None:
        columns = ", ".join(f"{_name(f.name)} {f.dataType.simpleString()}" for f in self.schema.fields)
        options = ", ".join(f"{_text(k)} {_text(v)}" for k, v in self.options.items())
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.sql_name} ({columns}) USING {self.fmt}"
            + (f" OPTIONS ({options})" if options else "")
            + (f" PARTITIONED BY ({', '.join(map(_name, self.keys))})" if self.keys else "")
            + f" LOCATION {_text(folder)}"
        )

    def _point(self, folder: str, slots: list[tuple], only: bool) -> None:
        def spec(slot: tuple) -> str:
            return f"PARTITION ({', '.join(f'{_name(k)} = {_literal(v)}' for k, v in zip(self.keys, slot))})"

        def path(slot: tuple) -> str:
            return "/".join(_folder_name(k, v) for k, v in zip(self.keys, slot))

        if not slots:
            return
        new = " ".join(f"{spec(s)} LOCATION {_text(f'{folder}/{path(s)}')}" for s in slots)
        try:
            self.spark.sql(f"ALTER TABLE {self.sql_name} ADD {new}")
        except AnalysisException as e:
            if e.getCondition() != "PARTITIONS_ALREADY_EXIST":
                raise
            self.spark.sql(f"ALTER TABLE {self.sql_name} ADD IF NOT EXISTS {new}")
            for s in slots:
                self.spark.sql(f"ALTER TABLE {self.sql_name} {spec(s)} SET LOCATION {_text(f'{folder}/{path(s)}')}")
        if only and len(self.keys) > 1:
            named = {path(s) for s in slots}
            for first in dict.fromkeys(s[:1] for s in slots):
                for (have,) in self.spark.sql(f"SHOW PARTITIONS {self.sql_name} {spec(first)}").collect():
                    if have not in named:
                        values = [part.split("=", 1)[1] for part in have.split("/")]
                        unescaped = [re.sub("%([0-9A-F]{2})", lambda m: chr(int(m[1], 16)), v) for v in values]
                        self.spark.sql(f"ALTER TABLE {self.sql_name} DROP IF EXISTS {spec(tuple(unescaped))}")


def replace_tables(database: Database, tables: dict[str, DataFrame], buckets: dict[str, tuple[int, str]]) -> None:
    """Make each of ``tables`` the table of its name in ``database``.

    All are written, each to a new table, before the first name changes: names are views of the
    newest table, so a load that stops part way shows in none of them. ``buckets`` gives the number
    of buckets and the column that a table is bucketed by, which joins on that column then use.
    Several tasks write a bucket where the session has more shuffle partitions than buckets.
    """
    made = {}
    for name, df in tables.items():
        folder = database.new_folder(name)
        made[name] = f"{name}_{folder.rsplit('/', 1)[1].replace('-', '_')}"
        n, column = buckets[name]
        writers = n * -(-task_count(df) // n)  # a multiple, so that no task has rows of two buckets
        df.repartition(writers, column).write.bucketBy(n, column).option("path", folder).saveAsTable(database.table(made[name]))
    for name, table in made.items():
        database.spark.sql(f"CREATE OR REPLACE VIEW {database.table(name)} AS SELECT * FROM {database.table(table)}")
        database.spark.catalog.refreshTable(database.table(name))
