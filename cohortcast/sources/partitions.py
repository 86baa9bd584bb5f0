"""How many tasks share the rows of a large step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What a task gets to sort and write where the sizes of the table's slots are known.
ROWS_PER_TASK = 100_000


def task_count(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, *by: str) -> DataFrame:
    """``df`` with equal values of ``by`` in one task, over all of the session's shuffle partitions.

    Spark merges the partitions of its own shuffles until there are hardly more of them than
    cores, so what a task sorts and counts grows with the tables. It leaves a given number alone,
    also for what is joined to these rows.
    """
    return df.repartition(task_count(df), *by)


def share(df: DataFrame, key: str, sizes: dict) -> DataFrame:
    """``df`` over as many tasks as its rows fill, with ``ROWS_PER_TASK`` each.

    ``sizes`` has the number of rows of each value of ``key``, or numbers in proportion. The values
    follow one another over the tasks: a task has rows of few of them, and a large one is split.
    """
    places, start = [], 0
    for value, size in sorted(sizes.items()):
        places += [F.lit(value), F.struct(F.lit(start).cast("long").alias("start"), F.lit(size).cast("long").alias("size"))]
        start += size
    place = F.create_map(*places)[F.col(key)]
    row = place["start"] + F.pmod(F.xxhash64(*df.columns), place["size"])
    return df.repartitionById(-(-start // ROWS_PER_TASK), F.floor(row / ROWS_PER_TASK).cast("int"))
