"""Session settings the plans are designed around.

Adaptive execution re-plans joins once the real sizes are known (broadcasting a side only
after measuring it), coalesces small shuffle partitions and splits skewed ones; runtime bloom
filters cut the large scans to the keys a small join side holds. Partition sizes keep each
task's input and shuffle blocks well inside executor memory.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def recommended_conf(shuffle_partitions: int = 2000, advisory_partition: str = "256m") -> dict[str, str]:
    """Settings for large runs. ``shuffle_partitions`` is the initial count adaptive
    execution coalesces from; size it so the largest shuffle gives partitions of about
    ``advisory_partition`` before coalescing (for example 2000 for about 500 GB shuffled)."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": advisory_partition,
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }


def build_session(app_name: str = "cohortcast", master: str | None = None, **overrides: str) -> SparkSession:
    """A session with the recommended settings; keyword overrides win (use the full key).

    Its catalog is a Hive metastore, the one that the cluster's ``hive-site.xml`` names or else one in
    the working folder, so that a job finds the tables and the ledger of earlier processes.
    """
    builder = SparkSession.builder.appName(app_name).enableHiveSupport()
    if master:
        builder = builder.master(master)
    for key, value in {**recommended_conf(), **overrides}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
