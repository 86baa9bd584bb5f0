"""Where jobs keep what they write when the caller names no folder.

Outputs and lineage cuts go under the shared folder the cluster names in
``spark.checkpoint.dir`` (or the context's checkpoint folder), so every executor sees them and
they survive the loss of any one machine. Where none is named, a session that runs in this one
process gets a folder of its own; a cluster has to name one.
"""

from __future__ import annotations

import datetime as dt
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        try:
            context = spark.sparkContext
            folder = context.getCheckpointDir()
            if not folder and re.fullmatch(r"local(\[.*\])?", context.master):
                context.setCheckpointDir(tempfile.mkdtemp(prefix="cohortcast-"))
                folder = context.getCheckpointDir()
        except Exception:  # a remote session has no local SparkContext to ask
            folder = None
    if not folder:
        raise RuntimeError("no shared folder: set spark.checkpoint.dir or pass an output location")
    return folder.rstrip("/")


def new_output(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one invocation of ``job`` under the shared folder."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_folder(spark)}/cohortcast/{job}-{stamp}-{uuid.uuid4().hex[:8]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder under the shared folder and return a reader of it.

    Used where one intermediate result feeds several readers: it is computed a single time,
    the readers scan the stored copy, and its lineage is cut, so a lost executor re-reads
    files instead of re-running the plan.
    """
    path = new_output(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
