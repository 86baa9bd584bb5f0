"""The run ledger as several jobs keep it: each writes only the rows of its own runs."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortcast import catalog as cat
from cohortcast import schemas
from cohortcast.operators.ledger import upsert_ledger
from cohortcast.sources.warehouse import Database, OutputTable

_STORED = T.StructType([*schemas.RUN_LEDGER.fields, T.StructField("entry", T.StringType(), True)])
# The partition of the ledger as it was taken over; every job that records a run gets one of its own.
_TAKEN_OVER = "taken-over"


def later_entries(recorded: DataFrame, given: DataFrame) -> DataFrame:
    """Per job name, the rows of whichever ledger has its latest run; of ``recorded`` if both do."""
    rows = recorded.withColumn("_own", F.lit(1)).unionByName(given.withColumn("_own", F.lit(0)))
    latest = F.max(F.struct("last_run_at", "_own")).over(Window.partitionBy("job_name"))
    return rows.withColumn("_latest", latest).where("_own = _latest._own").drop("_own", "_latest")


class RunLedger:
    """The ledger in ``database``, one partition per job, so that jobs that end at the same time
    don't overwrite each other's entries.

    A ``given`` ledger, kept elsewhere, is read along: for each job the ledger with the later run
    counts, so loads that are recorded there are seen every day.
    """

    def __init__(self, database: Database, given: DataFrame | None = None):
        self.table = OutputTable(database, "run_ledger", _STORED, keys=("entry",))
        self.given = given

    def take_over(self, ledger: DataFrame, again: bool = False) -> None:
        """Start with the rows of ``ledger``; if a ledger is already kept here, only with ``again``."""
        if again or not self.table.exists():
            self.table.write(ledger.withColumn("entry", F.lit(_TAKEN_OVER)), [(_TAKEN_OVER,)])

    def read(self) -> DataFrame:
        """The whole ledger. Raises if files of a recorded run are gone: without them the run would
        seem never to have happened, and its mails would be sent again."""
        stored = self.table.read()
        if self.table.exists():
            entries = {r[0] for r in self.table.spark.sql(f"SHOW PARTITIONS {self.table.sql_name}").collect()}
            found = {f"entry={r[0]}" for r in stored.select("entry").distinct().collect()}
            if lost := entries - found - {f"entry={_TAKEN_OVER}"}:
                raise LookupError(f"files of the run ledger are gone: {sorted(lost)}")
        own = stored.where(F.col("entry") != _TAKEN_OVER).drop("entry")
        before = stored.where(F.col("entry") == _TAKEN_OVER).drop("entry")
        names = own.select(F.col("job_name").alias("_job")).distinct()
        recorded = own.unionByName(before.join(names, F.col("job_name").eqNullSafe(F.col("_job")), "left_anti"))
        return recorded if self.given is None else later_entries(recorded, self.given)

    def record(self, start: dt.datetime, end: dt.datetime, job_name: str = cat.WELCOME_JOB, **labels: str) -> None:
        """Enter a finished run of ``job_name``; ``labels`` are those of ``upsert_ledger``."""
        known = self.read().where(F.col("job_name") == job_name)
        entry = hashlib.md5(job_name.encode()).hexdigest()
        rows = upsert_ledger(known, start, end, job_name, **labels).withColumn("entry", F.lit(entry))
        self.table.write(rows, [(entry,)])
