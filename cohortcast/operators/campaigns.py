"""From the final audience to what the campaign service needs.

Endpoint records tagged with a batch token, CSV files per segment, an endpoint registry, the
segment definitions that select a day's batch, and the campaign state per segment. The catalog
(a few rows) is broadcast; the audience and registry stay distributed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortcast import schemas
from cohortcast.functions.clock import (
    DEFAULT_ZONE,
    iso_utc,
    local_label,
    ntz_literal,
    schedule_end,
    send_time,
    utc_offset_label,
)
from cohortcast.functions.text import batch_token, email_md5, export_clean
from cohortcast.operators.audience import segment_slots
from cohortcast.sources.warehouse import Database, OutputTable

# The endpoint attribute a segment definition matches on, and how.
TOKEN_ATTRIBUTE = "incluirEnEnvio"
TOKEN_MATCH = "INCLUSIVE"
CHANNEL_TYPE = "EMAIL"
OPT_OUT = "NONE"
FREQUENCY = "MONTHLY"

# CSV dialect of endpoint files: a header, every field quoted, inner quotes doubled, values
# (line breaks and outer spaces included) kept exactly.
CSV_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
}


def _catalog_side(catalog: DataFrame, *columns: str) -> DataFrame:
    return F.broadcast(catalog.select("segment_id", *columns))


def endpoint_rows(audience: DataFrame, catalog: DataFrame, token_date: dt.date | None = None) -> DataFrame:
    """One endpoint record per final-audience row, duplicates kept.

    The token is computed from ``token_date`` when given, else from each row's run date.
    """
    token_day = F.lit(token_date) if token_date is not None else F.col("run_date")
    rows = audience.join(_catalog_side(catalog, "project_id", "segment_name"), "segment_id")
    return rows.select(
        "run_date",
        "segment_id",
        "project_id",
        F.lit(CHANNEL_TYPE).alias("channel_type"),
        export_clean("email", lower=True).alias("address"),
        F.lit(OPT_OUT).alias("opt_out"),
        email_md5("email").alias("email_md5"),
        export_clean("greeting").alias("greeting"),
        batch_token(token_day, "segment_name").alias("batch_token"),
    )


def export_table(database: Database) -> OutputTable:
    """Endpoint files: in the folder of a write, a folder per run date and in it one per segment."""
    keys = [T.StructField("run_date", T.DateType()), T.StructField("segment_id", T.StringType())]
    schema = T.StructType([*schemas.EXPORT_FILE.fields, *keys])
    return OutputTable(database, "exports", schema, keys=("run_date", "segment_id"), fmt="csv", options=CSV_OPTIONS)


def batch_slots(catalog: DataFrame, run_dates: list[dt.date]) -> list[tuple[dt.date, str]]:
    """Every (run date, segment) that a run over ``run_dates`` can fill; a catalog is a few rows."""
    segments = [r["segment_id"] for r in catalog.select("segment_id").collect()]
    return [(day, s) for day in run_dates for s in segments]


def export_endpoints(
    endpoints: DataFrame, table: OutputTable, batches: list[tuple[dt.date, str]], files_per_segment: int = 1
) -> str:
    """Write each segment's endpoints of the given run dates as quoted CSV, one file per segment.

    Rows are hashed by (run date, segment) so each segment's file is written by one task; the
    run dates in ``batches`` are replaced as a whole, so a segment that became empty loses
    its old file. For very large segments, ``files_per_segment`` > 1 spreads each segment over
    up to that many part files in its folder (hashed by address into a fixed number of
    partitions, written in parallel) for services that import a folder. Returns the folder
    written: it holds the files of this export and no others.
    """
    if files_per_segment < 1:
        raise ValueError("files_per_segment must be at least 1")
    files = endpoints.select(
        "run_date", "segment_id", *[F.col(src).alias(header) for header, src in schemas.EXPORT_HEADER]
    )
    spread = [F.col("run_date"), F.col("segment_id")]
    if files_per_segment > 1:
        # A fixed partition count keeps adaptive execution from merging a segment's parts again.
        parts = max(int(endpoints.sparkSession.conf.get("spark.sql.shuffle.partitions")), files_per_segment)
        spread = [parts, *spread, F.pmod(F.xxhash64(F.col("Address")), F.lit(files_per_segment))]
    return table.write(files, batches, spread=spread, only=True)


def exported_files(files: DataFrame) -> DataFrame:
    """One row per export file read: run_date, segment_id, n_rows (lines after the header)."""
    return (
        files.withColumn("file", F.input_file_name())
        .groupBy("run_date", "segment_id", "file")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("run_date", "segment_id", "n_rows")
    )


def read_exports(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Export files as endpoint rows: quoted empty fields read as '', never NULL."""
    fields = [F.coalesce(F.col(f"`{header}`"), F.lit("")).alias(src) for header, src in schemas.EXPORT_HEADER]
    rows = files.select("run_date", "segment_id", *fields)
    return rows.join(_catalog_side(catalog, "project_id"), "segment_id").select(*schemas.ENDPOINTS.fieldNames())


def registry_table(database: Database) -> OutputTable:
    """The endpoint registry: a batch per run date and segment."""
    return OutputTable(database, "registry", schemas.ENDPOINTS, keys=("run_date", "segment_id"))


def import_endpoints(
    imported: DataFrame, registry: OutputTable, batches: list[tuple[dt.date, str]] | None = None
) -> DataFrame:
    """Replace the registry batches of every (run date, segment) in ``batches``; keep all others.

    ``batches`` defaults to those in ``imported``, at most one per run date and catalog row. Give all
    that the files stand for if a segment may have become empty, so that its old batch goes.
    Importing the same files twice leaves the registry unchanged. Returns the whole registry.
    """
    if batches is None:
        batches = [tuple(r) for r in imported.select("run_date", "segment_id").distinct().collect()]
    registry.write(imported, batches)
    return registry.read()


def segment_members(registry: DataFrame, definitions: DataFrame) -> DataFrame:
    """Registry endpoints each definition selects through its batch-token attribute.

    The definitions of a run are a few rows and are broadcast; the registry is scanned once.
    """
    tokens = definitions.select(
        "run_date",
        "segment_id",
        "project_id",
        F.explode(F.col("dimensions")[TOKEN_ATTRIBUTE]["values"]).alias("batch_token"),
    )
    reg = registry.select(
        "project_id", "batch_token", "address", "greeting", F.col("run_date").alias("endpoint_run_date")
    )
    return reg.join(F.broadcast(tokens), ["project_id", "batch_token"]).select(
        "run_date", "segment_id", "address", "greeting", "batch_token", "endpoint_run_date"
    )


def sizes_of_final(final_audience: DataFrame, catalog: DataFrame, run_dates: list[dt.date]) -> DataFrame:
    """Segment sizes read off a final audience (seed rows flagged): n_recipients, n_final, is_empty."""
    counts = final_audience.groupBy("run_date", "segment_id").agg(
        F.count(F.when(~F.col("is_seed"), F.lit(1))).alias("_own"), F.count(F.lit(1)).alias("_all")
    )
    own = F.coalesce(F.col("_own"), F.lit(0).cast("long"))
    return (
        segment_slots(catalog, run_dates)
        .join(counts, ["run_date", "segment_id"], "left")
        .select(
            "run_date",
            "segment_id",
            own.alias("n_recipients"),
            F.coalesce(F.col("_all"), F.lit(0).cast("long")).alias("n_final"),
            (own == 0).alias("is_empty"),
        )
    )


def segment_definitions(
    sizes: DataFrame, catalog: DataFrame, as_of: dt.datetime, token_date: dt.date | None = None
) -> DataFrame:
    """Definitions pointing each non-empty segment of ``as_of``'s date at the day's batch token."""
    run_date = as_of.date()
    token_day = token_date or run_date
    live = sizes.where((F.col("run_date") == F.lit(run_date)) & (F.col("n_final") > 0))
    rows = live.join(_catalog_side(catalog, "project_id", "remote_segment_id", "segment_name"), "segment_id")
    dimension = F.struct(
        F.array(batch_token(F.lit(token_day), "segment_name")).alias("values"), F.lit(TOKEN_MATCH).alias("type")
    )
    return rows.select(
        "run_date",
        "segment_id",
        "project_id",
        "remote_segment_id",
        F.concat(F.col("segment_name"), F.lit(" "), local_label(ntz_literal(as_of))).alias("display_name"),
        F.create_map(F.lit(TOKEN_ATTRIBUTE), dimension).alias("dimensions"),
    )


def campaign_plan(sizes: DataFrame, catalog: DataFrame, as_of: dt.datetime, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Campaign state per segment of ``as_of``'s date: paused when empty, else scheduled."""
    run_date = as_of.date()
    t = ntz_literal(as_of)
    day = sizes.where(F.col("run_date") == F.lit(run_date))
    rows = day.join(
        _catalog_side(catalog, "project_id", "campaign_id", "template", "segment_name", "remote_segment_id"),
        "segment_id",
    )
    live = F.col("n_final") > 0
    schedule = F.struct(
        iso_utc(send_time(t, zone), zone).alias("start_time"),
        iso_utc(schedule_end(t), zone).alias("end_time"),
        F.lit(FREQUENCY).alias("frequency"),
        utc_offset_label(t, zone).alias("timezone"),
    )
    return rows.select(
        "run_date",
        "segment_id",
        "project_id",
        "campaign_id",
        (~live).alias("is_paused"),
        F.when(live, schedule).alias("schedule"),
        F.when(live, F.col("template")).alias("template"),
        F.when(live, F.col("segment_name")).alias("name"),
        F.when(live, F.col("remote_segment_id")).alias("remote_segment_id"),
    )


def registry_batches(registry: DataFrame) -> DataFrame:
    """One row per (run date, segment) batch in the registry: project, endpoints, distinct
    addresses and the batch token(s) its endpoints carry (one unless tokens were mixed)."""
    return registry.groupBy("run_date", "segment_id", "project_id").agg(
        F.count(F.lit(1)).alias("n_endpoints"),
        F.count_distinct("address").alias("n_addresses"),
        F.array_sort(F.collect_set("batch_token")).alias("batch_tokens"),
    )
