"""Declared schemas of the source, rule and output tables.

Source tables are read with these column types and validated before any audience is built.
Every column is nullable: the tables arrive as delivered, nothing is cleaned upstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, TS, D, B, I = T.StringType(), T.LongType(), T.TimestampNTZType(), T.DateType(), T.BooleanType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CONTACTS = _schema(
    ("subscriber_id", L), ("email", S), ("active", S), ("is_default", S), ("contact_type", S)
)
SUBSCRIBERS = _schema(("subscriber_id", L), ("name", S), ("person_type", S))
ORDER_LINES = _schema(("order_id", L), ("recipient_id", L), ("product", S), ("product_code", S))
SUBSCRIPTION_ORDERS = _schema(
    ("order_id", L), ("state", S), ("status", S), ("order_type", S), ("subscription_type", S), ("activated_at", TS)
)
HARD_BOUNCES = _schema(("destination", S))
HARD_BOUNCES_FEED = _schema(("destination", S), ("bounced_at", TS))
RUN_LEDGER = _schema(
    ("job_name", S), ("language", S), ("last_run_at", TS), ("elapsed", S), ("frequency", S), ("next_run_at", TS), ("comment", S)
)
SEED_RECIPIENTS = _schema(("email", S), ("name", S))

# The five tables an audience is built from, in the order they are loaded.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "contacts": CONTACTS,
    "subscribers": SUBSCRIBERS,
    "order_lines": ORDER_LINES,
    "subscription_orders": SUBSCRIPTION_ORDERS,
    "hard_bounces": HARD_BOUNCES,
}

SEGMENT_CATALOG = T.StructType(
    [
        T.StructField("segment_id", S, False),
        T.StructField("position", I, False),
        T.StructField("segment_name", S, False),
        T.StructField("project_id", S, True),
        T.StructField("remote_segment_id", S, True),
        T.StructField("campaign_id", S, True),
        T.StructField("template", S, True),
        T.StructField("day_offset", I, False),
        T.StructField("subscription_in", T.ArrayType(S), True),
        T.StructField("subscription_not_in", T.ArrayType(S), True),
        T.StructField("product_in", T.ArrayType(S), True),
        T.StructField("product_not_in", T.ArrayType(S), True),
        T.StructField("exclude_product", S, True),
    ]
)

AUDIENCE = _schema(("run_date", D), ("segment_id", S), ("email", S), ("greeting", S), ("is_seed", B))

ENDPOINTS = _schema(
    ("run_date", D),
    ("segment_id", S),
    ("project_id", S),
    ("channel_type", S),
    ("address", S),
    ("opt_out", S),
    ("email_md5", S),
    ("greeting", S),
    ("batch_token", S),
)

# Column headers of an exported endpoint file, in order, and the endpoint column each one holds.
EXPORT_HEADER: list[tuple[str, str]] = [
    ("ChannelType", "channel_type"),
    ("Address", "address"),
    ("OptOut", "opt_out"),
    ("Attributes.md5", "email_md5"),
    ("Attributes.nombre", "greeting"),
    ("Attributes.incluirEnEnvio", "batch_token"),
]
EXPORT_FILE = _schema(*[(h, S) for h, _ in EXPORT_HEADER])

DIMENSION = T.StructType([T.StructField("values", T.ArrayType(S), True), T.StructField("type", S, True)])
SEGMENT_DEFINITIONS = T.StructType(
    [
        T.StructField("run_date", D, True),
        T.StructField("segment_id", S, True),
        T.StructField("project_id", S, True),
        T.StructField("remote_segment_id", S, True),
        T.StructField("display_name", S, True),
        T.StructField("dimensions", T.MapType(S, DIMENSION), True),
    ]
)

SCHEDULE = _schema(("start_time", S), ("end_time", S), ("frequency", S), ("timezone", S))
CAMPAIGN_PLAN = T.StructType(
    [
        T.StructField("run_date", D, True),
        T.StructField("segment_id", S, True),
        T.StructField("project_id", S, True),
        T.StructField("campaign_id", S, True),
        T.StructField("is_paused", B, True),
        T.StructField("schedule", SCHEDULE, True),
        T.StructField("template", S, True),
        T.StructField("name", S, True),
        T.StructField("remote_segment_id", S, True),
    ]
)
