"""Upkeep jobs: loading the tables, their masked copy, and checks before a run or a change of rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast import catalog as cat
from cohortcast.jobs import defaults as d
from cohortcast.jobs.audience_sql import export_clean_sql
from cohortcast.jobs.coverage_jobs import ALL_AUDIENCES
from cohortcast.operators import checks
from cohortcast.operators.masking import mask_sources
from cohortcast.plans import daily, loads
from cohortcast.sources import tables
from cohortcast.sources.locations import new_output
from cohortcast.sources.warehouse import Database

# A load's usual times of day, and those of the daily job after it.
LOAD_TIMES = (dt.time(4), dt.time(4, 30))
STARTS = [d.RUN_TIME, dt.time(8)]
RUN_TAKES = dt.timedelta(minutes=14)
# Days on which the load and the daily job are operated together; nothing is delivered on the second.
OPERATED_DAYS = [dt.date(2024, 4, 1), dt.date(2024, 4, 2), dt.date(2024, 4, 3)]
MASKING_KEY = "prueba"

_SIZES = "SELECT '{0}', (SELECT count(*) FROM {0}), (SELECT count(*) FROM {0}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {0}))"
TABLE_SIZES = "\nUNION ALL ".join(_SIZES.format(t) for t in tables.schemas.SOURCE_SCHEMAS)


def _masked_sql(column: str) -> str:
    x = f"trim({column}, ' ')"
    masked = f"sha256('{MASKING_KEY}|' || lower({x})) || CASE WHEN contains({x}, '@') THEN '@example.com' ELSE '' END"
    spaces = f"regexp_extract({column}, '^ *')", f"regexp_extract({column}, ' *\\z')"
    return f"CASE WHEN {x} = '' THEN {column} ELSE {spaces[0]} || CASE WHEN {x} = lower({x}) THEN {masked} ELSE upper({masked}) END || {spaces[1]} END"


MASKED_TEST_TABLES = f"""
SELECT 'subscribers', subscriber_id, CASE WHEN trim(name, ' ') = '' THEN name ELSE sha256('{MASKING_KEY}|' || name) END FROM subscribers
UNION ALL SELECT 'contacts', subscriber_id, {_masked_sql('email')} FROM contacts
UNION ALL SELECT 'hard_bounces', NULL, {_masked_sql('destination')} FROM hard_bounces"""

_CHANGED_RULES = ALL_AUDIENCES.replace("('FIDE', 'UNIV', 'CORTESIA')", "('FIDE', 'UNIV', 'CORTESIA', 'FIDELIZACION')").replace(
    "product_code = 'DIGITAL_SIN_CLUB'", "product_code IN ('DIGITAL_SIN_CLUB', 'PLAN_DIGITAL_SIN_CLUB')"
)
CATALOG_CHANGE_PREVIEW = f"""
WITH was AS ({ALL_AUDIENCES} SELECT DISTINCT run_date, segment_id, email FROM audience),
becomes AS ({_CHANGED_RULES} SELECT DISTINCT run_date, segment_id, email FROM audience)
SELECT *, 'removed' FROM (FROM was EXCEPT FROM becomes) UNION ALL SELECT *, 'added' FROM (FROM becomes EXCEPT FROM was)"""

BOUNCE_RECOVERY = f"""
WITH candidates AS (
    SELECT DISTINCT c.subscriber_id, lower(trim(c.email, ' ')) AS email
    FROM contacts AS c JOIN subscribers AS s USING (subscriber_id)
    JOIN order_lines AS l ON l.recipient_id = c.subscriber_id JOIN subscription_orders AS o USING (order_id)
    WHERE c.email <> '' AND contains(c.email, '@') AND c.active = 'Y' AND c.is_default = 'Y' AND c.contact_type = '03'
      AND s.person_type IN ('N', 'M') AND l.product LIKE '%PRODUCTO_MARCA%' AND o.activated_at IS NOT NULL
      AND o.state = 'CO' AND o.status = 'ACTIVO' AND o.order_type IN ('NUEVO', 'RENOVACION')
),
others AS (
    SELECT DISTINCT subscriber_id, {export_clean_sql('email', lower=True)} AS other FROM contacts WHERE active = 'Y' AND contact_type = '03'
),
usable AS (
    SELECT subscriber_id, list_sort(list(other)) AS other_emails FROM others
    WHERE strpos(other, '@') > 1 AND NOT ends_with(other, '@')
      AND other NOT IN (SELECT {export_clean_sql('destination', lower=True)} FROM hard_bounces)
    GROUP BY subscriber_id
)
SELECT c.subscriber_id, list_sort(list(c.email)), coalesce(any_value(u.other_emails), [])
FROM candidates AS c LEFT JOIN usable AS u USING (subscriber_id)
GROUP BY c.subscriber_id HAVING bool_and(c.email IN (SELECT destination FROM hard_bounces))"""


def _repeated(problem: str, table: str, column: str) -> str:
    return f"""SELECT '{problem}', {column}, a.n - b.n FROM (SELECT {column}, count(*) AS n FROM {table} GROUP BY {column}) AS a
JOIN (SELECT {column}, count(*) AS n FROM (SELECT DISTINCT * FROM {table}) GROUP BY {column}) AS b USING ({column}) WHERE a.n > b.n"""


def _unmatched(problem: str, table: str, column: str, other: str, other_column: str) -> str:
    return f"""SELECT '{problem}', {column}, count(*) FROM {table}
WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {other_column} FROM {other}) GROUP BY {column}"""


SOURCE_INTEGRITY_AUDIT = "\nUNION ALL\n".join([
    _unmatched("contact_without_subscriber", "contacts", "subscriber_id", "subscribers", "subscriber_id"),
    _unmatched("line_without_order", "order_lines", "order_id", "subscription_orders", "order_id"),
    _unmatched("line_without_subscriber", "order_lines", "recipient_id", "subscribers", "subscriber_id"),
    "SELECT 'line_without_recipient', order_id, count(*) FROM order_lines WHERE recipient_id IS NULL GROUP BY order_id",
    _unmatched("order_without_line", "subscription_orders", "order_id", "order_lines", "order_id"),
    _repeated("repeated_contact", "contacts", "subscriber_id"),
    _repeated("repeated_subscriber", "subscribers", "subscriber_id"),
    _repeated("repeated_line", "order_lines", "order_id"),
    _repeated("repeated_order", "subscription_orders", "order_id"),
    """SELECT 'conflicting_order', order_id, count(*) FROM (SELECT DISTINCT * FROM subscription_orders)
GROUP BY order_id HAVING count(*) > 1""",
])


def source_tables_refresh(
    spark: SparkSession,
    location: str,
    start: dt.datetime = dt.datetime.combine(d.DAILY_AS_OF, LOAD_TIMES[0]),
    end: dt.datetime = dt.datetime.combine(d.DAILY_AS_OF, LOAD_TIMES[1]),
    output: str | None = None,
    buckets: int = loads.BUCKETS,
) -> DataFrame:
    """Load the delivered files into the tables of a database, which audience jobs then read by its
    name, and record the load that the daily job waits for. Returns the size of each table."""
    outputs = daily.RunOutputs(spark, output or new_output(spark, "source_tables_refresh"))
    outputs.ledger.take_over(tables.load_ledger(spark, location))
    loads.refresh(outputs, loads.delivered_tables(spark, location), start, end, buckets)
    return loads.table_sizes(loads.delivered_tables(spark, outputs.database.name))


def load_and_welcome_days(
    spark: SparkSession,
    location: str,
    days: list[dt.date] = OPERATED_DAYS,
    without_load: list[dt.date] = OPERATED_DAYS[1:2],
    output: str | None = None,
) -> DataFrame:
    """The load and the daily job over several days, with one ledger and one place for outputs;
    returns the endpoint registry after the last."""
    outputs = daily.RunOutputs(spark, output or new_output(spark, "load_and_welcome_days"))
    outputs.ledger.take_over(tables.load_ledger(spark, location))
    return loads.operate_days(
        outputs, loads.delivered_tables(spark, location), cat.default_catalog(spark), tables.load_seeds(spark, location),
        days, set(without_load), LOAD_TIMES, STARTS, RUN_TAKES,
    )


def masked_test_tables(spark: SparkSession, location: str, key: str = MASKING_KEY, output: str | None = None) -> DataFrame:
    """Replace the test copy of the source tables by one of the current tables with names and
    addresses masked; returns every masked value."""
    copy = Database(spark, output or new_output(spark, "masked_test_tables"))
    sources = tables.load_sources(spark, location)
    loads.load_tables(copy, mask_sources(sources, key).tables())
    masked = tables.load_sources(spark, copy.name)

    def values(table: str, subscriber: Column, column: str) -> DataFrame:
        return getattr(masked, table).select(F.lit(table).alias("table_name"), subscriber.alias("subscriber_id"), F.col(column).alias("masked"))

    owner = F.col("subscriber_id")
    rows = values("subscribers", owner, "name").unionByName(values("contacts", owner, "email"))
    return rows.unionByName(values("hard_bounces", F.lit(None).cast("long"), "destination"))


def _with_value(catalog: DataFrame, segment: str, column: str, value: str) -> DataFrame:
    """``catalog`` with one more value in a rule of one segment."""
    longer = F.array_append(F.col(column), F.lit(value))
    return catalog.withColumn(column, F.when(F.col("segment_name") == segment, longer).otherwise(F.col(column)))


def proposed_catalog(spark: SparkSession) -> DataFrame:
    """The welcome steps with loyalty subscriptions left to their own first step, and the second
    step's digital variant open to the plan without the club."""
    changed = _with_value(cat.default_catalog(spark), "1 de 7 segmentoA", "subscription_not_in", "FIDELIZACION")
    return _with_value(changed, "2 de 7 segmentoB (tipo 1)", "product_in", "PLAN_DIGITAL_SIN_CLUB")


def catalog_change_preview(
    spark: SparkSession, location: str, current: DataFrame | None = None, new: DataFrame | None = None
) -> DataFrame:
    """Whom each segment would gain or lose under a new catalog, before it sends unwanted mail."""
    current = cat.default_catalog(spark) if current is None else current
    return checks.catalog_change(tables.load_sources(spark, location), current, proposed_catalog(spark) if new is None else new)


def bounce_recovery(spark: SparkSession, location: str) -> DataFrame:
    """Subscribers whose welcome address bounced, with other addresses that could reach them."""
    return checks.bounce_recovery(tables.load_sources(spark, location))


def source_integrity_audit(spark: SparkSession, location: str) -> DataFrame:
    """Faults of the loaded tables that silently drop or wrongly add recipients."""
    return checks.source_integrity(tables.load_sources(spark, location))
