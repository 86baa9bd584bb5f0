"""Coverage jobs: subscribers no step reaches, bounces by the mail before them, accounts of one person."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cohortcast import catalog as cat
from cohortcast.jobs import defaults as d
from cohortcast.jobs.audience_sql import AUDIENCE_CTES
from cohortcast.operators import coverage
from cohortcast.sources import tables

# Mail leaves at noon of the run date.
SENT_AT = dt.timedelta(hours=12)

_STEPS = ", ".join(f"('{sid}', {position}, '{name}', {n})" for sid, position, name, _, n, *_ in cat.DEFAULT_SEGMENTS)

# The audience of every run date that an activation leads to, instead of a given range.
ALL_AUDIENCES = AUDIENCE_CTES.replace(
    "SELECT CAST(unnest(generate_series(DATE '$first_date', DATE '$last_date', INTERVAL 1 DAY)) AS DATE) AS run_date",
    "SELECT DISTINCT CAST(activated_at AS DATE) + n AS run_date FROM subscription_orders, unnest([$offsets]) AS t(n)",
)
_WITH_STEPS = f""",
steps AS (SELECT * FROM (VALUES {_STEPS}) AS t(segment_id, position, segment_name, day_offset))"""

UNCOVERED_SUBSCRIBERS = ALL_AUDIENCES + _WITH_STEPS + """
SELECT CAST(e.run_date - e.day_offset * INTERVAL 1 DAY AS DATE) AS activation_date, e.day_offset, e.email,
       coalesce(list_sort(list(DISTINCT subscription_type) FILTER (subscription_type IS NOT NULL)), []) AS subscription_types,
       coalesce(list_sort(list(DISTINCT product_code) FILTER (product_code IS NOT NULL)), []) AS product_codes
FROM eligible AS e
WHERE NOT EXISTS (SELECT 1 FROM audience AS a JOIN steps AS s USING (segment_id)
                  WHERE a.run_date = e.run_date AND s.day_offset = e.day_offset AND a.email = e.email)
GROUP BY e.run_date, e.day_offset, e.email"""

BOUNCE_ATTRIBUTION = ALL_AUDIENCES.replace(
    "email NOT IN (SELECT destination FROM hard_bounces)",
    """NOT EXISTS (
        SELECT 1 FROM hard_bounces AS b
        WHERE b.destination = joined.email AND (b.bounced_at IS NULL OR b.bounced_at < joined.run_date + INTERVAL 316 MINUTE))""",
) + _WITH_STEPS + """,
mails AS (
    SELECT email, run_date, list(segment_name ORDER BY position) AS segment_names
    FROM (SELECT DISTINCT email, run_date, segment_id FROM audience) JOIN steps USING (segment_id)
    GROUP BY email, run_date
),
bounces AS (SELECT row_number() OVER () AS n, destination, bounced_at, lower(trim(destination, ' ')) AS email FROM hard_bounces)
SELECT any_value(destination), any_value(b.bounced_at), any_value(b.email), max(m.run_date), arg_max(m.segment_names, m.run_date)
FROM bounces AS b LEFT JOIN mails AS m ON m.email = b.email AND m.run_date + INTERVAL 12 HOUR <= b.bounced_at
GROUP BY b.n"""

ACCOUNT_GROUPS = """
WITH RECURSIVE held AS (
    SELECT DISTINCT subscriber_id, lower(trim(email, ' ')) AS address FROM contacts
    WHERE strpos(trim(email, ' '), '@') > 1 AND NOT ends_with(trim(email, ' '), '@')
),
links AS (SELECT DISTINCT a.subscriber_id AS a, b.subscriber_id AS b FROM held AS a JOIN held AS b USING (address)),
reached AS (
    SELECT DISTINCT subscriber_id, subscriber_id AS other FROM contacts
    UNION
    SELECT r.subscriber_id, l.b FROM reached AS r JOIN links AS l ON l.a = r.other
)
SELECT subscriber_id, min(other) AS group_id, count(*) AS n_subscribers FROM reached GROUP BY subscriber_id"""


def uncovered_subscribers(spark: SparkSession, location: str) -> DataFrame:
    """Eligible new subscribers who get no mail at a step because no segment covers them."""
    return coverage.uncovered_subscribers(tables.load_sources(spark, location), cat.default_catalog(spark))


def bounce_attribution(spark: SparkSession, location: str) -> DataFrame:
    """The last welcome mail before each hard bounce, to see which steps reach dead addresses."""
    selected_at = dt.timedelta(hours=d.RUN_TIME.hour, minutes=d.RUN_TIME.minute)
    return coverage.bounce_attribution(
        tables.load_sources(spark, location), tables.load_bounce_feed(spark, location), cat.default_catalog(spark), selected_at, SENT_AT
    )


def account_groups(spark: SparkSession, location: str) -> DataFrame:
    """Accounts that share addresses, to find people who are welcomed several times."""
    return coverage.account_groups(tables.load_sources(spark, location).contacts)
