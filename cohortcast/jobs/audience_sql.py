"""DuckDB check SQL for the audience jobs, one constant per job.

Each is written from the rules of the welcome sequence, one segment at a time, independently
of the Spark plan, and is used by the tests to check the jobs. Placeholders (``$run_date``,
``$first_date``, ``$last_date``, ``$offsets``, ``$day_offset``) are filled by ``render``; tables are read by
their names.
"""

from __future__ import annotations

import datetime as dt
from string import Template


def render(sql: str, **params) -> str:
    """Fill ``$name`` placeholders; dates and times become ISO text."""
    text = {k: (v.isoformat(sep=" ") if isinstance(v, dt.datetime) else v.isoformat() if isinstance(v, dt.date) else str(v))
            for k, v in params.items()}
    return Template(sql).substitute(text)


def greeting_sql(col: str) -> str:
    """Greeting of a raw name: '' stays '', NULL stays NULL, else title case and '; '."""
    pieces = rf"regexp_extract_all({col}, '[\p{{L}}\p{{N}}]+|[^\p{{L}}\p{{N}}]+')"
    cap = r"CASE WHEN regexp_matches(x, '^[\p{L}\p{N}]') THEN upper(x[1]) || lower(x[2:]) ELSE x END"
    return f"CASE WHEN {col} = '' THEN '' ELSE array_to_string(list_transform({pieces}, lambda x: {cap}), '') || '; ' END"


# Outer whitespace of exported values: U+0009..U+000D, Unicode space separators, U+2028, U+2029, U+FEFF.
_WS = r"[\x{0009}-\x{000D}\p{Zs}\x{2028}\x{2029}\x{FEFF}]"


def export_clean_sql(col: str, lower: bool = False) -> str:
    cleaned = f"regexp_replace({col}, '^{_WS}+|{_WS}+\\z', '', 'g')"
    return f"coalesce({'lower(' + cleaned + ')' if lower else cleaned}, '')"


NORMALIZED = "lower(trim(c.email, ' '))"

# Joined rows for every run date in [$first_date, $last_date] and every day offset in $offsets,
# before and after hard-bounce suppression.
_BASE = f"""
run_dates AS (
    SELECT CAST(unnest(generate_series(DATE '$first_date', DATE '$last_date', INTERVAL 1 DAY)) AS DATE) AS run_date
),
joined AS (
    SELECT
        r.run_date,
        date_diff('day', CAST(o.activated_at AS DATE), r.run_date) AS day_offset,
        c.subscriber_id,
        c.email AS raw_email,
        {NORMALIZED} AS email,
        s.name,
        o.order_id,
        o.subscription_type,
        l.product_code
    FROM contacts AS c
    JOIN subscribers AS s ON s.subscriber_id = c.subscriber_id
    JOIN order_lines AS l ON l.recipient_id = c.subscriber_id
    JOIN subscription_orders AS o ON o.order_id = l.order_id
    JOIN run_dates AS r ON date_diff('day', CAST(o.activated_at AS DATE), r.run_date) IN ($offsets)
    WHERE c.email <> '' AND contains(c.email, '@')
      AND c.active = 'Y' AND c.is_default = 'Y' AND c.contact_type = '03'
      AND s.person_type IN ('N', 'M')
      AND l.product LIKE '%PRODUCTO_MARCA%'
      AND o.state = 'CO' AND o.status = 'ACTIVO' AND o.order_type IN ('NUEVO', 'RENOVACION')
),
eligible AS (
    SELECT * FROM joined WHERE email NOT IN (SELECT destination FROM hard_bounces)
)"""

# Each welcome step as a filter on eligible rows; the holders test of step b2b compares the raw
# address with the normalized addresses of the same day's digital-print holders.
_HOLDERS_B2B = """(
        SELECT h.email FROM eligible AS h
        WHERE h.run_date = e.run_date AND h.day_offset = 2
          AND h.subscription_type NOT IN ('UNIV') AND h.product_code = 'DIGITAL_IMPRESO')"""
SEGMENT_RULES = {
    "a1": "day_offset = 1 AND subscription_type NOT IN ('FIDE', 'UNIV', 'CORTESIA')",
    "b1": "day_offset = 1 AND subscription_type = 'FIDELIZACION'",
    "b2a": "day_offset = 2 AND subscription_type NOT IN ('UNIV') AND product_code = 'DIGITAL_SIN_CLUB'",
    "b2b": "day_offset = 2 AND subscription_type NOT IN ('UNIV') AND product_code = 'DIGITAL_CON_CLUB'",
    "b2c": "day_offset = 2 AND subscription_type NOT IN ('UNIV') AND product_code = 'DIGITAL_CLUB_IMPRESO'",
    "b3": "day_offset = 3 AND subscription_type NOT IN ('UNIV')",
    "b4": "day_offset = 4 AND subscription_type NOT IN ('UNIV')",
    "b5": "day_offset = 5 AND subscription_type NOT IN ('UNIV') AND product_code <> 'PLAN_DIGITAL_SIN_CLUB'",
    "b6": "day_offset = 12 AND subscription_type NOT IN ('UNIV')",
    "b7": "day_offset = 19 AND subscription_type NOT IN ('UNIV')",
}
SEGMENT_FILTERS = {**SEGMENT_RULES, "b2b": SEGMENT_RULES["b2b"] + f" AND raw_email NOT IN {_HOLDERS_B2B}"}
SEGMENT_POSITIONS = {s: i + 1 for i, s in enumerate(SEGMENT_FILTERS)}

_KEPT = "kept AS (\n" + "\n    UNION ALL\n".join(
    f"    SELECT '{sid}' AS segment_id, e.* FROM eligible AS e WHERE {cond}" for sid, cond in SEGMENT_FILTERS.items()
) + "\n)"

_RECIPIENTS = f"""
recipients AS (
    SELECT run_date, segment_id, email, name, count(*) AS n_lines
    FROM kept GROUP BY run_date, segment_id, email, name
),
audience AS (
    SELECT run_date, segment_id, email, {greeting_sql('name')} AS greeting FROM recipients
)"""

AUDIENCE_CTES = "WITH" + _BASE + ",\n" + _KEPT + "," + _RECIPIENTS

ALL_SEGMENTS = AUDIENCE_CTES + "\nSELECT run_date, segment_id, email, greeting FROM audience WHERE run_date = DATE '$run_date'"

DEDUPE_RECIPIENTS = AUDIENCE_CTES + "\nSELECT run_date, segment_id, email, name, n_lines FROM recipients"

ELIGIBLE_LINES = (
    "WITH" + _BASE + """
SELECT run_date, subscriber_id, raw_email, email, name, order_id, subscription_type, product_code
FROM eligible WHERE day_offset = $day_offset"""
)

OTHER_PLAN_HOLDERS = (
    "WITH" + _BASE + """
SELECT DISTINCT run_date, 'b2b' AS segment_id, email FROM eligible
WHERE day_offset = 2 AND subscription_type NOT IN ('UNIV') AND product_code = 'DIGITAL_IMPRESO'"""
)

EXCLUDE_OTHER_PLAN = (
    "WITH" + _BASE + """
SELECT DISTINCT e.run_date, 'b2b' AS segment_id, e.raw_email, e.email FROM eligible AS e
WHERE e.day_offset = 2 AND e.subscription_type NOT IN ('UNIV') AND e.product_code = 'DIGITAL_CON_CLUB'
  AND e.raw_email IN """ + _HOLDERS_B2B
)


def single_segment(segment_id: str) -> str:
    """Check SQL of one welcome step: email, greeting."""
    return AUDIENCE_CTES + (
        f"\nSELECT email, greeting FROM audience WHERE run_date = DATE '$run_date' AND segment_id = '{segment_id}'"
    )


SEGMENT_A1, SEGMENT_B1, SEGMENT_B2A, SEGMENT_B2B, SEGMENT_B2C = (single_segment(s) for s in ("a1", "b1", "b2a", "b2b", "b2c"))
SEGMENT_B3, SEGMENT_B4, SEGMENT_B5, SEGMENT_B6, SEGMENT_B7 = (single_segment(s) for s in ("b3", "b4", "b5", "b6", "b7"))

# Seeds as fallback rows; the run dates and segments without recipients.
SEED_NORMALIZE = f"""
SELECT {export_clean_sql('email', lower=True)} AS email, coalesce(name, '') AS greeting, true AS is_seed
FROM seed_recipients"""

_SLOTS = """
slots AS (
    SELECT r.run_date, s.segment_id FROM run_dates AS r
    CROSS JOIN (SELECT unnest(['a1', 'b1', 'b2a', 'b2b', 'b2c', 'b3', 'b4', 'b5', 'b6', 'b7']) AS segment_id) AS s
),
seeds AS (""" + SEED_NORMALIZE + """
),
final AS (
    SELECT run_date, segment_id, email, greeting, false AS is_seed FROM audience
    UNION ALL
    SELECT sl.run_date, sl.segment_id, sd.email, sd.greeting, true
    FROM slots AS sl CROSS JOIN seeds AS sd
    WHERE NOT EXISTS (SELECT 1 FROM audience AS a WHERE a.run_date = sl.run_date AND a.segment_id = sl.segment_id)
)"""

FINAL_CTES = AUDIENCE_CTES + "," + _SLOTS

SEED_FALLBACK = FINAL_CTES + "\nSELECT run_date, segment_id, email, greeting, is_seed FROM final"

SEGMENT_SIZES = FINAL_CTES + """
SELECT sl.run_date, sl.segment_id,
       (SELECT count(*) FROM audience AS a WHERE a.run_date = sl.run_date AND a.segment_id = sl.segment_id) AS n_recipients,
       (SELECT count(*) FROM final AS f WHERE f.run_date = sl.run_date AND f.segment_id = sl.segment_id) AS n_final,
       (SELECT count(*) FROM audience AS a WHERE a.run_date = sl.run_date AND a.segment_id = sl.segment_id) = 0 AS is_empty
FROM slots AS sl"""

# Single-table filters and projections.
VALID_EMAIL = "SELECT * FROM contacts WHERE email <> '' AND contains(email, '@')"
PRIMARY_CONTACT = "SELECT * FROM contacts WHERE active = 'Y' AND is_default = 'Y' AND contact_type = '03'"
PERSON_TYPE_FILTER = "SELECT * FROM subscribers WHERE person_type IN ('N', 'M')"
BRAND_PRODUCT = "SELECT * FROM order_lines WHERE product LIKE '%PRODUCTO_MARCA%'"
LIVE_ORDER = (
    "SELECT * FROM subscription_orders WHERE state = 'CO' AND status = 'ACTIVO' AND order_type IN ('NUEVO', 'RENOVACION')"
)
NORMALIZE_EMAIL = "SELECT subscriber_id, email, lower(trim(email, ' ')) AS normalized FROM contacts"
EXPORT_CLEAN = f"SELECT subscriber_id, email, {export_clean_sql('email', lower=True)} AS address FROM contacts"
EMAIL_MD5 = f"SELECT subscriber_id, email, md5({export_clean_sql('email', lower=True)}) AS email_md5 FROM contacts"
GREETING_NAME = f"SELECT subscriber_id, name, {greeting_sql('name')} AS greeting FROM subscribers"

JOIN_CONTACT_SUBSCRIBER = """
SELECT c.subscriber_id, c.email, c.active, c.is_default, c.contact_type, s.name, s.person_type
FROM contacts AS c JOIN subscribers AS s ON s.subscriber_id = c.subscriber_id"""
JOIN_CONTACT_LINE = """
SELECT c.subscriber_id, c.email, l.order_id, l.product, l.product_code
FROM contacts AS c JOIN order_lines AS l ON l.recipient_id = c.subscriber_id"""
JOIN_LINE_ORDER = """
SELECT l.order_id, l.recipient_id, l.product, l.product_code,
       o.state, o.status, o.order_type, o.subscription_type, o.activated_at
FROM order_lines AS l JOIN subscription_orders AS o ON o.order_id = l.order_id"""

SUPPRESS_BOUNCES = """
SELECT subscriber_id, email, lower(trim(email, ' ')) AS normalized FROM contacts
WHERE lower(trim(email, ' ')) NOT IN (SELECT destination FROM hard_bounces)"""

DISTINCT_BOUNCE_DESTINATIONS = """
SELECT destination, count(*) AS n_reports, max(bounced_at) AS last_bounced_at
FROM hard_bounces GROUP BY destination"""

ACTIVATION_COHORT = """
SELECT o.order_id, o.activated_at, CAST(o.activated_at AS DATE) AS activation_date, n.day_offset
FROM subscription_orders AS o
JOIN (SELECT unnest([1, 2, 3, 4, 5, 12, 19]) AS day_offset) AS n
  ON CAST(o.activated_at AS DATE) = DATE '$run_date' - n.day_offset"""

SUBSCRIPTION_TYPE_RULE = """
SELECT segment_id, order_id, subscription_type FROM (
    SELECT 'a1' AS segment_id, * FROM subscription_orders WHERE subscription_type NOT IN ('FIDE', 'UNIV', 'CORTESIA')
    UNION ALL SELECT 'b1', * FROM subscription_orders WHERE subscription_type = 'FIDELIZACION'
    UNION ALL SELECT unnest(['b2a', 'b2b', 'b2c', 'b3', 'b4', 'b5', 'b6', 'b7']), * FROM subscription_orders
        WHERE subscription_type NOT IN ('UNIV')
)"""

PRODUCT_CODE_RULE = """
SELECT 'b2a' AS segment_id, order_id, recipient_id, product_code FROM order_lines WHERE product_code = 'DIGITAL_SIN_CLUB'
UNION ALL SELECT 'b2b', order_id, recipient_id, product_code FROM order_lines WHERE product_code = 'DIGITAL_CON_CLUB'
UNION ALL SELECT 'b2c', order_id, recipient_id, product_code FROM order_lines WHERE product_code = 'DIGITAL_CLUB_IMPRESO'
UNION ALL SELECT 'b5', order_id, recipient_id, product_code FROM order_lines WHERE product_code <> 'PLAN_DIGITAL_SIN_CLUB'"""

SOURCE_LOAD = """
SELECT 'contacts' AS table_name, count(*) AS n_rows FROM contacts
UNION ALL SELECT 'subscribers', count(*) FROM subscribers
UNION ALL SELECT 'order_lines', count(*) FROM order_lines
UNION ALL SELECT 'subscription_orders', count(*) FROM subscription_orders
UNION ALL SELECT 'hard_bounces', count(*) FROM hard_bounces"""


def date_params(run_date: dt.date, day_offset: int = 1) -> dict:
    """Placeholders for a single run date."""
    return dict(run_date=run_date, first_date=run_date, last_date=run_date, offsets=OFFSETS, day_offset=day_offset)


def range_params(first_date: dt.date, last_date: dt.date) -> dict:
    """Placeholders for an inclusive run-date range."""
    return dict(run_date=first_date, first_date=first_date, last_date=last_date, offsets=OFFSETS, day_offset=1)


# Day offsets of the default catalog.
OFFSETS = "1, 2, 3, 4, 5, 12, 19"
