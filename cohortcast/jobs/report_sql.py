"""DuckDB check SQL for the report jobs, built on the audience CTEs of ``audience_sql``."""

from cohortcast.jobs.audience_sql import AUDIENCE_CTES, SEED_NORMALIZE, SEGMENT_POSITIONS, SEGMENT_RULES, _HOLDERS_B2B
from cohortcast.jobs.campaign_sql import _START, ENDPOINT_CTES

_POS = ", ".join(f"('{s}', {p})" for s, p in SEGMENT_POSITIONS.items())
_POSITIONS = f",\npositions AS (SELECT * FROM (VALUES {_POS}) AS t(segment_id, position))"

SEGMENT_OVERLAP = AUDIENCE_CTES + _POSITIONS + """,
members AS (SELECT DISTINCT run_date, segment_id, email FROM audience)
SELECT a.run_date, a.segment_id AS segment_a, b.segment_id AS segment_b, count(*) AS n_shared
FROM members AS a
JOIN members AS b ON a.run_date = b.run_date AND a.email = b.email
JOIN positions AS pa ON pa.segment_id = a.segment_id
JOIN positions AS pb ON pb.segment_id = b.segment_id
WHERE pa.position < pb.position
GROUP BY a.run_date, a.segment_id, b.segment_id"""

SHARED_ADDRESSES = """
SELECT lower(trim(email, ' ')) AS email, count(DISTINCT subscriber_id) AS n_subscribers,
       list_sort(list_distinct(list(subscriber_id))) AS subscriber_ids
FROM contacts WHERE email <> '' AND contains(email, '@')
GROUP BY lower(trim(email, ' ')) HAVING count(DISTINCT subscriber_id) >= 2"""

CONTACT_QUALITY_REPORT = """
SELECT reason, count(*) AS n_rows FROM (
    SELECT CASE
        WHEN c.email IS NULL THEN 'null_email'
        WHEN c.email = '' THEN 'empty_email'
        WHEN NOT contains(c.email, '@') THEN 'no_at'
        WHEN c.active IS DISTINCT FROM 'Y' THEN 'inactive'
        WHEN c.is_default IS DISTINCT FROM 'Y' THEN 'not_default'
        WHEN c.contact_type IS DISTINCT FROM '03' THEN 'other_type'
        WHEN NOT EXISTS (SELECT 1 FROM subscribers AS s WHERE s.subscriber_id = c.subscriber_id) THEN 'orphan'
        ELSE 'ok' END AS reason
    FROM contacts AS c
) GROUP BY reason"""

_OFFSETS = {s: int(rule.split()[2]) for s, rule in SEGMENT_RULES.items()}
_SEG_OFFSETS = ", ".join(f"('{s}', {n})" for s, n in _OFFSETS.items())

_RULED = "ruled AS (\n" + "\n    UNION ALL\n".join(
    f"    SELECT '{s}' AS segment_id, e.* FROM eligible AS e WHERE {rule}" for s, rule in SEGMENT_RULES.items()
) + "\n)"

ELIGIBILITY_FUNNEL = AUDIENCE_CTES + f""",
segs AS (SELECT * FROM (VALUES {_SEG_OFFSETS}) AS t(segment_id, day_offset)),
{_RULED}
SELECT DATE '$run_date' AS run_date, g.segment_id,
  (SELECT count(*) FROM subscription_orders AS o
    WHERE o.state = 'CO' AND o.status = 'ACTIVO' AND o.order_type IN ('NUEVO', 'RENOVACION')
      AND CAST(o.activated_at AS DATE) = DATE '$run_date' - g.day_offset) AS n_orders,
  (SELECT count(*) FROM joined AS j WHERE j.day_offset = g.day_offset) AS n_joined,
  (SELECT count(*) FROM eligible AS e WHERE e.day_offset = g.day_offset) AS n_unsuppressed,
  (SELECT count(*) FROM ruled AS r WHERE r.segment_id = g.segment_id) AS n_rule,
  (SELECT count(*) FROM kept AS k WHERE k.segment_id = g.segment_id) AS n_kept,
  (SELECT count(*) FROM audience AS a WHERE a.segment_id = g.segment_id) AS n_recipients
FROM segs AS g"""

# Candidates: every audience condition except suppression; holders as in the audience.
_CANDIDATES = "candidates AS (\n" + "\n    UNION ALL\n".join(
    f"    SELECT DISTINCT '{s}' AS segment_id, e.email FROM joined AS e WHERE {rule}"
    + (f" AND e.raw_email NOT IN {_HOLDERS_B2B}" if s == "b2b" else "")
    for s, rule in SEGMENT_RULES.items()
) + "\n)"

BOUNCE_SUPPRESSION_REPORT = AUDIENCE_CTES + f""",
segs AS (SELECT * FROM (VALUES {_SEG_OFFSETS}) AS t(segment_id, day_offset)),
{_CANDIDATES},
flags AS (SELECT count(*) FILTER (WHERE destination IS NULL) > 0 AS has_null FROM hard_bounces),
marked AS (
    SELECT c.segment_id, c.email,
           EXISTS (SELECT 1 FROM hard_bounces AS b WHERE b.destination = c.email) AS stored,
           EXISTS (SELECT 1 FROM hard_bounces AS b WHERE lower(trim(b.destination, ' ')) = c.email) AS folded
    FROM candidates AS c
)
SELECT DATE '$run_date' AS run_date, g.segment_id,
       count(m.email) FILTER (WHERE (SELECT has_null FROM flags) OR m.stored) AS n_suppressed,
       count(m.email) FILTER (WHERE NOT m.stored AND m.folded) AS n_case_escapes
FROM segs AS g LEFT JOIN marked AS m ON m.segment_id = g.segment_id
GROUP BY g.segment_id"""

WELCOME_JOURNEY = AUDIENCE_CTES + _POSITIONS + """,
steps AS (SELECT DISTINCT a.email, a.run_date, a.segment_id, p.position FROM audience AS a JOIN positions AS p USING (segment_id))
SELECT email, list({'run_date': run_date, 'segment_id': segment_id} ORDER BY run_date, position) AS steps,
       count(*) AS n_steps
FROM steps GROUP BY email"""

ACTIVATION_STREAM_COUNTS = """
SELECT CAST(activated_at AS DATE) AS activation_date, subscription_type, count(*) AS n_orders
FROM subscription_orders
WHERE state = 'CO' AND status = 'ACTIVO' AND order_type IN ('NUEVO', 'RENOVACION') AND activated_at IS NOT NULL
GROUP BY CAST(activated_at AS DATE), subscription_type"""

RUN_SUMMARY = ENDPOINT_CTES + f"""
SELECT s.run_date, s.segment_id,
       (SELECT count(*) FROM audience AS a WHERE a.run_date = s.run_date AND a.segment_id = s.segment_id) AS n_recipients,
       s.n_final,
       (SELECT count(*) FROM audience AS a WHERE a.run_date = s.run_date AND a.segment_id = s.segment_id) = 0
           AND s.n_final > 0 AS used_seeds,
       s.n_final AS n_exported,
       s.n_final AS n_registered,
       s.n_final = 0 AS is_paused,
       CASE WHEN s.n_final > 0 THEN strftime(({_START}) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ') END AS start_time
FROM sizes AS s
WHERE s.run_date = CAST(TIMESTAMP '$as_of' AS DATE)
  AND EXISTS (SELECT 1 FROM run_ledger WHERE job_name = 'Adempiere'
              HAVING CAST(max(last_run_at) AS DATE) = CAST(TIMESTAMP '$as_of' AS DATE))"""

SEED_BOUNCE_CHECK = f"""
WITH seeds AS ({SEED_NORMALIZE})
SELECT s.email, s.greeting,
       EXISTS (SELECT 1 FROM hard_bounces AS b WHERE b.destination = s.email) AS bounced_as_stored,
       (SELECT count(*) FROM hard_bounces AS b WHERE lower(trim(b.destination, ' ')) = s.email) AS n_reports
FROM seeds AS s
WHERE EXISTS (SELECT 1 FROM hard_bounces AS b WHERE b.destination = s.email OR lower(trim(b.destination, ' ')) = s.email)"""
