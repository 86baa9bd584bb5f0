"""DuckDB check SQL for the campaign and run jobs.

Built on the final-audience CTEs of ``audience_sql``; placeholders as there, plus ``$as_of``
(the run's local start time) and ``$display_time`` (it as 'yyyy-MM-dd HH:mm:ss').
"""

from cohortcast.catalog import DEFAULT_SEGMENTS
from cohortcast.jobs.audience_sql import FINAL_CTES, export_clean_sql
from cohortcast.jobs.ledger_sql import UPSTREAM, WELCOME, ZONE

_NAMES = ", ".join(f"('{sid}', '{name}', '{tpl}')" for sid, _, name, tpl, *_ in DEFAULT_SEGMENTS)

_ENDPOINTS = f""",
names AS (
    SELECT * FROM (VALUES {_NAMES}) AS t(segment_id, segment_name, template)
),
endpoints AS (
    SELECT f.run_date, f.segment_id, 'project-1' AS project_id, 'EMAIL' AS channel_type,
           {export_clean_sql('f.email', lower=True)} AS address, 'NONE' AS opt_out,
           md5({export_clean_sql('f.email', lower=True)}) AS email_md5,
           {export_clean_sql('f.greeting')} AS greeting,
           md5(CAST(f.run_date AS VARCHAR) || '|' || n.segment_name) AS batch_token
    FROM final AS f JOIN names AS n USING (segment_id)
),
sizes AS (
    SELECT sl.run_date, sl.segment_id, count(f.segment_id) AS n_final
    FROM slots AS sl LEFT JOIN final AS f ON f.run_date = sl.run_date AND f.segment_id = sl.segment_id
    GROUP BY sl.run_date, sl.segment_id
)"""

ENDPOINT_CTES = FINAL_CTES + _ENDPOINTS
_COLUMNS = "run_date, segment_id, project_id, channel_type, address, opt_out, email_md5, greeting, batch_token"

ENDPOINT_ROWS = ENDPOINT_CTES + f"\nSELECT {_COLUMNS} FROM endpoints"

ENDPOINT_EXPORT = ENDPOINT_CTES + "\nSELECT run_date, segment_id, count(*) AS n_rows FROM endpoints GROUP BY run_date, segment_id"

ENDPOINT_IMPORT = ENDPOINT_ROWS

SEGMENT_DEFINITIONS = ENDPOINT_CTES + """
SELECT s.run_date, s.segment_id, 'project-1' AS project_id, 'segment-' || s.segment_id AS remote_segment_id,
       n.segment_name || ' ' || '$display_time' AS display_name,
       MAP {'incluirEnEnvio': {'values': [md5(CAST(s.run_date AS VARCHAR) || '|' || n.segment_name)], 'type': 'INCLUSIVE'}}
           AS dimensions
FROM sizes AS s JOIN names AS n USING (segment_id)
WHERE s.n_final > 0 AND s.run_date = CAST(TIMESTAMP '$as_of' AS DATE)"""

_T = "date_trunc('millisecond', TIMESTAMP '$as_of')"
_START = (f"CASE WHEN hour({_T}) >= 12 THEN ({_T} AT TIME ZONE '{ZONE}') + INTERVAL 30 MINUTE "
          f"ELSE (CAST(CAST({_T} AS DATE) AS TIMESTAMP) + INTERVAL 12 HOUR + (millisecond({_T}) % 1000) * INTERVAL 1 MILLISECOND) "
          f"AT TIME ZONE '{ZONE}' END")
_END = f"({_T} + INTERVAL 2 MONTH) AT TIME ZONE '{ZONE}'"
_OFFSET_HOURS = (f"CAST(trunc(date_diff('minute', (TIMESTAMP '$as_of' AT TIME ZONE '{ZONE}') AT TIME ZONE 'UTC', "
                 f"TIMESTAMP '$as_of') / 60.0) AS INTEGER)")
_LABEL = (f"CASE WHEN {_OFFSET_HOURS} <= 0 THEN 'UTC-' || lpad(CAST(abs({_OFFSET_HOURS}) AS VARCHAR), 2, '0') "
          f"ELSE 'UTC+' || lpad(CAST({_OFFSET_HOURS} AS VARCHAR), 2, '0') END")


def _iso(instant: str) -> str:
    return f"strftime(({instant}) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ')"


CAMPAIGN_PLAN = ENDPOINT_CTES + f"""
SELECT s.run_date, s.segment_id, 'project-1' AS project_id, 'campaign-' || s.segment_id AS campaign_id,
       s.n_final = 0 AS is_paused,
       CASE WHEN s.n_final > 0 THEN {{'start_time': {_iso(_START)}, 'end_time': {_iso(_END)},
                                     'frequency': 'MONTHLY', 'timezone': {_LABEL}}} END AS schedule,
       CASE WHEN s.n_final > 0 THEN n.template END AS template,
       CASE WHEN s.n_final > 0 THEN n.segment_name END AS name,
       CASE WHEN s.n_final > 0 THEN 'segment-' || s.segment_id END AS remote_segment_id
FROM sizes AS s JOIN names AS n USING (segment_id)
WHERE s.run_date = CAST(TIMESTAMP '$as_of' AS DATE)"""

SEGMENT_MEMBERS = ENDPOINT_CTES + """
SELECT CAST(TIMESTAMP '$as_of' AS DATE) AS run_date, e.segment_id, e.address, e.greeting, e.batch_token,
       e.run_date AS endpoint_run_date
FROM endpoints AS e
JOIN sizes AS s ON s.segment_id = e.segment_id AND s.run_date = CAST(TIMESTAMP '$as_of' AS DATE) AND s.n_final > 0
JOIN names AS n ON n.segment_id = e.segment_id
WHERE e.batch_token = md5(CAST(CAST(TIMESTAMP '$as_of' AS DATE) AS VARCHAR) || '|' || n.segment_name)"""

# The daily run returns the day's endpoint rows only when both gates pass.
_GATES = f"""
  AND EXISTS (SELECT 1 FROM run_ledger WHERE job_name = '{UPSTREAM}'
              HAVING CAST(max(last_run_at) AS DATE) = CAST(TIMESTAMP '$as_of' AS DATE))
  AND NOT EXISTS (SELECT 1 FROM run_ledger WHERE job_name = '{WELCOME}'
                  HAVING CAST(max(last_run_at) AS DATE) = CAST(TIMESTAMP '$as_of' AS DATE))"""

DAILY_WELCOME_RUN = ENDPOINT_CTES + f"\nSELECT {_COLUMNS} FROM endpoints WHERE true" + _GATES
DAILY_DRY_RUN = DAILY_WELCOME_RUN
DAILY_RUN_RESTART = DAILY_WELCOME_RUN

# Day by day, the once-a-day gate sees the latest run of the welcome job: the initial ledger's
# until the loop first runs, then the loop's own last run.
DAILY_LOOP_REPLAY = "WITH RECURSIVE" + ENDPOINT_CTES[len("WITH"):] + f""",
initial AS (SELECT max(last_run_at) AS latest FROM run_ledger WHERE job_name = '{WELCOME}'),
walk AS (
    SELECT DATE '$first_date' AS d,
           NOT coalesce(CAST(latest AS DATE) = DATE '$first_date', false) AS ran,
           CASE WHEN NOT coalesce(CAST(latest AS DATE) = DATE '$first_date', false)
                THEN CAST(DATE '$first_date' AS TIMESTAMP) + INTERVAL 316 MINUTE ELSE latest END AS latest
    FROM initial
    UNION ALL
    SELECT CAST(w.d + 1 AS DATE),
           NOT coalesce(CAST(w.latest AS DATE) = CAST(w.d + 1 AS DATE), false),
           CASE WHEN NOT coalesce(CAST(w.latest AS DATE) = CAST(w.d + 1 AS DATE), false)
                THEN CAST(CAST(w.d + 1 AS DATE) AS TIMESTAMP) + INTERVAL 316 MINUTE ELSE w.latest END
    FROM walk AS w WHERE w.d < DATE '$last_date'
)
SELECT w.d AS run_date, w.ran,
       CASE WHEN w.ran THEN (SELECT count(*) FROM final AS f WHERE f.run_date = w.d) ELSE 0 END AS n_endpoints
FROM walk AS w"""

REGISTRY_BATCHES = ENDPOINT_CTES + """
SELECT run_date, segment_id, project_id, count(*) AS n_endpoints, count(DISTINCT address) AS n_addresses,
       list_sort(list_distinct(list(batch_token))) AS batch_tokens
FROM endpoints GROUP BY run_date, segment_id, project_id"""
