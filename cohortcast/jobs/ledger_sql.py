"""DuckDB check SQL for the ledger and clock jobs. Placeholders: ``$as_of``, ``$start``, ``$end``."""

ZONE = "America/Santiago"
WELCOME = "Bienvenida nuevos clientes [Marca]"
UPSTREAM = "Adempiere"


def _utc(t: str) -> str:
    return f"(({t}) AT TIME ZONE '{ZONE}') AT TIME ZONE 'UTC'"


def _offset_minutes(t: str) -> str:
    return f"date_diff('minute', {_utc(t)}, {t})"


_MS = "date_trunc('millisecond', last_run_at)"

LEDGER_LOOKUP = f"""
SELECT job_name, max(last_run_at) AS last_run_at, count(*) AS n_rows FROM run_ledger
WHERE job_name IN ('{UPSTREAM}', '{WELCOME}') GROUP BY job_name"""

UPSTREAM_GATE = f"""
SELECT n.job_name, l.last_run_at, coalesce(CAST(l.last_run_at AS DATE) = DATE '$as_of', false) AS is_fresh
FROM (SELECT '{UPSTREAM}' AS job_name) AS n
LEFT JOIN (SELECT job_name, max(last_run_at) AS last_run_at FROM run_ledger GROUP BY job_name) AS l USING (job_name)"""

ONCE_A_DAY_GATE = f"""
SELECT n.job_name, coalesce(CAST(l.last_run_at AS DATE) = DATE '$as_of', false) AS ran_today,
       NOT coalesce(CAST(l.last_run_at AS DATE) = DATE '$as_of', false) AS is_due
FROM (SELECT '{WELCOME}' AS job_name) AS n
LEFT JOIN (SELECT job_name, max(last_run_at) AS last_run_at FROM run_ledger GROUP BY job_name) AS l USING (job_name)"""

SAME_DAY = """
SELECT job_name, last_run_at, coalesce(CAST(last_run_at AS DATE) = DATE '$as_of', false) AS same_day FROM run_ledger"""

SEND_TIME = f"""
SELECT job_name, last_run_at,
  CASE WHEN last_run_at IS NULL THEN NULL
       WHEN hour({_MS}) >= 12
         THEN ((({_MS}) AT TIME ZONE '{ZONE}') + INTERVAL 30 MINUTE) AT TIME ZONE '{ZONE}'
       ELSE CAST(CAST(last_run_at AS DATE) AS TIMESTAMP) + INTERVAL 12 HOUR
            + (millisecond({_MS}) % 1000) * INTERVAL 1 MILLISECOND
  END AS send_time
FROM run_ledger"""

SCHEDULE_END = f"SELECT job_name, last_run_at, {_MS} + INTERVAL 2 MONTH AS schedule_end FROM run_ledger"


def _label(t: str) -> str:
    hours = f"CAST(trunc({_offset_minutes(t)} / 60.0) AS INTEGER)"
    return (f"CASE WHEN {t} IS NULL THEN NULL WHEN {hours} <= 0 THEN 'UTC-' || lpad(CAST(abs({hours}) AS VARCHAR), 2, '0') "
            f"ELSE 'UTC+' || lpad(CAST({hours} AS VARCHAR), 2, '0') END")


UTC_OFFSET_LABEL = f"SELECT job_name, last_run_at, {_label('last_run_at')} AS label FROM run_ledger"

NEXT_RUN_TIME = """
SELECT job_name, last_run_at, CAST(CAST(last_run_at AS DATE) + 1 AS TIMESTAMP) + INTERVAL 316 MINUTE AS next_run
FROM run_ledger"""


def elapsed_sql(start: str, end: str) -> str:
    d = f"(((epoch_ms({end}) - epoch_ms({start})) % 86400000) + 86400000) % 86400000"
    hms = f"printf('%02d:%02d:%02d', {d} // 3600000, ({d} // 60000) % 60, ({d} // 1000) % 60)"
    full = f"printf('%02d:%02d:%02d.%03d', {d} // 3600000, ({d} // 60000) % 60, ({d} // 1000) % 60, {d} % 1000)"
    return f"CASE WHEN {start} IS NULL OR {end} IS NULL THEN NULL WHEN {hms} = '00:00:00' THEN {full} ELSE {hms} END"


ELAPSED_LABEL = f"""
SELECT job_name, last_run_at, next_run_at,
       {elapsed_sql("date_trunc('millisecond', last_run_at)", "date_trunc('millisecond', next_run_at)")} AS elapsed
FROM run_ledger"""


def _iso_offset(t: str) -> str:
    m = _offset_minutes(t)
    return (f"CASE WHEN {m} < 0 THEN '-' ELSE '+' END || printf('%02d:%02d', abs({m}) // 60, abs({m}) % 60)")


TIME_LABELS = f"""
SELECT job_name, last_run_at,
       strftime({_utc(_MS)}, '%Y-%m-%dT%H:%M:%S.%gZ') AS iso_utc,
       strftime(last_run_at, '%Y-%m-%dT%H:%M:%S') || {_iso_offset('last_run_at')} AS iso_local,
       strftime(last_run_at, '%Y-%m-%d %H:%M:%S') AS local_label
FROM run_ledger"""

LEDGER_UPSERT = f"""
WITH run AS (
    SELECT TIMESTAMP '$end' AS finished,
           {elapsed_sql("TIMESTAMP '$start'", "TIMESTAMP '$end'")} AS elapsed,
           CAST(CAST(TIMESTAMP '$end' AS DATE) + 1 AS TIMESTAMP) + INTERVAL 316 MINUTE AS next_run
)
SELECT l.job_name, l.language,
       CASE WHEN l.job_name = '{WELCOME}' THEN r.finished ELSE l.last_run_at END AS last_run_at,
       CASE WHEN l.job_name = '{WELCOME}' THEN r.elapsed ELSE l.elapsed END AS elapsed,
       l.frequency,
       CASE WHEN l.job_name = '{WELCOME}' THEN r.next_run ELSE l.next_run_at END AS next_run_at,
       CASE WHEN l.job_name = '{WELCOME}' THEN '[Ver campaña en AWS Pinpoint]' ELSE l.comment END AS comment
FROM run_ledger AS l CROSS JOIN run AS r
UNION ALL
SELECT '{WELCOME}', 'NodeJS', r.finished, r.elapsed, 'Diaria', r.next_run, '[Ver campaña en AWS Pinpoint]'
FROM run AS r WHERE NOT EXISTS (SELECT 1 FROM run_ledger WHERE job_name = '{WELCOME}')"""
