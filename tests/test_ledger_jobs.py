"""Ledger and clock jobs equal their DuckDB check SQL."""

import pytest

from cohortcast.jobs import audience_sql
from cohortcast.jobs import defaults as d
from cohortcast.jobs import ledger_jobs as jobs
from cohortcast.jobs import ledger_sql as sql
from tests.compare import assert_same

P = dict(as_of=d.DAILY_AS_OF, start=jobs.UPSERT_START, end=jobs.UPSERT_END)

CASES = [
    ("ledger_lookup", jobs.ledger_lookup, sql.LEDGER_LOOKUP),
    ("upstream_gate", jobs.upstream_gate, sql.UPSTREAM_GATE),
    ("once_a_day_gate", jobs.once_a_day_gate, sql.ONCE_A_DAY_GATE),
    ("same_day", jobs.same_day, sql.SAME_DAY),
    ("send_time", jobs.send_time, sql.SEND_TIME),
    ("schedule_end", jobs.schedule_end, sql.SCHEDULE_END),
    ("utc_offset_label", jobs.utc_offset_label, sql.UTC_OFFSET_LABEL),
    ("next_run_time", jobs.next_run_time, sql.NEXT_RUN_TIME),
    ("elapsed_label", jobs.elapsed_label, sql.ELAPSED_LABEL),
    ("time_labels", jobs.time_labels, sql.TIME_LABELS),
    ("ledger_upsert", jobs.ledger_upsert, sql.LEDGER_UPSERT),
]


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_check_sql(spark, request, which, name, job, query):
    location = request.getfixturevalue(which)
    assert_same(job(spark, location), location, audience_sql.render(query, **P))
