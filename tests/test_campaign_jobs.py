"""Campaign and run jobs equal their DuckDB check SQL at sf0.01."""

import datetime as dt

import pytest

from cohortcast.jobs import audience_sql, campaign_jobs, run_jobs
from cohortcast.jobs import campaign_sql as sql
from cohortcast.jobs import defaults as d
from tests.compare import assert_same

R = d.RUN_DATE
AS_OF = d.as_of_for(R)
ONE = dict(audience_sql.date_params(R), as_of=AS_OF, display_time=AS_OF.isoformat(sep=" "))
TWO = dict(audience_sql.range_params(R - dt.timedelta(days=1), R), as_of=AS_OF, display_time=AS_OF.isoformat(sep=" "))
DAILY = dict(audience_sql.date_params(d.DAILY_AS_OF.date()), as_of=d.DAILY_AS_OF)
LOOP = dict(audience_sql.range_params(d.LOOP_FIRST_DAY, d.LOOP_LAST_DAY))
RANGE = audience_sql.range_params(d.FIRST_RUN_DATE, d.LAST_RUN_DATE)

CASES = [
    ("endpoint_rows", campaign_jobs.endpoint_rows, sql.ENDPOINT_ROWS, ONE),
    ("endpoint_export", campaign_jobs.endpoint_export, sql.ENDPOINT_EXPORT, ONE),
    ("endpoint_import", campaign_jobs.endpoint_import, sql.ENDPOINT_IMPORT, TWO),
    ("segment_definitions", campaign_jobs.segment_definitions, sql.SEGMENT_DEFINITIONS, ONE),
    ("campaign_plan", campaign_jobs.campaign_plan, sql.CAMPAIGN_PLAN, ONE),
    ("segment_members", campaign_jobs.segment_members, sql.SEGMENT_MEMBERS, TWO),
    ("registry_batches", campaign_jobs.registry_batches, sql.REGISTRY_BATCHES, TWO),
    ("daily_welcome_run", run_jobs.daily_welcome_run, sql.DAILY_WELCOME_RUN, DAILY),
    ("daily_dry_run", run_jobs.daily_dry_run, sql.DAILY_DRY_RUN, DAILY),
    ("daily_run_restart", run_jobs.daily_run_restart, sql.DAILY_RUN_RESTART, DAILY),
    ("audience_snapshot", run_jobs.audience_snapshot, audience_sql.SEED_FALLBACK, audience_sql.date_params(R)),
    ("dated_backfill", run_jobs.dated_backfill, audience_sql.SEED_FALLBACK, RANGE),
    ("daily_loop_replay", run_jobs.daily_loop_replay, sql.DAILY_LOOP_REPLAY, LOOP),
]


@pytest.mark.parametrize("name,job,query,params", CASES, ids=[c[0] for c in CASES])
def test_matches_check_sql(spark, sf001, name, job, query, params):
    assert_same(job(spark, sf001), sf001, audience_sql.render(query, **params))
