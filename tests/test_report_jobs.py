"""Report jobs equal their DuckDB check SQL; approximate counts stay within 5% (exact up to 100)."""

import pytest
from pyspark.sql import functions as F

from cohortcast.jobs import audience_sql, report_jobs
from cohortcast.jobs import defaults as d
from cohortcast.jobs import report_sql as sql
from tests.compare import assert_same, duck

ONE = audience_sql.date_params(d.RUN_DATE)
RANGE = audience_sql.range_params(d.FIRST_RUN_DATE, d.LAST_RUN_DATE)

CASES = [
    ("segment_overlap", report_jobs.segment_overlap, sql.SEGMENT_OVERLAP, ONE),
    ("shared_addresses", report_jobs.shared_addresses, sql.SHARED_ADDRESSES, ONE),
    ("contact_quality_report", report_jobs.contact_quality_report, sql.CONTACT_QUALITY_REPORT, ONE),
    ("eligibility_funnel", report_jobs.eligibility_funnel, sql.ELIGIBILITY_FUNNEL, ONE),
    ("bounce_suppression_report", report_jobs.bounce_suppression_report, sql.BOUNCE_SUPPRESSION_REPORT, ONE),
    ("welcome_journey", report_jobs.welcome_journey, sql.WELCOME_JOURNEY, RANGE),
    ("run_summary", report_jobs.run_summary, sql.RUN_SUMMARY, dict(audience_sql.date_params(d.DAILY_AS_OF.date()), as_of=d.DAILY_AS_OF)),
    ("seed_bounce_check", report_jobs.seed_bounce_check, sql.SEED_BOUNCE_CHECK, ONE),
]


@pytest.mark.parametrize("name,job,query,params", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_check_sql(spark, request, which, name, job, query, params):
    location = request.getfixturevalue(which)
    # no seed recipient of the test tables has bounced; test_edge_cases has one that did
    may_be_empty = job is report_jobs.seed_bounce_check
    assert_same(job(spark, location), location, audience_sql.render(query, **params), may_be_empty=may_be_empty)


def _within(estimate: float, exact: int) -> bool:
    return estimate == exact if exact <= 100 else abs(estimate - exact) <= 0.05 * exact


def test_approx_segment_sizes(spark, sf001):
    got = {(r.run_date, r.segment_id): r.approx_recipients for r in report_jobs.approx_segment_sizes(spark, sf001).collect()}
    exact = duck(sf001).sql(
        audience_sql.render(audience_sql.AUDIENCE_CTES + "\nSELECT run_date, segment_id, count(DISTINCT email) FROM audience GROUP BY ALL", **RANGE)
    ).fetchall()
    assert set(got) == {(r[0], r[1]) for r in exact}
    assert all(_within(got[(r[0], r[1])], r[2]) for r in exact)


def test_approx_distinct_bounces(spark, sf001):
    got = {r.bounce_date: r.approx_destinations for r in report_jobs.approx_distinct_bounces(spark, sf001).collect()}
    exact = duck(sf001).sql(
        "SELECT CAST(bounced_at AS DATE), count(DISTINCT destination) FROM hard_bounces GROUP BY 1"
    ).fetchall()
    assert set(got) == {r[0] for r in exact}
    assert all(_within(got[r[0]], r[1]) for r in exact)
