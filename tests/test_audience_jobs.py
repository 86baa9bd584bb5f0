"""Each audience job equals its DuckDB check SQL at sf0.01 and on the odd tables."""

import pytest

from cohortcast.jobs import audience_jobs as jobs
from cohortcast.jobs import audience_sql as sql
from cohortcast.jobs import defaults as d
from tests.compare import assert_same

DATE = sql.date_params(d.RUN_DATE)
RANGE = sql.range_params(d.FIRST_RUN_DATE, d.LAST_RUN_DATE)

CASES = [
    ("source_load", jobs.source_load, sql.SOURCE_LOAD, DATE),
    ("valid_email", jobs.valid_email, sql.VALID_EMAIL, DATE),
    ("primary_contact", jobs.primary_contact, sql.PRIMARY_CONTACT, DATE),
    ("person_type_filter", jobs.person_type_filter, sql.PERSON_TYPE_FILTER, DATE),
    ("brand_product", jobs.brand_product, sql.BRAND_PRODUCT, DATE),
    ("live_order", jobs.live_order, sql.LIVE_ORDER, DATE),
    ("normalize_email", jobs.normalize_email, sql.NORMALIZE_EMAIL, DATE),
    ("export_clean", jobs.export_clean, sql.EXPORT_CLEAN, DATE),
    ("email_md5", jobs.email_md5, sql.EMAIL_MD5, DATE),
    ("greeting_name", jobs.greeting_name, sql.GREETING_NAME, DATE),
    ("join_contact_subscriber", jobs.join_contact_subscriber, sql.JOIN_CONTACT_SUBSCRIBER, DATE),
    ("join_contact_line", jobs.join_contact_line, sql.JOIN_CONTACT_LINE, DATE),
    ("join_line_order", jobs.join_line_order, sql.JOIN_LINE_ORDER, DATE),
    ("suppress_bounces", jobs.suppress_bounces, sql.SUPPRESS_BOUNCES, DATE),
    ("distinct_bounce_destinations", jobs.distinct_bounce_destinations, sql.DISTINCT_BOUNCE_DESTINATIONS, DATE),
    ("activation_cohort", jobs.activation_cohort, sql.ACTIVATION_COHORT, DATE),
    ("subscription_type_rule", jobs.subscription_type_rule, sql.SUBSCRIPTION_TYPE_RULE, DATE),
    ("product_code_rule", jobs.product_code_rule, sql.PRODUCT_CODE_RULE, DATE),
    ("eligible_lines", jobs.eligible_lines, sql.ELIGIBLE_LINES, DATE),
    ("all_segments", jobs.all_segments, sql.ALL_SEGMENTS, DATE),
    ("dedupe_recipients", jobs.dedupe_recipients, sql.DEDUPE_RECIPIENTS, DATE),
    ("other_plan_holders", jobs.other_plan_holders, sql.OTHER_PLAN_HOLDERS, DATE),
    ("exclude_other_plan", jobs.exclude_other_plan, sql.EXCLUDE_OTHER_PLAN, DATE),
    ("segment_a1", jobs.segment_a1, sql.SEGMENT_A1, DATE),
    ("segment_b1", jobs.segment_b1, sql.SEGMENT_B1, DATE),
    ("segment_b2a", jobs.segment_b2a, sql.SEGMENT_B2A, DATE),
    ("segment_b2b", jobs.segment_b2b, sql.SEGMENT_B2B, DATE),
    ("segment_b2c", jobs.segment_b2c, sql.SEGMENT_B2C, DATE),
    ("segment_b3", jobs.segment_b3, sql.SEGMENT_B3, DATE),
    ("segment_b4", jobs.segment_b4, sql.SEGMENT_B4, DATE),
    ("segment_b5", jobs.segment_b5, sql.SEGMENT_B5, DATE),
    ("segment_b6", jobs.segment_b6, sql.SEGMENT_B6, DATE),
    ("segment_b7", jobs.segment_b7, sql.SEGMENT_B7, DATE),
    ("seed_normalize", jobs.seed_normalize, sql.SEED_NORMALIZE, DATE),
    ("seed_fallback", jobs.seed_fallback, sql.SEED_FALLBACK, RANGE),
    ("segment_sizes", jobs.segment_sizes, sql.SEGMENT_SIZES, RANGE),
]


@pytest.mark.parametrize("name,job,query,params", CASES, ids=[c[0] for c in CASES])
def test_matches_check_sql(spark, sf001, name, job, query, params):
    assert_same(job(spark, sf001), sf001, sql.render(query, **params))


@pytest.mark.parametrize(
    "name,job,query,params", [c for c in CASES if c[0] in {"all_segments", "eligible_lines", "seed_fallback", "dedupe_recipients", "suppress_bounces", "segment_b2b"}],
    ids=lambda c: c if isinstance(c, str) else "",
)
def test_odd_tables(spark, odd, name, job, query, params):
    assert_same(job(spark, odd), odd, sql.render(query, **params))
