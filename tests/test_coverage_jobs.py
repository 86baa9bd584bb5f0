"""Coverage jobs, brand runs and the published suppression list equal their reference SQL."""

import pytest
from pyspark.sql import functions as F

from cohortcast import catalog as cat
from cohortcast.jobs import audience_jobs, audience_sql, campaign_sql, coverage_jobs, run_jobs, stream_jobs
from cohortcast.jobs import defaults as d
from cohortcast.operators.coverage import account_groups
from cohortcast.plans import daily
from cohortcast.streaming import bounces
from tests.compare import assert_same, spark_rows

CASES = [
    (coverage_jobs.uncovered_subscribers, coverage_jobs.UNCOVERED_SUBSCRIBERS),
    (coverage_jobs.bounce_attribution, coverage_jobs.BOUNCE_ATTRIBUTION),
    (coverage_jobs.account_groups, coverage_jobs.ACCOUNT_GROUPS),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, query):
    location = request.getfixturevalue(which)
    assert_same(job(spark, location), location, audience_sql.render(query, **audience_sql.date_params(d.RUN_DATE)))


def test_accounts_are_grouped_through_chains(spark):
    rows = [(1, "a@x"), (2, " A@x "), (2, "b@x"), (3, "B@X"), (4, None), (5, "@x"), (6, "@x"), (7, "x@"), (8, "x@"), (2, "b@x")]
    got = account_groups(spark.createDataFrame(rows, "subscriber_id long, email string"))
    assert {tuple(r) for r in got.collect()} == {(1, 1, 3), (2, 1, 3), (3, 1, 3), *((i, i, 1) for i in (4, 5, 6, 7, 8))}
    assert account_groups(spark.createDataFrame([], "subscriber_id long, email string")).count() == 0


def test_each_brand_runs_as_if_alone(spark, sf001, tmp_path):
    both = run_jobs.brand_welcome_runs(spark, sf001, output=str(tmp_path / "both")).persist()
    params = dict(audience_sql.date_params(d.DAILY_AS_OF.date()), as_of=d.DAILY_AS_OF)
    assert_same(both.where("brand = 'Marca'").drop("brand"), sf001, audience_sql.render(campaign_sql.DAILY_WELCOME_RUN, **params))
    revista = audience_sql.render(campaign_sql.DAILY_WELCOME_RUN, **params)
    for marca, own in (("%PRODUCTO_MARCA%", "%REVISTA%"), ("[Marca]", "[Revista]"), ("'project-1'", "'project-revista'")):
        revista = revista.replace(marca, own)
    assert_same(both.where("brand = 'Revista'").drop("brand"), sf001, revista)
    again = run_jobs.brand_welcome_runs(spark, sf001, output=str(tmp_path / "both"))
    assert again.isEmpty()  # both ran today


def test_a_failing_brand_leaves_the_others_alone(spark, sf001, tmp_path):
    marca, revista = run_jobs.default_brands(spark)
    broken = daily.Brand("Marca", marca.policy, marca.catalog.withColumn("segment_name", F.lit("")), marca.jobs)
    with pytest.raises(ExceptionGroup) as error:
        run_jobs.brand_welcome_runs(spark, sf001, brands=[broken, revista], output=str(tmp_path))
    assert isinstance(error.value.exceptions[0], cat.CatalogError)
    assert daily.RunOutputs(spark, daily.brand_folder(str(tmp_path), revista)).ledger.table.exists()
    assert not daily.RunOutputs(spark, daily.brand_folder(str(tmp_path), broken)).ledger.table.exists()


def test_audience_from_the_published_list(spark, sf001, tmp_path):
    got = stream_jobs.audience_with_published_suppression(spark, sf001, output=str(tmp_path / "list"))
    want = spark_rows(audience_jobs.all_segments(spark, sf001))
    assert spark_rows(got.drop("segment_name")) == want and want
    with pytest.raises(LookupError):
        bounces.published_suppression_list(spark, str(tmp_path / "none"))
    table = bounces.suppression_list_table(spark, str(tmp_path / "empty"))
    bounces.publish_changes(table, spark.createDataFrame([], bounces.SUPPRESSION_LIST))
    assert bounces.published_suppression_list(spark, str(tmp_path / "empty")).count() == 0
