"""Plan shape: no Python in the plan, filters reach the scans, schemas are enforced."""

import contextlib
import datetime as dt
import io

import pytest

from cohortcast import catalog as cat
from cohortcast.operators import audience as aud
from cohortcast.sources import tables
from cohortcast.sources.local import local_frame
from cohortcast.sources.tables import SchemaError, conform


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_audience_plan_is_jvm_only_and_pushes_filters(spark, sf001):
    src = tables.load_sources(spark, sf001)
    plan = _plan(aud.all_segments(src, cat.default_catalog(spark), dt.date(2024, 2, 6)))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert python_node not in plan
    assert "GreaterThanOrEqual(activated_at,2024-01-18T00:00)" in plan
    assert "LessThan(activated_at,2024-02-06T00:00)" in plan
    for table in ("order_lines", "subscription_orders", "contacts", "subscribers"):
        assert plan.count(f"{table}.parquet") == 1  # holders of an excluded plan come from the same pass
    assert "StringContains(email,@)" in plan


def test_normalized_exclusion_drops_more(spark, sf001):
    src = tables.load_sources(spark, sf001)
    c = cat.default_catalog(spark)
    day = dt.date(2024, 2, 7)
    raw = aud.audience_stages(src, c, day).recipients.where("segment_id = 'b2b'").count()
    norm = aud.audience_stages(src, c, day, match="normalized").recipients.where("segment_id = 'b2b'").count()
    assert norm < raw


def test_schema_errors_name_table_and_column(spark):
    # Made-up tables with a missing and a mistyped column.
    missing = local_frame(spark, [(1, "a@x.com")], "subscriber_id long, email string")
    with pytest.raises(SchemaError, match="contacts: column active is missing"):
        conform(missing, tables.schemas.CONTACTS, "contacts")
    mistyped = local_frame(spark, [("1", "n", "N")], "subscriber_id string, name string, person_type string")
    with pytest.raises(SchemaError, match="subscribers: column subscriber_id is string, expected bigint"):
        conform(mistyped, tables.schemas.SUBSCRIBERS, "subscribers")
    narrow = local_frame(spark, [(1, "n", "N", "extra")], "subscriber_id int, name string, person_type string, x string")
    assert conform(narrow, tables.schemas.SUBSCRIBERS, "subscribers").columns == ["subscriber_id", "name", "person_type"]
