"""Column functions against fixed vectors. Zone: America/Santiago."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortcast.functions import clock, text

ZONE = "America/Santiago"


def one(spark, expr):
    return spark.range(1).select(expr.alias("v")).collect()[0].v


@pytest.mark.parametrize(
    "name,want",
    [("ana-maría PÉREZ", "Ana-María Pérez"), ("o'higgins", "O'Higgins"), ("j.p. ñuñez", "J.P. Ñuñez"), ("x2y 3rd", "X2y 3rd")],
)
def test_title_case(spark, name, want):
    assert one(spark, text.title_case(F.lit(name))) == want


def test_greeting_keeps_outer_spaces(spark):
    assert one(spark, text.greeting_name(F.lit(" ana"))) == " Ana; "


def test_md5_of_null_address(spark):
    assert one(spark, text.email_md5(F.lit(None).cast("string"))) == "d41d8cd98f00b204e9800998ecf8427e"


@pytest.mark.parametrize(
    "name,token",
    [("1 de 7 segmentoA", "5d846f33b35c7fb77a2258269a35cabd"), ("5 de 7 segmentoB (condición especial)", "97e97e344e9973354f014929702d28dc")],
)
def test_batch_token(spark, name, token):
    assert one(spark, text.batch_token(F.lit(dt.date(2024, 1, 25)), F.lit(name))) == token


def test_export_clean_strips_every_outer_whitespace(spark):
    raw = "\t  Ana@X.com  ﻿"
    assert one(spark, text.export_clean(F.lit(raw), lower=True)) == "ana@x.com"
    assert one(spark, text.normalize_email(F.lit(raw))) == "\t  ana@x.com  ﻿".strip(" ")


@pytest.mark.parametrize(
    "t,want",
    [
        (dt.datetime(2024, 1, 25, 5, 16, 0, 250000), dt.datetime(2024, 1, 25, 12, 0, 0, 250000)),
        (dt.datetime(2024, 1, 25, 11, 59, 59), dt.datetime(2024, 1, 25, 12, 0, 0)),
        (dt.datetime(2024, 1, 25, 12, 0, 0), dt.datetime(2024, 1, 25, 12, 30, 0)),
        (dt.datetime(2024, 1, 25, 23, 45, 0), dt.datetime(2024, 1, 26, 0, 15, 0)),
    ],
)
def test_send_time(spark, t, want):
    assert one(spark, clock.send_time(clock.ntz_literal(t), ZONE)) == want


def test_schedule_end_clamps_day(spark):
    assert one(spark, clock.schedule_end(clock.ntz_literal(dt.datetime(2023, 12, 31, 5, 16)))) == dt.datetime(2024, 2, 29, 5, 16)


@pytest.mark.parametrize("d,label", [(dt.datetime(2024, 1, 25, 12), "UTC-03"), (dt.datetime(2024, 7, 25, 12), "UTC-04")])
def test_utc_offset_label(spark, d, label):
    assert one(spark, clock.utc_offset_label(clock.ntz_literal(d), ZONE)) == label
    assert one(spark, clock.utc_offset_label(clock.ntz_literal(d), "Asia/Kolkata")) == "UTC+05"
    assert one(spark, clock.utc_offset_label(clock.ntz_literal(d), "UTC")) == "UTC-00"


def test_next_run_time(spark):
    assert one(spark, clock.next_run_time(clock.ntz_literal(dt.datetime(2024, 1, 25, 3, 0)))) == dt.datetime(2024, 1, 26, 5, 16)


@pytest.mark.parametrize(
    "ms,label", [(250, "00:00:00.250"), (61_000, "00:01:01"), ((25 * 3600 + 61) * 1000, "01:01:01"), (86_400_000, "00:00:00.000")]
)
def test_elapsed_label(spark, ms, label):
    start = dt.datetime(2024, 1, 25, 5, 16)
    end = start + dt.timedelta(milliseconds=ms)
    assert one(spark, clock.elapsed_label(clock.ntz_literal(start), clock.ntz_literal(end))) == label


def test_iso_labels(spark):
    t = clock.ntz_literal(dt.datetime(2024, 1, 25, 12, 0, 0))
    assert one(spark, clock.iso_utc(t, ZONE)) == "2024-01-25T15:00:00.000Z"
    assert one(spark, clock.iso_local(t, ZONE)) == "2024-01-25T12:00:00-03:00"
    assert one(spark, clock.local_label(t)) == "2024-01-25 12:00:00"


def test_same_day_null_is_false(spark):
    assert one(spark, clock.same_day(F.lit(None).cast("timestamp_ntz"), clock.ntz_literal(dt.datetime(2024, 1, 25)))) is False


def test_session_zone_does_not_matter(spark):
    t = clock.ntz_literal(dt.datetime(2024, 1, 25, 23, 45))
    before = one(spark, F.struct(clock.send_time(t, ZONE), clock.iso_utc(t, ZONE), clock.iso_local(t, ZONE)))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        after = one(spark, F.struct(clock.send_time(t, ZONE), clock.iso_utc(t, ZONE), clock.iso_local(t, ZONE)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after
