"""Clock expressions on local wall-clock times.

Times are ``TIMESTAMP_NTZ`` values holding local time in a named zone (``America/Santiago`` by
default). Every conversion names its zones explicitly, so results never depend on the session
time zone. Campaign scheduling works at millisecond precision; finer fractions are truncated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "America/Santiago"

# The daily job's planned start: 05:16:00 local time.
NEXT_RUN_MINUTES = 5 * 60 + 16
# Before noon a campaign is sent at 12:00; from noon on, 30 minutes after the run.
SEND_HOUR = 12
SEND_DELAY_MINUTES = 30
# A campaign schedule ends two calendar months after the run.
SCHEDULE_MONTHS = 2

_DAY_MS = 24 * 60 * 60 * 1000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def ntz_literal(value: dt.datetime | dt.date | str) -> Column:
    """A ``TIMESTAMP_NTZ`` literal; the value is taken as written, never shifted by a zone."""
    if isinstance(value, dt.datetime):
        value = value.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


def _micros(ts: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", _epoch(), ts)


def truncate_to_millis(ts: Column | str) -> Column:
    """Drop the sub-millisecond part of a local time."""
    ts = _col(ts)
    return F.timestamp_add("MICROSECOND", -F.pmod(_micros(ts), F.lit(1000)), ts)


def _epoch_millis(ts: Column) -> Column:
    us = _micros(ts)
    return ((us - F.pmod(us, F.lit(1000))) / F.lit(1000)).cast("long")


def _millis_of_second(ts: Column) -> Column:
    return F.floor(F.pmod(_micros(ts), F.lit(1_000_000)) / F.lit(1000)).cast("int")


def to_utc(ts: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """The UTC wall-clock time of a local time in ``zone``."""
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), _col(ts))


def from_utc(ts: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """The local wall-clock time in ``zone`` of a UTC time."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _col(ts))


def utc_offset_minutes(ts: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Offset of ``zone`` from UTC at local time ``ts``, in minutes (negative west of UTC)."""
    ts = _col(ts)
    return F.timestamp_diff("MINUTE", to_utc(ts, zone), ts)


def same_day(a: Column | str, b: Column | str) -> Column:
    """True when both times fall on the same calendar date as written; NULL gives false."""
    return F.coalesce(F.to_date(_col(a)) == F.to_date(_col(b)), F.lit(False))


def send_time(ts: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Campaign send time for a run at local time ``ts``.

    From 12:00 on it is 30 minutes of elapsed time later (a clock change counts as real time
    does); before that it is 12:00:00 the same day, keeping the run's milliseconds.
    """
    t = truncate_to_millis(ts)
    later = from_utc(F.timestamp_add("MINUTE", F.lit(SEND_DELAY_MINUTES), to_utc(t, zone)), zone)
    noon = F.timestamp_add(
        "MILLISECOND",
        _millis_of_second(t),
        F.timestamp_add("HOUR", F.lit(SEND_HOUR), F.to_date(t).cast("timestamp_ntz")),
    )
    return F.when(t.isNull(), F.lit(None).cast("timestamp_ntz")).when(F.hour(t) >= SEND_HOUR, later).otherwise(noon)


def schedule_end(ts: Column | str) -> Column:
    """Two calendar months after the run, same time of day, day clamped to the month's end."""
    return truncate_to_millis(ts) + F.expr(f"INTERVAL {SCHEDULE_MONTHS} MONTHS")


def utc_offset_label(ts: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Zone label sent with a schedule: 'UTC-03' west of UTC (and at UTC), 'UTC+05' east.

    Whole hours, truncated toward zero.
    """
    hours = (utc_offset_minutes(ts, zone) / F.lit(60)).cast("int")
    return F.when(
        hours <= 0, F.concat(F.lit("UTC-"), F.lpad(F.abs(hours).cast("string"), 2, "0"))
    ).otherwise(F.concat(F.lit("UTC+"), F.lpad(hours.cast("string"), 2, "0")))


def next_run_time(ts: Column | str) -> Column:
    """05:16:00.000 on the calendar day after ``ts``, even when ``ts`` is before 05:16."""
    day_after = F.date_add(F.to_date(_col(ts)), 1).cast("timestamp_ntz")
    return F.timestamp_add("MINUTE", F.lit(NEXT_RUN_MINUTES), day_after)


def elapsed_label(start: Column | str, end: Column | str) -> Column:
    """Run time as the ledger stores it: 'HH:mm:ss', wrapping at 24 hours.

    When that reads '00:00:00' the milliseconds are added: 'HH:mm:ss.SSS'. Both times are taken
    at millisecond precision; NULL in either gives NULL.
    """
    d = F.pmod(_epoch_millis(_col(end)) - _epoch_millis(_col(start)), F.lit(_DAY_MS))
    h = F.floor(d / F.lit(3_600_000)).cast("int")
    m = F.pmod(F.floor(d / F.lit(60_000)), F.lit(60)).cast("int")
    s = F.pmod(F.floor(d / F.lit(1000)), F.lit(60)).cast("int")
    ms = F.pmod(d, F.lit(1000)).cast("int")
    base = F.format_string("%02d:%02d:%02d", h, m, s)
    return F.when(d.isNull(), F.lit(None).cast("string")).when(
        base == F.lit("00:00:00"), F.format_string("%02d:%02d:%02d.%03d", h, m, s, ms)
    ).otherwise(base)


def _date_time_text(ts: Column, sep: str) -> Column:
    return F.format_string(
        f"%04d-%02d-%02d{sep}%02d:%02d:%02d",
        F.year(ts),
        F.month(ts),
        F.dayofmonth(ts),
        F.hour(ts),
        F.minute(ts),
        F.floor(F.pmod(_micros(ts), F.lit(60_000_000)) / F.lit(1_000_000)).cast("int"),
    )


def _nullable_text(ts: Column, text: Column) -> Column:
    return F.when(ts.isNull(), F.lit(None).cast("string")).otherwise(text)


def local_label(ts: Column | str) -> Column:
    """Plain local label 'yyyy-MM-dd HH:mm:ss', as used in segment display names."""
    ts = _col(ts)
    return _nullable_text(ts, _date_time_text(ts, " "))


def iso_utc(ts: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """The instant of a local time in ``zone``, written 'yyyy-MM-ddTHH:mm:ss.SSSZ' in UTC."""
    u = to_utc(truncate_to_millis(ts), zone)
    text = F.concat(_date_time_text(u, "T"), F.format_string(".%03dZ", _millis_of_second(u)))
    return _nullable_text(_col(ts), text)


def iso_local(ts: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Local 'yyyy-MM-ddTHH:mm:ss' followed by the zone's offset as '+HH:MM' or '-HH:MM'."""
    ts = _col(ts)
    off = utc_offset_minutes(ts, zone)
    sign = F.when(off < 0, F.lit("-")).otherwise(F.lit("+"))
    offset = F.format_string(
        "%s%02d:%02d", sign, F.floor(F.abs(off) / F.lit(60)).cast("int"), F.pmod(F.abs(off), F.lit(60)).cast("int")
    )
    return _nullable_text(ts, F.concat(_date_time_text(ts, "T"), offset))
