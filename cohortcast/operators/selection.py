"""Row filters and joins behind every welcome segment.

Each filter compares codes exactly: case, accents and spaces count, and a NULL tested value
drops the row. Joins are inner equi-joins; Spark picks the strategy at run time (adaptive
execution broadcasts a side only after measuring it, and splits skewed partitions).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.catalog import DEFAULT_POLICY, Policy
from cohortcast.functions.clock import ntz_literal
from cohortcast.functions.text import matches_like, normalize_email, valid_email
from cohortcast.sources.local import local_frame
from cohortcast.sources.partitions import spread


def valid_contacts(contacts: DataFrame) -> DataFrame:
    """Contacts whose address is not empty and contains '@'."""
    return contacts.where(valid_email("email"))


def primary_contacts(contacts: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Contacts that are active, default and of the e-mail contact type."""
    return contacts.where(
        (F.col("active") == policy.contact_active)
        & (F.col("is_default") == policy.contact_default)
        & (F.col("contact_type") == policy.contact_type)
    )


def eligible_subscribers(subscribers: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Subscribers of the person types the welcome sequence addresses."""
    return subscribers.where(F.col("person_type").isin(*policy.person_types))


def brand_lines(lines: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Order lines whose product matches the brand's SQL LIKE pattern (case-sensitive)."""
    return lines.where(matches_like("product", policy.product_pattern))


def live_orders(orders: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Completed, active, new or renewed subscription orders."""
    return orders.where(
        (F.col("state") == policy.order_state)
        & (F.col("status") == policy.order_status)
        & F.col("order_type").isin(*policy.order_types)
    )


@dataclass(frozen=True)
class CohortDays:
    """Which activation days feed which (run date, day offset) pairs.

    ``keys`` has one row per run date and offset with its activation date; its size is the
    number of run dates times the number of offsets, so it is always safe to broadcast.
    ``start`` and ``end`` bound every activation time involved, so the order scan can skip
    row groups outside them.
    """

    keys: DataFrame
    start: dt.date
    end: dt.date
    activation_dates: tuple[dt.date, ...] = ()

    def activation_window(self, column: str = "activated_at") -> Column:
        c = F.col(column)
        return (c >= ntz_literal(self.start)) & (c < ntz_literal(self.end + dt.timedelta(days=1)))

    def activated(self, column: str = "activated_at") -> Column:
        """Whether an activation time falls on one of the days."""
        return self.activation_window(column) & F.to_date(column).isin(list(self.activation_dates))

    def expand(self, df: DataFrame) -> DataFrame:
        """Attach the (run date, day offset) pairs that each row's ``activation_date`` feeds."""
        return df.join(F.broadcast(self.keys), "activation_date")


@dataclass(frozen=True)
class EveryDay:
    """All activation days of the data, each feeding the run dates ``offsets`` days later."""

    offsets: tuple[int, ...]

    def activated(self, column: str = "activated_at") -> Column:
        return F.col(column).isNotNull()

    def expand(self, df: DataFrame) -> DataFrame:
        steps = df.withColumn("day_offset", F.explode(F.array(*[F.lit(n) for n in self.offsets])))
        return steps.withColumn("run_date", F.date_add("activation_date", F.col("day_offset")))


def date_range(first: dt.date, last: dt.date) -> list[dt.date]:
    if last < first:
        raise ValueError(f"empty date range {first}..{last}")
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def _cohort(spark: SparkSession, rows: list[tuple[dt.date, int, dt.date]]) -> CohortDays:
    if not rows:
        raise ValueError("no days or no day offsets")
    keys = local_frame(spark, rows, "run_date date, day_offset int, activation_date date")
    days = tuple(sorted({r[2] for r in rows}))
    return CohortDays(keys, days[0], days[-1], days)


def cohort_days(spark: SparkSession, run_dates: list[dt.date], offsets: list[int]) -> CohortDays:
    """The activation days that ``run_dates`` draw from."""
    return _cohort(spark, [(r, int(n), r - dt.timedelta(days=int(n))) for r in run_dates for n in sorted(set(offsets))])


def days_after(spark: SparkSession, activation_dates: list[dt.date], offsets: list[int]) -> CohortDays:
    """The steps that follow the given activation days, and no others."""
    return _cohort(spark, [(a + dt.timedelta(days=int(n)), int(n), a) for a in activation_dates for n in sorted(set(offsets))])


def _listed(destinations: DataFrame) -> DataFrame:
    """Each bounced ``_destination`` once. A list too long to broadcast is matched by all shuffle partitions."""
    return spread(destinations.where(F.col("_destination").isNotNull()), "_destination").distinct()


def suppress(
    df: DataFrame,
    bounces: DataFrame,
    column: str = "email",
    null_aware: bool = True,
    normalize: bool = False,
    keep_at: Column | None = None,
) -> DataFrame:
    """Drop rows whose ``column`` equals a hard-bounce destination.

    By default this is SQL ``NOT IN`` over the destinations as stored: one NULL destination
    drops every row, and a NULL value is dropped unless the bounce list is empty. The list is
    matched with an anti join, which Spark shuffles or broadcasts by its measured size; the
    NULL and empty tests are one scalar aggregate over the list, so nothing is collected.
    ``normalize=True`` trims and lower-cases destinations first; ``null_aware=False`` ignores
    NULL destinations and keeps NULL values.

    ``keep_at`` is a predicate true on every row of ``df`` that reads a column from another
    input of ``df``'s joins. Adding it to the match keeps the anti join at ``df``'s level:
    without it Catalyst pushes the anti join down to the table that supplies ``column``,
    so suppression would run over that whole table instead of over ``df``'s rows.
    """
    dest = bounces.select(F.col("destination").alias("_destination"))
    if normalize:
        dest = dest.select(normalize_email("_destination").alias("_destination"))
    listed = _listed(dest)
    match = F.col(column) == F.col("_destination")
    if keep_at is not None:
        match = match & keep_at
    kept = df.join(listed, match, "left_anti")
    if not null_aware:
        return kept
    stats = dest.agg(
        F.struct(
            F.count(F.lit(1)).alias("n"),
            F.coalesce(F.max(F.col("_destination").isNull()), F.lit(False)).alias("has_null"),
        ).alias("s")
    ).scalar()
    return kept.where((stats["n"] == 0) | (~stats["has_null"] & F.col(column).isNotNull()))


def mark_bounced(df: DataFrame, bounces: DataFrame, column: str = "email") -> DataFrame:
    """``df`` with ``is_bounced``: whether ``suppress`` would drop the row. ``column`` has no NULL."""
    dest = bounces.select(F.col("destination").alias("_destination"))
    listed = _listed(dest)
    has_null = dest.agg(F.coalesce(F.max(F.col("_destination").isNull()), F.lit(False))).scalar()
    return (
        df.join(listed, F.col(column) == F.col("_destination"), "left")
        .withColumn("is_bounced", has_null | F.col("_destination").isNotNull())
        .drop("_destination")
    )
