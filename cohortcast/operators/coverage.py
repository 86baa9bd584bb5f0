"""Who the welcome sequence misses, greets twice, or mails in vain."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.catalog import DEFAULT_POLICY, Policy, subscription_rule
from cohortcast.functions.text import normalize_email
from cohortcast.operators.audience import (
    address_days,
    catalog_offsets,
    excluded_plans,
    joined_lines,
    judge_holders,
    mails,
    rules_by,
)
from cohortcast.operators.components import connected_components
from cohortcast.operators.selection import EveryDay
from cohortcast.sources.tables import Sources


def uncovered_subscribers(sources: Sources, catalog: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Eligible addresses that no segment of a step mails, per activation date and step.

    Either no segment's rules fit their plans and subscription types, which are listed, or an
    exclusion removed them. A step is a day offset; its segments are variants of one another.
    """
    steps = F.broadcast(rules_by(catalog, "day_offset"))
    missed = address_days(sources, catalog_offsets(catalog), policy).crossJoin(steps).where(
        ~F.exists("rules", lambda rule: mails(rule, F.col("plans")))
    )

    def values(column: str) -> Column:
        return F.array_sort(F.array_distinct(F.filter(F.col("plans")[column], lambda v: v.isNotNull()))).alias(column + "s")

    return missed.select("activation_date", "day_offset", "email", values("subscription_type"), values("product_code"))


def bounce_attribution(
    sources: Sources,
    reports: DataFrame,
    catalog: DataFrame,
    selected_at: dt.timedelta,
    sent_at: dt.timedelta,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """For every bounce report the last welcome mail sent to its address before it.

    A day's audience is selected at ``selected_at`` after midnight, when only earlier and undated
    reports suppress, and its mail leaves at ``sent_at``. Only addresses that ever bounced go
    through the plan. An address has at most one entry per run date, so the list of its mails
    is bounded by the days of history, however often it bounced.
    """
    bounced = reports.select("destination", "bounced_at", normalize_email("destination").alias("email"))
    days = EveryDay(tuple(catalog_offsets(catalog)))
    joined = joined_lines(sources, days, policy).join(bounced.select("email").distinct(), "email", "left_semi")

    dates = [F.min("bounced_at").alias("since"), F.max(F.col("bounced_at").isNull()).alias("always")]
    listed = reports.groupBy(F.col("destination").alias("listed")).agg(*dates)
    for_all = reports.where(F.col("destination").isNull()).agg(F.struct(*dates)).scalar()  # NULL suppresses everybody
    selection = F.col("run_date").cast("timestamp_ntz") + F.lit(selected_at)
    known = F.coalesce(F.col("always") | (F.col("since") < selection), F.lit(False))
    known_for_all = F.coalesce(for_all["always"] | (for_all["since"] < selection), F.lit(False))
    eligible = days.expand(joined).join(listed, F.col("email") == F.col("listed"), "left").where(~known & ~known_for_all)

    by_segment = eligible.join(F.broadcast(catalog), "day_offset").where(subscription_rule())
    segment = F.struct("position", "segment_name")
    mails = (
        judge_holders(by_segment, bool(excluded_plans(catalog)))
        .where(~F.col("is_excluded"))
        .join(F.broadcast(catalog.select("segment_id", "position", "segment_name")), "segment_id")
        .groupBy("email", "run_date")
        .agg(F.array_sort(F.collect_set(segment))["segment_name"].alias("segment_names"))
        .groupBy("email")
        .agg(F.collect_list(F.struct("run_date", "segment_names")).alias("mails"))
    )
    last_day = F.to_date(F.col("bounced_at") - F.lit(sent_at))
    last = F.array_max(F.filter("mails", lambda m: m["run_date"] <= last_day))
    return bounced.join(mails, "email", "left").withColumn("mail", last).select(
        "destination", "bounced_at", "email", "mail.run_date", "mail.segment_names"
    )


def account_groups(contacts: DataFrame) -> DataFrame:
    """Subscriber accounts that share mail addresses, directly or through other accounts.

    Addresses are compared trimmed and in lower case, and need something on both sides of their
    ``@``. Each address links its accounts to the smallest of them, so one that very many share
    costs one link per account. Accounts that share nothing are groups of one.
    """
    address = normalize_email("email")
    held = contacts.select("subscriber_id", address.alias("address")).where((F.instr(address, "@") > 1) & ~address.endswith("@"))
    held = held.distinct()
    smallest = held.groupBy("address").agg(F.min("subscriber_id").alias("a"))
    groups = connected_components(held.join(smallest, "address").select("a", F.col("subscriber_id").alias("b")))
    members = (
        contacts.select("subscriber_id").distinct()
        .join(groups.toDF("subscriber_id", "component"), "subscriber_id", "left")
        .select("subscriber_id", F.coalesce("component", "subscriber_id").alias("group_id"))
    )
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_subscribers"))
    return members.join(sizes, "group_id").select("subscriber_id", "group_id", "n_subscribers")
