"""Checks around an audience: faults of the tables, changed rules, late orders, bounced addresses."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.catalog import DEFAULT_POLICY, Policy
from cohortcast.functions.text import export_clean, greeting_name
from cohortcast.operators.audience import address_days, catalog_offsets, joined_lines, mails, mails_by, plan_held, rules_by
from cohortcast.operators.selection import EveryDay, suppress
from cohortcast.sources.partitions import spread
from cohortcast.sources.tables import Sources


def _rows_per_id(df: DataFrame, column: str) -> DataFrame:
    """Per value of ``column`` its rows and its distinct rows, from one shuffle that the joins on it use too."""
    distinct = spread(df, column).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return distinct.groupBy(F.col(column).alias("id")).agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))


def source_integrity(sources: Sources) -> DataFrame:
    """One row per problem and id: ids without a match in the other tables, repeated rows and orders
    whose rows contradict each other. ``n_rows`` counts the rows concerned."""
    contacts, subscribers = (_rows_per_id(t, "subscriber_id") for t in (sources.contacts, sources.subscribers))
    lines, orders = (_rows_per_id(t, "order_id") for t in (sources.order_lines, sources.subscription_orders))
    recipients = sources.order_lines.groupBy(F.col("recipient_id").alias("id")).agg(F.count(F.lit(1)).alias("n_rows"))
    unaddressed = sources.order_lines.where("recipient_id IS NULL").groupBy(F.col("order_id").alias("id")).agg(F.count(F.lit(1)).alias("n_rows"))

    def problems(df: DataFrame, other: DataFrame | None = None, **counts: Column) -> DataFrame:
        if other is not None:
            df = df.join(other.select("id", F.lit(True).alias("known")), "id", "left")
        found = F.array(*[F.struct(F.lit(name).alias("problem"), n.cast("long").alias("n_rows")) for name, n in counts.items()])
        return df.select("id", F.explode(found).alias("p")).where("p.n_rows > 0").select("p.problem", "id", "p.n_rows")

    n, repeats = F.col("n_rows"), F.col("n_rows") - F.col("n_distinct")
    unmatched = F.when(F.col("known").isNull(), n)
    parts = [
        problems(contacts, subscribers, contact_without_subscriber=unmatched, repeated_contact=repeats),
        problems(subscribers, repeated_subscriber=repeats),
        problems(lines, orders, line_without_order=unmatched, repeated_line=repeats),
        problems(recipients.where("id IS NOT NULL"), subscribers, line_without_subscriber=unmatched),
        problems(unaddressed, line_without_recipient=n),
        problems(
            orders, lines, order_without_line=unmatched, repeated_order=repeats,
            conflicting_order=F.when(F.col("n_distinct") > 1, F.col("n_distinct")),
        ),
    ]
    return reduce(DataFrame.unionByName, parts)


def catalog_change(sources: Sources, current: DataFrame, new: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Who gets a step only under one of two catalogs, on any run date: run_date, segment_id, email,
    change ('added' by the new one or 'removed').

    A segment that keeps its day offset is compared address by address. Only those that one catalog
    moves to another day, where a mail may just follow another activation, are matched by run date.
    """
    offsets = sorted({*catalog_offsets(current), *catalog_offsets(new)})
    slot = ["segment_id", "day_offset"]
    was, becomes = (rules_by(c, *slot).withColumnRenamed("rules", name) for c, name in ((current, "was"), (new, "becomes")))
    moved = F.size(F.collect_set("day_offset").over(Window.partitionBy("segment_id"))) > 1
    rules = was.join(becomes, slot, "full").withColumn("is_moved", moved)

    def mailed(rules: str) -> Column:
        return F.coalesce(F.exists(rules, lambda rule: mails(rule, F.col("plans"))), F.lit(False))

    judged = address_days(sources, offsets, policy).crossJoin(F.broadcast(rules)).select(
        F.date_add("activation_date", F.col("day_offset")).alias("run_date"), "segment_id", "email", "is_moved",
        mailed("was").alias("in_old"), mailed("becomes").alias("in_new"),
    )
    per_address = judged.where((F.col("in_old") != F.col("in_new")) | F.col("is_moved")).groupBy("run_date", "segment_id", "email")
    changed = per_address.agg(F.max("in_old").alias("in_old"), F.max("in_new").alias("in_new")).where("in_old != in_new")
    return changed.select("run_date", "segment_id", "email", F.when(F.col("in_new"), "added").otherwise("removed").alias("change"))


def late_order_catchup(sources: Sources, catalog: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Welcome mails missed because their order arrived after the run date of the step.

    ``sources.subscription_orders`` says in ``arrived_on`` when each order reached the tables. A
    mail is missed if the full tables have an address in a segment in which the orders that had
    arrived by the run date don't; the day is that of the first order that would have led to it.
    """
    days = EveryDay(tuple(catalog_offsets(catalog)))
    rows = suppress(joined_lines(sources, days, policy, carry=("arrived_on",)), sources.hard_bounces, keep_at=F.col("n_lines") > 0)
    held = spread(rows.select("activation_date", "email", "name", plan_held("arrived_on").alias("plan")), "activation_date", "email")
    plans = F.collect_set("plan").over(Window.partitionBy("activation_date", "email"))
    known = F.filter("plans", lambda p: p["arrived_on"] <= F.col("run_date"))
    # Only an address with a late order can have missed a mail.
    late = held.withColumn("plans", plans).where(F.exists("plans", lambda p: F.coalesce(p["arrived_on"] > F.col("activation_date"), F.lit(True))))
    missed = (
        late.crossJoin(F.broadcast(rules_by(catalog, "segment_id", "day_offset")))
        .withColumn("run_date", F.date_add("activation_date", F.col("day_offset")))
        .where(~F.exists("rules", lambda rule: mails(rule, known)))
        .where(F.exists("rules", lambda rule: mails_by(rule, F.col("plan"), F.col("plans"))))
    )
    # the activation date follows from run date and segment; with it, rows are where they have to be
    recipients = missed.groupBy("activation_date", "email", "run_date", "segment_id", "name").agg(F.min("plan.arrived_on").alias("arrived_on"))
    return recipients.select("run_date", "segment_id", "email", greeting_name("name").alias("greeting"), "arrived_on")


def bounce_recovery(sources: Sources, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Subscribers all of whose welcome addresses bounced, with other addresses that may reach them.

    Any active mail contact counts as another address, default or not, if it has something on both
    sides of its '@' and did not bounce in any case or spacing. A subscriber has a few contacts,
    so the lists are short.
    """
    bounces = sources.hard_bounces.where("destination IS NOT NULL")
    stored = bounces.select(F.col("destination").alias("email"), F.lit(True).alias("bounced")).distinct()
    candidates = joined_lines(sources, EveryDay((0,)), policy).select("subscriber_id", "email").distinct()
    lost = (
        candidates.join(stored, "email", "left")
        .groupBy("subscriber_id")
        .agg(F.array_sort(F.collect_set("email")).alias("bounced_emails"), F.count_if(F.col("bounced").isNull()).alias("n_reached"))
        .where("n_reached = 0")
    )
    cleaned = export_clean("email", lower=True)
    others = (
        sources.contacts.where((F.col("active") == policy.contact_active) & (F.col("contact_type") == policy.contact_type))
        .select("subscriber_id", cleaned.alias("other"))
        .where((F.instr("other", "@") > 1) & ~F.col("other").endswith("@"))
        .join(bounces.select(export_clean("destination", lower=True).alias("other")).distinct(), "other", "left_anti")
        .groupBy("subscriber_id")
        .agg(F.array_sort(F.collect_set("other")).alias("other_emails"))
    )
    none = F.array().cast("array<string>")
    return lost.join(others, "subscriber_id", "left").select(
        "subscriber_id", "bounced_emails", F.coalesce("other_emails", none).alias("other_emails")
    )
