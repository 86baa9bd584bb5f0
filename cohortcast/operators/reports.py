"""Reports that explain and monitor the audiences.

Every report is an aggregation over the same plan stages the audience uses, so it costs about
one audience build. Groups are kept small before anything is collected into an array: an
e-mail's segment list is bounded by the catalog, a journey by dates times catalog rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.catalog import DEFAULT_POLICY, Policy, product_rule, seed_recipients, subscription_rule
from cohortcast.functions.text import normalize_email
from cohortcast.operators.audience import (
    AudienceStages,
    catalog_offsets,
    exclude_holders,
    joined_lines,
    segment_slots,
)
from cohortcast.operators.selection import cohort_days, live_orders, mark_bounced, valid_contacts
from cohortcast.sources.tables import Sources

# Sketch precision of approximate distinct counts: 2^14 buckets, about 0.8% relative error,
# exact for small counts.
HLL_LG_K = 14


def _positions(catalog: DataFrame) -> DataFrame:
    return F.broadcast(catalog.select("segment_id", "position"))


def segment_overlap(audience: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct e-mails shared by each pair of segments (a before b in catalog order), per run date.

    Each e-mail's set of segments is built first, identical sets are counted, and only the
    counted sets are expanded into pairs, so no per-e-mail pairs are ever materialized.
    """
    member = audience.select("run_date", "segment_id", "email").distinct().join(_positions(catalog), "segment_id")
    sets = member.groupBy("run_date", "email").agg(
        F.array_sort(F.collect_list(F.struct("position", "segment_id"))).alias("segs")
    )
    counted = sets.where(F.size("segs") > 1).groupBy("run_date", "segs").agg(F.count(F.lit(1)).alias("n"))
    pairs = F.flatten(
        F.transform(
            "segs",
            lambda x, i: F.transform(
                F.slice("segs", i + 2, F.size("segs") - i - 1),
                lambda y: F.struct(x["segment_id"].alias("segment_a"), y["segment_id"].alias("segment_b")),
            ),
        )
    )
    return (
        counted.select("run_date", "n", F.explode(pairs).alias("p"))
        .groupBy("run_date", F.col("p.segment_a").alias("segment_a"), F.col("p.segment_b").alias("segment_b"))
        .agg(F.sum("n").alias("n_shared"))
    )


def shared_addresses(contacts: DataFrame) -> DataFrame:
    """Normalized addresses of valid contacts held by two or more subscribers, with their ids."""
    pairs = valid_contacts(contacts).select(normalize_email("email").alias("email"), "subscriber_id").distinct()
    return (
        pairs.groupBy("email")
        .agg(F.count(F.lit(1)).alias("n_subscribers"), F.array_sort(F.collect_list("subscriber_id")).alias("subscriber_ids"))
        .where(F.col("n_subscribers") >= 2)
    )


def contact_quality(contacts: DataFrame, subscribers: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Contact rows counted under the first reason that keeps them out, repeats counted.

    Reasons, in the order they are checked: null_email, empty_email, no_at, inactive,
    not_default, other_type, orphan (no subscriber row), ok.
    """
    known = subscribers.select("subscriber_id").distinct().withColumn("_known", F.lit(True))
    rows = contacts.join(known, "subscriber_id", "left")
    e = F.col("email")

    def differs(col: str, value: str):
        return ~F.coalesce(F.col(col) == F.lit(value), F.lit(False))

    reason = (
        F.when(e.isNull(), "null_email")
        .when(e == "", "empty_email")
        .when(~e.contains("@"), "no_at")
        .when(differs("active", policy.contact_active), "inactive")
        .when(differs("is_default", policy.contact_default), "not_default")
        .when(differs("contact_type", policy.contact_type), "other_type")
        .when(F.col("_known").isNull(), "orphan")
        .otherwise("ok")
    )
    return rows.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("n_rows"))


def _rules_applied(rows: DataFrame, catalog: DataFrame, holders: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    rules = F.broadcast(
        catalog.select(
            "segment_id", "day_offset", "subscription_in", "subscription_not_in", "product_in", "product_not_in", "exclude_product"
        )
    )
    ruled = rows.join(rules, "day_offset").where(subscription_rule() & product_rule())
    return ruled, (exclude_holders(ruled, holders) if holders is not None else ruled)


def eligibility_funnel(
    sources: Sources, catalog: DataFrame, run_dates: list[dt.date], policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Rows surviving each selection stage, per run date and segment, counted with repeats.

    Rows are marked, not dropped, where a stage would drop them, so all stages are counted in one
    pass over the tables. Recipients are distinct addresses and names.
    """
    days = cohort_days(catalog.sparkSession, run_dates, catalog_offsets(catalog))
    orders = (
        live_orders(sources.subscription_orders, policy)
        .where(days.activation_window())
        .groupBy(F.to_date("activated_at").alias("activation_date"))
        .agg(F.count(F.lit(1)).alias("n_orders"))
        .join(F.broadcast(days.keys), "activation_date")
        .select("run_date", "day_offset", "n_orders")
    )

    marked = mark_bounced(joined_lines(sources, days, policy), sources.hard_bounces)
    rows = days.expand(marked).join(F.broadcast(catalog), "day_offset")
    reachable = ~F.col("is_bounced")
    subscribed = reachable & F.coalesce(subscription_rule(), F.lit(False))
    passes = subscribed & F.coalesce(product_rule(), F.lit(False))
    holds = subscribed & F.coalesce(F.col("product_code") == F.col("exclude_product"), F.lit(False))

    def lines(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n_lines")).otherwise(0))

    address = ["run_date", "segment_id", "email"]
    per_form = rows.groupBy(*address, "raw_email", "name").agg(
        F.sum("n_lines").alias("n_joined"),
        lines(reachable).alias("n_unsuppressed"),
        lines(passes).alias("n_rule"),
        F.max(holds).alias("holds"),
    )
    excluded = F.max("holds").over(Window.partitionBy(*address)) & (F.col("raw_email") == F.col("email"))
    stages = ["n_joined", "n_unsuppressed", "n_rule", "n_kept"]
    sums = [F.sum(c).alias(c) for c in stages]
    per_segment = (
        per_form.withColumn("n_kept", F.when(excluded, 0).otherwise(F.col("n_rule")))
        .groupBy(*address, "name").agg(*sums)
        .groupBy("run_date", "segment_id").agg(*sums, F.count_if(F.col("n_kept") > 0).alias("n_recipients"))
    )
    slots = segment_slots(catalog, run_dates).join(F.broadcast(catalog.select("segment_id", "day_offset")), "segment_id")
    out = slots.join(orders, ["run_date", "day_offset"], "left").join(per_segment, ["run_date", "segment_id"], "left")
    counts = ["n_orders", *stages, "n_recipients"]
    return out.select(
        "run_date", "segment_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts]
    )


def bounce_suppression(stages: AudienceStages, catalog: DataFrame, bounces: DataFrame, run_dates: list[dt.date]) -> DataFrame:
    """Per run date and segment: candidates suppressed by the bounce list, and those escaping by form.

    Candidates meet every audience condition except suppression. ``n_suppressed`` counts distinct
    candidate e-mails equal to a stored destination (all of them if a destination is NULL);
    ``n_case_escapes`` those equal to no stored destination but to one trimmed and lower-cased.
    """
    _, kept = _rules_applied(stages.joined, catalog, stages.holders)
    cands = kept.select("run_date", "segment_id", "email").distinct()
    dest = bounces.select(F.col("destination").alias("_d"))
    stored = dest.where(F.col("_d").isNotNull()).distinct().withColumn("_stored", F.lit(True))
    folded = dest.select(normalize_email("_d").alias("_f")).where(F.col("_f").isNotNull()).distinct()
    folded = folded.withColumn("_folded", F.lit(True))
    has_null = dest.agg(F.coalesce(F.max(F.col("_d").isNull()), F.lit(False))).scalar()
    marked = cands.join(stored, cands["email"] == stored["_d"], "left").join(
        folded, cands["email"] == folded["_f"], "left"
    )
    is_stored = F.col("_stored").isNotNull()
    counts = marked.groupBy("run_date", "segment_id").agg(
        F.count(F.when(has_null | is_stored, F.lit(1))).alias("n_suppressed"),
        F.count(F.when(~is_stored & F.col("_folded").isNotNull(), F.lit(1))).alias("n_case_escapes"),
    )
    return (
        segment_slots(catalog, run_dates)
        .join(counts, ["run_date", "segment_id"], "left")
        .select(
            "run_date",
            "segment_id",
            F.coalesce("n_suppressed", F.lit(0)).cast("long").alias("n_suppressed"),
            F.coalesce("n_case_escapes", F.lit(0)).cast("long").alias("n_case_escapes"),
        )
    )


def welcome_journey(audience: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each recipient's distinct (run date, segment) steps, in date then catalog order."""
    steps = audience.select("email", "run_date", "segment_id").distinct().join(_positions(catalog), "segment_id")
    ordered = steps.groupBy("email").agg(
        F.array_sort(F.collect_list(F.struct("run_date", "position", "segment_id"))).alias("_s")
    )
    return ordered.select(
        "email",
        F.transform("_s", lambda s: F.struct(s["run_date"].alias("run_date"), s["segment_id"].alias("segment_id"))).alias("steps"),
        F.size("_s").cast("long").alias("n_steps"),
    )


def approx_distinct(df: DataFrame, keys: list, column: str, name: str) -> DataFrame:
    """Approximate distinct count of ``column`` per group, from mergeable HLL sketches.

    Sketches skip empty strings, so values are counted behind a fixed sign.
    """
    return df.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col(column)), HLL_LG_K)).cast("double").alias(name)
    )


def run_summary(outputs, catalog: DataFrame, run_date: dt.date) -> DataFrame:
    """Per catalog segment, what a daily run wrote for ``run_date``, read back from its outputs.

    ``outputs`` is the run's ``RunOutputs``. Recipients and seed rows come from the audience
    table, exported rows from the current export files, registered rows from the registry, and
    the pause flag and send time from the campaign plan.
    """
    day = F.col("run_date") == F.lit(run_date)
    audience = outputs.audience.read().where(day).groupBy("segment_id").agg(
        F.count(F.when(~F.col("is_seed"), F.lit(1))).alias("n_recipients"), F.count(F.lit(1)).alias("n_final")
    )
    exported = outputs.exports.read().where(day).groupBy("segment_id").agg(F.count(F.lit(1)).alias("n_exported"))
    registered = outputs.registry.read().where(day).groupBy("segment_id").agg(F.count(F.lit(1)).alias("n_registered"))
    plan = outputs.plan.read().where(day).select("segment_id", "is_paused", F.col("schedule.start_time").alias("start_time"))
    zero = F.lit(0).cast("long")
    return (
        segment_slots(catalog, [run_date])
        .join(audience, "segment_id", "left")
        .join(exported, "segment_id", "left")
        .join(registered, "segment_id", "left")
        .join(plan, "segment_id", "left")
        .select(
            "run_date",
            "segment_id",
            F.coalesce("n_recipients", zero).alias("n_recipients"),
            F.coalesce("n_final", zero).alias("n_final"),
            ((F.coalesce("n_recipients", zero) == 0) & (F.coalesce("n_final", zero) > 0)).alias("used_seeds"),
            F.coalesce("n_exported", zero).alias("n_exported"),
            F.coalesce("n_registered", zero).alias("n_registered"),
            "is_paused",
            "start_time",
        )
    )


def seed_bounce_check(seeds: DataFrame, bounces: DataFrame) -> DataFrame:
    """Seed recipients whose fallback address is on the hard-bounce list.

    Seeds skip suppression, so a bounced seed address means the fallback mail of every empty
    step bounces. One row per seed row whose cleaned address equals a destination as stored or
    trimmed and lower-cased; ``n_reports`` counts the matching bounce reports. Seeds are
    configuration, a few rows, so their addresses filter the bounce list as it is read.
    """
    cleaned = seed_recipients(seeds).select("email", "greeting")
    wanted = cleaned.agg(F.collect_set("email")).scalar()
    listed = bounces.select(F.col("destination"), normalize_email("destination").alias("_folded")).where(
        F.array_contains(wanted, F.col("destination")) | F.array_contains(wanted, F.col("_folded"))
    )
    as_stored = listed.groupBy(F.col("destination").alias("_d")).agg(F.count(F.lit(1)).alias("_n_stored"))
    folded = listed.groupBy(F.col("_folded").alias("_f")).agg(F.count(F.lit(1)).alias("_n_folded"))
    marked = cleaned.join(as_stored, cleaned["email"] == as_stored["_d"], "left").join(
        folded, cleaned["email"] == folded["_f"], "left"
    )
    return marked.where(F.col("_n_stored").isNotNull() | F.col("_n_folded").isNotNull()).select(
        "email",
        "greeting",
        F.col("_n_stored").isNotNull().alias("bounced_as_stored"),
        F.coalesce("_n_folded", F.lit(0).cast("long")).alias("n_reports"),
    )
