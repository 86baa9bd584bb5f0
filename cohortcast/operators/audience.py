"""Who is due each welcome step: one catalog-driven plan for every segment and run date.

The plan, stage by stage:

1. Live orders activated on any cohort day (a pushed-down time range, then an exact date set).
2. Brand lines of those orders. For audiences the lines are pre-aggregated per recipient,
   activation day, subscription type and plan code before any shuffle, so a recipient holding
   a large share of all lines (a corporate account) collapses to a handful of rows.
3. Primary contacts with a valid address, then subscribers of an eligible person type.
4. Hard-bounce suppression on the normalized address.
5. Expansion to (run date, offset) pairs and then to catalog segments by day offset; the
   segment's subscription and plan-code rules; exclusion of holders of another plan.
6. One row per segment, normalized address and raw name; greetings are formatted last.

Run dates and catalog rows only multiply rows after the large joins, so evaluating ten
segments, or ten segments over a year of run dates, scans and joins each table once.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortcast.catalog import DEFAULT_POLICY, Policy, list_rule, product_rule, seed_recipients, subscription_rule
from cohortcast.functions.text import greeting_name, normalize_email
from cohortcast.operators.selection import (
    CohortDays,
    EveryDay,
    brand_lines,
    cohort_days,
    eligible_subscribers,
    live_orders,
    primary_contacts,
    suppress,
    valid_contacts,
)
from cohortcast.sources.locations import materialize
from cohortcast.sources.partitions import spread
from cohortcast.sources.tables import Sources

_RULE_COLUMNS = [
    "segment_id",
    "position",
    "day_offset",
    "subscription_in",
    "subscription_not_in",
    "product_in",
    "product_not_in",
    "exclude_product",
]


def catalog_offsets(catalog: DataFrame) -> list[int]:
    """The distinct day offsets of a catalog. A catalog is configuration: a few rows."""
    return sorted({int(r[0]) for r in catalog.select("day_offset").distinct().collect()})


#: The run dates to build audiences of, or the activation days to follow up.
Days = dt.date | list[dt.date] | CohortDays | EveryDay


def _as_dates(run_dates: dt.date | list[dt.date] | tuple[dt.date, ...]) -> list[dt.date]:
    if isinstance(run_dates, dt.date):
        return [run_dates]
    return sorted(set(run_dates))


def reachable_people(sources: Sources, policy: Policy = DEFAULT_POLICY) -> tuple[DataFrame, DataFrame]:
    """Primary contacts with a valid address and eligible subscribers, with the columns kept."""
    contacts = primary_contacts(valid_contacts(sources.contacts), policy).select("subscriber_id", F.col("email").alias("raw_email"))
    people = eligible_subscribers(sources.subscribers, policy).select("subscriber_id", "name")
    return contacts, people


def joined_lines(
    sources: Sources,
    days: CohortDays | EveryDay,
    policy: Policy = DEFAULT_POLICY,
    aggregate: bool = True,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Contact, subscriber, line and order rows passing every shared filter, before suppression.

    With ``aggregate=False`` there is one row per matching combination (repeated input rows
    multiply) and the order id is kept. With ``aggregate=True`` lines are first collapsed per
    (activation day, recipient, subscription type, plan code); ``n_lines`` then counts the
    combinations each row stands for, so sums over it equal row counts of the full join.
    ``carry`` names further columns of the orders to keep.
    """
    activation_date = F.to_date("activated_at")
    orders = (
        live_orders(sources.subscription_orders, policy)
        .where(days.activated())
        .select("order_id", "subscription_type", activation_date.alias("activation_date"), *carry)
    )
    lines = brand_lines(sources.order_lines, policy).select("order_id", "recipient_id", "product_code")
    cohort = spread(lines, "order_id").join(orders, "order_id")
    if aggregate:
        cohort = cohort.groupBy("activation_date", "recipient_id", "subscription_type", "product_code", *carry).agg(
            F.count(F.lit(1)).alias("n_lines")
        )
        # for both joins that follow; uncollapsed lines are left to Spark, which splits those of a large account
        cohort = spread(cohort, "recipient_id")
    else:
        cohort = cohort.withColumn("n_lines", F.lit(1).cast("long"))
    contacts, people = reachable_people(sources, policy)
    with_contacts = cohort.join(contacts, cohort["recipient_id"] == contacts["subscriber_id"]).drop("recipient_id")
    # normalized only now, so that the joins move each address once
    return with_contacts.join(people, "subscriber_id").withColumn("email", normalize_email("raw_email"))


@dataclass(frozen=True)
class AudienceStages:
    """Every stage of the audience plan, as lazy DataFrames over the same sources.

    ``joined`` and ``eligible`` are keyed by run date and day offset; the later stages are
    keyed by run date and segment. ``n_lines`` counts the joined rows each row stands for.
    """

    days: CohortDays | EveryDay
    joined: DataFrame
    eligible: DataFrame
    by_segment: DataFrame
    ruled: DataFrame
    holders: DataFrame | None
    kept: DataFrame
    judged: DataFrame
    recipients: DataFrame


def audience_stages(
    sources: Sources,
    catalog: DataFrame,
    run_dates: Days,
    policy: Policy = DEFAULT_POLICY,
    aggregate: bool = True,
    spark: SparkSession | None = None,
    match: str = "raw",
    store: bool = False,
) -> AudienceStages:
    """Build every stage of the plan. ``match`` chooses how the plan exclusion compares
    addresses: ``"raw"`` (the raw address must equal a holder's normalized address, so padded
    or upper-case addresses escape it) or ``"normalized"`` (normalized to normalized).

    With ``store=True`` the joined rows (before suppression; cohort-sized) are written once to
    the shared folder and every later stage, holders included, reads that copy. Use it when
    several stages are consumed, as reports do, so the large scans and joins run once.
    """
    spark = spark or catalog.sparkSession
    days = run_dates
    if not isinstance(days, CohortDays | EveryDay):
        days = cohort_days(spark, _as_dates(days), catalog_offsets(catalog))
    joined_raw = joined_lines(sources, days, policy, aggregate)
    if store:
        joined_raw = materialize(joined_raw, "joined-lines")
    joined = days.expand(joined_raw)
    # Suppress the joined cohort rows, not every contact: n_lines comes from the line side.
    suppressed = suppress(joined_raw, sources.hard_bounces, keep_at=F.col("n_lines") > 0)
    eligible = days.expand(suppressed)
    excluded = excluded_plans(catalog)
    rules = F.broadcast(catalog.select(*_RULE_COLUMNS))
    by_segment = eligible.join(rules, "day_offset")
    ruled = by_segment.where(subscription_rule() & product_rule())
    if store:
        holders = holders_among(eligible, catalog)
    else:
        holders = plan_holders(sources, catalog, days, policy)
    kept = exclude_holders(ruled, holders, match) if holders is not None else ruled
    with_plans = days.expand(with_held_plans(suppressed, excluded)).join(rules, "day_offset")
    judged = with_plans.where(subscription_rule() & product_rule()).select(
        "activation_date", "run_date", "day_offset", "segment_id", "raw_email", "email", "name", "n_lines", holds_excluded(match).alias("is_excluded")
    )
    recipients = (
        judged.where(~F.col("is_excluded"))
        # the activation date follows from run date and segment; with it, rows are where they have to be
        .groupBy("activation_date", "run_date", "segment_id", "email", "name")
        .agg(F.sum("n_lines").alias("n_lines"))
        .drop("activation_date")
    )
    return AudienceStages(days, joined, eligible, by_segment, ruled, holders, kept, judged, recipients)


def with_held_plans(rows: DataFrame, plans: list[str]) -> DataFrame:
    """``rows`` with ``held``: which of ``plans`` their address holds from the same activation day, each
    with its subscription type.

    This is the plan's last shuffle, of rows that run dates and segments have not multiplied yet: what
    follows groups by activation day and address as well. An address that very many share is
    spread over its activation days.
    """
    placed = spread(rows, "activation_date", "email")
    if not plans:
        return placed.withColumn("held", F.array().cast("array<struct<product_code:string,subscription_type:string>>"))
    plan = F.when(F.col("product_code").isin(plans), F.struct("product_code", "subscription_type"))
    return placed.withColumn("held", F.collect_set(plan).over(Window.partitionBy("activation_date", "email")))


def holds_excluded(match: str = "raw") -> Column:
    """Whether the address of a row holds, in ``held``, the plan that the row's segment leaves out."""
    if match not in ("raw", "normalized"):
        raise ValueError(f"match must be 'raw' or 'normalized', not {match!r}")
    same_form = F.col("raw_email") == F.col("email") if match == "raw" else F.lit(True)
    return F.col("exclude_product").isNotNull() & same_form & F.exists(
        "held", lambda plan: (plan["product_code"] == F.col("exclude_product")) & subscription_rule(plan["subscription_type"])
    )


def plan_held(*more: str) -> Column:
    """What an address holds by one row: plan, subscription type, and whether its raw form is the normal one."""
    return F.struct("subscription_type", "product_code", (F.col("raw_email") == F.col("email")).alias("is_normal"), *more)


def mails_by(rule: Column, plan: Column, plans: Column) -> Column:
    """Whether a segment's ``rule`` (a struct of catalog columns) mails an address by ``plan``, one of the
    ``plans`` it holds from its activation day. Exclusion is judged on raw addresses, as by ``holds_excluded``."""

    def fits(p: Column) -> Column:
        return list_rule(p["subscription_type"], rule["subscription_in"], rule["subscription_not_in"])

    excluded = F.exists(plans, lambda p: F.coalesce(p["product_code"] == rule["exclude_product"], F.lit(False)) & fits(p))
    return fits(plan) & list_rule(plan["product_code"], rule["product_in"], rule["product_not_in"]) & ~(plan["is_normal"] & excluded)


def mails(rule: Column, plans: Column) -> Column:
    """Whether ``rule`` mails an address by any of its ``plans``."""
    return F.exists(plans, lambda plan: mails_by(rule, plan, plans))


def address_days(sources: Sources, offsets: list[int], policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per activation day and eligible address, with the distinct ``plans`` it holds from that day.

    All steps that follow the day can be judged from this row, so nothing is moved for them.
    """
    rows = suppress(joined_lines(sources, EveryDay(tuple(offsets)), policy), sources.hard_bounces, keep_at=F.col("n_lines") > 0)
    held = rows.select("activation_date", "email", plan_held().alias("plan"))
    return spread(held, "activation_date", "email").groupBy("activation_date", "email").agg(F.collect_set("plan").alias("plans"))


def rules_by(catalog: DataFrame, *by: str) -> DataFrame:
    """The catalog's rules, as a list for each value of ``by``."""
    return catalog.groupBy(*by).agg(F.collect_list(F.struct(*_RULE_COLUMNS)).alias("rules"))


def judge_holders(rows: DataFrame, excludes: bool, match: str = "raw") -> DataFrame:
    """Rows that pass their segment's product rule, with ``is_excluded``: whether the address also
    holds the plan that the segment leaves out.

    Holders come from the same pass over the joined rows as the candidates. Rows are shuffled once:
    where a segment leaves a plan out, all names of an address meet in one task to look for a
    holder among them; elsewhere names spread freely, as an address may have very many.
    ``together`` is what rows were placed by beside their address; grouping by it as well needs no
    further shuffle. ``match`` is as for ``exclude_holders``, and the result the same. Without an
    exclusion in the catalog (``excludes`` false) nothing is moved.
    """
    if match not in ("raw", "normalized"):
        raise ValueError(f"match must be 'raw' or 'normalized', not {match!r}")
    if not excludes:
        return rows.where(product_rule()).withColumns({"is_excluded": F.lit(False), "together": F.lit(None).cast("long")})
    holds = F.coalesce(F.col("product_code") == F.col("exclude_product"), F.lit(False))
    passes = F.coalesce(product_rule(), F.lit(False))
    place = ["run_date", "segment_id", "email", "together"]
    collapsed = (
        rows.where(passes | holds)
        .withColumn("together", F.when(F.col("exclude_product").isNull(), F.xxhash64("name")))
        .repartition(*place)
        .groupBy(*place, "raw_email", "name")
        .agg(F.sum(F.when(passes, F.col("n_lines"))).alias("n_lines"), F.max(holds).alias("holds"))
    )
    same_form = F.col("raw_email") == F.col("email") if match == "raw" else F.lit(True)
    held = F.max("holds").over(Window.partitionBy(*place))
    return collapsed.withColumn("is_excluded", held & same_form).where(F.col("n_lines").isNotNull()).drop("holds")


def excluded_plans(catalog: DataFrame) -> list[str]:
    """Plan codes whose holders some catalog segment leaves out (configuration: a few values)."""
    rows = catalog.where(F.col("exclude_product").isNotNull()).select("exclude_product").distinct().collect()
    return sorted(r[0] for r in rows)


def holders_among(eligible: DataFrame, catalog: DataFrame) -> DataFrame | None:
    """Distinct (run date, segment, normalized address) of eligible rows that pass a segment's
    subscription rules and carry its excluded plan code; ``None`` when no segment excludes."""
    if not excluded_plans(catalog):
        return None
    rules = F.broadcast(catalog.where(F.col("exclude_product").isNotNull()).select(*_RULE_COLUMNS))
    return (
        eligible.join(rules, "day_offset")
        .where(subscription_rule() & (F.col("product_code") == F.col("exclude_product")))
        .select("run_date", "segment_id", "email")
        .distinct()
    )


def plan_holders(
    sources: Sources, catalog: DataFrame, days: CohortDays | EveryDay, policy: Policy = DEFAULT_POLICY
) -> DataFrame | None:
    """Normalized addresses holding a segment's excluded plan in the segment's cohort.

    Holders are eligible rows (every shared filter and suppression) that pass the segment's
    subscription rules and carry the excluded plan code. Only lines with an excluded code can
    make a holder, so this pass reads the lines through a plan-code filter the scan applies;
    with no exclusion in the catalog there is no pass at all (``None``).
    """
    codes = excluded_plans(catalog)
    if not codes:
        return None
    narrowed = Sources(
        sources.contacts,
        sources.subscribers,
        sources.order_lines.where(F.col("product_code").isin(codes)),
        sources.subscription_orders,
        sources.hard_bounces,
    )
    rows = days.expand(suppress(joined_lines(narrowed, days, policy), sources.hard_bounces, keep_at=F.col("n_lines") > 0))
    return holders_among(rows, catalog)


def exclude_holders(rows: DataFrame, holders: DataFrame, match: str = "raw") -> DataFrame:
    """Drop rows whose raw address equals a holder's normalized address, per run date and segment.

    A holder address is normalized, so a raw address can only equal it when the raw address is
    already in normal form; the join is therefore keyed on the normalized address, the same key
    the deduplication that follows groups by, and the raw-form test rides along as a condition.
    Padded or upper-case raw addresses never match and stay.
    """
    h = holders.select(
        F.col("run_date").alias("_h_run_date"),
        F.col("segment_id").alias("_h_segment_id"),
        F.col("email").alias("_h_email"),
    )
    if match not in ("raw", "normalized"):
        raise ValueError(f"match must be 'raw' or 'normalized', not {match!r}")
    same_form = F.col("raw_email") == F.col("email") if match == "raw" else F.lit(True)
    marked = rows.withColumn("_raw_is_normal", same_form)
    cond = (
        (marked["run_date"] == h["_h_run_date"])
        & (marked["segment_id"] == h["_h_segment_id"])
        & (marked["email"] == h["_h_email"])
        & marked["_raw_is_normal"]
    )
    return marked.join(h, cond, "left_anti").drop("_raw_is_normal")


def all_segments(
    sources: Sources, catalog: DataFrame, run_dates: Days, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Audience of every catalog segment: run_date, segment_id, email, greeting.

    A person may be in several segments; empty segments are absent; two raw names that format
    to the same greeting give two equal rows.
    """
    rec = audience_stages(sources, catalog, run_dates, policy).recipients
    return rec.select("run_date", "segment_id", "email", greeting_name("name").alias("greeting"))


def segment_slots(catalog: DataFrame, run_dates: dt.date | list[dt.date]) -> DataFrame:
    """One row per run date and catalog segment; its size is dates times catalog rows."""
    dates = F.array(*[F.lit(d) for d in _as_dates(run_dates)])
    return catalog.select("segment_id", "position", F.explode(dates).alias("run_date"))


def with_fallback(
    audience: DataFrame,
    catalog: DataFrame,
    seeds: DataFrame,
    run_dates: dt.date | list[dt.date],
    present: DataFrame | None = None,
) -> DataFrame:
    """Final audience: a segment with no recipients on a run date gets the seed recipients.

    Seed rows skip every filter and suppression and carry ``is_seed``. The list of empty
    (run date, segment) slots is bounded by dates times catalog rows; it reaches the seed rows
    as one scalar value, so the seeds are never joined against anything large. ``present``
    (run_date, segment_id of every non-empty slot) may be given when the caller has a cheaper
    way to know it.
    """
    if present is None:
        present = audience.select("run_date", "segment_id").distinct()
    empty = segment_slots(catalog, run_dates).join(present, ["run_date", "segment_id"], "left_anti")
    targets = empty.agg(F.collect_list(F.struct("run_date", "segment_id")).alias("t")).scalar()
    fallback = (
        seed_recipients(seeds)
        .select(F.explode(targets).alias("slot"), "email", "greeting", "is_seed")
        .select("slot.run_date", "slot.segment_id", "email", "greeting", "is_seed")
    )
    own = audience.select("run_date", "segment_id", "email", "greeting", F.lit(False).alias("is_seed"))
    return own.unionByName(fallback)


def segment_sizes(
    audience: DataFrame, catalog: DataFrame, seeds: DataFrame, run_dates: dt.date | list[dt.date]
) -> DataFrame:
    """Recipients per run date and segment, empty segments included.

    ``n_recipients`` counts audience rows; ``n_final`` counts rows after the seed fallback.
    """
    counts = audience.groupBy("run_date", "segment_id").agg(F.count(F.lit(1)).alias("_n"))
    n_seeds = seeds.agg(F.count(F.lit(1))).scalar()
    n = F.coalesce(F.col("_n"), F.lit(0).cast("long"))
    return (
        segment_slots(catalog, run_dates)
        .join(counts, ["run_date", "segment_id"], "left")
        .select(
            "run_date",
            "segment_id",
            n.alias("n_recipients"),
            F.when(n > 0, n).otherwise(n_seeds).alias("n_final"),
            (n == 0).alias("is_empty"),
        )
    )


def final_audience(
    sources: Sources,
    catalog: DataFrame,
    seeds: DataFrame,
    run_dates: dt.date | list[dt.date],
    policy: Policy = DEFAULT_POLICY,
    stored: bool = True,
) -> DataFrame:
    """All segments with the seed fallback applied: run_date, segment_id, email, greeting, is_seed.

    The recipients feed two readers (the rows, and the list of non-empty slots), so they are
    computed once and written to the cluster's shared folder; both readers scan that copy, and
    a lost executor never forces the audience plan to run again. With ``stored=False`` nothing
    is written; the first reader then keeps the recipients on the executors for the second.
    """
    recipients = audience_stages(sources, catalog, run_dates, policy).recipients
    recipients = materialize(recipients, "recipients") if stored else recipients.persist()
    audience = recipients.select("run_date", "segment_id", "email", greeting_name("name").alias("greeting"))
    present = recipients.select("run_date", "segment_id").distinct()
    return with_fallback(audience, catalog, seeds, run_dates, present)
