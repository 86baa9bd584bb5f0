"""The daily welcome run and its multi-day forms.

A run checks both gates first, then builds the day's final audience once, writes it to the
audience table and reads it back (which cuts the lineage, so a lost executor never forces the
audience to be rebuilt), and derives every other output from that stored copy: endpoint files,
registry batches, segment definitions and the campaign plan. The ledger is written last, only
after every other step succeeded, so a run that stops part way is simply run again: each
output replaces that run date's earlier version instead of adding to it.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable
from dataclasses import dataclass, field
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast import catalog as cat
from cohortcast import schemas
from cohortcast.functions.clock import DEFAULT_ZONE
from cohortcast.operators import audience as aud
from cohortcast.operators import campaigns as camp
from cohortcast.operators import ledger as led
from cohortcast.operators.selection import date_range
from cohortcast.sources.local import local_frame
from cohortcast.sources.tables import Sources
from cohortcast.plans.run_ledger import RunLedger
from cohortcast.sources.warehouse import Database, OutputTable

# Steps of a run, in order; a run may be asked to stop after any of them.
STEPS = ("audience", "export", "import", "definitions", "plan", "ledger")


class RunOutputs:
    """Every table a run writes, in one database: ``out`` is its name or a folder for it.

    ``given_ledger`` is a ledger kept elsewhere, in which other jobs record their runs.
    """

    def __init__(self, spark: SparkSession, out: str, given_ledger: DataFrame | None = None):
        self.spark = spark
        self.database = Database(spark, out)
        self.audience = OutputTable(self.database, "audience", schemas.AUDIENCE, keys=("run_date",))
        self.exports = camp.export_table(self.database)
        self.registry = camp.registry_table(self.database)
        self.definitions = OutputTable(self.database, "segment_definitions", schemas.SEGMENT_DEFINITIONS, keys=("run_date",))
        self.plan = OutputTable(self.database, "campaign_plan", schemas.CAMPAIGN_PLAN, keys=("run_date",))
        self.ledger = RunLedger(self.database, given_ledger)


@dataclass
class Gates:
    upstream: list
    once_a_day: list

    @property
    def passed(self) -> bool:
        return all(r["is_fresh"] for r in self.upstream) and all(r["is_due"] for r in self.once_a_day)


@dataclass(frozen=True)
class Jobs:
    """Names in the run ledger: the load a run waits for, and the run itself."""

    upstream: str = cat.UPSTREAM_JOB
    welcome: str = cat.WELCOME_JOB


def check_gates(
    ledger: DataFrame, as_of: dt.datetime, force: bool = False, check_upstream: bool = True, jobs: Jobs = Jobs()
) -> Gates:
    """Evaluate both gates; each is a few rows, read on the driver to decide whether to run."""
    upstream = led.upstream_gate(ledger, as_of, [jobs.upstream]).collect() if check_upstream else []
    return Gates(upstream, led.once_a_day_gate(ledger, as_of, [jobs.welcome], force).collect())


@dataclass
class DailyResult:
    ran: bool
    gates: Gates
    endpoints: DataFrame
    steps_done: list[str] = field(default_factory=list)
    #: Holds the run date's current endpoint files and no others.
    export_folder: str | None = None


def write_audience(outputs: RunOutputs, final: DataFrame, run_dates: list[dt.date]) -> DataFrame:
    """Replace the audience table's rows of ``run_dates`` and return them as stored."""
    return outputs.audience.read_folder(outputs.audience.write(final, [(day,) for day in run_dates]))


def run_daily(
    spark: SparkSession,
    sources: Sources | Callable[[], Sources],
    catalog: DataFrame,
    seeds: DataFrame,
    given_ledger: DataFrame | None,
    as_of: dt.datetime,
    out: str,
    zone: str = DEFAULT_ZONE,
    force: bool = False,
    dry_run: bool = False,
    token_date: dt.date | None = None,
    finished_at: dt.datetime | None = None,
    stop_after: str | None = None,
    policy: cat.Policy = cat.DEFAULT_POLICY,
    jobs: Jobs = Jobs(),
    files_per_segment: int = 1,
) -> DailyResult:
    """One daily run for the local start time ``as_of``; the run date is its calendar date.

    The gates judge, for each job, the later of its entries in ``given_ledger`` and in the ledger
    kept with the outputs, where this run is recorded: a load that is entered in the given one
    every day lets the run through every day. Without a given ledger only the kept one counts.

    ``sources`` may be a function that opens the tables, called once the gates let the run through.
    Nothing is written when a gate fails or with ``dry_run``. ``finished_at`` is the time the
    ledger records as the run's end; without it, that is ``as_of`` plus the time the run took.
    ``stop_after`` ends the run after the named step, as an interrupted run would. A brand of its
    own has its own ``catalog``, ``policy`` (which products count) and ``jobs``.
    """
    began = time.monotonic()
    if stop_after is not None and stop_after not in STEPS:
        raise ValueError(f"unknown step {stop_after!r}; steps are {STEPS}")
    run_date = as_of.date()
    outputs = RunOutputs(spark, out, given_ledger)
    gates = check_gates(outputs.ledger.read(), as_of, force, jobs=jobs)
    empty = local_frame(spark, [], schemas.ENDPOINTS)
    if not gates.passed:
        return DailyResult(False, gates, empty)

    cat.validate_catalog(catalog)
    sources = sources() if callable(sources) else sources
    if dry_run:
        preview = aud.final_audience(sources, catalog, seeds, [run_date], policy, stored=False)
        return DailyResult(True, gates, camp.endpoint_rows(preview, catalog, token_date))
    final = aud.final_audience(sources, catalog, seeds, [run_date], policy)

    done: list[str] = []

    def finished(step: str) -> bool:
        done.append(step)
        return stop_after == step

    stored = write_audience(outputs, final, [run_date])
    endpoints = camp.endpoint_rows(stored, catalog, token_date)
    if finished("audience"):
        return DailyResult(True, gates, endpoints, done)

    batches = camp.batch_slots(catalog, [run_date])
    written = camp.export_endpoints(endpoints, outputs.exports, batches, files_per_segment)
    folder = f"{written}/run_date={run_date}"
    if finished("export"):
        return DailyResult(True, gates, endpoints, done, folder)

    camp.import_endpoints(camp.read_exports(outputs.exports.read_folder(written), catalog), outputs.registry, batches)
    if finished("import"):
        return DailyResult(True, gates, endpoints, done, folder)

    sizes = camp.sizes_of_final(stored, catalog, [run_date])
    outputs.definitions.write(camp.segment_definitions(sizes, catalog, as_of, token_date), [(run_date,)])
    if finished("definitions"):
        return DailyResult(True, gates, endpoints, done, folder)

    outputs.plan.write(camp.campaign_plan(sizes, catalog, as_of, zone), [(run_date,)])
    if finished("plan"):
        return DailyResult(True, gates, endpoints, done, folder)

    end = finished_at or as_of + dt.timedelta(seconds=time.monotonic() - began)
    outputs.ledger.record(as_of, end, jobs.welcome)
    done.append("ledger")
    return DailyResult(True, gates, endpoints, done, folder)


@dataclass(frozen=True)
class Brand:
    """One brand's daily job: which products count, its segments, and its names in the ledger."""

    name: str
    policy: cat.Policy
    catalog: DataFrame
    jobs: Jobs


def brand_folder(out: str, brand: Brand) -> str:
    """Where the outputs of a brand's runs lie; no two names share a folder."""
    return f"{out.rstrip('/')}/brand={quote(brand.name, safe='')}"


def run_brands(
    spark: SparkSession,
    sources: Sources,
    brands: list[Brand],
    seeds: DataFrame,
    given_ledger: DataFrame | None,
    as_of: dt.datetime,
    out: str,
    **options,
) -> dict[str, DailyResult]:
    """The daily run of each brand, by name, with outputs and a ledger of its own.

    A brand whose gates refuse writes nothing. One that fails does not keep the others from
    running; its error is raised after them. ``options`` are those of ``run_daily``.
    """
    if len({b.name for b in brands}) < len(brands) or len({b.jobs.welcome for b in brands}) < len(brands):
        raise ValueError("brands need names and job names of their own")
    results, errors = {}, []
    for b in brands:
        try:
            results[b.name] = run_daily(
                spark, sources, b.catalog, seeds, given_ledger, as_of, brand_folder(out, b), policy=b.policy, jobs=b.jobs, **options
            )
        except Exception as e:
            e.add_note(f"in the daily run of brand {b.name}")
            errors.append(e)
    if errors:
        raise ExceptionGroup("daily runs failed", errors)
    return results


def backfill(
    spark: SparkSession,
    sources: Sources,
    catalog: DataFrame,
    seeds: DataFrame,
    first_date: dt.date,
    last_date: dt.date,
    out: str,
    policy: cat.Policy = cat.DEFAULT_POLICY,
) -> DataFrame:
    """Final audiences of every run date in the range, in one job, written to the audience table.

    Order statuses are those of the current snapshot. Every date in the range is replaced.
    """
    dates = date_range(first_date, last_date)
    final = aud.final_audience(sources, catalog, seeds, dates, policy)
    return write_audience(RunOutputs(spark, out), final, dates)


def loop_replay(
    spark: SparkSession,
    sources: Sources,
    catalog: DataFrame,
    seeds: DataFrame,
    initial_ledger: DataFrame,
    first_day: dt.date,
    last_day: dt.date,
    out: str,
    run_time: dt.time = dt.time(5, 16),
    check_upstream: bool = False,
    policy: cat.Policy = cat.DEFAULT_POLICY,
    jobs: Jobs = Jobs(),
) -> DataFrame:
    """Replay the daily job day by day, carrying the ledger from each day to the next.

    A run sets every ledger row of the job to that run's time, so after the first run the
    once-a-day gate always sees the previous run day; before it, it sees the initial ledger.
    The upstream gate reads rows this job never changes. The carried ledger therefore follows
    from the initial one in closed form, and the audiences of all days are built in one job.
    Returns run_date, ran, n_endpoints per day and writes the final ledger.
    """
    days = date_range(first_day, last_day)
    as_of = {d: dt.datetime.combine(d, run_time) for d in days}
    welcome = led.ledger_lookup(initial_ledger, [jobs.welcome]).collect()
    initial_run = welcome[0]["last_run_at"] if welcome else None
    fresh = {d: True for d in days}
    if check_upstream:
        upstream = led.ledger_lookup(initial_ledger, [jobs.upstream]).collect()
        last_upstream = upstream[0]["last_run_at"] if upstream else None
        fresh = {d: last_upstream is not None and last_upstream.date() == d for d in days}
    ran: dict[dt.date, bool] = {}
    latest = initial_run
    for d in days:
        due = not (latest is not None and latest.date() == d)
        ran[d] = due and fresh[d]
        if ran[d]:
            latest = as_of[d]

    final = aud.final_audience(sources, catalog, seeds, days, policy)
    counts = final.groupBy("run_date").agg(F.count(F.lit(1)).alias("_n"))
    plan = local_frame(spark, [(d, ran[d]) for d in days], "run_date date, ran boolean")
    result = plan.join(counts, "run_date", "left").select(
        "run_date", "ran", F.when(F.col("ran"), F.coalesce(F.col("_n"), F.lit(0))).otherwise(F.lit(0)).cast("long").alias("n_endpoints")
    )
    outputs = RunOutputs(spark, out)
    last_run = max((d for d in days if ran[d]), default=None)
    ledger = initial_ledger
    if last_run is not None:
        ledger = led.upsert_ledger(initial_ledger, as_of[last_run], as_of[last_run], jobs.welcome)
    outputs.ledger.take_over(ledger, again=True)
    return result

