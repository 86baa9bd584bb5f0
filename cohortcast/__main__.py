"""Command line: run the daily job, a backfill, or write one day's audience.

    python -m cohortcast daily    --tables DIR --out DIR [--as-of 'YYYY-MM-DD HH:MM:SS'] [--force] [--dry-run]
    python -m cohortcast backfill --tables DIR --out DIR --first YYYY-MM-DD --last YYYY-MM-DD
    python -m cohortcast audience --tables DIR --out DIR --run-date YYYY-MM-DD

``--tables`` holds one ``<table>.parquet`` per source table; ``--out`` is the output folder
(shared storage on a cluster). A new session uses ``cohortcast.session.recommended_conf``;
an active session is used as it is.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from pyspark.sql import SparkSession

from cohortcast import catalog as cat
from cohortcast.functions.clock import DEFAULT_ZONE
from cohortcast.operators import audience as aud
from cohortcast.plans import daily
from cohortcast.session import build_session
from cohortcast.sources import tables


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="cohortcast", description="Welcome-sequence audiences on Spark.")
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("daily", "backfill", "audience"):
        s = sub.add_parser(name)
        s.add_argument("--tables", required=True)
        s.add_argument("--out", required=True)
        s.add_argument("--catalog", help="Parquet table of segment rules (default: the built-in catalog)")
        s.add_argument("--product-pattern", default=cat.DEFAULT_POLICY.product_pattern, help="LIKE pattern of the brand's products")
    d = sub.choices["daily"]
    d.add_argument("--job-name", default=cat.WELCOME_JOB, help="this run's name in the ledger")
    d.add_argument("--upstream-job", default=cat.UPSTREAM_JOB, help="the load that must have run today")
    d.add_argument("--files-per-segment", type=int, default=1)
    d.add_argument("--as-of", type=dt.datetime.fromisoformat, default=None, help="local start time (default: now)")
    d.add_argument("--zone", default=DEFAULT_ZONE)
    d.add_argument("--force", action="store_true")
    d.add_argument("--dry-run", action="store_true")
    b = sub.choices["backfill"]
    b.add_argument("--first", type=dt.date.fromisoformat, required=True)
    b.add_argument("--last", type=dt.date.fromisoformat, required=True)
    a = sub.choices["audience"]
    a.add_argument("--run-date", type=dt.date.fromisoformat, required=True)
    return p


def _now_in(zone: str) -> dt.datetime:
    from zoneinfo import ZoneInfo

    return dt.datetime.now(ZoneInfo(zone)).replace(tzinfo=None)


def main(argv: list[str] | None = None) -> dict:
    args = _parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    src = tables.load_sources(spark, args.tables)
    catalog = spark.read.parquet(args.catalog) if args.catalog else cat.default_catalog(spark)
    policy = cat.Policy(product_pattern=args.product_pattern)
    seeds = tables.load_seeds(spark, args.tables)
    if args.command == "daily":
        as_of = args.as_of or _now_in(args.zone)
        result = daily.run_daily(
            spark, src, catalog, seeds, tables.load_ledger(spark, args.tables), as_of, args.out, args.zone,
            force=args.force, dry_run=args.dry_run, policy=policy,
            jobs=daily.Jobs(args.upstream_job, args.job_name), files_per_segment=args.files_per_segment,
        )
        summary = {
            "as_of": as_of.isoformat(sep=" "),
            "ran": result.ran,
            "steps": result.steps_done,
            "export_folder": result.export_folder,
            "endpoints": result.endpoints.count() if result.ran else 0,
        }
    elif args.command == "backfill":
        rows = daily.backfill(spark, src, catalog, seeds, args.first, args.last, args.out, policy)
        summary = {"first": args.first.isoformat(), "last": args.last.isoformat(), "rows": rows.count()}
    else:
        final = aud.final_audience(src, catalog, seeds, [args.run_date], policy)
        rows = daily.write_audience(daily.RunOutputs(spark, args.out), final, [args.run_date])
        summary = {"run_date": args.run_date.isoformat(), "rows": rows.count()}
    print(json.dumps(summary))
    return summary


if __name__ == "__main__":
    main(sys.argv[1:])
