"""Command line: run the daily job, a backfill, or any ready-made job.

    spark-submit --py-files daybook.zip daybook/__main__.py run --feed FEED --detail DETAIL --mart MART --quarantine BAD --run-date 2025-04-15
    python -m daybook backfill --feed FEED --detail DETAIL --mart MART --quarantine BAD --first 2025-04-01 --last 2025-04-10
    python -m daybook job window_mart --data DIR --show 20

The session comes from the environment (spark-submit or a local default);
set spark.checkpoint.dir to a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import importlib
import json
import sys

from pyspark.sql import SparkSession

JOB_MODULES = ("consolidation", "detail_profile", "feed_audit", "reconciliation", "publishing", "run_requests", "streams", "history", "clean_events")


def find_job(name: str):
    for module in JOB_MODULES:
        job = getattr(importlib.import_module(f"daybook.jobs.{module}"), f"{name}_job", None)
        if job is not None:
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="daybook", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("run", "backfill"):
        p = sub.add_parser(name)
        p.add_argument("--feed", required=True, help="raw order-event Parquet file or folder")
        p.add_argument("--detail", required=True, help="date-partitioned detail table folder")
        p.add_argument("--mart", required=True, help="date-partitioned mart table folder")
        p.add_argument("--quarantine", help="folder for invalid rows; required unless --strict or --clean")
        p.add_argument("--clean", help="folder of the clean events: take in new files of the feed, then read only this")
        p.add_argument("--lookback", type=int, default=2)
        p.add_argument("--strict", action="store_true", help="type without quarantine; reject on any rule break")
        if name == "run":
            p.add_argument("--run-date", required=True)
        else:
            p.add_argument("--first", required=True)
            p.add_argument("--last", required=True)
    j = sub.add_parser("job")
    j.add_argument("name")
    j.add_argument("--data", required=True, help="folder holding the order tables as <name>.parquet")
    j.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    if args.command != "job" and not (args.strict or args.quarantine or args.clean):
        parser.error("--quarantine is required unless --strict or --clean is given")
    if args.command != "job" and args.strict and args.clean:
        parser.error("--clean holds validated events; it cannot be used with --strict")

    spark = SparkSession.builder.appName("daybook").getOrCreate()
    if args.command == "job":
        find_job(args.name)(spark, args.data).show(args.show, truncate=False)
        return 0

    from daybook.plans import daily_run
    from daybook.plans.clean_events import CleanEvents
    from daybook.sources.feed import read_raw_events

    tables = daily_run.RunTables.at(spark, args.detail, args.mart, args.quarantine)
    if args.clean:
        kept = CleanEvents(spark, args.clean)
        kept.take_new_files(args.feed)
        raw = kept.feed()
    else:
        raw = read_raw_events(spark, args.feed)
    if args.command == "run":
        result = daily_run.run_day(raw, tables, args.run_date, args.lookback, validated=not args.strict)
    else:
        result = daily_run.backfill(raw, tables, args.first, args.last, args.lookback, validated=not args.strict)
    print(json.dumps({"outcome": result.outcome, "affected_dates": [d.isoformat() for d in result.affected_dates], "violations": result.violations, "quarantined": result.quarantined}))
    return 0 if result.outcome != "rejected" else 2


if __name__ == "__main__":
    sys.exit(main())
