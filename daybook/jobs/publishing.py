"""Publishing jobs: reloads, partitioned writes, merges and the daily run.

Each job copies the published tables it starts from into a fresh folder
under the session's checkpoint directory, runs the operation there, and
returns the target read back. The delivered tables are never written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import schemas
from daybook.functions.window import DEFAULT_LOOKBACK_DAYS, RunWindow, utc_midnight, as_date
from daybook.jobs.consolidation import SAMPLE_RUN_DATE, typed_events
from daybook.operators import marts, scope
from daybook.operators.dedup import consolidate, dedup_events, latest_order_state
from daybook.operators.typed_feed import valid_events, with_quarantine_reason
from daybook.plans import daily_run, publish
from daybook.plans.repair import repair_published
from daybook.plans.runs import replay_queue
from daybook.sources.feed import OrderTables
from daybook.sources.tables import DateTable, copy_table, stage
from daybook.sources.workspace import new_workspace

# Arrival time from which the sample upsert treats events as newly arrived.
SAMPLE_UPSERT_FROM = "2025-05-15"
# Run date of the sample run that finds no events.
SAMPLE_EMPTY_RUN_DATE = "2025-12-31"
# Run dates of the sample backfill.
SAMPLE_BACKFILL = ("2025-04-01", "2025-04-10")


class StopRun(RuntimeError):
    """Raised on purpose to stop a run part-way, as a crash would."""


def _detail_copy(spark: SparkSession, data_dir: str, ws: str) -> DateTable:
    return copy_table(OrderTables(spark, data_dir).published_detail(), DateTable(spark, os.path.join(ws, "detail"), schemas.DETAIL))


def _mart_copy(spark: SparkSession, data_dir: str, ws: str) -> DateTable:
    return copy_table(OrderTables(spark, data_dir).published_mart(), DateTable(spark, os.path.join(ws, "mart"), schemas.MART))


def published_run_tables(spark: SparkSession, data_dir: str, name: str) -> daily_run.RunTables:
    """Copies of the published detail and mart, and a quarantine location, in a fresh folder."""
    ws = new_workspace(spark, name)
    return daily_run.RunTables(_detail_copy(spark, data_dir, ws), _mart_copy(spark, data_dir, ws), os.path.join(ws, "quarantine"))


def reload_raw_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully reload a raw events table from the delivered feed; returns the table read back."""
    ws = new_workspace(spark, "reload_raw")
    return publish.reload_raw(spark, OrderTables(spark, data_dir).path("order_events"), os.path.join(ws, "order_events_raw"))


def quarantine_bad_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed into a clean typed events table and a quarantine; returns the quarantine."""
    ws = new_workspace(spark, "quarantine")
    clean = DateTable(spark, os.path.join(ws, "clean_events"), schemas.TYPED_EVENTS)
    path = os.path.join(ws, "quarantine")
    publish.quarantine_feed(OrderTables(spark, data_dir).raw_events(), clean, path)
    return spark.read.schema(schemas.QUARANTINE).parquet(path)


def partitioned_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the whole-feed detail partitioned by business date to an empty location and read it back."""
    ws = new_workspace(spark, "roundtrip")
    table = DateTable(spark, os.path.join(ws, "detail"), schemas.DETAIL)
    table.overwrite(consolidate(typed_events(spark, data_dir)))
    return table.read()


def publish_detail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace, in a copy of the published detail, only the dates the recomputed detail brings."""
    ws = new_workspace(spark, "publish_detail")
    table = _detail_copy(spark, data_dir, ws)
    new = stage(consolidate(typed_events(spark, data_dir)))
    table.replace_dates(new, [])
    return table.read()


def overwrite_detail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full overwrite of a copy of the published detail: dates absent from the new rows are dropped."""
    ws = new_workspace(spark, "overwrite_detail")
    table = _detail_copy(spark, data_dir, ws)
    table.overwrite(consolidate(typed_events(spark, data_dir)))
    return table.read()


def replace_window_job(
    spark: SparkSession, data_dir: str, run_date=SAMPLE_RUN_DATE, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Delete the window's dates from a copy of the stored mart and append the window mart, all or nothing."""
    ws = new_workspace(spark, "replace_window")
    table = _mart_copy(spark, data_dir, ws)
    window = RunWindow.for_run(run_date, lookback_days)
    new = marts.daily_mart(latest_order_state(dedup_events(scope.lookback_scan(typed_events(spark, data_dir), window))))
    publish.replace_window(table, new, window.start, window.end)
    return table.read()


def upsert_latest_state_job(spark: SparkSession, data_dir: str, arrived_from=SAMPLE_UPSERT_FROM) -> DataFrame:
    """Merge the latest states of events arriving from `arrived_from` (UTC) into a copy of the published detail."""
    ws = new_workspace(spark, "upsert_latest_state")
    table = _detail_copy(spark, data_dir, ws)
    since = utc_midnight(as_date(arrived_from))
    arrived = typed_events(spark, data_dir).where(F.col("ingested_at") >= F.lit(since))
    new = consolidate(arrived).where(
        F.col("order_id").isNotNull() & F.col("business_date").isNotNull() & F.col("status").isNotNull()
    )
    publish.upsert_latest_state(table, new)
    return table.read()


def merge_mart_job(
    spark: SparkSession, data_dir: str, run_date=SAMPLE_RUN_DATE, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Upsert the window mart of valid rows into a copy of the stored mart."""
    ws = new_workspace(spark, "merge_mart")
    table = _mart_copy(spark, data_dir, ws)
    window = RunWindow.for_run(run_date, lookback_days)
    valid = valid_events(with_quarantine_reason(OrderTables(spark, data_dir).raw_events()))
    new = marts.daily_mart(latest_order_state(dedup_events(scope.lookback_scan(valid, window))))
    publish.merge_mart(table, new)
    return table.read()


def _run(spark, data_dir, name, validated, run_date=SAMPLE_RUN_DATE, lookback_days=DEFAULT_LOOKBACK_DAYS):
    tables = published_run_tables(spark, data_dir, name)
    daily_run.run_day(OrderTables(spark, data_dir).raw_events(), tables, run_date, lookback_days, validated=validated)
    return tables


def window_run_job(
    spark: SparkSession, data_dir: str, run_date=SAMPLE_RUN_DATE, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Strict daily run on copies of the published tables; returns the mart as stored afterwards."""
    return _run(spark, data_dir, "window_run", False, run_date, lookback_days).mart.read()


def window_run_detail_job(
    spark: SparkSession, data_dir: str, run_date=SAMPLE_RUN_DATE, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Strict daily run; returns the detail table as stored afterwards."""
    return _run(spark, data_dir, "window_run_detail", False, run_date, lookback_days).detail.read()


def validated_window_run_job(
    spark: SparkSession, data_dir: str, run_date=SAMPLE_RUN_DATE, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Daily run over validated rows (bad rows quarantined); returns the mart afterwards."""
    return _run(spark, data_dir, "validated_window_run", True, run_date, lookback_days).mart.read()


def window_rerun_job(
    spark: SparkSession, data_dir: str, run_date=SAMPLE_RUN_DATE, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """The validated run twice for the same date; the second changes nothing. Returns the mart."""
    tables = published_run_tables(spark, data_dir, "window_rerun")
    raw = OrderTables(spark, data_dir).raw_events()
    for _ in range(2):
        daily_run.run_day(raw, tables, run_date, lookback_days, validated=True)
    return tables.mart.read()


def window_run_restart_job(
    spark: SparkSession,
    data_dir: str,
    run_date=SAMPLE_RUN_DATE,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    stop_after: str = "detail_written",
) -> DataFrame:
    """Stop the validated run after step `stop_after`, start it again from the beginning; returns the mart."""
    tables = published_run_tables(spark, data_dir, "window_run_restart")
    raw = OrderTables(spark, data_dir).raw_events()

    def crash(step: str) -> None:
        if step == stop_after:
            raise StopRun(f"stopped after {step}")

    try:
        daily_run.run_day(raw, tables, run_date, lookback_days, validated=True, on_step=crash)
    except StopRun:
        pass
    daily_run.run_day(raw, tables, run_date, lookback_days, validated=True)
    return tables.mart.read()


def empty_window_run_job(
    spark: SparkSession, data_dir: str, run_date=SAMPLE_EMPTY_RUN_DATE, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Validated and strict runs for a date with no events: both succeed and write nothing."""
    tables = published_run_tables(spark, data_dir, "empty_window_run")
    raw = OrderTables(spark, data_dir).raw_events()
    for validated in (True, False):
        daily_run.run_day(raw, tables, run_date, lookback_days, validated=validated)
    return tables.mart.read()


def backfill_job(
    spark: SparkSession, data_dir: str, first=SAMPLE_BACKFILL[0], last=SAMPLE_BACKFILL[1], lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Backfill run dates first..last as one validated job; returns the mart."""
    tables = published_run_tables(spark, data_dir, "backfill")
    daily_run.backfill(OrderTables(spark, data_dir).raw_events(), tables, first, last, lookback_days, validated=True)
    return tables.mart.read()


def day_by_day_backfill_job(
    spark: SparkSession, data_dir: str, first=SAMPLE_BACKFILL[0], last=SAMPLE_BACKFILL[1], lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Validated runs for each run date first..last, one at a time in date order; returns the mart."""
    tables = published_run_tables(spark, data_dir, "day_by_day_backfill")
    days = RunWindow(as_date(first), as_date(last)).days()
    daily_run.run_days_in_order(OrderTables(spark, data_dir).raw_events(), tables, days, lookback_days, validated=True)
    return tables.mart.read()


def scheduled_catchup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the queued run requests in queued order, retries included; returns the mart left behind."""
    tables = published_run_tables(spark, data_dir, "scheduled_catchup")
    order_tables = OrderTables(spark, data_dir)
    replay_queue(order_tables.raw_events(), tables, order_tables.scheduled_runs())
    return tables.mart.read()


def repair_published_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair copies of the published tables after a backfill; returns the dates that differed, with their row counts."""
    tables = published_run_tables(spark, data_dir, "repair_published")
    raw = OrderTables(spark, data_dir).raw_events()
    with daily_run.prepare_feed(raw, validated=True) as feed:
        daily_run.backfill(feed, tables, *SAMPLE_BACKFILL, DEFAULT_LOOKBACK_DAYS)
        return repair_published(feed.typed, tables)
