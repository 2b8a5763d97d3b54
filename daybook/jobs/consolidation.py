"""Typing, windowing, deduplication and the daily mart over the whole feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.window import DEFAULT_LOOKBACK_DAYS, RunWindow, utc_midnight
from daybook.operators import marts, scope
from daybook.operators.dedup import consolidate, dedup_events, latest_order_state
from daybook.operators.typed_feed import normalize_events
from daybook.sources.feed import OrderTables

# Run date of the sample scenario the ready-made jobs use when none is given.
SAMPLE_RUN_DATE = "2025-04-15"
# Arrival cutoff of the sample as-of mart.
SAMPLE_AS_OF = "2025-04-20"


def typed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_events(OrderTables(spark, data_dir).raw_events())


def normalize_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row, typed: strict dates and UTC times, NaN amounts as NULL."""
    return typed_events(spark, data_dir)


def business_window_job(
    spark: SparkSession, data_dir: str, run_date=SAMPLE_RUN_DATE, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Typed events whose business date is in the run's window."""
    window = RunWindow.for_run(run_date, lookback_days)
    return typed_events(spark, data_dir).where(window.business_in())


def ingestion_window_job(
    spark: SparkSession, data_dir: str, run_date=SAMPLE_RUN_DATE, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Typed events whose UTC arrival date is in the run's window."""
    window = RunWindow.for_run(run_date, lookback_days)
    return typed_events(spark, data_dir).where(window.ingested_in())


def lookback_scan_job(
    spark: SparkSession, data_dir: str, run_date=SAMPLE_RUN_DATE, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """What a daily run reads: business date or arrival date in the window."""
    window = RunWindow.for_run(run_date, lookback_days)
    return scope.lookback_scan(typed_events(spark, data_dir), window)


def dedup_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest delivered copy of every event over the whole feed."""
    return dedup_events(typed_events(spark, data_dir))


def latest_order_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest state of each order per business day over the whole feed."""
    return consolidate(typed_events(spark, data_dir))


def full_history_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily mart recomputed over the whole feed."""
    return marts.daily_mart(consolidate(typed_events(spark, data_dir)))


def window_mart_job(
    spark: SparkSession, data_dir: str, run_date=SAMPLE_RUN_DATE, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """The mart of what one run reads, deduplicated on those rows alone.

    Dates before the window appear when late arrivals bring them, holding
    only the late rows: the partial totals a window-only publish would store.
    """
    window = RunWindow.for_run(run_date, lookback_days)
    scan = scope.lookback_scan(typed_events(spark, data_dir), window)
    return marts.daily_mart(latest_order_state(dedup_events(scan)))


def affected_dates_job(
    spark: SparkSession, data_dir: str, run_date=SAMPLE_RUN_DATE, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Business dates a run must republish: its window plus every date its events' copies carry."""
    window = RunWindow.for_run(run_date, lookback_days)
    typed = typed_events(spark, data_dir)
    return scope.affected_dates(typed, scope.lookback_scan(typed, window), window)


def daily_order_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business date across statuses: distinct orders, customers and amount."""
    return marts.daily_totals(consolidate(typed_events(spark, data_dir)))


def approx_daily_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-history mart with an estimated distinct customer count."""
    return marts.approx_daily_mart(consolidate(typed_events(spark, data_dir)))


def mart_as_of_job(spark: SparkSession, data_dir: str, cutoff=SAMPLE_AS_OF) -> DataFrame:
    """The mart as it could be known at `cutoff` (UTC): only events that had arrived by then."""
    if isinstance(cutoff, str):
        cutoff = dt.datetime.fromisoformat(cutoff)
    if isinstance(cutoff, dt.date) and not isinstance(cutoff, dt.datetime):
        cutoff = utc_midnight(cutoff)
    if cutoff.tzinfo is None:
        cutoff = cutoff.replace(tzinfo=dt.timezone.utc)
    known = typed_events(spark, data_dir).where(F.col("ingested_at") < F.lit(cutoff))
    return marts.daily_mart(consolidate(known))


def normalized_status_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-history daily mart with status variants folded into one trimmed, lower-case status."""
    return marts.normalized_status_mart(consolidate(typed_events(spark, data_dir)))


def status_synonyms_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-history daily mart with all agreed spellings of a status counted as one."""
    return marts.synonyms_mart(consolidate(typed_events(spark, data_dir)), OrderTables(spark, data_dir).status_synonyms())
