"""Comparisons of the published tables with recomputations from the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.functions.window import DEFAULT_LOOKBACK_DAYS, RunWindow
from daybook.jobs.consolidation import SAMPLE_RUN_DATE, typed_events
from daybook.operators import marts, reconcile, scope
from daybook.operators.dedup import consolidate, dedup_events, latest_order_state
from daybook.operators.checks import mart_violations
from daybook.sources.feed import OrderTables


def mart_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored mart against the full recompute, key by key."""
    stored = OrderTables(spark, data_dir).published_mart()
    return reconcile.mart_reconciliation(stored, marts.daily_mart(consolidate(typed_events(spark, data_dir))))


def detail_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published detail against recomputed latest states, per order and day."""
    published = OrderTables(spark, data_dir).published_detail()
    return reconcile.detail_reconciliation(published, consolidate(typed_events(spark, data_dir)))


def window_vs_full_diff_job(
    spark: SparkSession, data_dir: str, run_date=SAMPLE_RUN_DATE, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Window-only mart rows that differ from the full recompute."""
    typed = typed_events(spark, data_dir)
    window = RunWindow.for_run(run_date, lookback_days)
    window_mart = marts.daily_mart(latest_order_state(dedup_events(scope.lookback_scan(typed, window))))
    return reconcile.window_vs_full_diff(window_mart, marts.daily_mart(consolidate(typed)))


def constraint_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart's rules checked on the full recompute: NULL per column and repeated keys."""
    return mart_violations(marts.daily_mart(consolidate(typed_events(spark, data_dir))))
