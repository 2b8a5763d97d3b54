"""Jobs over the queue of run requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.jobs.consolidation import typed_events
from daybook.plans import runs
from daybook.sources.feed import OrderTables


def run_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One effective run per run id with its window bounds."""
    return runs.run_plan(OrderTables(spark, data_dir).scheduled_runs())


def run_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested window: rows read, events kept, detail rows, mart rows and affected dates."""
    return runs.run_metrics(typed_events(spark, data_dir), OrderTables(spark, data_dir).scheduled_runs())


def run_drift_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run request: the mart rows that would be stale had the run published only its window."""
    return runs.run_drift(typed_events(spark, data_dir), OrderTables(spark, data_dir).scheduled_runs())
