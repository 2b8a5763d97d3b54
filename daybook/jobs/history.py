"""Histories over the whole feed: restated mart rows and the states of every order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.jobs.consolidation import typed_events
from daybook.operators import history
from daybook.operators.typed_feed import valid_events, with_quarantine_reason
from daybook.sources.feed import OrderTables


def mart_restatements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log of how late and changed events restated the daily mart, by arrival day."""
    return history.mart_restatements(typed_events(spark, data_dir))


def order_state_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order's states with the time each began and ended."""
    return history.order_state_history(valid_events(with_quarantine_reason(OrderTables(spark, data_dir).raw_events())))
