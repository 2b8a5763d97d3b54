"""Questions about customers, amounts and the courses of orders, asked over the valid events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.jobs.consolidation import daily_order_totals_job
from daybook.operators import levels, orders, status_paths
from daybook.operators.dedup import dedup_events, latest_order_state
from daybook.operators.typed_feed import valid_events, with_quarantine_reason
from daybook.plans.kpi_summaries import KpiSummaries
from daybook.sources.feed import OrderTables
from daybook.sources.tables import stage
from daybook.sources.workspace import new_workspace

# Events that arrived from this day on renew the sample summaries.
SAMPLE_RENEWAL = "2025-05-20"


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_events(with_quarantine_reason(OrderTables(spark, data_dir).raw_events()))


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_events(_valid(spark, data_dir))


def rolling_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers and typical amounts over the last 1, 7 and 28 days, from summaries that later arrivals renewed."""
    events = stage(_valid(spark, data_dir))
    summaries = KpiSummaries(spark, new_workspace(spark, "kpi_summaries"))
    late = F.col("ingested_at") >= F.lit(SAMPLE_RENEWAL).cast("timestamp")
    summaries.renew(events.where(~late), events.where(~late))
    summaries.renew(events, events.where(late))
    return summaries.rolling()


def suspect_amounts_job(spark: SparkSession, data_dir: str, factor: float = orders.SUSPECT_FACTOR) -> DataFrame:
    """Order states with an amount far above the day's usual."""
    return orders.suspect_amounts(stage(latest_order_state(_events(spark, data_dir))), factor)


def previous_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with the customer's order before it, as that one stood then."""
    return orders.previous_orders(stage(_events(spark, data_dir)))


def double_submissions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that were probably submitted twice."""
    return orders.double_submissions(_events(spark, data_dir))


def common_status_paths_job(spark: SparkSession, data_dir: str, least_share: float = status_paths.LEAST_SHARE) -> DataFrame:
    """Sequences of states that many orders pass through."""
    return status_paths.common_paths(status_paths.status_courses(_events(spark, data_dir)), least_share)


def order_level_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from which daily orders, customers or amounts leave their usual level."""
    return levels.level_changes(daily_order_totals_job(spark, data_dir), ("orders", "customers", "total_amount"))
