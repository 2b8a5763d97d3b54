"""Streaming jobs: the feed read as a stream and published incrementally."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from daybook.sources.feed import OrderTables
from daybook.sources.workspace import new_workspace
from daybook.streaming import stuck_orders
from daybook.streaming.incremental import IncrementalPublisher, run_until_caught_up, stream_source


def _publisher(spark: SparkSession, data_dir: str, name: str, validated: bool, seed: bool = False) -> IncrementalPublisher:
    ws = new_workspace(spark, name)
    tables = OrderTables(spark, data_dir)
    handler = IncrementalPublisher(spark, os.path.join(ws, "tables"), validated=validated)
    if seed:
        handler.start_from(tables.published_detail(), tables.published_mart())
    run_until_caught_up(stream_source(spark, tables.path("order_events")), handler, os.path.join(ws, "progress"))
    return handler


def streaming_event_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and keep the newest copy per event id; returns the kept table."""
    return _publisher(spark, data_dir, "streaming_event_dedup", validated=False).store.read()


def streaming_latest_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and keep the latest state per order and day; returns the detail table."""
    return _publisher(spark, data_dir, "streaming_latest_state", validated=False).detail.read()


def streaming_daily_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and keep the daily mart current with no watermark; returns the mart."""
    return _publisher(spark, data_dir, "streaming_daily_mart", validated=False).mart.read()


def streaming_window_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated publish per micro-batch over the published tables; returns the final mart."""
    return _publisher(spark, data_dir, "streaming_window_publish", validated=True, seed=True).mart.read()


def stuck_orders_job(spark: SparkSession, data_dir: str, status: str = stuck_orders.STATUS, days: int = stuck_orders.DAYS) -> DataFrame:
    """Stream the feed and report the orders that stayed in one state for more than `days` days."""
    watched = stuck_orders.StuckOrders(spark, new_workspace(spark, "stuck_orders"), status)
    watched.take_new_files(OrderTables(spark, data_dir).path("order_events"))
    return watched.report(days)
