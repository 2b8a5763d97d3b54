"""Jobs over the kept table of clean events."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from daybook.jobs.publishing import published_run_tables
from daybook.plans.clean_events import CleanEvents
from daybook.sources.feed import OrderTables
from daybook.sources.workspace import new_workspace

# Landing files the sample withdrawal takes back: the resends of April.
SAMPLE_WITHDRAWN_FILES = "landing/retry/dt=2025-04"


def withdraw_landing_files_job(spark: SparkSession, data_dir: str, prefix: str = SAMPLE_WITHDRAWN_FILES) -> DataFrame:
    """Withdraw a bad delivery from the clean events and from copies of the published tables; returns the mart."""
    tables = published_run_tables(spark, data_dir, "withdraw_landing_files")
    events = CleanEvents(spark, os.path.join(new_workspace(spark, "withdraw_landing_files"), "events"))
    events.take_new_files(OrderTables(spark, data_dir).path("order_events"))
    events.withdraw_files(prefix, tables)
    return tables.mart.read()
