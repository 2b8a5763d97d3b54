"""Audits of the raw order-event feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.operators import feed_audit
from daybook.operators.dedup import dedup_events
from daybook.operators.typed_feed import normalize_events
from daybook.sources.feed import OrderTables


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return OrderTables(spark, data_dir).raw_events()


def raw_null_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column: NULLs and values that do not survive typing."""
    return feed_audit.raw_null_profile(_raw(spark, data_dir))


def duplicate_deliveries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events delivered more than once, with copies and distinct contents."""
    return feed_audit.duplicate_deliveries(_raw(spark, data_dir))


def repeated_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows delivered more than once, identical in every column."""
    return feed_audit.repeated_rows(_raw(spark, data_dir))


def conflicting_resends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose newest copies tie on arrival time but differ in content."""
    return feed_audit.conflicting_resends(normalize_events(_raw(spark, data_dir)))


def moved_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose copies carry different business dates, and where the winner lands."""
    return feed_audit.moved_events(normalize_events(_raw(spark, data_dir)))


def arrival_lag_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries per day of lag between business date and arrival."""
    return feed_audit.arrival_lag_profile(normalize_events(_raw(spark, data_dir)))


def lookback_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of events each lookback from 0 to 14 days catches on their own date."""
    return feed_audit.lookback_coverage(dedup_events(normalize_events(_raw(spark, data_dir))))


def beyond_lookback_events_job(spark: SparkSession, data_dir: str, lookback_days: int = 2) -> DataFrame:
    """Per business date, events arriving later than the lookback."""
    return feed_audit.beyond_lookback_events(dedup_events(normalize_events(_raw(spark, data_dir))), lookback_days)


def status_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored status spelling with its count and normalized form."""
    return feed_audit.status_variants(_raw(spark, data_dir))


def source_file_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: rows, events, arrival span and unusable rows."""
    return feed_audit.source_file_profile(_raw(spark, data_dir))


def approx_key_cardinality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct event, order and customer ids in the raw feed, with the row count."""
    return feed_audit.approx_key_cardinality(_raw(spark, data_dir))
