"""Every job with reference SQL against DuckDB, over the sample tables."""

import os

import pytest

from daybook.jobs import (
    clean_events,
    consolidation,
    detail_profile,
    feed_audit,
    history,
    order_insights,
    publishing,
    reconciliation,
    reference_sql,
    run_requests,
    streams,
)
from tests.helpers import duckdb_rows, multiset

JOBS = {
    "normalize_events": consolidation.normalize_events_job,
    "business_window": consolidation.business_window_job,
    "ingestion_window": consolidation.ingestion_window_job,
    "lookback_scan": consolidation.lookback_scan_job,
    "dedup_events": consolidation.dedup_events_job,
    "latest_order_state": consolidation.latest_order_state_job,
    "full_history_mart": consolidation.full_history_mart_job,
    "window_mart": consolidation.window_mart_job,
    "affected_dates": consolidation.affected_dates_job,
    "daily_order_totals": consolidation.daily_order_totals_job,
    "mart_as_of": consolidation.mart_as_of_job,
    "normalized_status_mart": consolidation.normalized_status_mart_job,
    "row_count": detail_profile.row_count_job,
    "rows_per_date": detail_profile.rows_per_date_job,
    "daily_amount_stats": detail_profile.daily_amount_stats_job,
    "status_distribution": detail_profile.status_distribution_job,
    "date_status_counts": detail_profile.date_status_counts_job,
    "repeated_keys": detail_profile.repeated_keys_job,
    "key_cardinality": detail_profile.key_cardinality_job,
    "null_profile": detail_profile.null_profile_job,
    "date_coverage": detail_profile.date_coverage_job,
    "daily_financials": detail_profile.daily_financials_job,
    "top_orders": detail_profile.top_orders_job,
    "rows_with_null": detail_profile.rows_with_null_job,
    "missing_dates": detail_profile.missing_dates_job,
    "detail_key_violations": detail_profile.detail_key_violations_job,
    "mart_from_detail": detail_profile.mart_from_detail_job,
    "raw_null_profile": feed_audit.raw_null_profile_job,
    "duplicate_deliveries": feed_audit.duplicate_deliveries_job,
    "repeated_rows": feed_audit.repeated_rows_job,
    "conflicting_resends": feed_audit.conflicting_resends_job,
    "moved_events": feed_audit.moved_events_job,
    "arrival_lag_profile": feed_audit.arrival_lag_profile_job,
    "lookback_coverage": feed_audit.lookback_coverage_job,
    "beyond_lookback_events": feed_audit.beyond_lookback_events_job,
    "status_variants": feed_audit.status_variants_job,
    "source_file_profile": feed_audit.source_file_profile_job,
    "mart_reconciliation": reconciliation.mart_reconciliation_job,
    "detail_reconciliation": reconciliation.detail_reconciliation_job,
    "window_vs_full_diff": reconciliation.window_vs_full_diff_job,
    "constraint_violations": reconciliation.constraint_violations_job,
    "status_synonyms_mart": consolidation.status_synonyms_mart_job,
    "mart_restatements": history.mart_restatements_job,
    "order_state_history": history.order_state_history_job,
    "run_drift_history": run_requests.run_drift_history_job,
    "suspect_amounts": order_insights.suspect_amounts_job,
    "previous_orders": order_insights.previous_orders_job,
    "double_submissions": order_insights.double_submissions_job,
    "common_status_paths": order_insights.common_status_paths_job,
    "order_level_changes": order_insights.order_level_changes_job,
    "run_plan": run_requests.run_plan_job,
    "run_metrics": run_requests.run_metrics_job,
}

TABLE_JOBS = {
    "reload_raw": publishing.reload_raw_job,
    "quarantine_bad_events": publishing.quarantine_bad_events_job,
    "partitioned_roundtrip": publishing.partitioned_roundtrip_job,
    "publish_detail": publishing.publish_detail_job,
    "overwrite_detail": publishing.overwrite_detail_job,
    "replace_window": publishing.replace_window_job,
    "upsert_latest_state": publishing.upsert_latest_state_job,
    "merge_mart": publishing.merge_mart_job,
    "window_run": publishing.window_run_job,
    "window_run_detail": publishing.window_run_detail_job,
    "validated_window_run": publishing.validated_window_run_job,
    "window_rerun": publishing.window_rerun_job,
    "window_run_restart": publishing.window_run_restart_job,
    "empty_window_run": publishing.empty_window_run_job,
    "backfill": publishing.backfill_job,
    "day_by_day_backfill": publishing.day_by_day_backfill_job,
    "withdraw_landing_files": clean_events.withdraw_landing_files_job,
    "scheduled_catchup": publishing.scheduled_catchup_job,
    "streaming_event_dedup": streams.streaming_event_dedup_job,
    "streaming_latest_state": streams.streaming_latest_state_job,
    "streaming_daily_mart": streams.streaming_daily_mart_job,
    "streaming_window_publish": streams.streaming_window_publish_job,
    "stuck_orders": streams.stuck_orders_job,
}


def check(spark, job, name, data_dir):
    df = job(spark, data_dir)
    got = multiset(tuple(r) for r in df.collect())
    want = multiset(duckdb_rows(getattr(reference_sql, name.upper() + "_SQL"), data_dir, df.columns))
    assert got == want, f"{name}: only in Spark {list((got - want).items())[:3]}; only in SQL {list((want - got).items())[:3]}"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_query_matches_reference_sql(spark, data_root, name, folder):
    check(spark, JOBS[name], name, os.path.join(data_root, folder))


@pytest.mark.parametrize("name", sorted(TABLE_JOBS))
def test_table_job_matches_reference_sql(spark, data_root, name):
    check(spark, TABLE_JOBS[name], name, os.path.join(data_root, "sf0.001"))


ODD_TABLE_JOBS = ("upsert_latest_state", "validated_window_run", "backfill", "publish_detail", "streaming_window_publish")


@pytest.mark.parametrize("name", ODD_TABLE_JOBS)
def test_table_job_on_odd_rows(spark, data_root, name):
    check(spark, TABLE_JOBS[name], name, os.path.join(data_root, "odd"))
