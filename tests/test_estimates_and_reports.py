"""Jobs whose output is open or estimated, checked against exact recomputations."""

import os

from pyspark.sql import functions as F

from daybook.jobs import consolidation, detail_profile, feed_audit
from daybook.sources.feed import OrderTables
from tests.helpers import multiset


def test_approx_daily_mart_within_tolerance(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    exact = {(r[0], r[1]): r for r in consolidation.full_history_mart_job(spark, data).collect()}
    approx = {(r[0], r[1]): r for r in consolidation.approx_daily_mart_job(spark, data).collect()}
    assert exact.keys() == approx.keys()

    def close(a, b):
        return abs(a - b) <= 1 if b < 20 else abs(a - b) <= 0.05 * b

    good = sum(close(approx[k][2], exact[k][2]) and close(approx[k][3], exact[k][3]) for k in exact)
    assert good >= 0.95 * len(exact)
    assert all(approx[k][4] == exact[k][4] for k in exact)


def test_approx_key_cardinality_within_three_percent(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    raw = OrderTables(spark, data).raw_events()
    exact = raw.agg(*[F.count_distinct(c).alias(c) for c in ("event_id", "order_id", "customer_id")]).first()
    rows = raw.count()
    for r in feed_audit.approx_key_cardinality_job(spark, data).collect():
        assert abs(r.approx_distinct - exact[r.column_name]) <= 0.03 * exact[r.column_name]
        assert r.rows == rows


def test_preview_rows_come_from_the_table(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    table = multiset(tuple(r) for r in OrderTables(spark, data).published_detail().collect())
    got = multiset(tuple(r) for r in detail_profile.preview_job(spark, data).collect())
    assert sum(got.values()) == 20
    assert all(table[k] >= n for k, n in got.items())


def test_validation_report_parts_agree_with_profiles(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    report = detail_profile.validation_report_job(spark, data).collect()
    parts = {r.part for r in report}
    assert parts == {"total_rows", "date_range", "rows_per_date", "status_counts", "daily_amounts", "repeated_keys"}
    total = [r for r in report if r.part == "total_rows"][0]
    assert int(total.value) == detail_profile.row_count_job(spark, data).first()[0]
    per_date = {r.item: int(r.value) for r in report if r.part == "rows_per_date"}
    assert per_date == {str(r[0]): r[1] for r in detail_profile.rows_per_date_job(spark, data).collect()}
    repeated = {r.item: int(r.value) for r in report if r.part == "repeated_keys"}
    assert repeated == {str(r[0]): r[1] for r in detail_profile.repeated_keys_job(spark, data).collect()}


def test_validation_parts_are_named_profiles(spark, data_root):
    from daybook.operators.profiling import validation_parts
    from daybook.sources.feed import OrderTables

    parts = validation_parts(OrderTables(spark, os.path.join(data_root, "sf0.001")).published_detail())
    assert list(parts) == ["total_rows", "date_range", "rows_per_date", "status_counts", "daily_amounts", "repeated_keys"]
    assert parts["date_range"].columns == ["min_date", "max_date"]
