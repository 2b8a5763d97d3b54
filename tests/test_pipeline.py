# Every row in these tests is made up for the test.
import datetime as dt

from pyspark.sql import functions as F

from daybook.functions.window import RunWindow
from daybook.operators import marts, scope
from daybook.operators.checks import mart_violations, collect_violations
from daybook.operators.dedup import consolidate, dedup_events, latest_order_state
from daybook.operators.typed_feed import normalize_events, quarantined_events, valid_events, with_quarantine_reason
from tests.fixtures import AFFECTED_DATES, EDGE_ROWS, RUN_DATE, WINDOW_MART
from tests.helpers import assert_same_rows, raw_df


def typed(spark, rows=EDGE_ROWS):
    return normalize_events(raw_df(spark, rows))


def test_window_stage_counts(spark):
    t = typed(spark)
    scan = scope.lookback_scan(t, RunWindow.for_run(RUN_DATE, 2))
    assert scan.count() == 9
    kept = dedup_events(scan)
    assert kept.count() == 8
    assert latest_order_state(kept).count() == 7


def test_window_mart(spark):
    scan = scope.lookback_scan(typed(spark), RunWindow.for_run(RUN_DATE, 2))
    assert_same_rows(marts.daily_mart(latest_order_state(dedup_events(scan))), WINDOW_MART)


def test_affected_dates(spark):
    t = typed(spark)
    window = RunWindow.for_run(RUN_DATE, 2)
    got = sorted(r[0] for r in scope.affected_dates(t, scope.lookback_scan(t, window), window).collect())
    assert got == AFFECTED_DATES


def test_recompute_on_dates_equals_full_recompute(spark):
    t = typed(spark)
    dates = spark.createDataFrame([(d,) for d in AFFECTED_DATES], "business_date date")
    part = scope.recompute_detail(t, dates)
    full = consolidate(t).join(dates, "business_date", "left_semi")
    assert_same_rows(part.select(*full.columns), [tuple(r) for r in full.collect()])


def test_dedup_tie_on_time_is_decided_by_content_under_any_partitioning(spark):
    rows = [
        (1, 10, 100, "paid", 5.0, "2024-03-08", "2024-03-08 10:00:00", "a"),
        (1, 10, 100, "paid", 7.0, "2024-03-08", "2024-03-08 10:00:00", "a"),
        (1, 10, 100, "PAID", 9.0, "2024-03-08", "2024-03-08 10:00:00", "a"),
        (None, 20, 200, "paid", 1.0, "2024-03-08", "2024-03-08 10:00:00", "a"),
        (None, 21, 201, "paid", 1.0, "2024-03-08", "2024-03-08 11:00:00", "a"),
        (2, 30, 300, "paid", 1.0, "2024-03-08", None, "a"),
        (2, 31, 300, "paid", 1.0, "2024-03-08", "not a time", "a"),
    ]
    base = typed(spark, rows)
    results = set()
    for n in (1, 3, 7):
        kept = dedup_events(base.repartition(n)).orderBy(F.col("event_id").asc_nulls_first())
        results.add(tuple(tuple(r) for r in kept.collect()))
    assert len(results) == 1
    kept = {r.event_id: r for r in dedup_events(base).collect()}
    assert kept[1].amount == 7.0 and kept[1].status == "paid"  # 'paid' > 'PAID' by code point
    assert kept[None].order_id == 21  # all NULL event ids form one group
    assert kept[2].order_id == 31  # both times unusable: the tie-break decides


def test_latest_state_has_no_status_precedence_and_keeps_null_keys(spark):
    rows = [
        (1, 10, 100, "paid", 5.0, "2024-03-08", "2024-03-08 09:00:00", "a"),
        (2, 10, 100, "pending", 5.0, "2024-03-08", "2024-03-08 10:00:00", "a"),
        (3, None, 100, "paid", 5.0, "2024-03-08", "2024-03-08 10:00:00", "a"),
        (4, None, 101, "paid", 6.0, "2024-03-08", "2024-03-08 11:00:00", "a"),
        (5, 11, 100, "paid", 5.0, None, "2024-03-08 10:00:00", "a"),
    ]
    detail = {(r.order_id, r.business_date): r for r in consolidate(typed(spark, rows)).collect()}
    assert detail[(10, dt.date(2024, 3, 8))].status == "pending"
    assert detail[(None, dt.date(2024, 3, 8))].event_id == 4
    assert (11, None) in detail and len(detail) == 3


def test_mart_counts_and_exact_totals(spark):
    rows = [
        (1, 10, 100, "paid", 1.005, "2024-03-08", "2024-03-08 09:00:00", "a"),
        (2, 11, 100, "paid", None, "2024-03-08", "2024-03-08 09:00:00", "a"),
        (3, 12, None, "paid", float("nan"), "2024-03-08", "2024-03-08 09:00:00", "a"),
        (4, None, 101, "paid", 2.0, "2024-03-08", "2024-03-08 09:00:00", "a"),
        (5, 13, 102, "Paid", None, "2024-03-08", "2024-03-08 09:00:00", "a"),
        (6, 14, 103, None, 1.0, None, "2024-03-08 09:00:00", "a"),
    ]
    detail = consolidate(typed(spark, rows))
    expected = [
        (dt.date(2024, 3, 8), "paid", 3, 2, 3.01),
        (dt.date(2024, 3, 8), "Paid", 1, 1, None),
        (None, None, 1, 1, 1.0),
    ]
    assert_same_rows(marts.daily_mart(detail), expected)
    assert_same_rows(marts.daily_mart(detail, unique_order_days=False), expected)
    violations = collect_violations(mart_violations(marts.daily_mart(detail)))
    assert violations == {
        "null_business_date": 1,
        "null_status": 1,
        "null_orders_count": 0,
        "null_customers_count": 0,
        "null_total_amount": 1,
        "duplicate_key": 0,
    }


def test_hot_customer_counts_once_per_group(spark):
    rows = [(i, 1000 + i, 7, "paid", 1.0, "2024-03-08", "2024-03-08 09:00:00", "a") for i in range(200)]
    rows += [(1000, 5000, 8, "paid", 1.0, "2024-03-08", "2024-03-08 09:00:00", "a")]
    mart = marts.daily_mart(consolidate(typed(spark, rows).repartition(5))).collect()
    assert [(r.orders_count, r.customers_count, r.total_amount) for r in mart] == [(201, 2, 201.0)]
    totals = marts.daily_totals(consolidate(typed(spark, rows))).collect()
    assert [(r.orders, r.customers) for r in totals] == [(201, 2)]


def test_quarantine_reasons_in_order(spark):
    rows = [
        (None, None, 1, None, None, "bad", "bad", "a"),
        (1, None, 1, "paid", 1.0, "2024-03-08", "2024-03-08 09:00:00", "a"),
        (2, 20, 1, "paid", 1.0, "2024-02-30", "2024-03-08 09:00:00", "a"),
        (3, 30, 1, "paid", 1.0, "2024-03-08", "yesterday", "a"),
        (4, 40, 1, None, 1.0, "2024-03-08", "2024-03-08 09:00:00", "a"),
        (5, 50, 1, "paid", float("nan"), "2024-03-08", "2024-03-08 09:00:00", "a"),
        (6, 60, None, "paid", 1.0, "2024-03-08", "2024-03-08T09:00:00Z", None),
        (6, 60, None, "paid", 1.0, "2024-03-08", "2024-03-08T09:00:00Z", None),
    ]
    checked = with_quarantine_reason(raw_df(spark, rows))
    reasons = sorted((r.event_id or 0, r.reason) for r in quarantined_events(checked).collect())
    assert reasons == [
        (0, "null_event_id"),
        (1, "null_order_id"),
        (2, "bad_business_date"),
        (3, "bad_ingested_at"),
        (4, "null_status"),
        (5, "bad_amount"),
    ]
    assert valid_events(checked).count() == 2
    bad = quarantined_events(checked).where("event_id = 2").first()
    assert bad.business_date == "2024-02-30"  # stored text is kept


def test_results_do_not_depend_on_the_session_time_zone(spark):
    rows = EDGE_ROWS + [(30, 40, 400, "paid", 3.0, "2024-03-11", "2024-03-10T23:30:00-03:00", "tz")]

    def run():
        t = typed(spark, rows)
        window = RunWindow.for_run(RUN_DATE, 2)
        scan = scope.lookback_scan(t, window)
        ids = sorted(r.event_id for r in scan.select(F.unix_micros("ingested_at").alias("u"), "event_id").collect())
        mart = sorted(tuple(r) for r in marts.daily_mart(latest_order_state(dedup_events(scan))).collect())
        return ids, mart

    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        in_utc = run()
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        in_tokyo = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert in_utc == in_tokyo
    assert 30 not in in_utc[0]  # 23:30-03:00 is 02:30 UTC on 2024-03-11, after the window


def test_bind_raw_matches_columns_by_name(spark):
    from daybook.operators.typed_feed import bind_raw

    # Made-up row with columns out of order, a text id and an extra column.
    df = spark.createDataFrame(
        [("b", "2024-03-08 09:00:00", "2024-03-08", 1.5, "paid", 100, 10, "7", "x")],
        "source_file string, ingested_at string, business_date string, amount double, status string, "
        "customer_id long, order_id long, event_id string, extra string",
    )
    row = bind_raw(df).first()
    assert bind_raw(df).columns == ["event_id", "order_id", "customer_id", "status", "amount", "business_date", "ingested_at", "source_file"]
    assert row.event_id == 7 and row.source_file == "b"
