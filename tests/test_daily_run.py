# Every row in these tests is made up for the test.
import datetime as dt
import os

import pytest

from daybook import schemas
from daybook.functions.window import RunWindow
from daybook.operators.dedup import consolidate
from daybook.operators.typed_feed import normalize_events
from daybook.plans import daily_run, publish
from daybook.plans.runs import replay_queue
from daybook.sources.tables import DateTable
from daybook.sources.workspace import checkpoint_root
from tests.fixtures import AFFECTED_DATES, EDGE_ROWS, PUBLISHED_ON_AFFECTED, RUN_DATE, STORED_MART
from tests.helpers import assert_same_rows, multiset, raw_df

D = dt.date


def make_tables(spark, root, mart_rows=STORED_MART, detail_rows=()):
    tables = daily_run.RunTables.at(
        spark, os.path.join(root, "detail"), os.path.join(root, "mart"), os.path.join(root, "quarantine")
    )
    tables.mart.overwrite(spark.createDataFrame(list(mart_rows), schemas.MART))
    tables.detail.overwrite(spark.createDataFrame(list(detail_rows), schemas.DETAIL))
    return tables


def snapshot(tables):
    return multiset(tuple(r) for r in tables.mart.read().collect()), multiset(tuple(r) for r in tables.detail.read().collect())


EXPECTED_MART = PUBLISHED_ON_AFFECTED + [r for r in STORED_MART if r[0] not in AFFECTED_DATES]


@pytest.mark.parametrize("validated", [False, True])
def test_run_republishes_affected_dates_only(spark, scratch, validated):
    stale_detail = [(99, 16, 105, "paid", 70.0, D(2024, 3, 2), dt.datetime(2024, 3, 2, 8), "old")]
    tables = make_tables(spark, scratch, detail_rows=stale_detail)
    result = daily_run.run_day(raw_df(spark, EDGE_ROWS), tables, RUN_DATE, 2, validated=validated)
    assert result.outcome == "published"
    assert result.affected_dates == AFFECTED_DATES
    expected = EXPECTED_MART
    rows = EDGE_ROWS
    if validated:
        # Event 10 has no amount, so validation quarantines it and 2024-03-09 keeps one order.
        expected = [r if r[:2] != (D(2024, 3, 9), "paid") else (D(2024, 3, 9), "paid", 1, 1, 70.0) for r in expected]
        rows = [r for r in EDGE_ROWS if r[0] != 10]
    assert_same_rows(tables.mart.read(), expected)
    full = consolidate(normalize_events(raw_df(spark, rows)))
    expected_detail = [tuple(r) for r in full.collect() if r.business_date in AFFECTED_DATES]
    assert_same_rows(tables.detail.read(), expected_detail)  # the stale 2024-03-02 row is gone


def test_rerun_changes_nothing(spark, scratch):
    tables = make_tables(spark, scratch)
    raw = raw_df(spark, EDGE_ROWS)
    daily_run.run_day(raw, tables, RUN_DATE, 2)
    first = snapshot(tables)
    quarantine = spark.read.parquet(tables.quarantine_path).count()
    daily_run.run_day(raw, tables, RUN_DATE, 2)
    assert snapshot(tables) == first
    assert spark.read.parquet(tables.quarantine_path).count() == quarantine


def test_empty_window_writes_nothing(spark, scratch):
    tables = make_tables(spark, scratch)
    before = snapshot(tables)
    for validated in (True, False):
        result = daily_run.run_day(raw_df(spark, EDGE_ROWS), tables, D(2024, 6, 1), 2, validated=validated)
        assert result.outcome == "empty"
    assert snapshot(tables) == before
    assert not os.path.exists(tables.quarantine_path)


def test_strict_run_rejects_and_leaves_tables_unchanged(spark, scratch):
    tables = make_tables(spark, scratch)
    before = snapshot(tables)
    bad = EDGE_ROWS + [(20, 30, 300, None, 1.0, "2024-03-09", "2024-03-09 10:00:00", "a")]
    result = daily_run.run_day(raw_df(spark, bad), tables, RUN_DATE, 2, validated=False)
    assert result.outcome == "rejected" and result.violations["null_status"] == 1
    assert snapshot(tables) == before
    with pytest.raises(daily_run.RunRejected):
        daily_run.run_day(raw_df(spark, bad), tables, RUN_DATE, 2, validated=False, raise_on_reject=True)
    # A validated run quarantines the row and publishes.
    assert daily_run.run_day(raw_df(spark, bad), tables, RUN_DATE, 2, validated=True).outcome == "published"
    assert (D(2024, 3, 9), None) not in {(r.business_date, r.status) for r in tables.mart.read().collect()}


def test_strict_run_rejects_winner_without_date(spark, scratch):
    tables = make_tables(spark, scratch)
    moved_away = EDGE_ROWS + [(4, 10, 100, "cancelled", 11.0, "N/A", "2024-03-11 08:00:00", "retry")]
    result = daily_run.run_day(raw_df(spark, moved_away), tables, RUN_DATE, 2, validated=False)
    assert result.outcome == "rejected" and result.violations["null_winner_date"] == 1


@pytest.mark.parametrize("stop_after", ["staged", "quarantine_written", "detail_written", "mart_written"])
def test_restart_after_stop_equals_clean_run(spark, scratch, stop_after):
    raw = raw_df(spark, EDGE_ROWS)
    clean = make_tables(spark, os.path.join(scratch, "clean"))
    daily_run.run_day(raw, clean, RUN_DATE, 2)
    tables = make_tables(spark, os.path.join(scratch, "crashed"))

    def crash(step):
        if step == stop_after:
            raise RuntimeError("stopped on purpose")

    with pytest.raises(RuntimeError):
        daily_run.run_day(raw, tables, RUN_DATE, 2, on_step=crash)
    daily_run.run_day(raw, tables, RUN_DATE, 2)
    assert snapshot(tables) == snapshot(clean)


def test_backfill_keeps_stored_days_that_no_run_with_events_covers(spark, scratch):
    """Run dates 5 to 10 March, one event on the 10th: the runs up to the 9th read nothing and write nothing."""
    event = (1, 10, 100, "paid", 9.0, "2024-03-10", "2024-03-10 08:00:00", "a")
    stored = [(D(2024, 3, day), "paid", 1, 1, 5.0) for day in (3, 5, 7, 8, 9, 10, 11)]
    expected = [r for r in stored if r[0].day in (3, 5, 7, 11)] + [(D(2024, 3, 10), "paid", 1, 1, 9.0)]
    raw = raw_df(spark, [event])
    one = make_tables(spark, os.path.join(scratch, "one"), stored)
    daily_run.backfill(raw, one, D(2024, 3, 5), D(2024, 3, 10), 2)
    days = make_tables(spark, os.path.join(scratch, "days"), stored)
    daily_run.run_days_in_order(raw, days, RunWindow(D(2024, 3, 5), D(2024, 3, 10)).days(), 2)
    assert_same_rows(one.mart.read(), expected)
    assert snapshot(one) == snapshot(days)


def test_runs_leave_no_copy_of_the_feed(spark, scratch):
    folder = os.path.join(checkpoint_root(spark).removeprefix("file:"), "daybook")
    before = {n for n in os.listdir(folder) if n.startswith("typed_feed")} if os.path.isdir(folder) else set()
    daily_run.run_day(raw_df(spark, EDGE_ROWS), make_tables(spark, scratch), RUN_DATE, 2)
    assert {n for n in os.listdir(folder) if n.startswith("typed_feed")} == before


def test_backfill_equals_day_by_day_and_queue_replay(spark, scratch):
    raw = raw_df(spark, EDGE_ROWS)
    one = make_tables(spark, os.path.join(scratch, "one"))
    daily_run.backfill(raw, one, D(2024, 3, 8), D(2024, 3, 11), 2)
    days = make_tables(spark, os.path.join(scratch, "days"))
    daily_run.run_days_in_order(raw, days, RunWindow(D(2024, 3, 8), D(2024, 3, 11)).days(), 2)
    assert snapshot(one) == snapshot(days)
    runs = spark.createDataFrame(
        [
            (1, D(2024, 3, 8), 2, 1, "scheduled", dt.datetime(2024, 3, 9, 0, 5)),
            (1, D(2024, 3, 8), 2, 2, "scheduled", dt.datetime(2024, 3, 9, 0, 7)),
            (2, D(2024, 3, 9), None, 1, "scheduled", dt.datetime(2024, 3, 10, 0, 5)),
            (3, D(2024, 3, 11), 1, 1, "manual", dt.datetime(2024, 3, 12, 0, 5)),
            (3, D(2024, 3, 11), 1, 1, "manual", dt.datetime(2024, 3, 12, 0, 5)),
            (4, D(2024, 3, 10), 3, 1, "manual", dt.datetime(2024, 3, 12, 1, 0)),
            (5, D(2030, 1, 1), 2, 1, "manual", dt.datetime(2030, 1, 2, 0, 0)),
        ],
        schemas.SCHEDULED_RUNS,
    )
    together = make_tables(spark, os.path.join(scratch, "together"))
    results = replay_queue(raw, together, runs)
    assert [r.outcome for r in results][-1] == "empty"
    in_turn = make_tables(spark, os.path.join(scratch, "in_turn"))
    replay_queue(raw, in_turn, runs, one_at_a_time=True)
    assert snapshot(together) == snapshot(in_turn)
    sequential = make_tables(spark, os.path.join(scratch, "sequential"))
    for run_date, lookback in [(D(2024, 3, 8), 2), (D(2024, 3, 8), 2), (D(2024, 3, 9), 2), (D(2024, 3, 11), 1), (D(2024, 3, 11), 1), (D(2024, 3, 10), 3), (D(2030, 1, 1), 2)]:
        daily_run.run_day(raw, sequential, run_date, lookback)
    assert snapshot(together) == snapshot(sequential)


def test_replace_window_is_all_or_nothing(spark, scratch):
    table = DateTable(spark, os.path.join(scratch, "mart"), schemas.MART)
    table.overwrite(spark.createDataFrame(STORED_MART, schemas.MART))
    new = spark.createDataFrame([(D(2024, 3, 8), "paid", 2, 1, 31.25), (D(2024, 3, 1), "paid", 1, 1, 40.0)], schemas.MART)
    result = publish.replace_window(table, new, D(2024, 3, 8), D(2024, 3, 10))
    assert result.accepted
    expected = [r for r in STORED_MART if not D(2024, 3, 8) <= r[0] <= D(2024, 3, 10)] + [tuple(r) for r in new.collect()]
    assert_same_rows(table.read(), expected)
    clash = spark.createDataFrame([(D(2024, 3, 7), "paid", 9, 9, 9.0), (D(2024, 3, 9), None, 1, 1, 1.0)], schemas.MART)
    rejected = publish.replace_window(table, clash, D(2024, 3, 8), D(2024, 3, 10))
    assert not rejected.accepted and rejected.violations["duplicate_key"] == 1 and rejected.violations["null_status"] == 1
    assert_same_rows(table.read(), expected)
    publish.replace_window(table, spark.createDataFrame([], schemas.MART), D(2024, 3, 1), D(2024, 3, 31))
    assert_same_rows(table.read(), [])


def test_ensure_leaves_rows_and_null_dates_round_trip(spark, scratch):
    table = DateTable(spark, os.path.join(scratch, "detail"), schemas.DETAIL)
    table.ensure()
    assert table.read().count() == 0
    rows = [(1, 10, 100, "paid", 1.0, None, dt.datetime(2024, 3, 8, 9), "a"), (2, 11, 100, "paid", 2.0, D(2024, 3, 8), None, None)]
    table.replace_dates(spark.createDataFrame(rows, schemas.DETAIL), [])
    table.ensure()
    assert_same_rows(table.read(), rows)
    assert sorted(os.listdir(table.path)) == ["._SUCCESS.crc", "_SUCCESS", "business_date=2024-03-08", "business_date=__HIVE_DEFAULT_PARTITION__"]


def test_merge_and_upsert_touch_only_their_keys(spark, scratch):
    mart = DateTable(spark, os.path.join(scratch, "mart"), schemas.MART)
    mart.overwrite(spark.createDataFrame(STORED_MART, schemas.MART))
    new = spark.createDataFrame([(D(2024, 3, 8), "paid", 2, 1, 31.25), (D(2024, 3, 8), "pending", 1, 1, 3.0)], schemas.MART)
    publish.merge_mart(mart, new)
    assert_same_rows(mart.read(), [r for r in STORED_MART if r[0] != D(2024, 3, 8)] + [tuple(r) for r in new.collect()])
    detail = DateTable(spark, os.path.join(scratch, "detail"), schemas.DETAIL)
    t = dt.datetime
    old = [
        (1, 10, 100, "paid", 1.0, D(2024, 3, 8), t(2024, 3, 8, 9), "a"),
        (2, 11, 100, "paid", 2.0, D(2024, 3, 8), t(2024, 3, 8, 9), "a"),
        (3, 12, 100, "paid", 3.0, D(2024, 3, 9), t(2024, 3, 9, 9), "a"),
    ]
    detail.overwrite(spark.createDataFrame(old, schemas.DETAIL))
    incoming = [
        (5, 10, 100, "cancelled", 1.0, D(2024, 3, 8), t(2024, 3, 8, 10), "b"),  # later: replaces
        (1, 11, 100, "pending", 2.0, D(2024, 3, 8), t(2024, 3, 8, 8), "b"),  # earlier: loses
        (6, 13, 100, "paid", 4.0, D(2024, 3, 8), t(2024, 3, 8, 8), "b"),  # new key
    ]
    publish.upsert_latest_state(detail, spark.createDataFrame(incoming, schemas.DETAIL))
    assert_same_rows(detail.read(), [incoming[0], old[1], old[2], incoming[2]])


def test_untouched_dates_keep_their_files(spark, scratch):
    tables = make_tables(spark, scratch)

    def files(day):
        folder = os.path.join(tables.mart.path, f"business_date={day}")
        return {f: os.stat(os.path.join(folder, f)).st_mtime_ns for f in os.listdir(folder)}

    before = {day: files(day) for day in ("2024-03-07", "2024-03-11")}
    daily_run.run_day(raw_df(spark, EDGE_ROWS), tables, RUN_DATE, 2)
    assert {day: files(day) for day in before} == before
