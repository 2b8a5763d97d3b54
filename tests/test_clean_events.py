# Every row in these tests is made up for the test.
import os
import time

import pytest

from daybook import schemas
from daybook.operators import marts
from daybook.operators.dedup import consolidate
from daybook.operators.typed_feed import quarantined_events, valid_events, with_quarantine_reason
from daybook.plans import daily_run, publish
from daybook.plans.clean_events import CleanEvents
from daybook.sources.tables import DateTable
from tests.fixtures import EDGE_ROWS, RUN_DATE
from tests.helpers import assert_same_rows, multiset, raw_df
from tests.test_daily_run import make_tables, snapshot
from tests.test_streaming import LATER_ROWS

ROWS = EDGE_ROWS + LATER_ROWS


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def land(spark, landing, rows):
    raw_df(spark, rows).coalesce(1).write.mode("append").parquet(landing)


def assert_split(spark, events, rows):
    checked = with_quarantine_reason(raw_df(spark, rows))
    assert_same_rows(events.read(), rows_of(valid_events(checked)))
    assert_same_rows(events.read_quarantine(), rows_of(quarantined_events(checked)))


def test_each_landing_file_is_taken_once(spark, scratch):
    landing = os.path.join(scratch, "landing")
    events = CleanEvents(spark, os.path.join(scratch, "events"))
    land(spark, landing, ROWS[:6])
    events.take_new_files(landing)
    assert_split(spark, events, ROWS[:6])
    land(spark, landing, ROWS[6:])
    land(spark, landing, ROWS[:2])  # rows repeated in another file stay repeated
    events.take_new_files(landing, files_per_batch=1)
    assert_split(spark, events, ROWS + ROWS[:2])
    CleanEvents(spark, os.path.join(scratch, "events")).take_new_files(landing)
    assert_split(spark, events, ROWS + ROWS[:2])


def test_files_with_old_file_times_are_taken(spark, scratch):
    landing = os.path.join(scratch, "landing")
    events = CleanEvents(spark, os.path.join(scratch, "events"))
    land(spark, landing, ROWS[:6])
    events.take_new_files(landing)
    before = set(os.listdir(landing))
    land(spark, landing, ROWS[6:9])
    for name in set(os.listdir(landing)) - before:
        os.utime(os.path.join(landing, name), (time.time() - 40 * 86400,) * 2)
    land(spark, landing, ROWS[9:])
    events.take_new_files(landing)
    assert_split(spark, events, ROWS)


def test_files_landing_after_a_stopped_withdrawal_stay(spark, scratch, monkeypatch):
    landing = os.path.join(scratch, "landing")
    land(spark, landing, EDGE_ROWS)
    events = CleanEvents(spark, os.path.join(scratch, "events"))
    events.take_new_files(landing)
    tables = make_tables(spark, os.path.join(scratch, "published"))
    with monkeypatch.context() as m:
        m.setattr(DateTable, "swap_dates", lambda self, df, dates: self.saved.save(df, {d.isoformat() for d in dates}))
        events.withdraw_files("b", tables)
    land(spark, landing, [(99, 99, 1, "paid", 1.0, "2024-03-08", "2024-03-20 08:00:00", "new")])
    events.take_new_files(landing)
    events = CleanEvents(spark, os.path.join(scratch, "events"))
    assert_same_rows(events.read().select("event_id"), [(r[0],) for r in EDGE_ROWS if r[7] != "b" and r[4]] + [(99,)])


def test_stopped_intake_neither_loses_nor_repeats(spark, scratch):
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "events")
    land(spark, landing, ROWS)
    events = CleanEvents(spark, root)
    take = events.take_batch

    def stop_after_taking(rows, batch_id):
        take(rows, batch_id)
        raise RuntimeError("stopped on purpose")

    events.take_batch = stop_after_taking
    with pytest.raises(Exception):
        events.take_new_files(landing)
    again = CleanEvents(spark, root)
    again.take_new_files(landing)
    assert_split(spark, again, ROWS)


def test_daily_run_reads_clean_events(spark, scratch):
    landing = os.path.join(scratch, "landing")
    land(spark, landing, ROWS)
    events = CleanEvents(spark, os.path.join(scratch, "events"))
    events.take_new_files(landing)
    kept, full = make_tables(spark, os.path.join(scratch, "a")), make_tables(spark, os.path.join(scratch, "b"))
    assert daily_run.run_day(events.feed(), kept, RUN_DATE).outcome == "published"
    daily_run.run_day(raw_df(spark, ROWS), full, RUN_DATE)
    assert snapshot(kept) == snapshot(full)


def test_withdrawn_file_leaves_no_trace(spark, scratch, monkeypatch):
    landing = os.path.join(scratch, "landing")
    land(spark, landing, EDGE_ROWS)
    events = CleanEvents(spark, os.path.join(scratch, "events"))
    events.take_new_files(landing)
    tables = make_tables(spark, os.path.join(scratch, "published"))
    daily_run.run_day(events.feed(), tables, RUN_DATE)

    # File b holds the newer copies of events 1 and 9; event 9 moves back to 2024-03-02. Stop in the middle of it.
    with monkeypatch.context() as m:
        m.setattr(DateTable, "swap_dates", lambda self, df, dates: self.saved.save(df, {d.isoformat() for d in dates}))
        dates = events.withdraw_files("b", tables)
    assert [d.isoformat() for d in dates] == ["2024-03-02", "2024-03-08", "2024-03-09"]
    events = CleanEvents(spark, os.path.join(scratch, "events"))
    remaining = [r for r in EDGE_ROWS if r[7] != "b"]
    assert_same_rows(events.read(), rows_of(valid_events(with_quarantine_reason(raw_df(spark, remaining)))))
    expected = rows_of(marts.daily_mart(consolidate(events.read())).where("business_date IN ('2024-03-02', '2024-03-08', '2024-03-09')"))
    assert_same_rows(tables.mart.read().where("business_date IN ('2024-03-02', '2024-03-08', '2024-03-09')"), expected)
    before = snapshot(tables)
    assert events.withdraw_files("b", tables) == []
    assert snapshot(tables) == before


def test_stopped_merge_keeps_stored_rows(spark, scratch, monkeypatch):
    tables = make_tables(spark, scratch)
    day = tables.mart.read().first().business_date
    stored = rows_of(tables.mart.read())
    new = spark.createDataFrame([(day, "made-up", 1, 1, 1.0)], schemas.MART)

    def stop(self, df, dates):
        self.clear_dates([day])  # what a stop between deleting and writing a date leaves
        raise RuntimeError("stopped on purpose")

    with monkeypatch.context() as m:
        m.setattr(DateTable, "replace_dates", stop)
        with pytest.raises(RuntimeError):
            publish.merge_mart(tables.mart, new)
    assert len(multiset(rows_of(tables.mart.read()))) < len(stored)
    tables.mart.ensure()
    assert_same_rows(tables.mart.read(), [*stored, (day, "made-up", 1, 1, 1.0)])
