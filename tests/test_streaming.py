import os

import pytest

from daybook import schemas
from daybook.operators import marts
from daybook.operators.dedup import consolidate, dedup_events
from daybook.operators.typed_feed import normalize_events, valid_events, with_quarantine_reason
from daybook.streaming.incremental import IncrementalPublisher, run_until_caught_up, stream_source
from tests.fixtures import EDGE_ROWS
from tests.helpers import assert_same_rows, multiset, raw_df

# Made-up arrivals, in arrival order: later copies move events, resend them with
# new contents, and arrive months late.
LATER_ROWS = [
    (9, 16, 105, "paid", 70.00, "2024-03-02", "2024-03-12 09:00:00", "c"),  # moves event 9 back
    (1, 10, 100, "refunded", 11.00, "2024-03-08", "2024-06-01 00:00:00", "late"),  # months late
    (12, None, None, None, None, None, None, None),
    (12, None, None, None, None, None, None, None),  # exact repeat
    (13, 19, 107, "paid", 1.005, "2024-03-09", "2024-03-09T10:00:00+03:00", "d"),
    (14, 19, 107, "PAID", 2.0, "N/A", "2024-03-09 11:00:00", "d"),
]


def landing(spark, scratch, per_file):
    src = os.path.join(scratch, "landing")
    os.makedirs(src)
    for i in range(0, len(EDGE_ROWS + LATER_ROWS), per_file):
        chunk = (EDGE_ROWS + LATER_ROWS)[i : i + per_file]
        raw_df(spark, chunk).coalesce(1).write.mode("overwrite").parquet(os.path.join(scratch, "tmp"))
        name = [f for f in os.listdir(os.path.join(scratch, "tmp")) if f.endswith(".parquet")][0]
        os.replace(os.path.join(scratch, "tmp", name), os.path.join(src, f"{i:05d}.parquet"))
    return src


@pytest.mark.parametrize("per_file", [1, 4, 100])
def test_stream_equals_batch_for_any_split(spark, scratch, per_file):
    src = landing(spark, scratch, per_file)
    handler = IncrementalPublisher(spark, os.path.join(scratch, "tables"))
    run_until_caught_up(stream_source(spark, src, max_files_per_trigger=1), handler, os.path.join(scratch, "progress"))
    typed = normalize_events(raw_df(spark, EDGE_ROWS + LATER_ROWS))
    assert_same_rows(handler.store.read(), [tuple(r) for r in dedup_events(typed).collect()])
    detail = consolidate(typed)
    assert_same_rows(handler.detail.read(), [tuple(r) for r in detail.collect()])
    assert_same_rows(handler.mart.read(), [tuple(r) for r in marts.daily_mart(detail).collect()])


def test_stream_restart_neither_loses_nor_repeats(spark, scratch):
    src = landing(spark, scratch, 2)
    root, progress = os.path.join(scratch, "tables"), os.path.join(scratch, "progress")

    def crash(batch_id):
        if batch_id == 3:
            raise RuntimeError("stopped on purpose after batch 3")

    with pytest.raises(Exception):
        run_until_caught_up(stream_source(spark, src, 1), IncrementalPublisher(spark, root, validated=True, on_batch=crash), progress)
    handler = IncrementalPublisher(spark, root, validated=True)
    run_until_caught_up(stream_source(spark, src, 1), handler, progress)
    checked = with_quarantine_reason(raw_df(spark, EDGE_ROWS + LATER_ROWS))
    detail = consolidate(valid_events(checked))
    assert_same_rows(handler.mart.read(), [tuple(r) for r in marts.daily_mart(detail).collect()])
    assert handler.read_quarantine().count() == checked.where("reason IS NOT NULL").count()
    assert len(schemas.QUARANTINE.fields) == 9  # reading the quarantine leaves the shared schema alone


def test_seeded_publish_keeps_untouched_dates(spark, scratch):
    src = landing(spark, scratch, 5)
    handler = IncrementalPublisher(spark, os.path.join(scratch, "tables"), validated=True)
    import datetime as dt

    stored = spark.createDataFrame(
        [(dt.date(2024, 1, 1), "paid", 1, 1, 1.0), (dt.date(2024, 3, 8), "paid", 9, 9, 9.0)], schemas.MART
    )
    handler.start_from(mart=stored)
    run_until_caught_up(stream_source(spark, src, 1), handler, os.path.join(scratch, "progress"))
    got = multiset(tuple(r) for r in handler.mart.read().collect())
    assert ("2024-01-01", "paid", 1, 1, 1.0) in got
    assert ("2024-03-08", "paid", 9, 9, 9.0) not in got


@pytest.mark.parametrize("table", ["store", "detail", "mart"])
def test_batch_stopped_between_tables_is_completed(spark, scratch, table):
    typed = EDGE_ROWS + LATER_ROWS
    handler = IncrementalPublisher(spark, os.path.join(scratch, "tables"))
    handler.process(raw_df(spark, EDGE_ROWS), 0)
    target = getattr(handler, table)
    write = target.replace_days

    def write_and_stop(df, keys):
        write(df, keys)
        raise RuntimeError("stopped on purpose")

    target.replace_days = write_and_stop
    with pytest.raises(RuntimeError):
        handler.process(raw_df(spark, LATER_ROWS), 1)  # moves event 9 to another day
    again = IncrementalPublisher(spark, os.path.join(scratch, "tables"))
    again.process(raw_df(spark, LATER_ROWS), 1)
    detail = consolidate(normalize_events(raw_df(spark, typed)))
    assert_same_rows(again.detail.read(), [tuple(r) for r in detail.collect()])
    assert_same_rows(again.mart.read(), [tuple(r) for r in marts.daily_mart(detail).collect()])


def test_a_batch_decides_its_winners_once(spark, scratch, monkeypatch):
    from daybook.streaming import incremental

    calls = []
    decide = incremental.dedup_events
    monkeypatch.setattr(incremental, "dedup_events", lambda *a: calls.append(a) or decide(*a))
    incremental.IncrementalPublisher(spark, scratch).process(raw_df(spark, EDGE_ROWS), 0)
    assert len(calls) == 1
