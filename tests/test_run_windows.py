"""Figures of many overlapping run windows from one pass equal those of each window taken alone."""

import datetime as dt
import random

import pytest

from daybook import schemas
from daybook.functions.window import RunWindow
from daybook.operators import marts, scope
from daybook.operators.dedup import consolidate, dedup_events
from daybook.operators.reconcile import window_vs_full_diff
from daybook.operators.typed_feed import normalize_events
from daybook.plans import runs
from tests.helpers import raw_df

WINDOWS = [(dt.date(2024, 3, d), n) for d, n in ((3, 0), (4, 2), (5, 1), (6, 5), (20, 1))]


@pytest.fixture(scope="module")
def typed(spark):
    """Made-up deliveries with resends, moves between days, late arrivals and missing values."""
    rng = random.Random(3)
    day = lambda: f"2024-03-{rng.randint(1, 8):02d}"
    rows = [
        (rng.choice([None, *range(60)]), rng.choice([None, *range(25)]), rng.randint(1, 6), rng.choice(["paid", "pending"]), float(rng.randint(1, 9)),
         rng.choice([None, day(), day(), day()]), rng.choice([None, *[f"{day()} 10:00:0{rng.randint(0, 3)}" for _ in range(9)]]), rng.choice("ab"))
        for _ in range(300)
    ]
    return normalize_events(raw_df(spark, rows)).cache()


@pytest.fixture(scope="module")
def queue(spark):
    queued = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i, d, n, 1, "daily", queued) for i, (d, n) in enumerate(WINDOWS)], schemas.SCHEDULED_RUNS)


def test_events_are_shuffled_once_for_all_windows(typed, queue):
    metrics = runs.run_metrics(typed, queue)._jdf.queryExecution().optimizedPlan().toString()
    # No join gives a row once per window and day: each day is looked up with all of its windows.
    assert "Join Inner, (business_date" not in metrics and "Join Inner, (_arrival" not in metrics
    windows = runs.numbered(runs.request_windows(queue))
    assert runs.read_by_windows(typed, windows).count() == typed.count()


def test_drift_equals_that_of_each_window(typed, queue):
    full = marts.daily_mart(consolidate(typed))
    alone = [
        window_vs_full_diff(marts.daily_mart(consolidate(scope.lookback_scan(typed, RunWindow.for_run(d, n)))), full).count() for d, n in WINDOWS
    ]
    assert [r.stale_rows for r in runs.run_drift(typed, queue).orderBy("run_id").collect()] == alone
    assert sum(alone) > 0 and alone[-1] == 0


def test_metrics_equal_those_of_each_window(typed, queue):
    found = {(r.run_date, r.lookback_days): tuple(r)[2:] for r in runs.run_metrics(typed, queue).collect()}
    for d, n in WINDOWS:
        window = RunWindow.for_run(d, n)
        scan = scope.lookback_scan(typed, window)
        detail = consolidate(scan)
        counted = (scan, dedup_events(scan), detail, marts.daily_mart(detail), scope.affected_dates(typed, scan, window))
        assert found[d, n] == tuple(df.count() for df in counted)


def test_all_metrics_come_from_one_pass(typed, queue):
    plan = runs.run_metrics(typed, queue)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(event_id") == 1 and plan.count("Exchange hashpartitioning(order_id") == 1


def test_metrics_of_more_windows_than_a_number_has_bits(spark, typed, queue):
    queued = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
    more = [(100 + i, dt.date(2024, 3, 1 + i % 9), 6 + i // 9, 1, "daily", queued) for i in range(130)]
    found = runs.run_metrics(typed, queue.union(spark.createDataFrame(more, schemas.SCHEDULED_RUNS))).collect()
    assert len(found) == 135 and set(runs.run_metrics(typed, queue).collect()) <= set(found)
