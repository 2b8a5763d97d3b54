"""Properties of the pipeline on generated feeds (small, with resends, ties, moved events and NULLs)."""

import datetime as dt
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from daybook.functions.window import RunWindow
from daybook.operators import marts
from daybook.operators.dedup import consolidate, dedup_events, latest_order_state
from daybook.operators.typed_feed import normalize_events, valid_events, with_quarantine_reason
from daybook.plans import daily_run
from tests.helpers import multiset, raw_df

DAYS = [f"2024-03-{d:02d}" for d in range(1, 8)]
TIMES = [f"{d} {h:02d}:00:00" for d in DAYS for h in (8, 12)] + ["2024-03-07T10:00:00+03:00", "bad", None]

# Made-up deliveries: few ids so that resends, ties and moved events are common.
rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(1, 6)),
        st.one_of(st.none(), st.integers(10, 13)),
        st.one_of(st.none(), st.integers(100, 102)),
        st.sampled_from(["paid", "pending", "PAID", None]),
        st.one_of(st.none(), st.sampled_from([1.0, 2.5, 1.005, 10.0])),
        st.sampled_from(DAYS + ["N/A", None]),
        st.sampled_from(TIMES),
        st.sampled_from(["a", "b", None]),
    ),
    min_size=1,
    max_size=25,
)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def rows_of(df):
    return multiset(tuple(r) for r in df.collect())


@SETTINGS
@given(rows)
def test_dedup_is_idempotent_and_independent_of_layout(spark, feed):
    typed = normalize_events(raw_df(spark, feed))
    once = dedup_events(typed)
    assert rows_of(dedup_events(once)) == rows_of(once)
    shuffled = normalize_events(raw_df(spark, list(reversed(feed))).repartition(3))
    assert rows_of(dedup_events(shuffled)) == rows_of(once)
    detail = latest_order_state(once)
    assert rows_of(latest_order_state(detail)) == rows_of(detail)
    assert rows_of(marts.daily_mart(detail)) == rows_of(marts.daily_mart(detail, unique_order_days=False))


@SETTINGS
@given(rows)
def test_daily_runs_backfill_and_full_recompute_agree(spark, tmp_path_factory, feed):
    """Validated runs never reject, so one backfill equals the daily runs in order.

    Strict runs can differ: a backfill rejects as a whole when any of its days would.
    """
    root = str(tmp_path_factory.mktemp("runs"))
    raw = raw_df(spark, feed)

    def tables(name):
        t = daily_run.RunTables.at(spark, os.path.join(root, name, "d"), os.path.join(root, name, "m"), os.path.join(root, name, "q"))
        t.mart.ensure()
        t.detail.ensure()
        return t

    days, one = tables("days"), tables("one")
    run_dates = RunWindow(dt.date(2024, 3, 3), dt.date(2024, 3, 7)).days()
    daily_run.run_days_in_order(raw, days, run_dates, 2, validated=True)
    daily_run.backfill(raw, one, run_dates[0], run_dates[-1], 2, validated=True)
    assert rows_of(days.mart.read()) == rows_of(one.mart.read())
    assert rows_of(days.detail.read()) == rows_of(one.detail.read())
    full = consolidate(valid_events(with_quarantine_reason(raw)))
    published = {r.business_date for r in one.detail.read().collect()}
    expected = [tuple(r) for r in full.collect() if r.business_date in published]
    assert rows_of(one.detail.read()) == multiset(expected)
