"""Hot keys: one event id, one customer and NULL keys each holding a third of the rows."""

import datetime as dt
from collections import defaultdict

from daybook.functions.window import RunWindow
from daybook.operators import marts, scope
from daybook.operators.dedup import consolidate, dedup_events
from daybook.operators.typed_feed import normalize_events
from tests.helpers import raw_df

N = 3000


def hot_feed():
    """Made-up deliveries: event 7 is resent N times, customer 1 places a third of the orders,
    and a third of the rows have no event id."""
    rows = []
    for i in range(N):
        rows.append((7, 500, 1, "paid", 1.0, "2024-03-08", f"2024-03-08 {i % 24:02d}:{i % 60:02d}:{i % 59:02d}", f"f{i}"))
        rows.append((None, 600 + i % 5, 2, "paid", 2.0, "2024-03-09", "2024-03-09 10:00:00", "g"))
        rows.append((10_000 + i, 1_000 + i, 1 if i % 2 else 3 + i, "pending", 3.0, "2024-03-10", "2024-03-10 11:00:00", "h"))
    return rows


def brute_force_dedup(rows):
    best = {}
    for r in rows:
        key = (r[6], r[1], r[2], r[3], r[4], r[5], r[7])
        cur = best.get(r[0])
        if cur is None or key > cur[0]:
            best[r[0]] = (key, r)
    return {k: v[1] for k, v in best.items()}


def test_hot_keys_give_exact_results(spark):
    rows = hot_feed()
    typed = normalize_events(raw_df(spark, rows).repartition(8))
    kept = {r.event_id: r for r in dedup_events(typed).collect()}
    expected = brute_force_dedup(rows)
    assert set(kept) == set(expected)
    assert kept[7].source_file == expected[7][7] and kept[None].order_id == expected[None][1]
    mart = {(r.business_date, r.status): r for r in marts.daily_mart(consolidate(typed)).collect()}
    customers = defaultdict(set)
    for r in expected.values():
        customers[r[5]].add(r[2])
    pending = mart[(dt.date(2024, 3, 10), "pending")]
    assert pending.orders_count == N and pending.customers_count == len(customers["2024-03-10"])
    window = RunWindow.for_run("2024-03-10", 0)
    dates = sorted(r[0] for r in scope.affected_dates(typed, scope.lookback_scan(typed, window), window).collect())
    assert dates == [dt.date(2024, 3, 10)]


def test_hot_keys_are_reduced_before_the_shuffle(spark):
    typed = normalize_events(raw_df(spark, hot_feed()))
    plan = marts.daily_mart(consolidate(typed))._jdf.queryExecution().executedPlan().toString()
    # Each dedup limits rows per key before its shuffle; each aggregation has a partial step.
    assert plan.count("WindowGroupLimit") == 4
    assert plan.count("HashAggregate") >= 4
