"""Hand-worked answers to questions about whole orders. Every row is made up for the test."""

import datetime as dt
import os

import pytest

from daybook import schemas
from daybook.jobs import order_insights, reference_sql
from daybook.operators import levels, orders, status_paths
from daybook.operators.dedup import consolidate
from daybook.plans.kpi_summaries import KpiSummaries
from tests.helpers import duckdb_rows, multiset

DAY = dt.date(2024, 3, 8)


def at(minute, second=0):
    return dt.datetime(2024, 3, 8, 8, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute, seconds=second)


def events(spark, rows):
    """Valid events from (event_id, order_id, customer_id, status, amount, ingested_at)."""
    return spark.createDataFrame([(*r[:5], DAY, r[5], None) for r in rows], schemas.TYPED_EVENTS)


def rows_of(df):
    return multiset(tuple(r) for r in df.collect())


def test_previous_order_is_seen_as_it_stood(spark):
    found = orders.previous_orders(events(spark, [
        (1, 10, 7, "pending", 5.0, at(0)), (2, 10, 7, "paid", 6.0, at(50)), (3, 10, 7, "refunded", 6.0, at(200)),
        (4, 11, 7, "pending", 1.0, at(50)),  # the same second as the payment, which counts
        (5, 12, 7, "pending", 2.0, at(50)),  # the same time as order 11, but a later event
        (6, 13, None, "pending", 3.0, at(60)), (7, 14, None, "pending", 3.0, at(61)),
        (8, 15, 7, "pending", 4.0, at(60 * 24 * 9)),
    ]))
    assert rows_of(found) == multiset([
        (10, 7, at(0), None, None, None, None), (11, 7, at(50), 10, at(0), "paid", 6.0), (12, 7, at(50), 11, at(50), "pending", 1.0),
        (13, None, at(60), None, None, None, None), (14, None, at(61), None, None, None, None), (15, 7, at(60 * 24 * 9), 12, at(50), "pending", 2.0),
    ])


def test_double_submissions_form_chains(spark):
    found = orders.double_submissions(events(spark, [
        (1, 10, 7, "pending", 5.0, at(0)), (2, 11, 7, "pending", 5.0, at(60)), (3, 12, 7, "paid", 5.0, at(115)),  # crosses two full hours
        (4, 13, 7, "paid", 5.0, at(175, 1)),  # one second too late
        (5, 14, 7, "paid", 5.5, at(1)), (6, 15, 8, "paid", 5.0, at(1)), (7, 16, None, "paid", 9.0, at(1)), (8, 17, None, "paid", 9.0, at(1)),
        (9, 10, 7, "paid", 99.0, at(2)),  # later events of an order do not matter
    ]))
    assert rows_of(found) == multiset([(o, 7, 5.0, t, 10, 3) for o, t in ((10, at(0)), (11, at(60)), (12, at(115)))])


def test_only_orders_with_a_repeated_amount_are_put_in_order(spark):
    found = orders.double_submissions(events(spark, []))
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()


def test_usual_amount_is_the_exact_median(spark):
    rows = [(k, k, 1, "paid", a, at(k)) for k, a in enumerate([1.0, 2.0, 3.0, 10.0, 250.0, 251.0])]
    assert [r.usual_amount for r in orders.usual_amounts(events(spark, rows)).collect()] == [6.5]
    assert [r.usual_amount for r in orders.usual_amounts(events(spark, rows[:5])).collect()] == [3.0]
    assert [r.amount for r in orders.suspect_amounts(events(spark, rows), factor=38.5).collect()] == [251.0]


def test_paths_need_order_but_not_neighbours(spark):
    courses = [["a", "b", "c"]] * 6 + [["a", "c", "a"]] * 3 + [["b"]]
    found = status_paths.common_paths(spark.createDataFrame([(k, c) for k, c in enumerate(courses)], "order_id long, course array<string>"), 0.3)
    assert rows_of(found) == multiset([(["a"], 9), (["b"], 7), (["c"], 9), (["a", "b"], 6), (["a", "c"], 9), (["b", "c"], 6), (["a", "b", "c"], 6),
                                       (["a", "a"], 3), (["c", "a"], 3), (["a", "c", "a"], 3)])
    assert status_paths.common_paths(spark.createDataFrame([], "order_id long, course array<string>")).count() == 0


def test_courses_fold_spellings_and_repeats(spark):
    found = status_paths.status_courses(events(spark, [(1, 10, 1, "Paid", 1.0, at(3)), (2, 10, 1, " paid", 1.0, at(4)), (3, 10, 1, "PENDING", 1.0, at(1)), (4, 10, 1, "paid ", 1.0, at(9))]))
    assert rows_of(found) == multiset([(10, ["pending", "paid"])])


def test_level_changes_last_and_begin(spark):
    first = dt.date(2024, 1, 1)
    values = {k: 10.0 for k in range(50)} | {k: 20.0 for k in (30, 31, 32, 33)} | {40: 1.0, 41: 1.0} | {45: None, 46: None, 47: None}
    rows = [(first + dt.timedelta(days=k), v) for k, v in values.items() if k != 46] + [(None, 99.0)]
    found = levels.level_changes(spark.createDataFrame(rows, "business_date date, orders double"), ["orders"])
    assert rows_of(found) == multiset([("orders", first + dt.timedelta(days=30), "up", 20.0, 10.0), ("orders", first + dt.timedelta(days=45), "down", 0.0, 10.0)])
    assert levels.level_changes(spark.createDataFrame([], "business_date date, orders double"), ["orders"]).count() == 0


def test_summaries_renew_only_touched_dates(spark, scratch):
    other = DAY + dt.timedelta(days=3)
    rows = [(1, 10, 1, "paid", 5.0, DAY, at(0), None), (2, 11, 2, "paid", 7.0, DAY, at(1), None), (3, 12, 1, "paid", 9.0, other, at(2), None)]
    moved = (2, 11, 2, "sent", 8.0, DAY + dt.timedelta(days=4), at(5), None)
    first, last = (spark.createDataFrame(r, schemas.TYPED_EVENTS) for r in (rows, [*rows, moved]))
    summaries = KpiSummaries(spark, os.path.join(scratch, "kpi"))
    assert summaries.renew(first, first) == [DAY, other]
    assert summaries.renew(last, last.where("status = 'sent'")) == [DAY, moved[5]]
    got = {(r.business_date, r.days, r.status): (r.customers, r.median_amount) for r in summaries.rolling((1, 7)).collect()}
    assert got[DAY, 1, None] == (1, 5.0) and got[other, 7, "paid"] == (1, 5.0)
    assert got[moved[5], 7, None] == (2, 8.0) and got[moved[5], 1, "sent"] == (1, 8.0)
    assert (moved[5], 1, "paid") not in got


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rolling_kpis_are_close_to_exact_answers(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    columns = ["business_date", "days", "status", "customers", "median_from", "median_to", "p95_from", "p95_to"]
    exact = {r[:3]: r[3:] for r in duckdb_rows(reference_sql.ROLLING_KPIS_SQL, data, columns)}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in order_insights.rolling_kpis_job(spark, data).collect()}
    assert got.keys() == exact.keys()
    near = 0
    for key, (customers, median, p95) in got.items():
        wanted, *bounds = exact[key]
        near += abs(customers - wanted) <= (1 if wanted < 20 else 0.05 * wanted)
        assert bounds[0] <= median <= bounds[1] and bounds[2] <= p95 <= bounds[3]
    assert near >= 0.95 * len(got)
