"""Orders that stay pending for too long. Every row is made up for the test."""

import datetime as dt
import os

import pytest

from daybook.streaming.stuck_orders import StuckOrders
from tests.helpers import multiset, raw_df


def on(day, hour=8):
    return dt.datetime(2024, 3, day, hour, tzinfo=dt.timezone.utc)


def event(event_id, order_id, status, day, hour=8, amount=1.0):
    return event_id, order_id, 1, status, amount, "2024-03-01", f"2024-03-{day:02} {hour:02}:00:00", "a"


ROWS = [
    event(1, 10, " Pending", 1), event(2, 10, "pending", 3), event(3, 10, "paid", 9),  # eight days over two events
    event(4, 11, "pending", 1), event(5, 11, "paid", 8),  # exactly seven days
    event(6, 12, "pending", 2), event(7, 13, "paid", 2), event(8, 13, "PENDING", 3),  # still stuck at the end
    event(9, 14, "pending", 1), event(10, 14, "paid", 20), event(11, 14, "paid", 4),  # the last one lands late and ends the wait early
    event(12, 15, "pending", 1), event(12, 16, "pending", 2),  # a newer copy moves the event to another order
    event(13, 17, "pending", 15), event(14, 18, "pending", 1, amount=None),  # too short; invalid
]
STUCK = [(10, 1, on(1), on(9)), (12, 6, on(2), None), (13, 8, on(3), None), (16, 12, on(2), None)]


def land(spark, landing, rows):
    raw_df(spark, rows).coalesce(1).write.mode("append").parquet(landing)


def rows_of(df):
    return multiset(tuple(r) for r in df.collect())


@pytest.mark.parametrize("size", [5, 100])
def test_reports_are_the_same_for_every_split(spark, scratch, size):
    landing, orders = os.path.join(scratch, "landing"), StuckOrders(spark, os.path.join(scratch, "stuck"))
    assert orders.report().count() == 0
    for start in range(0, len(ROWS), size):
        land(spark, landing, ROWS[start : start + size])
        orders.take_new_files(landing)
    assert rows_of(orders.report()) == multiset(STUCK)
    assert rows_of(orders.report(days=12)) == multiset([s for s in STUCK if s[0] != 10])


def test_orders_are_reported_without_events_of_their_own(spark, scratch):
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "stuck")
    land(spark, landing, [event(1, 10, "pending", 1)])
    orders = StuckOrders(spark, root)
    take = orders._take

    def stop_after_taking(rows, batch_id):
        take(rows, batch_id)
        raise RuntimeError("stopped on purpose")

    orders._take = stop_after_taking
    with pytest.raises(Exception):
        orders.take_new_files(landing)
    orders = StuckOrders(spark, root)
    orders.take_new_files(landing)
    assert orders.report().count() == 0
    land(spark, landing, [event(2, 11, "paid", 9)])
    orders.take_new_files(landing)
    assert rows_of(orders.report()) == multiset([(10, 1, on(1), None)])
    land(spark, landing, [event(3, 10, "paid", 2)])  # a late payment takes the report back
    orders.take_new_files(landing)
    assert orders.report().count() == 0
