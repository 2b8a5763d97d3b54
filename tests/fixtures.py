"""A small made-up order feed with one case per edge of the daily run.

Run date 2024-03-10 with lookback 2 reads 2024-03-08 to 2024-03-10.
"""

import datetime as dt

D = dt.date

# (event_id, order_id, customer_id, status, amount, business_date, ingested_at, source_file)
EDGE_ROWS = [
    (1, 10, 100, "pending", 10.00, "2024-03-08", "2024-03-08 08:00:00", "a"),  # loses to its resend
    (1, 10, 100, "paid", 11.00, "2024-03-08", "2024-03-08 09:00:00", "b"),  # resend with new contents
    (2, 11, 100, "pending", 20.00, "2024-03-08", "2024-03-08 10:00:00", "a"),  # loses the time tie
    (3, 11, 100, "paid", 20.25, "2024-03-08", "2024-03-08 10:00:00", "a"),  # higher event id wins
    (4, 10, 100, "cancelled", 11.00, "2024-03-10", "2024-03-10 23:59:59", "a"),  # same order, second date
    (5, 12, 101, "paid", 30.00, "2024-03-01", "2024-03-01 08:00:00", "a"),  # history outside the window
    (6, 13, 102, "paid", 40.00, "2024-03-01", "2024-03-10 23:59:59", "a"),  # late beyond the lookback
    (7, 14, 103, "paid", 50.00, "2024-03-10", "2024-03-12 08:00:00", "a"),  # arrives after the run date
    (8, 15, 104, "paid", 60.00, "2024-03-07", "2024-03-07 23:59:59", "a"),  # just before the window
    (9, 16, 105, "paid", 70.00, "2024-03-02", "2024-03-02 08:00:00", "a"),  # old copy of a moved event
    (9, 16, 105, "paid", 70.00, "2024-03-09", "2024-03-09 09:00:00", "b"),  # new copy on another date
    (10, 17, None, "paid", None, "2024-03-09", "2024-03-09 10:00:00", "a"),  # NULL customer and amount
    (11, 18, 106, "pending", 5.00, "2024-03-11", "2024-03-11 00:00:00", "a"),  # just after the window
]

RUN_DATE = D(2024, 3, 10)

# (business_date, status, orders_count, customers_count, total_amount)
WINDOW_MART = [
    (D(2024, 3, 1), "paid", 1, 1, 40.00),
    (D(2024, 3, 8), "paid", 2, 1, 31.25),
    (D(2024, 3, 9), "paid", 2, 1, 70.00),
    (D(2024, 3, 10), "cancelled", 1, 1, 11.00),
    (D(2024, 3, 10), "paid", 1, 1, 50.00),
]

# What the run publishes on its affected dates (2024-03-01, 02, 08, 09, 10).
PUBLISHED_ON_AFFECTED = [
    (D(2024, 3, 1), "paid", 2, 2, 70.00),
    (D(2024, 3, 8), "paid", 2, 1, 31.25),
    (D(2024, 3, 9), "paid", 2, 1, 70.00),
    (D(2024, 3, 10), "cancelled", 1, 1, 11.00),
    (D(2024, 3, 10), "paid", 1, 1, 50.00),
]

AFFECTED_DATES = [D(2024, 3, 1), D(2024, 3, 2), D(2024, 3, 8), D(2024, 3, 9), D(2024, 3, 10)]

# Stored mart before the run: a stale row inside the window, a date the run
# must empty (2024-03-02), and dates it must leave alone.
STORED_MART = [
    (D(2024, 3, 2), "paid", 1, 1, 70.00),
    (D(2024, 3, 7), "paid", 1, 1, 60.00),
    (D(2024, 3, 8), "paid", 5, 5, 5.00),
    (D(2024, 3, 11), "pending", 1, 1, 5.00),
]
