"""Repeated rows are found without keeping every row of the feed in memory."""

from daybook.operators.feed_audit import repeated_rows
from tests.helpers import assert_same_rows, raw_df

PAID = (1, 10, 100, "paid", 0.0, "2024-03-08", "2024-03-08 08:00:00", "a")
EMPTY = (None,) * 8


def test_only_rows_that_may_repeat_are_compared_whole(spark):
    other = [(*PAID[:3], "PAID", *PAID[4:]), (*PAID[:7], None), (10, 1, *PAID[2:])]
    found = repeated_rows(raw_df(spark, [PAID, EMPTY, *other, PAID, EMPTY, EMPTY]))
    assert_same_rows(found, [(*PAID, 2), (*EMPTY, 3)])
    plan = found._jdf.queryExecution().executedPlan().toString()
    # The innermost aggregation, which sees all rows, holds their hashes only.
    assert "keys=[_hash" in [line for line in plan.split("\n") if "HashAggregate" in line][-1]
