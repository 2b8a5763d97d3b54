"""Events that move between orders or days are decided over all their copies; all other rows are shuffled once, by day."""

import datetime as dt
import os
import random

import pytest

from daybook import schemas
from daybook.operators import scope
from daybook.operators.dedup import dedup_events, events_by_day, latest_order_state
from daybook.operators.typed_feed import normalize_events
from daybook.sources.tables import written
from tests.helpers import assert_same_rows, raw_df


@pytest.fixture(scope="module")
def typed(spark, tmp_path_factory):
    """Made-up copies with many ties, missing ids and dates, and events that change their order or day."""
    pick = random.Random(5)
    days = ["2024-03-01", "2024-03-02", "2024-03-03", None]
    rows = []
    for _ in range(600):
        event = pick.choice([None, *range(150)])
        moves = event is None or event % 5 == 0
        order, day = (pick.choice([None, 1, 2, 3]), pick.choice(days)) if moves else (event % 40, days[event % 4])
        rows.append((event, order, pick.choice([None, 1, 2]), pick.choice(["paid", "pending"]), 1.0, day, f"2024-03-0{pick.randint(1, 3)} 10:00:00", pick.choice("ab")))
    path = os.path.join(tmp_path_factory.mktemp("moved"), "typed")
    normalize_events(raw_df(spark, rows)).write.parquet(path)
    return spark.read.schema(schemas.TYPED_EVENTS).parquet(path)


def test_recompute_by_day_shuffles_only_rows_of_its_dates(spark, typed):
    dates = spark.createDataFrame([(dt.date(2024, 3, 1),), (dt.date(2024, 3, 3),)], "business_date date")
    with written(scope.moved_events(typed), "moved_events") as moved:
        found = scope.recompute_by_day(typed, dates, moved)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan and plan.count("Exchange hashpartitioning(business_date") == 1
        assert_same_rows(found, [tuple(r) for r in scope.recompute_detail(typed, dates).collect()])


def test_events_by_day_are_the_newest_copies(typed):
    moved = scope.moved_events(typed)
    found = events_by_day(scope.unmoved_copies(typed, moved).unionByName(dedup_events(scope.copies_of(typed, moved))))
    events = dedup_events(typed)
    assert_same_rows(found.drop("latest"), [tuple(r) for r in events.collect()])
    assert_same_rows(found.where("latest").drop("latest"), [tuple(r) for r in latest_order_state(events).collect()])
