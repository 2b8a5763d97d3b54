"""Latest-row-per-key reductions.

Both reductions keep the whole winning row. They are written as
row_number() = 1 over a key window, which Spark plans with a
WindowGroupLimit on each side of the shuffle: every map task forwards at
most one row per key, so a key holding a large share of the rows does not
funnel them all into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Tie-break order of event copies after the arrival time: larger values win,
# NULL is smaller than any value.
EVENT_TIE_BREAK = ("order_id", "customer_id", "status", "amount", "business_date", "source_file")

# Tasks that may share the events of one business day, and so the most files that they write for it.
PARTS_PER_DAY = 16


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of every key group under `order`.

    NULL key values form a group of their own. The ordering must be total
    over rows that differ, or the winner is arbitrary.
    """
    rank = "__daybook_rank"
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) == 1).drop(rank)


def event_order(time_col: str = "ingested_at") -> list[Column]:
    """Newest arrival first, then the tie-break columns, larger first."""
    return [F.col(time_col).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in EVENT_TIE_BREAK]


def dedup_events(typed: DataFrame, key: str = "event_id") -> DataFrame:
    """Keep the newest delivered copy of every event.

    The result does not depend on row order or partitioning: ties on the
    arrival time are broken on every other column.
    """
    return latest_per_key(typed, [key], event_order())


def state_order() -> list[Column]:
    """Newest arrival first, then the larger event id."""
    return [F.col("ingested_at").desc_nulls_last(), F.col("event_id").desc_nulls_last()]


def latest_order_state(events: DataFrame) -> DataFrame:
    """Latest state of each order per business day (the detail).

    Input must already be deduplicated by event. The newest arrival wins and
    the larger event_id breaks a tie; status has no precedence.
    """
    return latest_per_key(events, ["order_id", "business_date"], state_order())


def _dealt_by_day(events: DataFrame) -> DataFrame:
    """The events dealt to tasks by business day and part of the order ids, `_part`: a task holds few days, and all events of an order on a day."""
    return events.withColumn("_part", F.pmod(F.xxhash64("order_id"), F.lit(PARTS_PER_DAY))).repartition("business_date", "_part")


def events_by_day(copies: DataFrame) -> DataFrame:
    """The newest copy of every event, lying together by day, with the latest state of each order and day marked in `latest`.

    All copies of an event must share its order and day. The events and their latest states can both be written in folders by day
    without another shuffle.
    """
    place = ["business_date", "_part", "order_id"]
    events = latest_per_key(_dealt_by_day(copies), [*place, "event_id"], event_order())
    w = Window.partitionBy(*place).orderBy(*state_order())
    return events.withColumn("latest", F.row_number().over(w) == 1).drop("_part")


def order_states_by_day(copies: DataFrame) -> DataFrame:
    """The latest state of each order per business day, lying together by day.

    All copies of an event must share its order and day. The newest row of an order and day is then the newest copy of its
    event too, so the copies need not be reduced to events first.
    """
    return latest_per_key(_dealt_by_day(copies), ["business_date", "_part", "order_id"], state_order() + event_order()[1:]).drop("_part")


def consolidate(typed: DataFrame) -> DataFrame:
    """Typed events -> detail: dedup by event, then latest state per order and day."""
    return latest_order_state(dedup_events(typed))
