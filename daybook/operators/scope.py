"""What a daily run reads and which business dates it must republish.

A run reads events whose business date or arrival date falls in its
window. Late events can belong to dates before the window, and a resend
can move an event to another date, so republishing only the window leaves
stale or partial totals. The affected dates are the window's dates plus the
business date of every copy of every event the run read. Recomputing an
affected date from all copies of the events on it gives exactly what a full
recompute gives on that date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.window import RunWindow
from daybook.operators.dedup import dedup_events, latest_order_state, order_states_by_day


def lookback_scan(typed: DataFrame, window: RunWindow, split_axes: bool = False) -> DataFrame:
    """Typed events whose business date or UTC arrival date is in the window.

    With `split_axes`, the scan is stated as two disjoint halves: rows whose
    business date is in the window, and rows outside it (or without one)
    whose arrival date is. On a table partitioned by business date the first
    half prunes partitions, and the second pushes an instant range to the
    Parquet reader; a single OR of the two axes allows neither.
    """
    if not split_axes:
        return typed.where(window.either_in())
    by_business = typed.where(window.business_in())
    by_arrival = typed.where(window.ingested_in() & ~F.coalesce(window.business_in(), F.lit(False)))
    return by_business.unionByName(by_arrival)


def window_dates(typed: DataFrame, window: RunWindow) -> DataFrame:
    """The window's calendar days as a one-column DataFrame."""
    days = F.explode(F.sequence(F.lit(window.start), F.lit(window.end)))
    return typed.sparkSession.range(1).select(days.alias("business_date"))


def copies_of(typed: DataFrame, events: DataFrame, key: str = "event_id") -> DataFrame:
    """Every row of `typed` whose event id occurs in `events` (NULL matches NULL)."""
    ids = events.select(F.col(key).alias("_id")).distinct()
    return typed.join(ids, typed[key].eqNullSafe(ids["_id"]), "left_semi")


def moved_copies(typed: DataFrame) -> DataFrame:
    """(event_id, business_date) pairs of the events whose copies carry several dates; a small part of a usual feed."""
    dates = typed.where(F.col("business_date").isNotNull()).groupBy("event_id").agg(F.collect_set("business_date").alias("dates"))
    return dates.where(F.size("dates") > 1).select("event_id", F.explode("dates").alias("business_date"))


def moved_events(typed: DataFrame) -> DataFrame:
    """Ids of the events whose copies differ in their order or business date, as one that only some copies have; a small part of a usual feed."""
    differs = F.lit(False)
    for c in ("order_id", "business_date"):
        differs = differs | (F.count(c) > 0) & ((F.count(c) < F.count(F.lit(1))) | (F.min(c) != F.max(c)))
    places = typed.select("event_id", "order_id", "business_date").repartition("event_id")
    return places.groupBy("event_id").agg(differs.alias("moved")).where("moved").select("event_id")


def unmoved_copies(typed: DataFrame, moved: DataFrame) -> DataFrame:
    """Every row of `typed` whose event id is not in `moved` (NULL matches NULL)."""
    ids = moved.select(F.col("event_id").alias("_id"))
    return typed.join(ids, typed["event_id"].eqNullSafe(ids["_id"]), "left_anti")


def affected_dates(typed: DataFrame, scan: DataFrame, window: RunWindow, moved: DataFrame | None = None) -> DataFrame:
    """Distinct non-NULL business dates a run must republish. With the feed's `moved_copies`, only these are searched."""
    copies = copies_of(typed, scan) if moved is None else scan.select("event_id", "business_date").union(copies_of(moved, scan))
    return copies.select("business_date").where(F.col("business_date").isNotNull()).union(window_dates(typed, window)).distinct()


def on_dates(df: DataFrame, dates: DataFrame) -> DataFrame:
    """Rows of `df` whose business_date is one of `dates`.

    The date list is bounded by the calendar span of the data (one row per
    day), so it is broadcast whatever the size of the feed.
    """
    return df.join(F.broadcast(dates.select("business_date")), "business_date", "left_semi")


def recompute_detail(typed: DataFrame, dates: DataFrame) -> DataFrame:
    """The full-history detail restricted to `dates`.

    Every event is deduplicated over all of its copies, as a newer copy may have moved it to or from one of the
    dates; the winners that land on the dates are reduced to the latest state per order and day. The events are shuffled once, by
    event id, and each task sends at most one copy per event.
    """
    return latest_order_state(on_dates(dedup_events(typed), dates))


def recompute_by_day(typed: DataFrame, dates: DataFrame, moved: DataFrame | None = None, copies: DataFrame | None = None) -> DataFrame:
    """The rows of recompute_detail, lying together by day, so that they can be written in folders by day without another shuffle.

    Only events in `moved` (the feed's moved_events), whose `copies` can be given too, are decided over all dates. All other
    rows matter on their own date only, so just those on `dates` are shuffled.
    """
    moved = moved_events(typed) if moved is None else moved
    winners = dedup_events(copies_of(typed, moved) if copies is None else copies)
    return order_states_by_day(on_dates(unmoved_copies(typed, moved).unionByName(winners), dates))
