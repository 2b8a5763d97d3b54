"""Sequences of states that many orders pass through, found by prefix projection.

Orders with the same course of states are counted together before the search starts. A frequent path grows by one
state at a time: each course keeps only what follows the first place where the path fits, so it supports a longer
path once at most, and paths that too few orders share are not followed further.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.parsing import normalized_status
from daybook.sources.tables import stage

LEAST_SHARE = 0.01


def status_courses(events: DataFrame) -> DataFrame:
    """Every order's states in order (order_id, course), without states that directly repeat the one before.

    Spellings of a status that differ in case or outer white space count as one. events are valid and deduplicated.
    """
    order = Window.partitionBy("order_id").orderBy("ingested_at", "event_id")
    named = events.select("order_id", "ingested_at", "event_id", normalized_status("status").alias("status"))
    turns = named.withColumn("before", F.lag("status").over(order)).where(~F.col("status").eqNullSafe(F.col("before")))
    states = F.array_sort(F.collect_list(F.struct("ingested_at", "event_id", "status")))
    return turns.groupBy("order_id").agg(F.transform(states, lambda s: s["status"]).alias("course"))


def common_paths(courses: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """Rows (path, orders): every path that at least `least_share` of all courses pass through, with their number.

    A course passes through a path if it holds the path's states in that order; others may stand between them. No courses give no rows.
    """
    counted = stage(courses.groupBy("course").agg(F.count("*").alias("orders")))
    least = F.lit(least_share * (counted.agg(F.sum("orders")).first()[0] or 0))
    ahead = counted.select(F.array().cast("array<string>").alias("path"), F.col("course").alias("rest"), "orders")
    levels = [ahead.select("path", "orders").limit(0)]
    while True:
        after = F.expr("slice(rest, array_position(rest, state) + 1, size(rest))")
        grown = ahead.select("path", "rest", "orders", F.explode(F.array_distinct("rest")).alias("state"))
        grown = grown.select(F.concat("path", F.array("state")).alias("path"), after.alias("rest"), "orders").groupBy("path", "rest").agg(F.sum("orders").alias("orders"))
        grown = stage(grown)
        common = stage(grown.groupBy("path").agg(F.sum("orders").alias("orders")).where(F.col("orders") >= least))
        if common.isEmpty():
            return reduce(DataFrame.union, levels)
        levels.append(common)
        ahead = grown.join(common.select("path"), "path", "left_semi")
