"""Look back along the rows of a key in time order, with keys of any size.

A plain window over a key puts all of its rows into one task, which a guest account with a large share of all orders
would overload. Here rows look back within time buckets first. What each bucket ends with is then carried to the
next, over one row per key and bucket, so a key is dealt to as many tasks as it has buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "hour"


def last_so_far(rows: DataFrame, keys: Sequence[str], time: str, tie: str, value: Column, name: str, with_own: bool = False) -> DataFrame:
    """rows plus column `name`: the last non-NULL `value` of earlier rows of the same key, or of this row if with_own.

    Rows of a key follow each other by `time`, then `tie`; both together must be unique within a key. Keys and time must not be NULL.
    """
    bucket, own = "__bucket", "__value"
    dealt = rows.withColumns({bucket: F.date_trunc(BUCKET, F.col(time)), own: value})
    inside = Window.partitionBy(*keys, bucket).orderBy(time, tie)
    found = F.last(own, ignorenulls=True).over(inside.rowsBetween(Window.unboundedPreceding, 0 if with_own else -1))
    ends = dealt.where(F.col(own).isNotNull()).groupBy(*keys, bucket).agg(F.max_by(own, F.struct(time, tie)).alias("__end"))
    # A bucket without a value of its own has no row here, so each row asks for the last bucket before its own.
    buckets = dealt.select(*keys, bucket).distinct().join(ends, [*keys, bucket], "left")
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.select(*keys, bucket, F.last("__end", ignorenulls=True).over(before).alias("__carried"))
    joined = dealt.withColumn(name, found).join(carried, [*keys, bucket])
    return joined.withColumn(name, F.coalesce(name, "__carried")).select(*rows.columns, name)
