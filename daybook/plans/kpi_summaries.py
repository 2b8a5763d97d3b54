"""Small daily summaries that answer for any range of dates.

Distinct customers and typical amounts do not add up over days, and computing them anew for each range would read the
detail again and again. A summary holds a sketch of each: one that counts distinct customers and one that knows the
amounts at every place of their order. Sketches of several days merge into the sketch of all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.operators import scope
from daybook.sources.tables import DateTable, lit_dates, stage

#: Base-2 logarithm of the counters for distinct customers: errors stay near 1%.
CUSTOMER_COUNTERS = 13
#: Values that a sketch of amounts keeps: places are off by about 0.4% of the number of amounts; fewer amounts are exact.
AMOUNT_VALUES = 800

SUMMARY = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("customers", T.BinaryType()),
    T.StructField("amounts", T.BinaryType()),
    T.StructField("business_date", T.DateType()),
])


def daily_summaries(detail: DataFrame) -> DataFrame:
    """One summary per business date and status of a latest-state detail."""
    return detail.groupBy("business_date", "status").agg(
        F.hll_sketch_agg("customer_id", CUSTOMER_COUNTERS).alias("customers"), F.kll_sketch_agg_double("amount", AMOUNT_VALUES).alias("amounts"))


class KpiSummaries:
    """The stored summaries, one partition per business date."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = DateTable(spark, path, SUMMARY).ensure()

    def renew(self, events: DataFrame, arrived: DataFrame) -> list:
        """Bring the summaries up to date after the events `arrived`; `events` are all valid events, these included.

        Only dates that a copy of an arrived event carries are computed and written again; they are returned.
        """
        dates = sorted(r[0] for r in scope.copies_of(events, arrived).select("business_date").distinct().collect())
        if dates:
            self.table.replace_dates(stage(daily_summaries(scope.recompute_detail(events, lit_dates(self.spark, dates)))), dates)
        return dates

    def rolling(self, lengths: Sequence[int] = (1, 7, 28)) -> DataFrame:
        """Rows (business_date, days, status, customers, median_amount, p95_amount), from the summaries alone.

        Each row covers the `days` days that end on business_date, which has a summary itself. status is NULL for all
        statuses together; a customer counts once per range.
        """
        stored = self.table.read()
        ends = F.explode(F.expr("sequence(business_date, date_add(business_date, days - 1))")).alias("business_date")
        ranges = stored.withColumn("days", F.explode(F.array(*map(F.lit, lengths)))).select("days", "status", "customers", "amounts", ends)
        known = ranges.join(F.broadcast(stored.select("business_date").distinct()), "business_date", "left_semi")
        either = known.withColumn("status", F.explode(F.array("status", F.lit(None).cast("string"))))
        merged = either.groupBy("business_date", "days", "status").agg(
            F.hll_union_agg("customers").alias("customers"), F.kll_merge_agg_double("amounts").alias("amounts"))
        return merged.select(
            "business_date", "days", "status", F.hll_sketch_estimate("customers").alias("customers"),
            F.kll_sketch_get_quantile_double("amounts", F.lit(0.5)).alias("median_amount"),
            F.kll_sketch_get_quantile_double("amounts", F.lit(0.95)).alias("p95_amount"))
