"""Days from which a daily total runs clearly above or below its usual level."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WEEKS = 4
UP_FROM, DOWN_FROM = 1.25, 0.75
LASTING_DAYS = 3


def level_changes(daily: DataFrame, metrics: Sequence[str], date_col: str = "business_date", up: float = UP_FROM, down: float = DOWN_FROM,
                  lasting: int = LASTING_DAYS) -> DataFrame:
    """Rows (metric, business_date, direction, value, usual): the first of `lasting` days or more beyond the usual level.

    daily has one row per date. Missing days and NULL values count as 0, and rows without a date are ignored. usual is the median of the
    same weekday in the WEEKS weeks before, so earlier days are not judged. 'up' means more than `up` times the usual, 'down' less than `down` times.
    The windows run over one row per metric and calendar day.
    """
    dated = daily.where(F.col(date_col).isNotNull())
    calendar = dated.agg(F.min(date_col).alias("first"), F.max(date_col).alias("last")).where("first IS NOT NULL")
    calendar = calendar.select(F.explode(F.sequence("first", "last")).alias(date_col))
    filled = calendar.join(dated, date_col, "left").select(date_col, *(F.coalesce(F.col(m).cast("double"), F.lit(0.0)).alias(m) for m in metrics))
    values = filled.unpivot([date_col], list(metrics), "metric", "value")
    by_day = Window.partitionBy("metric").orderBy(date_col)
    before = F.array_sort(F.array(*(F.lag("value", 7 * k).over(by_day) for k in range(1, WEEKS + 1))))
    middle = (F.get(before, F.lit((WEEKS - 1) // 2)) + F.get(before, F.lit(WEEKS // 2))) / 2
    judged = values.withColumn("usual", F.when(F.row_number().over(by_day) > 7 * WEEKS, middle))
    level = F.when(F.col("value") > up * F.col("usual"), "up").when(F.col("value") < down * F.col("usual"), "down")
    judged = judged.withColumn("direction", level)
    begins = ~F.col("direction").eqNullSafe(F.lag("direction").over(by_day))
    for day in range(1, lasting):
        begins &= F.col("direction").eqNullSafe(F.lead("direction", day).over(by_day))
    return judged.withColumn("begins", begins & F.col("direction").isNotNull()).where("begins").select(
        "metric", F.col(date_col).alias("business_date"), "direction", "value", "usual")
