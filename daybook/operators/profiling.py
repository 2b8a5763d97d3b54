"""Profiles and checks of a published latest-state detail.

Each profile is a small aggregate; none brings rows to the driver. Key
columns and the checked column are parameters that default to the order
detail's.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.money import exact_mean, exact_sum


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows"))


def rows_per_date(df: DataFrame, date_col: str = "business_date") -> DataFrame:
    return df.groupBy(date_col).agg(F.count(F.lit(1)).alias("rows"))


def daily_amount_stats(df: DataFrame) -> DataFrame:
    """Rows per date (NULL amounts included), unrounded total and mean of non-NULL amounts.

    Totals are summed exactly, so they do not depend on partitioning.
    """
    return df.groupBy("business_date").agg(
        F.count(F.lit(1)).alias("qtd_registros"),
        exact_sum("amount").alias("valor_total"),
        exact_mean("amount").alias("valor_medio"),
    )


def daily_financials(df: DataFrame) -> DataFrame:
    return df.groupBy("business_date").agg(
        exact_sum("amount").alias("total_amount"),
        exact_mean("amount").alias("avg_amount"),
    )


def status_distribution(df: DataFrame) -> DataFrame:
    """Rows per exact status text, most frequent first."""
    return df.groupBy("status").count().orderBy(F.desc("count"), F.asc_nulls_first("status"))


def date_status_counts(df: DataFrame) -> DataFrame:
    """Rows per (business_date, status), long form."""
    return df.groupBy("business_date", "status").count()


def repeated_keys(df: DataFrame, key: str = "order_id") -> DataFrame:
    """Key values held by more than one row (all NULLs count as one value)."""
    return df.groupBy(key).count().where(F.col("count") > 1)


def key_cardinality(df: DataFrame, key: str = "order_id") -> DataFrame:
    """Distinct key values (NULL counted as one value if present) against total rows, in one pass."""
    has_null = F.max(F.col(key).isNull().cast("long"))
    return df.agg(
        (F.count_distinct(key) + F.coalesce(has_null, F.lit(0))).alias(f"distinct_{key}s"),
        F.count(F.lit(1)).alias("total_rows"),
    )


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """NULL count of every column, in one aggregation, as (column_name, nulls) rows."""
    columns = list(columns or df.columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], columns, "column_name", "nulls")


def date_coverage(df: DataFrame, date_col: str = "business_date") -> DataFrame:
    return df.agg(F.min(date_col).alias("min_date"), F.max(date_col).alias("max_date"))


def top_by_amount(df: DataFrame, k: int = 10) -> DataFrame:
    """The k rows with the largest amounts; NULL amounts last, ties by order and date."""
    order = [F.col("amount").desc_nulls_last(), F.col("order_id").asc_nulls_first(), F.col("business_date").asc_nulls_first()]
    return df.orderBy(*order).limit(k)


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """Any n rows of the table."""
    return df.limit(n)


def rows_with_null(df: DataFrame, column: str = "amount") -> DataFrame:
    return df.where(F.col(column).isNull())


def missing_dates(df: DataFrame, date_col: str = "business_date") -> DataFrame:
    """Calendar days between the first and last date that no row carries.

    The day list spans the table's calendar range, one row per day, so it is
    small whatever the row count.
    """
    bounds = df.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    days = bounds.where(F.col("lo") < F.col("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias(date_col)
    )
    present = df.select(date_col).where(F.col(date_col).isNotNull()).distinct()
    return days.join(present, date_col, "left_anti")


def detail_key_violations(df: DataFrame) -> DataFrame:
    """Four rules of the detail as (rule, violations) rows."""
    nulls = df.agg(
        F.count_if(F.col("business_date").isNull()).alias("null_business_date"),
        F.count_if(F.col("status").isNull()).alias("null_status"),
    ).unpivot([], ["null_business_date", "null_status"], "rule", "violations")
    dup_keys = (
        df.groupBy("order_id", "business_date").count().where(F.col("count") > 1)
        .agg(F.lit("duplicate_order_day").alias("rule"), F.count(F.lit(1)).alias("violations"))
    )
    dup_events = (
        df.where(F.col("event_id").isNotNull()).groupBy("event_id").count().where(F.col("count") > 1)
        .agg(F.lit("duplicate_event_id").alias("rule"), F.count(F.lit(1)).alias("violations"))
    )
    return nulls.unionByName(dup_keys).unionByName(dup_events)


def validation_parts(df: DataFrame, key: str = "order_id") -> dict[str, DataFrame]:
    """The six checks of a detail as named DataFrames, for callers that want them apart."""
    return {
        "total_rows": row_count(df),
        "date_range": date_coverage(df),
        "rows_per_date": rows_per_date(df),
        "status_counts": status_distribution(df),
        "daily_amounts": daily_financials(df),
        "repeated_keys": repeated_keys(df, key),
    }


def validation_report(df: DataFrame, key: str = "order_id") -> DataFrame:
    """Six-part check of a detail as long-form rows (part, item, metric, value).

    Parts: total_rows, date_range, rows_per_date, status_counts,
    daily_amounts, repeated_keys. The first five come from one aggregate per
    (business_date, status), which is small (dates x statuses); repeated keys
    need one grouping on the key. Values are rendered as text.
    """
    cells = df.groupBy("business_date", "status").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("amount").try_cast("decimal(38,10)")).alias("amount_sum"),
        F.count("amount").alias("amount_n"),
    )

    def part(name, frame, item, metric, value):
        return frame.select(
            F.lit(name).alias("part"),
            item.cast("string").alias("item"),
            F.lit(metric).alias("metric") if isinstance(metric, str) else metric.alias("metric"),
            value.cast("string").alias("value"),
        )

    total = cells.agg(F.sum("n").alias("n"))
    span = cells.agg(F.min("business_date").alias("lo"), F.max("business_date").alias("hi"))
    per_date = cells.groupBy("business_date").agg(
        F.sum("n").alias("n"), F.sum("amount_sum").alias("s"), F.sum("amount_n").alias("c")
    )
    per_status = cells.groupBy("status").agg(F.sum("n").alias("n"))
    repeated = repeated_keys(df, key)
    parts = [
        part("total_rows", total, F.lit(None), "rows", F.coalesce(F.col("n"), F.lit(0))),
        part("date_range", span, F.lit(None), "min_date", F.col("lo")),
        part("date_range", span, F.lit(None), "max_date", F.col("hi")),
        part("rows_per_date", per_date, F.col("business_date"), "rows", F.col("n")),
        part("status_counts", per_status, F.col("status"), "rows", F.col("n")),
        part("daily_amounts", per_date, F.col("business_date"), "total_amount", F.col("s").cast("double")),
        part("daily_amounts", per_date, F.col("business_date"), "avg_amount", F.col("s").cast("double") / F.col("c")),
        part("repeated_keys", repeated, F.col(key), "rows", F.col("count")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
