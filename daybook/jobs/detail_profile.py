"""Profiles and checks of the published detail table, as it stands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.operators import marts, profiling
from daybook.sources.feed import OrderTables


def _detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return OrderTables(spark, data_dir).published_detail()


def row_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows of the published detail."""
    return profiling.row_count(_detail(spark, data_dir))


def rows_per_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published detail rows per business date."""
    return profiling.rows_per_date(_detail(spark, data_dir))


def daily_amount_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business date: rows, unrounded amount total and mean."""
    return profiling.daily_amount_stats(_detail(spark, data_dir))


def status_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per exact status text, most frequent first."""
    return profiling.status_distribution(_detail(spark, data_dir))


def date_status_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per business date and status, long form."""
    return profiling.date_status_counts(_detail(spark, data_dir))


def repeated_keys_job(spark: SparkSession, data_dir: str, key: str = "order_id") -> DataFrame:
    """Order ids on more than one row (an order active on two days is expected here)."""
    return profiling.repeated_keys(_detail(spark, data_dir), key)


def key_cardinality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct order ids against total rows."""
    return profiling.key_cardinality(_detail(spark, data_dir))


def null_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count of every column of the published detail."""
    return profiling.null_profile(_detail(spark, data_dir))


def date_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest business date."""
    return profiling.date_coverage(_detail(spark, data_dir))


def daily_financials_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business date: unrounded amount total and mean."""
    return profiling.daily_financials(_detail(spark, data_dir))


def top_orders_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k rows with the largest amounts."""
    return profiling.top_by_amount(_detail(spark, data_dir), k)


def preview_job(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Any n rows of the published detail."""
    return profiling.preview(_detail(spark, data_dir), n)


def validation_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-part report: total rows, date range, rows per date, status counts, daily amounts, repeated ids."""
    return profiling.validation_report(_detail(spark, data_dir))


def rows_with_null_job(spark: SparkSession, data_dir: str, column: str = "amount") -> DataFrame:
    """Rows whose `column` is NULL."""
    return profiling.rows_with_null(_detail(spark, data_dir), column)


def missing_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar days inside the detail's date range with no rows."""
    return profiling.missing_dates(_detail(spark, data_dir))


def detail_key_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of NULL dates, NULL statuses, repeated order-days and repeated event ids."""
    return profiling.detail_key_violations(_detail(spark, data_dir))


def mart_from_detail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily mart rebuilt from the published detail (which may repeat keys, so distinct counts are exact)."""
    return marts.daily_mart(_detail(spark, data_dir), unique_order_days=False)
