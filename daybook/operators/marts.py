"""Daily aggregates over the latest-state detail."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.money import exact_amount, infinite_amount, money_total, whole_total
from daybook.functions.parsing import normalized_status

MART_KEY = ("business_date", "status")


def daily_mart(detail: DataFrame, unique_order_days: bool = True, by: Sequence[str] = ()) -> DataFrame:
    """One row per (business_date, status): distinct orders, distinct customers, amount.

    Counts ignore NULL ids; the total is exact and NULL when no amount is
    present. NULL keys form rows of their own.

    When `unique_order_days` holds (one row per order and day, as the
    pipeline's detail guarantees), an order id occurs at most once per group
    and the orders count is a plain count. The two distinct counts then come
    from two chained aggregations on (date, status, customer) and
    (date, status): each has a map-side partial step, so a customer holding a
    large share of rows is combined before the shuffle, and no Expand is needed.

    `by` names further columns to group by, for the marts of several runs at once.
    """
    key = (*by, *MART_KEY)
    if not unique_order_days:
        return detail.groupBy(*key).agg(
            F.count_distinct("order_id").alias("orders_count"),
            F.count_distinct("customer_id").alias("customers_count"),
            money_total("amount").alias("total_amount"),
        )
    per_customer = detail.groupBy(*key, "customer_id").agg(
        F.count("order_id").alias("_orders"),
        F.sum(exact_amount("amount")).alias("_amount"),
        F.sum(infinite_amount("amount")).alias("_infinite"),
    )
    return per_customer.groupBy(*key).agg(
        F.sum("_orders").cast("long").alias("orders_count"),
        F.count("customer_id").alias("customers_count"),
        whole_total(F.sum("_amount"), F.sum("_infinite")).alias("total_amount"),
    )


def daily_totals(detail: DataFrame) -> DataFrame:
    """One row per business_date across all statuses.

    A customer with orders in two statuses that day counts once, so these
    are not sums of mart rows. Assumes one detail row per order and day.
    """
    per_customer = detail.groupBy("business_date", "customer_id").agg(
        F.count("order_id").alias("_orders"),
        F.sum(exact_amount("amount")).alias("_amount"),
        F.sum(infinite_amount("amount")).alias("_infinite"),
    )
    return per_customer.groupBy("business_date").agg(
        F.sum("_orders").cast("long").alias("orders"),
        F.count("customer_id").alias("customers"),
        whole_total(F.sum("_amount"), F.sum("_infinite")).alias("total_amount"),
    )


def approx_daily_mart(detail: DataFrame, rsd: float = 0.01) -> DataFrame:
    """The daily mart with an estimated customer count, in one aggregation.

    On the detail an order id occurs once per day, so the orders count is an
    exact plain count; the customers count is a HyperLogLog++ estimate with
    relative standard deviation `rsd`. One shuffle, with map-side partials.
    """
    return detail.groupBy(*MART_KEY).agg(
        F.count("order_id").alias("orders_count"),
        F.approx_count_distinct("customer_id", rsd).alias("customers_count"),
        money_total("amount").alias("total_amount"),
    )


def normalized_status_mart(detail: DataFrame) -> DataFrame:
    """The daily mart with status spellings folded together (trimmed, lower-cased).

    Case and white-space variants of one status ('PAID', ' paid') otherwise
    split a day's orders over several mart rows. The detail keeps the
    delivered text; only the grouping key is normalized.
    """
    return daily_mart(detail.withColumn("status", normalized_status("status")))


def synonyms_mart(detail: DataFrame, synonyms: DataFrame) -> DataFrame:
    """The daily mart with all spellings of a status counted as one.

    A status is trimmed and lower-cased, then replaced by the status that `synonyms` lists for exactly that
    spelling, once. A spelling that is listed more than once takes the smallest of its statuses.
    """
    listed = synonyms.groupBy(F.col("spelling").alias("_spelling")).agg(F.min("status").alias("_agreed"))
    folded = detail.withColumn("status", normalized_status("status")).join(listed, F.col("status") == F.col("_spelling"), "left")
    return daily_mart(folded.withColumn("status", F.coalesce("_agreed", "status")).drop("_spelling", "_agreed"))
