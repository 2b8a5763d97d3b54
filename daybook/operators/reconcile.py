"""Key-by-key comparisons of published outputs with recomputations.

Each is one full outer (or left) join on the output's key. Published marts
hold one row per business date and status, so those joins are small;
detail comparisons shuffle both sides by (order_id, business_date).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.schemas import EVENT_COLUMNS

MART_VALUES = ("orders_count", "customers_count", "total_amount")


def _not_null(*cols: str):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _same(left: str, right: str, cols) -> F.Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def mart_reconciliation(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Stored mart against a recompute: same, changed, only_stored or only_recomputed per key."""
    s = stored.alias("s")
    r = recomputed.where(_not_null("business_date", "status")).alias("r")
    joined = s.join(
        r,
        (F.col("s.business_date") == F.col("r.business_date")) & (F.col("s.status") == F.col("r.status")),
        "full_outer",
    )
    outcome = (
        F.when(F.col("r.business_date").isNull(), "only_stored")
        .when(F.col("s.business_date").isNull(), "only_recomputed")
        .when(_same("s", "r", MART_VALUES), "same")
        .otherwise("changed")
    )
    return joined.select(
        F.coalesce("s.business_date", "r.business_date").alias("business_date"),
        F.coalesce("s.status", "r.status").alias("status"),
        F.col("s.orders_count").alias("stored_orders"),
        F.col("s.customers_count").alias("stored_customers"),
        F.col("s.total_amount").alias("stored_total"),
        F.col("r.orders_count").alias("new_orders"),
        F.col("r.customers_count").alias("new_customers"),
        F.col("r.total_amount").alias("new_total"),
        outcome.alias("outcome"),
    )


def detail_reconciliation(published: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Published detail against recomputed latest states per (order_id, business_date).

    Keys whose two rows agree in every column are left out. Published rows
    with a NULL in the key can match nothing, so they bypass the join as
    'only_published' instead of all landing in one join task.
    """
    keyed = _not_null("order_id", "business_date")
    p = published.where(keyed).withColumn("_side", F.lit(1)).alias("p")
    r = recomputed.where(keyed).withColumn("_side", F.lit(1)).alias("r")
    joined = p.join(
        r,
        (F.col("p.order_id") == F.col("r.order_id")) & (F.col("p.business_date") == F.col("r.business_date")),
        "full_outer",
    )
    outcome = (
        F.when(F.col("r._side").isNull(), "only_published")
        .when(F.col("p._side").isNull(), "only_recomputed")
        .otherwise("changed")
    )
    both_equal = F.col("p._side").isNotNull() & F.col("r._side").isNotNull() & _same("p", "r", EVENT_COLUMNS)
    matched = joined.where(~both_equal).select(
        F.coalesce("p.order_id", "r.order_id").alias("order_id"),
        F.coalesce("p.business_date", "r.business_date").alias("business_date"),
        F.col("p.event_id").alias("published_event_id"),
        F.col("r.event_id").alias("recomputed_event_id"),
        outcome.alias("outcome"),
    )
    unkeyed = published.where(~keyed).select(
        "order_id",
        "business_date",
        F.col("event_id").alias("published_event_id"),
        F.lit(None).cast("long").alias("recomputed_event_id"),
        F.lit("only_published").alias("outcome"),
    )
    return matched.unionByName(unkeyed)


def window_vs_full_diff(window_mart: DataFrame, full_mart: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Window-only mart rows that a full recompute does not confirm (partial or stale totals).

    `also` names columns of the window mart to return first.
    """
    w = window_mart.where(_not_null("business_date", "status")).alias("w")
    f = full_mart.alias("f")
    joined = w.join(
        f,
        (F.col("w.business_date") == F.col("f.business_date")) & (F.col("w.status") == F.col("f.status")),
        "left",
    )
    differs = F.col("f.business_date").isNull() | ~_same("w", "f", MART_VALUES)
    return joined.where(differs).select(
        *[F.col(f"w.{c}") for c in also],
        F.col("w.business_date").alias("business_date"),
        F.col("w.status").alias("status"),
        F.col("w.orders_count").alias("window_orders"),
        F.col("w.customers_count").alias("window_customers"),
        F.col("w.total_amount").alias("window_total"),
        F.col("f.orders_count").alias("full_orders"),
        F.col("f.customers_count").alias("full_customers"),
        F.col("f.total_amount").alias("full_total"),
    )
