"""What the events of whole orders say: previous orders, double submissions and unusual amounts.

Input rows are valid events without repeated deliveries. An order's events follow each other by arrival time, then event
id; its first event says who placed it, when, and for how much.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.dedup import latest_per_key
from daybook.operators.sequences import last_so_far

SUSPECT_FACTOR = 100.0
RESUBMITTED_WITHIN_MINUTES = 60


def placed_orders(events: DataFrame) -> DataFrame:
    """One row per order, from its first event: order_id, customer_id, amount, placed_at, first_event."""
    first = latest_per_key(events, ["order_id"], [F.col("ingested_at"), F.col("event_id")])
    return first.select("order_id", "customer_id", "amount", F.col("ingested_at").alias("placed_at"), F.col("event_id").alias("first_event"))


def previous_orders(events: DataFrame) -> DataFrame:
    """Every order with the same customer's previous order, and its status and amount when the new one was placed.

    Without a customer, or for a customer's first order, the previous_ columns are NULL.
    """
    orders = placed_orders(events).select("order_id", "customer_id", "placed_at", "first_event")
    known = last_so_far(orders.where("customer_id IS NOT NULL"), ["customer_id"], "placed_at", "first_event",
                        F.struct("order_id", "placed_at"), "previous")
    linked = known.unionByName(orders.where("customer_id IS NULL").withColumn("previous", F.lit(None).cast(known.schema["previous"].dataType)))
    # An order comes directly before at most one other, so this keeps one row per event at most.
    asked = known.where("previous IS NOT NULL").select(F.col("previous.order_id").alias("order_id"), F.col("order_id").alias("next_order"), F.col("placed_at").alias("asked_at"))
    then = events.select("order_id", "event_id", "ingested_at", "status", "amount").join(asked, "order_id").where("ingested_at <= asked_at")
    state = latest_per_key(then, ["order_id"], [F.desc("ingested_at"), F.desc("event_id")])
    state = state.select(F.col("next_order").alias("order_id"), F.col("status").alias("previous_status"), F.col("amount").alias("previous_amount"))
    return linked.join(state, "order_id", "left").select(
        "order_id", "customer_id", "placed_at", F.col("previous.order_id").alias("previous_order_id"),
        F.col("previous.placed_at").alias("previous_placed_at"), "previous_status", "previous_amount")


def double_submissions(events: DataFrame, within_minutes: int = RESUBMITTED_WITHIN_MINUTES) -> DataFrame:
    """Orders that a customer placed again for the same amount, each at most `within_minutes` after the one before.

    One row per order in a group of two or more, with the group's first order and size. Orders without a customer are left out.
    """
    key, order = ["customer_id", "amount"], ("placed_at", "first_event")
    orders = placed_orders(events).where("customer_id IS NOT NULL")
    # Most orders share customer and amount with no other, and need not be put in order.
    repeated = orders.groupBy(*key).agg(F.count("*").alias("orders")).where("orders > 1").select(*key)
    orders = orders.join(repeated, key, "left_semi")
    near = last_so_far(orders, key, *order, F.col("placed_at"), "before")
    apart = F.unix_micros("placed_at") - F.unix_micros("before") > within_minutes * 60_000_000
    opens = F.when(F.col("before").isNull() | apart, F.col("order_id"))
    grouped = last_so_far(near, key, *order, opens, "first_order_id", with_own=True)
    sizes = grouped.groupBy("first_order_id").agg(F.count("*").alias("group_orders")).where("group_orders > 1")
    return grouped.join(sizes, "first_order_id").select(
        "order_id", "customer_id", "amount", F.col("placed_at").alias("submitted_at"), "first_order_id", "group_orders")


def usual_amounts(detail: DataFrame) -> DataFrame:
    """The exact median amount of each business date: the middle one, or the mean of the two middle ones.

    Equal amounts are counted together first, so the sorted rows of a date are bounded by its different amounts.
    """
    counts = detail.where("amount IS NOT NULL").groupBy("business_date", "amount").agg(F.count("*").alias("n"))
    running = counts.selectExpr(
        "business_date", "amount", "sum(n) OVER (PARTITION BY business_date ORDER BY amount) AS reached", "sum(n) OVER (PARTITION BY business_date) AS total")
    middle = [F.min(F.when(F.col("reached") >= F.expr(place), F.col("amount"))) for place in ("(total + 1) div 2", "total div 2 + 1")]
    return running.groupBy("business_date").agg(((middle[0] + middle[1]) / 2).alias("usual_amount"))


def suspect_amounts(detail: DataFrame, factor: float = SUSPECT_FACTOR) -> DataFrame:
    """Order states whose amount is more than `factor` times the usual amount of their business date."""
    usual = F.broadcast(usual_amounts(detail))  # one row per date
    return detail.join(usual, "business_date").where(F.col("amount") > factor * F.col("usual_amount")).select(
        "order_id", "business_date", "event_id", "status", "amount", "usual_amount")
