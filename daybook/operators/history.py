"""How published values changed over time: restatements of the mart, and state histories of orders.

Both follow intervals of validity instead of recomputing the past day by day. An event's copy is the valid
one from the day it arrived until a newer copy arrives. Groups are cut down to one row per arrival day, or
per pair of arrival days, before they are shuffled, so their size is bounded by the calendar and a key with
very many rows does no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.money import exact_amount, round_money
from daybook.functions.parsing import utc_date
from daybook.operators.dedup import dedup_events, event_order, latest_per_key
from daybook.operators.marts import MART_KEY

ORDER_DAY = ("order_id", "business_date")
MART_VALUES = ("orders_count", "customers_count", "total_amount")


def event_versions(typed: DataFrame) -> DataFrame:
    """Winning copies of every event over time, each with the arrival days [known_from, known_to) on which it wins.

    known_to is NULL for the copy that still wins. Rows without an arrival time were never known.
    """
    arrived = typed.where("ingested_at IS NOT NULL").withColumn("known_from", utc_date("ingested_at"))
    newest = latest_per_key(arrived, ["event_id", "known_from"], event_order())
    return newest.withColumn("known_to", F.lead("known_from").over(Window.partitionBy("event_id").orderBy("known_from")))


def detail_versions(typed: DataFrame) -> DataFrame:
    """Latest states per order and business day over time, each with the arrival days [known_from, known_to) it holds.

    An event that moves to another day can leave an older state of its order in force again, so the winner is
    decided anew on each day on which any copy of the group came or went.
    """
    newest_first = [F.col("ingested_at").desc_nulls_last(), F.col("event_id").desc_nulls_last()]
    rivals = latest_per_key(event_versions(typed), [*ORDER_DAY, "known_from", "known_to"], newest_first)
    group = Window.partitionBy(*ORDER_DAY)
    turns = F.array_distinct(F.concat(F.collect_set("known_from").over(group), F.collect_set("known_to").over(group)))
    in_force = (F.col("day") >= F.col("known_from")) & (F.col("known_to").isNull() | (F.col("day") < F.col("known_to")))
    by_turn = rivals.withColumn("turns", turns).withColumn("day", F.explode("turns")).drop("turns").withColumn("in_force", in_force)
    winners = latest_per_key(by_turn, [*ORDER_DAY, "day"], [F.col("in_force").desc(), *newest_first])
    until = F.lead("day").over(Window.partitionBy(*ORDER_DAY).orderBy("day"))
    return winners.withColumns({"known_from": F.col("day"), "known_to": until}).where("in_force").drop("day", "in_force")


def mart_restatements(typed: DataFrame) -> DataFrame:
    """One row per mart key and arrival day on which the key's mart row became new, changed or was removed.

    Every detail version adds to its mart row on the day it begins and takes away on the day it ends. Running
    sums of these changes give the mart row known on each day. A customer counts while any of their versions is
    in force under the key.
    """
    amount = exact_amount("amount")
    begins = detail_versions(typed).select(
        *MART_KEY, "customer_id", "known_from", "known_to", F.lit(1).alias("rows"), F.col("order_id").isNotNull().cast("int").alias("orders"),
        amount.isNotNull().cast("int").alias("amounts"), F.coalesce(amount, F.lit(0).cast("decimal(28,4)")).alias("amount"))
    sums = ("rows", "orders", "amounts", "amount")
    edges = F.explode(F.array(F.struct(F.col("known_from").alias("day"), F.lit(1).alias("sign")), F.struct(F.col("known_to").alias("day"), F.lit(-1).alias("sign"))))
    changes = begins.withColumn("edge", edges).where("edge.day IS NOT NULL").groupBy(*MART_KEY, "customer_id", F.col("edge.day").alias("known_on")).agg(
        *[F.sum(F.when(F.col("edge.sign") > 0, F.col(c)).otherwise(-F.col(c))).alias(c) for c in sums])

    in_order = Window.partitionBy(*MART_KEY, "customer_id").orderBy("known_on")
    held = F.sum("rows").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    counted = changes.withColumn("present", ((held > 0) & F.col("customer_id").isNotNull()).cast("int"))
    counted = counted.withColumn("customers", F.col("present") - F.lag("present", 1, 0).over(in_order))
    daily = counted.groupBy(*MART_KEY, "known_on").agg(*[F.sum(c).alias(c) for c in (*sums, "customers")])

    by_key = Window.partitionBy(*MART_KEY).orderBy("known_on")
    total = {c: F.sum(c).over(by_key.rowsBetween(Window.unboundedPreceding, 0)) for c in (*sums, "customers")}
    known = daily.select(*MART_KEY, "known_on", *[t.alias(c) for c, t in total.items()])
    there = F.col("rows") > 0
    known = known.select(
        *MART_KEY, "known_on", there.alias("there"),
        F.when(there, F.col("orders")).cast("long").alias("orders_count"),
        F.when(there, F.col("customers")).cast("long").alias("customers_count"),
        F.when(there & (F.col("amounts") > 0), round_money(F.col("amount"))).alias("total_amount"))
    before = F.lag(F.struct("there", *MART_VALUES)).over(by_key)
    differs = F.lit(False)
    for c in MART_VALUES:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"before.{c}"))
    was_there = F.coalesce(F.col("before.there"), F.lit(False))
    change = F.when(F.col("there") & ~was_there, "new").when(~F.col("there") & was_there, "removed").when(F.col("there") & differs, "changed")
    return known.withColumn("before", before).withColumn("change", change).where("change IS NOT NULL").select(*MART_KEY, "known_on", "change", *MART_VALUES)


def order_state_history(valid: DataFrame) -> DataFrame:
    """One row per unbroken run of an order's events with the same status and amount, with the time it began and ended.

    Takes validated events. valid_to is NULL for the current state.
    """
    in_order = Window.partitionBy("order_id").orderBy("ingested_at", "event_id")
    last = F.lag(F.struct("status", "amount")).over(in_order)
    starts = dedup_events(valid).withColumn("last", last).where(~F.struct("status", "amount").eqNullSafe(F.col("last")))
    return starts.select(
        "order_id", "event_id", "status", "amount", F.col("ingested_at").alias("valid_from"),
        F.lead("ingested_at").over(in_order).alias("valid_to"))
