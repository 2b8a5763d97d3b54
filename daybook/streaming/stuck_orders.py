"""Watch the event stream for orders that stay in one state for too long.

Events are kept as they land. After each micro-batch, the waits of exactly those orders that it touches are worked out
anew and logged: late, corrected and moved events can begin, end or undo a wait. The report sets the open waits
against the latest arrival time seen, so an order is reported while it is still stuck, without an event of its own.
No watermark is used, so no late event is dropped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.functions.parsing import normalized_status
from daybook.operators import scope
from daybook.operators.dedup import dedup_events, latest_per_key
from daybook.plans.clean_events import CleanEvents
from daybook.sources.tables import path_exists
from daybook.streaming.incremental import run_until_caught_up, stream_source

STATUS, DAYS = "pending", 7

WAIT = "struct<event_id:bigint,pending_since:timestamp,resolved_at:timestamp>"
LOG = f"order_id bigint, waits array<{WAIT}>, batch bigint"


def order_waits(events: DataFrame, status: str = STATUS) -> DataFrame:
    """Unbroken runs of an order's events in `status`: order_id, event_id, pending_since, resolved_at.

    events are valid and deduplicated; those of an order follow each other by arrival time, then event id. event_id and
    pending_since come from a run's first event. resolved_at is the time of the event after its last one, NULL if there is none.
    """
    order = Window.partitionBy("order_id").orderBy("ingested_at", "event_id")
    waiting = events.select("order_id", "event_id", "ingested_at", (normalized_status("status") == status).alias("waits"))
    turns = waiting.withColumn("before", F.lag("waits").over(order)).where(~F.col("waits").eqNullSafe(F.col("before")))
    return turns.withColumn("resolved_at", F.lead("ingested_at").over(order)).where("waits").select(
        "order_id", "event_id", F.col("ingested_at").alias("pending_since"), "resolved_at")


class StuckOrders:
    """The events taken so far, and a log of the waits of every order; all in the folder `root`."""

    def __init__(self, spark: SparkSession, root: str, status: str = STATUS):
        self.spark = spark
        self.status = status
        self.events = CleanEvents(spark, os.path.join(root, "events"))
        self.log_path = os.path.join(root, "waits")
        self.progress = os.path.join(root, "progress")

    def take_new_files(self, landing: str, files_per_batch: int | None = None) -> None:
        """Take the files that no earlier call took; a stopped call is continued without loss or repeats."""
        run_until_caught_up(stream_source(self.spark, landing, files_per_batch), self._take, self.progress)

    def _take(self, rows: DataFrame, batch_id: int) -> None:
        self.events.take_batch(rows, batch_id)
        known = self.events.table.read()
        # The batch may bring a copy that moves an event from one order to another: both are touched.
        orders = scope.copies_of(known, known.where(F.col("batch") == batch_id)).select("order_id").distinct()
        copies = scope.copies_of(known, known.join(orders, "order_id", "left_semi"))
        waits = order_waits(dedup_events(copies.drop("batch")), self.status).groupBy("order_id").agg(
            F.collect_list(F.struct("event_id", "pending_since", "resolved_at")).alias("waits"))
        # Orders without a wait are logged too, which takes back what earlier batches said.
        logged = orders.join(waits, "order_id", "left").select("order_id", F.coalesce("waits", F.array().cast(f"array<{WAIT}>")).alias("waits"), F.lit(batch_id).cast("long").alias("batch"))
        logged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(self.log_path)

    def report(self, days: int = DAYS) -> DataFrame:
        """Waits longer than `days` days, open ones measured up to the latest arrival time of any event.

        One row per wait: order_id, event_id, pending_since, resolved_at.
        """
        if not path_exists(self.spark, self.log_path):
            return self.spark.createDataFrame([], "order_id bigint, event_id bigint, pending_since timestamp, resolved_at timestamp")
        log = self.spark.read.schema(LOG).parquet(self.log_path)
        waits = latest_per_key(log, ["order_id"], [F.desc("batch")]).select("order_id", F.inline("waits"))
        now = self.events.read().agg(F.max("ingested_at").alias("now"))
        lasted = F.unix_micros(F.coalesce("resolved_at", "now")) - F.unix_micros("pending_since")
        return waits.join(F.broadcast(now)).where(lasted > days * 86_400_000_000).drop("now")
