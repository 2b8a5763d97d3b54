"""Incremental publishing of the order-event feed, one micro-batch at a time.

State lives in three day-partitioned tables: the store (the winning copy of
every event seen so far), the detail and the mart. For each micro-batch:

1. type the batch (and, when validating, quarantine bad rows under the
   batch id);
2. the touched days are the days of the batch's rows and of the stored
   winners of their events;
3. decide each event's winner among the stored rows of those days and the new
   copies; rewrite those days in the store, then rebuild the detail and the
   mart of exactly those days from the store.

A day's detail depends only on the winners landing on it, and a winner can
only change on a touched day, so after any sequence of batches the tables
equal a batch recompute over everything seen. No watermark is used, so an
event arriving months late still updates its day.

The new store rows and the touched days are saved before the first table is
written. The rows are saved by day, with the latest state of each order marked, so
that all three tables are written from them without shuffling the events again. A batch that was stopped between two tables is completed from them
before anything else is read, so the days that an event has left are not
forgotten. Running a completed batch again changes nothing, and Structured
Streaming's checkpoint supplies each input file once; together that gives
exactly-once results across restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook import schemas
from daybook.operators import checks, marts, scope
from daybook.operators.dedup import dedup_events, events_by_day
from daybook.operators.typed_feed import normalize_events, quarantined_events, valid_events, with_quarantine_reason
from daybook.sources.tables import SavedRows, path_exists, stage, written
from daybook.streaming.day_table import DayTable, day_key

OLDEST_FILE = "36500d"

# Rows of the store as a batch saves them, with a mark on those that are the latest state of their order and day.
SAVED = T.StructType([*schemas.TYPED_EVENTS.fields, T.StructField("latest", T.BooleanType())])


class IncrementalPublisher:
    """foreachBatch handler keeping the store, detail and mart current."""

    def __init__(self, spark: SparkSession, root: str, validated: bool = False, on_batch=None):
        self.spark = spark
        self.root = root
        self.validated = validated
        self.on_batch = on_batch
        self.store = DayTable(spark, os.path.join(root, "events"), schemas.TYPED_EVENTS, gathered=True)
        self.detail = DayTable(spark, os.path.join(root, "detail"), schemas.DETAIL, gathered=True)
        self.mart = DayTable(spark, os.path.join(root, "mart"), schemas.MART)
        self.quarantine_path = os.path.join(root, "quarantine")
        self.saved = SavedRows(spark, os.path.join(root, "batch"), SAVED)
        for t in (self.store, self.detail, self.mart):
            t.ensure()

    def start_from(self, detail: DataFrame | None = None, mart: DataFrame | None = None) -> "IncrementalPublisher":
        """Seed the detail and mart with already published rows."""
        if detail is not None:
            self.detail.overwrite(detail)
        if mart is not None:
            self.mart.overwrite(mart)
        return self

    def read_quarantine(self) -> DataFrame:
        schema = T.StructType(schemas.QUARANTINE.fields + [T.StructField("batch_id", T.LongType())])
        if not path_exists(self.spark, self.quarantine_path):
            return self.spark.createDataFrame([], schemas.QUARANTINE)
        return self.spark.read.schema(schema).parquet(self.quarantine_path).drop("batch_id")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.process(batch, batch_id)
        if self.on_batch is not None:
            self.on_batch(batch_id)

    def complete_batch(self) -> None:
        """Write the saved rows, if any, to all three tables."""
        due = self.saved.load()
        if due is None:
            return
        store_rows, keys = due
        detail_rows = store_rows.where("latest")
        mart_rows = stage(marts.daily_mart(detail_rows))
        if self.validated:
            try:
                checks.require_clean(checks.mart_violations(mart_rows))
            except checks.ConstraintViolation:
                self.saved.done()
                raise
        self.store.replace_days(store_rows, keys)
        self.detail.replace_days(detail_rows, keys)
        self.mart.replace_days(mart_rows, keys)
        self.saved.done()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.complete_batch()
        if self.validated:
            checked = stage(with_quarantine_reason(batch))
            (
                quarantined_events(checked).withColumn("batch_id", F.lit(batch_id).cast("long"))
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id").parquet(self.quarantine_path)
            )
            typed = valid_events(checked)
        else:
            typed = stage(normalize_events(batch))
        if typed.isEmpty():
            return
        days = {r[0] for r in typed.select(day_key()).distinct().collect()}
        stored = self.store.read()
        if not stored.isEmpty():
            days |= {r[0] for r in scope.copies_of(stored, typed).select(day_key()).distinct().collect()}
        keys = sorted(days)
        copies = self.store.read_days(keys).unionByName(typed)  # the previous winners of the batch's events are among them
        with written(scope.moved_events(copies), "moved_events") as moved:
            winners = dedup_events(scope.copies_of(copies, moved))
            self.saved.save(events_by_day(scope.unmoved_copies(copies, moved).unionByName(winners)), keys)
        self.complete_batch()


def stream_source(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw feed as a stream: a folder of Parquet files, or one file, read in file order.

    Every file is taken once, however old its file time is. By default Spark would skip files that are a week older
    than the newest one.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schemas.RAW_EVENTS).option("maxFileAge", OLDEST_FILE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.isFile(p):
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def run_until_caught_up(source: DataFrame, handler: IncrementalPublisher, checkpoint: str) -> None:
    """Process everything available now, in as many micro-batches as the source yields, then stop.

    Progress is checkpointed, so a later call continues where this one stopped.
    """
    query = (
        source.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
