"""The clean events table: validated, typed events, kept current as files land.

Daily runs that read it neither type nor check the feed again. Structured Streaming's file source remembers
which files were taken. Each batch of new files fills partitions of its own, so a batch that was stopped and
is run again replaces what it wrote, and no row is lost or repeated.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook import schemas
from daybook.operators import checks, marts, scope
from daybook.operators.typed_feed import quarantined_events, valid_events, with_quarantine_reason
from daybook.plans.daily_run import PreparedFeed, RunTables
from daybook.sources.tables import DateTable, lit_dates, path_exists, stage
from daybook.streaming.incremental import run_until_caught_up, stream_source

BATCH = T.StructField("batch", T.LongType())


class CleanEvents:
    """The clean events, their quarantine and the record of taken files, all in the folder `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.table = DateTable(spark, os.path.join(root, "clean_events"), T.StructType([*schemas.TYPED_EVENTS.fields, BATCH]), within=("batch",))
        self.quarantine_path = os.path.join(root, "quarantine")
        self.progress = os.path.join(root, "taken_files")
        self.table.ensure()

    def take_new_files(self, landing: str, files_per_batch: int | None = None) -> None:
        """Type and check the rows of files in `landing` that no earlier call took; without any, nothing is written."""
        run_until_caught_up(stream_source(self.spark, landing, files_per_batch), self.take_batch, self.progress)

    def take_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Add one micro-batch of raw rows; taking the same batch again replaces it."""
        self.table.ensure()  # a stopped withdrawal would otherwise delete what this batch adds
        checked, batch = with_quarantine_reason(rows), F.lit(batch_id).cast("long")
        self.table.replace_partitions(valid_events(checked).withColumn("batch", batch))
        quarantined_events(checked).withColumn("batch", batch).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(self.quarantine_path)

    def read(self) -> DataFrame:
        return self.table.ensure().read().select(*schemas.EVENT_COLUMNS)

    def read_quarantine(self) -> DataFrame:
        """Every invalid row taken so far, as delivered, with the reason."""
        if not path_exists(self.spark, self.quarantine_path):
            return self.spark.createDataFrame([], schemas.QUARANTINE)
        stored = T.StructType([*schemas.QUARANTINE.fields, BATCH])
        return self.spark.read.schema(stored).parquet(self.quarantine_path).drop("batch")

    def feed(self) -> PreparedFeed:
        """The clean events as daily runs, backfills and queue replays read them."""
        return PreparedFeed(self.read(), None, validated=True, by_date=True)

    def withdraw_files(self, prefix: str, tables: RunTables) -> list[dt.date]:
        """Take out the rows whose source_file starts with `prefix`, and republish every date they touched.

        The published tables come first and the clean events last, so a stopped withdrawal can be run again.
        Returns the republished dates; none if no row matches.
        """
        events = self.table.ensure().read()
        matches = F.coalesce(F.col("source_file").startswith(prefix), F.lit(False))
        gone = events.where(matches)
        own_dates = [r[0] for r in gone.select("business_date").distinct().collect()]
        if not own_dates:
            return []
        dates = sorted(r[0] for r in scope.copies_of(events, gone).select("business_date").distinct().collect())
        remaining = events.where(~matches)
        detail = stage(scope.recompute_detail(remaining.select(*schemas.EVENT_COLUMNS), lit_dates(self.spark, dates)))
        mart = marts.daily_mart(detail)
        checks.require_clean(checks.mart_violations(mart))
        for table, rows in ((tables.detail, detail), (tables.mart, mart)):
            table.ensure()
            table.replace_dates(rows, dates)
        self.table.swap_dates(scope.on_dates(remaining, lit_dates(self.spark, own_dates)), own_dates)
        return dates
