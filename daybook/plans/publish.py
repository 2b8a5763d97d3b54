"""Publishing operations on the date-partitioned tables.

Each rewrites only the dates its new rows touch. Rows computed from the
target itself are saved beside it before the target is overwritten, so no
write reads the files it replaces, and a stopped job loses no stored row.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import schemas
from daybook.operators import checks
from daybook.operators.dedup import latest_per_key
from daybook.operators.typed_feed import quarantined_events, valid_events, with_quarantine_reason
from daybook.sources.feed import read_raw_events
from daybook.sources.tables import DateTable, stage

MART_KEY = ("business_date", "status")
DETAIL_KEY = ("order_id", "business_date")


@dataclass
class ReplaceResult:
    accepted: bool
    violations: dict[str, int] = field(default_factory=dict)
    replaced_dates: list[dt.date] = field(default_factory=list)


def reload_raw(spark: SparkSession, feed_path: str, table_path: str) -> DataFrame:
    """Replace the raw events table with the delivered feed, read under the declared raw schema.

    Nothing is parsed, trimmed, deduplicated or dropped; a second run leaves one copy.
    """
    read_raw_events(spark, feed_path).write.mode("overwrite").parquet(table_path)
    return read_raw_events(spark, table_path)


def quarantine_feed(raw: DataFrame, clean: DateTable, quarantine_path: str) -> dict[str, int]:
    """Split the feed: valid typed rows to `clean`, failing rows (as stored, with reason) to the quarantine.

    Both outputs are replaced. Returns the row count of each, read from the written files.
    """
    checked = with_quarantine_reason(raw)
    clean.overwrite(valid_events(checked))
    quarantined_events(checked).write.mode("overwrite").parquet(quarantine_path)
    spark = raw.sparkSession
    return {
        "valid": clean.read().count(),
        "quarantined": spark.read.schema(schemas.QUARANTINE).parquet(quarantine_path).count(),
    }


def replace_window(table: DateTable, new_rows: DataFrame, start: dt.date, end: dt.date) -> ReplaceResult:
    """Delete the target's rows dated start..end, append all new rows, all or nothing.

    New rows dated outside the range are appended too. If the result would
    hold a NULL in any column or a repeated (business_date, status) key, the
    target is left exactly as it was.
    """
    table.ensure()
    spark = table.spark
    current = table.read()
    in_range = F.col("business_date").between(F.lit(start), F.lit(end))
    new_rows = stage(new_rows.select(*table.columns))
    result = current.where(~in_range | F.col("business_date").isNull()).unionByName(new_rows)
    found = checks.collect_violations(checks.mart_violations(result))
    if any(found.values()):
        return ReplaceResult(False, found)
    range_days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    new_days = {r[0] for r in new_rows.select("business_date").distinct().collect()}
    touched = sorted(set(range_days) | {d for d in new_days if d is not None})
    touched_df = spark.createDataFrame([(d,) for d in touched], "business_date date")
    table.swap_dates(result.join(F.broadcast(touched_df), "business_date", "left_semi"), touched)
    return ReplaceResult(True, found, touched)


def merge_mart(table: DateTable, new_rows: DataFrame) -> list[dt.date]:
    """Upsert mart rows by (business_date, status); stored keys without a new row keep their values."""
    table.ensure()
    new_rows = stage(new_rows.select(*table.columns))
    dates = sorted(r[0] for r in new_rows.select("business_date").distinct().collect())
    dates_df = F.broadcast(new_rows.select("business_date").distinct())
    kept = table.read().join(dates_df, "business_date", "left_semi").join(
        new_rows.select(*MART_KEY), list(MART_KEY), "left_anti"
    )
    table.swap_dates(kept.unionByName(new_rows), dates)
    return dates


def upsert_latest_state(table: DateTable, new_rows: DataFrame) -> list[dt.date]:
    """Merge latest states into the detail per (order_id, business_date), as a MERGE would.

    Stored rows whose key matches a new row compete with it: the later
    arrival wins, then the larger event_id, then the new row. Every other
    stored row is left as it is (a NULL key matches nothing). New rows must
    have non-NULL keys and one row per key. Only the dates the new rows carry
    are rewritten.
    """
    table.ensure()
    new_rows = stage(new_rows.select(*table.columns))
    dates = sorted(r[0] for r in new_rows.select("business_date").distinct().collect())
    dates_df = F.broadcast(new_rows.select("business_date").distinct())
    old = table.read().join(dates_df, "business_date", "left_semi")
    keys = new_rows.select(*DETAIL_KEY)
    untouched = old.join(keys, list(DETAIL_KEY), "left_anti")
    matched = old.join(keys, list(DETAIL_KEY), "left_semi")
    both = matched.withColumn("_new", F.lit(0)).unionByName(new_rows.withColumn("_new", F.lit(1)))
    order = [F.col("ingested_at").desc_nulls_last(), F.col("event_id").desc_nulls_last(), F.col("_new").desc()]
    table.swap_dates(latest_per_key(both, list(DETAIL_KEY), order).drop("_new").unionByName(untouched), dates)
    return dates
