"""Audits of the raw feed: what arrives late, twice, moved or unusable.

These read the feed as delivered (or typed by normalize_events) and report
per column, per event, per spelling or per landing file. Each is one or two
aggregations with map-side partials; none collects rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.parsing import normalized_status, parse_business_date, parse_ingested_at, utc_date
from daybook.schemas import EVENT_COLUMNS

CONTENT_COLUMNS = ("order_id", "customer_id", "status", "amount", "business_date")


def lag_days(typed: DataFrame) -> Column:
    """Whole days from the business date to the UTC arrival date (negative if early)."""
    return F.datediff(utc_date(F.col("ingested_at")), F.col("business_date"))


def raw_null_profile(raw: DataFrame) -> DataFrame:
    """Per raw column: NULL values and present values that typing turns into NULL."""
    unparsable = {
        "amount": F.isnan("amount"),
        "business_date": F.col("business_date").isNotNull() & parse_business_date("business_date").isNull(),
        "ingested_at": F.col("ingested_at").isNotNull() & parse_ingested_at("ingested_at").isNull(),
    }
    aggs = []
    for c in EVENT_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
        bad = unparsable.get(c)
        aggs.append((F.count_if(bad) if bad is not None else F.lit(0).cast("long")).alias(f"{c}__unparsable"))
    wide = raw.agg(*aggs)
    pairs = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__nulls").alias("nulls"), F.col(f"{c}__unparsable").alias("unparsable"))
        for c in EVENT_COLUMNS
    ]
    return wide.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")


def duplicate_deliveries(raw: DataFrame) -> DataFrame:
    """Events delivered more than once: copies, distinct contents, arrival span."""
    content = F.struct(*[F.col(c) for c in CONTENT_COLUMNS])
    ts = parse_ingested_at("ingested_at")
    return (
        raw.where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(content).alias("versions"),
            F.min(ts).alias("first_ingested_at"),
            F.max(ts).alias("last_ingested_at"),
        )
        .where(F.col("copies") > 1)
    )


def repeated_rows(raw: DataFrame) -> DataFrame:
    """Rows delivered more than once with identical contents in every column.

    Most rows come once. Counting short hashes sorts them out, so that only the few others are kept whole in memory to be compared.
    """
    rows = raw.withColumn("_hash", F.xxhash64(*EVENT_COLUMNS))
    again = rows.groupBy("_hash").agg(F.count(F.lit(1)).alias("_times")).where(F.col("_times") > 1).select("_hash")
    likely = rows.join(again.hint("shuffle_hash"), "_hash", "left_semi")  # which need not sort the rows
    return likely.groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)


def conflicting_resends(typed: DataFrame) -> DataFrame:
    """Events whose newest copies tie on arrival time but disagree in content.

    Copies are first grouped per (event, arrival time); only the newest
    group of each event is kept, and it conflicts if it holds more than one
    content.
    """
    content = F.struct(*[F.col(c) for c in CONTENT_COLUMNS + ("source_file",)])
    per_time = (
        typed.where(F.col("event_id").isNotNull() & F.col("ingested_at").isNotNull())
        .groupBy("event_id", "ingested_at")
        .agg(F.count_distinct(content).alias("versions"))
    )
    newest = per_time.groupBy("event_id").agg(F.max_by(F.struct("ingested_at", "versions"), "ingested_at").alias("n"))
    return newest.select("event_id", "n.ingested_at", "n.versions").where(F.col("versions") > 1)


def moved_events(typed: DataFrame) -> DataFrame:
    """Events whose copies carry different business dates, and the date of the winning copy.

    The winner is taken in the same aggregation as the dates: the largest
    (arrival time, tie-break columns) struct, NULL smallest, which is the
    copy dedup_events keeps.
    """
    winner = F.max(
        F.struct("ingested_at", "order_id", "customer_id", "status", "amount", "business_date", "source_file")
    )
    return (
        typed.where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(
            F.count_distinct("business_date").alias("dates"),
            F.min("business_date").alias("first_date"),
            F.max("business_date").alias("last_date"),
            winner.getField("business_date").alias("winner_date"),
        )
        .where(F.col("dates") > 1)
    )


def arrival_lag_profile(typed: DataFrame) -> DataFrame:
    """Deliveries per whole-day lag between business date and UTC arrival date."""
    known = typed.where(F.col("business_date").isNotNull() & F.col("ingested_at").isNotNull())
    return known.groupBy(lag_days(known).cast("int").alias("lag_days")).agg(F.count(F.lit(1)).alias("deliveries"))


def lookback_coverage(events: DataFrame, max_lookback: int = 14) -> DataFrame:
    """Share of events a run with each lookback 0..max_lookback catches on their own date.

    One pass: a conditional count per lookback, then unpivoted.
    """
    known = events.where(F.col("business_date").isNotNull() & F.col("ingested_at").isNotNull())
    lag = lag_days(known)
    counts = known.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(lag <= n).alias(f"c{n}") for n in range(max_lookback + 1)],
    )
    rows = [
        F.struct(F.lit(n).alias("lookback_days"), F.col(f"c{n}").alias("covered"), F.col("total").alias("total"))
        for n in range(max_lookback + 1)
    ]
    out = counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    share = F.when(F.col("total") > 0, F.col("covered") / F.col("total"))
    return out.withColumn("share", share)


def beyond_lookback_events(events: DataFrame, lookback_days: int = 2) -> DataFrame:
    """Per business date: events, and those arriving more than `lookback_days` late."""
    known = events.where(F.col("business_date").isNotNull() & F.col("ingested_at").isNotNull())
    return known.groupBy("business_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(lag_days(known) > lookback_days).alias("late_events"),
    )


def status_variants(raw: DataFrame) -> DataFrame:
    """Every stored status spelling with its row count and trimmed lower-case form."""
    return raw.groupBy("status").agg(F.count(F.lit(1)).alias("rows")).select(
        "status", normalized_status("status").alias("normalized"), "rows"
    )


def source_file_profile(raw: DataFrame) -> DataFrame:
    """Per landing file: rows, distinct events, arrival span, rows with unusable date or time."""
    ts = parse_ingested_at("ingested_at")
    bad = parse_business_date("business_date").isNull() | ts.isNull()
    return raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("event_id").alias("events"),
        F.min(ts).alias("first_ingested_at"),
        F.max(ts).alias("last_ingested_at"),
        F.count_if(bad).alias("bad_rows"),
    )


def approx_key_cardinality(raw: DataFrame, columns=("event_id", "order_id", "customer_id"), rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL values per id column, and the exact row count, in one pass.

    HyperLogLog++ sketches merge map-side, so the shuffle carries one sketch
    per task whatever the feed size.
    """
    wide = raw.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.approx_count_distinct(c, rsd).alias(c) for c in columns],
    )
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("approx_distinct"), F.col("_rows").alias("rows")) for c in columns]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
