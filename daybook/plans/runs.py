"""Run requests: effective runs, per-window metrics, and replay of a run queue.

The run queue is control data (a few requests per day), so its ordered list
is read on the driver to schedule runs. Everything computed per window runs
as one distributed job over all windows: each typed row carries the numbers of
the windows containing its business date or arrival date, so it is shuffled
once, however many windows read it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from daybook.functions.parsing import utc_date
from daybook.functions.window import DEFAULT_LOOKBACK_DAYS, RunWindow
from daybook.operators import checks, marts, scope
from daybook.operators.dedup import event_order, latest_per_key, state_order
from daybook.operators.reconcile import window_vs_full_diff
from daybook.plans.daily_run import PreparedFeed, RunResult, RunTables, prepare_feed, require_quarantine, write_quarantine
from daybook.sources.tables import lit_dates, stage

WINDOW_KEY = ("run_date", "lookback_days")

# Windows that one number can hold as bits.
BITS = 64


def effective_lookback(col: str = "lookback_days") -> F.Column:
    return F.coalesce(F.col(col), F.lit(DEFAULT_LOOKBACK_DAYS)).cast("int")


def run_plan(runs: DataFrame) -> DataFrame:
    """One row per run_id: run date and lookback of its highest attempt, window bounds, attempts, last queue time."""
    latest = F.max(F.struct("attempt", "run_date", "lookback_days"))
    g = runs.groupBy("run_id").agg(
        latest.alias("last"),
        F.count_distinct("attempt").alias("attempts"),
        F.max("queued_at").alias("last_queued_at"),
    )
    lookback = effective_lookback("last.lookback_days")
    return g.select(
        "run_id",
        F.col("last.run_date").alias("run_date"),
        lookback.alias("lookback_days"),
        F.date_sub(F.col("last.run_date"), lookback).alias("window_start"),
        F.col("last.run_date").alias("window_end"),
        "attempts",
        "last_queued_at",
    )


def request_windows(runs: DataFrame) -> DataFrame:
    """Distinct requested windows (run_date, lookback_days) with their bounds; NULL lookback is the default."""
    w = runs.where(F.col("run_date").isNotNull()).select("run_date", effective_lookback().alias("lookback_days")).distinct()
    return w.withColumns({"window_start": F.date_sub("run_date", F.col("lookback_days")), "window_end": F.col("run_date")})


def numbered(windows: DataFrame) -> DataFrame:
    """The windows with a number each, from 1, in the column `window`."""
    return windows.withColumn("window", F.row_number().over(Window.orderBy(*WINDOW_KEY)))


def read_by_windows(typed: DataFrame, windows: DataFrame) -> DataFrame:
    """Every typed row once, with the sorted numbers of the windows whose scan reads it in the array `windows`."""
    days = windows.select("window", F.explode(F.sequence("window_start", "window_end")).alias("day"))
    sets = days.groupBy("day").agg(F.collect_list("window").alias("set"))
    by_business = F.broadcast(sets.select(F.col("day").alias("_business"), F.col("set").alias("_by_business")))
    by_arrival = F.broadcast(sets.select(F.col("day").alias("_arrival"), F.col("set").alias("_by_arrival")))
    found = typed.join(by_business, typed["business_date"] == F.col("_business"), "left").join(
        by_arrival, utc_date(typed["ingested_at"]) == F.col("_arrival"), "left"
    )
    none = F.array().cast("array<int>")
    both = F.array_sort(F.array_union(F.coalesce("_by_business", none), F.coalesce("_by_arrival", none)))
    return found.select(*typed.columns, both.alias("windows"))


def latest_by_window(rows: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of every key under `order`, for each window among the rows that it reads.

    A row stays once with all windows in which it is first, if the same windows read all rows of its key. Only the other
    keys are taken apart by window, after the shuffle.
    """
    group = Window.partitionBy(*keys)
    alike = F.min("windows").over(group) == F.max("windows").over(group)
    apart = F.when(alike, F.array("windows")).otherwise(F.transform("windows", lambda w: F.array(w)))
    parts = rows.withColumn("_parts", apart).withColumn("windows", F.explode("_parts")).drop("_parts")
    return latest_per_key(parts, [*keys, "windows"], order)


def affected_by_window(typed: DataFrame, read: DataFrame, windows: DataFrame) -> DataFrame:
    """(window, business_date) pairs: each window's days plus the dates of all copies of the events it read."""
    ids = read.select(F.col("event_id").alias("_id"), "windows")
    # Only events with several dates are searched for further copies; all others add the date that was read.
    copies = scope.moved_copies(typed)
    moved = copies.join(ids, copies["event_id"].eqNullSafe(ids["_id"])).select("windows", "business_date")
    dates = moved.unionByName(read.select("windows", "business_date").where(F.col("business_date").isNotNull())).distinct()
    own = windows.select("window", F.explode(F.sequence("window_start", "window_end")).alias("business_date"))
    pairs = dates.select(F.explode("windows").alias("window"), "business_date").unionByName(own).distinct()
    return pairs.join(F.broadcast(windows.select("window", *WINDOW_KEY)), "window").select(*WINDOW_KEY, "business_date")


def detail_by_window(read: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The events each window keeps, and the detail it builds from them alone; both with the array `windows`.

    Copies that differ in their source file only count as one event alike, so the file is not needed to choose between them.
    """
    kept = latest_by_window(read.withColumn("source_file", F.lit(None).cast("string")), ["event_id"], event_order())
    order = [F.col("ingested_at").desc_nulls_last(), F.col("event_id").desc_nulls_last()]
    return kept, latest_by_window(kept, ["order_id", "business_date"], order)


def marts_by_window(detail: DataFrame) -> DataFrame:
    """The mart of every window, from the detail that detail_by_window gives."""
    # An order counts once on each of its rows, so whether it has an id is all that the mart needs to know.
    has_id = F.when(F.col("order_id").isNotNull(), F.lit(1)).alias("order_id")
    rows = detail.select("windows", "business_date", "status", "customer_id", has_id, "amount")
    rows = rows.repartition("business_date", "status", "customer_id")  # before each row is repeated for its windows
    return marts.daily_mart(rows.withColumn("window", F.explode("windows")), by=["window"])


def run_drift(typed: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run id: how many mart rows would be stale had the run published only what its window read.

    The whole feed counts as one more window, number 0, so that its mart comes from the same pass.
    """
    windows = numbered(request_windows(runs))
    read = read_by_windows(typed, windows).withColumn("windows", F.concat(F.array(F.lit(0)), "windows"))
    found = stage(marts_by_window(detail_by_window(read)[1]))
    stale = window_vs_full_diff(found.where("window > 0"), found.where("window = 0").drop("window"), also=["window"])
    counts = stale.groupBy("window").agg(F.count(F.lit(1)).alias("stale_rows")).join(windows, "window").select(*WINDOW_KEY, "stale_rows")
    plan = run_plan(runs).select("run_id", *WINDOW_KEY)
    return plan.join(counts, list(WINDOW_KEY), "left").select("run_id", *WINDOW_KEY, F.coalesce("stale_rows", F.lit(0)).cast("long").alias("stale_rows"))


def marked_by_windows(typed: DataFrame, windows: DataFrame, sets: int) -> DataFrame:
    """Every typed row once, with the windows whose scan reads it as bits of the columns `read0`, `read1` and so on, `sets` in all."""
    names = [f"read{k}" for k in range(sets)]
    days = windows.select("set", "bit", F.explode(F.sequence("window_start", "window_end")).alias("day"))
    bits = days.groupBy("day").agg(*[F.bit_or(F.when(F.col("set") == k, F.col("bit")).otherwise(0)).alias(n) for k, n in enumerate(names)])
    by_business = F.broadcast(bits.select(F.col("day").alias("_business"), *[F.col(n).alias(f"_business_{n}") for n in names]))
    by_arrival = F.broadcast(bits.select(F.col("day").alias("_arrival"), *[F.col(n).alias(f"_arrival_{n}") for n in names]))
    found = typed.join(by_business, typed["business_date"] == F.col("_business"), "left").join(
        by_arrival, utc_date(typed["ingested_at"]) == F.col("_arrival"), "left"
    )
    both = [F.coalesce(f"_business_{n}", F.lit(0)).bitwiseOR(F.coalesce(f"_arrival_{n}", F.lit(0))).alias(n) for n in names]
    return found.select(*typed.columns, *both)


def first_in(name: str, k: int, order: WindowSpec) -> Column:
    """The windows of a row, as bits of the column `name` and k, in which no row before it under `order` is found."""
    before = F.bit_or(f"{name}{k}").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return F.col(f"{name}{k}").bitwiseAND(F.bitwise_not(F.coalesce(before, F.lit(0))))


def run_metrics(typed: DataFrame, runs: DataFrame) -> DataFrame:
    """Per requested window: rows read, events kept, detail rows, mart rows, affected dates.

    The windows are bits of a few numbers, so the copies of an event, and then the events of an order and day, are put in order once
    for all windows: a row is the newest in those of its windows that no newer row is in. The rows are shuffled once for each of
    the two steps, and every metric comes from the same pass.
    """
    number = F.col("window") - 1
    windows = numbered(request_windows(runs)).withColumns({
        "set": F.floor(number / BITS).cast("int"),
        "bit": F.expr(f"shiftleft(1L, (window - 1) % {BITS})"),
        "days": F.sequence("window_start", "window_end"),
    })
    sets = range(windows.count() // BITS + 1)
    # Copies that differ in their source file only count as one event alike, so the file is not needed to choose between them.
    rows = typed.drop("source_file").repartition("event_id").withColumn("source_file", F.lit(None).cast("string"))
    copies, states = Window.partitionBy("event_id").orderBy(*event_order()), Window.partitionBy("order_id", "business_date").orderBy(*state_order())
    whole = copies.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    reads = [f"read{k}" for k in sets]
    events = marked_by_windows(rows, windows, len(sets)).select(
        "event_id", "order_id", "business_date", "status", "ingested_at", *reads,
        *[first_in("read", k, copies).alias(f"kept{k}") for k in sets],
        *[F.bit_or(f"read{k}").over(whole).alias(f"event{k}") for k in sets],  # the windows that read any copy
    )
    marked = events.withColumns({f"latest{k}": first_in("kept", k, states) for k in sets})
    marks = {name: [f"{name}{k}" for k in sets] for name in ("read", "kept", "latest", "event")}
    alike = marked.groupBy("business_date", "status", *[c for columns in marks.values() for c in columns]).agg(F.count(F.lit(1)).alias("n"))

    def marked_in(name: str) -> Column:
        return F.get(F.array(*marks[name]), F.col("set")).bitwiseAND(F.col("bit")) != 0

    totals = {"rows_read": "read", "events_kept": "kept", "detail_rows": "latest"}
    cells = alike.join(F.broadcast(windows), marked_in("event")).groupBy("window", "days", "business_date", "status").agg(
        *[F.sum(F.when(marked_in(name), F.col("n")).otherwise(0)).alias(total) for total, name in totals.items()]
    )
    counts = cells.groupBy("window").agg(
        *[F.sum(total).alias(total) for total in totals],
        F.count_if(F.col("detail_rows") > 0).alias("mart_rows"),
        F.count_distinct(F.when(~F.array_contains("days", F.col("business_date")), F.col("business_date"))).alias("other_dates"),
    )
    out = windows.join(counts, "window", "left").withColumn("affected_dates", F.size("days") + F.coalesce("other_dates", F.lit(0)))
    metrics = [*totals, "mart_rows", "affected_dates"]
    return out.select(*WINDOW_KEY, *[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m) for m in metrics])


@dataclass(frozen=True)
class RunRequest:
    run_date: dt.date
    lookback_days: int


def queued_requests(runs: DataFrame) -> list[RunRequest]:
    """The run queue in queued order, retries and repeats included (control data, read on the driver)."""
    ordered = runs.where(F.col("run_date").isNotNull()).orderBy(
        F.col("queued_at").asc_nulls_last(), "run_id", "attempt"
    ).select("run_date", effective_lookback().alias("lookback_days"))
    return [RunRequest(r["run_date"], int(r["lookback_days"])) for r in ordered.collect()]


def replay_queue(
    raw: DataFrame,
    tables: RunTables,
    runs: DataFrame,
    feed: PreparedFeed | None = None,
    one_at_a_time: bool = False,
) -> list[RunResult]:
    """Replay the queued validated runs in queued order, retries included.

    Every run republishes each of its affected dates with the full-history
    recompute of the valid feed, which no other run changes; a run whose
    window reads nothing writes nothing. Replaying the queue therefore leaves
    the published rows on dates no non-empty run affects, and the recompute on
    every date some run affects. The feed is validated once, the affected
    dates of all requested windows come from one distributed pass, and the
    recomputed detail and mart are staged once for the union of those dates.

    By default the runs' writes are applied together: one replacement of the
    union of their dates per table, which leaves the same tables as applying
    them in turn. With `one_at_a_time`, each run in queued order replaces its
    own dates in the detail table and then the mart table, as a scheduler
    would.
    """
    if feed is None:
        with prepare_feed(raw, validated=True) as own:
            return replay_queue(raw, tables, runs, own, one_at_a_time)
    require_quarantine(feed, tables)
    spark = feed.typed.sparkSession
    queue = queued_requests(runs)
    windows = numbered(request_windows(runs))
    read = read_by_windows(feed.typed, windows).where(F.size("windows") > 0)
    numbers = read.select("windows").distinct().select(F.explode("windows").alias("window")).distinct()
    read_something = F.broadcast(windows.join(numbers, "window", "left_semi").select(*WINDOW_KEY))
    affected: dict[tuple, list[dt.date]] = {}
    for r in affected_by_window(feed.typed, read, windows).join(read_something, list(WINDOW_KEY), "left_semi").collect():
        affected.setdefault((r["run_date"], r["lookback_days"]), []).append(r["business_date"])
    results = []
    for q in queue:
        window = RunWindow.for_run(q.run_date, q.lookback_days)
        dates = sorted(affected.get((q.run_date, q.lookback_days), []))
        results.append(RunResult(window, "published" if dates else "empty", dates))
    all_dates = sorted({d for ds in affected.values() for d in ds})
    if not all_dates:
        return results
    detail = stage(scope.recompute_detail(feed.typed, lit_dates(spark, all_dates)))
    mart = stage(marts.daily_mart(detail))
    checks.require_clean(checks.mart_violations(mart))
    if feed.checked is not None:
        write_quarantine(feed.checked, tables.quarantine_path)
    tables.detail.ensure()
    tables.mart.ensure()
    batches = [r.affected_dates for r in results if r.affected_dates] if one_at_a_time else [all_dates]
    for dates in batches:
        dates_df = F.broadcast(lit_dates(spark, dates))
        tables.detail.replace_dates(detail.join(dates_df, "business_date", "left_semi"), dates)
        tables.mart.replace_dates(mart.join(dates_df, "business_date", "left_semi"), dates)
    return results
