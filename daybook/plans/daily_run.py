"""The daily window run: recompute every affected date and republish it.

A run for run date D and lookback N:

1. types the feed (strict) or splits it into valid rows and a quarantine
   (validated);
2. scans rows whose business date or UTC arrival date is in [D - N, D] and
   stops, writing nothing, if there are none;
3. finds the affected dates: the window's dates plus the business date of
   every copy of every event the scan read;
4. recomputes the detail on those dates from all copies of the events that
   land on them (only events that moved between orders or dates need to be
   looked up on other dates), stages it once, and builds the mart from it;
5. checks the rows to publish (no NULL column, no repeated key, no scanned
   event whose winning copy has no business date) and fails before any
   write if a rule is broken;
6. replaces exactly the affected dates in the detail table, then in the mart
   table; an affected date left without rows ends empty.

Because step 4 equals a full recompute on every date it touches, a rerun
changes nothing, a restart after a failure repairs partial writes, and runs
for several dates in any order leave the same tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import schemas
from daybook.functions.parsing import utc_date
from daybook.functions.window import RunWindow, as_date
from daybook.operators import checks, marts, scope
from daybook.operators.dedup import dedup_events
from daybook.operators.typed_feed import normalize_events, quarantined_events, valid_events, with_quarantine_reason
from daybook.sources.tables import DateTable, lit_dates, stage, written
from daybook.sources.workspace import new_workspace, remove_workspace

StepHook = Callable[[str], None]


@dataclass
class RunTables:
    """Where a run publishes: the detail and mart tables, and the quarantine for validated runs."""

    detail: DateTable
    mart: DateTable
    quarantine_path: str | None = None

    @classmethod
    def at(cls, spark: SparkSession, detail_path: str, mart_path: str, quarantine_path: str | None = None) -> "RunTables":
        return cls(
            DateTable(spark, detail_path, schemas.DETAIL),
            DateTable(spark, mart_path, schemas.MART),
            quarantine_path,
        )


@dataclass
class RunResult:
    window: RunWindow
    outcome: str  # 'published', 'empty' or 'rejected'
    affected_dates: list[dt.date] = field(default_factory=list)
    violations: dict[str, int] = field(default_factory=dict)
    quarantined: int | None = None  # rows in the quarantine, if this run wrote it


class RunRejected(checks.ConstraintViolation):
    """The run's rows break the publish rules; no table was changed."""


def _step(hook: StepHook | None, name: str) -> None:
    if hook is not None:
        hook(name)


def orphaned_winners(typed: DataFrame, scan: DataFrame) -> DataFrame:
    """Scanned events whose winning copy has no business date (they cannot be published)."""
    winners = dedup_events(scope.copies_of(typed, scan))
    return winners.where(F.col("business_date").isNull())


def write_quarantine(checked: DataFrame, path: str) -> int:
    """Replace the quarantine with every invalid row of the feed, as stored, with its reason; returns their number."""
    quarantined_events(checked).write.mode("overwrite").parquet(path)
    return checked.sparkSession.read.schema(quarantined_events(checked).schema).parquet(path).count()


@dataclass
class PreparedFeed:
    """The feed as the runs read it: typed rows (only valid ones when validated) and the checked rows.

    Rows of a kept clean events table come without checked rows: their quarantine is kept with that table.

    Leaving it as a context manager removes the staged copy.
    """

    typed: DataFrame
    checked: DataFrame | None
    validated: bool
    by_date: bool = False  # whether the rows lie in folders by business date
    path: str | None = None
    moved: DataFrame | None = None  # scope.moved_copies of the typed rows, if several runs share them
    results: tuple[DataFrame, DataFrame] | None = None  # detail, in folders by date, and mart of all dates that the runs affect

    def __enter__(self) -> "PreparedFeed":
        return self

    def __exit__(self, *failure) -> None:
        if self.path is not None:
            remove_workspace(self.typed.sparkSession, self.path)


def require_quarantine(feed: PreparedFeed, tables: RunTables) -> None:
    """Invalid rows take no part in a validated run, so it must have a place to keep them."""
    if feed.validated and feed.checked is not None and tables.quarantine_path is None:
        raise ValueError("a validated run needs a quarantine folder for invalid rows")


def prepare_feed(raw: DataFrame, validated: bool = True, staged: bool = True) -> PreparedFeed:
    """Type (and validate) the raw feed once for everything a run reads.

    With `staged`, the typed rows, with the failed check when validating, are
    written once as Parquet under the checkpoint directory, partitioned by
    business date, and read back: each row is parsed once, and the run's scans
    read typed columns and prune partitions instead of parsing the text in
    every pass. Each task writes the rows that it read, so nothing is shuffled,
    and only invalid rows keep their stored text.
    """
    checked = with_quarantine_reason(raw) if validated else normalize_events(raw)
    path = None
    if staged:
        spark = raw.sparkSession
        path = new_workspace(spark, "typed_feed")
        if validated:
            invalid = F.col("reason").isNotNull()
            checked = checked.withColumns({c: F.when(invalid, F.col(c)) for c in ("amount", "business_date", "ingested_at")})
        date_col = "typed_business_date" if validated else "business_date"
        checked.write.option("compression", "zstd").partitionBy(date_col).parquet(f"{path}/events")
        checked = spark.read.schema(checked.schema).parquet(f"{path}/events").select(*checked.columns)
    if validated:
        return PreparedFeed(valid_events(checked), checked, True, staged, path)
    return PreparedFeed(checked, None, False, staged, path)


def share_results(feed: PreparedFeed, window: RunWindow) -> PreparedFeed:
    """The staged feed with the detail and mart of every date that runs within `window` affect, computed once for all of them."""
    spark = feed.typed.sparkSession
    moved = stage(scope.moved_copies(feed.typed))
    dates = stage(scope.affected_dates(feed.typed, scope.lookback_scan(feed.typed, window, feed.by_date), window, moved))
    table = DateTable(spark, f"{feed.path}/detail", schemas.DETAIL)
    table.overwrite(scope.recompute_detail(feed.typed, dates))
    return replace(feed, moved=moved, results=(table.read(), stage(marts.daily_mart(table.read()))))


def run_window(
    feed: DataFrame | PreparedFeed,
    tables: RunTables,
    window: RunWindow,
    validated: bool = True,
    raise_on_reject: bool = False,
    on_step: StepHook | None = None,
    write_quarantine_rows: bool = True,
    idle_days: frozenset[dt.date] = frozenset(),
) -> RunResult:
    """Run the daily job for `window` over the feed and publish to `tables`.

    `feed` is the raw feed, or a PreparedFeed shared by several runs. Days of
    the window in `idle_days` are left as they are.
    """
    if not isinstance(feed, PreparedFeed):
        # A single run reads few columns in most of its passes, so parsing them again costs less than a copy of the feed.
        with prepare_feed(feed, validated, staged=False) as own:
            return run_window(own, tables, window, validated, raise_on_reject, on_step, write_quarantine_rows, idle_days)
    require_quarantine(feed, tables)
    validated = feed.validated
    typed, checked = feed.typed, feed.checked
    spark = typed.sparkSession

    scan = scope.lookback_scan(typed, window, split_axes=feed.by_date)
    read = stage(scan.select("event_id", "business_date"))
    if read.isEmpty():
        _step(on_step, "empty")
        return RunResult(window, "empty")

    def affected(moved: DataFrame) -> list[dt.date]:
        return sorted({r[0] for r in scope.affected_dates(typed, read, window, moved).collect()} - idle_days)

    if feed.results:
        dates = affected(feed.moved)
        detail, mart = (rows.where(F.col("business_date").isin(dates)) for rows in feed.results)
    else:
        with written(scope.moved_events(typed), "moved_events") as moved:
            copies = stage(scope.copies_of(typed, moved))
            dates = affected(copies.select("event_id", "business_date"))
            detail = stage(scope.recompute_by_day(typed, lit_dates(spark, dates), moved, copies))
        mart = stage(marts.daily_mart(detail))  # the check and the write see the same rows
    _step(on_step, "staged")

    found = checks.collect_violations(checks.mart_violations(mart))
    if not validated:
        found["null_winner_date"] = orphaned_winners(typed, scan).count()
    if any(found.values()):
        _step(on_step, "rejected")
        if raise_on_reject:
            raise RunRejected(found)
        return RunResult(window, "rejected", dates, found)

    quarantined = None
    if validated and checked is not None and write_quarantine_rows:
        quarantined = write_quarantine(checked, tables.quarantine_path)
        _step(on_step, "quarantine_written")
    tables.detail.ensure()
    tables.detail.replace_dates(detail, dates, gathered=True)
    _step(on_step, "detail_written")
    tables.mart.ensure()
    tables.mart.replace_dates(mart, dates)
    _step(on_step, "mart_written")
    return RunResult(window, "published", dates, found, quarantined)


def run_day(feed, tables: RunTables, run_date, lookback_days: int | None = 2, **kwargs) -> RunResult:
    return run_window(feed, tables, RunWindow.for_run(run_date, lookback_days), **kwargs)


def backfill(feed, tables: RunTables, first_run_date, last_run_date, lookback_days: int | None = 2, **kwargs) -> RunResult:
    """Backfill run dates first..last as one job.

    The windows of consecutive run dates cover [first - lookback, last]
    together, and each day's run republishes its affected dates from the
    whole feed, so one run over the spanning window leaves the same tables
    as the daily runs in order, with one scan and one write per table.
    A daily run that reads nothing writes nothing, so days that only such runs
    cover keep their stored rows. This holds for validated runs, which never
    reject; a strict backfill is rejected as a whole when any of its days would be.
    """
    if not isinstance(feed, PreparedFeed):
        with prepare_feed(feed, kwargs.get("validated", True)) as own:
            return backfill(own, tables, first_run_date, last_run_date, lookback_days, **kwargs)
    span = RunWindow.spanning(first_run_date, last_run_date, lookback_days)
    axes = F.explode(F.array("business_date", utc_date("ingested_at"))).alias("day")
    read = {r.day for r in scope.lookback_scan(feed.typed, span, split_axes=feed.by_date).select(axes).distinct().collect()}
    runs = [RunWindow.for_run(d, lookback_days).days() for d in RunWindow(as_date(first_run_date), as_date(last_run_date)).days()]
    covered = {day for days in runs if not read.isdisjoint(days) for day in days}
    return run_window(feed, tables, span, idle_days=frozenset(span.days()) - covered, **kwargs)


def run_days_in_order(
    raw: DataFrame, tables: RunTables, run_dates, lookback_days: int | None = 2, validated: bool = True, **kwargs
) -> list[RunResult]:
    """Catch up missed days the way a scheduler does: one run at a time, in date order.

    The feed is typed once and shared, and so are the rows it gives for the
    dates that the runs affect; each run checks and publishes those of its own
    dates. The quarantine, which every run would rewrite with the same rows, is
    written by the first run that publishes.
    """
    results = []
    days = sorted(as_date(d) for d in run_dates)
    if not days:
        return results
    quarantine_due = True
    with prepare_feed(raw, validated) as feed:
        feed = share_results(feed, RunWindow.spanning(days[0], days[-1], lookback_days))
        for day in days:
            result = run_day(feed, tables, day, lookback_days, write_quarantine_rows=quarantine_due, **kwargs)
            quarantine_due = quarantine_due and result.outcome != "published"
            results.append(result)
    return results
