"""Rows that a run or a batch publishes are put in order by day once, and written as they lie."""

import datetime as dt
import os

from pyspark.sql import functions as F

from daybook.operators import scope
from daybook.operators.typed_feed import normalize_events
from daybook.plans import daily_run
from daybook.sources.tables import DateTable
from daybook.streaming.day_table import DayTable
from daybook.streaming.incremental import IncrementalPublisher
from tests.fixtures import AFFECTED_DATES, EDGE_ROWS, PUBLISHED_ON_AFFECTED, RUN_DATE
from tests.helpers import assert_same_rows, raw_df


def shuffled_writes(monkeypatch, table) -> list[str]:
    """The folders that `table` writes with a shuffle of their own, from now on."""
    found, writer = [], table._writer

    def noted(self, df, gathered=False):
        if not gathered:
            found.append(os.path.basename(self.path))
        return writer(self, df, gathered)

    monkeypatch.setattr(table, "_writer", noted)
    return found


def test_daily_run_writes_the_detail_as_it_lies(spark, scratch, monkeypatch):
    tables = daily_run.RunTables.at(spark, *(os.path.join(scratch, t) for t in ("detail", "mart", "quarantine")))
    tables.detail.ensure(), tables.mart.ensure()
    found = shuffled_writes(monkeypatch, DateTable)
    daily_run.run_day(raw_df(spark, EDGE_ROWS), tables, RUN_DATE, validated=True)
    assert found == ["mart"]


def test_days_lie_together_with_the_same_rows(spark):
    typed = normalize_events(raw_df(spark, EDGE_ROWS))
    dates = spark.createDataFrame([(d,) for d in AFFECTED_DATES], "business_date date")
    assert_same_rows(scope.recompute_by_day(typed, dates), [tuple(r) for r in scope.recompute_detail(typed, dates).collect()])


def test_batch_writes_events_and_detail_as_they_lie(spark, scratch, monkeypatch):
    handler = IncrementalPublisher(spark, scratch)
    found = shuffled_writes(monkeypatch, DayTable)
    for i, half in enumerate((EDGE_ROWS[:6], EDGE_ROWS[6:])):
        handler.process(raw_df(spark, half), i)
    assert found == ["mart"] * 2
    published = handler.mart.read().where(F.col("business_date").isin(AFFECTED_DATES))
    assert_same_rows(published, PUBLISHED_ON_AFFECTED)
    assert handler.detail.read().where(F.col("business_date") == dt.date(2024, 3, 2)).isEmpty()
