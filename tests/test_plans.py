"""Physical-plan checks: the work stays in the JVM and shuffles stay few."""

import os

from daybook import schemas
from daybook.functions.window import RunWindow
from daybook.operators import marts, scope
from daybook.operators.dedup import consolidate, dedup_events
from daybook.operators.typed_feed import normalize_events, quarantined_events, with_quarantine_reason
from tests.fixtures import EDGE_ROWS
from tests.helpers import assert_same_rows, raw_df


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pipeline_has_no_python_and_limits_each_dedup(spark):
    typed = normalize_events(raw_df(spark, EDGE_ROWS))
    p = plan(marts.daily_mart(consolidate(typed)))
    assert "EvalPython" not in p and "PythonUDF" not in p
    assert p.count("WindowGroupLimit") == 4  # before and after each of the two shuffles
    assert "Expand" not in p
    assert p.count("Exchange hashpartitioning") == 4


def test_recompute_shuffles_the_events_once(spark, scratch):
    path = os.path.join(scratch, "typed")
    normalize_events(raw_df(spark, EDGE_ROWS)).write.parquet(path)
    typed = spark.read.schema(schemas.TYPED_EVENTS).parquet(path)
    p = plan(scope.recompute_detail(typed, typed.select("business_date").distinct().limit(3)))
    assert p.count("Exchange hashpartitioning(event_id") == 1
    assert "SortMergeJoin" not in p and p.count("WindowGroupLimit") == 4


def test_window_predicates_reach_the_parquet_scan(spark, scratch):
    path = os.path.join(scratch, "typed")
    normalize_events(raw_df(spark, EDGE_ROWS)).write.parquet(path)
    typed = spark.read.schema(schemas.TYPED_EVENTS).parquet(path)
    p = plan(scope.lookback_scan(typed, RunWindow.for_run("2024-03-10", 2)))
    pushed = [line for line in p.split("\n") if "PushedFilters" in line][0]
    assert "business_date" in pushed and "ingested_at" in pushed and "Or(" in pushed
    read_schema = plan(dedup_events(typed).select("event_id"))
    assert "EvalPython" not in read_schema


def test_column_pruning_on_raw_scan(spark, data_root):
    from daybook.sources.feed import read_raw_events

    raw = read_raw_events(spark, os.path.join(data_root, "sf0.001", "order_events.parquet"))
    p = plan(raw.groupBy("status").count())
    schema_line = [line for line in p.split("\n") if "ReadSchema" in line][0]
    assert "struct<status:string>" in schema_line


def test_staged_run_scan_prunes_dates_and_pushes_arrival_range(spark):
    from daybook.plans.daily_run import prepare_feed

    feed = prepare_feed(raw_df(spark, EDGE_ROWS), validated=True)
    scan = scope.lookback_scan(feed.typed, RunWindow.for_run("2024-03-10", 2), split_axes=True)
    p = plan(scan)
    assert "PartitionFilters: [isnotnull(typed_business_date" in p
    assert "GreaterThanOrEqual(typed_ingested_at" in p
    assert scan.count() == 8  # the nine rows of the window minus event 10, which has no amount


def test_staged_feed_keeps_text_of_invalid_rows_only(spark):
    from daybook.plans.daily_run import prepare_feed

    raw = raw_df(spark, EDGE_ROWS)
    with prepare_feed(raw, validated=True) as feed:
        assert feed.checked.where("reason IS NULL AND (ingested_at IS NOT NULL OR amount IS NOT NULL)").count() == 0
        assert_same_rows(quarantined_events(feed.checked), [tuple(r) for r in quarantined_events(with_quarantine_reason(raw)).collect()])


def test_runs_in_order_compute_the_detail_once(spark, scratch, monkeypatch):
    from daybook.plans import daily_run

    calls = []
    compute = scope.recompute_detail
    monkeypatch.setattr(scope, "recompute_detail", lambda *a: calls.append(a) or compute(*a))
    tables = daily_run.RunTables.at(spark, *(os.path.join(scratch, t) for t in ("detail", "mart", "quarantine")))
    done = daily_run.run_days_in_order(raw_df(spark, EDGE_ROWS), tables, ["2024-03-11", "2024-03-10"])
    assert [r.outcome for r in done] == ["published"] * 2 and len(calls) == 1
