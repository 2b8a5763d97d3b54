"""Repairing published tables. Every row is made up for the test."""

import os
from collections import Counter

from daybook.operators import marts
from daybook.operators.dedup import consolidate
from daybook.operators.typed_feed import valid_events, with_quarantine_reason
from daybook.plans.repair import repair_published
from tests.fixtures import EDGE_ROWS
from tests.helpers import raw_df
from tests.test_daily_run import make_tables


def by_date(df):
    found = {}
    for row in df.collect():
        found.setdefault(row.business_date, Counter())[tuple(row)] += 1
    return found


def files(path):
    return {os.path.join(folder, f) for folder, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_repair_rewrites_only_differing_dates(spark, scratch):
    events = valid_events(with_quarantine_reason(raw_df(spark, EDGE_ROWS)))
    tables = make_tables(spark, scratch)
    detail = consolidate(events)
    days = sorted(by_date(detail))
    # The stored detail repeats a row on the first day and lacks the last one; the mart of the fixture is stale.
    stored = detail.where(detail.business_date < days[-1]).unionByName(detail.where(detail.business_date == days[0]).limit(1))
    tables.detail.overwrite(stored)
    right = {"detail": by_date(detail), "mart": by_date(marts.daily_mart(detail))}
    before = {"detail": by_date(tables.detail.read()), "mart": by_date(tables.mart.read())}
    judged = {r[0] for r in events.select("business_date").distinct().collect()}
    wanted = {}
    for day in judged:
        counts = []
        for name in ("detail", "mart"):
            old, new = before[name].get(day, Counter()), right[name].get(day, Counter())
            counts += [(old - new).total(), (new - old).total()]
        if any(counts):
            wanted[day] = tuple(counts)
    kept = files(tables.detail.path)
    assert {r[0]: tuple(r)[1:] for r in repair_published(events, tables).collect()} == wanted
    same = {f for f in kept if not any(day.isoformat() in f for day in wanted)}
    assert same <= files(tables.detail.path)
    for name, table in (("detail", tables.detail), ("mart", tables.mart)):
        now = by_date(table.read())
        assert {d: now.get(d) for d in judged} == {d: right[name].get(d) for d in judged}
        assert {d: r for d, r in now.items() if d not in judged} == {d: r for d, r in before[name].items() if d not in judged}
    after = files(tables.detail.path) | files(tables.mart.path)
    assert repair_published(events, tables).count() == 0
    assert after == files(tables.detail.path) | files(tables.mart.path)
