"""Shared test helpers: building raw rows and comparing results as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from daybook import schemas

ORDER_TABLES = ("order_events", "published_order_detail", "published_daily_mart", "scheduled_runs", "status_synonyms")


def raw_df(spark, rows):
    """Raw events from tuples in column order (event_id, order_id, customer_id, status, amount, business_date, ingested_at, source_file)."""
    return spark.createDataFrame(rows, schemas.RAW_EVENTS)


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, list):
        return tuple(map(norm, v))
    return v


def multiset(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def duckdb_rows(sql: str, data_dir: str, columns: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ORDER_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def assert_same_rows(df, expected_rows):
    got = multiset(tuple(r) for r in df.collect())
    want = multiset(expected_rows)
    assert got == want, f"only in result: {list((got - want).items())[:5]}; missing: {list((want - got).items())[:5]}"
