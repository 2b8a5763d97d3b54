# Every value in these tests is made up for the test.
import datetime as dt

import pytest
from pyspark.sql import functions as F

from daybook.functions.money import money_total
from daybook.functions.parsing import normalized_status, parse_business_date, parse_ingested_at, utc_date
from daybook.functions.window import RunWindow

UTC = dt.timezone.utc


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2025-04-15", dt.date(2025, 4, 15)),
        ("  2025-04-15 ", dt.date(2025, 4, 15)),
        ("2024-02-29", dt.date(2024, 2, 29)),
        ("2025-02-30", None),
        ("2025-04-31", None),
        ("0000-00-00", None),
        ("2025-4-1", None),
        ("07/05/2025", None),
        ("", None),
        ("N/A", None),
        ("unknown", None),
        (None, None),
    ],
)
def test_business_date(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_business_date("t")).first()[0] == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2025-03-01 10:00:00", dt.datetime(2025, 3, 1, 10, 0, tzinfo=UTC)),
        ("2025-03-01T06:53:53.594860", dt.datetime(2025, 3, 1, 6, 53, 53, 594860, tzinfo=UTC)),
        ("2025-03-01T08:50:15Z", dt.datetime(2025, 3, 1, 8, 50, 15, tzinfo=UTC)),
        ("2025-03-01 10:00:00+03:00", dt.datetime(2025, 3, 1, 7, 0, tzinfo=UTC)),
        ("2025-03-01 10:00:00.5-02:30", dt.datetime(2025, 3, 1, 12, 30, 0, 500000, tzinfo=UTC)),
        ("2025-13-01 25:61:00", None),
        ("2025-02-30 10:00:00", None),
        ("2025-03-01 24:00:00", None),
        ("\t2025-03-01 10:00:00+03:00\x7f\n", dt.datetime(2025, 3, 1, 7, 0, tzinfo=UTC)),
        ("2025-03-01 10:00:00\u00a0", None),
        ("2025-03-01 10:00", None),
        ("yesterday", None),
        ("null", None),
        ("", None),
        (None, None),
    ],
)
def test_ingested_at_is_utc_whatever_the_session_zone(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        micros = df.select(F.unix_micros(parse_ingested_at("t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    want = None if expected is None else int(expected.timestamp() * 1_000_000)
    assert micros == want


def test_utc_date_and_window_edges(spark):
    df = spark.createDataFrame([("2025-04-15 23:59:59.999999",), ("2025-04-16 00:00:00",), ("2025-04-12 23:59:59",)], "t string")
    typed = df.select(parse_ingested_at("t").alias("ingested_at"))
    window = RunWindow.for_run("2025-04-15", 2)
    got = typed.select(utc_date("ingested_at").alias("d"), window.ingested_in().alias("hit")).collect()
    assert [(r.d, r.hit) for r in got] == [
        (dt.date(2025, 4, 15), True),
        (dt.date(2025, 4, 16), False),
        (dt.date(2025, 4, 12), False),
    ]
    assert window.days() == [dt.date(2025, 4, 13), dt.date(2025, 4, 14), dt.date(2025, 4, 15)]


def test_money_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1.005,), (-1.005,), (None,)], "a double")
    assert df.where("a > 0").agg(money_total("a")).first()[0] == 1.01
    assert df.where("a < 0").agg(money_total("a")).first()[0] == -1.01
    assert df.where("a is null").agg(money_total("a")).first()[0] is None


def test_infinite_amounts_give_infinite_totals(spark):
    inf = float("inf")
    df = spark.createDataFrame([("up", inf), ("up", 1.0), ("down", -inf), ("both", inf), ("both", -inf), ("none", None)], "k string, a double")
    totals = {r.k: r.t for r in df.groupBy("k").agg(money_total("a").alias("t")).collect()}
    assert totals == {"up": inf, "down": -inf, "both": None, "none": None}


def test_normalized_status(spark):
    df = spark.createDataFrame([(" Paid ",), ("cancelled ",), ("PENDING",), (None,), ("\x85paid\x85",)], "s string")
    assert [r[0] for r in df.select(normalized_status("s")).collect()] == ["paid", "cancelled", "pending", None, "paid"]


def test_plain_arrival_times_are_parsed_without_taking_them_apart(spark):
    same = ["2025-02-28 10:00:00.5", "2025-02-28T10:00:00.5", " 2025-02-28 10:00:00.5\t", "2025-02-28 10:00:00.5Z", "2025-02-28 13:00:00.5+03:00"]
    bad = ["2025-02-30 10:00:00", "2025-02-28 24:00:00", "2025-02-28 10:00", "2025-02-28 10:00:00\u00a0"]
    df = spark.createDataFrame([(t,) for t in same + bad], "t string").select(parse_ingested_at("t").alias("t"))
    usual = df._jdf.queryExecution().analyzed().toString().split(" WHEN ")[1]
    assert "regexp_extract" not in usual
    found = [r.t for r in df.collect()]
    assert len(set(found[: len(same)])) == 1 and found[0] is not None and found[len(same) :] == [None] * len(bad)
