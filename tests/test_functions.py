"""Daily metrics, rounding, date parsing, file names and the ordinary-share filter."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketbars.functions.dates import (
    archive_name,
    daily_file_date,
    normal_file_name,
    parse_trade_date,
    status_line,
)
from marketbars.functions.metrics import with_daily_metrics
from marketbars.functions.numbers import parse_double, parse_whole, round2
from marketbars.operators.universe import candidate_sessions, filter_ordinary_shares, latest_session

METRIC_CASES = [
    # Open, High, Low, Close, PrevClose -> DailyReturnPct, DailyRange, RangePct, GapPct
    ((102.0, 110.0, 99.0, 105.0, 100.0), (5.0, 11.0, 10.78, 2.0)),
    ((48.0, 49.0, 44.0, 45.0, 50.0), (-10.0, 5.0, 10.42, -4.0)),
    ((20.0, 20.0, 20.0, 20.0, 20.0), (0.0, 0.0, 0.0, 0.0)),
    ((10.0, 12.0, 9.0, 11.0, 0.0), (None, 3.0, 30.0, None)),
    ((0.0, 12.0, 9.0, 11.0, 10.0), (10.0, 3.0, None, None)),
    ((10.0, 12.0, 9.0, None, 10.0), (None, 3.0, 30.0, 0.0)),
]


def test_daily_metrics_hand_cases(spark):
    df = spark.createDataFrame([c for c, _ in METRIC_CASES],
                               "Open double, High double, Low double, Close double, PrevClose double")
    got = [tuple(r) for r in with_daily_metrics(df).select("DailyReturnPct", "DailyRange", "RangePct", "GapPct").collect()]
    assert got == [e for _, e in METRIC_CASES]


def test_round_half_even_without_negative_zero(spark):
    df = spark.createDataFrame([(1.015,), (0.125,), (-0.001,), (2.675,), (None,)], "x double")
    got = [r[0] for r in df.select(round2(F.col("x"))).collect()]
    assert got[:3] == [1.01, 0.12, 0.0]
    assert str(got[2]) == "0.0"
    assert got[4] is None


@pytest.mark.parametrize("text,expected", [
    ("2026-07-02", dt.date(2026, 7, 2)), ("02-07-2026", dt.date(2026, 7, 2)),
    ("02-JUL-2026", dt.date(2026, 7, 2)), (" 02-Jul-2026", dt.date(2026, 7, 2)),
    ("2-7-2026 10:15", dt.date(2026, 7, 2)), ("2026-07-02 00:00:00", dt.date(2026, 7, 2)),
    ("31-02-2026", None), ("junk", None), ("", None),
])
def test_parse_trade_date(spark, text, expected):
    assert spark.createDataFrame([(text,)], "t string").select(parse_trade_date(F.col("t"))).first()[0] == expected


def test_numbers_from_cells(spark):
    df = spark.createDataFrame([(" 12.50 ",), ("1234.0",), ("12.5",), ("",), ("NaN",), ("1,2",), (None,)], "t string")
    rows = df.select(parse_double(F.col("t")), parse_whole(F.col("t"))).collect()
    assert [r[0] for r in rows] == [12.5, 1234.0, 12.5, None, None, None, None]
    assert [r[1] for r in rows] == [None, 1234, None, None, None, None, None]


def test_file_names(spark):
    names = ["2_7_2026.csv", "nse_2026-07-02.csv", "31_2_2024.csv", "bhav_backfill_2024H2.csv",
             "nse_2024-02-30.csv", "10_11_2024.csv"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    rows = df.select(normal_file_name(F.col("n")), daily_file_date(F.col("n"))).collect()
    assert [r[0] for r in rows] == ["nse_2026-07-02.csv", "nse_2026-07-02.csv", "31_2_2024.csv",
                                    "bhav_backfill_2024H2.csv", "nse_2024-02-30.csv", "nse_2024-11-10.csv"]
    assert [r[1] for r in rows] == [None, dt.date(2026, 7, 2), None, None, None, None]
    # the mapping is idempotent
    again = df.select(normal_file_name(normal_file_name(F.col("n")))).collect()
    assert [r[0] for r in again] == [r[0] for r in rows]


def test_status_line_is_ist_and_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.date(2026, 6, 19),)], "d date").select(
        "d", F.lit("2026-06-19 20:00:00").cast("timestamp").alias("ts"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        ts = df.first()["ts"]
        frame = spark.createDataFrame([(dt.date(2026, 6, 19), ts)], "d date, ts timestamp")
        expected = "Data Date: 19-Jun-2026 | Last Update: 20-Jun 01:30 (IST)"
        assert frame.select(status_line(F.col("d"), F.col("ts"))).first()[0] == expected
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert frame.select(status_line(F.col("d"), F.col("ts"))).first()[0] == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert spark.createDataFrame([(dt.date(2024, 6, 28),)], "d date").select(archive_name(F.col("d"))).first()[0] \
        == "BhavCopy_NSE_CM_0_0_0_20240628_F_0000.csv.zip"


def test_ordinary_share_filter(spark):
    rows = [
        ("EQ", "AAA", True), (" EQ\t", "BBB", True), ("E Q", "CCC", True), ("eq", "DDD", True),
        ("BE", "EEE", True), (None, "FFF", True),
        ("EQ", "ABCBEES", True), ("EQ", "xetf", True), ("EQ", "MARIGOLD", True),
        ("EQ", "ABCSILV", True), ("EQ", "A&B", True), ("EQ", None, True),
        (None, "NOSERIES", False),
    ]
    df = spark.createDataFrame(rows, "Series string, Symbol string, HasSeries boolean")
    kept = filter_ordinary_shares(df)
    assert sorted(str(r.Symbol) for r in kept.collect()) == sorted(["AAA", "BBB", "CCC", "ABCSILV", "A&B", "None", "NOSERIES"])
    assert sorted(map(str, filter_ordinary_shares(kept).collect())) == sorted(map(str, kept.collect()))


def test_lookback_and_latest_session(spark):
    monday = dt.date(2026, 7, 6)
    asof = spark.createDataFrame([(monday,), (dt.date(2026, 7, 10),)], "AsOf date")
    cands = candidate_sessions(asof).filter(F.col("AsOf") == F.lit(monday)).collect()
    assert sorted(r.Candidate for r in cands) == [dt.date(2026, 7, 2), dt.date(2026, 7, 3), monday]
    friday = spark.createDataFrame([(dt.date(2026, 7, 3),)], "Date date")
    got = latest_session(asof.filter(F.col("AsOf") == F.lit(monday)), friday).collect()
    assert [(r.AsOf, r.Session) for r in got] == [(monday, dt.date(2026, 7, 3))]
    wednesday = spark.createDataFrame([(dt.date(2026, 7, 1),)], "Date date")
    assert latest_session(asof.filter(F.col("AsOf") == F.lit(monday)), wednesday).count() == 0


def test_stored_dates_and_union(spark):
    from marketbars.functions.dates import parse_stored_date
    from marketbars.operators.history import union_days
    from marketbars.operators.universe import volume_snapshot

    df = spark.createDataFrame([("2024-07-02 00:00:00",)], "t string")
    assert df.select(parse_stored_date(F.col("t"))).first()[0] == dt.date(2024, 7, 2)
    a = spark.createDataFrame([("A", 1, 2.0)], "Symbol string, Volume long, Close double")
    b = spark.createDataFrame([("B", 3)], "Symbol string, Volume long")
    both = union_days([a, b, a])
    assert both.count() == 3 and volume_snapshot(both).columns == ["Symbol", "Volume", "Close"]
    assert sorted(str(r.Close) for r in both.collect()) == ["2.0", "2.0", "None"]
    with pytest.raises(ValueError):
        union_days([])


def test_long_quoted_cells_and_padded_values(spark):
    from marketbars.functions.csvtext import split_cells
    from marketbars.functions.dates import parse_trade_date
    from marketbars.functions.numbers import parse_double, parse_whole
    from marketbars.operators.universe import is_fund_symbol

    long = 'x,""' * 25_000
    row = spark.createDataFrame([(f'a,"{long}",b', "\t01-07-2024\t", "\t12.5 ", "\t7\t", "A.B", "AxB")],
                                "line string, day string, price string, volume string, s string, t string")
    out = row.select(split_cells(row.line), parse_trade_date(row.day).cast("string"), parse_double(row.price),
                     parse_whole(row.volume), is_fund_symbol(row.s, ["a.b"]), is_fund_symbol(row.t, ["a.b"])).first()
    assert out[0] == ["a", long.replace('""', '"'), "b"]
    assert tuple(out)[1:] == ("2024-07-01", 12.5, 7, True, False)
