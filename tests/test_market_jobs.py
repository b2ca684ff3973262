"""Split adjustment, backtest, session ranking and the stored tables read back as a whole."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from marketbars.operators import reports as rep
from marketbars.operators.indicators import split_adjusted
from marketbars.plans import indicators, landed, loading, model
from marketbars.schema import PROCESSED

DAY = lambda n: dt.date(2024, 1, n)


def test_split_halves_earlier_prices(spark):
    bars = [("A", DAY(1), 100.0, None, 10), ("A", DAY(2), 102.0, 100.0, 20), ("A", DAY(3), 51.0, 51.0, None),
            ("B", DAY(1), 100.0, 1.0, 5), ("B", DAY(2), 100.0, 110.0, 5), ("B", DAY(3), 90.0, 0.0, 5)]
    rows = [(s, d, c, c, c, c, prev, v) for s, d, c, prev, v in bars]
    df = spark.createDataFrame(rows, "Symbol string, Date date, Open double, High double, Low double, Close double, PrevClose double, Volume bigint")
    got = {(r.Symbol, r.Date.day): (r.AdjFactor, r.AdjClose, r.AdjVolume) for r in split_adjusted(df).collect()}
    assert got == {("A", 1): (0.5, 50.0, 20.0), ("A", 2): (0.5, 51.0, 40.0), ("A", 3): (1.0, 51.0, None),
                   ("B", 1): (1.0, 100.0, 5.0), ("B", 2): (1.0, 100.0, 5.0), ("B", 3): (1.0, 90.0, 5.0)}


def test_backtest_follows_the_capital(spark):
    series = spark.createDataFrame(
        [(s, DAY(d), 10.0, 1, r) for s, returns in {"A": [0.0, 10.0, -50.0, 20.0], "B": [0.0, 30.0, 10.0, None]}.items()
         for d, r in enumerate(returns, start=1)], "Symbol string, Date date, Close double, Volume bigint, DailyReturnPct double")
    picks = spark.createDataFrame(
        [(DAY(d), s, score, 1.0) for d in (1, 2, 3, 4) for s, score in (("A", 9.0), ("B", 8.0), ("none", 9.5))],
        "Date date, Stock string, Score double, PredictedReturn double")
    got = rep.backtest(picks, rep.with_next_return(series), n=2).orderBy("Date").collect()
    want = [(DAY(1), 1, 10.0, 20.0, 1.1, 1.2, 0.0), (DAY(2), 1, -50.0, -20.0, 0.55, 0.96, 50.0), (DAY(3), 1, 20.0, 20.0, 0.66, 1.152, 40.0)]
    assert [r[:2] for r in got] == [w[:2] for w in want]
    for r, w in zip(got, want):
        assert r[2:] == pytest.approx(w[2:])


def test_processed_folder_gives_the_clean_bars(spark, odd_dir):
    got = landed.read_processed_folder(spark, odd_dir).collect()
    rows = lambda found: Counter(str([r["FileName"], *[r[c] for c in PROCESSED]]) for r in found)
    assert rows(got) == rows(landed.clean_daily_files(spark, odd_dir).collect())
    assert sorted(r.Position for r in got) == list(range(1, len(got) + 1))
    last = lambda v: (v is None, v if v is not None else "")
    order = [(last(r.Symbol), r.Date is None, str(r.Date), r.FileName, r.LineNo) for r in sorted(got, key=lambda r: r.Position)]
    assert order == sorted(order)


def test_whole_indicator_table_after_a_refresh(spark, small_dir):
    table = loading.indicator_table_partitions(spark, small_dir)
    changed = loading.refresh_indicators_after_late_files(spark, small_dir)
    keys = lambda df: Counter((r.Symbol, r.Date) for r in df.select("Symbol", "Date").collect())
    assert keys(table.filter("Refreshed")) == keys(changed)
    before = indicators.compute_indicators(spark, small_dir)
    kept = table.filter("NOT Refreshed").drop("Refreshed")
    assert kept.count() and kept.exceptAll(before).isEmpty()


def test_every_share_of_the_newest_session_is_ranked(spark, small_dir):
    got = model.rank_next_session(spark, small_dir).orderBy("Rank").collect()
    history = loading.append_history(spark, small_dir)
    newest = max(r.Date for r in history.select("Date").distinct().collect() if r.Date)
    assert {r.Date for r in got} == {newest}
    assert [r.Rank for r in got] == list(range(1, len(got) + 1))
    assert [(-r.Score, r.Stock) for r in got] == sorted((-r.Score, r.Stock) for r in got)
    expected = [r.ExpectedReturn for r in got]
    assert None not in expected and expected == sorted(expected, reverse=True)
    assert {r.Stock for r in got} <= {r.Symbol for r in history.filter(history.Date == newest).collect()}
