"""Prediction scoring and performance measures against a plain-Python computation."""

from __future__ import annotations

import datetime as dt

import pytest

from marketbars.operators import reports as rep

D = dt.date


def _series(spark):
    rows = [("AAA", D(2024, 1, 1), 10.0, 100, 1.5), ("AAA", D(2024, 1, 2), 11.0, 200, -2.25),
            ("AAA", D(2024, 1, 5), 12.0, 300, None), ("AAA", D(2024, 1, 8), 12.0, 300, 0.0),
            ("BBB", D(2024, 1, 2), 5.0, 50, 3.0), ("BBB", D(2024, 1, 3), 6.0, 60, 4.5)]
    return spark.createDataFrame(rows, "Symbol string, Date date, Close double, Volume bigint, DailyReturnPct double")


def _predictions(spark):
    rows = [(D(2024, 1, 1), "AAA", 90.0, 1.0), (D(2024, 1, 1), "AAA", 90.0, 1.0),  # an exact repeat
            (D(2024, 1, 1), "BBB", 80.0, -1.0), (D(2024, 1, 1), "aaa", 95.0, 2.0),
            (D(2024, 1, 2), "AAA", None, 0.5), (D(2024, 1, 6), "AAA", 70.0, None),  # a Saturday
            (D(2024, 1, 2), "BBB", 60.0, 0.0), (D(2024, 1, 3), "BBB", 60.0, 1.0),
            (D(2024, 1, 1), "ZZZ", 50.0, 1.0)]
    return spark.createDataFrame(rows, "Date date, Stock string, Score double, PredictedReturn double")


EXPECTED = {
    (D(2024, 1, 1), "AAA", 90.0, 1.0): -2.25,
    (D(2024, 1, 1), "BBB", 80.0, -1.0): 3.0,
    (D(2024, 1, 1), "aaa", 95.0, 2.0): None,
    (D(2024, 1, 2), "AAA", None, 0.5): None,
    (D(2024, 1, 6), "AAA", 70.0, None): 0.0,
    (D(2024, 1, 2), "BBB", 60.0, 0.0): 4.5,
    (D(2024, 1, 3), "BBB", 60.0, 1.0): None,
    (D(2024, 1, 1), "ZZZ", 50.0, 1.0): None,
}


def test_next_bar_returns(spark):
    got = rep.prediction_results(_predictions(spark), _series(spark)).collect()
    assert len(got) == len(EXPECTED)
    for r in got:
        a = EXPECTED[(r.Date, r.Stock, r.YesterdayScore, r.PredictedReturn)]
        assert r.ActualReturn == a
        assert r.Result == (None if a is None else ("Win" if a > 0 else "Loss"))


def test_performance_measures(spark):
    results = rep.prediction_results(_predictions(spark), _series(spark))
    summary = {r.Metric: r.Value for r in rep.performance_summary(results).collect()}
    known = [(k, a) for k, a in EXPECTED.items() if a is not None]
    wins = sum(1 for _, a in known if a > 0)
    agree = sum(1 for k, a in known if k[3] is not None and (k[3] > 0) - (k[3] < 0) == (a > 0) - (a < 0))
    assert summary["Total Predictions"] == len(known) == 4
    assert summary["Successful Predictions"] == wins
    assert summary["Win Rate"] == pytest.approx(100.0 * wins / len(known))
    assert summary["Accuracy"] == pytest.approx(100.0 * agree / len(known))
    assert summary["Average Return"] == pytest.approx((3.0 + 4.5) / 2)
    assert summary["Average Loss"] == pytest.approx(-2.25)
    by_date = rep.performance_by_date(results).orderBy("Date").collect()
    totals = [r.TotalPredictions for r in by_date]
    assert totals == sorted(totals)
    last = by_date[-1]
    assert (last.Accuracy, last.WinRate, last.AverageReturn, last.AverageLoss) == (
        summary["Accuracy"], summary["Win Rate"], summary["Average Return"], summary["Average Loss"])


def test_empty_results_give_null_rates(spark):
    empty = spark.createDataFrame([], "Date date, Stock string, Score double, PredictedReturn double")
    summary = {r.Metric: r.Value for r in rep.performance_summary(rep.prediction_results(empty, _series(spark))).collect()}
    assert summary["Total Predictions"] == 0 and summary["Win Rate"] is None and summary["Accuracy"] is None


def test_recommendations_rank_and_bar(spark):
    recs = rep.recommendations(_predictions(spark), _series(spark), n=2).orderBy("Date", "Rank").collect()
    day1 = [(r.Rank, r.Stock, r.CMP) for r in recs if r.Date == D(2024, 1, 1)]
    assert day1 == [(1, "aaa", None), (2, "AAA", 10.0)]
    day2 = [(r.Rank, r.Stock) for r in recs if r.Date == D(2024, 1, 2)]
    assert day2 == [(1, "BBB"), (2, "AAA")]
