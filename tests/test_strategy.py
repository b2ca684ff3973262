"""Crossover rules, correlated stocks and the monthly retrained model, against plain computations."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketbars.operators import correlation
from marketbars.operators import model as m
from marketbars.operators import walk_forward as wf
from marketbars.operators.correlation import most_correlated
from marketbars.operators.crossover import crossover_results

DAY = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)


def _walk(seed: int, symbols: int, days: int) -> list[tuple]:
    draw, rows = random.Random(seed), []
    for s in range(symbols):
        price = draw.choice([1.0, 100.0, 9000.0])
        for d in range(draw.randrange(1, days)):
            change = None if draw.random() < 0.05 else draw.choice([0.0, round(draw.gauss(0, 2), 2)])
            price *= 1 + (change or 0) / 100
            if draw.random() < 0.9:
                rows.append((f"S{s}", DAY(d), price, change))
    return rows


def _traded(rows: list[tuple], fast: int, slow: int) -> tuple:
    """One rule, bar by bar."""
    trades, held_bars = [], 0
    for symbol in {r[0] for r in rows}:
        bars, growth = sorted(r for r in rows if r[0] == symbol), None
        for i in range(len(bars)):
            mean = lambda n: sum(b[2] for b in bars[i + 1 - n:i + 1]) / n
            if i + 1 < len(bars) and i + 1 >= slow and mean(fast) - mean(slow) > 1e-10 * mean(slow):
                growth = (growth or 1.0) * (1 + (bars[i + 1][3] or 0.0) / 100)
                held_bars += 1
            elif growth is not None:
                trades.append(100 * (growth - 1))
                growth = None
    return len(trades), sum(t > 1e-6 for t in trades), sum(trades) / len(trades) if trades else None, held_bars / len(trades) if trades else None


def test_crossover_rules_equal_a_bar_by_bar_run(spark):
    rows = _walk(1, 12, 90) + [("flat", DAY(d), 0.1, 0.0) for d in range(60)]
    bars = spark.createDataFrame(rows, "Symbol string, Date date, AdjClose double, DailyReturnPct double")
    got = {(r.Fast, r.Slow): tuple(r)[2:] for r in crossover_results(bars, [2, 5], [7, 20, 200]).collect()}
    assert len(got) == 6 and got[2, 200] == (0, 0, None, None)
    for (fast, slow), found in got.items():
        assert found == pytest.approx(_traded(rows, fast, slow))
    assert crossover_results(bars.limit(0), [2], [7]).collect() == [(2, 7, 0, 0, None, None)]


def _returns(seed: int, symbols: int) -> list[tuple]:
    draw = random.Random(seed)
    market = [draw.gauss(0, 1) for _ in range(60)]
    rows = [(f"S{s:02}", DAY(d), round(market[d] * (s % 4) + draw.gauss(0, 1), 2)) for s in range(symbols) for d in range(60) if draw.random() < 0.8]
    rows += [("twin", day, r) for s, day, r in rows if s == "S03"]
    # Constant throughout, constant but for a few early days, too short, and without any return.
    rows += [("still", DAY(d), 0.3) for d in range(60)] + [("calm", DAY(d), 5.0 if d < 3 else 0.1) for d in range(60)]
    return rows + [("short", DAY(d), float(d)) for d in range(5)] + [("none", DAY(d), None) for d in range(60)]


@pytest.mark.parametrize("block", [256, 4])
def test_correlated_stocks_equal_all_pairs(spark, block):
    rows = _returns(2, 14)
    series = spark.createDataFrame(rows, "Symbol string, Date date, DailyReturnPct double")
    by_symbol = {}
    for s, day, r in rows:
        if r is not None:
            by_symbol.setdefault(s, {})[day] = r
    want = {}
    for s, own in by_symbol.items():
        found = []
        for p, other in by_symbol.items():
            days = sorted(own.keys() & other.keys())
            a, b = [own[d] for d in days], [other[d] for d in days]
            if p != s and len(days) >= 20 and min(a) < max(a) and min(b) < max(b):
                found.append((-round(np.corrcoef(a, b)[0, 1], 9), p, len(days)))
        want |= {(s, i): f for i, f in enumerate(sorted(found)[:5], start=1)}
    got = {(r.Symbol, r.Rank): r for r in most_correlated(series, 5, 20, block).collect()}
    assert got.keys() == want.keys()
    for key, (negative, peer, days) in want.items():
        assert (got[key].Peer, got[key].Days) == (peer, days) and got[key].Correlation == pytest.approx(-negative, abs=2e-9)
    assert most_correlated(series.limit(0)).isEmpty()


def test_blocks_of_stocks_stay_few():
    assert correlation.stocks_per_block(1_000, 365) == correlation.SLICE
    # every return travels once per block
    assert 240_000 / correlation.stocks_per_block(240_000, 365) <= correlation.BLOCKS


def test_best_peers_do_not_depend_on_slices(monkeypatch):
    by_symbol = {}
    for s, day, r in _returns(5, 14):
        if r is not None:
            by_symbol.setdefault(s, []).append((day.toordinal(), r))
    stocks = pd.DataFrame([(s, [d for d, _ in sorted(v)], [r for _, r in sorted(v)]) for s, v in by_symbol.items()], columns=["Symbol", "Days", "Returns"])
    order = ["Symbol", "Correlation", "Peer"]
    ranked = lambda: [correlation.best_peers(a, b, 3, 20).round(9).sort_values(order).reset_index(drop=True)
                      for a, b in ((stocks, None), (stocks[:9], stocks[9:]))]
    whole = ranked()
    monkeypatch.setattr(correlation, "SLICE", 4)
    for want, got in zip(whole, ranked()):
        pd.testing.assert_frame_equal(want, got)


def _feature_rows(spark, seed: int, days: int):
    draw, rows = random.Random(seed), []
    for d in range(days):
        for s in range(6):
            x = [draw.gauss(i, 1 + i) for i in range(len(m.FEATURES))]
            x[4] = 1.5  # constant
            label = None if d == days - 1 else 0.4 * x[0] - 0.2 * x[3] + draw.gauss(0, 0.5)
            rows.append((f"S{s}", DAY(d), *x, label, None if label is None else DAY(d + 1)))
    return spark.createDataFrame(rows, f"Symbol string, Date date, {', '.join(f'{f} double' for f in m.FEATURES)}, label double, label_date date")


def test_each_month_has_the_model_that_its_past_gives(spark):
    rows = _feature_rows(spark, 3, 75)
    models = wf.monthly_models(rows)
    assert sorted(r.Month for r in models.collect()) == [dt.date(2024, 2, 1), dt.date(2024, 3, 1)]
    got = {(r.Stock, r.Date): r.ExpectedReturn for r in wf.expected_returns(rows, models).collect()}
    assert len(got) == 6 * 44
    for month, after in ((dt.date(2024, 2, 1), dt.date(2024, 3, 1)), (dt.date(2024, 3, 1), dt.date(2024, 4, 1))):
        fitted = m.fit(rows.filter(F.col("label_date") < F.lit(month)))
        for r in fitted.transform(rows.filter((F.col("Date") >= F.lit(month)) & (F.col("Date") < F.lit(after)))).collect():
            assert got[r.Symbol, r.Date] == pytest.approx(r.prediction, abs=1e-4)


def test_capital_follows_the_chosen_stocks(spark):
    rows = [(DAY(0), "A", 2.0, 10.0), (DAY(0), "B", 2.0, 20.0), (DAY(0), "C", 1.0, -30.0),
            (DAY(1), "A", 1.0, None), (DAY(1), "B", 0.5, 4.0), (DAY(2), "C", 1.0, -50.0)]
    got = wf.follow_capital(spark.createDataFrame(rows, "Date date, Stock string, ExpectedReturn double, ActualReturn double"), 1).orderBy("Date").collect()
    assert [(r.Date, r.Rank, r.Stock) for r in got] == [(DAY(0), 1, "A"), (DAY(1), 1, "A"), (DAY(2), 1, "C")]
    assert [r.Equity for r in got] == pytest.approx([1.1, 1.1, 0.55])
    assert [r.MarketEquity for r in got] == pytest.approx([1.0, 1.04, 0.52])


def test_no_rows_to_learn_from_give_no_model(spark):
    rows = _feature_rows(spark, 4, 5)
    assert wf.monthly_models(rows).isEmpty() and wf.monthly_models(rows.limit(0)).isEmpty()
