"""Indicators against a plain-Python computation of their definitions."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from marketbars.operators import indicators as ind
from marketbars.schema import PROCESSED, PROCESSED_DDL


def _history(seed: int = 7):
    rng = random.Random(seed)
    rows = []
    start = dt.date(2020, 1, 1)
    for sym, n in (("AAA", 260), ("BBB", 30), ("CCC", 3)):
        price = 100.0
        for i in range(n):
            price = max(1.0, price + rng.uniform(-3, 3))
            close = round(price, 2)
            high = round(close + rng.uniform(0, 2), 2)
            low = round(close - rng.uniform(0, 2), 2)
            vol = rng.randint(0, 5000)
            rows.append([start + dt.timedelta(days=i), sym, "X", close, high, low, close, close, None, None, None,
                         None, vol, 1.0, 1])
    # odd rows: an exact repeat, a conflicting version, a null close, a null high, a null volume
    rows.append(list(rows[5]))
    bad = list(rows[9])
    bad[6] = bad[6] + 1
    rows.append(bad)
    rows[20][6] = None
    rows[270][4] = None
    rows[40][12] = None
    return rows


def _reference(rows):
    """Indicators per the definitions, one symbol at a time."""
    by_key = {}
    for r in rows:
        by_key.setdefault((r[1], r[0]), set()).add(tuple(r))
    uniq = {k: next(iter(v)) for k, v in by_key.items() if len(v) == 1}
    out = {}
    for sym in sorted({k[0] for k in uniq}):
        bars = sorted((v for k, v in uniq.items() if k[0] == sym), key=lambda r: r[0])
        series = [b for b in bars if b[6] is not None]
        closes = [b[6] for b in series]
        res = {}
        e20 = e12 = e26 = sig = None
        g = l_ = atr = None
        atr_dead = False
        trs = []
        gains, losses = [], []
        for i, b in enumerate(series):
            c = b[6]
            lag = closes[i - 1] if i else None
            d = {}
            d["LagClose"] = lag
            for n in (9, 44, 200):
                d[f"Sma{n}"] = sum(closes[i - n + 1:i + 1]) / n if i + 1 >= n else None
            vols = [s[12] for s in series[max(0, i - 19):i + 1]]
            avg = sum(vols) / 20 if i + 1 >= 20 and None not in vols else None
            d["AvgVolume20"] = avg
            d["VolumeRatio20"] = b[12] / avg if avg not in (None, 0) and b[12] is not None else None
            e20 = c if e20 is None else (1 - 2 / 21) * e20 + 2 / 21 * c
            e12 = c if e12 is None else (1 - 2 / 13) * e12 + 2 / 13 * c
            e26 = c if e26 is None else (1 - 2 / 27) * e26 + 2 / 27 * c
            line = e12 - e26
            sig = line if sig is None else (1 - 0.2) * sig + 0.2 * line
            d.update(Ema20=e20, MacdLine=line, MacdSignal=sig, MacdHist=line - sig)
            if i:
                diff = c - lag
                gains.append(max(diff, 0.0))
                losses.append(max(-diff, 0.0))
            if i == 14:
                g, l_ = sum(gains) / 14, sum(losses) / 14
            elif i > 14:
                g, l_ = (13 * g + gains[-1]) / 14, (13 * l_ + losses[-1]) / 14
            d["Rsi14"] = 100 * g / (g + l_) if i >= 14 and (g + l_) > 0 else None
            hi, lo = b[4], b[5]
            if hi is None or lo is None:
                tr = None
            elif lag is None:
                tr = hi - lo
            else:
                tr = max(hi - lo, abs(hi - lag), abs(lo - lag))
            trs.append(tr)
            if tr is None:
                atr_dead = True
            if atr_dead:
                atr = None
            elif i == 13:
                atr = sum(trs) / 14
            elif i > 13:
                atr = (13 * atr + tr) / 14
            d["Atr14"] = atr if i >= 13 else None
            res[b[0]] = d
        for b in bars:
            out[(sym, b[0])] = res.get(b[0], {k: None for k in ind.RECURSIVE + ["LagClose", "Sma9", "Sma44", "Sma200",
                                                                                 "AvgVolume20", "VolumeRatio20"]})
    return out


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)


@pytest.fixture(scope="module")
def computed(spark):
    rows = _history()
    df = spark.createDataFrame([tuple(r) for r in rows], PROCESSED_DDL)
    got = ind.indicator_rows(ind.series_bars(df)).collect()
    return rows, {(r.Symbol, r.Date): r.asDict() for r in got}


def test_same_rows_as_series(computed):
    rows, got = computed
    ref = _reference(rows)
    assert set(got) == set(ref)


@pytest.mark.parametrize("col", ["LagClose", "Sma9", "Sma44", "Sma200", "AvgVolume20", "VolumeRatio20", "Ema20",
                                 "MacdLine", "MacdSignal", "MacdHist", "Rsi14", "Atr14"])
def test_indicator_matches_definition(computed, col):
    rows, got = computed
    ref = _reference(rows)
    bad = [(k, got[k][col], ref[k][col]) for k in ref if not _close(got[k][col], ref[k][col])]
    assert not bad, bad[:5]


def test_rsi_bounds_and_ambiguous_pair(computed, spark):
    rows, got = computed
    assert all(0 <= r["Rsi14"] <= 100 for r in got.values() if r["Rsi14"] is not None)
    df = spark.createDataFrame([tuple(r) for r in rows], PROCESSED_DDL)
    amb = [(r.Symbol, r.Date) for r in ind.ambiguous_pairs(df).collect()]
    assert amb == [(rows[9][1], rows[9][0])]
    assert (rows[9][1], rows[9][0]) not in got


def test_constant_close_ema(spark):
    rows = [(dt.date(2021, 1, d), "K", "K", 5.0, 5.0, 5.0, 5.0, 5.0, None, None, None, None, 10, 1.0, 1)
            for d in range(1, 31)]
    got = ind.indicator_rows(ind.series_bars(spark.createDataFrame(rows, PROCESSED_DDL))).collect()
    assert all(r.Ema20 == 5.0 for r in got)
    assert [r.Sma9 for r in sorted(got, key=lambda r: r.Date)][8] == 5.0


def test_columns(spark):
    df = spark.createDataFrame([], PROCESSED_DDL)
    assert ind.indicator_rows(ind.series_bars(df)).columns[:4] == ["Symbol", "Date", "Close", "Volume"]
    assert PROCESSED[0] == "Date"
