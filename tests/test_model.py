"""The next-day return model learns a planted signal and beats predicting zero on held-out days."""

from __future__ import annotations

import datetime as dt
import random

from marketbars.operators import model as m
from marketbars.operators.indicators import series_bars
from marketbars.schema import PROCESSED_DDL


def test_held_out_accuracy(spark):
    rng = random.Random(11)
    rows = []
    start = dt.date(2022, 1, 3)
    for s in range(20):
        for d in range(120):
            f = [rng.gauss(0, 1) for _ in m.FEATURES]
            # made-up target: a linear signal in two features plus noise
            label = 0.8 * f[0] - 0.5 * f[3] + rng.gauss(0, 0.3)
            day = start + dt.timedelta(days=d)
            rows.append((f"S{s}", day, *f, label, day + dt.timedelta(days=1)))
    schema = "Symbol string, Date date, " + ", ".join(f"{c} double" for c in m.FEATURES) + ", label double, label_date date"
    df = spark.createDataFrame(rows, schema)
    train, test = m.split_by_date(df, start + dt.timedelta(days=90))
    assert train.count() == 20 * 89  # the last day's label is a return of the held-out period
    model = m.fit(train)
    metrics = m.held_out_metrics(model, test).first()
    assert metrics["rows"] == 20 * 30
    assert metrics["rmse"] < 0.5 * metrics["rmse_of_zero"]
    assert metrics["sign_accuracy"] > 0.8
    scored = m.score(model, test).collect()
    day = sorted((r for r in scored if r.Date == start + dt.timedelta(days=95)), key=lambda r: r.Score)
    assert [r.Score for r in day] == [round(40 + 55 * i / 19, 1) for i in range(20)]
    assert [r.PredictedReturn for r in day] == sorted(r.PredictedReturn for r in day)


def test_features_know_the_next_bar_of_the_series(spark):
    day = lambda d: dt.date(2024, 7, d)
    bar = lambda d, close, ret: (day(d), "A", None, close, close, close, close, None, ret, 0.0, 1.0, None, 100 + d, None, None)
    rows = m.feature_rows(series_bars(spark.createDataFrame([bar(3, 11.0, None), bar(1, 10.0, 1.5), bar(2, None, 9.0), bar(4, 12.0, 2.5)], PROCESSED_DDL)),
                          keep=("Close", "Volume"))
    found = rows.orderBy("Date").select("Date", "ret_1", "range_pct", "label", "label_date", "Close", "Volume").collect()
    assert [tuple(r) for r in found] == [
        (day(1), 1.5, 1.0, None, day(3), 10.0, 101), (day(3), None, 1.0, 2.5, day(4), 11.0, 103), (day(4), 2.5, 1.0, None, None, 12.0, 104)]
