"""Indicators that continue from saved states equal those of the whole history."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

from pyspark.sql import functions as F

from marketbars.operators.indicators import indicator_rows, series_bars
from marketbars.schema import PROCESSED_DDL
from marketbars.session import new_work_dir, shared_dir
from marketbars.sinks.indicators import read_indicator_table, refresh_indicator_table, write_indicator_table


def _bar(day: int, symbol: str, price: float, close: float | None) -> tuple:
    date = dt.date(2023, 1, 2) + dt.timedelta(days=day)
    return (date, symbol, symbol, price, price + 1, price - 1, close, price, 0.0, 2.0, 1.0, 0.0, day * 7 % 90 + 1, 1.0, 1)


def _same(a, b) -> bool:
    return a == b or (isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


def _check(spark, table, history) -> None:
    rows = lambda df: {(r.Symbol, r.Date): r for r in df.collect()}
    got, want = rows(read_indicator_table(spark, table)), rows(indicator_rows(series_bars(history)))
    assert got.keys() == want.keys()
    wrong = [(k, c, got[k][c], want[k][c]) for k in want for c in want[k].__fields__ if not _same(got[k][c], want[k][c])]
    assert not wrong, wrong[:5]


def test_daily_and_late_loads(spark):
    draw = random.Random(4)
    # A long series, one shorter than the longest average, one that starts late, and one with gaps and missing closes.
    first = {"LONG": 0, "SHORT": 330, "NEW": 449, "GAPS": 3}
    bars = [_bar(day, s, p := round(draw.uniform(50, 90), 2), None if s == "GAPS" and day % 40 == 0 else p)
            for s, start in first.items() for day in range(start, 452) if s != "GAPS" or day % 3]
    frame = lambda rows: spark.createDataFrame(rows, PROCESSED_DDL)
    day = lambda n: dt.date(2023, 1, 2) + dt.timedelta(days=n)
    late = [b for b in bars if b[0] == day(250) and b[1] == "LONG"]
    old = [b for b in bars if b[0] < day(450) and b not in late]
    table = new_work_dir(spark, "test-indicators")
    write_indicator_table(frame(old), table)
    _check(spark, table, frame(old))

    # New days: bars before the quarter are neither needed nor read.
    for n in (450, 451):
        new = [b for b in bars if b[0] == day(n)]
        old += new
        recent = frame([b for b in old if b[0] >= dt.date(2024, 1, 1)])
        changed = refresh_indicator_table(recent, frame(new), table)
        assert {r.Date for r in changed.collect()} == {day(n)}
        _check(spark, table, frame(old))

    # A late day changes its own and all later quarters of its symbol only.
    old += late
    changed = refresh_indicator_table(frame([b for b in old if b[0] >= dt.date(2023, 7, 1)]), frame(late), table)
    assert changed.select("Symbol").distinct().collect() == [("LONG",)] and changed.agg(F.min("Date")).first()[0] == day(250)
    _check(spark, table, frame(old))

    # A conflicting row takes its day out of the series; running again changes nothing.
    conflict = [(*late[0][:6], 1.0, *late[0][7:])]
    for _ in range(2):
        refresh_indicator_table(frame(old + conflict), frame(conflict), table)
        _check(spark, table, frame(old + conflict))
    assert refresh_indicator_table(frame(old), frame([]), table).collect() == []


def test_refresh_writes_new_quarters_once(spark):
    frame = lambda days: spark.createDataFrame([_bar(d, "A", 50.0 + d, 50.0 + d) for d in days], PROCESSED_DDL)
    table = new_work_dir(spark, "test-indicators")
    write_indicator_table(frame(range(5)), table)
    stages = lambda: {name for name in os.listdir(f"{shared_dir(spark)}/marketbars") if name.startswith("indicator-")}
    before = stages()
    refresh_indicator_table(frame(range(6)), frame([5]), table)
    assert stages() == before  # the quarters go straight to the table
    _check(spark, table, frame(range(6)))


def test_bars_without_a_close_cost_no_second_read(spark, capsys):
    path = new_work_dir(spark, "test-history")
    spark.createDataFrame([_bar(d, "A", 50.0, None if d == 2 else 50.0 + d) for d in range(4)], PROCESSED_DDL).write.parquet(path)
    rows = indicator_rows(series_bars(spark.read.parquet(path)))
    rows.explain()
    assert capsys.readouterr().out.count("FileScan") == 1
    assert {r.Date.day: (r.LagClose, r.Volume) for r in rows.collect()} == {2: (None, 1), 3: (50.0, 8), 4: (None, 15), 5: (51.0, 22)}


def test_states_hold_no_bars(spark):
    table = new_work_dir(spark, "test-indicators")
    write_indicator_table(spark.createDataFrame([_bar(d, "A", 50.0, 50.0) for d in range(100)], PROCESSED_DDL), table)
    states = spark.read.parquet(f"{table}/states")
    assert not [f.name for f in states.schema if f.dataType.typeName() == "array"]
    assert sorted((r.Quarter, r.Bars, r.TailFrom) for r in states.collect()) == [("2023Q1", 89, "2023Q1"), ("2023Q2", 100, "2023Q1")]
