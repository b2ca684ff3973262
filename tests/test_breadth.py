"""What loads note per day agrees with the stored rows, also after replaced days and a compaction."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from marketbars.operators.breadth import breadth_per_period
from marketbars.schema import LEDGER_DDL
from marketbars.session import new_work_dir
from marketbars.sinks import history as sink
from marketbars.sinks.compaction import compact_history


def _check(spark, history: str) -> None:
    rows = sink.read_history(spark, history).select("Date", "Symbol").collect()
    assert {r.Date: r.Rows for r in sink.read_days(spark, history).collect()} == Counter(r.Date for r in rows)
    symbols, days = defaultdict(set), defaultdict(set)
    for r in rows:
        if r.Date:
            for key in (("month", r.Date.replace(day=1)), ("quarter", dt.date(r.Date.year, (r.Date.month - 1) // 3 * 3 + 1, 1)), ("year", dt.date(r.Date.year, 1, 1))):
                symbols[key].add(r.Symbol)
                days[key].add(r.Date)
    found = {(r.Period, r.Start): r for r in breadth_per_period(sink.read_days(spark, history)).collect()}
    assert {k: r.Days for k, r in found.items()} == {k: len(d) for k, d in days.items()}
    for key, r in found.items():
        exact = len(symbols[key] - {None})
        assert abs(r.ApproxSymbols - exact) <= 0.05 * exact


def test_days_follow_loads_replacements_and_compaction(spark, data_root):
    work = new_work_dir(spark, "breadth-test")
    history, ledger = f"{work}/history", f"{work}/ledger"
    assert sink.read_days(spark, history).isEmpty()
    bars = spark.read.parquet(os.path.join(data_root, "odd", "bar_history.parquet"))
    none = spark.createDataFrame([], LEDGER_DDL)
    sink.commit_load(bars, none, history, ledger)
    sink.commit_load(bars.filter(F.col("Date") < "2023-09-01"), none, history, ledger)
    _check(spark, history)
    sink.replace_days(bars.filter(F.col("Date").between("2023-08-01", "2023-08-10")).limit(20), history)
    _check(spark, history)
    sink.write_load(bars, none, history, ledger)  # stopped before its commit
    assert compact_history(spark, history, ledger) == []
    _check(spark, history)
