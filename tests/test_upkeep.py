"""Filling missing days, checking the history, and weekly and monthly bars."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest
from compare import diff, rows_of, spark_rows
from landed_files import landed_frame
from test_loading import CANON, _line

from marketbars.operators.audit import AUDIT_SQL, audit
from marketbars.operators.incremental import files_for_missing_days
from marketbars.operators.periods import PERIOD_BARS_SQL, period_bars
from marketbars.plans.indicators import split_adjusted_history
from marketbars.plans.loading import fill_days
from marketbars.plans.oracles import reference_sql
from marketbars.schema import LEDGER_DDL, PROCESSED_DDL
from marketbars.session import new_work_dir, read_table
from marketbars.sinks import history as sink


def _duck(tables: str, sql: str, **views: str):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW bar_history AS SELECT * FROM read_parquet('{tables}/bar_history.parquet')")
    for name, query in views.items():
        con.execute(f"CREATE VIEW {name} AS {query}")
    rel = con.sql(sql)
    return list(rel.columns), rows_of(rel.fetchall())


def _same(found, expected) -> None:
    assert found[0] == expected[0]
    assert found[1]
    assert not diff(found[1], expected[1])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_audit_matches_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    _same(spark_rows(audit(read_table(spark, tables, "bar_history"))), _duck(tables, AUDIT_SQL, history="SELECT * FROM bar_history"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_period_bars_match_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    adjusted = reference_sql()["split_adjusted_history"]
    _same(spark_rows(period_bars(split_adjusted_history(spark, tables))), _duck(tables, PERIOD_BARS_SQL, adjusted=adjusted))


def test_each_kind_of_finding(spark):
    day = lambda d: dt.date(2024, 7, d)
    bar = lambda d, symbol, o, h, l, c, p, ret=None: (day(d), symbol, None, o, h, l, c, p, ret, h - l, None, None, None, None, None)
    rows = [
        bar(1, "A", 0.0, 12.0, 9.0, 10.0, None), bar(3, "A", 0.0, 12.0, 9.0, 11.0, 10.5, 4.76), bar(3, "A", 0.0, 12.0, 9.0, 11.0, 10.5, 4.76),
        bar(2, "B", 0.0, 12.0, 9.0, 13.0, None), bar(3, "B", 0.0, 12.0, 9.0, 10.0, 13.0, 5.0),
    ]
    found = sorted(map(tuple, audit(spark.createDataFrame(rows, PROCESSED_DDL)).collect()))
    assert found == [("impossible prices", "B", day(2)), ("missing bar", "A", day(2)), ("price break", "A", day(3)), ("wrong metric", "B", day(3))]


def test_missing_day_comes_from_one_file(spark):
    day, later = dt.date(2024, 7, 1), dt.date(2024, 7, 2)
    at = lambda hour: dt.datetime(2024, 7, 3, hour)
    dates = [("few", day)] + [(name, day) for name in ("old", "b", "a") for _ in range(2)] + [("few", later), ("few", None)]
    chosen = files_for_missing_days(
        spark.createDataFrame(dates, "FileName string, Date date"),
        spark.createDataFrame([("few", at(9)), ("old", at(1)), ("b", at(5)), ("a", at(5))], "FileName string, LandedAt timestamp"),
        spark.createDataFrame([(later,), (None,)], "Date date"))
    assert [tuple(r) for r in chosen.collect()] == [(day, "a", 2)]


def test_filling_adds_whole_days_once(spark):
    work = new_work_dir(spark, "fill-test")
    tables = f"{work}/history", f"{work}/ledger"
    sink.commit_load(spark.createDataFrame([(dt.date(2024, 7, 1), "OLD", *[None] * 13)], PROCESSED_DDL),
                     spark.createDataFrame([("nse_2024-07-02.csv", None, None)], LEDGER_DDL), *tables)
    landed = landed_frame(spark, {
        "backfill.csv": (CANON, [_line("01-07-2024", "KNOWN DAY"), _line("02-07-2024", "X"), _line("02-07-2024", "X"), _line("no date", "Y")]),
        "nse_2024-07-02.csv": (CANON, [_line("02-07-2024", "FEWER")]),
    })
    added = fill_days(landed, *tables, f"{work}/first")
    assert [(r.FileName, r.Symbol, r.Date.day) for r in added.collect()] == [("backfill.csv", "X", 2)] * 2
    assert sorted(r.Symbol for r in sink.read_history(spark, tables[0]).collect()) == ["OLD", "X", "X"]
    assert fill_days(landed, *tables, f"{work}/second").count() == 0
