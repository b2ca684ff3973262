"""Scanning and normalizing landed files of every header layout."""

from __future__ import annotations

import datetime as dt

import pytest
from landed_files import landed_frame
from pyspark.sql import functions as F

from marketbars.functions.csvtext import split_cells
from marketbars.sources import landed as src

CANON = "Date,Symbol,Company,Open,High,Low,Close,PrevClose,Volume,TradedValue,Trades"
SWAPPED = "Symbol,Date,Company,Close,High,Low,Open,PrevClose,Trades,TradedValue,Volume"
LEGACY = "SYMBOL, SERIES, DATE1, PREV_CLOSE, OPEN_PRICE, HIGH_PRICE, LOW_PRICE, CLOSE_PRICE, TTL_TRD_QNTY, TURNOVER_LACS, NO_OF_TRADES"
NAMED = "SYMBOL,SERIES,NAME OF COMPANY,OPEN,HIGH,LOW,CLOSE,PREVCLOSE,TOTTRDQTY,TTL_TRD_VAL,NO_OF_TRADES,DATE1"


def test_split_cells_quotes_and_empties(spark):
    df = spark.createDataFrame(
        [('a,"b,c",,"he said ""hi""",',), (",x",), ('x, "q, r"',)], "line string"
    )
    got = [r[0] for r in df.select(split_cells(F.col("line"))).collect()]
    assert got[0] == ["a", "b,c", None, 'he said "hi"', None]
    assert got[1] == [None, "x"]
    # a quote that does not open the cell is ordinary text
    assert got[2] == ["x", ' "q', ' r"']


def _files(spark):
    return landed_frame(spark, {
        "nse_2024-07-02.csv": (CANON, [
            '02-07-2024,ABC,"ABC, & SONS LTD",102,110,99,105,100,1234.0,5000.5,10',
            "02-07-2024,XYZ,,10,12,9,,10,12.5,1,2",
        ]),
        "swapped.csv": (SWAPPED, ["ABC,2024-07-02,ABC LTD,105,110,99,102,100,10,5000.5,1234"]),
        "2_7_2024.csv": (LEGACY, [
            "ABC, EQ, 02-JUL-2024, 100, 102, 110, 99, 105, 1234, 0.05, 10",
            "DEF, BE, junk, 0, 0, 0, 0, 0, 0, 0, 0",
        ]),
        "nov.csv": (NAMED.replace(",TOTTRDQTY", ""), ["ABC,EQ,ABC LTD,1,2,0.5,1.5,1,3,4,02-07-2024"]),
    })


def test_normalize_every_layout(spark):
    bars = src.normalize_bars(_files(spark)).orderBy("FileName", "LineNo").collect()
    by = {(r.FileName, r.LineNo): r for r in bars}
    assert {r.FileName for r in bars} == {"nse_2024-07-02.csv", "swapped.csv", "2_7_2024.csv"}
    a = by[("nse_2024-07-02.csv", 10)]
    assert (a.Date, a.Symbol, a.Company, a.Open, a.Close, a.Volume, a.Trades) == (
        dt.date(2024, 7, 2), "ABC", "ABC, & SONS LTD", 102.0, 105.0, 1234, 10)
    x = by[("nse_2024-07-02.csv", 20)]
    assert x.Company is None and x.Close is None and x.Volume is None
    s = by[("swapped.csv", 10)]
    assert (s.Open, s.Close, s.Volume, s.Trades) == (102.0, 105.0, 1234, 10)
    legacy = by[("2_7_2024.csv", 10)]
    assert legacy.Company == "ABC" and legacy.Series == " EQ" and legacy.Date == dt.date(2024, 7, 2)
    assert legacy.TradedValue == 0.05
    assert by[("2_7_2024.csv", 20)].Date is None


def test_rejected_lists_missing_columns(spark):
    rej = src.rejected_landed_files(_files(spark)).collect()
    assert [(r.Name, r.Reason) for r in rej] == [("nov.csv", "missing columns: Volume")]


def test_header_mapping_first_alias_wins(spark):
    m = {(r.FileName, r.Canonical): r.Source for r in src.header_mapping(_files(spark)).collect()}
    assert m[("2_7_2024.csv", "Company")] is None
    assert m[("2_7_2024.csv", "Volume")] == "TTL_TRD_QNTY"
    assert m[("swapped.csv", "Open")] == "Open"


def test_scan_short_line_and_extra_cells(spark):
    files = landed_frame(spark, {"f.csv": ("A,B,C", ["1,2", "1,2,3,4", "x,,z"])})
    cells = [r.Cells for r in src.scan_day_files(files).orderBy("LineNo").collect()]
    assert cells[0] == {"A": "1", "B": "2"}
    assert cells[1] == {"A": "1", "B": "2", "C": "3"}
    assert cells[2] == {"A": "x", "B": None, "C": "z"}
    dup = landed_frame(spark, {"d.csv": ("A,B,A", ["1,2,3"])})
    assert src.scan_day_files(dup).first().Cells == {"A": "1", "B": "2"}


def test_scan_matches_python_csv_reader(spark, small_dir):
    """Every landed line split by Spark equals Python's csv reader on the same text."""
    import csv
    import os

    landed = spark.read.parquet(os.path.join(small_dir, "bhav_rows.parquet"))
    got = {(r.FileName, r.LineNo): r.Cells for r in src.scan_day_files(landed).collect()}
    expected = {}
    for r in landed.collect():
        names = [n.strip() for n in next(csv.reader([r.header]))]
        cells = next(csv.reader([r.line]))
        n = min(len(names), len(cells))
        expected[(r.file_name, r.line_no)] = {k: (v if v != "" else None) for k, v in zip(names[:n], cells[:n])}
    assert got == expected


def test_rejected_files_split_stored_headers_only(spark, capsys):
    landed = _files(spark)
    rejected = src.rejected_landed_files(landed)
    assert [tuple(r) for r in rejected.collect()] == [("nov.csv", "missing columns: Volume")]
    capsys.readouterr()
    rejected.explain()
    # no header is taken apart again for each line of its file
    assert "regexp_extract_all" not in capsys.readouterr().out


def test_lines_are_read_by_methods_the_jvm_compiles(spark):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # shows the generated code before the query runs
    try:
        plan = src.normalize_bars(_files(spark))._jdf.queryExecution().executedPlan()
        parts = getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package").codegenStringSeq(plan)
        sizes = [parts.apply(i)._3().maxMethodCodeSize() for i in range(parts.size())]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert sizes and max(sizes) <= 8000  # the JVM interprets longer methods


def test_lines_are_dealt_out_without_running_their_shuffle_first(spark, monkeypatch):
    shuffled = spark.range(20).repartition(2, "id")
    monkeypatch.setattr(type(shuffled), "rdd", property(lambda self: pytest.fail("runs the shuffle to count its parts")))
    assert src.spread(shuffled, 3).select(F.spark_partition_id()).distinct().count() == 3
