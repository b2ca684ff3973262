"""Incremental loading: skips, the in-run date rule, reruns and late files."""

from __future__ import annotations

import datetime as dt

import pytest
from landed_files import landed_frame

from marketbars.plans.loading import incremental_load
from marketbars.schema import PROCESSED_DDL
from marketbars.session import new_work_dir
from marketbars.sinks import history as sink
from marketbars.streaming.steps import names_in

CANON = "Date,Symbol,Company,Open,High,Low,Close,PrevClose,Volume,TradedValue,Trades"


def _line(day: str, sym: str) -> str:
    return f"{day},{sym},{sym} LTD,10,11,9,10.5,10,100,1050,5"


def _files():
    return {
        "nse_2024-07-01.csv": (CANON, [_line("01-07-2024", "AAA")]),
        "nse_2024-07-02.csv": (CANON, [_line("02-07-2024", "AAA")]),
        "nse_2024-07-03.csv": (CANON, [_line("03-07-2024", "AAA"), _line("04-07-2024", "BBB")]),
        "nse_2024-07-04.csv": (CANON, [_line("04-07-2024", "AAA")]),
        "nse_2024-07-05.csv": (CANON, [_line("05-07-2024", "AAA"), _line("05-07-2024", "AAA")]),
        "5_7_2024.csv": (CANON, [_line("05-07-2024", "CCC")]),
        "nse_2024-07-08.csv": (CANON.replace(",Volume", ""), ["08-07-2024,AAA,A,1,1,1,1,1,1,1"]),
    }


def _tables(spark):
    work = new_work_dir(spark, "test-load")
    hist = spark.createDataFrame(
        [(dt.date(2024, 7, 1), "AAA", "A", 1.0, 1.0, 1.0, 1.0, 1.0, None, None, None, None, 1, 1.0, 1)], PROCESSED_DDL)
    ledger = spark.createDataFrame([("nse_2024-07-02.csv", dt.date(2024, 7, 2), dt.datetime(2024, 7, 3))],
                                   "FileName string, FileDate date, ImportedAt timestamp")
    sink.commit_load(hist, ledger, f"{work}/history", f"{work}/ledger")
    return work


def test_load_skips_and_appends(spark):
    work = _tables(spark)
    landed = landed_frame(spark, _files())
    run = incremental_load(landed, f"{work}/history", f"{work}/ledger", f"{work}/run1")
    appended = spark.read.parquet(run.appended)
    assert sorted({r.FileName for r in appended.collect()}) == ["nse_2024-07-03.csv", "nse_2024-07-05.csv"]
    assert appended.count() == 4
    ledger = {r.FileName for r in sink.read_ledger(spark, run.history, run.ledger).collect()}
    assert ledger == {"nse_2024-07-02.csv", "nse_2024-07-03.csv", "nse_2024-07-05.csv"}
    assert sink.read_history(spark, run.history).count() == 5

    again = incremental_load(landed, f"{work}/history", f"{work}/ledger", f"{work}/run2")
    assert spark.read.parquet(again.appended).count() == 0
    assert sink.read_ledger(spark, again.history, again.ledger).count() == 3

    files = _files()
    files["nse_2024-06-28.csv"] = (CANON, [_line("28-06-2024", "AAA")])
    late = incremental_load(landed_frame(spark, files), f"{work}/history", f"{work}/ledger", f"{work}/run3")
    assert [r.FileName for r in spark.read.parquet(late.appended).collect()] == ["nse_2024-06-28.csv"]
    assert sink.read_history(spark, late.history).count() == 6


def test_load_stores_rows_of_appended_files_once(spark):
    work = _tables(spark)
    incremental_load(landed_frame(spark, _files()), f"{work}/history", f"{work}/ledger", f"{work}/run")
    stages = [spark.read.parquet(f"{work}/run/{name}") for name in names_in(spark, f"{work}/run")]
    assert sum(stage.count() for stage in stages if "Symbol" in stage.columns) == 4


def test_history_is_partitioned_by_date(spark):
    work = _tables(spark)
    incremental_load(landed_frame(spark, _files()), f"{work}/history", f"{work}/ledger", f"{work}/run")
    import glob
    import os

    days = sorted({os.path.basename(d) for d in glob.glob(f"{work}/history/Load=*/Date=*")})
    assert days == ["Date=2024-07-01", "Date=2024-07-03", "Date=2024-07-04", "Date=2024-07-05"]


@pytest.mark.parametrize("step", ["rows", "ledger", "commit"])
def test_a_stopped_load_leaves_nothing_and_runs_again(spark, monkeypatch, step):
    work = _tables(spark)
    # The last file brings no row of its own date, so only the ledger can tell that it is loaded.
    files = _files() | {"nse_2024-07-09.csv": (CANON, [_line("10-07-2024", "DDD")])}
    landed = landed_frame(spark, files)
    args = (landed, f"{work}/history", f"{work}/ledger")

    def stop(*_):
        raise KeyboardInterrupt(step)

    with monkeypatch.context() as m:
        if step == "commit":
            m.setattr(sink, "mark_done", stop)
        else:
            from pyspark.sql import DataFrameWriter

            write, folder = DataFrameWriter.parquet, "/history/Load=" if step == "rows" else "/ledger/Load="
            m.setattr(DataFrameWriter, "parquet", lambda self, path, *a, **k: stop() if folder in path else write(self, path, *a, **k))
        with pytest.raises(KeyboardInterrupt):
            incremental_load(*args, f"{work}/stopped")
    assert sink.read_history(spark, f"{work}/history").count() == 1
    assert sink.read_ledger(spark, f"{work}/history", f"{work}/ledger").count() == 1
    for run in ("first", "second"):
        incremental_load(*args, f"{work}/{run}")
        assert sink.read_history(spark, f"{work}/history").count() == 6
        names = [r.FileName for r in sink.read_ledger(spark, f"{work}/history", f"{work}/ledger").collect()]
        assert sorted(names) == ["nse_2024-07-02.csv", "nse_2024-07-03.csv", "nse_2024-07-05.csv", "nse_2024-07-09.csv"]


def _brute_force_load(tables_dir):
    """Files appended by a load, decided one file at a time in name order."""
    import re

    import duckdb

    from marketbars.plans.oracles import reference_sql

    con = duckdb.connect()
    for t in ("bhav_rows", "bar_history", "import_ledger"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cleaned = con.sql(reference_sql()["clean_daily_files"]).fetchall()
    ledger = {r[0] for r in con.sql("SELECT FileName FROM import_ledger").fetchall()}
    loaded = {r[0] for r in con.sql("SELECT DISTINCT Date FROM bar_history WHERE Date IS NOT NULL").fetchall()}
    by_file = {}
    for row in cleaned:
        by_file.setdefault(row[0], []).append(row)
    appended = []
    for name in sorted(by_file):
        m = re.fullmatch(r"nse_(\d{4})-(\d{2})-(\d{2})\.csv", name)
        if not m:
            continue
        try:
            day = dt.date(int(m[1]), int(m[2]), int(m[3]))
        except ValueError:
            continue
        if name in ledger or day in loaded:
            continue
        appended.append(name)
        loaded |= {r[2] for r in by_file[name] if r[2] is not None}
    return sorted(appended), sum(len(by_file[n]) for n in appended)


def test_load_matches_file_by_file_decisions(spark, data_root):
    import os

    from marketbars.plans.loading import files_to_load, load_history_incremental

    for folder in ("sf0.001", "odd"):
        tables = os.path.join(data_root, folder)
        names, rows = _brute_force_load(tables)
        planned = files_to_load(spark, tables).collect()
        assert sorted(r.FileName for r in planned) == names
        assert sum(r.Rows for r in planned) == rows
        assert load_history_incremental(spark, tables).count() == rows


def test_refresh_equals_full_recompute(spark, data_root):
    """Refreshed rows equal the indicators of the whole new history for affected symbols."""
    import math
    import os

    from pyspark.sql import functions as F

    from marketbars.operators import indicators as ind
    from marketbars.plans.loading import create_tables
    from marketbars.schema import PROCESSED
    from marketbars.session import read_table
    from marketbars.sinks.indicators import read_indicator_table, refresh_indicator_table, write_indicator_table

    tables = os.path.join(data_root, "sf0.001")
    work = new_work_dir(spark, "test-refresh")
    old = read_table(spark, tables, "bar_history")
    table = f"{work}/indicators"
    write_indicator_table(old, table)
    hp, lp = create_tables(spark, tables, work)
    run = incremental_load(read_table(spark, tables, "bhav_rows"), hp, lp, f"{work}/run")
    appended = spark.read.parquet(run.appended)
    got = {(r.Symbol, r.Date): r for r in refresh_indicator_table(sink.read_history(spark, hp), appended, table).collect()}

    whole = old.select(*PROCESSED).unionByName(appended.select(*PROCESSED))
    full = ind.indicator_rows(ind.series_bars(whole))
    starts = {r.Symbol: r.s for r in appended.filter(F.col("Date").isNotNull()).groupBy("Symbol")
              .agg(F.min("Date").alias("s")).collect()}
    want = {(r.Symbol, r.Date): r for r in full.collect() if r.Symbol in starts and r.Date >= starts[r.Symbol]}
    assert set(got) == set(want)

    def same(a, b):
        return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9))

    for k, r in want.items():
        assert all(same(r[c], got[k][c]) for c in r.__fields__ if c not in ("Symbol", "Date", "Volume")), k
    # the table now holds the refreshed rows for affected symbols and the old rows for the others
    stored = read_indicator_table(spark, table)
    assert stored.filter(F.col("Symbol").isin(list(starts))).count() == full.filter(F.col("Symbol").isin(list(starts))).count()
