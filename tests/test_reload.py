"""Replacing whole days of the history, and loading a folder of zipped downloads."""

from __future__ import annotations

import datetime as dt
import zipfile
from collections import Counter

import pytest
from landed_files import landed_frame
from test_loading import CANON, _line

from marketbars.plans.loading import load_archive_folder, reload_days
from marketbars.schema import LEDGER_DDL, PROCESSED_DDL
from marketbars.session import new_work_dir
from marketbars.sinks import history as sink


def _history(spark, *days: tuple[dt.date | None, str]) -> str:
    work = new_work_dir(spark, "reload-test")
    rows = spark.createDataFrame([(day, symbol, *[None] * 13) for day, symbol in days], PROCESSED_DDL)
    sink.commit_load(rows, spark.createDataFrame([], LEDGER_DDL), f"{work}/history", f"{work}/ledger")
    return work


def _stored(spark, work: str) -> Counter:
    return Counter((r.Source, r.Date, r.Symbol) for r in sink.read_history_sources(spark, f"{work}/history").collect())


@pytest.mark.parametrize("step", ["/history/Load=", "/_replaced/", "commit"])
def test_days_are_replaced_whole_or_not_at_all(spark, monkeypatch, step):
    first, second, third = (dt.date(2024, 7, d) for d in (1, 2, 3))
    work = _history(spark, (first, "OLD"), (first, "OLD"), (second, "KEPT"), (None, "UNDATED"))
    landed = landed_frame(spark, {
        # Repeated rows stay; rows of another date than the name's are left out.
        "nse_2024-07-01.csv": (CANON, [_line("01-07-2024", "NEW"), _line("01-07-2024", "NEW"), _line("02-07-2024", "OTHER")]),
        "nse_2024-07-02.csv": (CANON, [_line("03-07-2024", "OTHER")]),
        "nse_2024-07-03.csv": (CANON, [_line("03-07-2024", "UNKNOWN DAY")]),
        "backfill.csv": (CANON, [_line("02-07-2024", "NO NAME DATE")]),
    })
    old = _stored(spark, work)

    def stop(*_):
        raise KeyboardInterrupt(step)

    with monkeypatch.context() as m:
        if step == "commit":
            m.setattr(sink, "mark_done", stop)
        else:
            from pyspark.sql import DataFrameWriter

            write = DataFrameWriter.parquet
            m.setattr(DataFrameWriter, "parquet", lambda self, path, *a, **k: stop() if step in path else write(self, path, *a, **k))
        with pytest.raises(KeyboardInterrupt):
            reload_days(landed, f"{work}/history", f"{work}/stopped")
    assert _stored(spark, work) == old
    for run in ("first", "second"):
        reload_days(landed, f"{work}/history", f"{work}/{run}")
        assert _stored(spark, work) == {("nse_2024-07-01.csv", first, "NEW"): 2, ("history", second, "KEPT"): 1, ("history", None, "UNDATED"): 1}


def test_zip_folder_loads_once_and_takes_later_archives(spark, tmp_path):
    work = _history(spark, (dt.date(2024, 7, 1), "OLD"))
    header = "TradDt,TckrSymb,SctySrs,FinInstrmNm,OpnPric,HghPric,LwPric,ClsPric,PrvsClsgPric,TtlTradgVol,TtlTrfVal,TtlNbOfTxsExctd"

    def archive(day: int, *rows: str, head: str = header) -> None:
        with zipfile.ZipFile(tmp_path / f"BhavCopy_NSE_CM_0_0_0_202407{day:02d}_F_0000.csv.zip", "w") as z:
            z.writestr("day.csv", "\n".join([head, *rows]))

    row = lambda day, symbol, volume, series="EQ": f"2024-07-{day:02d},{symbol},{series},Name,1,2,1,2,1,{volume},10,3"

    def load(run: str) -> list[tuple]:
        done = load_archive_folder(spark, str(tmp_path), f"{work}/history", f"{work}/ledger", f"{work}/daily", f"{work}/{run}")
        return sorted((r.FileName, r.LineNo, r.Symbol) for r in spark.read.parquet(done.appended).collect())

    archive(1, row(1, "LOADED", 5))
    archive(4, row(4, "SMALL", 5), row(4, "BIG", 50), row(4, "BOND", 9, "GB"), row(4, "GOLDBEES", 9))
    archive(5, "x,y", head="A,B")
    (tmp_path / "BhavCopy_NSE_CM_0_0_0_20240708_F_0000.csv.zip").write_bytes(b"no archive")
    assert load("first") == [("nse_2024-07-04.csv", 1, "BIG"), ("nse_2024-07-04.csv", 2, "SMALL")]
    assert "BhavCopy_NSE_CM_0_0_0_20240708_F_0000.csv.zip" in {r.Name for r in spark.read.parquet(f"{work}/first/rejected").collect()}
    assert load("second") == []
    archive(3, row(3, "LATE", 5))
    assert load("third") == [("nse_2024-07-03.csv", 1, "LATE")]
    assert load("fourth") == []
