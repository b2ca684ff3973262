"""Zipped downloads: first member only, unreadable archives, the snapshot and raw files."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest

from marketbars.operators import snapshot as snap
from marketbars.plans.snapshot import latest_snapshot, raw_daily_files
from marketbars.session import new_work_dir
from marketbars.sinks.snapshot import write_raw_daily
from marketbars.sources import archives as arc

HEADER = "TradDt,TckrSymb,SctySrs,FinInstrmNm,ClsPric,TtlTradgVol"


def _zip(*members: tuple[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in members:
            zf.writestr(name, text)
    return buf.getvalue()


def _archives(spark):
    day1 = "\n".join([HEADER, "2026-07-03,AAA,EQ,A LTD,10.5,100", "2026-07-03,GOLDBEES,EQ,G,1,900",
                      "2026-07-03,BBB, EQ ,\"B, LTD\",20, 300 ", "2026-07-03,CCC,BE,C,1,5000"])
    day0 = "\n".join([HEADER, "2026-07-01,AAA,EQ,A LTD,9,50"])
    other = "\n".join([HEADER, "2026-07-06,ZZZ,EQ,Z,1,1"])
    rows = [
        ("BhavCopy_NSE_CM_0_0_0_20260703_F_0000.csv.zip", dt.datetime(2026, 7, 3, 14, 0),
         _zip(("a.csv", day1), ("b.csv", other))),
        ("BhavCopy_NSE_CM_0_0_0_20260701_F_0000.csv.zip", dt.datetime(2026, 7, 1, 14, 0), _zip(("a.csv", day0))),
        # made-up corrupt bytes, for the test
        ("BhavCopy_NSE_CM_0_0_0_20260706_F_0000.csv.zip", dt.datetime(2026, 7, 6, 14, 0), b"PK\x03\x04broken"),
    ]
    return spark.createDataFrame(rows, "archive_name string, fetched_at timestamp, payload binary")


def test_first_member_and_rejects(spark):
    archives = _archives(spark)
    scanned = arc.scan_zip_archives(archives).collect()
    names = {r.ArchiveName for r in scanned}
    assert names == {"BhavCopy_NSE_CM_0_0_0_20260703_F_0000.csv.zip", "BhavCopy_NSE_CM_0_0_0_20260701_F_0000.csv.zip"}
    assert all(r.Cells["TckrSymb"] != "ZZZ" for r in scanned)
    first = [r for r in scanned if r.ArchiveName.endswith("20260703_F_0000.csv.zip") and r.LineNo == 3][0]
    assert first.Cells == {"TradDt": "2026-07-03", "TckrSymb": "BBB", "SctySrs": " EQ ", "FinInstrmNm": "B, LTD",
                           "ClsPric": "20", "TtlTradgVol": " 300 "}
    rej = [(r.Name, r.Reason) for r in arc.rejected_archives(archives).collect()]
    assert rej == [("BhavCopy_NSE_CM_0_0_0_20260706_F_0000.csv.zip", "unreadable archive")]


def test_snapshot_picks_newest_usable_day(spark):
    lines = arc.archive_lines(_archives(spark))
    ranked = latest_snapshot(lines, dt.date(2026, 7, 6)).orderBy("Position").collect()
    assert [(r.SessionDate, r.Position, r.Symbol, r.Volume, r.Close) for r in ranked] == [
        (dt.date(2026, 7, 3), 1, "BBB", 300, 20.0), (dt.date(2026, 7, 3), 2, "AAA", 100, 10.5)]
    # as of Wednesday 2026-07-08 the Friday file is five days back: nothing qualifies
    assert latest_snapshot(lines, dt.date(2026, 7, 8)).count() == 0
    status = {r.ArchiveName: r.Status for r in snap.status_rows(arc.readable_archives(_archives(spark))).collect()}
    assert status["BhavCopy_NSE_CM_0_0_0_20260703_F_0000.csv.zip"] == \
        "Data Date: 03-Jul-2026 | Last Update: 03-Jul 19:30 (IST)"


def test_raw_daily_files_replace_only_their_day(spark):
    target = new_work_dir(spark, "test-raw")
    lines = arc.archive_lines(_archives(spark))
    write_raw_daily(snap.kept_rows(lines), target)
    first = raw_daily_files(spark, target).collect()
    assert sorted({r.FileName for r in first}) == ["nse_2026-07-01.csv", "nse_2026-07-03.csv"]
    day3 = sorted((r.Position, r.Cells["TckrSymb"]) for r in first if r.FileName == "nse_2026-07-03.csv")
    assert day3 == [(1, "BBB"), (2, "AAA")]
    only_first = snap.kept_rows(lines).filter("SessionDate = DATE'2026-07-01'")
    write_raw_daily(only_first, target)
    again = raw_daily_files(spark, target).collect()
    assert sorted(str(r) for r in again) == sorted(str(r) for r in first)


def _python_archives(tables_dir):
    """Each archive's first member parsed with zipfile and csv; None when unreadable."""
    import csv
    import os

    import pyarrow.parquet as pq

    out = {}
    for row in pq.read_table(os.path.join(tables_dir, "day_archives.parquet")).to_pylist():
        try:
            with zipfile.ZipFile(io.BytesIO(row["payload"])) as zf:
                text = zf.read(zf.infolist()[0]).decode("utf-8")
        except Exception:
            out[row["archive_name"]] = None
            continue
        lines = [ln for ln in text.replace("\r\n", "\n").split("\n") if ln.strip()]
        names = [n.strip() for n in next(csv.reader([lines[0]]))]
        rows = []
        for ln in lines[1:]:
            cells = next(csv.reader([ln]))
            n = min(len(names), len(cells))
            rows.append({k: (v if v != "" else None) for k, v in zip(names[:n], cells[:n])})
        out[row["archive_name"]] = (row["fetched_at"], rows)
    return out


def _expected_snapshot(archives, asof):
    import re

    def first(d, keys):
        for k in keys:
            if k in d:
                return d[k]
        return None

    def whole(v):
        try:
            f = float(v.strip())
        except (AttributeError, ValueError):
            return None
        return int(f) if f == int(f) else None

    def num(v):
        try:
            return float(v.strip())
        except (AttributeError, ValueError):
            return None

    usable = {}
    for name, got in archives.items():
        m = re.fullmatch(r"BhavCopy_NSE_CM_0_0_0_(\d{8})_F_0000\.csv\.zip", name)
        if got is None or not m:
            continue
        day = dt.datetime.strptime(m[1], "%Y%m%d").date()
        kept = []
        for i, c in enumerate(got[1], start=1):
            series = first(c, ["SctySrs", "SERIES"])
            has_series = "SctySrs" in c or "SERIES" in c
            sym = first(c, ["TckrSymb", "SYMBOL"])
            if has_series and (series is None or "".join(series.split()) != "EQ"):
                continue
            if sym is not None and re.search("(?i)(BEES|ETF|GOLD|LIQUID|CASE|SILVER|LIQ)", sym):
                continue
            kept.append((whole(first(c, ["TtlTradgVol", "TtlTrdQty", "TotTrdQty", "TOTTRDQTY"])), sym,
                         num(first(c, ["ClsPric", "CLOSE"])), i))
        if kept:
            usable[day] = kept
    days = [d for d in usable if asof - dt.timedelta(days=4) <= d <= asof and d.weekday() < 5]
    if not days:
        return []
    day = max(days)
    rows = sorted(usable[day], key=lambda k: (k[0] is None, -(k[0] or 0), k[1] is None, k[1] or "", k[3]))
    return [(day, pos, sym, vol, close) for pos, (vol, sym, close, _) in enumerate(rows, start=1)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_snapshot_matches_python(spark, data_root, folder):
    import os

    from marketbars.plans.snapshot import fetch_latest_snapshot, scan_zip_archives, snapshot_status

    tables = os.path.join(data_root, folder)
    archives = _python_archives(tables)
    scanned = {(r.ArchiveName, r.LineNo): r.Cells for r in scan_zip_archives(spark, tables).collect()}
    expected = {(n, i): c for n, got in archives.items() if got for i, c in enumerate(got[1], start=1)}
    assert scanned == expected
    statuses = {r.ArchiveName for r in snapshot_status(spark, tables).collect()}
    assert statuses == {n for n, got in archives.items() if got is not None}
    for asof in (dt.date(2025, 12, 31), dt.date(2025, 12, 22), dt.date(2025, 12, 14)):
        got = [tuple(r) for r in fetch_latest_snapshot(spark, tables, asof).orderBy("Position").collect()]
        want = _expected_snapshot(archives, asof)
        assert [g[:3] for g in got] == [w[:3] for w in want]
        assert got == want
