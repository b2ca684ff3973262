"""Clean CSV files: one per landed file, fixed layout, and an exact round trip."""

from __future__ import annotations

import os

from landed_files import landed_frame
from marketbars.session import new_work_dir

CANON = "Date,Symbol,Company,Open,High,Low,Close,PrevClose,Volume,TradedValue,Trades"


def _landed(spark):
    # made-up company names with commas, quotes and padding, for the test
    return landed_frame(spark, {
        "nse_2024-07-02.csv": (CANON, [
            '02-07-2024,AAA,"AAA, SONS & CO",10,11,9,10.5,10,100,1050.456,5',
            '02-07-2024,BBB,"THE ""BEST"" LTD",20,21,19,,20,300,6000,7',
            "02-07-2024,CCC,  PADDED  ,0,0,0,5,0,,0,0",
            "junk,DDD,D LTD,1,1,1,1,1,300,1,1",
        ]),
        "3_7_2024.csv": (CANON, ["03-07-2024,AAA,AAA LTD,1.005,1,1,1,1,5,1,1"]),
    })


def _expected_files(tables_dir):
    """The clean CSV text of every file, built in Python from the reference rows."""
    import duckdb

    from marketbars.plans.oracles import reference_sql
    from marketbars.schema import PROCESSED

    con = duckdb.connect()
    con.execute(f"CREATE VIEW bhav_rows AS SELECT * FROM read_parquet('{tables_dir}/bhav_rows.parquet')")
    rel = con.sql(reference_sql()["clean_daily_files"])
    cols = rel.columns
    files = {}
    for row in rel.fetchall():
        r = dict(zip(cols, row))
        files.setdefault(r["FileName"], []).append(r)

    def cell(c, v):
        if v is None:
            return ""
        if c == "Date":
            return v.strftime("%Y-%m-%d") + " 00:00:00"
        if c in ("Symbol", "Company"):
            return '"' + v.replace('"', '""') + '"' if any(ch in v for ch in ',"\r\n') else v
        if c in ("Volume", "Trades"):
            return str(v)
        return f"{v:.2f}"

    out = {}
    for name, rows in files.items():
        rows.sort(key=lambda r: (r["Volume"] is None, -(r["Volume"] or 0), r["Symbol"] is None, r["Symbol"] or "",
                                 r["LineNo"]))
        out[name] = [",".join(PROCESSED)] + [",".join(cell(c, r[c]) for c in PROCESSED) for r in rows]
    return out


def test_clean_files_match_python_formatting(spark, data_root):
    from marketbars.plans.landed import write_clean_csv as job

    for folder in ("sf0.001", "odd"):
        tables = os.path.join(data_root, folder)
        got = {}
        for r in job(spark, tables).collect():
            got.setdefault(r.FileName, {})[r.LineNo] = r.Line
        got = {k: [v[i] for i in sorted(v)] for k, v in got.items()}
        assert got == _expected_files(tables)


def test_names_in_the_output_folder_are_skipped(spark, small_dir):
    from marketbars.plans.landed import clean_daily_files

    target = new_work_dir(spark, "test-csv-done")
    first = clean_daily_files(spark, small_dir, output_dir=target)
    assert first.count() > 0
    again = clean_daily_files(spark, small_dir, output_dir=target)
    assert again.count() == 0
