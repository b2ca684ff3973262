"""Files in folders become the same rows as the tables they were written from."""

from __future__ import annotations

import datetime as dt
import zipfile

import pytest
from marketbars.session import new_work_dir
from marketbars.sinks.snapshot import publish_snapshot, published_folder
from marketbars.sources import archives

HEADER = "Date,Symbol,Company,Open,High,Low,Close,PrevClose,Volume,TradedValue,Trades"
LINES = ['02-01-2024,AAA,"A ""Big"", Co",10,12,9,11,10,500,5500.5,7', "02-01-2024,BBB,Bé,0,0,0,4.25,,,,", "junk,CCC,C,1,1,1,1,1,900,1,1"]


def test_download_time_in_a_repeated_hour(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = [1762061400 + 3600 * i for i in range(3)]  # 01:30, 01:30 again and 02:30 on a day that clocks go back
        rows = spark.createDataFrame([(str(t), t, b"") for t in times], "archive_name string, t bigint, payload binary")
        rows = rows.selectExpr("archive_name", "timestamp_seconds(t) AS fetched_at", "payload")
        got = archives.archive_lines(rows).selectExpr("ArchiveName", "unix_seconds(FetchedAt) AS t").collect()
        assert {r.ArchiveName: r.t for r in got} == {str(t): t for t in times}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_snapshot_and_status_change_together(spark):
    target = new_work_dir(spark, "publish-test")
    day = lambda d: spark.createDataFrame([(dt.date(2024, 1, d), 1, "AAA", 5, 1.0)], "SessionDate date, Position int, Symbol string, Volume bigint, Close double")
    status = lambda text: spark.createDataFrame([(text,)], "Status string")
    assert published_folder(spark, target) is None
    assert publish_snapshot(day(2), status("second"), target)

    # a stop between the two tables leaves the earlier pair
    broken = status("third").selectExpr("raise_error(Status) AS Status")
    try:
        publish_snapshot(day(3), broken, target)
    except Exception as error:
        assert "third" in str(error)
    folder = published_folder(spark, target)
    assert spark.read.parquet(f"{folder}/snapshot").first().SessionDate == dt.date(2024, 1, 2)
    assert spark.read.parquet(f"{folder}/status").first().Status == "second"

    assert publish_snapshot(day(3), status("third"), target)
    assert not publish_snapshot(day(4).filter("false"), status("fourth"), target)
    folder = published_folder(spark, target)
    assert spark.read.parquet(f"{folder}/snapshot").first().SessionDate == dt.date(2024, 1, 3)
    assert spark.read.parquet(f"{folder}/status").first().Status == "third"
