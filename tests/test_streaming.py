"""Streaming ingest equals the batch load, and a restart neither loses nor repeats files."""

from __future__ import annotations

import datetime as dt

import pytest
from landed_files import landed_frame
from marketbars.session import new_work_dir
from marketbars.streaming import snapshot
from test_archives import _archives


def _land(spark, folder, files, order):
    """Write each landed file as its own Parquet file, in arrival order."""
    frame = landed_frame(spark, files)
    for i, name in enumerate(order):
        frame.filter(frame.file_name == name).coalesce(1).write.mode("append").parquet(f"{folder}/arrival={i:03d}")


def test_snapshot_stream_keeps_newest_usable_day(spark):
    work = new_work_dir(spark, "snap-stream")
    landing = new_work_dir(spark, "downloads")
    archives = _archives(spark)
    for i, name in enumerate(["BhavCopy_NSE_CM_0_0_0_20260703_F_0000.csv.zip",
                              "BhavCopy_NSE_CM_0_0_0_20260701_F_0000.csv.zip",
                              "BhavCopy_NSE_CM_0_0_0_20260706_F_0000.csv.zip"]):
        archives.filter(archives.archive_name == name).coalesce(1).write.parquet(f"{landing}/a={i}")
    stream = (spark.readStream.schema(snapshot.ARCHIVE_DDL).option("recursiveFileLookup", "true")
              .option("maxFilesPerTrigger", 1).parquet(landing))
    target = f"{work}/published"
    snapshot.start_snapshot(stream, target, work, f"{work}/ck").awaitTermination()
    rows = snapshot.current_snapshot(spark, target).orderBy("Position").collect()
    assert [(r.SessionDate, r.Symbol) for r in rows] == [(dt.date(2026, 7, 3), "BBB"), (dt.date(2026, 7, 3), "AAA")]
