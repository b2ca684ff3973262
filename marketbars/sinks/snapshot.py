"""Saving raw daily files and publishing the latest-day snapshot."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.functions.dates import daily_name
from marketbars.streaming.steps import mark_done, names_in

SNAPSHOT = ["SessionDate", "Position", "Symbol", "Volume", "Close"]


def write_raw_daily(kept: DataFrame, target: str) -> None:
    """Write each session's kept lines, with every source column, as ``nse_<date>.csv``.

    ``kept`` has SessionDate, Header, Line, Volume, Symbol and LineNo.  Each
    day is one partition folder ``FileName=nse_<date>.csv`` holding the
    header and the lines by volume (high first), symbol and source line.
    Dynamic partition overwrite replaces only the days being written.
    """
    rows = kept.select(
        daily_name(F.col("SessionDate")).alias("FileName"), F.lit(1).alias("_kind"),
        "Volume", "Symbol", "LineNo", F.col("Line").alias("value"),
    )
    headers = kept.select(daily_name(F.col("SessionDate")).alias("FileName"), "Header").distinct().select(
        "FileName", F.lit(0).alias("_kind"), F.lit(None).cast("bigint").alias("Volume"),
        F.lit(None).cast("string").alias("Symbol"), F.lit(None).cast("bigint").alias("LineNo"),
        F.col("Header").alias("value"),
    )
    (headers.unionByName(rows)
     .repartition("FileName")
     .sortWithinPartitions("FileName", "_kind", F.col("Volume").desc_nulls_last(),
                           F.col("Symbol").asc_nulls_last(), F.col("LineNo").asc_nulls_last())
     .select("FileName", "value")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("FileName").text(target))


def publish_snapshot(snapshot: DataFrame, status: DataFrame, target: str) -> bool:
    """Replace the published snapshot and its one-row status together, unless there is no data.

    ``snapshot`` has SessionDate, Position, Symbol, Volume and Close.  When it
    is empty the published tables are left as they are and False is returned.
    Both tables go to a new folder, ``<target>/versions/<name>``.  They are
    published once a file in ``<target>/published`` bears that name, so
    readers never see one without the other.
    """
    if snapshot.isEmpty():
        return False
    spark = snapshot.sparkSession
    version = f"{len(names_in(spark, f'{target}/published')):012d}-{uuid.uuid4().hex}"
    snapshot.select(*SNAPSHOT).write.parquet(f"{target}/versions/{version}/snapshot")
    status.write.parquet(f"{target}/versions/{version}/status")
    mark_done(spark, f"{target}/published/{version}")
    return True


def published_folder(spark: SparkSession, target: str) -> str | None:
    """Folder with the tables ``snapshot`` and ``status`` published last, or None."""
    names = names_in(spark, f"{target}/published")
    return f"{target}/versions/{names[-1]}" if names else None
