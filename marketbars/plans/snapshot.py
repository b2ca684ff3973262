"""Jobs over the zipped daily downloads: scanning, status lines, raw files, snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.functions.csvtext import cells_map, split_cells, split_header
from marketbars.functions.dates import ARCHIVE_PREFIX, ARCHIVE_SUFFIX, status_line
from marketbars.operators import snapshot as snap
from marketbars.operators.joins import join_small
from marketbars.operators.ranking import number_rows
from marketbars.session import new_work_dir
from marketbars.sinks.snapshot import publish_snapshot, write_raw_daily as write_days
from marketbars.sources import archives as arc
from marketbars.sources.textfiles import read_numbered_lines

DEFAULT_ASOF = dt.date(2025, 12, 31)


def staged_lines(spark: SparkSession, tables_dir: str, names: list[str] | None = None) -> DataFrame:
    """Unzip every archive, or those called ``names``, once; keep the lines as Parquet in the shared folder."""
    archives = arc.read_archives(spark, tables_dir)
    if names is not None:
        archives = archives.filter(F.col("archive_name").isin(names))
    path = new_work_dir(spark, "archive-lines")
    arc.archive_lines(archives).write.parquet(path)
    return spark.read.parquet(path)


def scan_zip_archives(spark: SparkSession, tables_dir: str, rejected_dir: str | None = None) -> DataFrame:
    """Data lines of each archive's first member as header-name to cell maps.

    Archives are unzipped once; those that cannot be read are saved with
    their reason to ``rejected_dir`` (a fresh folder under the shared folder
    by default) and the others still load.
    """
    lines = staged_lines(spark, tables_dir)
    target = rejected_dir or new_work_dir(spark, "rejected-archives")
    lines.filter(F.col("Error").isNotNull()).select(
        F.col("ArchiveName").alias("Name"), F.lit(arc.UNREADABLE).alias("Reason"), F.col("Error").alias("Detail"),
    ).write.parquet(target)
    readable = lines.filter(F.col("Error").isNull() & (F.col("LineNo") > 0))
    return readable.select(
        "ArchiveName", "LineNo",
        cells_map(split_header(F.col("Header")), split_cells(F.col("Line"))).alias("Cells"),
    )


def snapshot_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The status line of every readable archive, in India Standard Time."""
    return snap.status_rows(arc.readable_archives(arc.read_archives(spark, tables_dir)))


def latest_snapshot(lines: DataFrame, asof: dt.date | None) -> DataFrame:
    """The ranked snapshot rows of the newest usable session (none if there is none)."""
    kept = snap.kept_rows(lines)
    chosen = snap.newest_usable_date(kept, asof)
    day = kept.join(F.broadcast(chosen), "SessionDate", "left_semi")
    return number_rows(day, snap.volume_rank_order(), position_type="int", stage_input=False)


def fetch_latest_snapshot(spark: SparkSession, tables_dir: str, asof: dt.date = DEFAULT_ASOF,
                          output_dir: str | None = None) -> DataFrame:
    """Publish the newest usable download within five weekdays of ``asof``.

    Unzips only the candidate days' archives.  Saves the kept day as its raw
    daily file and publishes the snapshot with its status line; leaves them
    untouched when no day qualifies.  Returns the snapshot rows.
    """
    days = [asof - dt.timedelta(days=n) for n in range(5)]
    names = [f"{ARCHIVE_PREFIX}{day:%Y%m%d}{ARCHIVE_SUFFIX}" for day in days if day.weekday() < 5]
    target = output_dir or new_work_dir(spark, "snapshot")
    ranked = latest_snapshot(staged_lines(spark, tables_dir, names), asof)
    write_days(ranked, f"{target}/daily")
    status = ranked.select("ArchiveName", "SessionDate", "FetchedAt").distinct().select(
        "ArchiveName", status_line(F.col("SessionDate"), F.col("FetchedAt")).alias("Status"))
    publish_snapshot(ranked, status, target)
    return ranked.select("SessionDate", "Position", "Symbol", "Volume", "Close")


def raw_daily_files(spark: SparkSession, target: str) -> DataFrame:
    """Saved daily files read back: FileName, Position of each data line, Cells."""
    lines = read_numbered_lines(spark, target, name_column="FileName")
    header = lines.filter(F.col("LineNo") == 1).select("FileName", split_header(F.col("Line")).alias("Names"))
    data = lines.filter(F.col("LineNo") > 1)
    return join_small(data, header, "FileName").select(
        "FileName", (F.col("LineNo") - 1).cast("int").alias("Position"),
        cells_map(F.col("Names"), split_cells(F.col("Line"))).alias("Cells"),
    )


def write_raw_daily(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Save every usable download as its filtered, volume-sorted daily file; read them back."""
    target = output_dir or new_work_dir(spark, "raw-daily")
    write_days(snap.kept_rows(staged_lines(spark, tables_dir)), target)
    return raw_daily_files(spark, target)
