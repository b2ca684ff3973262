"""Jobs over the landed daily files: scanning, normalizing, cleaning, ranking."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketbars.functions.dates import daily_file_date, normal_file_name, parse_trade_date
from marketbars.functions.metrics import with_daily_metrics
from marketbars.operators.cleaning import clean_bars, skip_done_files, volume_order
from marketbars.operators.history import history_summary
from marketbars.operators.ranking import number_rows
from marketbars.operators.universe import filter_ordinary_shares as keep_ordinary
from marketbars.operators.universe import latest_session
from marketbars.session import new_work_dir, read_table
from marketbars.sinks.clean_csv import write_clean_csv as write_csv_files
from marketbars.sources import landed as src
from marketbars.sources.archives import rejected_archives, read_archives
from marketbars.sources.folders import read_clean_files, read_processed_lines
from marketbars.sources.textfiles import folder_exists, list_file_names, read_numbered_lines
from marketbars.schema import CLEANED, PROCESSED

log = logging.getLogger(__name__)

DEFAULT_ASOF = dt.date(2025, 12, 31)


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bhav_rows")


def scan_day_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data line as a map from its own file's header names to its cells."""
    return src.scan_day_files(_landed(spark, tables_dir))


def header_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which source column feeds each canonical column, per landed file."""
    return src.header_mapping(_landed(spark, tables_dir))


def normalize_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed canonical bar per data line of every loadable file, any layout."""
    return src.normalize_bars(_landed(spark, tables_dir)).select(*src.NORMALIZED)


def rejected_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files lacking a canonical column and archives that cannot be read."""
    files = src.rejected_landed_files(_landed(spark, tables_dir))
    archives = rejected_archives(read_archives(spark, tables_dir))
    return files.unionByName(archives)


def daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return, range, range percent and gap percent of every landed bar, rounded."""
    bars = src.normalize_bars(_landed(spark, tables_dir)).transform(with_daily_metrics)
    return bars.select("FileName", "LineNo", "DailyReturnPct", "DailyRange", "RangePct", "GapPct")


def filter_ordinary_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed bars of ordinary shares: series EQ and no fund keyword in the symbol."""
    bars = src.normalize_bars(_landed(spark, tables_dir)).transform(keep_ordinary)
    return bars.select("FileName", "LineNo", "Date", "Symbol", "Series")


def volume_rank_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's bars numbered by volume, highest first, as the cleaner writes them."""
    bars = src.normalize_bars(_landed(spark, tables_dir)).select("FileName", "LineNo", "Symbol", "Volume")
    ranked = number_rows(bars, volume_order(), groups=["FileName"], position_type="int")
    return ranked.select("FileName", "LineNo", "Symbol", "Volume", "Position")


def parse_trade_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct trade-date text of the landed files with its day-first parse."""
    return src.trade_date_texts(_landed(spark, tables_dir))


def rows_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines and distinct trading dates of each landed file (0 dates if rejected)."""
    cells = src.date_cells(_landed(spark, tables_dir))
    dated = cells.select("FileName", F.when(F.col("Loadable"), parse_trade_date(F.col("Raw"))).alias("Date"))
    return dated.groupBy("FileName").agg(
        F.count(F.lit(1)).alias("Rows"), F.count_distinct("Date").alias("Dates"),
    )


def _file_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _landed(spark, tables_dir).select(F.col("file_name").alias("FileName")).distinct()


def file_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trading date in each landed name of the form nse_<yyyy-MM-dd>.csv."""
    return _file_names(spark, tables_dir).select("FileName", daily_file_date(F.col("FileName")).alias("FileDate"))


def normalize_file_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """d_m_yyyy.csv names mapped to nse_<yyyy-MM-dd>.csv; other names unchanged."""
    return _file_names(spark, tables_dir).select("FileName", normal_file_name(F.col("FileName")).alias("NormalName"))


def files_in_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed file names numbered in code-point order (date order for daily names).

    One row per file reaches the window, so its single partition holds the
    file listing, not the data.
    """
    w = Window.orderBy(F.col("FileName"))
    return _file_names(spark, tables_dir).select("FileName", F.row_number().over(w).alias("Position"))


def cleaned_rows(landed: DataFrame, done_names: DataFrame | None = None, parts: int | None = None) -> DataFrame:
    """Processed bars of every pending, loadable landed file (no row filtered), worked out in ``parts`` tasks if given."""
    pending = skip_done_files(landed.withColumnRenamed("file_name", "FileName"), done_names)
    return src.normalize_bars(pending.withColumnRenamed("FileName", "file_name"), parts).transform(clean_bars)


def clean_daily_files(spark: SparkSession, tables_dir: str, done_names: DataFrame | None = None,
                      output_dir: str | None = None) -> DataFrame:
    """Clean every pending landed file and write one CSV per file.

    A file is pending unless its name is in ``done_names`` or, when that is
    not given, already present in ``output_dir``; only names are compared.
    The processed rows are staged once as Parquet in the shared folder; the
    CSV files are written from that stage and the stage is returned, so the
    cleaning work runs once however the result is used afterwards.
    """
    if done_names is None and output_dir is not None and folder_exists(spark, output_dir):
        done_names = list_file_names(spark, output_dir)
    rows = cleaned_rows(_landed(spark, tables_dir), done_names)
    stage = new_work_dir(spark, "cleaned")
    rows.write.parquet(stage)
    staged = spark.read.parquet(stage)
    write_csv_files(staged, output_dir or new_work_dir(spark, "clean-csv"))
    return staged


def write_clean_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean CSV files as written, read back line by line (line 1 is the header)."""
    target = new_work_dir(spark, "clean-csv")
    clean_daily_files(spark, tables_dir, output_dir=target)
    return read_numbered_lines(spark, target)


def reload_clean_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bars of the clean CSV files, read back with their types."""
    target = new_work_dir(spark, "clean-csv")
    clean_daily_files(spark, tables_dir, output_dir=target)
    return read_clean_files(spark, target)


def read_processed_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The folder of clean CSV files as one history, numbered by symbol and date.

    The row count and the distinct symbols are logged.
    """
    target = new_work_dir(spark, "clean-csv")
    clean_daily_files(spark, tables_dir, output_dir=target)
    order = [F.col(c).asc_nulls_last() for c in ("Symbol", "Date", "FileName", "LineNo")]
    ranked = number_rows(read_processed_lines(spark, target), order)
    summary = history_summary(ranked).first()
    log.info("processed files: %d rows, %d symbols", summary["Rows"], summary["Symbols"])
    return ranked.select("Position", "FileName", "LineNo", *PROCESSED)


def latest_session_bars(spark: SparkSession, tables_dir: str, asof: dt.date = DEFAULT_ASOF) -> DataFrame:
    """Ordinary shares of the newest session within five weekdays of ``asof``, by volume.

    Two passes over the landed lines, neither of which writes them: the first
    reduces the kept rows to their distinct dates in the lookback (one row per
    day, aggregated map-side) to find the session; the second keeps only that
    day's rows, which alone are staged and numbered.
    """
    kept = src.normalize_bars(_landed(spark, tables_dir)).transform(keep_ordinary)
    asof_df = spark.range(1).select(F.lit(asof).cast("date").alias("AsOf"))
    start = asof - dt.timedelta(days=4)
    recent = kept.select("Date").filter((F.col("Date") >= F.lit(start)) & (F.col("Date") <= F.lit(asof)))
    session = latest_session(asof_df, recent).select(F.col("Session").alias("Date"))
    day = kept.join(F.broadcast(session), "Date", "left_semi").transform(clean_bars)
    order = [F.col("Volume").desc_nulls_last(), F.col("Symbol").asc_nulls_last(),
             F.col("FileName").asc_nulls_last(), F.col("LineNo").asc_nulls_last()]
    ranked = number_rows(day, order, position_type="int")
    return ranked.select("Position", *CLEANED)
