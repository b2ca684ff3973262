"""Incremental loading of processed files into the history, and what follows it.

``incremental_load`` is the loader: it drops the files that are already
loaded, decides by the dates in the others which of them to append, cleans
these (staged as Parquet in the shared folder), and commits their rows and
ledger rows in one step.
A run stopped at any point has loaded nothing and can simply run again.

The jobs below run it against a history table and ledger created in a fresh
work folder from the stored ``bar_history`` and ``import_ledger`` tables.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.functions.dates import archive_date, daily_file_date, daily_name, parse_trade_date
from marketbars.operators import incremental as inc
from marketbars.operators.breadth import breadth_per_period
from marketbars.operators.history import history_summary
from marketbars.operators.joins import join_small
from marketbars.operators.ranking import number_rows
from marketbars.operators.snapshot import kept_rows
from marketbars.plans.landed import cleaned_rows
from marketbars.schema import CLEANED, INDICATOR_TABLE, LEDGER_DDL, PROCESSED
from marketbars.session import new_work_dir, read_table
from marketbars.sinks import history as sink
from marketbars.sinks.indicators import read_indicator_table, refresh_indicator_table, write_indicator_table
from marketbars.sinks.snapshot import write_raw_daily
from marketbars.sources.archives import UNREADABLE, archive_lines
from marketbars.sources.folders import read_archive_folder, read_daily_files
from marketbars.sources.landed import date_cells, rejected_landed_files
from marketbars.sources.textfiles import list_file_names

log = logging.getLogger(__name__)


@dataclass
class LoadRun:
    """Where one load run keeps its tables and stages."""

    history: str
    ledger: str
    files: str
    appended: str


def days_in_files(landed: DataFrame, stage: str) -> DataFrame:
    """FileName, Date and Rows of every day in each loadable file, stored at ``stage``.

    Only date cells are read, and each distinct text of a file is parsed once.
    """
    texts = date_cells(landed).filter("Loadable").groupBy("FileName", "Raw").agg(F.count(F.lit(1)).alias("_rows"))
    days = texts.select("FileName", parse_trade_date(F.col("Raw")).alias("Date"), "_rows")
    days.groupBy("FileName", "Date").agg(F.sum("_rows").alias("Rows")).write.parquet(stage)
    return landed.sparkSession.read.parquet(stage)


def incremental_load(landed: DataFrame, history_path: str, ledger_path: str, work: str,
                     imported_at: dt.datetime | None = None, dates: DataFrame | None = None) -> LoadRun:
    """Decide which of the files not loaded yet to append, clean them, and commit rows and ledger rows together.

    ``dates`` may give the ``days_in_files`` of all landed files if they are known already.
    """
    spark = landed.sparkSession
    run = LoadRun(history_path, ledger_path, f"{work}/files", f"{work}/appended")
    days = sink.read_days(spark, history_path)
    ledger = sink.read_ledger(spark, history_path, ledger_path)
    if dates is None:
        dates = days_in_files(open_lines(landed, days, ledger), f"{work}/dates")
    inc.appended_files(dates, days, ledger).write.parquet(run.files)
    files = spark.read.parquet(run.files)
    lines = join_small(landed, files.select(F.col("FileName").alias("file_name")), "file_name", "left_semi")
    cleaned_rows(lines).write.option("compression", "zstd").parquet(run.appended)
    appended = spark.read.parquet(run.appended)
    sink.commit_load(appended, sink.ledger_rows(files, imported_at), history_path, ledger_path)
    per_file = appended.groupBy("FileName").count()
    total = sink.read_days(spark, history_path).agg(F.coalesce(F.sum("Rows"), F.lit(0))).first()[0]
    log.info("appended %s; history now holds %d rows",
             {r["FileName"]: r["count"] for r in per_file.toLocalIterator()}, total)
    return run


def open_lines(landed: DataFrame, history: DataFrame, ledger: DataFrame) -> DataFrame:
    """Lines of the landed files that are neither in the ledger nor of a loaded date.

    Only names and dates are compared before any line is split, so a daily
    load costs as much as its new files.
    """
    names = inc.candidate_files(landed.select(F.col("file_name").alias("FileName")))
    names = inc.mark_date_loaded(inc.mark_imported(names, ledger), history).filter(~F.col("Imported") & ~F.col("DateLoaded"))
    return join_small(landed, names.select(F.col("FileName").alias("file_name")), "file_name", "left_semi")


def create_tables(spark: SparkSession, tables_dir: str, work: str) -> tuple[str, str]:
    """A history table and a ledger in ``work``, first written from the stored tables."""
    history_path, ledger_path = f"{work}/history", f"{work}/ledger"
    sink.commit_load(read_table(spark, tables_dir, "bar_history"), read_table(spark, tables_dir, "import_ledger"),
                     history_path, ledger_path)
    return history_path, ledger_path


def _run(spark: SparkSession, tables_dir: str) -> LoadRun:
    work = new_work_dir(spark, "load")
    history_path, ledger_path = create_tables(spark, tables_dir, work)
    return incremental_load(read_table(spark, tables_dir, "bhav_rows"), history_path, ledger_path, work)


def load_history_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows appended by one incremental load, with their file name and line."""
    return spark.read.parquet(_run(spark, tables_dir).appended)


def record_imports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger rows one incremental load adds, one per appended file."""
    run = _run(spark, tables_dir)
    added = spark.read.parquet(run.files).select("FileName")
    return sink.read_ledger(spark, run.history, run.ledger).join(added, "FileName", "left_semi")


def append_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history table read back after the load appended its rows."""
    return sink.read_history(spark, _run(spark, tables_dir).history)


def history_breadth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and approximate distinct symbols of the loaded history per month, quarter and year, from what loads noted per day."""
    return breadth_per_period(sink.read_days(spark, _run(spark, tables_dir).history))


def _candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    landed = read_table(spark, tables_dir, "bhav_rows")
    return inc.candidate_files(landed.select(F.col("file_name").alias("FileName")))


def skip_imported_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the ledger already lists each loadable file name."""
    ledger = read_table(spark, tables_dir, "import_ledger")
    return inc.mark_imported(_candidates(spark, tables_dir), ledger).select("FileName", "Imported")


def skip_loaded_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the history already has rows on each loadable file's name date."""
    history = read_table(spark, tables_dir, "bar_history")
    return inc.mark_date_loaded(_candidates(spark, tables_dir), history).select("FileName", "FileDate", "DateLoaded")


def files_to_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The files the next load appends, with their dates and data-line counts."""
    history, ledger = read_table(spark, tables_dir, "bar_history"), read_table(spark, tables_dir, "import_ledger")
    dates = days_in_files(open_lines(read_table(spark, tables_dir, "bhav_rows"), history, ledger), new_work_dir(spark, "file-days"))
    counts = dates.groupBy("FileName").agg(F.sum("Rows").alias("Rows"))
    return inc.appended_files(dates, history, ledger).join(counts, "FileName").select("FileName", "FileDate", "Rows")


def assemble_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole history after a load, numbered by symbol and date, with each row's source.

    Raises when the history has no rows.  The row count and distinct symbols
    are logged.
    """
    run = _run(spark, tables_dir)
    old = read_table(spark, tables_dir, "bar_history").select(F.lit("history").alias("Source"), *PROCESSED)
    new = spark.read.parquet(run.appended).select(F.col("FileName").alias("Source"), *PROCESSED)
    whole = old.unionByName(new)
    if whole.isEmpty():
        raise ValueError("the history has no rows to assemble")
    summary = history_summary(whole).first()
    log.info("history: %d rows, %d symbols", summary["Rows"], summary["Symbols"])
    rest = [c for c in PROCESSED if c not in ("Symbol", "Date")]
    order = [F.col(c).asc_nulls_last() for c in ["Symbol", "Date", "Source"] + rest]
    ranked = number_rows(whole, order, stage_input=False)
    return ranked.select("Position", "Source", *PROCESSED)


def _refresh(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, str]:
    """Write the indicator table, load the landed files and refresh it: the changed rows and the table."""
    work = new_work_dir(spark, "refresh")
    table = f"{work}/indicators"
    write_indicator_table(read_table(spark, tables_dir, "bar_history"), table)
    history_path, ledger_path = create_tables(spark, tables_dir, work)
    run = incremental_load(read_table(spark, tables_dir, "bhav_rows"), history_path, ledger_path, work)
    history = sink.read_history(spark, run.history)
    return refresh_indicator_table(history, spark.read.parquet(run.appended), table), table


def refresh_indicators_after_late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator rows that change after a load: affected symbols from their earliest new date."""
    return _refresh(spark, tables_dir)[0]


def indicator_table_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole indicator table after a refresh; Refreshed marks the rows that the refresh changed."""
    changed, table = _refresh(spark, tables_dir)
    # All of a symbol's rows from its first changed one on were refreshed.
    first = changed.groupBy("Symbol").agg(F.min("Date").alias("_first"))
    return (join_small(read_indicator_table(spark, table), first, "Symbol", "left")
            .select(*INDICATOR_TABLE, F.coalesce(F.col("Date") >= F.col("_first"), F.lit(False)).alias("Refreshed")))


def reload_days(landed: DataFrame, history_path: str, work: str) -> None:
    """Replace every stored day that a landed file named after it has rows of.

    The import ledger plays no part, so a corrected file reaches a history
    that loads would skip it for.  Days the history lacks are not added.
    """
    spark = landed.sparkSession
    days = sink.read_days(spark, history_path)
    names = inc.mark_date_loaded(inc.candidate_files(landed.select(F.col("file_name").alias("FileName"))), days).filter("DateLoaded")
    lines = join_small(landed, names.select(F.col("FileName").alias("file_name")), "file_name", "left_semi")
    cleaned_rows(lines).filter(F.col("Date") == daily_file_date(F.col("FileName"))).write.parquet(f"{work}/corrected")
    sink.replace_days(spark.read.parquet(f"{work}/corrected"), history_path)


def reload_corrected_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history after its days were replaced by their landed files, with each row's source."""
    work = new_work_dir(spark, "reload")
    history_path, _ = create_tables(spark, tables_dir, work)
    reload_days(read_table(spark, tables_dir, "bhav_rows"), history_path, work)
    return sink.read_history_sources(spark, history_path)


def fill_days(landed: DataFrame, history_path: str, ledger_path: str, work: str, dates: DataFrame | None = None) -> DataFrame:
    """Add every day that the history lacks from the landed file with most of its rows; the added rows.

    The names of files and the import ledger play no part, so days that only a
    backfill or a misnamed file holds are found too.  Only the date cells of
    all files are parsed; lines are cleaned for the chosen files.  All rows
    become visible in one step.  The days, their files and row counts are
    logged and stored in ``<work>/days``.  ``dates`` may give the
    ``days_in_files`` of all landed files if they are known already.
    """
    spark = landed.sparkSession
    if dates is None:
        dates = days_in_files(landed, f"{work}/dates")
    arrivals = landed.groupBy(F.col("file_name").alias("FileName")).agg(F.max("landed_at").alias("LandedAt"))
    inc.files_for_missing_days(dates, arrivals, sink.read_days(spark, history_path)).write.parquet(f"{work}/days")
    days = spark.read.parquet(f"{work}/days")
    lines = join_small(landed, days.select(F.col("FileName").alias("file_name")).distinct(), "file_name", "left_semi")
    # The lines of the few chosen files lie close together: dealt out, they keep more than a few tasks busy.
    parts = max(landed.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism)
    join_small(cleaned_rows(lines, parts=parts), days.drop("Rows"), ["FileName", "Date"], "left_semi").select(*CLEANED).write.option("compression", "zstd").parquet(f"{work}/added")
    added = spark.read.parquet(f"{work}/added")
    if not days.isEmpty():
        sink.commit_load(added, spark.createDataFrame([], LEDGER_DDL), history_path, ledger_path)
    for day in days.orderBy("Date").toLocalIterator():
        log.info("filled %s from %s: %d rows", day["Date"], day["FileName"], day["Rows"])
    return added


def _filled(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, str]:
    """Load the landed files, then fill the missing days: the added rows and the history table."""
    work = new_work_dir(spark, "fill")
    history_path, ledger_path = create_tables(spark, tables_dir, work)
    landed = read_table(spark, tables_dir, "bhav_rows")
    dates = days_in_files(landed, f"{work}/dates")
    incremental_load(landed, history_path, ledger_path, work, dates=dates)
    return fill_days(landed, history_path, ledger_path, f"{work}/filled", dates), history_path


def fill_missing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the trading days that the regular load leaves out."""
    return _filled(spark, tables_dir)[0]


def full_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history after a load, with its missing days filled."""
    return sink.read_history(spark, _filled(spark, tables_dir)[1])


def load_archive_folder(spark: SparkSession, folder: str, history_path: str, ledger_path: str, daily: str, work: str) -> LoadRun:
    """Load a folder of zipped downloads: each new day's ordinary shares, saved below ``daily`` and loaded once.

    Archives whose daily file is in the ledger are not opened.  Archives and
    files that cannot load are listed with the reason in ``<work>/rejected``.
    """
    ledger = sink.read_ledger(spark, history_path, ledger_path)
    names = list_file_names(spark, f"{folder}/*.zip").select("FileName", daily_name(archive_date(F.col("FileName"))).alias("_daily"))
    new = names.join(ledger.select(F.col("FileName").alias("_daily")), "_daily", "left_anti").collect()
    archive_lines(read_archive_folder(spark, folder, [r["FileName"] for r in new])).write.parquet(f"{work}/lines")
    lines = spark.read.parquet(f"{work}/lines")
    write_raw_daily(kept_rows(lines), daily)
    landed = read_daily_files(spark, daily, sorted({r["_daily"] for r in new if r["_daily"]}))
    bad = lines.filter("Error is not null").select(F.col("ArchiveName").alias("Name"), F.lit(UNREADABLE).alias("Reason"))
    bad.unionByName(rejected_landed_files(landed)).write.parquet(f"{work}/rejected")
    return incremental_load(landed, history_path, ledger_path, work)


def write_bounded_history(spark: SparkSession, tables_dir: str, max_rows: int = sink.DEFAULT_MAX_ROWS,
                          output_dir: str | None = None) -> DataFrame:
    """The history written as files of at most ``max_rows`` rows: each file and its row count."""
    target = output_dir or new_work_dir(spark, "bounded")
    sink.write_bounded(read_table(spark, tables_dir, "bar_history"), target, max_rows)
    return sink.file_row_counts(spark, target)
