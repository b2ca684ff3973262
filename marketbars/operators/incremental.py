"""Deciding which processed files an incremental load appends.

A processed file takes part when its name is ``nse_<yyyy-MM-dd>.csv`` with
a valid date.  Files are considered in name order (date order).  A file is
skipped when the import ledger lists its name, when the date in its name
already has rows in the history, or when a file appended earlier in the same
run brought rows of that date.  Only names and dates are compared, never
content.

The first two tests are anti joins against small, distinct key sets.  The
third is an ordered dependency between files; it is reduced to the few dates
that an earlier file's rows share with a later file's name and resolved by a
fold over one row per candidate file, so no bar row takes part in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions.dates import daily_file_date
from marketbars.operators.joins import join_small


def candidate_files(names: DataFrame, name_col: str = "FileName") -> DataFrame:
    """Distinct names of the form nse_<yyyy-MM-dd>.csv, with their date."""
    return (
        names.select(F.col(name_col).alias("FileName")).distinct()
        .select("FileName", daily_file_date(F.col("FileName")).alias("FileDate"))
        .filter(F.col("FileDate").isNotNull())
    )


def mark_imported(candidates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add ``Imported``: the ledger lists the exact name."""
    listed = ledger.select("FileName").distinct().withColumn("Imported", F.lit(True))
    return candidates.join(listed, "FileName", "left").withColumn("Imported", F.coalesce("Imported", F.lit(False)))


def mark_date_loaded(candidates: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``DateLoaded``: the history has rows dated the file's name date."""
    loaded = (
        history.select(F.col("Date").alias("FileDate")).filter(F.col("FileDate").isNotNull()).distinct()
        .withColumn("DateLoaded", F.lit(True))
    )
    return candidates.join(loaded, "FileDate", "left").withColumn("DateLoaded", F.coalesce("DateLoaded", F.lit(False)))


def appended_files(cleaned: DataFrame, history: DataFrame, ledger: DataFrame, arrivals: DataFrame | None = None) -> DataFrame:
    """FileName and FileDate of every processed file the load appends.

    Files are taken in name order, or by arrival time and name if ``arrivals``
    (FileName, LandedAt) is given.  The ordered decision is a fold in one task
    over one row per open file (bounded by the number of daily files, not by
    the bars they hold).
    """
    cands = mark_date_loaded(mark_imported(candidate_files(cleaned), ledger), history)
    open_ = cands.filter(~F.col("Imported") & ~F.col("DateLoaded")).select("FileName", "FileDate")
    if arrivals is None:
        open_ = open_.withColumn("_turn", F.struct("FileName"))
    else:
        open_ = open_.join(arrivals, "FileName").withColumn("_turn", F.struct("LandedAt", "FileName")).drop("LandedAt")

    # Dates of an open file's rows that are the name date of a later open file.
    content = cleaned.select("FileName", "Date").filter(F.col("Date").isNotNull()).distinct()
    later = open_.select(F.col("_turn").alias("_later"), F.col("FileDate").alias("Date"))
    blocking = (
        join_small(content.join(open_.select("FileName", "_turn"), "FileName"), later, "Date")
        .filter(F.col("_later") > F.col("_turn"))
        .groupBy("FileName").agg(F.collect_set("Date").alias("Brings"))
    )
    files = open_.join(blocking, "FileName", "left").select(
        "_turn", "FileName", "FileDate", F.coalesce("Brings", F.array().cast("array<date>")).alias("Brings"))

    # Fold over the open files in their order: a file is appended unless an
    # earlier appended file brought rows of its date.
    ordered = files.agg(F.array_sort(F.collect_list(F.struct("_turn", "FileName", "FileDate", "Brings"))).alias("fs"))
    init = F.struct(F.array().cast("array<date>").alias("seen"), F.array().cast("array<string>").alias("taken"))

    def step(acc, f):
        take = ~F.array_contains(acc["seen"], f["FileDate"])
        return F.when(
            take,
            F.struct(F.array_union(acc["seen"], f["Brings"]).alias("seen"),
                     F.array_append(acc["taken"], f["FileName"]).alias("taken")),
        ).otherwise(acc)

    taken = ordered.select(F.explode(F.aggregate("fs", init, step)["taken"]).alias("FileName"))
    return open_.select("FileName", "FileDate").join(taken, "FileName", "left_semi")


def appended_rows(cleaned: DataFrame, files: DataFrame) -> DataFrame:
    """All processed rows of the appended files."""
    return join_small(cleaned, files.select("FileName"), "FileName", "left_semi")


def files_for_missing_days(dates: DataFrame, arrivals: DataFrame, history: DataFrame) -> DataFrame:
    """Date, FileName and Rows: for each day that ``history`` lacks, the one file to take it from.

    ``dates`` has FileName and Date of every landed row, or of every day in
    each file with its number of Rows; ``arrivals`` has FileName and LandedAt.
    The file with the most rows of the day is taken, among equals the one that
    landed last, then the first by name.
    """
    rows = F.sum("Rows") if "Rows" in dates.columns else F.count(F.lit(1))
    counts = dates.filter(F.col("Date").isNotNull()).groupBy("Date", "FileName").agg(rows.alias("Rows"))
    missing = counts.join(history.select("Date").distinct(), "Date", "left_anti").join(arrivals, "FileName")
    best = F.min(F.struct(-F.col("Rows"), -F.unix_micros("LandedAt"), F.col("FileName"), F.col("Rows")))
    return missing.groupBy("Date").agg(best.alias("_best")).select("Date", "_best.FileName", "_best.Rows")
