"""Summaries, orderings and checks over the stored bar history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions.dates import (
    COMPACT_FORMAT,
    ISO_FORMAT,
    LABEL_FORMAT,
    archive_name,
    daily_name,
)
from marketbars.operators.joins import join_small
from marketbars.operators.ranking import number_rows, top_n_per_group
from marketbars.schema import PROCESSED


def union_days(days: list[DataFrame]) -> DataFrame:
    """Concatenate daily frames by column name, keeping repeats; absent columns become null."""
    if not days:
        raise ValueError("no daily data to combine")
    out = days[0]
    for d in days[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def history_summary(history: DataFrame) -> DataFrame:
    """Rows, exact distinct non-null symbols, and the first and last non-null date."""
    return history.agg(
        F.count(F.lit(1)).alias("Rows"),
        F.count_distinct("Symbol").alias("Symbols"),
        F.min("Date").alias("FirstDate"),
        F.max("Date").alias("LastDate"),
    )


def rows_per_month(history: DataFrame) -> DataFrame:
    """Rows per calendar month (first day of the month); null dates form one group."""
    return history.groupBy(F.trunc("Date", "month").alias("Month")).agg(F.count(F.lit(1)).alias("Rows"))


def approx_breadth_per_day(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and a HyperLogLog++ estimate of distinct symbols per trading day.

    The sketch is merged map-side, so a day's state stays a few kilobytes
    however many rows it has.
    """
    return (
        history.filter(F.col("Date").isNotNull())
        .groupBy("Date")
        .agg(F.count(F.lit(1)).alias("Rows"), F.approx_count_distinct("Symbol", rsd).cast("double").alias("ApproxSymbols"))
    )


def trading_dates(history: DataFrame) -> DataFrame:
    """Distinct non-null dates of the history."""
    return history.select("Date").filter(F.col("Date").isNotNull()).distinct()


def date_names(dates: DataFrame) -> DataFrame:
    """Each date's download archive name and daily file name."""
    return dates.select("Date", archive_name(F.col("Date")).alias("ArchiveName"), daily_name(F.col("Date")).alias("DailyName"))


def date_texts(dates: DataFrame) -> DataFrame:
    """Each date in the stored, compact, ISO and label text forms."""
    d = F.col("Date")
    return dates.select(
        "Date",
        F.concat(F.date_format(d, ISO_FORMAT), F.lit(" 00:00:00")).alias("Stored"),
        F.date_format(d, COMPACT_FORMAT).alias("Compact"),
        F.date_format(d, ISO_FORMAT).alias("Iso"),
        F.date_format(d, LABEL_FORMAT).alias("Label"),
    )


def duplicate_bars(history: DataFrame, columns: list[str] = PROCESSED) -> DataFrame:
    """(Symbol, Date) pairs with several rows: their row count and distinct versions.

    Exact repeats collapse map-side in the first aggregation, so a pair that
    repeats very often still ships one row per version and task.
    """
    versions = history.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy("Symbol", "Date")
        .agg(F.sum("_n").alias("Rows"), F.count(F.lit(1)).alias("Versions"))
        .filter(F.col("Rows") > 1)
    )


def history_order(columns: list[str] = PROCESSED) -> list:
    """Symbol, then Date, then every other column, ascending with nulls last."""
    rest = [c for c in columns if c not in ("Symbol", "Date")]
    return [F.col(c).asc_nulls_last() for c in ["Symbol", "Date"] + rest]


def sorted_history(history: DataFrame, columns: list[str] = PROCESSED) -> DataFrame:
    """All rows numbered by the history order, without gaps (range-partitioned sort)."""
    return number_rows(history.select(*columns), history_order(columns), stage_input=False).select("Position", *columns)


def history_preview(history: DataFrame, n: int = 5, columns: list[str] = PROCESSED) -> DataFrame:
    """The first ``n`` rows of the history order (a top-n, not a full sort)."""
    first = history.select(*columns).orderBy(*history_order(columns)).limit(n)
    w = Window.orderBy(*history_order(columns))
    return first.select(F.row_number().over(w).cast("bigint").alias("Position"), *columns)


def top_by_volume(history: DataFrame, n: int = 250) -> DataFrame:
    """The ``n`` most traded rows of each trading day, by volume, then symbol."""
    rest = [c for c in PROCESSED if c not in ("Date", "Volume", "Symbol")]
    order = [F.col("Volume").desc_nulls_last(), F.col("Symbol").asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in rest]
    dated = history.filter(F.col("Date").isNotNull())
    return top_n_per_group(dated, ["Date"], order, n).select("Date", "Position", "Symbol", "Volume", "Close")


def enrich_with_master(bars: DataFrame, master: DataFrame, symbol_col: str = "Symbol") -> DataFrame:
    """Left join of bars to the stock master on exact symbol; a stock listed twice doubles its bars."""
    dim = master.select(F.col("Stock").alias(symbol_col), "Sector", "MarketCap")
    return join_small(bars, dim, symbol_col, "left").select(*bars.columns, "Sector", "MarketCap")
