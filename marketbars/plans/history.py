"""Jobs over the stored bar history: summaries, orderings, names and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketbars.operators import history as h
from marketbars.session import read_table
from marketbars.schema import PROCESSED


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bar_history")


def history_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, distinct symbols and date range of the history."""
    return h.history_summary(_history(spark, tables_dir))


def history_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per calendar month, the unit a partitioned history is split by."""
    return h.rows_per_month(_history(spark, tables_dir))


def approx_history_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact rows and approximate distinct symbols per trading day."""
    return h.approx_breadth_per_day(_history(spark, tables_dir))


def archive_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Download archive and daily file name of every trading date in the history."""
    return h.date_names(h.trading_dates(_history(spark, tables_dir)))


def format_trade_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trading date in the four stored text forms."""
    return h.date_texts(h.trading_dates(_history(spark, tables_dir)))


def duplicate_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated (Symbol, Date) pairs, exact repeats told from conflicting versions."""
    return h.duplicate_bars(_history(spark, tables_dir))


def sorted_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole history numbered by symbol, then date."""
    return h.sorted_history(_history(spark, tables_dir))


def history_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the sorted history."""
    return h.history_preview(_history(spark, tables_dir), n)


def top_by_volume(spark: SparkSession, tables_dir: str, n: int = 250) -> DataFrame:
    """The ``n`` most traded rows of each trading day."""
    return h.top_by_volume(_history(spark, tables_dir), n)


def enrich_with_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored bar with its sector and market-cap labels (null when unknown)."""
    bars = _history(spark, tables_dir).select(*PROCESSED)
    return h.enrich_with_master(bars, read_table(spark, tables_dir, "stock_master"))
