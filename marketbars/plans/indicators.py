"""Indicator jobs over the stored history: one job per indicator, and the full table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.operators import indicators as ind
from marketbars.session import new_work_dir, read_table
from marketbars.sinks.indicators import read_indicator_table, write_indicator_table

log = logging.getLogger(__name__)


def _bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.series_bars(read_table(spark, tables_dir, "bar_history"))


def _rows(spark: SparkSession, tables_dir: str, *wanted: str) -> DataFrame:
    return ind.indicator_rows(_bars(spark, tables_dir), list(wanted))


def previous_close(spark: SparkSession, tables_dir: str, ambiguous_dir: str | None = None) -> DataFrame:
    """Each unambiguous bar with the close of the previous bar of its series.

    The (Symbol, Date) pairs left out because their rows conflict are saved
    to ``ambiguous_dir`` (a fresh folder under the shared folder by default).
    """
    target = ambiguous_dir or new_work_dir(spark, "ambiguous")
    ind.ambiguous_pairs(read_table(spark, tables_dir, "bar_history")).write.parquet(target)
    log.info("ambiguous (Symbol, Date) pairs left out of the series: %s", target)
    return _rows(spark, tables_dir, "LagClose").select("Symbol", "Date", "Close", "LagClose")


def ambiguous_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(Symbol, Date) pairs left out of the series because their rows conflict."""
    return ind.ambiguous_pairs(read_table(spark, tables_dir, "bar_history"))


def sma_9(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nine-bar simple moving average of the close."""
    return _rows(spark, tables_dir, "Sma9").select("Symbol", "Date", "Sma9")


def sma_44(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty-four-bar simple moving average of the close."""
    return _rows(spark, tables_dir, "Sma44").select("Symbol", "Date", "Sma44")


def sma_200(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-hundred-bar simple moving average of the close."""
    return _rows(spark, tables_dir, "Sma200").select("Symbol", "Date", "Sma200")


def avg_volume_20(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty-bar average volume."""
    return _rows(spark, tables_dir, "AvgVolume20").select("Symbol", "Date", "AvgVolume20")


def volume_ratio_20(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume relative to its twenty-bar average."""
    return _rows(spark, tables_dir, "VolumeRatio20").select("Symbol", "Date", "Volume", "VolumeRatio20")


def ema_20(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty-bar exponential moving average of the close."""
    return _rows(spark, tables_dir, "Ema20").select("Symbol", "Date", "Ema20")


def rsi_14(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fourteen-bar RSI with Wilder smoothing."""
    return _rows(spark, tables_dir, "Rsi14").select("Symbol", "Date", "Rsi14")


def macd_12_26_9(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MACD line, signal and histogram (12, 26, 9)."""
    return _rows(spark, tables_dir, "MacdLine", "MacdSignal", "MacdHist").select("Symbol", "Date", "MacdLine", "MacdSignal", "MacdHist")


def atr_14(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fourteen-bar average true range with Wilder smoothing."""
    return _rows(spark, tables_dir, "Atr14").select("Symbol", "Date", "Atr14")


def split_adjusted_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bar's prices and volume adjusted for later share splits."""
    return ind.split_adjusted(_bars(spark, tables_dir).filter(F.col("Close").isNotNull()))


def compute_indicators(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """All indicators for every bar, saved as the indicator table and read back.

    The table goes to ``<output_dir>/bars`` as Parquet by quarter, with the
    states from which later bars continue; the (Symbol, Date) pairs left out for conflicting rows are saved beside it under
    ``<output_dir>/ambiguous``.
    """
    target = output_dir or new_work_dir(spark, "indicators")
    history = read_table(spark, tables_dir, "bar_history")
    write_indicator_table(history, f"{target}/bars")
    ind.ambiguous_pairs(history).write.parquet(f"{target}/ambiguous")
    return read_indicator_table(spark, f"{target}/bars")
