"""Session lookups for as-of dates: the lookback weekdays and the newest traded one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.operators.universe import candidate_sessions as lookback, is_fund_symbol, latest_session as newest
from marketbars.session import read_table


def _asof_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    preds = read_table(spark, tables_dir, "predictions")
    return preds.select(F.col("Date").alias("AsOf")).filter(F.col("AsOf").isNotNull()).distinct()


def candidate_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekdays among each as-of date and the four days before it."""
    return lookback(_asof_dates(spark, tables_dir))


def latest_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each as-of date, the newest lookback weekday with ordinary-share bars."""
    history = read_table(spark, tables_dir, "bar_history")
    dates = history.filter(~is_fund_symbol(F.col("Symbol"))).select("Date")
    return newest(_asof_dates(spark, tables_dir), dates)
