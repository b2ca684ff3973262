"""Jobs that test trading rules on the past and spread risk over unlike stocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.operators import walk_forward
from marketbars.operators.correlation import most_correlated
from marketbars.operators.crossover import FAST, SLOW, crossover_results
from marketbars.operators.indicators import series_bars, split_adjusted
from marketbars.operators.model import NEUTRAL
from marketbars.operators.universe import exclude_funds
from marketbars.plans.loading import full_history
from marketbars.plans.model import stored_features
from marketbars.session import new_work_dir, read_table


def correlated_stocks(spark: SparkSession, tables_dir: str, n: int = 10, min_days: int = 60) -> DataFrame:
    """For every stock the ``n`` stocks that move most like it."""
    return most_correlated(series_bars(read_table(spark, tables_dir, "bar_history")).filter(F.col("Close").isNotNull()), n, min_days)


def compare_crossover_rules(spark: SparkSession, tables_dir: str, fast: list[int] = FAST, slow: list[int] = SLOW) -> DataFrame:
    """What every pair of a fast and a slow moving average would have earned over the history without holes."""
    series = series_bars(full_history(spark, tables_dir)).filter(F.col("Close").isNotNull())
    return crossover_results(split_adjusted(series, keep=("DailyReturnPct",)), fast, slow)


def walk_forward_backtest(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Retrain the return model every month on what was known by then, and buy each day's top ``n`` stocks.

    Funds are left out, and a feature that a young series lacks counts as neutral.
    """
    rows = stored_features(series_bars(full_history(spark, tables_dir)).transform(exclude_funds)).fillna(NEUTRAL)
    predicted = new_work_dir(spark, "expected")
    walk_forward.expected_returns(rows, walk_forward.monthly_models(rows)).write.parquet(predicted)
    return walk_forward.follow_capital(spark.read.parquet(predicted), n)
