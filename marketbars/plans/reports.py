"""Report jobs: prediction scoring, recommendations and performance measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.operators import reports as rep
from marketbars.operators.indicators import series_bars
from marketbars.session import new_work_dir, read_table


def _series(spark: SparkSession, tables_dir: str) -> DataFrame:
    bars = series_bars(read_table(spark, tables_dir, "bar_history"))
    return bars.filter(F.col("Close").isNotNull())


def _predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "predictions")


def prediction_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each prediction against the realised return of the stock's next bar."""
    return rep.prediction_results(_predictions(spark, tables_dir), _series(spark, tables_dir))


def daily_recommendations(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    """Daily top-``n`` predicted stocks with the day's close, volume and return."""
    return rep.recommendations(_predictions(spark, tables_dir), _series(spark, tables_dir), n)


def recommendations_with_sector(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    """The daily recommendations with each stock's sector and market-cap label."""
    recs = daily_recommendations(spark, tables_dir, n)
    return rep.with_master(recs, read_table(spark, tables_dir, "stock_master"))


def performance_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six measures of how well predictions matched realised returns."""
    return rep.performance_summary(prediction_results(spark, tables_dir))


def performance_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six measures, cumulative by date."""
    return rep.performance_by_date(prediction_results(spark, tables_dir))


def backtest_recommendations(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """What buying each day's top ``n`` recommendations would have earned, beside the market."""
    path = new_work_dir(spark, "next-returns")
    rep.with_next_return(_series(spark, tables_dir)).write.parquet(path)
    return rep.backtest(_predictions(spark, tables_dir), spark.read.parquet(path), n)


def sector_daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each sector moved on each trading day."""
    return rep.sector_report(_series(spark, tables_dir), read_table(spark, tables_dir, "stock_master"))
