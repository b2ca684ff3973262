"""Jobs over the whole history after a load: checking it and summing it up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.operators.audit import audit
from marketbars.operators.indicators import series_bars, split_adjusted
from marketbars.operators.periods import period_bars
from marketbars.plans.loading import append_history, full_history


def audit_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bar of the loaded history that is missing or contradicts itself."""
    return audit(append_history(spark, tables_dir))


def weekly_monthly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split-adjusted bars per week and month over the history without holes."""
    series = series_bars(full_history(spark, tables_dir)).filter(F.col("Close").isNotNull())
    return period_bars(split_adjusted(series))
