"""A next-day return model trained on indicator features, producing daily scores.

Features are taken from each bar and its indicators; the target is the
stored daily return of the symbol's next bar in its series.  The model is a
Spark ML linear regression with a little elastic-net regularisation, fitted
with distributed aggregation, so training scales with the history.  The
predicted return is turned into a daily Score from 40 to 95 by its rank among
that day's predictions, the shape the recommendation reports consume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.operators.indicators import indicator_rows
from marketbars.operators.joins import join_small
from marketbars.operators.ranking import number_rows

FEATURES = [
    "ret_1", "range_pct", "gap_pct", "close_vs_sma9", "close_vs_sma44", "rsi", "macd_hist_pct",
    "volume_ratio", "atr_pct",
]
#: What a feature is taken as where a young series does not have it yet: no change, or the middle of its range.
NEUTRAL = {name: 0.0 for name in FEATURES} | {"rsi": 50.0, "volume_ratio": 1.0}
SCORE_LOW, SCORE_HIGH = 40.0, 95.0
_INDICATORS = ["Sma9", "Sma44", "Rsi14", "MacdHist", "Atr14", "VolumeRatio20"]


def _rel(a: Column, b: Column) -> Column:
    return F.try_divide(a - b, F.nullif(b, F.lit(0.0)))


def feature_rows(bars: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per (Symbol, Date) with a Close: the features and the next bar's return and date
    (``label`` and ``label_date``, null on the last bar).

    ``bars`` is ``series_bars`` output; of its Close and Volume, those named in
    ``keep`` stay.  All of it comes from the one shuffle by symbol that the
    indicators need.
    """
    rows = indicator_rows(bars.filter(F.col("Close").isNotNull()), _INDICATORS, keep=("DailyReturnPct", "RangePct", "GapPct"),
                          ahead=("DailyReturnPct", "Date"))
    c = F.col("Close")
    return rows.select(
        "Symbol", "Date",
        F.col("DailyReturnPct").alias("ret_1"),
        F.col("RangePct").alias("range_pct"),
        F.col("GapPct").alias("gap_pct"),
        _rel(c, F.col("Sma9")).alias("close_vs_sma9"),
        _rel(c, F.col("Sma44")).alias("close_vs_sma44"),
        F.col("Rsi14").alias("rsi"),
        F.try_divide(F.col("MacdHist"), F.nullif(c, F.lit(0.0))).alias("macd_hist_pct"),
        F.col("VolumeRatio20").alias("volume_ratio"),
        F.try_divide(F.col("Atr14"), F.nullif(c, F.lit(0.0))).alias("atr_pct"),
        F.col("NextDailyReturnPct").alias("label"),
        F.col("NextDate").alias("label_date"),
        *keep,
    )


def complete(rows: DataFrame) -> DataFrame:
    """Rows whose every feature is known."""
    cond = F.lit(True)
    for f in FEATURES:
        cond = cond & F.col(f).isNotNull() & ~F.isnan(F.col(f))
    return rows.filter(cond)


def fit(train: DataFrame, reg: float = 0.01, elastic: float = 0.1) -> PipelineModel:
    """Fit scaler and regression on rows with features and a known label."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LinearRegression(featuresCol="features", labelCol="label", predictionCol="prediction",
                         regParam=reg, elasticNetParam=elastic, maxIter=50),
    ])
    return pipeline.fit(complete(train).filter(F.col("label").isNotNull()))


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Predictions shaped like user-supplied ones: Date, Stock, Score, PredictedReturn."""
    pred = model.transform(complete(rows)).select("Date", F.col("Symbol").alias("Stock"), "prediction")
    # Ranks come from a range sort, so a day of any size is spread over many tasks.
    ranked = number_rows(pred, [F.col("prediction"), F.col("Stock")], groups=["Date"])
    days = ranked.groupBy("Date").agg((F.count(F.lit(1)) - 1).alias("_others"))
    rank = F.coalesce(F.try_divide(F.col("Position") - 1, F.col("_others")), F.lit(0.0))
    return join_small(ranked, days, "Date").select(
        "Date", "Stock",
        F.round(F.lit(SCORE_LOW) + F.lit(SCORE_HIGH - SCORE_LOW) * rank, 1).alias("Score"),
        F.round("prediction", 2).alias("PredictedReturn"),
    )


def split_by_date(rows: DataFrame, cutoff: dt.date) -> tuple[DataFrame, DataFrame]:
    """Rows for training, whose next bar is before ``cutoff``, and rows from it on for evaluation.

    A bar just before the cutoff is in neither: its label is a return of the
    evaluation period.
    """
    return rows.filter(F.col("label_date") < F.lit(cutoff)), rows.filter(F.col("Date") >= F.lit(cutoff))


def held_out_metrics(model: PipelineModel, test: DataFrame) -> DataFrame:
    """RMSE of the predicted return, and the share of rows whose sign is right, on held-out rows."""
    pred = model.transform(complete(test).filter(F.col("label").isNotNull()))
    err = F.col("prediction") - F.col("label")
    return pred.agg(
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.when(F.signum("prediction") == F.signum("label"), 1.0).otherwise(0.0)).alias("sign_accuracy"),
        F.sqrt(F.avg(F.col("label") * F.col("label"))).alias("rmse_of_zero"),
        F.count(F.lit(1)).alias("rows"),
    )
