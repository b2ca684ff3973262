"""Training the next-day return model on the stored history and scoring it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.operators import indicators as ind
from marketbars.operators import model as m
from marketbars.operators import reports as rep
from marketbars.operators.joins import join_small
from marketbars.operators.ranking import number_rows
from marketbars.operators.universe import exclude_funds
from marketbars.plans.loading import append_history
from marketbars.session import new_work_dir, read_table

RANKED_DDL = ("Date date, Rank int, Stock string, CMP double, Volume bigint, ReturnPct double, "
              "Score double, ExpectedReturn double")


def model_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows of every unambiguous bar of the history, staged once."""
    return stored_features(ind.series_bars(read_table(spark, tables_dir, "bar_history")))


def stored_features(bars: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Feature rows of ``bars``, written to the shared folder once."""
    path = new_work_dir(bars.sparkSession, "features")
    m.feature_rows(bars, keep).write.parquet(path)
    return bars.sparkSession.read.parquet(path)


def next_day_return_model(spark: SparkSession, tables_dir: str, train_fraction: float = 0.8) -> DataFrame:
    """Fit on the earliest ``train_fraction`` of trading days, then score the later days.

    No day is scored by a model that was trained on it.  Returns Date, Stock, Score and PredictedReturn.
    """
    rows = model_features(spark, tables_dir)
    cutoff = rows.select(F.percentile_approx("Date", train_fraction).alias("d")).first()["d"]
    train, later = m.split_by_date(rows, cutoff)
    return m.score(m.fit(train), later)


def model_holdout_metrics(spark: SparkSession, tables_dir: str, train_fraction: float = 0.8) -> DataFrame:
    """Held-out quality of the next-day model: RMSE, sign accuracy and the RMSE of predicting 0.

    Trained on the earliest ``train_fraction`` of trading days and evaluated
    on the later days only.
    """
    rows = model_features(spark, tables_dir)
    cutoff = rows.select(F.percentile_approx("Date", train_fraction).alias("d")).first()["d"]
    train, test = m.split_by_date(rows, cutoff)
    return m.held_out_metrics(m.fit(train), test)


def model_performance(spark: SparkSession, tables_dir: str, train_fraction: float = 0.8) -> DataFrame:
    """The six prediction measures of the model's own scores on held-out days.

    The model is fitted on the earliest ``train_fraction`` of trading days;
    its scores for the later days are then judged exactly like user-supplied
    predictions, against the stored return of each stock's next bar.
    """
    rows = model_features(spark, tables_dir)
    cutoff = rows.select(F.percentile_approx("Date", train_fraction).alias("d")).first()["d"]
    train, test = m.split_by_date(rows, cutoff)
    scored = m.score(m.fit(train), test)
    series = ind.series_bars(read_table(spark, tables_dir, "bar_history")).filter(F.col("Close").isNotNull())
    return rep.performance_summary(rep.prediction_results(scored, series))


def rank_next_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landed files, train on the whole history and rank the newest session's shares.

    Every share with a bar on the newest day gets a score for its next bar; a
    feature that it lacks counts as neutral.  Funds are left out.  Without any
    bar to learn from there are no rows.
    """
    bars = ind.series_bars(append_history(spark, tables_dir)).transform(exclude_funds)
    features = stored_features(bars, keep=("Close", "Volume"))
    rows = features.fillna(m.NEUTRAL)
    if rows.filter("label IS NOT NULL").isEmpty():
        return spark.createDataFrame([], RANKED_DDL)
    session = F.col("Date") == F.lit(features.agg(F.max("Date")).first()[0])
    scored = m.score(m.fit(rows), rows.filter(session)).withColumnRenamed("PredictedReturn", "ExpectedReturn")
    day = features.filter(session).select(F.col("Symbol").alias("Stock"), F.col("Close").alias("CMP"), "Volume",
                                          F.col("ret_1").alias("ReturnPct"))
    ranked = number_rows(join_small(scored, day, "Stock"), [F.col("Score").desc(), F.col("Stock")],
                         position_col="Rank", position_type="int")
    return ranked.select("Date", "Rank", "Stock", "CMP", "Volume", "ReturnPct", "Score", "ExpectedReturn")
