"""Scoring user-supplied predictions against realised returns.

Predictions carry Date, Stock, Score and PredictedReturn.  A prediction's
realised return is the stored daily return of the stock's next bar after the
prediction date.  Finding that bar is a forward as-of lookup, done here with
one window per symbol over bars and predictions together, read newest first
so that the frame only grows (linear, not quadratic, in the series length).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.operators.joins import join_small
from marketbars.operators.ranking import top_n_per_group

PREDICTION_COLUMNS = ["Date", "Stock", "Score", "PredictedReturn"]

METRICS = ["Accuracy", "Win Rate", "Average Return", "Average Loss", "Total Predictions", "Successful Predictions"]


def distinct_predictions(predictions: DataFrame) -> DataFrame:
    """Exact repeated prediction rows count once."""
    return predictions.select(*PREDICTION_COLUMNS).distinct()


def attach_next_return(predictions: DataFrame, series: DataFrame) -> DataFrame:
    """Add ActualReturn: the DailyReturnPct of the first series bar after the prediction date.

    ``series`` has one row per (Symbol, Date) with a non-null Close.  The
    stock must equal the symbol exactly.
    """
    preds = predictions.select(
        F.col("Stock").alias("_key"), "Date", F.lit(0).alias("_kind"),
        F.struct(*[F.col(c) for c in PREDICTION_COLUMNS]).alias("_p"),
        F.lit(None).cast("struct<r:double>").alias("_bar"),
    )
    bars = series.select(
        F.col("Symbol").alias("_key"), "Date", F.lit(1).alias("_kind"),
        F.lit(None).cast(preds.schema["_p"].dataType).alias("_p"),
        F.struct(F.col("DailyReturnPct").alias("r")).alias("_bar"),
    )
    # Newest first; on one date the predictions come before that date's bar,
    # so the frame of rows before a prediction holds only later dates.
    w = (Window.partitionBy("_key").orderBy(F.col("Date").desc(), F.col("_kind").asc())
         .rowsBetween(Window.unboundedPreceding, -1))
    nxt = F.last("_bar", ignorenulls=True).over(w)
    both = preds.unionByName(bars).withColumn("_next", nxt)
    return both.filter(F.col("_kind") == 0).select("_p.*", F.col("_next.r").alias("ActualReturn"))


def label_results(df: DataFrame) -> DataFrame:
    """Result 'Win' for a positive realised return, 'Loss' for zero or less, null if unknown."""
    a = F.col("ActualReturn")
    return df.withColumn("Result", F.when(a > 0, "Win").when(a <= 0, "Loss"))


def prediction_results(predictions: DataFrame, series: DataFrame) -> DataFrame:
    """Each distinct prediction with its realised next-bar return and result."""
    scored = attach_next_return(distinct_predictions(predictions), series).transform(label_results)
    return scored.select(
        "Date", "Stock", F.col("Score").alias("YesterdayScore"), "PredictedReturn", "ActualReturn", "Result",
    )


def recommendations(predictions: DataFrame, series: DataFrame, n: int = 50) -> DataFrame:
    """Daily top-``n`` predictions by score with that day's close, volume and return."""
    order = [F.col("Score").desc_nulls_last(), F.col("Stock").asc_nulls_last(), F.col("PredictedReturn").asc_nulls_last()]
    top = top_n_per_group(distinct_predictions(predictions), ["Date"], order, n, position_col="Rank")
    bars = series.select(F.col("Symbol").alias("Stock"), "Date", F.col("Close").alias("CMP"), "Volume",
                         F.col("DailyReturnPct").alias("ReturnPct"))
    # Only bars of recommended (stock, date) pairs are needed: a semi join
    # against the short list keeps the bar side of the final join small.
    wanted = join_small(bars, top.select("Stock", "Date"), ["Stock", "Date"], "left_semi")
    joined = top.join(wanted, ["Stock", "Date"], "left")
    return joined.select("Date", F.col("Rank").cast("int").alias("Rank"), "Stock", "CMP", "Volume", "ReturnPct",
                         "Score", F.col("PredictedReturn").alias("ExpectedReturn"))


def with_next_return(series: DataFrame) -> DataFrame:
    """Symbol, Date, Close, Volume and NextReturn: the daily return of the symbol's next bar."""
    w = Window.partitionBy("Symbol").orderBy("Date")
    return series.select("Symbol", "Date", "Close", "Volume", F.lead("DailyReturnPct").over(w).alias("NextReturn"))


def backtest(predictions: DataFrame, next_returns: DataFrame, n: int = 10) -> DataFrame:
    """Buy each day's top ``n`` recommendations at the close and sell them at their next bar.

    ``next_returns`` comes from ``with_next_return``.  Recommendations without
    a close or a next return are left out and not replaced.  One row per
    trading day: the number of trades, their mean return and that of all
    stocks, the capital that both grew to from 1, and how far the capital lies
    below its highest value so far.  The running windows see one row per day.
    """
    bars = next_returns.withColumnRenamed("NextReturn", "DailyReturnPct")
    traded = recommendations(predictions, bars, n).filter(F.col("CMP").isNotNull() & F.col("ReturnPct").isNotNull())
    days = traded.groupBy("Date").agg(F.count(F.lit(1)).alias("Trades"), F.avg("ReturnPct").alias("ReturnPct"))
    market = next_returns.groupBy("Date").agg(F.avg("NextReturn").alias("MarketPct"))
    so_far = Window.orderBy("Date").rowsBetween(Window.unboundedPreceding, 0)
    grown = lambda c: F.product(F.lit(1) + F.col(c) / 100).over(so_far)
    capital = days.join(market, "Date").select("*", grown("ReturnPct").alias("Equity"), grown("MarketPct").alias("MarketEquity"))
    peak = F.greatest(F.lit(1.0), F.max("Equity").over(so_far))
    return capital.select("Date", "Trades", "ReturnPct", "MarketPct", "Equity", "MarketEquity",
                          ((F.lit(1) - F.col("Equity") / peak) * 100).alias("DrawdownPct"))


def sector_report(series: DataFrame, master: DataFrame) -> DataFrame:
    """Per day and sector: stocks, how many rose and fell, mean return and traded value.

    A stock listed under several sectors counts in each; one without a sector
    counts under null.
    """
    sectors = master.select(F.col("Stock").alias("Symbol"), "Sector").filter(F.col("Sector").isNotNull()).distinct()
    change = F.col("DailyReturnPct")
    return join_small(series, sectors, "Symbol", "left").groupBy("Date", "Sector").agg(
        F.count(F.lit(1)).alias("Stocks"),
        F.count_if(change > 0).alias("Advances"),
        F.count_if(change < 0).alias("Declines"),
        F.avg(change).alias("AvgReturnPct"),
        F.sum("TradedValue").alias("TradedValue"),
    )


def with_master(df: DataFrame, master: DataFrame, key: str = "Stock") -> DataFrame:
    """Left join on the exact stock symbol to add Sector and MarketCap."""
    dim = master.select(F.col("Stock").alias(key), "Sector", "MarketCap")
    return join_small(df, dim, key, "left").select(*df.columns, "Sector", "MarketCap")


def _cents(c: Column) -> Column:
    return F.round(c * F.lit(100)).cast("bigint")


def _sign(c: Column) -> Column:
    return F.signum(c)


def _partial_measures(results: DataFrame, by: list[str]) -> DataFrame:
    """Counts and exact sums (in hundredths) behind the six measures."""
    a, p = F.col("ActualReturn"), F.col("PredictedReturn")
    known = results.filter(a.isNotNull())
    agree = p.isNotNull() & (_sign(p) == _sign(a))
    return known.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(F.col("Result") == "Win", 1)).alias("wins"),
        F.count(F.when(agree, 1)).alias("agree"),
        F.count(F.when(a > 0, 1)).alias("n_pos"),
        F.sum(F.when(a > 0, _cents(a))).alias("s_pos"),
        F.count(F.when(a < 0, 1)).alias("n_neg"),
        F.sum(F.when(a < 0, _cents(a))).alias("s_neg"),
    )


def _measures(t: str = "total", w: str = "wins", g: str = "agree", np_: str = "n_pos", sp: str = "s_pos",
              nn: str = "n_neg", sn: str = "s_neg") -> list[Column]:
    total = F.col(t)

    def pct(x: str) -> Column:
        return F.when(total > 0, F.lit(100.0) * F.col(x) / total)

    def mean(s: str, n: str) -> Column:
        return F.when(F.col(n) > 0, F.col(s) / (F.lit(100.0) * F.col(n)))
    return [
        pct(g).alias("Accuracy"),
        pct(w).alias("WinRate"),
        mean(sp, np_).alias("AverageReturn"),
        mean(sn, nn).alias("AverageLoss"),
        F.coalesce(total, F.lit(0)).cast("bigint").alias("TotalPredictions"),
        F.coalesce(F.col(w), F.lit(0)).cast("bigint").alias("SuccessfulPredictions"),
    ]


def performance_summary(results: DataFrame) -> DataFrame:
    """The six measures over all results with a known return, as (Metric, Value) rows."""
    spark = results.sparkSession
    one = spark.range(1).select(F.lit(1).alias("_k"))
    parts = _partial_measures(results.withColumn("_k", F.lit(1)), ["_k"])
    row = one.join(parts, "_k", "left").select(*_measures())
    names = ["Accuracy", "WinRate", "AverageReturn", "AverageLoss", "TotalPredictions", "SuccessfulPredictions"]
    stacked = row.select(F.inline(F.array(*[
        F.struct(F.lit(label).alias("Metric"), F.col(c).cast("double").alias("Value")) for label, c in zip(METRICS, names)
    ])))
    return stacked


def performance_by_date(results: DataFrame) -> DataFrame:
    """The six measures over all known results up to and including each date.

    Daily partial sums come first (one row per date), so the running window
    covers the calendar, not the predictions.
    """
    daily = _partial_measures(results, ["Date"])
    w = Window.orderBy("Date").rowsBetween(Window.unboundedPreceding, 0)
    cols = ["total", "wins", "agree", "n_pos", "s_pos", "n_neg", "s_neg"]
    running = daily.select("Date", *[F.coalesce(F.sum(c).over(w), F.lit(0)).alias(c) for c in cols])
    return running.select("Date", *_measures())
