"""Testing a trading system on the past, with a model retrained every month.

A month's model may learn only from returns known before that month.  All the
models come from one pass over the history: sums of products are aggregated
per month in Spark, added up from month to month, and each running total holds
all that a linear regression with elastic-net penalty needs.  The number of
months therefore adds no further scans, and the driver sees one row of sums
per calendar month.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.operators.model import FEATURES
from marketbars.operators.ranking import top_n_per_group

_TERMS = [*FEATURES, "label"]
MODEL_DDL = "Month date, Intercept double, Weights array<double>"


def elastic_net(count: float, sums: np.ndarray, products: np.ndarray, reg: float = 0.01, elastic: float = 0.1) -> tuple[float, np.ndarray]:
    """Intercept and weights of the regression that ``model.fit`` finds, from sums over its training rows.

    ``sums`` and ``products`` cover the features and, last, the label.  The
    penalty applies to standardised features and label; each weight in turn is
    set to its best value until none changes.
    """
    means = sums / count
    covariance = products / count - np.outer(means, means)
    spread = np.sqrt(np.maximum(np.diag(covariance), 0.0))
    spread[spread < 1e-12 * (1 + np.abs(means))] = 0.0  # constant but for rounding
    weights = np.zeros(len(sums) - 1)
    if spread[-1] > 0:
        scale = np.where(spread > 0, spread, 1.0)
        related = covariance / np.outer(scale, scale)
        lasso, ridge = reg * elastic / spread[-1], reg * (1 - elastic) / spread[-1]
        varying = np.flatnonzero(spread[:-1])
        for _ in range(10_000):
            largest = 0.0
            for j in varying:
                pull = related[j, -1] - related[j, :-1] @ weights + related[j, j] * weights[j]
                best = np.sign(pull) * max(abs(pull) - lasso, 0.0) / (related[j, j] + ridge)
                largest, weights[j] = max(largest, abs(best - weights[j])), best
            if largest < 1e-12:
                break
        weights *= spread[-1] / scale[:-1]
    return float(means[-1] - means[:-1] @ weights), weights


def monthly_models(rows: DataFrame) -> DataFrame:
    """One model per calendar month of ``rows``, trained on all bars whose next bar is dated before it.

    ``rows`` is the output of ``model.feature_rows`` without unknown features.
    Months before which no return is known have no model.
    """
    pairs = [(i, j) for i in range(len(_TERMS)) for j in range(i, len(_TERMS))]
    known = rows.filter(F.col("label").isNotNull()).groupBy(F.trunc("label_date", "month").alias("Month")).agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.sum(c) for c in _TERMS]).alias("sums"),
        F.array(*[F.sum(F.col(_TERMS[i]) * F.col(_TERMS[j])) for i, j in pairs]).alias("products"))
    by_month = {r["Month"]: r for r in known.collect()}
    months = {r[0] for r in rows.select(F.trunc("Date", "month")).distinct().collect()}
    count, sums, products = 0, np.zeros(len(_TERMS)), np.zeros((len(_TERMS), len(_TERMS)))
    models = []
    for month in sorted(months | set(by_month)):
        if count and month in months:
            intercept, weights = elastic_net(count, sums, products)
            models.append((month, intercept, weights.tolist()))
        if month in by_month:
            found = by_month[month]
            count, sums = count + found["n"], sums + np.array(found["sums"])
            for (i, j), value in zip(pairs, found["products"]):
                products[i, j] += value
                products[j, i] = products[i, j]
    return rows.sparkSession.createDataFrame(models, MODEL_DDL)


def expected_returns(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Each bar with its month's prediction of the next bar's return, and that return."""
    expected = F.col("Intercept")
    for i, name in enumerate(FEATURES):
        expected = expected + F.col("Weights")[i] * F.col(name)
    # One row per calendar month, so the models are always small.
    return rows.withColumn("Month", F.trunc("Date", "month")).join(F.broadcast(models), "Month").select(
        "Date", F.col("Symbol").alias("Stock"), expected.alias("ExpectedReturn"), F.col("label").alias("ActualReturn"))


def follow_capital(expected: DataFrame, n: int = 10) -> DataFrame:
    """Each day's ``n`` most promising stocks, and the capital from buying them day after day.

    Equity grows by the mean known return of a day's chosen stocks,
    MarketEquity by that of all its stocks; days without one change nothing.
    The running windows see one row per day.
    """
    chosen = top_n_per_group(expected, ["Date"], [F.col("ExpectedReturn").desc(), F.col("Stock")], n, "Rank")
    mean = F.coalesce(F.avg("ActualReturn"), F.lit(0.0))
    days = chosen.groupBy("Date").agg(mean.alias("_own")).join(expected.groupBy("Date").agg(mean.alias("_market")), "Date")
    so_far = Window.orderBy("Date").rowsBetween(Window.unboundedPreceding, 0)
    grown = lambda c: F.product(F.lit(1) + F.col(c) / 100).over(so_far)
    capital = days.select("Date", grown("_own").alias("Equity"), grown("_market").alias("MarketEquity"))
    return chosen.join(capital, "Date").select("Date", "Rank", "Stock", "ExpectedReturn", "ActualReturn", "Equity", "MarketEquity")
