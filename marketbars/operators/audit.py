"""Checks of a stored history: bars that are missing or contradict themselves.

``history`` may hold repeated rows; each finding is reported once.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions.metrics import with_daily_metrics
from marketbars.functions.numbers import zero_to_null
from marketbars.operators.indicators import series_bars
from marketbars.operators.joins import join_small
from marketbars.schema import METRIC_COLUMNS, PRICE_COLUMNS

#: Prices and metrics are stored with two decimals; larger differences are no rounding.
PRICE_TOLERANCE, METRIC_TOLERANCE = 0.005, 0.015


def missing_bars(history: DataFrame) -> DataFrame:
    """(Symbol, Date) without a bar on a trading day between the symbol's first and last bar.

    Trading days are numbered, so a gap between two bars of a symbol is a range
    of numbers; only the missing days are ever listed, not all pairs.
    """
    # One row per trading day passes through this single-partition window.
    days = history.select("Date").distinct().select("Date", F.row_number().over(Window.orderBy("Date")).alias("_day"))
    bars = join_small(history.select("Symbol", "Date").distinct(), days, "Date")
    before = F.lag("_day").over(Window.partitionBy("Symbol").orderBy("_day"))
    gaps = bars.select("Symbol", (before + 1).alias("_first"), (F.col("_day") - 1).alias("_last")).filter("_first <= _last")
    return join_small(gaps.select("Symbol", F.explode(F.sequence("_first", "_last")).alias("_day")), days, "_day").select("Symbol", "Date")


def price_breaks(history: DataFrame) -> DataFrame:
    """(Symbol, Date) whose stored previous close is not the close of the series' bar before."""
    series = series_bars(history).filter(F.col("Close").isNotNull())
    lag = F.lag("Close").over(Window.partitionBy("Symbol").orderBy("Date"))
    return series.withColumn("_lag", lag).filter(F.abs(F.col("PrevClose") - F.col("_lag")) > PRICE_TOLERANCE).select("Symbol", "Date")


def contradictions(history: DataFrame) -> DataFrame:
    """Kind, Symbol and Date of rows with impossible prices or a metric that their prices do not give."""
    low, high, open_, close = *[zero_to_null(F.col(c)) for c in ("Low", "High", "Open")], F.col("Close")
    impossible = (low > high) | (open_ < low) | (open_ > high) | (close < low) | (close > high)
    stored = [F.col(c).alias(f"_{c}") for c in METRIC_COLUMNS]
    rows = history.select("Symbol", "Date", *PRICE_COLUMNS, *stored).transform(with_daily_metrics)
    differs = lambda c: (F.col(c).isNull() != F.col(f"_{c}").isNull()) | F.coalesce(F.abs(F.col(c) - F.col(f"_{c}")) > METRIC_TOLERANCE, F.lit(False))
    kinds = F.array(F.when(impossible, F.lit("impossible prices")), F.when(reduce(or_, map(differs, METRIC_COLUMNS)), F.lit("wrong metric")))
    return rows.select(F.explode(F.array_compact(kinds)).alias("Kind"), "Symbol", "Date").distinct()


def audit(history: DataFrame) -> DataFrame:
    """Kind, Symbol and Date of every finding; rows without Symbol or Date are not checked."""
    dated = history.filter(F.col("Symbol").isNotNull() & F.col("Date").isNotNull())
    named = lambda kind, found: found.select(F.lit(kind).alias("Kind"), "Symbol", "Date")
    return (named("missing bar", missing_bars(dated)).union(named("price break", price_breaks(dated)))
            .union(contradictions(dated)))


#: The same in DuckDB, over the history as the view ``history``.
AUDIT_SQL = """
WITH dated AS (SELECT DISTINCT * FROM history WHERE Symbol IS NOT NULL AND Date IS NOT NULL),
spans AS (SELECT Symbol, min(Date) AS FirstDate, max(Date) AS LastDate FROM dated GROUP BY Symbol),
series AS (
    SELECT *, lag(Close) OVER (PARTITION BY Symbol ORDER BY Date) AS LagClose
    FROM (SELECT * FROM dated QUALIFY count(*) OVER (PARTITION BY Symbol, Date) = 1) WHERE Close IS NOT NULL
), prices AS (
    SELECT *, nullif(Open, 0) AS o, nullif(High, 0) AS h, nullif(Low, 0) AS l, nullif(PrevClose, 0) AS p FROM dated
), metrics AS (
    SELECT Symbol, Date, unnest([
        {'stored': DailyReturnPct, 'due': (Close - p) / p * 100}, {'stored': DailyRange, 'due': High - Low},
        {'stored': RangePct, 'due': (High - Low) / o * 100}, {'stored': GapPct, 'due': (o - p) / p * 100}]) AS m
    FROM prices
)
SELECT 'missing bar' AS Kind, Symbol, Date
FROM spans JOIN (SELECT DISTINCT Date FROM dated) ON Date BETWEEN FirstDate AND LastDate
WHERE (Symbol, Date) NOT IN (SELECT (Symbol, Date) FROM dated)
UNION SELECT 'price break', Symbol, Date FROM series WHERE abs(PrevClose - LagClose) > 0.005
UNION SELECT 'impossible prices', Symbol, Date FROM prices WHERE l > h OR o < l OR o > h OR Close < l OR Close > h
UNION SELECT 'wrong metric', Symbol, Date FROM metrics
WHERE (m.stored IS NULL) <> (m.due IS NULL) OR abs(m.stored - round(m.due, 2)) > 0.015
"""
