"""Weekly and monthly bars from daily ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions.numbers import zero_to_null


def period_bars(adjusted: DataFrame) -> DataFrame:
    """One bar per Symbol and week (Monday to Sunday) or calendar month with at least one daily bar.

    ``adjusted`` is the output of ``split_adjusted``, so a split within or
    between periods is no price change.  A zero Open, High or Low means that
    nothing was traded and is left out.  ReturnPct compares the close with that
    of the symbol's bar before it.  Everything is grouped within a symbol,
    by which ``adjusted`` is already partitioned.
    """
    starts = F.array(*[F.struct(F.lit(p).alias("Period"), F.trunc("Date", p).alias("Start")) for p in ("week", "month")])
    daily = adjusted.select("Symbol", "Date", "AdjClose", "AdjVolume", *[zero_to_null(F.col(c)).alias(c) for c in ("AdjOpen", "AdjHigh", "AdjLow")],
                            F.inline(starts))
    bars = daily.groupBy("Symbol", "Period", "Start").agg(
        F.min_by("AdjOpen", F.when(F.col("AdjOpen").isNotNull(), F.col("Date"))).alias("Open"),
        F.max("AdjHigh").alias("High"), F.min("AdjLow").alias("Low"), F.max_by("AdjClose", "Date").alias("Close"),
        F.sum("AdjVolume").alias("Volume"), F.count(F.lit(1)).alias("Bars"))
    before = zero_to_null(F.lag("Close").over(Window.partitionBy("Symbol", "Period").orderBy("Start")))
    return bars.withColumn("ReturnPct", (F.col("Close") / before - 1) * 100)


#: The same in DuckDB, over the split-adjusted bars as the view ``adjusted``.
PERIOD_BARS_SQL = """
WITH daily AS (
    SELECT *, 'week' AS Period, date_trunc('week', Date)::DATE AS Start FROM adjusted
    UNION ALL
    SELECT *, 'month', date_trunc('month', Date)::DATE FROM adjusted
), bars AS (
    SELECT Symbol, Period, Start,
           arg_min(nullif(AdjOpen, 0), Date) AS Open, max(nullif(AdjHigh, 0)) AS High, min(nullif(AdjLow, 0)) AS Low,
           arg_max(AdjClose, Date) AS Close, sum(AdjVolume) AS Volume, count(*) AS Bars
    FROM daily GROUP BY Symbol, Period, Start
)
SELECT *, 100 * (Close / nullif(lag(Close) OVER (PARTITION BY Symbol, Period ORDER BY Start), 0) - 1) AS ReturnPct FROM bars
"""
