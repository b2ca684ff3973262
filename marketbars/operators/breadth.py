"""Row counts and sketches of distinct symbols per day, which add up over any range of days.

Distinct counts of single days can't be added, as most symbols trade every
day.  HyperLogLog sketches can be merged: one small row per day answers for
every month, year or other range without reading a bar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Log2 of a sketch's registers; the standard error is about 1%.
SKETCH_SIZE = 13


def day_sketches(rows: DataFrame) -> DataFrame:
    """Date (null too), Rows, and the sketch of the non-null Symbols in ``Symbols``."""
    return rows.groupBy("Date").agg(F.count(F.lit(1)).alias("Rows"), F.hll_sketch_agg("Symbol", F.lit(SKETCH_SIZE)).alias("Symbols"))


def merge_days(days: DataFrame) -> DataFrame:
    """One row per Date from several sets of ``day_sketches``."""
    return days.groupBy("Date").agg(F.sum("Rows").alias("Rows"), F.hll_union_agg("Symbols").alias("Symbols"))


def breadth_per_period(days: DataFrame) -> DataFrame:
    """Trading days, exact rows and approximate distinct symbols per month, quarter and year; undated rows are left out."""
    starts = F.array(*[F.struct(F.lit(p).alias("Period"), F.trunc("Date", p).alias("Start")) for p in ("month", "quarter", "year")])
    return days.filter(F.col("Date").isNotNull()).select("Rows", "Symbols", F.inline(starts)).groupBy("Period", "Start").agg(
        F.count(F.lit(1)).alias("Days"), F.sum("Rows").alias("Rows"), F.hll_sketch_estimate(F.hll_union_agg("Symbols")).alias("ApproxSymbols"))
