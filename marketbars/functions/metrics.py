"""The four daily bar metrics and the rounding of processed bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.functions.numbers import round2, zero_to_null
from marketbars.schema import METRIC_COLUMNS, PRICE_COLUMNS


def daily_return_pct(close: Column, prev_close: Column) -> Column:
    """(Close - pc) / pc * 100 with a zero previous close treated as missing."""
    pc = zero_to_null(prev_close)
    return (close - pc) / pc * F.lit(100.0)


def daily_range(high: Column, low: Column) -> Column:
    """High - Low."""
    return high - low


def range_pct(high: Column, low: Column, open_: Column) -> Column:
    """(High - Low) / op * 100 with a zero open treated as missing."""
    op = zero_to_null(open_)
    return (high - low) / op * F.lit(100.0)


def gap_pct(open_: Column, prev_close: Column) -> Column:
    """(op - pc) / pc * 100; a zero open gives null, not -100."""
    op = zero_to_null(open_)
    pc = zero_to_null(prev_close)
    return (op - pc) / pc * F.lit(100.0)


def with_daily_metrics(bars: DataFrame) -> DataFrame:
    """Add the four metrics, computed from unrounded prices and rounded to 2 decimals."""
    o, h, l, c, pc = (F.col(x) for x in PRICE_COLUMNS)
    return bars.select(
        "*",
        round2(daily_return_pct(c, pc)).alias("DailyReturnPct"),
        round2(daily_range(h, l)).alias("DailyRange"),
        round2(range_pct(h, l, o)).alias("RangePct"),
        round2(gap_pct(o, pc)).alias("GapPct"),
    )


def round_prices(bars: DataFrame) -> DataFrame:
    """Round the five prices and the traded value to 2 decimals (after the metrics)."""
    rounded = {c: round2(F.col(c)) for c in PRICE_COLUMNS + ["TradedValue"]}
    return bars.withColumns(rounded)


__all__ = [
    "daily_return_pct", "daily_range", "range_pct", "gap_pct", "with_daily_metrics",
    "round_prices", "METRIC_COLUMNS",
]
