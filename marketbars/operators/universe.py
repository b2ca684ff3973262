"""Which rows count as ordinary shares, and which session an as-of date sees."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.functions.dates import is_weekday
from marketbars.schema import FUND_KEYWORDS, ORDINARY_SERIES


def fund_pattern(keywords: list[str] | None = None) -> str:
    """Case-insensitive regex matching any fund keyword, taken as plain text, inside a symbol."""
    words = keywords or FUND_KEYWORDS
    return "(?i)(" + "|".join(re.sub(r"(\W)", r"\\\1", w) for w in words) + ")"


def is_fund_symbol(symbol: Column, keywords: list[str] | None = None) -> Column:
    """True when the symbol contains a fund keyword; a null symbol is not a fund."""
    return F.coalesce(symbol.rlike(fund_pattern(keywords)), F.lit(False))


def is_ordinary_series(series: Column, series_code: str = ORDINARY_SERIES) -> Column:
    """Series equal to the code once all white space (inside too) is removed; case matters."""
    return F.coalesce(F.regexp_replace(series, r"\s", "") == F.lit(series_code), F.lit(False))


def filter_series(df: DataFrame, series_col: str = "Series", has_series_col: str | None = "HasSeries",
                  series_code: str = ORDINARY_SERIES) -> DataFrame:
    """Keep ordinary-series rows; rows of a file without a series column all stay."""
    keep = is_ordinary_series(F.col(series_col), series_code)
    if has_series_col is not None:
        keep = ~F.col(has_series_col) | keep
    return df.filter(keep)


def exclude_funds(df: DataFrame, symbol_col: str = "Symbol", keywords: list[str] | None = None) -> DataFrame:
    """Drop rows whose symbol contains a fund keyword, in any case; null symbols stay."""
    return df.filter(~is_fund_symbol(F.col(symbol_col), keywords))


def filter_ordinary_shares(df: DataFrame, keywords: list[str] | None = None) -> DataFrame:
    """Series test, then fund-keyword test; idempotent and order-preserving."""
    return exclude_funds(filter_series(df), keywords=keywords)


def candidate_sessions(asof: DataFrame, asof_col: str = "AsOf", days: int = 5) -> DataFrame:
    """Each as-of date with the weekdays among it and the ``days - 1`` days before it."""
    d = F.col(asof_col)
    return (
        asof.select(d.alias("AsOf"), F.explode(F.sequence(F.date_sub(d, days - 1), d)).alias("Candidate"))
        .filter(is_weekday(F.col("Candidate")))
    )


def latest_session(asof: DataFrame, session_dates: DataFrame, asof_col: str = "AsOf",
                   date_col: str = "Date", days: int = 5) -> DataFrame:
    """Backward as-of lookup: the newest candidate weekday that has data.

    ``session_dates`` holds the dates that have usable rows; it is reduced to
    distinct dates first (one row per trading day), so the join is small.
    """
    cands = candidate_sessions(asof, asof_col, days)
    have = session_dates.select(F.col(date_col).alias("Candidate")).filter(F.col("Candidate").isNotNull()).distinct()
    return (
        cands.join(have, "Candidate", "left_semi")
        .groupBy("AsOf")
        .agg(F.max("Candidate").alias("Session"))
    )


def volume_snapshot(bars: DataFrame) -> DataFrame:
    """The published columns of a day's list: symbol, volume and close."""
    return bars.select("Symbol", "Volume", "Close")
