"""Turning normalized bars into processed bars: metrics, rounding, fixed layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions.metrics import round_prices, with_daily_metrics
from marketbars.schema import CLEANED


def clean_bars(normalized: DataFrame) -> DataFrame:
    """Metrics from unrounded prices, then prices and traded value rounded to 2 decimals.

    Keeps ``FileName`` and ``LineNo`` so every processed row can be traced to
    its landed line.  No row is filtered by series, symbol or date.
    """
    return normalized.transform(with_daily_metrics).transform(round_prices).select(*CLEANED)


def skip_done_files(rows: DataFrame, done_names: DataFrame | None, name_col: str = "FileName") -> DataFrame:
    """Leave out files whose name is already present in the output folder.

    Only names are compared, never content.  ``done_names`` has one column of
    names; it is a file listing, far smaller than the rows.
    """
    if done_names is None:
        return rows
    done = done_names.select(F.col(done_names.columns[0]).alias(name_col)).distinct()
    return rows.join(done, name_col, "left_anti")


def volume_order(volume: str = "Volume", symbol: str = "Symbol", line_no: str = "LineNo") -> list:
    """The order the cleaner writes a file in: volume high to low, then symbol, then line."""
    return [F.col(volume).desc_nulls_last(), F.col(symbol).asc_nulls_last(), F.col(line_no).asc_nulls_last()]
