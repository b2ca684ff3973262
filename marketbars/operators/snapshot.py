"""The latest-day snapshot from zipped daily downloads.

A download is usable when it can be read and keeps at least one ordinary
share.  The snapshot is the newest usable download within the lookback of an
as-of date: its kept symbols ranked by volume, with volume and close.  Every
archive line is resolved against a small table of header layouts, as for
landed files, so no line is shuffled to find its columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.functions.csvtext import cell_at, first_present, split_cells, split_header
from marketbars.functions.dates import archive_date, is_weekday, status_line
from marketbars.functions.numbers import parse_double, parse_whole
from marketbars.operators.joins import join_small
from marketbars.operators.universe import is_fund_symbol, is_ordinary_series
from marketbars.schema import (
    SERIES_ALIASES,
    SNAPSHOT_CLOSE_ALIASES,
    SNAPSHOT_SYMBOL_ALIASES,
    SNAPSHOT_VOLUME_ALIASES,
)

_FIELDS = {
    "Series": SERIES_ALIASES,
    "Symbol": SNAPSHOT_SYMBOL_ALIASES,
    "Volume": SNAPSHOT_VOLUME_ALIASES,
    "Close": SNAPSHOT_CLOSE_ALIASES,
}


def _layouts(lines: DataFrame) -> DataFrame:
    heads = lines.select("Header").distinct().select("Header", split_header(F.col("Header")).alias("Names"))
    return heads.select("Header", *[first_present(F.col("Names"), a).cast("int").alias(f"pos_{k}") for k, a in _FIELDS.items()])


def archive_rows(lines: DataFrame) -> DataFrame:
    """Data lines of readable archives with the session date from the archive name,
    symbol, series, volume and close, and whether the row is an ordinary share."""
    data = lines.filter(F.col("Error").isNull() & (F.col("LineNo") > 0)).select(
        "ArchiveName", "FetchedAt", "LineNo", "Header", "Line", split_cells(F.col("Line")).alias("Cells"),
    )
    resolved = join_small(data, _layouts(data), "Header")
    cells = F.col("Cells")

    def cell(k: str) -> Column:
        return cell_at(cells, F.col(f"pos_{k}"))

    series_ok = F.col("pos_Series").isNull() | is_ordinary_series(cell("Series"))
    return resolved.select(
        "ArchiveName", "FetchedAt", "LineNo", "Header", "Line",
        archive_date(F.col("ArchiveName")).alias("SessionDate"),
        cell("Symbol").alias("Symbol"),
        parse_whole(cell("Volume")).alias("Volume"),
        parse_double(cell("Close")).alias("Close"),
        (series_ok & ~is_fund_symbol(cell("Symbol"))).alias("Kept"),
    )


def kept_rows(lines: DataFrame) -> DataFrame:
    """Ordinary-share rows of readable archives whose name carries a date."""
    return archive_rows(lines).filter(F.col("Kept") & F.col("SessionDate").isNotNull())


def newest_usable_date(kept: DataFrame, asof: dt.date | None, days: int = 5) -> DataFrame:
    """One row (or none): the newest usable session, within the lookback when ``asof`` is given."""
    d = F.col("SessionDate")
    dates = kept.select("SessionDate").distinct()
    if asof is not None:
        start = asof - dt.timedelta(days=days - 1)
        dates = dates.filter((d >= F.lit(start)) & (d <= F.lit(asof)) & is_weekday(d))
    return dates.agg(F.max("SessionDate").alias("SessionDate")).filter(F.col("SessionDate").isNotNull())


def volume_rank_order() -> list[Column]:
    """Volume high to low (nulls last), then symbol, then the archive line."""
    return [F.col("Volume").desc_nulls_last(), F.col("Symbol").asc_nulls_last(), F.col("LineNo").asc_nulls_last()]


def status_rows(readable: DataFrame) -> DataFrame:
    """ArchiveName and its status line for every readable archive."""
    return readable.select(
        "ArchiveName", status_line(archive_date(F.col("ArchiveName")), F.col("FetchedAt")).alias("Status"),
    )
