"""Landed daily files, stored as one row per data line with the file's header.

Input rows have ``file_name``, ``landed_at``, ``line_no``, ``header`` and
``line``.  A file is its header followed by its lines in ``line_no`` order.
Files come in several header layouts, and the same column can sit in a
different position in each.  Each distinct header is resolved once into a
small layout row (the position of every canonical column, or what is
missing); the lines are joined to their layout and their cells are picked
by position.  No line is shuffled to meet its layout: the layout table is
broadcast after a size check, and there are only as many layouts as
distinct headers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.functions.csvtext import (
    cell_at,
    cells_map,
    first_present,
    first_present_name,
    split_cells,
    split_header,
)
from marketbars.functions.dates import parse_trade_date
from marketbars.functions.numbers import parse_double, parse_whole
from marketbars.operators.joins import join_small
from marketbars.schema import CANONICAL, HEADER_ALIASES, SERIES_ALIASES
from marketbars.session import new_work_dir

NORMALIZED = [
    "FileName", "LineNo", "Series", "Date", "Symbol", "Company", "Open", "High", "Low",
    "Close", "PrevClose", "Volume", "TradedValue", "Trades",
]
DECIMALS = ["Open", "High", "Low", "Close", "PrevClose", "TradedValue"]


def missing_columns(names: Column) -> Column:
    """Canonical columns a header cannot feed, in canonical order (Company is
    satisfied by Symbol)."""
    flags = []
    for canon in CANONICAL:
        absent = first_present(names, HEADER_ALIASES[canon]).isNull()
        if canon == "Company":
            absent = absent & first_present(names, HEADER_ALIASES["Symbol"]).isNull()
        flags.append(F.when(absent, F.lit(canon)))
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def resolve_layout(names: Column) -> list[Column]:
    """Positions of every canonical column and of the series column in a header."""
    cols = [first_present(names, HEADER_ALIASES[c]).cast("int").alias(f"pos_{c}") for c in CANONICAL]
    cols.append(first_present(names, SERIES_ALIASES).cast("int").alias("pos_Series"))
    cols.append(missing_columns(names).alias("Missing"))
    return cols


def header_layouts(landed: DataFrame) -> DataFrame:
    """One row per distinct header text: its names, column positions and missing columns."""
    heads = landed.select("header").distinct().select("header", split_header(F.col("header")).alias("Names"))
    return heads.select("header", "Names", *resolve_layout(F.col("Names")))


def spread(df: DataFrame, parts: int | None = None) -> DataFrame:
    """Spread an input read by fewer tasks than the cluster has cores.

    Splitting CSV text is CPU work; a small table stored as one row group is
    read by a single task, so its rows are dealt round-robin over all cores
    first.  Large inputs already arrive in many partitions and pass unchanged.
    With ``parts`` the rows are dealt to so many tasks in any case.
    """
    if parts:
        return df.repartition(parts)
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def resolve_lines(landed: DataFrame, parts: int | None = None) -> DataFrame:
    """Every line with its cells split and its file's layout attached."""
    lines = spread(landed, parts).select(
        F.col("file_name").alias("FileName"),
        F.col("line_no").alias("LineNo"),
        F.col("landed_at").alias("LandedAt"),
        "header",
        split_cells(F.col("line")).alias("Cells"),
    )
    return join_small(lines, header_layouts(landed), "header")


def parse_lines(landed: DataFrame) -> DataFrame:
    """Split header and line into arrays: FileName, LineNo, LandedAt, Names, Cells."""
    return resolve_lines(landed).select("FileName", "LineNo", "LandedAt", "Names", "Cells")


def scan_day_files(landed: DataFrame) -> DataFrame:
    """Each data line as a map from its file's header names to its cells.

    An empty cell maps to null; a short line lacks the trailing names, and
    cells beyond the header are dropped.
    """
    return parse_lines(landed).select("FileName", "LineNo", cells_map(F.col("Names"), F.col("Cells")).alias("Cells"))


def file_headers(landed: DataFrame) -> DataFrame:
    """One row per landed file with its header text (map-side distinct first)."""
    return landed.select(F.col("file_name").alias("FileName"), "header").distinct()


def header_mapping(landed: DataFrame) -> DataFrame:
    """For each file and canonical column, the source header name that feeds it (or null)."""
    heads = file_headers(landed).select("FileName", split_header(F.col("header")).alias("Names"))
    pairs = F.array(*[
        F.struct(F.lit(c).alias("Canonical"), first_present_name(F.col("Names"), HEADER_ALIASES[c]).alias("Source"))
        for c in CANONICAL
    ])
    return heads.select("FileName", F.inline(pairs))


def rejected_landed_files(landed: DataFrame) -> DataFrame:
    """Files lacking a canonical column, with 'missing columns: ...' as the reason.

    The files' headers are stored first.  Otherwise the test for missing
    columns would move below the distinct and take apart the header of every line.
    """
    path = new_work_dir(landed.sparkSession, "file-headers")
    file_headers(landed).write.parquet(path)
    files = landed.sparkSession.read.parquet(path)
    layouts = header_layouts(files).select("header", "Missing")
    return join_small(files, layouts, "header").filter(F.size("Missing") > 0).select(
        F.col("FileName").alias("Name"),
        F.concat(F.lit("missing columns: "), F.array_join("Missing", ", ")).alias("Reason"),
    )


def _typed(resolved: DataFrame) -> DataFrame:
    """Canonical columns picked from each line's cells and read as their types.

    All decimal numbers are read by one expression over an array.  Spelled out
    cell by cell the projection becomes one method too long for the JVM to
    compile, which then interprets it for every line.
    """
    cells = F.col("Cells")

    def cell(canon: str) -> Column:
        return cell_at(cells, F.col(f"pos_{canon}"))

    return resolved.select(
        "FileName",
        "LineNo",
        cell_at(cells, F.col("pos_Series")).alias("Series"),
        parse_trade_date(cell("Date")).alias("Date"),
        cell("Symbol").alias("Symbol"),
        F.when(F.col("pos_Company").isNull(), cell("Symbol")).otherwise(cell("Company")).alias("Company"),
        F.transform(F.array(*[cell(c) for c in DECIMALS]), parse_double).alias("_decimals"),
        parse_whole(cell("Volume")).alias("Volume"),
        parse_whole(cell("Trades")).alias("Trades"),
        F.col("pos_Series").isNotNull().alias("HasSeries"),
        "LandedAt",
    ).select("*", *[F.col("_decimals")[i].alias(c) for i, c in enumerate(DECIMALS)]).select(*NORMALIZED, "HasSeries", "LandedAt")


def normalize_bars(landed: DataFrame, parts: int | None = None) -> DataFrame:
    """One typed canonical bar per data line of every loadable file.

    Columns: those in ``NORMALIZED`` plus ``HasSeries`` (the file has a series
    column) and ``LandedAt``.  Lines of files lacking a canonical column are
    left out; ``rejected_landed_files`` lists those files.  Nothing is rounded.
    ``parts`` is as in ``spread``.
    """
    return _typed(resolve_lines(landed, parts).filter(F.size("Missing") == 0))


def date_cells(landed: DataFrame) -> DataFrame:
    """FileName, the raw date cell of each line, and whether the file loads."""
    resolved = resolve_lines(landed)
    return resolved.select(
        "FileName",
        cell_at(F.col("Cells"), F.col("pos_Date")).alias("Raw"),
        (F.size("Missing") == 0).alias("Loadable"),
    )


def trade_date_texts(landed: DataFrame) -> DataFrame:
    """Distinct non-null date cell texts of all files, as written, with their parsed date."""
    return (
        date_cells(landed).select("Raw").filter(F.col("Raw").isNotNull()).distinct()
        .select("Raw", parse_trade_date(F.col("Raw")).alias("Parsed"))
    )
