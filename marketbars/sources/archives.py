"""Zipped daily downloads: the first member of each archive read as CSV lines.

Only the unzip step runs in Python (``mapInPandas``, Arrow batches); it emits
the member's header and data lines as text, and the CSV splitting happens in
the JVM with the same expressions as for landed files.  One archive is one
day's download, so a task holds one bounded archive at a time.
"""

from __future__ import annotations

import codecs
import io
import zipfile
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.functions.csvtext import cells_map, split_cells, split_header
from marketbars.session import read_table, ship_by_value

UNREADABLE = "unreadable archive"
#: Lines that leave the unzip step at a time.
PIECE = 20_000


def read_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``day_archives`` table: archive_name, fetched_at, payload."""
    return read_table(spark, tables_dir, "day_archives")


def _member_lines(payload: bytes) -> Iterator[str]:
    """Lines of the first member, unzipped piece by piece; blank lines carry no data.

    The member is read once to the end before the first line is given, so a
    damaged archive fails before it yields anything.
    """
    with zipfile.ZipFile(io.BytesIO(payload)) as zf:
        infos = zf.infolist()
        if not infos:
            raise ValueError("empty archive")
        decoder = codecs.getincrementaldecoder("utf-8")()
        with zf.open(infos[0]) as member:
            while piece := member.read(1 << 20):
                decoder.decode(piece)
            decoder.decode(b"", final=True)
        # Lines end at LF or CRLF.
        with io.TextIOWrapper(zf.open(infos[0]), encoding="utf-8", newline="\n") as text:
            for line in text:
                line = line.removesuffix("\n").removesuffix("\r")
                if line.strip():
                    yield line


def _opened(archives: DataFrame, with_lines: bool) -> DataFrame:
    """ArchiveName, FetchedAt, LineNo, Header, Line and Error from each archive's first member.

    Each archive gives one row for itself (LineNo 0, or Error set if it cannot
    be read) and, if asked for, one per data line, in pieces of bounded size;
    the session's Arrow settings
    (``spark.sql.execution.arrow.maxBytesPerBatch``) bound the input in bytes.
    """
    def unzip(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["ArchiveName", "Fetched", "LineNo", "Header", "Line", "Error"]
        for pdf in batches:
            for name, fetched, payload in zip(pdf["archive_name"], pdf["fetched"], pdf["payload"]):
                lines = _member_lines(bytes(payload))
                try:
                    header = next(lines, "")
                except Exception as exc:  # a bad archive is reported, the others still load
                    yield pd.DataFrame([(name, fetched, None, None, None, f"{type(exc).__name__}: {exc}")], columns=columns)
                    continue
                yield pd.DataFrame([(name, fetched, 0, header, None, None)], columns=columns)
                numbered = enumerate(lines if with_lines else [], start=1)
                while rows := [(name, fetched, i, header, line, None) for i, line in islice(numbered, PIECE)]:
                    yield pd.DataFrame(rows, columns=columns)

    ship_by_value(__name__)
    # The download time passes as a number, which no time zone changes.
    sent = archives.select("archive_name", F.unix_micros("fetched_at").cast("string").alias("fetched"), "payload")
    rows = sent.mapInPandas(unzip, "ArchiveName STRING, Fetched STRING, LineNo BIGINT, Header STRING, Line STRING, Error STRING")
    return rows.select("ArchiveName", F.timestamp_micros(F.col("Fetched").cast("bigint")).alias("FetchedAt"),
                       "LineNo", "Header", "Line", "Error")


def archive_lines(archives: DataFrame) -> DataFrame:
    """One row per data line of each archive's first member (LineNo from 1),
    one marker row (LineNo 0, no line) per readable archive, and one error row
    (``Error`` set) per archive that cannot be read."""
    return _opened(archives, with_lines=True)


def scan_zip_archives(archives: DataFrame) -> DataFrame:
    """ArchiveName, LineNo and the map from stripped header name to cell, per data line."""
    lines = archive_lines(archives).filter(F.col("Error").isNull() & (F.col("LineNo") > 0))
    return lines.select(
        "ArchiveName", "LineNo",
        cells_map(split_header(F.col("Header")), split_cells(F.col("Line"))).alias("Cells"),
    )


def readable_archives(archives: DataFrame) -> DataFrame:
    """ArchiveName and FetchedAt of every archive whose first member can be read."""
    return (
        _opened(archives, with_lines=False).filter(F.col("Error").isNull())
        .select("ArchiveName", "FetchedAt")
    )


def rejected_archives(archives: DataFrame) -> DataFrame:
    """Name and reason for every archive that cannot be opened, decompressed or decoded."""
    return (
        _opened(archives, with_lines=False).filter(F.col("Error").isNotNull())
        .select(F.col("ArchiveName").alias("Name"), F.lit(UNREADABLE).alias("Reason"))
    )
