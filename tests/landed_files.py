"""Landed files made up for a test."""

from __future__ import annotations

import datetime as dt


def landed_frame(spark, files: dict[str, tuple[str, list[str]]]):
    """Build a landed-lines table from {file_name: (header, [lines])}."""
    rows = []
    for i, (name, (header, lines)) in enumerate(files.items()):
        landed_at = dt.datetime(2024, 1, 1, 12, 0) + dt.timedelta(hours=i)
        for n, line in enumerate(lines, start=1):
            rows.append((name, landed_at, n * 10, header, line))
    return spark.createDataFrame(
        rows, "file_name STRING, landed_at TIMESTAMP, line_no BIGINT, header STRING, line STRING"
    )
