"""Comparing a Spark result with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import duckdb

TABLES = ["bhav_rows", "bar_history", "import_ledger", "stock_master", "predictions", "day_archives"]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in records)


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, rows_of(rel.fetchall())


def spark_rows(df) -> tuple[list[str], Counter]:
    return list(df.columns), rows_of(df.collect())


def _close(a: tuple, b: tuple) -> bool:
    floats = lambda x, y: isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)
    return all(x == y or floats(x, y) for x, y in zip(a, b))


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    """What one side has and the other lacks; empty if both hold the same rows.

    Numbers may differ in their last digits, as engines add in different orders.
    """
    only_a, only_b = list((a - b).elements()), defaultdict(list)
    key = lambda row: tuple(None if isinstance(v, float) else v for v in row)
    for row in (b - a).elements():
        only_b[key(row)].append(row)
    left = []
    for row in only_a:
        same = only_b[key(row)]
        match = next((i for i, other in enumerate(same) if _close(row, other)), None)
        if match is None:
            left.append(row)
        else:
            same.pop(match)
    rest = [row for rows in only_b.values() for row in rows]
    return f"only in the first: {left[:limit]}\nonly in the second: {rest[:limit]}" if left or rest else ""
