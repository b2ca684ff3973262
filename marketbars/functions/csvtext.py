"""Splitting CSV text held in string columns, without leaving the JVM.

A landed daily file is stored as one row per data line plus its header line.
These expressions split such text at commas with RFC 4180 double-quote
quoting: a quoted cell may hold commas, and a doubled quote inside it stands
for one quote character.  Cell text is otherwise kept exactly as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One cell, preceded by the comma that opens it: either a quoted cell that ends
# at the next comma or at the end of the line, or any run of non-comma text.
# Quoted text is taken without backtracking, so its length does not matter.
_CELL = r',("[^"]*+(?:""[^"]*+)*+"(?=,|$)|[^,]*)'


def _unquote(cell: Column) -> Column:
    inner = F.substring(cell, 2, F.length(cell) - 2)
    quoted = cell.startswith('"') & cell.endswith('"') & (F.length(cell) >= 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(cell)


def split_cells(line: Column) -> Column:
    """Array of the cells of one CSV line; an empty cell becomes null.

    A comma is prepended so that every cell match consumes its own opening
    comma, which keeps an empty first cell from being skipped.  A line without
    quotes, as most are, is simply cut at its commas.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CELL), 1)
    quoted = F.transform(raw, lambda c: F.nullif(_unquote(c), F.lit("")))
    plain = F.transform(F.split(line, ","), lambda c: F.nullif(c, F.lit("")))
    return F.when(F.contains(line, F.lit('"')), quoted).otherwise(plain)


def strip_ws(text: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line ends)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def split_header(header: Column) -> Column:
    """Array of a header line's column names, each stripped of white space."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), header), F.lit(_CELL), 1)
    return F.transform(raw, lambda c: strip_ws(_unquote(c)))


def cells_map(names: Column, cells: Column) -> Column:
    """Map each header name to its cell.

    A line shorter than its header lacks the trailing names; cells beyond the
    header are dropped.  A name repeated in a header keeps its first cell.
    """
    n = F.least(F.size(names), F.size(cells))
    simple = F.map_from_arrays(F.slice(names, 1, n), F.slice(cells, 1, n))
    pairs = F.arrays_zip(F.slice(names, 1, n).alias("k"), F.slice(cells, 1, n).alias("v"))
    firsts = F.filter(pairs, lambda p, i: F.array_position(names, p["k"]) == i + 1)
    deduped = F.map_from_entries(firsts)
    return F.when(F.size(F.array_distinct(names)) == F.size(names), simple).otherwise(deduped)


def first_present(names: Column, candidates: list[str]) -> Column:
    """1-based position in ``names`` of the first candidate present, else null."""
    return F.coalesce(*[F.nullif(F.array_position(names, F.lit(c)), F.lit(0)) for c in candidates])


def first_present_name(names: Column, candidates: list[str]) -> Column:
    """The first candidate name present in ``names``, else null."""
    return F.coalesce(*[F.when(F.array_contains(names, F.lit(c)), F.lit(c)) for c in candidates])


def cell_at(cells: Column, position: Column) -> Column:
    """The cell at a 1-based position; null when the position is null or past the line."""
    return F.try_element_at(cells, position.cast("int"))
