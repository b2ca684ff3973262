"""Reference SQL for DuckDB that states what several queries return.

Each ``sql/<name>.sql`` file computes the result of the job of that name over
the same tables, registered as views under their table names.  The tests run
both and compare the rows.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def reference_sql() -> dict[str, str]:
    """Query name to DuckDB SQL text, for every shipped SQL file."""
    out = {}
    for fname in sorted(os.listdir(SQL_DIR)):
        if fname.endswith(".sql"):
            with open(os.path.join(SQL_DIR, fname), encoding="utf-8") as fh:
                out[fname[:-4]] = fh.read()
    return out
