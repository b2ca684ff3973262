"""Every query that ships reference SQL gives the same rows as DuckDB running it."""

from __future__ import annotations

import os

import pytest
from compare import diff, duck_rows, spark_rows

from marketbars.plans import history, indicators, landed, loading, reports, sessions, snapshot, strategy
from marketbars.plans.oracles import reference_sql

MODULES = [landed, history, sessions, indicators, reports, loading, snapshot, strategy]
SQL = reference_sql()


def job(name):
    for mod in MODULES:
        fn = getattr(mod, name, None)
        if fn is not None and fn.__module__ == mod.__name__:
            return fn
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    s_cols, s_rows = spark_rows(job(name)(spark, tables))
    d_cols, d_rows = duck_rows(tables, SQL[name])
    assert s_cols == d_cols
    assert not diff(s_rows, d_rows)
