"""Numbering rows within groups, including one group that holds most rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from marketbars.operators.ranking import number_rows, top_n_per_group


def _rows(n=3000, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        g = "hot" if rng.random() < 0.7 else rng.choice(["a", "b", None])
        v = rng.choice([None, rng.randint(0, 50)])
        rows.append((g, v, i))
    return rows


def _expected(rows):
    out = {}
    groups = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r)
    for g, rs in groups.items():
        rs.sort(key=lambda r: (r[1] is None, -(r[1] or 0), r[2]))
        for pos, r in enumerate(rs, start=1):
            out[r[2]] = pos
    return out


def test_positions_match_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v int, id int").repartition(7)
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    got = {r.id: r.Position for r in number_rows(df, order, groups=["g"]).collect()}
    assert got == _expected(rows)


def test_positions_do_not_depend_on_partitions(spark):
    rows = _rows(800, seed=5)
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    a = {r.id: r.Position for r in number_rows(spark.createDataFrame(rows, "g string, v int, id int").coalesce(1),
                                                 order, groups=["g"]).collect()}
    b = {r.id: r.Position for r in number_rows(spark.createDataFrame(rows, "g string, v int, id int").repartition(13),
                                                 order, groups=["g"]).collect()}
    assert a == b


def test_global_numbering_has_no_gaps(spark):
    df = spark.range(0, 5000).select((F.col("id") % 17).alias("k"), "id").repartition(9)
    got = sorted(r.Position for r in number_rows(df, [F.col("k"), F.col("id")]).collect())
    assert got == list(range(1, 5001))


def test_top_n_keeps_n_per_group(spark):
    rows = _rows(500, seed=9)
    df = spark.createDataFrame(rows, "g string, v int, id int")
    got = top_n_per_group(df, ["g"], [F.col("v").desc_nulls_last(), F.col("id").asc()], 10).collect()
    exp = _expected(rows)
    assert sorted((r.id, r.Position) for r in got) == sorted((i, p) for i, p in exp.items() if p <= 10)
