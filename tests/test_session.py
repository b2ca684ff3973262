"""Shared folders and size-checked joins."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketbars.operators.joins import join_small
from marketbars.session import new_work_dir, shared_dir


def test_work_dirs_are_fresh_and_under_the_shared_folder(spark):
    root = shared_dir(spark)
    a, b = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_join_small_both_ways(spark):
    big = spark.range(0, 1000).select((F.col("id") % 10).alias("k"), "id")
    small = spark.range(0, 5).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    broadcast = join_small(big, small, "k", "inner", max_rows=10)
    shuffled = join_small(big, small, "k", "inner", max_rows=2)
    plan_b = broadcast._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan_b
    assert sorted(map(tuple, broadcast.collect())) == sorted(map(tuple, shuffled.collect()))
    assert broadcast.count() == 500
