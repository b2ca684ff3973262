"""Numbering rows in a total order, globally or within groups.

A window ``row_number() OVER (PARTITION BY g ORDER BY ...)`` sends each group
to a single task.  That is fine for bounded groups, but a group holding a
large share of all rows (one backfill file, one busy day, the whole history)
would then be sorted by one task.  ``number_rows`` instead range-partitions the
rows by (group, order), so a large group is spread over many tasks, records
each row's place inside its sorted partition, and adds the count of the
group's rows held by earlier partitions.  Only one small table, one row per
(partition, group), is aggregated and joined back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.operators.joins import join_small
from marketbars.session import new_work_dir


def number_rows(df: DataFrame, order: list[Column], groups: list[str] | None = None,
                position_col: str = "Position", position_type: str = "bigint",
                stage_input: bool = True) -> DataFrame:
    """Add ``position_col``: 1, 2, ... in ``order`` within each group (or overall).

    Rows that tie on every order key get distinct, arbitrary positions.  The
    sorted rows are written once to the shared work folder, so every later
    stage sees the same numbering even if executors are lost.  Pass
    ``stage_input=False`` when ``df`` is already a cheap read of stored rows.
    """
    spark = df.sparkSession
    groups = groups or []
    sort_keys = [F.col(g).asc_nulls_last() for g in groups] + list(order)
    # The range sort samples its input before sorting it; staging the input
    # first keeps the upstream plan from running twice.
    if stage_input:
        source = new_work_dir(spark, "to-order")
        df.write.parquet(source)
        df = spark.read.parquet(source)
    ranked = (
        df.orderBy(*sort_keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_rid", F.monotonically_increasing_id())
    )
    path = new_work_dir(spark, "ordered")
    ranked.write.parquet(path)
    stored = spark.read.parquet(path)

    stats = stored.groupBy("_pid", *groups).agg(F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first"))
    earlier = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))

    # One stats row per (partition, group) that the sorted partitions hold:
    # at most partitions + groups rows, broadcast after a size check.
    renamed = stats.select(*[F.col(c).alias(f"_t{c}") for c in stats.columns])
    conds = [F.col("_pid") == F.col("_t_pid")] + [F.col(g).eqNullSafe(F.col(f"_t{g}")) for g in groups]
    cond = reduce(lambda a, b: a & b, conds)
    pos = (F.col("_t_before") + F.col("_rid") - F.col("_t_first") + F.lit(1)).cast(position_type)
    keep = [F.col(c) for c in df.columns]
    return join_small(stored, renamed, cond, "inner").select(pos.alias(position_col), *keep)


def top_n_per_group(df: DataFrame, groups: list[str], order: list[Column], n: int,
                    position_col: str = "Position") -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered from 1.

    ``row_number() <= n`` plans as a WindowGroupLimit, which keeps only the
    top ``n`` rows of each group inside every map task before the shuffle, so
    even a very large group ships at most ``n`` rows per task.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(position_col, F.row_number().over(w)).filter(F.col(position_col) <= n)
