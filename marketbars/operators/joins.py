"""Joins against small tables whose size is checked before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.session import new_work_dir

# Largest small side, in rows, that is shipped to every task.
DEFAULT_BROADCAST_ROWS = 200_000


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when it is proven small.

    The small side is written once to the shared work folder and counted
    there (a Parquet count reads file footers only).  Within the bound it is
    broadcast, so no row of ``big`` moves and a hot key costs nothing extra.
    Beyond it the join is left to the planner, with adaptive execution
    splitting skewed partitions at run time.  Writing instead of caching keeps
    executor memory free in long-running streams and gives every later read
    the same rows.
    """
    spark = small.sparkSession
    path = new_work_dir(spark, "small-side")
    small.write.parquet(path)
    stored = spark.read.parquet(path)
    if stored.count() <= max_rows:
        return big.join(F.broadcast(stored), on, how)
    return big.join(stored, on, how)
