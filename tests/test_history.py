"""History summaries without reference SQL: the approximate breadth and bounded files."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from marketbars.plans.history import approx_history_summary
from marketbars.plans.loading import write_bounded_history
from marketbars.session import new_work_dir, read_table


def test_approx_breadth_within_five_percent(spark, data_root):
    for folder in ("sf0.01", "odd"):
        tables = os.path.join(data_root, folder)
        got = {r.Date: (r.Rows, r.ApproxSymbols) for r in approx_history_summary(spark, tables).collect()}
        exact = (read_table(spark, tables, "bar_history").filter(F.col("Date").isNotNull()).groupBy("Date")
                 .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("Symbol").alias("s")).collect())
        assert set(got) == {r.Date for r in exact}
        for r in exact:
            rows, approx = got[r.Date]
            assert rows == r.n
            assert abs(approx - r.s) <= 0.05 * r.s


def test_bounded_files_hold_every_row(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    history = read_table(spark, tables, "bar_history")
    total = history.count()
    target = new_work_dir(spark, "test-bounded")
    files = write_bounded_history(spark, tables, max_rows=700, output_dir=target).collect()
    assert all(1 <= f.Rows <= 700 for f in files)
    assert sum(f.Rows for f in files) == total
    assert len(files) >= -(-total // 700)
    back = sorted(map(str, spark.read.parquet(target).collect()))
    assert back == sorted(map(str, history.collect()))
