"""Results do not depend on how many shuffle partitions the session uses."""

from __future__ import annotations

import pytest

from marketbars.plans import history, indicators, landed, reports


@pytest.mark.parametrize("job", [
    landed.volume_rank_per_file, landed.rows_per_file, history.top_by_volume, history.sorted_history,
    indicators.compute_indicators, reports.prediction_results,
])
def test_same_rows_with_other_partition_counts(spark, small_dir, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(str, job(spark, small_dir).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = sorted(map(str, job(spark, small_dir).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
