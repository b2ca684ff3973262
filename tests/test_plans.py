"""Physical plans keep the shape the design relies on at scale."""

from __future__ import annotations

from marketbars.operators.indicators import series_bars
from marketbars.operators.model import feature_rows
from marketbars.plans import history, indicators, landed, reports
from marketbars.session import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_n_trims_before_the_shuffle(spark, small_dir):
    plan = _plan(history.top_by_volume(spark, small_dir))
    assert "WindowGroupLimit" in plan
    assert "PushedFilters: [IsNotNull(Date)]" in plan


def test_lines_are_not_shuffled_to_meet_their_layout(spark, small_dir):
    plan = _plan(landed.normalize_bars(spark, small_dir))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "ReadSchema: struct<file_name:string,line_no:bigint,header:string,line:string>" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(history.history_summary(spark, small_dir))
    assert "ReadSchema: struct<Date:date,Symbol:string>" in plan


def test_repeats_collapse_map_side(spark, small_dir):
    plan = _plan(history.duplicate_bars(spark, small_dir))
    assert plan.count("HashAggregate") >= 4


def test_window_indicators_share_one_shuffle_by_symbol(spark, small_dir):
    plan = _plan(indicators.sma_200(spark, small_dir))
    assert "hashpartitioning(Symbol" in plan
    assert "SlidingWindow" not in plan


def test_model_features_need_no_further_shuffle(spark, small_dir):
    plan = _plan(feature_rows(series_bars(read_table(spark, small_dir, "bar_history"))))
    assert plan.count("Exchange hashpartitioning") == 2  # repeats by symbol and date, then series by symbol
    assert "Join" not in plan


def test_next_bar_lookup_is_one_window_per_symbol(spark, small_dir):
    plan = _plan(reports.prediction_results(spark, small_dir))
    assert "Window [last(" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_numbering_offsets_are_broadcast(spark, small_dir):
    plan = _plan(history.sorted_history(spark, small_dir))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
