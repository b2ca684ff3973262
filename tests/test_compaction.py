"""Merging the history's files: the same rows for readers, whatever happens meanwhile."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from marketbars.schema import LEDGER_DDL, PROCESSED_DDL
from marketbars.session import new_work_dir
from marketbars.sinks import compaction
from marketbars.sinks import history as sink
from marketbars.sinks.files import count_data_files

JUNE, JULY, AUGUST = dt.date(2024, 6, 28), dt.date(2024, 7, 1), dt.date(2024, 8, 1)


def _rows(spark, *days):
    return spark.createDataFrame([(day, symbol, *[None] * 13) for day, symbol in days], PROCESSED_DDL)


def _ledger(spark, *names):
    return spark.createDataFrame([(n, JULY, None) for n in names], LEDGER_DDL)


@pytest.fixture
def tables(spark):
    """Three loads, one replaced day and one load stopped before its commit."""
    work = new_work_dir(spark, "compaction-test")
    history, ledger = f"{work}/history", f"{work}/ledger"
    sink.commit_load(_rows(spark, (JUNE, "A"), (JULY, "OLD"), (None, "UNDATED")), _ledger(spark, "a"), history, ledger, "first")
    sink.commit_load(_rows(spark, (JULY, "OLD"), (AUGUST, "C"), (AUGUST, "C")), _ledger(spark, "b"), history, ledger)
    sink.replace_days(_rows(spark, (JULY, "NEW")), history)
    sink.write_load(_rows(spark, (JUNE, "STOPPED")), _ledger(spark, "stopped"), history, ledger)
    return history, ledger


def _seen(spark, history, ledger):
    rows = Counter((r.Source, r.Date, r.Symbol) for r in sink.read_history_sources(spark, history).collect())
    return rows, sorted(r.FileName for r in sink.read_ledger(spark, history, ledger).collect())


def test_merges_without_changing_rows_and_loads_go_on(spark, tables):
    history, ledger = tables
    before = _seen(spark, *tables)
    assert before == ({("history", JUNE, "A"): 1, ("nse_2024-07-01.csv", JULY, "NEW"): 1, ("history", AUGUST, "C"): 2,
                       ("history", None, "UNDATED"): 1}, ["a", "b"])
    assert compaction.compact_history(spark, *tables) == []
    assert _seen(spark, *tables) == before
    assert count_data_files(spark, history) == 4
    version = sink.current_version(spark, history)
    assert compaction.compact_history(spark, *tables) == []
    assert sink.current_version(spark, history) == version

    assert not sink.commit_load(_rows(spark, (JUNE, "A")), _ledger(spark, "a"), history, ledger, "first")
    sink.commit_load(_rows(spark, (AUGUST, "D")), _ledger(spark, "c"), history, ledger)
    sink.replace_days(_rows(spark, (JUNE, "A2")), history)
    rows, names = _seen(spark, *tables)
    assert rows == before[0] - Counter({("history", JUNE, "A"): 1}) + Counter({("history", AUGUST, "D"): 1, ("nse_2024-06-28.csv", JUNE, "A2"): 1})
    assert names == ["a", "b", "c"]
    compaction.compact_history(spark, *tables)
    assert _seen(spark, *tables) == (rows, names)
    assert count_data_files(spark, history) == 4


def test_months_above_the_limit_are_split(spark, tables):
    history, ledger = tables
    sink.commit_load(_rows(spark, *[(AUGUST, f"S{i}") for i in range(40)]), _ledger(spark), history, ledger)
    before = _seen(spark, *tables)
    # Small parts would otherwise share a task, and then a file.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        compaction.compact_history(spark, *tables, rows_per_file=10)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert _seen(spark, *tables) == before
    assert 4 < count_data_files(spark, history) <= 4 + 45 // 10


@pytest.mark.parametrize("step", ["join_small", "read_ledger", "write_text", "remove_written"])
def test_stopped_anywhere_readers_get_the_same_rows(spark, monkeypatch, tables, step):
    before = _seen(spark, *tables)

    def stop(*_, **__):
        raise KeyboardInterrupt(step)

    with monkeypatch.context() as m:
        m.setattr(compaction, step, stop)
        with pytest.raises(KeyboardInterrupt):
            compaction.compact_history(spark, *tables)
    assert _seen(spark, *tables) == before
    compaction.compact_history(spark, *tables)
    assert _seen(spark, *tables) == before
    assert count_data_files(spark, tables[0]) == 4


def test_files_of_a_running_reader_stay(spark, tables):
    with compaction.open_history(spark, tables[0]) as rows:
        compaction.compact_history(spark, *tables)
        assert rows.count() == 5
    assert count_data_files(spark, tables[0]) > 4
    compaction.compact_history(spark, *tables)
    assert count_data_files(spark, tables[0]) == 4


def test_folders_of_other_processes_are_named_not_removed(spark, monkeypatch, tables):
    files = count_data_files(spark, tables[0])
    monkeypatch.setattr("marketbars.sinks.files._written", set())
    left = compaction.compact_history(spark, *tables)
    # Two loads, one replacing load and one stopped load, each with its notes per day; three of them have ledger rows.
    assert len(left) == 12
    assert count_data_files(spark, tables[0]) == files + 4
