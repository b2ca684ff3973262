"""Maintenance of the history table after many loads.

Every load adds a folder with a file per day and a commit file that readers
open.  ``compact_history`` merges what readers see into about one file per
month and then clears away what nobody needs any more: replaced versions and
the folders of stopped loads.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.operators.joins import join_small
from marketbars.schema import PROCESSED
from marketbars.sinks.files import remember, remove_written
from marketbars.sinks.history import COMMITS, MERGES, REPLACED, Version, current_version, days_folder, read_history, read_ledger, visible_rows, write_days
from marketbars.streaming.steps import ages_in, mark_done, names_in, write_text

log = logging.getLogger(__name__)

#: Folder inside the history table with one empty file per running reader.
READERS = "_readers"
ROWS_PER_FILE = 1_000_000


@contextmanager
def open_history(spark: SparkSession, history: str) -> Iterator[DataFrame]:
    """The history as it is now, whose files stay until the ``with`` block ends.

    ``read_history`` alone is enough for jobs that never run beside a compaction.
    """
    reader = f"{history}/{READERS}/{uuid.uuid4().hex}"
    remember(reader)
    # Registered before the version is looked up, so a compaction sees either the reader or no use of the old files.
    mark_done(spark, reader)
    try:
        yield read_history(spark, history)
    finally:
        remove_written(spark, reader)


def _merge(spark: SparkSession, history: str, ledger: str, version: Version, rows_per_file: int) -> None:
    """Write the visible rows and the ledger anew and make them the current version in one step.

    A month of more than ``rows_per_file`` rows is dealt to several tasks and
    files by a hash of whole rows, so no month or symbol is too large for a task.
    """
    merged = uuid.uuid4().hex
    rows, names = f"{history}/Merged={merged}", f"{ledger}/Load={merged}"
    remember(rows, names)
    seen = visible_rows(spark, history, version).withColumn("Month", F.coalesce(F.date_format("Date", "yyyy-MM"), F.lit("undated")))
    parts = seen.groupBy("Month").agg((F.floor(F.count(F.lit(1)) / rows_per_file) + 1).alias("_parts"))
    dealt = join_small(seen, parts, "Month").withColumn("_part", F.pmod(F.xxhash64(*PROCESSED), F.col("_parts")))
    (dealt.repartition("Month", "_part").sortWithinPartitions("Month", "Date", "Symbol").select(*PROCESSED, "Reloaded", "Month")
     .write.partitionBy("Month").parquet(rows))
    write_days(spark, history, merged, rows)
    read_ledger(spark, history, ledger).repartition("FileName").write.parquet(names)

    loads = [name for name in names_in(spark, f"{history}/{COMMITS}") if name not in set(version.covered)]
    number = len(names_in(spark, f"{history}/{MERGES}")) + 1
    write_text(spark, f"{history}/{MERGES}/{number:08d}", "\n".join([merged, *version.covered, *loads]))


def _unneeded(spark: SparkSession, history: str, ledger: str) -> list[str]:
    """Folders in both tables that the current version does not read."""
    version = current_version(spark, history)
    needed = {f"Load={a}" for a in [version.merged, *version.loads]} | {f"Merged={version.merged}"}
    found = [f"{table}/{name}" for table in (history, ledger) for name in names_in(spark, table)
             if name.startswith(("Load=", "Merged=")) and name not in needed]
    found += [days_folder(history, name) for name in names_in(spark, days_folder(history, "").rstrip("/")) if name not in {version.merged, *version.loads}]
    return found + [f"{history}/{REPLACED}/{name}" for name in names_in(spark, f"{history}/{REPLACED}") if name not in version.loads]


def compact_history(spark: SparkSession, history: str, ledger: str, rows_per_file: int = ROWS_PER_FILE, reader_hours: float = 24) -> list[str]:
    """Merge the history's small files and remove leftovers, without changing a row.

    Readers get the same rows before, during and after; stopped at any point,
    the job has changed nothing for them and can run again.  While a reader
    (``open_history``) is running nothing is removed; one older than
    ``reader_hours`` counts as lost.  Loads must not run at the same time.

    Only folders that this process wrote are removed.  Those left by earlier
    processes are returned, for the table's owner to delete.
    """
    version = current_version(spark, history)
    if version.loads:
        _merge(spark, history, ledger, version, rows_per_file)
    if any(age < reader_hours * 3600 for age in ages_in(spark, f"{history}/{READERS}", time.time())):
        log.info("a reader is running: leftovers stay until the next compaction")
        return []
    left = [path for path in _unneeded(spark, history, ledger) if not remove_written(spark, path)]
    if left:
        log.info("%d unneeded folders of earlier processes can be deleted", len(left))
    return left
