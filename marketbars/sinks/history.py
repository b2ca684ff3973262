"""Writing the bar history, the import ledger and size-bounded history files."""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions.dates import daily_name
from marketbars.operators.breadth import day_sketches, merge_days
from marketbars.operators.joins import join_small
from marketbars.schema import PROCESSED, PROCESSED_DDL
from marketbars.sinks.files import remember
from marketbars.streaming.steps import done, mark_done, names_in, read_note, read_text

LEDGER = ["FileName", "FileDate", "ImportedAt"]
#: Folder of commit files inside the history table; readers of data files skip such names.
COMMITS = "_loads"
#: Folder inside the history table that lists which days of which loads were replaced.
REPLACED = "_replaced"
#: Folder inside the history table with one file per compaction, which names the merged rows and the loads in them.
MERGES = "_merges"
DEFAULT_MAX_ROWS = 10_000_000


@dataclass(frozen=True)
class Version:
    """What readers see: rows merged by the last compaction, and the loads committed since."""

    merged: str | None
    #: Attempts of the loads, and whether they replaced days.
    loads: dict[str, bool]
    #: Commit files whose loads are part of the merged rows.
    covered: list[str]


def days_folder(history: str, attempt: str) -> str:
    """Where the row counts and symbol sketches per day of one load are kept, beside the history table."""
    return f"{history}-days/{attempt}"


def write_days(spark, history: str, attempt: str, folder: str) -> None:
    """Note what each day of the stored rows in ``folder`` holds, so later jobs need not read them."""
    remember(days_folder(history, attempt))
    day_sketches(spark.read.schema(PROCESSED_DDL).parquet(folder)).coalesce(1).write.parquet(days_folder(history, attempt))


def write_load(rows: DataFrame, imported: DataFrame, history: str, ledger: str) -> str:
    """Write a load's rows and ledger rows to folders of their own, unseen by readers; the attempt's name."""
    attempt = uuid.uuid4().hex
    folders = f"{history}/Load={attempt}", f"{ledger}/Load={attempt}"
    remember(*folders)
    rows.select(*PROCESSED).hint("rebalance", F.col("Date")).write.option("compression", "zstd").partitionBy("Date").parquet(folders[0])
    write_days(rows.sparkSession, history, attempt, folders[0])
    imported.select(*LEDGER).write.parquet(folders[1])
    return attempt


def commit_load(rows: DataFrame, imported: DataFrame, history: str, ledger: str, load_id: str | None = None) -> bool:
    """Append a load's processed rows and its ledger rows, both or neither.

    Each load writes to folders of its own, ``Load=<attempt>``, in both tables.
    They count only once one small commit file names the attempt, so a load
    stopped at any point leaves nothing behind that readers see, and can run
    again.  A ``load_id`` that is already committed is not loaded twice; then
    the result is False.  Rows are spread by Date and Symbol, so the work
    follows the number of rows, not of days.
    """
    spark = rows.sparkSession
    commit = f"{history}/{COMMITS}/{load_id or uuid.uuid4().hex}"
    if done(spark, commit):
        return False
    mark_done(spark, commit, write_load(rows, imported, history, ledger))
    return True


def current_version(spark, history: str) -> Version:
    """The newest merged rows, if any, and every load committed since."""
    merges = names_in(spark, f"{history}/{MERGES}")
    merged, *covered = read_text(spark, f"{history}/{MERGES}/{merges[-1]}").split("\n") if merges else [None]
    since = sorted(set(names_in(spark, f"{history}/{COMMITS}")) - set(covered))
    notes = [read_note(spark, f"{history}/{COMMITS}/{name}").split(" ") for name in since]
    return Version(merged, {attempt: bool(more) for attempt, *more in notes}, covered)


def visible_rows(spark, target: str, version: Version) -> DataFrame:
    """Rows that readers see, the attempt that wrote them in ``Load``, and whether it replaced their day in ``Reloaded``."""
    columns = [*PROCESSED, "Load", "Reloaded"]
    found = spark.createDataFrame([], f"{PROCESSED_DDL}, Load STRING, Reloaded BOOLEAN")
    if version.loads:
        replacing = [attempt for attempt, replaces in version.loads.items() if replaces]
        found = (spark.read.schema(f"{PROCESSED_DDL}, Load STRING").option("basePath", target)
                 .parquet(*[f"{target}/Load={attempt}" for attempt in version.loads])
                 .withColumn("Reloaded", F.col("Load").isin(replacing)).select(*columns))
    if version.merged:
        merged = (spark.read.schema(f"{PROCESSED_DDL}, Reloaded BOOLEAN").parquet(f"{target}/Merged={version.merged}")
                  .withColumn("Load", F.lit(version.merged)).select(*columns))
        found = found.union(merged) if version.loads else merged
    replaced = [f"{target}/{REPLACED}/{attempt}" for attempt, replaces in version.loads.items() if replaces]
    if replaced:
        # One row per replaced day and load that wrote it.
        found = join_small(found, spark.read.parquet(*replaced).distinct(), ["Load", "Date"], "left_anti")
    return found


def read_history(spark, target: str) -> DataFrame:
    """The rows of all committed loads in stored column order, typed by the bar schema."""
    return visible_rows(spark, target, current_version(spark, target)).select(*PROCESSED)


def visible_days(spark, history: str, version: Version) -> DataFrame:
    """Load, Date, Rows and Symbols (a sketch) of every day that readers see, one row per load that wrote it."""
    attempts = [*([version.merged] if version.merged else []), *version.loads]
    if not attempts:
        return spark.createDataFrame([], "Load STRING, Date DATE, Rows BIGINT, Symbols BINARY")
    found = spark.read.parquet(*[days_folder(history, a) for a in attempts]).select(
        F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2).alias("Load"), "Date", "Rows", "Symbols")
    replaced = [f"{history}/{REPLACED}/{attempt}" for attempt, replaces in version.loads.items() if replaces]
    return join_small(found, spark.read.parquet(*replaced).distinct(), ["Load", "Date"], "left_anti") if replaced else found


def read_days(spark, history: str) -> DataFrame:
    """Date, exact Rows and the sketch of Symbols of every stored day, without reading a bar."""
    return merge_days(visible_days(spark, history, current_version(spark, history)))


def read_history_sources(spark, target: str) -> DataFrame:
    """The history with Source: the daily file of a replaced day, else ``history``."""
    rows = visible_rows(spark, target, current_version(spark, target))
    return rows.select(F.when(F.col("Reloaded"), daily_name(F.col("Date"))).otherwise("history").alias("Source"), *PROCESSED)


def replace_days(rows: DataFrame, history: str) -> None:
    """Replace whole days: of every Date in ``rows``, the stored rows go and these take their place.

    The new rows and the list of what they replace are written aside and count
    from one commit file on.  Readers see a day's old rows or its new ones; a
    stopped run changes nothing.  Loads must not run at the same time.
    """
    spark = rows.sparkSession
    attempt = uuid.uuid4().hex
    remember(f"{history}/Load={attempt}", f"{history}/{REPLACED}/{attempt}")
    new = rows.select(*PROCESSED).filter(F.col("Date").isNotNull())
    new.hint("rebalance", F.col("Date")).write.partitionBy("Date").parquet(f"{history}/Load={attempt}")
    write_days(spark, history, attempt, f"{history}/Load={attempt}")
    days = spark.read.parquet(days_folder(history, attempt)).select("Date")
    old = visible_days(spark, history, current_version(spark, history)).select("Load", "Date")
    old.join(days, "Date", "left_semi").write.parquet(f"{history}/{REPLACED}/{attempt}")
    mark_done(spark, f"{history}/{COMMITS}/{attempt}", f"{attempt} replaces")


def read_ledger(spark, history: str, ledger: str) -> DataFrame:
    """The ledger rows of all committed loads: FileName, FileDate, ImportedAt."""
    version = current_version(spark, history)
    attempts = [*([version.merged] if version.merged else []), *[a for a, replaces in version.loads.items() if not replaces]]
    if not attempts:
        return spark.createDataFrame([], "FileName string, FileDate date, ImportedAt timestamp")
    return spark.read.option("basePath", ledger).parquet(*[f"{ledger}/Load={a}" for a in attempts]).select(*LEDGER)


def read_history_jdbc(spark, url: str, tables: list[str], properties: dict | None = None,
                      partition_column: str | None = None, bounds: tuple | None = None,
                      partitions: int = 1) -> DataFrame:
    """Read a history stored over one or more JDBC tables as one DataFrame.

    Each table is read in parallel ranges of ``partition_column`` when given;
    the tables are combined by column name.
    """
    frames = []
    for table in tables:
        reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
        for k, v in (properties or {}).items():
            reader = reader.option(k, v)
        if partition_column and bounds:
            reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(bounds[0]))
                      .option("upperBound", str(bounds[1])).option("numPartitions", partitions))
        frames.append(reader.load())
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out.select(*PROCESSED)


def append_history_jdbc(rows: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append processed rows to a JDBC table.

    Rows are grouped by Date so that each day is written by one task, in one
    transaction, and becomes visible at once.
    """
    (rows.select(*PROCESSED).repartition("Date")
     .write.option("isolationLevel", "READ_COMMITTED")
     .jdbc(url, table, mode="append", properties=properties or {}))


def ledger_rows(appended: DataFrame, imported_at: dt.datetime | None = None) -> DataFrame:
    """One ledger row per appended file: FileName, FileDate from the name, ImportedAt."""
    when = F.lit(imported_at).cast("timestamp") if imported_at else F.current_timestamp()
    return appended.select("FileName", "FileDate").distinct().select("FileName", "FileDate", when.alias("ImportedAt"))


def write_bounded(df: DataFrame, target: str, max_rows: int = DEFAULT_MAX_ROWS) -> None:
    """Write ``df`` as Parquet files of at most ``max_rows`` rows each."""
    df.write.option("maxRecordsPerFile", max_rows).mode("errorifexists").parquet(target)


def file_row_counts(spark, target: str) -> DataFrame:
    """File name and row count of every data file under ``target``."""
    return (
        spark.read.parquet(target).select(F.col("_metadata.file_name").alias("File"))
        .groupBy("File").agg(F.count(F.lit(1)).alias("Rows"))
    )
