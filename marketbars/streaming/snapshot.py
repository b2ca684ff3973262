"""Streaming snapshot: keep the published latest-day list current as downloads arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.functions.dates import status_line
from marketbars.operators import snapshot as snap
from marketbars.operators.ranking import number_rows
from marketbars.sinks.snapshot import SNAPSHOT, publish_snapshot, published_folder
from marketbars.sources.archives import archive_lines
from marketbars.streaming.steps import once, staged

ARCHIVE_DDL = "archive_name STRING, fetched_at TIMESTAMP, payload BINARY"
SNAPSHOT_DDL = "SessionDate DATE, Position INT, Symbol STRING, Volume BIGINT, Close DOUBLE"


def archive_stream(spark: SparkSession, folder: str, glob: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Downloads arriving as Parquet files of (archive_name, fetched_at, payload) rows."""
    reader = spark.readStream.schema(ARCHIVE_DDL).option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def published_date(spark: SparkSession, target: str):
    """Session date of the published snapshot, or None."""
    return current_snapshot(spark, target).agg(F.max("SessionDate")).first()[0]


def snapshot_batch(batch: DataFrame, batch_id: int, target: str, work: str) -> None:
    """Replace the snapshot when this batch holds a usable download newer than it."""
    spark = batch.sparkSession
    root = f"{work}/batches/batch={batch_id}"
    lines = staged(lambda: archive_lines(batch), spark, f"{root}/lines")
    kept = snap.kept_rows(lines)
    newest = snap.newest_usable_date(kept, None).first()

    def publish() -> None:
        if newest is None:
            return
        current = published_date(spark, target)
        if current is not None and newest["SessionDate"] <= current:
            return
        day = kept.filter(F.col("SessionDate") == F.lit(newest["SessionDate"]))
        ranked = number_rows(day, snap.volume_rank_order(), position_type="int")
        status = ranked.select("ArchiveName", "SessionDate", "FetchedAt").distinct().select(
            "ArchiveName", status_line(F.col("SessionDate"), F.col("FetchedAt")).alias("Status"))
        publish_snapshot(ranked, status, target)

    once(spark, f"{root}/_PUBLISHED", publish)


def start_snapshot(stream: DataFrame, target: str, work: str, checkpoint: str):
    """Start the snapshot query over all downloads available, then stop."""
    return (
        stream.writeStream.foreachBatch(lambda df, i: snapshot_batch(df, i, target, work))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_snapshot(spark: SparkSession, target: str) -> DataFrame:
    """The published snapshot rows, or no rows when nothing was ever published."""
    folder = published_folder(spark, target)
    if folder is None:
        return spark.createDataFrame([], SNAPSHOT_DDL)
    return spark.read.parquet(f"{folder}/snapshot").select(*SNAPSHOT)
