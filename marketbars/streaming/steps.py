"""Repeatable steps of a micro-batch: each runs once per batch id, even across restarts.

A step that writes a DataFrame writes it to a fresh attempt folder and then
records that folder in a small marker file; a replayed batch finds the marker
and reuses the recorded result.  An attempt stopped before its marker was
written is simply ignored, so no step ever removes or overwrites output.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def done(spark: SparkSession, marker: str) -> bool:
    """Whether ``marker`` exists (a finished step, or an existing folder)."""
    p, fs = _fs(spark, marker)
    return bool(fs.exists(p))


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Sorted names of the files and folders in ``folder`` (none if it does not exist)."""
    p, fs = _fs(spark, f"{folder}/*")
    return sorted(f.getPath().getName() for f in fs.globStatus(p) or [])


def ages_in(spark: SparkSession, folder: str, now: float) -> list[float]:
    """Seconds between the last change of each file in ``folder`` and ``now`` (seconds since 1970)."""
    p, fs = _fs(spark, f"{folder}/*")
    return [now - f.getModificationTime() / 1000 for f in fs.globStatus(p) or []]


def mark_done(spark: SparkSession, marker: str, note: str = "") -> None:
    """Record that a step has finished, with an optional note (such as a result path)."""
    p, fs = _fs(spark, marker)
    out = fs.create(p, False)
    try:
        out.writeUTF(note)
    finally:
        out.close()


def read_note(spark: SparkSession, marker: str) -> str:
    """The note stored in a marker."""
    p, fs = _fs(spark, marker)
    stream = fs.open(p)
    try:
        return stream.readUTF()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a text of any length as one file that appears whole or not at all."""
    p, fs = _fs(spark, path)
    part, _ = _fs(spark, f"{p.getParent().getParent()}/_unfinished/{uuid.uuid4().hex}")
    out = fs.create(part, False)
    try:
        out.write(text.encode())
    finally:
        out.close()
    fs.mkdirs(p.getParent())
    if not fs.rename(part, p):
        raise RuntimeError(f"could not write {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a file."""
    p, fs = _fs(spark, path)
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def once(spark: SparkSession, marker: str, action: Callable[[], None]) -> None:
    """Run ``action`` unless its marker exists, then write the marker."""
    if not done(spark, marker):
        action()
        mark_done(spark, marker)


def staged(df_fn: Callable[[], DataFrame], spark: SparkSession, path: str) -> DataFrame:
    """A DataFrame written once for this step (reused when a replayed batch finds it)."""
    marker = f"{path}.done"
    if done(spark, marker):
        return spark.read.parquet(read_note(spark, marker))
    attempt = f"{path}/attempt={uuid.uuid4().hex}"
    df_fn().write.parquet(attempt)
    mark_done(spark, marker, attempt)
    return spark.read.parquet(attempt)
