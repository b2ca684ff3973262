"""Publishing one output file per key under a chosen name, and removing what this run wrote.

Spark names its output files itself.  Where each output must carry a given
name (one clean CSV per landed file, one raw file per day), the rows are
written partitioned by that name, one task per name, and each single part
file is then moved to its final name.  Only file-system metadata is touched
on the driver; no data passes through it.

Removal is limited to files and folders that the running process has written
itself: writers ``remember`` them, and ``remove_written`` refuses all others.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


#: Files and folders written by this process.
_written: set[str] = set()


def remember(*paths: str) -> None:
    """Note fresh files or folders that this process is about to write."""
    _written.update(paths)


def remove_written(spark: SparkSession, path: str) -> bool:
    """Remove a file or folder if this process wrote it; whether it did."""
    if path not in _written:
        return False
    jvm, fs = _fs(spark, path)
    fs.delete(jvm.org.apache.hadoop.fs.Path(path), True)
    _written.discard(path)
    return True


def count_data_files(spark: SparkSession, folder: str) -> int:
    """Parquet files anywhere below ``folder``, whether or not readers use them."""
    jvm, fs = _fs(spark, folder)
    files, found = fs.listFiles(jvm.org.apache.hadoop.fs.Path(folder), True), 0
    while files.hasNext():
        found += files.next().getPath().getName().endswith(".parquet")
    return found


def publish_partition_files(spark: SparkSession, staging: str, target: str, column: str) -> list[str]:
    """Move ``staging/<column>=<value>/part-*`` to ``target/<value>``.

    Each partition folder must hold exactly one non-empty part file (write
    with one task per value).  A name already present in ``target`` is an
    error: callers skip such names before writing.  Returns the published names.
    """
    jvm, fs = _fs(spark, staging)
    Path = jvm.org.apache.hadoop.fs.Path
    fs.mkdirs(Path(target))
    published = []
    prefix = column + "="
    for status in fs.listStatus(Path(staging)):
        folder = status.getPath()
        if not status.isDirectory() or not folder.getName().startswith(prefix):
            continue
        name = unquote(folder.getName()[len(prefix):])
        parts = [s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one part file for {name}, found {len(parts)}")
        dest = Path(target, name)
        if fs.exists(dest):
            raise RuntimeError(f"{name} already exists in {target}")
        if not fs.rename(parts[0], dest):
            raise RuntimeError(f"could not publish {name}")
        published.append(name)
    return published
