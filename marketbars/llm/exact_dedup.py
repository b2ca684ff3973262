"""Exact deduplication through an extendible-hash index on shared files.

Texts are placed by the leading bits of a 64-bit hash.  A directory maps those
bits to buckets: a bucket with too many different hashes is split by one more
bit, which doubles the directory when it has no bit left.  Map tasks first
merge equal texts of a batch, so a text that fills much of the corpus reaches
the shuffle only once per batch.  Each owner task then reads whole buckets in
hash order, chains the texts that share a hash, and compares their bytes.  The
resulting index, one entry per distinct text, is stored in the shared folder.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.batches import text_blocks
from marketbars.session import new_work_dir

#: Different hashes that a bucket may hold before it is split.
BUCKET_HASHES = 4_000
#: Buckets are made larger when the directory would need more than this many.
MAX_BUCKETS = 65_536


def split_buckets(counts: dict[int, int], bits: int, capacity: int = BUCKET_HASHES) -> np.ndarray:
    """Directory of 2**depth bucket numbers from hash counts by ``bits`` leading bits.

    Starts with one bucket.  While a bucket holds more than ``capacity``
    hashes it is split in two by its next bit; the directory doubles when the
    bucket already uses every bit of it.  A bucket is not split beyond
    ``bits``, which the caller chooses so that an even spread needs fewer.
    """
    finest = np.zeros(1 << bits, np.int64)
    for prefix, n in counts.items():
        finest[prefix] = n
    total = np.r_[0, np.cumsum(finest)]
    directory, depth = np.zeros(1, np.int32), 0
    buckets = 1
    open_ = [(0, 0, 0)]  # bucket, its prefix and that prefix's length
    while open_:
        bucket, prefix, length = open_.pop()
        span = bits - length
        held = total[(prefix + 1) << span] - total[prefix << span]
        if held <= capacity or length == bits:
            continue
        if length == depth:
            directory, depth = np.repeat(directory, 2), depth + 1
        width = depth - length - 1
        upper = 2 * prefix + 1
        directory[upper << width:(upper + 1) << width] = buckets
        open_ += [(bucket, 2 * prefix, length + 1), (buckets, upper, length + 1)]
        buckets += 1
    return directory


def build_index(docs: DataFrame, capacity: int = BUCKET_HASHES) -> DataFrame:
    """Index of all distinct texts: text_sha256, keep_id and group_size.

    ``keep_id`` is the largest doc_id of the text (null only if all are), and
    a null text counts as empty.  Texts are equal when their bytes are.  The
    entries are written to the shared folder, from which the result reads.
    """
    spark = docs.sparkSession
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("hash", F.xxhash64("text"))
    # Directory: counts by leading bits, several times more than buckets need.
    rows = docs.select(F.count(F.lit(1))).first()[0]
    capacity = max(capacity, rows // MAX_BUCKETS)
    bits = int(np.ceil(np.log2(max(1, rows / capacity)))) + 3
    prefix = F.shiftrightunsigned("hash", 64 - bits).alias("prefix")
    counts = keyed.select("hash").distinct().groupBy(prefix).count()
    directory = split_buckets({r[0]: r[1] for r in counts.collect()}, bits, capacity)
    depth = len(directory).bit_length() - 1
    shared = spark.sparkContext.broadcast(directory)

    def merge_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Equal texts of a block become one row with their largest id and count."""
        for batch, texts in text_blocks(batches):
            ids, hashes = batch.column(0).to_pylist(), batch.column(2).to_numpy()
            found: dict[str, list] = {}
            for row, (text, i) in enumerate(zip(texts, ids)):
                entry = found.get(text)
                if entry is None:
                    found[text] = [row, i, 1]
                else:
                    entry[1] = i if entry[1] is None else entry[1] if i is None else max(i, entry[1])
                    entry[2] += 1
            first = np.array([e[0] for e in found.values()], np.int64)
            own = hashes[first]
            slot = (own.view(np.uint64) >> np.uint64(64 - depth)).astype(np.int64) if depth else np.zeros(len(own), np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array(shared.value[slot], pa.int32()), pa.array(own, pa.int64()), pa.array(list(found), pa.string()),
                pa.array([e[1] for e in found.values()], pa.int64()), pa.array([e[2] for e in found.values()], pa.int64()),
            ], names=["bucket", "hash", "text", "keep_id", "group_size"])

    def own_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Chain the texts of each hash; rows arrive in hash order."""
        current, chain, entries = None, {}, []

        def flush():
            columns = list(zip(*entries)) or [(), (), ()]
            entries.clear()
            return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.binary()), pa.array(columns[1], pa.int64()),
                                               pa.array(columns[2], pa.int64())], names=["text_sha256", "keep_id", "group_size"])

        def close():
            entries.extend((hashlib.sha256(t).digest(), i, n) for t, (i, n) in chain.items())

        for batch in batches:
            hashes, ids, sizes = (batch.column(k).to_pylist() for k in (1, 3, 4))
            texts = batch.column(2).cast(pa.binary())
            for row, key in enumerate(hashes):
                if key != current:
                    close()
                    current, chain = key, {}
                text, i, n = texts[row].as_py(), ids[row], sizes[row]
                held = chain.get(text)  # compares bytes with the chained texts
                if held:
                    i, n = held[0] if i is None else i if held[0] is None else max(i, held[0]), n + held[1]
                chain[text] = (i, n)
            if len(entries) >= 10_000:
                yield flush()
        close()
        yield flush()

    merged = keyed.mapInArrow(merge_batch, "bucket int, hash bigint, text string, keep_id bigint, group_size bigint")
    owned = merged.repartition("bucket").sortWithinPartitions("bucket", "hash")
    path = new_work_dir(spark, "text-index")
    owned.mapInArrow(own_buckets, "text_sha256 binary, keep_id bigint, group_size bigint").write.parquet(path)
    return spark.read.parquet(path)


def find_copies(docs: DataFrame, capacity: int = BUCKET_HASHES) -> DataFrame:
    """Look every row up in the index of its table.

    Adds keep_id, group_size, kept and text_sha256 (lowercase hex).  Of equal
    texts the row with the largest doc_id is kept.  Rows that repeat a doc_id
    and its text all count and are all marked kept, as they are the same
    document; rows without a doc_id are kept only if no copy has one.
    """
    index = build_index(docs, capacity).withColumnRenamed("text_sha256", "_sha")
    docs = docs.drop("keep_id", "group_size", "kept", "text_sha256")
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    found = docs.withColumn("_digest", digest).join(index, F.col("_digest") == F.col("_sha"))
    return (found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
            .withColumn("text_sha256", F.lower(F.hex("_digest"))).drop("_digest", "_sha"))


def drop_copies(docs: DataFrame, capacity: int = BUCKET_HASHES) -> DataFrame:
    """One row per distinct text, the one with the largest doc_id.

    Rows that repeat both doc_id and text are reduced to one as well.  Rows
    are matched by doc_id and text together, so copies do not meet in a task.
    """
    index = build_index(docs, capacity).select(F.col("keep_id").alias("_keep"), F.col("text_sha256").alias("_sha"))
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    same = F.col("doc_id").eqNullSafe(F.col("_keep")) & (F.col("_digest") == F.col("_sha"))
    return (docs.withColumn("_digest", digest).join(index, same, "left_semi")
            .dropDuplicates(["doc_id", "_digest"]).drop("_digest"))
