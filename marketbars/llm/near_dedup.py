"""Near-duplicate groups through SetSketch registers.

Each document is the set of its word shingles.  Equal sets form one class.  A
class is sketched by registers: for each register every shingle draws an
exponential number, and the register keeps the minimum on an exponentially
spaced, truncated scale.  Registers of two sketches merge by maximum and agree
more often the more the sets have in common.

Bands of four registers bring similar classes together.  In each band the
classes are first linked to one pivot, which joins large groups of copies with
few comparisons.  Where a band still holds classes of different groups, the
others are compared as well, so no link is lost.  Most of them are settled by
their rare shingles, those that hardly any other of these classes has.  Two
classes either share such shingles, which a lookup finds, or have too much
text of their own to be similar.  Bit marks of the other shingles show for
most pairs that too many are missing on one side.  A pair is first judged by the joint
likelihood of its registers and then confirmed on the full sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.llm.batches import WordTable, text_blocks
from marketbars.session import new_work_dir

REGISTERS, BAND = 128, 4
#: Base of the registers' scale, and rate of the exponential draws.
BASE, RATE = 1.001, 50.0
#: Registers estimate a similarity to about 0.04; pairs this far below the threshold are not confirmed.
MARGIN = 0.18
#: Shingles of at most so many classes count as rare.
RARE = 8
#: Bits that mark a class's other shingles, to bound how many two classes share.
MARKS = 1024
_MULTIPLY = np.random.default_rng(20).integers(1, 2**63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def word_codes() -> WordTable:
    return WordTable(xxhash.xxh64_intdigest)


def shingle_set(text: str, size: int, codes: WordTable) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles of ``size`` words.

    Words are separated by ASCII white space and A to Z are lower-cased.  A
    text of fewer words is one shingle; a text without words has none.
    """
    words = text.encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(words) < size:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), seed=1)], np.uint64)
    own = codes.codes(words, np.uint64)
    value = own[:len(own) - size + 1].copy()
    for k in range(1, size):
        value = value * _STEP + own[k:len(own) - size + 1 + k]
    value = (value ^ (value >> np.uint64(32))) * _MIX
    return np.unique(value ^ (value >> np.uint64(29)))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Registers of one non-empty set, as unsigned 16-bit integers."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 512):
        np.minimum(least, (shingles[i:i + 512, None] * _MULTIPLY).min(axis=0), out=least)
    draw = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64 * (1 - 1e-16)) / RATE
    return np.clip(np.floor(1 - np.log(draw) / math.log(BASE)), 0, 65535).astype(np.uint16)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of four registers, different for each band."""
    packed = registers.view(np.uint64) + np.arange(1, REGISTERS // BAND + 1, dtype=np.uint64) * _STEP
    packed = (packed ^ (packed >> np.uint64(31))) * _MIX
    return (packed ^ (packed >> np.uint64(30))).view(np.int64)


def estimate(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely similarity of sketched sets, given both registers and set sizes.

    The likelihood of how many registers are larger, smaller and equal is
    evaluated for every similarity that the sizes allow, in steps of 0.01.
    """
    share_a = (size_a / (size_a + size_b))[:, None]
    share_b = 1 - share_a
    above, below = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    grid = np.linspace(0, 1, 101)[None] * np.minimum(share_a / share_b, share_b / share_a)
    chance = lambda x: -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / math.log(BASE)
    more, less = chance(share_a - share_b * grid), chance(share_b - share_a * grid)
    log = lambda x: np.log(np.maximum(x, 1e-12))
    fit = above * log(more) + below * log(less) + (a.shape[1] - above - below) * log(1 - more - less)
    return np.take_along_axis(grid, fit.argmax(axis=1)[:, None], axis=1)[:, 0]


def _sketch_rows(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, node (digest of the set; null if empty), registers, and a hash of the text."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = word_codes()
        for batch, texts in text_blocks(batches):
            sets = [shingle_set(t, size, codes) for t in texts]
            known: dict[bytes, bytes] = {}  # copies in a block are sketched once
            nodes = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            for node, s in zip(nodes, sets):
                if node and node not in known:
                    known[node] = sketch(s).tobytes()
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(nodes, pa.binary()),
                pa.array([known.get(n) for n in nodes], pa.binary()), batch.column(2),
            ], names=["doc_id", "n_shingles", "node", "registers", "text_hash"])

    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return keyed.mapInArrow(rows, "doc_id bigint, n_shingles bigint, node binary, registers binary, text_hash bigint")


def _texts(nodes: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """node and text of the given classes only."""
    needed = classes.join(nodes, "node", "left_semi").select("node", F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    return docs.select("doc_id", "text").join(needed, same).select("node", "text")


def _rare_shingles(nodes: DataFrame, classes: DataFrame, docs: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """All shingles of the given classes (node, shingles), and those that at most RARE of them have (node, shingle)."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = word_codes()
        for batch, texts in text_blocks(batches):
            sets = [shingle_set(t, size, codes).view(np.int64) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["node", "shingles"])

    spark = docs.sparkSession
    path = new_work_dir(spark, "shingles")
    (_texts(nodes, classes, docs).mapInArrow(listed, "node binary, shingles array<bigint>")
     .write.parquet(path))
    sets = spark.read.parquet(path)
    every = sets.select("node", F.explode("shingles").alias("shingle"))
    rare = every.groupBy("shingle").count().filter(F.col("count") <= RARE).select("shingle")
    path = new_work_dir(spark, "rare-shingles")
    every.join(rare, "shingle").select("node", "shingle").distinct().write.parquet(path)
    return sets, spark.read.parquet(path)


def _common_marks(nodes: DataFrame, sets: DataFrame, rare: DataFrame) -> DataFrame:
    """node and marks: one bit of MARKS is set for each shingle that is not rare."""
    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for shingles, few in zip(batch.column(1), batch.column(2)):
                own = np.zeros(0, np.int64) if not few.is_valid else few.values.to_numpy()
                bits = np.zeros(MARKS, np.uint8)
                bits[np.setdiff1d(shingles.values.to_numpy(), own, assume_unique=True) & (MARKS - 1)] = 1
                found.append(np.packbits(bits).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], names=["node", "marks"])

    own = rare.join(nodes, "node", "left_semi").groupBy("node").agg(F.collect_list("shingle").alias("few"))
    return sets.join(nodes, "node", "left_semi").join(own, "node", "left").mapInArrow(marked, "node binary, marks array<bigint>")


def _missing(a: str, b: str) -> Column:
    """Marks of ``a`` that ``b`` lacks: at least so many shingles of one set are not in the other."""
    return reduce(add, [F.bit_count(F.col(a)[i].bitwiseAND(F.bitwise_not(F.col(b)[i]))) for i in range(MARKS // 64)])


def _confirm(pairs: DataFrame, classes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full sets are similar enough."""
    side = lambda s: classes.select(F.col("node").alias(s), F.col("registers").alias(f"r{s}"), F.col("n_shingles").alias(f"n{s}"))
    rated = pairs.join(side("a"), "a").join(side("b"), "b").filter(
        F.least("na", "nb") * 100 >= F.greatest("na", "nb") * percent)

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            column = lambda n: batch.column(batch.schema.get_field_index(n))
            registers = [np.frombuffer(b"".join(column(n).to_pylist()), np.uint16).reshape(-1, REGISTERS) for n in ("ra", "rb")]
            found = estimate(*registers, column("na").to_numpy().astype(float), column("nb").to_numpy().astype(float))
            keep = pa.array(found >= percent / 100 - MARGIN)
            yield pa.RecordBatch.from_arrays([column("a"), column("b")], names=["a", "b"]).filter(keep)

    spark = pairs.sparkSession
    path = new_work_dir(spark, "likely-pairs")
    rated.mapInArrow(likely, "a binary, b binary").write.parquet(path)
    rated = spark.read.parquet(path)

    needed = rated.select(F.col("a").alias("node")).union(rated.select("b")).distinct()
    texts = _texts(needed, classes, docs)
    both = (rated.join(texts.select(F.col("node").alias("a"), F.col("text").alias("ta")), "a")
            .join(texts.select(F.col("node").alias("b"), F.col("text").alias("tb")), "b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, last, own = word_codes(), None, None
        for batch in batches:
            column = lambda n: batch.column(batch.schema.get_field_index(n))
            keep = []
            for a, ta, tb in zip(column("a").to_pylist(), column("ta"), column("tb")):
                if a != last:
                    last, own = a, shingle_set(ta.as_py(), size, codes)
                other = shingle_set(tb.as_py(), size, codes)
                common = len(np.intersect1d(own, other, assume_unique=True))
                keep.append(100 * common >= percent * (len(own) + len(other) - common))
            yield pa.RecordBatch.from_arrays([column("a"), column("b")], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    path = new_work_dir(spark, "links")
    both.mapInArrow(compare, "a binary, b binary").write.parquet(path)
    return spark.read.parquet(path)


def connected_groups(links: DataFrame) -> DataFrame:
    """node and group for every node of ``links`` (a, b); group is the least node reachable.

    Each pass links all neighbours of a node to the least of them, from both
    sides, until nothing changes.  The links of a pass are stored, so a lost
    executor costs one pass at most.
    """
    spark = links.sparkSession
    now = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    state = None
    while True:
        # Larger neighbours move to the least neighbour, then smaller ones do.
        both = now.union(now.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        now = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a != b").distinct()
        least = now.groupBy("a").agg(F.min("b").alias("m"))
        moved = now.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a != b")
        now = moved.union(least.select("a", "m")).distinct()
        path = new_work_dir(spark, "groups")
        now.write.parquet(path)
        now = spark.read.parquet(path)
        then, state = state, now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == then:
            return now.select(F.col("a").alias("node"), F.col("b").alias("group")).union(now.select("b", "b").distinct())


def _through_least(star: DataFrame) -> DataFrame:
    """Links (a, b) that reach the same as ``star``, with about one per node ``b``.

    A node is linked to one pivot per band at most.  It keeps the link to its
    least pivot, and its other pivots are linked to that one instead, which
    many nodes have in common.
    """
    least = F.array_min("pivots")
    own = star.groupBy("b").agg(F.collect_set("a").alias("pivots"))
    return own.select(least.alias("a"), F.explode(F.concat(F.array("b"), "pivots")).alias("b")).filter("a != b").distinct()


def find_near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar shingle sets.

    Documents whose sets share at least ``percent`` of their union are linked;
    groups are what links reach.  Returns one row per input row: doc_id,
    n_shingles, component_id (least doc_id of the group) and kept (the row has
    that id).  A null text counts as empty; texts without words are linked
    with nothing.  Rows that repeat a doc_id are documents of their own.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "sketches")
    _sketch_rows(docs, shingle_words).write.parquet(path)
    rows = spark.read.parquet(path)

    # A class of equal sets is represented by its first row.
    first = rows.filter("node is not null").groupBy("node").agg(F.min(F.struct("doc_id", "text_hash")).alias("_first"))
    path = new_work_dir(spark, "classes")
    (rows.join(first.withColumnRenamed("node", "_node"), (F.col("node") == F.col("_node")) & F.col("doc_id").eqNullSafe(F.col("_first.doc_id"))
               & (F.col("text_hash") == F.col("_first.text_hash")))
     .select("node", "doc_id", "text_hash", "n_shingles", "registers").dropDuplicates(["node"]).write.parquet(path))
    classes = spark.read.parquet(path)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [band_keys(np.frombuffer(r, np.uint16)) for r in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], names=["node", "bands"])

    bands = (classes.select("node", "registers").mapInArrow(keys, "node binary, bands array<bigint>")
             .select("node", F.explode("bands").alias("band")))
    sizes = bands.groupBy("band").agg(F.min("node").alias("_least"), F.max("node").alias("_last"), F.count(F.lit(1)).alias("size")).filter("_least != _last")
    path = new_work_dir(spark, "shared-bands")
    bands.join(sizes.select("band", "size"), "band").write.parquet(path)
    shared = spark.read.parquet(path)
    # The pivot is the class that meets most others over all its bands: in a group of copies, one close to their origin.
    met = shared.groupBy("node").agg(F.sum("size").alias("met"))
    pivots = shared.join(met, "node").groupBy("band").agg(F.max_by("node", F.struct("met", "node")).alias("pivot"))
    path = new_work_dir(spark, "bands")
    shared.select("node", "band").join(pivots, "band").write.parquet(path)
    shared = spark.read.parquet(path)

    star = shared.filter("node != pivot").select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct()
    links = _confirm(star, classes, docs, shingle_words, percent)
    groups = connected_groups(_through_least(links))

    # Bands that still hold several groups: everything outside the largest group is compared with the others.
    placed = shared.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    placed = placed.join(classes.select("node", F.col("n_shingles").alias("n")), "node")
    sizes = placed.groupBy("band", "group").agg(F.count(F.lit(1)).alias("count"), F.min("n").alias("least"))
    mixed = (sizes.groupBy("band").agg(F.max_by("group", F.struct("count", "group")).alias("main"), F.min("least").alias("least"),
                                       F.count(F.lit(1)).alias("groups")).filter("groups > 1").drop("groups"))
    path = new_work_dir(spark, "mixed-bands")
    placed.join(mixed, "band").write.parquet(path)
    placed = spark.read.parquet(path)
    sets, rare = _rare_shingles(placed.select("node").distinct(), classes, docs, shingle_words)
    few = rare.groupBy("node").agg(F.count(F.lit(1)).alias("few"))
    placed = placed.join(few, "node", "left").withColumn("common", F.col("n") - F.coalesce("few", F.lit(0)))
    # Similar sets share at least percent / (100 + percent) of their summed sizes.
    enough = lambda share, sizes: (100 + percent) * share >= percent * sizes
    side = lambda s: [F.col(c).alias(f"{c}_{s}") for c in ("node", "group", "n", "common")]

    # Pairs that could be similar without a rare shingle in common.
    # Each pair comes from the first band it shares, as a node is in one row per band.
    every = placed.groupBy("node").agg(F.collect_list("band").alias("bands"))
    able = placed.join(every, "node").filter(enough(F.col("common"), F.col("n") + F.greatest("least", F.col("n") * percent / 100)))
    path = new_work_dir(spark, "open-bands")
    able.write.parquet(path)
    able = spark.read.parquet(path)
    able = able.join(_common_marks(able.select("node").distinct(), sets, rare), "node")
    left = able.filter("group != main").select("band", *side("x"), F.col("bands").alias("bands_x"), F.col("marks").alias("marks_x"))
    right = able.select("band", *side("y"), F.col("bands").alias("bands_y"), F.col("marks").alias("marks_y"),
                        (F.col("group") == F.col("main")).alias("in_main"))
    plain = (left.join(right, "band").filter("group_x != group_y and (in_main or node_x < node_y)")
             .filter(enough(F.least("common_x", "common_y"), F.col("n_x") + F.col("n_y")))
             .filter(enough(F.least(F.col("common_x") - _missing("marks_x", "marks_y"), F.col("common_y") - _missing("marks_y", "marks_x")),
                            F.col("n_x") + F.col("n_y")))
             .filter(F.array_min(F.array_intersect("bands_x", "bands_y")) == F.col("band")))
    # Pairs with rare shingles in common: at most RARE classes meet in each.
    known = placed.select("node", "group", "n", "common").distinct()
    met = (rare.withColumnRenamed("node", "node_x").join(rare.withColumnRenamed("node", "node_y"), "shingle").filter("node_x < node_y")
           .groupBy("node_x", "node_y").agg(F.count(F.lit(1)).alias("met")))
    met = (met.join(known.select(*side("x")), "node_x").join(known.select(*side("y")), "node_y").filter("group_x != group_y")
           .filter(enough(F.least("common_x", "common_y") + F.col("met"), F.col("n_x") + F.col("n_y"))))
    rest = (plain.select("node_x", "node_y").union(met.select("node_x", "node_y"))
            .select(F.least("node_x", "node_y").alias("a"), F.greatest("node_x", "node_y").alias("b")).distinct())
    more = _confirm(rest, classes, docs, shingle_words, percent)
    # The new links join groups; each pair of groups counts once.
    for end in ("a", "b"):
        more = more.join(groups.select(F.col("node").alias(end), F.col("group").alias(f"_{end}")), end, "left")
    more = more.select(F.coalesce("_a", "a").alias("a"), F.coalesce("_b", "b").alias("b")).distinct()
    joined = connected_groups(more).select(F.col("node").alias("group"), F.col("group").alias("_joined"))

    named = classes.select("node", "doc_id").join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    named = named.join(joined, "group", "left").select("node", "doc_id", F.coalesce("_joined", "group").alias("group"))
    named = named.join(named.groupBy("group").agg(F.min("doc_id").alias("_component")), "group").select(F.col("node").alias("_node"), "_component")
    found = rows.join(named, F.col("node") == F.col("_node"), "left")
    component = F.coalesce("_component", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def drop_near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The documents of ``docs`` with the least doc_id of each group."""
    kept = find_near_copies(docs, shingle_words, percent).filter("kept").select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")
