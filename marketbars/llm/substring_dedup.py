"""Passages that occur more than once, found by prefix-partitioned suffix trees.

Every place in a text where a window of words starts is a suffix of it.  Two
suffixes with the same first ``words`` words meet in a suffix tree at an
internal node at least that deep, and everything such nodes cover is a repeat.

The suffixes are split into groups that fit in memory by prefixes of variable
length: a suffix's prefix runs until it holds the window's marker, the run of
``MARKER`` words with the least hash.  Equal windows have equal markers, and
neighbouring windows mostly share theirs, so a whole stretch of suffixes
belongs to one group and travels as one row.  Most markers occur once, which
rules their suffixes out, or always in the same stretch, which settles them.
Only the texts of the other stretches are looked at again, in one subtree per
marker.  Where a marker is too frequent for that, the prefixes are extended to
the whole window, which leaves only equal suffixes in a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.batches import WordTable, text_blocks, with_columns
from marketbars.operators.joins import join_small
from marketbars.session import new_work_dir

#: Words whose hash marks a window.
MARKER = 12
#: Stretches of one marker that are compared in one subtree.
GROUP = 5_000
#: Stretches of one marker from which on they are not brought together in one task.
FREQUENT = 10_000
#: Suffixes that one numpy step sorts.
STEP = 200_000
_STEP, _MIX = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)
_PLACE = "doc_id bigint, text_hash bigint, start bigint, n bigint"


def _mixed(value: np.ndarray) -> np.ndarray:
    value = (value ^ (value >> np.uint64(32))) * _MIX
    return value ^ (value >> np.uint64(29))


def stretches(codes: np.ndarray, ends: np.ndarray, words: int) -> tuple[np.ndarray, ...]:
    """Stretches of neighbouring windows with the same marker, over texts laid end to end.

    ``codes`` holds a hash per word and ``ends`` where each text ends.  Returns
    each stretch's first word, number of windows, marker hash and hash of all
    its words.
    """
    marker = min(MARKER, words)
    none = np.zeros(0, np.int64)
    if len(codes) < words:
        return none, none, none, none
    value = codes[:len(codes) - marker + 1].copy()
    for k in range(1, marker):
        value = value * np.uint64(_STEP) + codes[k:len(codes) - marker + 1 + k]
    value = _mixed(value)

    # The leftmost least marker of each window, by doubling the places compared.
    spread, reach = words - marker + 1, 1
    least = np.arange(len(value))
    while reach < spread:
        more = min(reach, spread - reach)
        left, right = least[:-more], least[more:]
        least = np.where(value[right] < value[left], right, left)
        reach += more

    inside = np.zeros(len(codes) - words + 1, bool)
    begins = np.concatenate([[0], ends[:-1]])
    for begin, end in zip(begins.tolist(), ends.tolist()):
        inside[begin:max(begin, end - words + 1)] = True
    windows = np.flatnonzero(inside)
    if not len(windows):
        return none, none, none, none
    own = least[windows]
    cuts = np.flatnonzero(np.r_[True, (own[1:] != own[:-1]) | (windows[1:] != windows[:-1] + 1)])
    first, n = windows[cuts], np.diff(np.r_[cuts, len(windows)])

    # Hashes of word ranges as differences of a running sum, shifted to a common start.
    powers = np.full(len(codes), _STEP, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers)
    back = np.full(len(codes), pow(_STEP, -1, 2**64), np.uint64)
    back[0] = 1
    back = np.cumprod(back)
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * powers)])
    content = _mixed((running[first + n + words - 1] - running[first]) * back[first] + n.astype(np.uint64))
    return first, n, value[own[cuts]].view(np.int64), content.view(np.int64)


def _find_stretches(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, text_hash, start, n, marker and content of every stretch."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(xxhash.xxh64_intdigest)
        for batch, texts in text_blocks(batches):
            split = [t.encode("utf-8", "replace").split() for t in texts]
            ends = np.cumsum([len(w) for w in split])
            codes = np.concatenate([table.codes(w, np.uint64) for w in split])
            first, n, marker, content = stretches(codes, ends, words)
            doc = np.searchsorted(ends, first, side="right")
            start = first - np.r_[0, ends][doc]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc)), batch.column(2).take(pa.array(doc)), *map(pa.array, (start, n, marker, content))],
                names=["doc_id", "text_hash", "start", "n", "marker", "content"])

    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return keyed.mapInArrow(rows, f"{_PLACE}, marker bigint, content bigint")


def _cut_texts(docs: DataFrame, places: DataFrame, words: int) -> DataFrame:
    """The rows of ``places`` (doc_id, text_hash, start, n, marker, copies, hot) with the words of each stretch."""
    row = F.struct("start", "n", "marker", "copies", "hot")
    wanted = places.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(F.collect_list(row).alias("places"))
    # Repeated rows of one text are read once.
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    found = docs.select("doc_id", "text").join(wanted, same).select("doc_id", F.col("_hash").alias("text_hash"), "text", "places")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            lists = batch.column(3)
            rows = lists.flatten()
            doc = np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))
            split = [t.encode("utf-8", "replace").split() for t in texts]
            starts, ns = rows.field("start").to_numpy(), rows.field("n").to_numpy()
            held = [b" ".join(split[d][s:s + n + words - 1]).decode() for d, s, n in zip(doc.tolist(), starts.tolist(), ns.tolist())]
            take = lambda i: batch.column(i).take(pa.array(doc))
            yield pa.RecordBatch.from_arrays([take(0), take(1), *[rows.field(c) for c in ("start", "n", "marker", "copies", "hot")], pa.array(held)],
                                             names=["doc_id", "text_hash", "start", "n", "marker", "copies", "hot", "held"])

    return found.mapInArrow(cut, f"{_PLACE}, marker bigint, copies bigint, hot boolean, held string").dropDuplicates(
        ["doc_id", "text_hash", "start"])


def repeated_suffixes(groups: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Which suffixes lie below an internal node of full depth in their group's subtree.

    ``suffixes`` has one row of word codes per suffix, cut at the depth looked
    for.  Sorted, they are the leaves of the subtrees in order, and the number
    of first words that neighbours share is the depth of the node between them.
    """
    order = np.lexsort((*suffixes.T[::-1], groups))
    leaves, own = suffixes[order], groups[order]
    depth = np.where(own[1:] == own[:-1], (leaves[1:] == leaves[:-1]).cumprod(axis=1).sum(axis=1), -1)
    deep = np.r_[False, depth >= suffixes.shape[1]]
    found = np.zeros(len(groups), bool)
    found[order] = deep | np.r_[deep[1:], False]
    return found


def _search_subtrees(stretched: DataFrame, words: int) -> DataFrame:
    """Repeated windows among stretches that share a marker: one row per window."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += int(np.sum(batch.column(3).to_numpy()))
            if size < STEP:
                continue
            # The last marker's group may go on in the next batch.
            table = pa.Table.from_batches(held)
            markers = table["marker"].to_numpy()
            keep = int(np.flatnonzero(markers != markers[-1])[-1]) + 1 if markers[0] != markers[-1] else 0
            if keep:
                yield from leaves(table.slice(0, keep))
            held = table.slice(keep).to_batches()
            size = int(np.sum(table["n"].to_numpy()[keep:]))
        if size:
            yield from leaves(pa.Table.from_batches(held))

    def leaves(table: pa.Table) -> Iterator[pa.RecordBatch]:
        codes: dict[str, int] = {}
        n = table["n"].to_numpy()
        rows = [np.fromiter((codes.setdefault(w, len(codes)) for w in text.split(" ")), np.int32) for text in table["held"].to_pylist()]
        suffixes = np.concatenate([np.lib.stride_tricks.sliding_window_view(r, words) for r in rows])
        owner = np.repeat(np.arange(len(n)), n)
        found = repeated_suffixes(table["marker"].to_numpy()[owner], suffixes) & (table["copies"].to_numpy()[owner] == 1)
        at = np.flatnonzero(found)
        own = pa.array(owner[at])
        start = table["start"].to_numpy()[owner[at]] + at - (np.cumsum(n) - n)[owner[at]]
        out = pa.table({"doc_id": table["doc_id"].take(own), "text_hash": table["text_hash"].take(own), "start": start,
                        "n": np.ones(len(at), np.int64)})
        yield from out.combine_chunks().to_batches()

    return (stretched.select("doc_id", "text_hash", "start", "n", "marker", "copies", "held")
            .repartition("marker").sortWithinPartitions("marker").mapInArrow(search, _PLACE))


def _count_whole_windows(stretched: DataFrame, words: int) -> DataFrame:
    """Repeated windows of frequent markers, whose prefixes are extended to the whole window."""
    parts = F.split("held", " ")
    windows = F.transform(F.sequence(F.lit(0), (F.col("n") - 1).cast("int")),
                          lambda i: F.unhex(F.md5(F.array_join(F.slice(parts, i + 1, words), " "))))
    rows = stretched.select("doc_id", "text_hash", "start", "copies", F.posexplode(windows).alias("at", "window"))
    twice = rows.groupBy("window").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("window")
    return rows.filter("copies = 1").join(twice, "window", "left_semi").select(
        "doc_id", "text_hash", (F.col("start") + F.col("at")).alias("start"), F.lit(1).cast("bigint").alias("n"))


def _join_frequent(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Join ``rows`` with ``keys``, which count in ``_n`` how many rows each key has.

    Rows of frequent keys stay where they are: such keys are few, at most one
    per FREQUENT rows, and are sent to all tasks after a check of their number.
    """
    often = join_small(rows, keys.filter(F.col("_n") > FREQUENT), on, "left")
    seldom = often.filter("_n is null").select(*rows.columns).join(keys.filter(F.col("_n") <= FREQUENT), on)
    return often.filter("_n is not null").unionByName(seldom).drop("_n")


def find_repeats(docs: DataFrame, words: int = 50) -> DataFrame:
    """Windows of ``words`` words that occur again anywhere in ``docs``.

    Words are separated by ASCII white space and compared as they are.  Returns
    one row per document with repeats: doc_id, text_hash (xxhash64 of the text)
    and repeats, a list of (start, n): n windows from word ``start`` on.  Rows
    that repeat a text, an id or both count as documents of their own.
    """
    spark = docs.sparkSession

    def stored(df: DataFrame, purpose: str) -> DataFrame:
        path = new_work_dir(spark, purpose)
        df.write.parquet(path)
        return spark.read.parquet(path)

    every = stored(_find_stretches(docs, words), "stretches")
    markers = every.groupBy("marker").agg(F.count(F.lit(1)).alias("_n"), F.min("content").alias("_low"), F.max("content").alias("_high"))
    again = stored(markers.filter("_n > 1").select("marker", (F.col("_low") != F.col("_high")).alias("mixed"), "_n"), "shared-markers")
    shared = stored(_join_frequent(every, again, ["marker"]), "shared-stretches")

    mixed = shared.filter("mixed")
    forms = stored(mixed.groupBy("marker", "content").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "text_hash", "start", "n")).alias("_place")), "stretch-forms")
    hot = forms.groupBy("marker").agg((F.count(F.lit(1)) > GROUP).alias("hot"))
    cut = stored(_cut_texts(docs, forms.join(hot, "marker").select("_place.*", "marker", "copies", "hot"), words), "stretch-texts")

    place = ["doc_id", "text_hash", "start", "n"]
    copied = _join_frequent(mixed, forms.filter("copies > 1").select("marker", "content", F.col("copies").alias("_n")), ["marker", "content"])
    found = (shared.filter("not mixed").select(*place).union(copied.select(*place))
             .union(_search_subtrees(cut.filter("not hot"), words)).union(_count_whole_windows(cut.filter("hot"), words)))
    return found.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("start", "n")).alias("repeats"))


def remove_repeats(docs: DataFrame, words: int = 50, text: str = "text") -> DataFrame:
    """Remove every word that a repeated window of ``words`` words covers, in all places where it occurs.

    The words that stay are joined by one space.  Adds n_words (before) and
    n_removed.  A null text counts as empty.  Other columns and repeated rows
    stay; columns named like the new ones are replaced.
    """
    docs = docs.drop("n_words", "n_removed")
    repeats = find_repeats(docs.select("doc_id", F.col(text).alias("text")), words).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("repeats").alias("_repeats"))
    both = docs.join(repeats, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_hash")), "left").drop("_id", "_hash")
    names = [c for c in docs.columns if c != text]

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches, text):
            kept, sizes, gone = [], [], []
            for own, repeats in zip(texts, batch.column(batch.schema.get_field_index("_repeats"))):
                split = own.encode("utf-8", "replace").split()
                stays = np.ones(len(split), bool)
                if repeats.is_valid:
                    for start, n in zip(repeats.values.field("start").to_pylist(), repeats.values.field("n").to_pylist()):
                        stays[start:start + n + words - 1] = False
                kept.append(b" ".join([w for w, stay in zip(split, stays.tolist()) if stay]).decode())
                sizes.append(len(split))
                gone.append(len(split) - int(stays.sum()))
            yield with_columns(batch.select(names), **{text: pa.array(kept, pa.string())},
                               n_words=pa.array(sizes, pa.int64()), n_removed=pa.array(gone, pa.int64()))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields if f.name != text)
    return both.mapInArrow(remove, f"{fields}{', ' if fields else ''}`{text}` string, n_words bigint, n_removed bigint")
