"""Ranked lexical search: the documents that match each query best.

Documents are indexed in blocks.  A posting list holds the documents with a
term and the term's impact on their score, and a sparse table over it gives
the largest impact within any interval of documents.  The largest impacts of
all query terms add up to a bound on every score in the interval.  The search
follows the interval with the highest bound: it scores the document where one
term's impact is largest, splits the interval there and bounds both sides.
Short intervals are scored as a whole.  Once no bound reaches the scores
already found, the rest of the block cannot matter.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.llm.batches import text_blocks
from marketbars.session import new_work_dir

#: Postings of one indexed block; a block ends with the Arrow batch that reaches it.
BLOCK_POSTINGS = 2_000_000
#: Intervals of at most so many documents are scored as a whole.
SHORT = 256
#: Queries that are answered in one pass over the postings.
QUERIES_PER_PASS = 2_000
#: Separators become spaces, and A to Z lower case; bytes of other characters stay.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Stands for a missing doc_id, which ranks before all others of equal score.
_NO_ID = -(1 << 63)


def terms(text: str) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII, with A to Z in lower case."""
    return text.encode("utf-8", "replace").translate(_FOLD).split()


def collect_postings(docs: DataFrame, words: dict[bytes, int]) -> DataFrame:
    """doc_id, n (terms of the text), and code and count of each of ``words`` in it, for texts with terms."""
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = shared.value
        for batch, texts in text_blocks(batches):
            sizes, found, counts = [], [], []
            for text in texts:
                own = terms(text)
                held = [(codes[w], n) for w, n in Counter(own).items() if w in codes]
                sizes.append(len(own))
                found.append([c for c, _ in held])
                counts.append([n for _, n in held])
            out = pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int32())),
                                              pa.array(counts, pa.list_(pa.int32()))], names=["doc_id", "n", "terms", "counts"])
            yield out.filter(pa.array([s > 0 for s in sizes], pa.bool_()))

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id bigint, n bigint, terms array<int>, counts array<int>")


def term_weight(n_docs: int, held: int) -> int:
    """Weight of a term that ``held`` of ``n_docs`` documents have."""
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held + 1)))


class Block:
    """Posting lists of some documents, one after another, with range-maximum tables.

    ``term``, ``doc`` (place in the block) and ``count`` describe the
    postings; ``weights`` is by term, ``length`` by document.
    """

    def __init__(self, term: np.ndarray, doc: np.ndarray, count: np.ndarray, length: np.ndarray, weights: np.ndarray, n_docs: int, total: int):
        order = np.lexsort((doc, term))
        term, self.doc, count = term[order].astype(np.int64), doc[order], count[order].astype(np.int64)
        norm = 50 + (50 * length * n_docs) // total
        self.size = len(length)
        self.place = term * self.size + self.doc
        self.impact = weights[term] * ((1_000_000_000 * count) // (1000 * count + 20 * norm[self.doc]))
        # peaks[k][i] is the posting of largest impact among the 2**k from i on.
        longest = int(np.bincount(term).max(initial=1))
        self.peaks = [np.arange(len(term), dtype=np.int32)]
        for k in range(longest.bit_length() - 1):
            left, right = self.peaks[-1][:-(1 << k)], self.peaks[-1][1 << k:]
            self.peaks.append(np.where(self.impact[right] > self.impact[left], right, left))

    def _highest(self, start: int, end: int) -> int:
        k = (end - start).bit_length() - 1
        left, right = self.peaks[k][start], self.peaks[k][end - (1 << k)]
        return right if self.impact[right] > self.impact[left] else left

    def _interval(self, codes: np.ndarray, low: int, high: int) -> tuple | None:
        """Heap entry of the documents from ``low`` up to ``high``: bound, limits, document to split at, postings."""
        first = codes * self.size
        starts, ends = np.searchsorted(self.place, first + low), np.searchsorted(self.place, first + high)
        spans = [(s, e) for s, e in zip(starts.tolist(), ends.tolist()) if e > s]
        if not spans:
            return None
        top = np.array([self._highest(s, e) for s, e in spans])
        reach = self.impact[top]
        return -int(reach.sum()), low, high, int(self.doc[top[reach.argmax()]]), spans

    def search(self, codes: np.ndarray, found: list[tuple], ids: list[int], top: int) -> None:
        """Bring ``found``, a heap of up to ``top`` (score, -doc_id), up to date with this block."""
        def offer(score: int, doc: int) -> None:
            entry = (score, -ids[doc])
            if len(found) < top:
                heapq.heappush(found, entry)
            elif entry > found[0]:
                heapq.heapreplace(found, entry)

        whole = self._interval(codes, 0, self.size)
        left = [whole] if whole else []
        while left:
            bound, low, high, split, spans = heapq.heappop(left)
            least = found[0][0] if len(found) == top else 1
            if -bound < least:
                return
            if high - low <= SHORT:
                scores = np.zeros(high - low, np.int64)
                for s, e in spans:
                    scores[self.doc[s:e] - low] += self.impact[s:e]
                for doc in np.flatnonzero(scores >= least).tolist():
                    offer(int(scores[doc]), low + doc)
                continue
            own = codes * self.size + split
            at = np.minimum(np.searchsorted(self.place, own), len(self.place) - 1)
            score = int(self.impact[at[self.place[at] == own]].sum())
            if score > 0:
                offer(score, split)
            for part in (self._interval(codes, low, split), self._interval(codes, split + 1, high)):
                if part and -part[0] >= least:
                    heapq.heappush(left, part)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch.column(2).flatten())
        if size >= BLOCK_POSTINGS:
            yield pa.Table.from_batches(held).combine_chunks()
            held, size = [], 0
    if size:
        yield pa.Table.from_batches(held).combine_chunks()


def _search(postings: DataFrame, items: list[tuple], n_docs: int, total: int, held: dict[int, int], n_terms: int, top: int) -> DataFrame:
    """The best documents of each part of the postings: item (its place in ``items``), doc_id and score."""
    weights = np.zeros(n_terms, np.int64)
    for code, docs in held.items():
        weights[code] = term_weight(n_docs, docs)
    shared = postings.sparkSession.sparkContext.broadcast(([codes for _, codes in items], weights))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        found: list[list[tuple]] = [[] for _ in queries]
        for table in _blocks(batches):
            ids = table["doc_id"].combine_chunks().fill_null(_NO_ID).to_pylist()
            lists = table["terms"].combine_chunks()
            sizes = np.diff(lists.offsets.to_numpy())
            block = Block(lists.flatten().to_numpy(), np.repeat(np.arange(len(ids)), sizes),
                          table["counts"].combine_chunks().flatten().to_numpy(), table["n"].to_numpy(), weights, n_docs, total)
            for codes, best in zip(queries, found):
                block.search(codes, best, ids, top)
        for item, best in enumerate(found):
            if best:
                docs = [None if -d == _NO_ID else -d for _, d in best]
                yield pa.RecordBatch.from_arrays([pa.array([item] * len(best), pa.int32()), pa.array(docs, pa.int64()),
                                                  pa.array([s for s, _ in best], pa.int64())], names=["item", "doc_id", "score"])

    return postings.mapInArrow(rows, "item int, doc_id bigint, score bigint")


def search_documents(docs: DataFrame, queries: DataFrame, top: int = 50, key: str = "item_id") -> DataFrame:
    """The ``top`` best documents for each query: ``key``, rank (from 1), doc_id and score.

    ``queries`` has ``key`` and text; rows that repeat a key form one query,
    and a null text has no terms.  Terms count once per query.  Scores grow
    with a term's rarity and its count in a text, less so in long texts; equal
    scores rank by ascending doc_id, a missing one first.  Documents that
    share no term with a query are not listed.  Repeated rows of ``docs`` are
    documents of their own.

    Queries are answered in passes of about ``QUERIES_PER_PASS``, so what is
    sent to the tasks stays small; every pass sees every document.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "search-queries")
    queries.groupBy(F.col(key).alias("key")).agg(F.concat_ws(" ", F.collect_list("text")).alias("text")).write.parquet(path)
    asked = spark.read.parquet(path)
    parts = -(-asked.count() // QUERIES_PER_PASS)
    results = []
    for part in range(parts):
        rows = asked.filter(F.pmod(F.xxhash64("key"), F.lit(parts)) == part).collect()
        words: dict[bytes, int] = {}
        items = [(r["key"], np.array(sorted({words.setdefault(w, len(words)) for w in terms(r["text"])}), np.int64)) for r in rows]
        path = new_work_dir(spark, "postings")
        collect_postings(docs, words).write.parquet(path)
        postings = spark.read.parquet(path)
        n_docs, total = postings.agg(F.count(F.lit(1)), F.sum("n")).first()
        held = {r[0]: r[1] for r in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
        found = _search(postings, items, n_docs, total or 1, held, len(words), top)
        names = spark.createDataFrame([(i, r["key"]) for i, r in enumerate(rows)], f"item int, {key} {asked.schema['key'].dataType.simpleString()}")
        best = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_first())
        ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
        results.append(ranked.join(F.broadcast(names), "item").select(key, "rank", "doc_id", "score"))
    if not results:
        return spark.createDataFrame([], f"{key} {asked.schema['key'].dataType.simpleString()}, rank int, doc_id bigint, score bigint")
    out = results[0]
    for more in results[1:]:
        out = out.union(more)
    return out
