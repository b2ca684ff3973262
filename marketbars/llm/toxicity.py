"""Toxic spans and document scores from a conditional random field.

Labels are given per document.  Words and stems that are clearly more frequent
in toxic documents than elsewhere are taken as toxic, and their places in
toxic documents become the tagged words that the field learns from.  Their
places in other documents count against them, so the field weighs words that
occur in both.  Its
features are the word, its possible stems and its ending, so that other forms
of a known word count too.  Forward-backward gives each word's probability;
runs of likely words are the spans, and the document's score is the
probability that at least one span is toxic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbars.llm.batches import WordTable, sample_per_class, text_blocks, with_columns
from marketbars.llm.crf import Chain, Tagger, train
from marketbars.session import new_work_dir

#: Least number of toxic documents with a toxic stem, and least ratio of its rates in toxic and other documents.
MIN_DOCUMENTS, RATE_RATIO = 4, 5.0
#: Lengths of the word beginnings that are tried as stems.
STEMS = range(4, 8)
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")
_WORDS = re.compile(r"\S+")


def core(word: str) -> str:
    return _EDGES.sub("", word.lower())


def stems(own: str) -> list[str]:
    """A word in lower case and its beginnings."""
    return [f"<{own}>", *[own[:n] for n in STEMS if n <= len(own)]] if own else []


def word_features(word: str) -> list[str]:
    own = core(word)
    return [*stems(own), f"{own[-3:]}$"] if own else []


def _stem_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text, its stems with a checksum of the words around their first place."""
    known = WordTable(lambda word: (core(word), stems(core(word))))
    for batch, texts in text_blocks(batches):
        found, contexts, sizes = [], [], []
        for text in texts:
            known.trim()
            words = [known[w] for w in text.split()]
            own, places = [w for w, _ in words], {}
            first = {word: at for at, word in reversed([*enumerate(own)])}
            for at in sorted(first.values()):
                for stem in words[at][1]:
                    places.setdefault(stem, at)
            around = {at: crc32(" ".join(own[max(0, at - 1):at + 2]).encode("utf-8", "replace")) for at in set(places.values())}
            found += places
            contexts += [around[at] for at in places.values()]
            sizes.append(len(places))
        labels = np.repeat(batch.column(batch.schema.get_field_index("_label")).to_numpy(zero_copy_only=False), sizes)
        yield pa.RecordBatch.from_arrays([pa.array(labels, pa.int32()), pa.array(found, pa.string()), pa.array(contexts, pa.int64())],
                                         names=["label", "stem", "context"])


def toxic_stems(texts: DataFrame) -> set[str]:
    """Words and stems bound to label 1, judged by the number of unrelated texts they occur in.

    ``texts`` holds text and _label (0 or 1); all rows are counted.  A text
    counts for a stem only if it stands between other neighbours than in other
    texts of that label, so near copies of one text count once (these counts
    are estimates, within a few percent).  The evidence asked for (a
    log-likelihood ratio) grows with the number of stems tested, so that about
    none is chosen by chance.
    """
    n = {0: 1, 1: 1} | {r[0]: r[1] for r in texts.groupBy("_label").count().collect()}
    of = lambda label: F.approx_count_distinct(F.when(F.col("label") == label, F.col("context"))).cast("double")
    path = new_work_dir(texts.sparkSession, "toxic-stems")
    (texts.select("text", "_label").mapInArrow(_stem_places, "label int, stem string, context bigint")
     .groupBy("stem").agg(of(1).alias("a"), of(0).alias("b")).filter(F.col("a") >= MIN_DOCUMENTS).write.parquet(path))
    tested = texts.sparkSession.read.parquet(path)
    a, b = F.col("a"), F.col("b")
    both = (a + b) / (n[0] + n[1])
    gain = 2 * (a * F.log(a / (n[1] * both)) + F.when(b > 0, b * F.log(b / (n[0] * both))).otherwise(0.0))
    enough = 2 * float(np.log(max(1, tested.count())))
    return {r.stem for r in tested.filter((gain >= enough) & (a / n[1] >= RATE_RATIO * b / n[0])).select("stem").collect()}


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = 600, judged_per_class: int = 20_000) -> Chain:
    """Choose toxic words by about ``judged_per_class`` texts of each label, and learn from about ``per_class`` whole ones.

    ``labels`` holds doc_id and ``label`` (0 or 1); rows with a null in either
    are left out, of repeated doc_ids the largest label counts.  Both samples
    depend on the doc_ids alone.
    """
    labels = labels.filter(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).cast("int").alias("_label"))
    sample = sample_per_class(labels, "doc_id", "_label", per_class)
    rows = docs.select("doc_id", "text").filter("text is not null").join(F.broadcast(sample), "doc_id").select("doc_id", "text", "_label").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    texts, marks = [r["text"].split() for r in rows], [r["_label"] for r in rows]
    judged = sample_per_class(labels, "doc_id", "_label", judged_per_class)
    known = toxic_stems(docs.select("doc_id", "text").filter("text is not null").join(F.broadcast(judged), "doc_id"))
    gold = [np.array([mark and not known.isdisjoint(stems(core(w))) for w in words], np.int64) for words, mark in zip(texts, marks)]
    return train(texts, gold, [0, 1], word_features)


def tag_toxic_spans(docs: DataFrame, model: Chain, text: str = "text") -> DataFrame:
    """Add score (0 to 1) and toxic_spans: start, exclusive end (code points) and probability.

    A span is a run of words that are more likely toxic than not.  Null and
    empty texts score 0 and have no spans.  Other columns and repeated rows
    stay; columns named like the new ones are replaced.
    """
    docs = docs.drop("score", "toxic_spans")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = Tagger(shared.value, word_features)
        for batch, texts in text_blocks(batches, text):
            scores, spans = [], []
            words = [t.split() for t in texts]
            found, _ = tagger.tag(words)
            ends = np.cumsum([0, *map(len, words)])
            for t, lo, hi in zip(texts, ends, ends[1:]):
                toxic, own = found[lo:hi, 1], []
                at = np.flatnonzero(toxic > 0.5)
                if len(at):
                    places = [m.span() for m in _WORDS.finditer(t)]
                    for run in np.split(at, np.flatnonzero(np.diff(at) > 1) + 1):
                        own.append({"start": places[run[0]][0], "end": places[run[-1]][1], "score": float(toxic[run].max())})
                spans.append(own)
                scores.append(1 - float(np.prod([1 - s["score"] for s in own])) if own else float(toxic.max(initial=0)))
            yield with_columns(batch, score=pa.array(scores, pa.float64()), toxic_spans=pa.array(spans, pa.list_(span)))

    added = T._parse_datatype_string("score double, toxic_spans array<struct<start:int,end:int,score:double>>")
    return docs.mapInArrow(tag, T.StructType([*docs.schema.fields, *added.fields]))
