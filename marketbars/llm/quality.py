"""Quality scores by nearest-neighbour voting in a latent semantic space.

A bounded sample of labelled texts is reduced to weighted counts of hashed
terms (words and their shapes, so that odd punctuation and capitals count) and
projected on its leading singular vectors.  The sample's vectors and labels
are broadcast.  Every document is projected alike; its exact cosine with every
sample vector is computed block by block, and its nearest neighbours vote with
their similarity as weight.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbars.llm.batches import WordTable, sample_per_class, text_blocks, with_columns

TERMS = 4096


def _word_terms(word: str) -> int:
    """Two hashed terms of a word, packed: the lower-cased word and its shape."""
    if word.isalpha():
        shape = "A" if len(word) > 1 and word.isupper() else "a"
    else:
        shape = re.sub(r"\d+", "9", word)
        shape = re.sub(r"[^\W\d_]+", lambda m: "A" if len(m[0]) > 1 and m[0].isupper() else "a", shape)
    return zlib.crc32(word.lower().encode()) % TERMS << 16 | zlib.crc32(b"shape " + shape.encode()) % TERMS


def term_counts(texts: list[str], table: WordTable) -> np.ndarray:
    """Counts of hashed terms, one row per whole text."""
    out = np.zeros((len(texts), TERMS), np.float32)
    for row, text in zip(out, texts):
        codes = table.codes(text.split())
        row += np.bincount(codes >> 16, minlength=TERMS)
        row += np.bincount(codes & 0xFFFF, minlength=TERMS)
    return out


@dataclass
class NeighbourModel:
    """Term weights, projection, and the labelled sample's unit vectors."""

    weights: np.ndarray
    axes: np.ndarray
    points: np.ndarray
    labels: np.ndarray
    importance: np.ndarray
    neighbours: int

    def project(self, counts: np.ndarray) -> np.ndarray:
        rows = np.log1p(counts) * self.weights
        return _unit(_unit(rows) @ self.axes)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Weighted share of label 1 among the nearest neighbours, 0 to 1."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        like = self.project(counts) @ self.points.T
        k = min(self.neighbours, like.shape[1])
        near = np.argpartition(-like, k - 1, axis=1)[:, :k]
        # A text without terms is equally far from all: the sample's mean decides.
        weight = np.maximum(np.take_along_axis(like, near, axis=1), 0.0) * self.importance[near]
        total = weight.sum(axis=1)
        votes = (weight * self.labels[near]).sum(axis=1)
        return np.where(total > 0, votes / np.where(total > 0, total, 1), np.average(self.labels, weights=self.importance)).clip(0, 1)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def fit_neighbour_model(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = 1000,
                        dimensions: int = 48, neighbours: int = 25) -> NeighbourModel:
    """Fit on a sample of about ``per_class`` labelled documents of each label.

    ``labels`` holds doc_id and ``label`` (0 or 1); rows with a null in either
    are left out, of repeated doc_ids the largest label counts.  Only the
    sample's hashed term counts reach the driver, so its memory is bounded by
    the sample size.  Each sampled document votes with the weight that its
    label has among all labelled rows.
    """
    labels = labels.filter(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).cast("int").alias("_label"))
    counts = {r[0]: r[1] for r in labels.groupBy("_label").count().collect()}
    sample = sample_per_class(labels, "doc_id", "_label", per_class)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "text", "_label")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(_word_terms)
        for batch, texts in text_blocks(batches):
            found = term_counts(texts, table)
            sparse = [np.flatnonzero(r) for r in found]
            yield with_columns(batch, "text", terms=pa.array(sparse, pa.list_(pa.int32())),
                               counts=pa.array([r[i] for r, i in zip(found, sparse)], pa.list_(pa.float32())))

    got = rows.mapInArrow(count, "doc_id bigint, _label int, terms array<int>, counts array<float>").collect()
    got.sort(key=lambda r: (r[0], r[1], r[2]))
    table = np.zeros((len(got), TERMS), np.float32)
    for row, r in zip(table, got):
        row[r[2]] = r[3]
    y = np.array([r[1] for r in got], np.float64)
    if not len(got):
        return NeighbourModel(np.zeros(TERMS, np.float32), np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), y, y, neighbours)
    importance = np.array([counts[v] for v in y]) / np.array([(y == v).sum() for v in y])
    weights = np.log((1 + len(got)) / (1 + (table > 0).sum(axis=0))).astype(np.float32) + 1
    scaled = _unit(np.log1p(table) * weights)
    # The right singular vectors, from the smaller of the two Gram matrices.
    values, left = np.linalg.eigh((scaled @ scaled.T).astype(np.float64))
    top = np.argsort(-values)[:dimensions]
    top = top[values[top] > 1e-9]
    axes = (scaled.T @ (left[:, top] / np.sqrt(values[top]))).astype(np.float32)
    return NeighbourModel(weights, axes, _unit(scaled @ axes), y, importance, neighbours)


def score_quality(docs: DataFrame, model: NeighbourModel, output: str = "score") -> DataFrame:
    """Add ``output``: how likely each whole text is of label 1, from 0 to 1.

    Null and empty texts get the mean label of the sample, and 0.5 if nothing
    was labelled.  All other columns and repeated rows stay; a column already
    named like the output is replaced.
    """
    docs = docs.drop(output)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(_word_terms)
        for batch, texts in text_blocks(batches):
            parts = [shared.value.score(term_counts(texts[i:i + 1000], table)) for i in range(0, len(texts), 1000)]
            yield with_columns(batch, **{output: pa.array(np.concatenate(parts), pa.float64())})

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField(output, T.DoubleType())]))
