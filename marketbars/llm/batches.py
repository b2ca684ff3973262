"""Helpers shared by the operators that work on Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text bytes that one numpy step works on at a time.
BLOCK_BYTES = 4_000_000


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut Arrow batches into slices of about ``max_bytes`` of text.

    Yields each slice with its texts as Python strings, null as empty.  A text
    longer than the bound forms a slice of its own; no text is cut.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(batch.schema.get_field_index(column))
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for lo, hi in zip(cuts, cuts[1:]):
            part = batch.slice(lo, hi - lo)
            yield part, [t or "" for t in texts.slice(lo, hi - lo).to_pylist()]


def with_columns(batch: pa.RecordBatch, drop: str | None = None, **columns) -> pa.RecordBatch:
    """``batch`` with more columns, optionally without the column ``drop``."""
    names = [n for n in batch.schema.names if n != drop]
    arrays = [batch.column(batch.schema.get_field_index(n)) for n in names]
    return pa.RecordBatch.from_arrays(arrays + list(columns.values()), names=names + list(columns))


class WordTable(dict):
    """Maps words to integer codes, computing each word's code once.

    The table is emptied when it holds ``max_words`` words, so memory stays
    bounded however many distinct words a partition has.
    """

    def __init__(self, code, max_words: int = 400_000):
        super().__init__()
        self._code = code
        self._max_words = max_words

    def __missing__(self, word):
        value = self[word] = self._code(word)
        return value

    def trim(self) -> None:
        if len(self) > self._max_words:
            self.clear()

    def codes(self, words: list, dtype=np.int64) -> np.ndarray:
        self.trim()
        return np.fromiter(map(self.__getitem__, words), dtype, len(words))


def sample_per_class(df: DataFrame, key: str, label: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each label, chosen by a hash of ``key``.

    Rows without a label are left out.  The choice depends on the keys alone,
    so reruns agree, and needs only one small count per label.
    """
    df = df.filter(F.col(label).isNotNull() & F.col(key).isNotNull())
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    draw = F.xxhash64(F.lit("sample"), F.col(key))
    keep = F.lit(False)
    for value, n in counts.items():
        # The lowest per_class / n of all 64-bit numbers.
        last = -(1 << 63) + (min(per_class, n) << 64) // n - 1
        keep = keep | ((F.col(label) == F.lit(value)) & (draw <= F.lit(last).cast("long")))
    return df.filter(keep)
