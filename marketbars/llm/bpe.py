"""Byte-level BPE encoding and decoding of whole texts.

A text is split by the tokenizer's pattern and every piece is merged on its
own.  The distinct new pieces of a block are sorted into buckets by length and
laid out as padded matrices of token ids.  In each round every row merges its
leftmost pair of minimum rank; the matrix then loses one column, and rows
without a mergeable pair leave it.  Pairs are looked up in a hash table of all
token pairs whose joined bytes are a token.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from marketbars.llm.batches import text_blocks, with_columns

#: Split pattern of the byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_PAIR = np.int32(2**31 - 1)
#: Pieces of more bytes than this are merged one by one.
LONG_PIECE = 128
#: Distinct pieces a worker remembers before it starts afresh.
MAX_PIECES = 500_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def default_ranks_path() -> str:
    """The 50k byte-level vocabulary in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read_ranks(path: str) -> list[bytes]:
    """Tokens in rank order from a file of ``base64-token rank`` lines."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = [b""] * (max(int(rank) for _, rank in pairs) + 1)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class PairTable:
    """Hash table from a pair of token ids to the id of the joined token."""

    def __init__(self, tokens: list[bytes]):
        ids = {t: i for i, t in enumerate(tokens) if t}
        left, right, joined = [], [], []
        for token, i in ids.items():
            for cut in range(1, len(token)):
                a, b = ids.get(token[:cut]), ids.get(token[cut:])
                if a is not None and b is not None:
                    left.append(a), right.append(b), joined.append(i)
        self.bits = max(4, int(np.ceil(np.log2(len(joined) + 1))) + 2)
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, NO_PAIR, np.int32)
        self.probes = 1
        keys = np.array(left, np.int64) << 32 | np.array(right, np.int64)
        values, slots = np.array(joined, np.int32), self._slots(keys)
        while len(keys):  # each pass fills free slots; the rest moves on by one
            free = np.flatnonzero(self.keys[slots] < 0)
            _, first = np.unique(slots[free], return_index=True)
            placed = free[first]
            self.keys[slots[placed]], self.values[slots[placed]] = keys[placed], values[placed]
            rest = np.ones(len(keys), bool)
            rest[placed] = False
            keys, values, slots = keys[rest], values[rest], (slots[rest] + 1) & (len(self.keys) - 1)
            self.probes += bool(len(keys))

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * _MIX) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Joined ids, NO_PAIR where the pair does not merge or an id is padding (-1)."""
        keys = np.where((left < 0) | (right < 0), np.int64(-2), left.astype(np.int64) << 32 | right.astype(np.int64))
        flat = keys.ravel()
        slots = self._slots(flat)
        out = np.where(self.keys[slots] == flat, self.values[slots], NO_PAIR)
        open_ = np.flatnonzero((self.keys[slots] != flat) & (self.keys[slots] >= 0) & (flat >= 0))
        for step in range(1, self.probes):
            if not len(open_):
                break
            at = (slots[open_] + step) & (len(self.keys) - 1)
            hit = self.keys[at] == flat[open_]
            out[open_[hit]] = self.values[at[hit]]
            open_ = open_[~hit & (self.keys[at] >= 0)]
        return out.reshape(keys.shape)


class Encoder:
    """Encodes texts with one vocabulary, remembering the pieces it has met."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        self.pairs = PairTable(tokens)
        self.split = regex.compile(pattern)
        ids = {t: i for i, t in enumerate(tokens)}
        self.byte_ids = np.array([ids[bytes([b])] for b in range(256)], np.int32)
        self.known: dict[str, bytes] = {}
        self.spaced: dict[str, bytes | None] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's token ids as little-endian unsigned 32-bit integers.

        A single space between two other characters always starts a piece, so
        the words between such spaces are split and merged once each.  Texts
        where a space touches other white space are split as a whole.
        """
        if len(self.spaced) > MAX_PIECES:
            self.spaced.clear()
        words = [t.split(" ") for t in texts]
        new = set()
        for w in words:
            new.update(w[1:])
        new = [w for w in new if w not in self.spaced]
        for w, ids in zip(new, self._encode_pieces([" " + w for w in new])):
            self.spaced[w] = None if not w or w[0].isspace() or w[-1].isspace() else ids
        out = self._encode_pieces([w[0] for w in words])
        whole = []
        for i, w in enumerate(words):
            if len(w) > 1:
                try:
                    out[i] += b"".join(map(self.spaced.__getitem__, w[1:]))
                except TypeError:  # a space beside other white space
                    whole.append(i)
                else:
                    if w[0][-1:].isspace() or not w[0]:
                        whole.append(i)
        for i, ids in zip(whole, self._encode_pieces([texts[i] for i in whole])):
            out[i] = ids
        return out

    def _encode_pieces(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > MAX_PIECES:
            self.known.clear()
        pieces = [self.split.findall(t) for t in texts]
        new = {p for line in pieces for p in line}
        self._learn([p for p in new if p not in self.known])
        return [b"".join(map(self.known.__getitem__, p)) for p in pieces]

    def _learn(self, pieces: list[str]) -> None:
        raw = [p.encode() for p in pieces]
        sizes = np.array([len(r) for r in raw], np.int64)
        for i in np.flatnonzero(sizes > LONG_PIECE):
            self.known[pieces[i]] = self._merge_long(self.byte_ids[np.frombuffer(raw[i], np.uint8)])
        low = 0
        for width in (1, 4, 8, 12, 16, 32, LONG_PIECE):
            rows = np.flatnonzero((sizes > low) & (sizes <= width))
            for part in np.array_split(rows, len(rows) * width // 2_000_000 + 1):
                padded = b"".join(raw[i].ljust(width, b"\0") for i in part)
                ids = self.byte_ids[np.frombuffer(padded, np.uint8)].reshape(-1, width)
                ids[np.arange(width) >= sizes[part][:, None]] = -1
                for i, merged in zip(part, self._merge_rows(ids)):
                    self.known[pieces[i]] = merged
            low = width

    def _merge_rows(self, ids: np.ndarray) -> list[bytes]:
        """Merge every row of a padded matrix; one merge per row and round."""
        done: list[bytes] = [b""] * len(ids)
        rows = np.arange(len(ids))
        ranks = self.pairs.find(ids[:, :-1], ids[:, 1:])
        while len(rows):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            best = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), NO_PAIR)
            over = best == NO_PAIR
            if over.any():
                final = ids[over].astype("<u4")
                counts = (ids[over] >= 0).sum(axis=1) * 4
                for row, line, n in zip(rows[over], final, counts):
                    done[row] = line.tobytes()[:n]
                go = ~over
                rows, ids, ranks, at, best = rows[go], ids[go], ranks[go], at[go], best[go]
                if not len(rows):
                    break
            n, width = ids.shape
            every = np.arange(n)
            ids[every, at] = best
            keep = np.ones((n, width), bool)
            keep[every, at + 1] = False
            ids = ids[keep].reshape(n, width - 1)
            keep = np.ones((n, width - 1), bool)
            keep[every, at] = False
            ranks = ranks[keep].reshape(n, width - 2)
            has = np.flatnonzero(at > 0)  # the pair to the left of the merged token
            ranks[has, at[has] - 1] = self.pairs.find(ids[has, at[has] - 1], best[has])
            has = np.flatnonzero(at < width - 2)  # and to its right
            ranks[has, at[has]] = self.pairs.find(best[has], ids[has, at[has] + 1])
        return done

    def _merge_long(self, ids: np.ndarray) -> bytes:
        """Merge one long piece, taking equal minimum pairs of a round together.

        Merging them from left to right one by one gives the same ids unless a
        merge makes a pair of lower rank; then only the leftmost is merged.
        """
        ranks = self.pairs.find(ids[:-1], ids[1:])
        while len(ranks) and (best := ranks.min()) != NO_PAIR:
            at = np.flatnonzero(ranks == best)
            if len(at) > 1:
                starts = np.flatnonzero(np.r_[True, np.diff(at) != 1])
                in_run = np.arange(len(at)) - np.repeat(starts, np.diff(np.r_[starts, len(at)]))
                at = at[in_run % 2 == 0]  # of overlapping pairs every second one
                before = np.where(at > 0, ids[at - 1], -1)
                before[1:][np.diff(at) == 2] = best
                after = np.where(at + 2 < len(ids), ids[np.minimum(at + 2, len(ids) - 1)], -1)
                merged = np.full(len(at), best)
                if min(self.pairs.find(before, merged).min(), self.pairs.find(merged, after).min()) < best:
                    at = at[:1]
            ids[at] = best
            ids = np.delete(ids, at + 1)
            ranks = np.delete(ranks, at)
            here = at - np.arange(len(at))
            left, right = here[here > 0], here[here < len(ids) - 1]
            ranks[left - 1] = self.pairs.find(ids[left - 1], ids[left])
            ranks[right] = self.pairs.find(ids[right], ids[right + 1])
        return ids.astype("<u4").tobytes()


def encode_documents(docs: DataFrame, ranks_path: str | None = None, text: str = "text",
                     output: str = "token_ids") -> DataFrame:
    """Add ``output``: the ids of each whole text, and ``n_tokens``.

    Ids are stored as little-endian unsigned 32-bit integers in a binary
    column.  A null text counts as empty and has no ids.  Columns already
    named like the output columns are replaced; all others, repeated rows
    and their order within a partition stay.  The vocabulary, whose size does
    not depend on the data, is sent to every task once.
    """
    docs = docs.drop(output, "n_tokens")
    tokens = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path or default_ranks_path()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokens.value)
        for batch, texts in text_blocks(batches, text):
            ids = encoder.encode(texts)
            yield with_columns(batch, **{output: pa.array(ids, pa.binary()),
                                         "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64())})

    schema = T.StructType([*docs.schema.fields, T.StructField(output, T.BinaryType()), T.StructField("n_tokens", T.LongType())])
    return docs.mapInArrow(encode, schema)


def decode_documents(docs: DataFrame, ranks_path: str | None = None, ids: str = "token_ids",
                     output: str = "decoded") -> DataFrame:
    """Replace the column ``ids`` by ``output``: the bytes its tokens stand for (null: none)."""
    tokens = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path or default_ranks_path()))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = tokens.value
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(ids))
            texts = [b"".join(map(table.__getitem__, np.frombuffer(x.as_buffer(), "<u4").tolist())) if x.is_valid else b""
                     for x in column]
            yield with_columns(batch, ids, **{output: pa.array(texts, pa.binary())})

    fields = [f for f in docs.drop(output).schema.fields if f.name != ids]
    return docs.drop(output).mapInArrow(decode, T.StructType([*fields, T.StructField(output, T.BinaryType())]))
