"""Secret scans: fixed key patterns, and values that are hard to guess.

Three patterns find assignments, access keys and long hexadecimal strings.
Beyond them, the value given to any credential word is rated by the number of
guesses an attacker needs: dynamic programming finds the cheapest way to cut
the value into common words, dates, repeats, keyboard walks and plain
characters.  Common words are those of chosen passwords and the letter runs of
a public tokenizer's vocabulary, whose ranks follow their frequency in many
languages; a text's result thus depends on that text alone.  Values above a
limit are reported as ``strong``, which tells real keys from placeholders such
as ``changeme123``.  Code, paths and addresses cost many guesses too, but by
their words: a strong value owes at most half of its bits to words and what joins them.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbars.llm.batches import text_blocks, with_columns
from marketbars.llm.bpe import read_ranks

#: Kinds in the order in which spans of equal start are listed.
KINDS = ("assign", "access", "hex", "strong")
SPANS = "array<struct<kind:string,start:int,end:int,bits:double>>"

_ASSIGN = re.compile(r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Words before a value that make it a credential, and the value itself.
_CONTEXT = re.compile(
    r"(?:password|passwd|pwd|passphrase|passcode|secret|token|api[_-]?key|access[_-]?key|private[_-]?key|credentials?|bearer)"
    r"[\"']?(?:\x20{0,8}(?::=|=>|[:=])\x20{0,8}|\x20{1,8}is\x20{1,8}|\x20)[\"']?([^\s\"',;<>]{8,})", re.I | re.A)
_CONTEXT_WORDS = ("passw", "pwd", "passphrase", "passcode", "secret", "token", "key", "credential", "bearer")

#: Frequent words in chosen passwords, most frequent first.
COMMON_WORDS = (
    "password", "qwerty", "admin", "welcome", "letmein", "monkey", "dragon", "master", "login", "love", "princess",
    "sunshine", "football", "baseball", "shadow", "superman", "batman", "hello", "secret", "changeme", "change", "test",
    "example", "sample", "demo", "user", "root", "guest", "default", "temp", "pass", "word", "token", "key", "your",
    "here", "my", "me", "the", "company", "server", "summer", "winter", "spring", "autumn", "computer", "internet",
    "access", "system", "public", "private", "placeholder", "none", "null", "true", "false", "undefined", "string",
)
KEY_ROWS = ("`1234567890-=", "qwertyuiop[]\\", "asdfghjkl;'", "zxcvbnm,./")
_NEXT_KEYS = {a + b for row in KEY_ROWS for a, b in [*zip(row, row[1:]), *zip(row[1:], row)]}
_WORD_BITS = {w: math.log2(i + 2) for i, w in enumerate(COMMON_WORDS)}
#: Punctuation that ends a sentence or a bracket rather than a value.
_CLOSING = ".:?)]}"
#: Characters that join words in code, paths and addresses.
_JOINING = "._-/:()[]{}=&?#@"
#: Least letters of a vocabulary entry that counts as a word; shorter ones also occur inside random strings.
SHORTEST_WORD = 3
_DATE = re.compile(r"(?:(?:19|20)\d\d(?:([-/.]?)(?:0?[1-9]|1[0-2])\1(?:0?[1-9]|[12]\d|3[01]))?"
                   r"|(?:0?[1-9]|[12]\d|3[01])([-/.]?)(?:0?[1-9]|1[0-2])\2(?:19|20)?\d\d)")
_DATE_BITS = math.log2(365 * 60)


def default_words_path() -> str:
    """The vocabulary for many languages in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def vocabulary_words(path: str) -> dict[str, float]:
    """Letter runs of a tokenizer's vocabulary, in lower case, with the bits of their best rank."""
    found: dict[str, float] = {}
    for rank, token in enumerate(read_ranks(path)):
        word = token.decode("utf-8", "replace").strip().lower()
        if len(word) >= SHORTEST_WORD and word.isalpha():
            found.setdefault(word, math.log2(rank + 2))
    return found


class Dictionary:
    """Bits of common words: those of chosen passwords, and ``more``."""

    def __init__(self, more: dict[str, float] | None = None):
        more = more or {}
        self.bits = more | {w: min(b, more.get(w, b)) for w, b in _WORD_BITS.items()}
        self.lengths = sorted({len(w) for w in self.bits})


def guess_bits(value: str, words: Dictionary = Dictionary()) -> float:
    """Log2 of the guesses that the cheapest cut of ``value`` needs."""
    return rate(value, words)[0]


def rate(value: str, words: Dictionary) -> tuple[float, float]:
    """Bits of the cheapest cut of ``value``, and how many of them are those of words and what joins them.

    Closing punctuation is rated apart, so it does not make the characters
    before it harder to guess.
    """
    body = value.rstrip(_CLOSING)
    bits, of_words = _cut_bits(body, words)
    return bits + (len(value) - len(body)) * math.log2(len(_CLOSING)), of_words


def _cut_bits(value: str, words: Dictionary) -> tuple[float, float]:
    """Bits of the cheapest cut into segments, and the part of them spent on words and what joins them.

    The best cost up to each character extends the best cost at the start of
    every segment that ends there, so time grows in proportion to the length.
    Each further segment of a known kind costs one bit for the choice.
    """
    low = value.lower()
    pool = 10 * any(c.isdigit() for c in value) + 26 * any(c.islower() for c in value)
    pool += 26 * any(c.isupper() for c in value) + 33 * any(not c.isalnum() for c in value)
    if re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", value):
        pool = min(pool, 16)
    plain = math.log2(max(pool, 10))
    joining = math.log2(len(_JOINING))
    best = [(0.0, 0.0)]
    run = walk = 0

    def known(start: int, more: float) -> tuple[float, float]:
        return best[start][0] + more + 1, best[start][1]

    def word(start: int, more: float) -> tuple[float, float]:
        return best[start][0] + more + 1, best[start][1] + more + 1

    for end in range(1, len(value) + 1):
        bits, of_words = best[end - 1]
        cost = (bits + joining, of_words + joining) if value[end - 1] in _JOINING else (bits + plain, of_words)
        for size in words.lengths:
            if size > end:
                break
            bits = words.bits.get(low[end - size:end])
            if bits is not None:
                capitals = 0 if value[end - size:end] == low[end - size:end] else 1
                cost = min(cost, word(end - size, bits + capitals))
        for size in range(4, min(10, end) + 1):
            if value[end - 1].isdigit() and _DATE.fullmatch(value, end - size, end):
                cost = min(cost, known(end - size, _DATE_BITS))
        if end > 1:
            run = run if value[end - 1] == value[end - 2] else end - 1
            walk = walk if low[end - 2:end] in _NEXT_KEYS else end - 1
            for start in {run, walk}:
                if end - start >= 3:  # first key, length, direction
                    cost = min(cost, known(start, plain + math.log2(end - start) + 1))
        best.append(cost)
    return best[-1]


def secret_spans(text: str, min_bits: float, words: Dictionary = Dictionary()) -> list[dict]:
    """Every span of one text, by start, then kind."""
    found = [("hex", m.start(), m.end(), None) for m in _HEX.finditer(text)]
    if "AKIA" in text:
        found += [("access", m.start(), m.end(), None) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    low = text.lower()
    if any(w in low for w in _CONTEXT_WORDS):
        found += [("assign", m.start(), m.end(), None) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
        for m in _CONTEXT.finditer(text):
            bits, of_words = rate(m[1], words)
            if bits >= min_bits and of_words <= bits / 2:
                found.append(("strong", m.start(1), m.end(1), bits))
    found.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    return [dict(zip(("kind", "start", "end", "bits"), s)) for s in found]


def find_secrets(docs: DataFrame, text: str = "text", output: str = "secrets", min_bits: float = 50.0,
                 words_path: str | None = None) -> DataFrame:
    """Replace ``text`` by ``output``: the spans of secrets in each whole text.

    A span has its kind, start and exclusive end in code points and, for kind
    ``strong``, the bits needed to guess it (at least ``min_bits``).  Common
    words come from the tokenizer vocabulary at ``words_path``
    (``default_words_path()`` by default), which is read once, by the caller.
    Null and empty texts have no spans.  Other columns and repeated rows stay.
    """
    docs = docs.drop(output)
    fields = [f for f in docs.schema.fields if f.name != text]
    kind = T._parse_datatype_string(SPANS)
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("bits", pa.float64())]))

    shared = docs.sparkSession.sparkContext.broadcast(vocabulary_words(words_path or default_words_path()))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Dictionary(shared.value)
        for batch, texts in text_blocks(batches, text):
            yield with_columns(batch, text, **{output: pa.array([secret_spans(t, min_bits, words) for t in texts], arrow)})

    return docs.mapInArrow(scan, T.StructType([*fields, T.StructField(output, kind)]))


def spans_text(spans: Column) -> Column:
    """Spans as comma-joined ``kind:start:end``."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
