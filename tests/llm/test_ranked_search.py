"""Ranked search against scores of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from document_rows import documents

from marketbars.llm import ranked_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def _expected(texts: list[str | None], items: dict[int, str], top: int) -> list[tuple]:
    held = {i: Counter(WORD.findall((t or "").translate(LOWER))) for i, t in enumerate(texts)}
    held = {i: c for i, c in held.items() if c}
    n_docs, total = len(held), sum(map(Counter.total, held.values()))
    out = []
    for item, text in items.items():
        scores = Counter()
        for word in set(WORD.findall(text.translate(LOWER))):
            docs = {i: c for i, c in held.items() if word in c}
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * len(docs) + 1)))
            for i, c in docs.items():
                scores[i] += weight * ((10**9 * c[word]) // (1000 * c[word] + 20 * (50 + 50 * c.total() * n_docs // total)))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:top]
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(out)


@pytest.mark.parametrize("short,per_pass,block", [(256, 2000, 2_000_000), (1, 2, 500)])
def test_search_equals_scoring_everything(spark, monkeypatch, short, per_pass, block):
    monkeypatch.setattr(ranked_search, "SHORT", short)
    monkeypatch.setattr(ranked_search, "QUERIES_PER_PASS", per_pass)
    monkeypatch.setattr(ranked_search, "BLOCK_POSTINGS", block)
    draw = random.Random(5)
    prose = lambda n: " ".join(f"W{int(draw.expovariate(0.05))}" for _ in range(n))
    texts = [prose(draw.randrange(1, 80)) for _ in range(400)] + [None, "", "!?", "Äpfel äpfel don't", "w1 " * 5000] + ["w3 w900"] * 9
    items = {7: "w1 w2 w2 w30", 8: "Äpfel", 9: "", 10: "?", 11: prose(40), 12: "w900 w3", 13: "t"}
    queries = spark.createDataFrame([*items.items(), (14, None)], "item_id bigint, text string")
    found = ranked_search.search_documents(documents(spark, texts), queries, top=10)
    assert sorted(map(tuple, found.collect())) == _expected(texts, items, 10)


def test_repeated_items_and_missing_rows(spark, odd_docs, no_docs):
    queries = spark.createDataFrame([(1, "same"), (1, "text"), (None, "漢字")], "item_id bigint, text string")
    found = ranked_search.search_documents(odd_docs, queries).collect()
    assert [r.doc_id for r in sorted(found, key=lambda r: r["rank"]) if r.item_id == 1][:3] == [6, 6, 7]
    assert [r.doc_id for r in found if r.item_id is None] == [8]
    assert ranked_search.search_documents(no_docs, queries).collect() == []
    assert ranked_search.search_documents(odd_docs, queries.limit(0)).collect() == []
