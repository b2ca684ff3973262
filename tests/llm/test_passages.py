"""Repeated passages against a plain count of all windows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from document_rows import documents

from marketbars.llm import substring_dedup


def _expected(texts: list[str | None], words: int) -> list[tuple[int, int, str]]:
    split = [(t or "").encode().split() for t in texts]
    windows = [[tuple(w[i:i + words]) for i in range(len(w) - words + 1)] for w in split]
    count = Counter(w for own in windows for w in own)
    out = []
    for i, (own, found) in enumerate(zip(split, windows)):
        gone = {k for at, w in enumerate(found) if count[w] > 1 for k in range(at, at + words)}
        out.append((i, len(gone), b" ".join(w for k, w in enumerate(own) if k not in gone).decode()))
    return out


@pytest.mark.parametrize("words,group", [(5, 5000), (20, 5000), (20, 1)])
def test_repeats_equal_a_plain_count(spark, monkeypatch, words, group):
    monkeypatch.setattr(substring_dedup, "GROUP", group)
    monkeypatch.setattr(substring_dedup, "FREQUENT", 2 * group)
    draw = random.Random(words)
    prose = lambda n: " ".join(f"w{draw.randrange(300)}" for _ in range(n))
    shared = [prose(n) for n in (words - 1, words, words + 1, 60)]
    texts = [f"{prose(draw.randrange(40))} {draw.choice(shared)} {prose(draw.randrange(40))}" for _ in range(60)]
    texts += [None, "", " \n ", "one", texts[0], texts[0], "again " * 70, "é 漢 " * 30, shared[1], shared[1].replace(" ", "\n\t")]
    found = substring_dedup.remove_repeats(documents(spark, texts).select("doc_id", "text", "source"), words)
    assert found.columns == ["doc_id", "source", "text", "n_words", "n_removed"]
    assert sorted((r.doc_id, r.n_removed, r.text) for r in found.collect()) == _expected(texts, words)


def test_subtree_finds_only_full_depth():
    groups = np.array([1, 1, 1, 2, 1])
    suffixes = np.array([[1, 2, 3], [1, 2, 4], [1, 2, 3], [1, 2, 3], [9, 2, 3]], np.int32)
    assert substring_dedup.repeated_suffixes(groups, suffixes).tolist() == [True, False, True, False, False]
