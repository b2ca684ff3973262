"""The prefix trie against sets of members built in plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from marketbars.llm import prefix_trie

TURNS = "conv_id bigint, turn bigint, role string, text string"


def _expected(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children, ends = defaultdict(list), defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
        ends[tuple(turns)].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        own = children[node]
        leaves[node] = sum(leaves[c] for c in own) or 1
        saved[node] = sum(saved[c] for c in own) + (len(members[node]) - 1) * len(node[-1][1].encode() if node else b"")
        ids = ",".join(map(str, sorted(ends[node]))).encode()
        rows.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(own),
                  leaves[node], saved[node], hashlib.sha256(ids).hexdigest()))
    return rows


@pytest.mark.parametrize("waiting", [10_000, 2])
def test_trie_equals_sets_of_members(spark, monkeypatch, waiting):
    monkeypatch.setattr(prefix_trie, "WAITING", waiting)
    # Chat turns made up for the test: few texts, so that openings are shared; one very long conversation twice.
    draw = random.Random(3)
    chats = {i: [(draw.choice(["user", ""]), draw.choice(["é", "", "hello", "x" * 9])) for _ in range(draw.randrange(1, 6))] for i in range(150)}
    chats |= {i: [("user", f"turn {k}") for k in range(400)] for i in (-7, 1000)}
    chats |= {i: [("user", "hello")] for i in range(200, 260)}
    rows = [(c, k if k else None, r or None, t or None) for c, turns in chats.items() for k, (r, t) in enumerate(turns)]
    frame = spark.createDataFrame([*rows, (None, 1, "user", "no conversation")], TURNS).repartition(7)
    found = prefix_trie.build_trie(prefix_trie.turn_sequences(frame)).collect()
    assert {tuple(r) for r in found} == _expected(chats) and len(found) == len(_expected(chats))


def test_conversations_without_turns_and_no_conversations(spark):
    ddl = "conv_id bigint, turns array<struct<digest: binary, size: bigint>>"
    only = prefix_trie.build_trie(spark.createDataFrame([(4, []), (3, None)], ddl)).collect()
    assert [tuple(r)[:7] for r in only] == [(3, 0, None, 2, 0, 1, 0)] and only[0].ends_sha256 == hashlib.sha256(b"3,4").hexdigest()
    assert prefix_trie.build_trie(prefix_trie.turn_sequences(spark.createDataFrame([], TURNS))).collect() == []
