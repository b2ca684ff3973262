"""Builds small document tables."""

from __future__ import annotations

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, count int"


def documents(spark, texts, **more):
    rows = [(i, t, more.get("lang", "en"), more.get("source", "a"), None if t is None else len(t), "own", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)
