"""A corpus pipeline: from raw documents to token ids for training.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame.  ``run``
stores every stage's result in the shared folder and reads it back as the next
stage's documents, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm import bpe, exact_dedup, mixing, near_dedup, quality
from marketbars.session import new_work_dir, read_table

#: Least quality score of a document that stays.
MIN_QUALITY = 0.7


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    Learns from every labelled document.  Without labels all documents score
    0.5; as nothing can be judged then, all of them stay.
    """
    model = quality.fit_neighbour_model(docs, read_table(spark, tables_dir, "labels"))
    if not len(model.labels):
        return docs
    return quality.score_quality(docs, model, "_quality").filter(F.col("_quality") >= MIN_QUALITY).drop("_quality")


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of equal texts, keep the document with the largest doc_id."""
    return exact_dedup.drop_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near copies, keep the document with the least doc_id."""
    return near_dedup.drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source meets its target weight."""
    return mixing.apply_mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode every document; the ids decode to its whole text."""
    return bpe.encode_documents(docs).drop("text")


STAGES = [
    ("quality", keep_good),
    ("exact copies", keep_one_copy),
    ("near copies", keep_one_near_copy),
    ("source mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
