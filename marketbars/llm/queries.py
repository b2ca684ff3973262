"""The corpus operators applied to whole tables.

Each function takes (spark, tables_dir) and returns one row per document, with
digests of long results so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm import (
    bpe, exact_dedup, language, mixing, near_dedup, order_minhash, pii, quality, ranked_search, secrets, substring_dedup, toxicity,
)
from marketbars.session import read_table

#: Score from which a document counts as label 1.
THRESHOLD = 0.7


def _fold(folds: int) -> Column:
    """A document's fold, from a checksum of its id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)), F.lit(-1))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every text; digests of the ids and of the decoded bytes."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode_documents(docs).drop("text").withColumn("ids_sha256", F.sha2("token_ids", 256))
    return bpe.decode_documents(encoded).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; fold 2 of 4 is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels")
    model = quality.fit_neighbour_model(docs, labels.filter(_fold(4) != 2))
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    fixed = F.filter("secrets", lambda s: s["kind"] != "strong")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(secrets.spans_text(fixed), 256).alias("base_sha256"),
                        secrets.spans_text(F.col("secrets")).alias("spans"), count("strong"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which copy of every text stays, and how many there are."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return exact_dedup.find_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from every document."""
    mixed = mixing.mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def edit_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every text and its edited form, and how alike they are."""
    found = order_minhash.compare_edited(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                        order_minhash.fingerprint_text(F.col("fingerprint")).alias("fingerprint"),
                        order_minhash.fingerprint_text(F.col("edited_fingerprint")).alias("edited_fingerprint"),
                        "near_edited", "near_next")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by pattern, and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = pii.find_personal_data(docs)
    count = lambda kind: F.size(F.filter("personal", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    fixed = F.filter("personal", lambda s: s["kind"] != "iban")
    return found.select("doc_id", count("email"), count("ip"), count("card"), count("phone"),
                        F.sha2(secrets.spans_text(fixed), 256).alias("base_sha256"),
                        secrets.spans_text(F.col("personal")).alias("spans"), F.col("personal").alias("scored"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles overlap by 80 percent or more."""
    return near_dedup.find_near_copies(read_table(spark, tables_dir, "documents").select("doc_id", "text"), shingle_words=4)


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; fold 0 of 5 is held out from learning."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.fit_language_model(docs.filter(_fold(5) != 0))
    found = language.identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; fold 1 of 3 is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity_model(docs, read_table(spark, tables_dir, "labels").filter(_fold(3) != 1))
    found = toxicity.tag_toxic_spans(docs, model)
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "score",
                        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "toxic_spans")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every text without passages of 35 words or more that occur elsewhere."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return substring_dedup.remove_repeats(docs, words=35).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents most like each benchmark item."""
    return ranked_search.search_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
