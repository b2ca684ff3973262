"""Every operator gives each odd row, and an empty table, a defined result."""

from __future__ import annotations

import pytest

import corpus_pipeline
from marketbars.llm import bpe, crf, exact_dedup, language, mixing, near_dedup, order_minhash, pii, quality, secrets, substring_dedup, toxicity

LABELS = "doc_id bigint, quality int, toxic int"


def _labels(spark):
    return spark.createDataFrame([(4, 1, 0), (5, 0, 1), (6, 1, None), (6, None, 0), (None, 1, 1)], LABELS)


OPERATORS = {
    "tokens": lambda s, d: bpe.decode_documents(bpe.encode_documents(d)),
    "quality": lambda s, d: quality.score_quality(d, quality.fit_neighbour_model(d, _labels(s))),
    "secrets": lambda s, d: secrets.find_secrets(d),
    "exact copies": lambda s, d: exact_dedup.find_copies(d),
    "source mix": lambda s, d: mixing.mix_sources(d),
    "language": lambda s, d: language.identify_language(d, language.fit_language_model(d)),
    "fingerprints": lambda s, d: order_minhash.compare_edited(d),
    "toxicity": lambda s, d: toxicity.tag_toxic_spans(d, toxicity.fit_toxicity_model(d, _labels(s))),
    "near copies": lambda s, d: near_dedup.find_near_copies(d),
    "repeated passages": lambda s, d: substring_dedup.remove_repeats(d),
    "personal data": lambda s, d: pii.find_personal_data(d),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_result_per_row(spark, odd_docs, no_docs, name):
    assert len(OPERATORS[name](spark, odd_docs).collect()) == odd_docs.count()
    assert OPERATORS[name](spark, no_docs).collect() == []


def test_unlearned_models_give_neutral_scores(spark, odd_docs):
    none = spark.createDataFrame([], LABELS)
    assert {r.score for r in quality.score_quality(odd_docs, quality.fit_neighbour_model(odd_docs, none)).collect()} == {0.5}
    empty = crf.train([], [], [], language.word_features)
    assert {r.lang_pred for r in language.identify_language(odd_docs, empty).collect()} == {"und"}


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES, ids=lambda s: s[0])
def test_pipeline_stages(spark, odd_docs, no_docs, stage, tmp_path):
    name, function = stage
    _labels(spark).write.parquet(str(tmp_path / "labels.parquet"))
    for docs in (odd_docs, no_docs):
        out = function(spark, docs, str(tmp_path))
        assert name == "tokens" or out.columns == docs.columns
        assert out.count() >= (docs is odd_docs)
