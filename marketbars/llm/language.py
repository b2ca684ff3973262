"""Language of a text, word by word, for texts that switch between languages.

A conditional random field labels every word with a language.  Its features
are the word itself (a learned lexicon), the word's beginning and end, and its
letter trigrams; transitions make neighbouring words likely to agree.  The
document's language is the one with the largest summed probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from marketbars.llm.batches import sample_per_class, text_blocks, with_columns
from marketbars.llm.crf import Chain, Tagger, train

UNKNOWN = "und"


def word_features(word: str) -> list[str]:
    """Features of the letters of a word; a word without letters has none."""
    core = word.lower()
    if not core.isalpha():
        core = "".join(filter(str.isalpha, core))
        if not core:
            return []
    edged = f"<{core}>"
    return [edged, f"^{core[:3]}", f"{core[-3:]}$", *[edged[i:i + 3] for i in range(len(edged) - 2)]]


def fit_language_model(docs: DataFrame, per_language: int = 120) -> Chain:
    """Learn from about ``per_language`` whole texts of each language.

    ``docs`` holds doc_id, text and lang; rows with a null in any are left out.
    Every word of a text is taken to be of the text's language.
    """
    rows = sample_per_class(docs.select("doc_id", "text", "lang").filter("text is not null"), "doc_id", "lang", per_language).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    tags = sorted({r["lang"] for r in rows})
    words = [r["text"].split() for r in rows]
    gold = [np.full(len(w), tags.index(r["lang"])) for w, r in zip(words, rows)]
    return train(words, gold, tags, word_features)


def identify_language(docs: DataFrame, model: Chain, text: str = "text") -> DataFrame:
    """Add lang_pred, score (0 to 1) and lang_share, the share of words of each language.

    ``score`` is the predicted language's mean probability over the words with
    letters.  Null texts, texts without a letter, and all texts if the model
    has no language get ``und`` and score 0.  Other columns and repeated rows
    stay; columns named like the new ones are replaced.
    """
    docs = docs.drop("lang_pred", "score", "lang_share")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    tags = model.tags

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = Tagger(shared.value, word_features)
        for batch, texts in text_blocks(batches, text):
            words = [t.split() for t in texts]
            found, letters = tagger.tag(words)
            ends = np.cumsum([0, *map(len, words)])
            sums = np.concatenate([np.zeros((1, len(tags))), np.cumsum(found * letters[:, None], axis=0, dtype=np.float64)])[ends]
            n = np.r_[0, np.cumsum(letters)][ends]
            shares = [total / count if count and tags else None for total, count in zip(np.diff(sums, axis=0), np.diff(n))]
            best = [None if s is None else int(s.argmax()) for s in shares]
            yield with_columns(
                batch,
                lang_pred=pa.array([UNKNOWN if b is None else tags[b] for b in best], pa.string()),
                score=pa.array([0.0 if b is None else min(1.0, float(s[b])) for s, b in zip(shares, best)], pa.float64()),
                lang_share=pa.array([[] if s is None else list(zip(tags, s.tolist())) for s in shares], pa.map_(pa.string(), pa.float64())))

    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
              T.StructField("lang_share", T.MapType(T.StringType(), T.DoubleType()))]
    return docs.mapInArrow(identify, T.StructType([*docs.schema.fields, *fields]))
