"""Operators against brute-force versions, exact round trips and held-out rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from document_rows import documents

from marketbars.llm import bpe, crf, exact_dedup, language, mixing, near_dedup, order_minhash, pii, quality, secrets, toxicity
from marketbars.llm.batches import sample_per_class


def _prose(seed: int, words: int, vocabulary: int = 400, mark: str = "w") -> str:
    draw = random.Random(seed)
    return " ".join(f"{mark}{draw.randrange(vocabulary)}x" for _ in range(words))


def test_tokens_equal_the_tokenizer_library(spark):
    import tiktoken

    draw = random.Random(1)
    texts = ["", "It's  a test\n\n  of 1234 words!!", "a" * 3000, "ab" * 900, " x", "x \n", "漢字 🙂 naïve"]
    texts += ["".join(draw.choice("abc eti \n'!1é") for _ in range(300)) for _ in range(50)]
    texts += ["".join(draw.choice("etaoins") for _ in range(1500))]
    tokens = bpe.read_ranks(bpe.default_ranks_path())
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    encoded = bpe.encode_documents(documents(spark, texts))
    for r in encoded.collect():
        assert np.frombuffer(r.token_ids, "<u4").tolist() == library.encode_ordinary(texts[r.doc_id])
    assert all(r.decoded.decode() == texts[r.doc_id] for r in bpe.decode_documents(encoded).collect())


def test_quality_on_held_out_rows(spark):
    texts = [_prose(i, 60) if i % 3 else _prose(i, 60).replace(" ", "### ") for i in range(240)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(120)], "doc_id bigint, quality int")
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, quality.fit_neighbour_model(docs, labels)).collect()}
    assert all((scores[i] >= 0.7) == (i % 3 > 0) for i in range(120, 240))


def test_secrets(spark):
    # Made-up credentials for the test.
    key = "0123456789abcdef" * 2
    texts = [f"é token = '{key}'", "PASSWORD: abc", "id AKIA" + "Q7" * 9, "password = changeme", f"password={'aB3$xQ9!' * 2}", "nothing"]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secrets.find_secrets(documents(spark, texts)).collect()}
    assert found[0] == [("assign", 2, 43), ("hex", 11, 43), ("strong", 11, 43)] and found[1] == found[5] == []
    assert found[2] == [("access", 3, 25)] and found[3] == [("assign", 0, 19)]
    assert "strong" in [s[0] for s in found[4]]
    bits = secrets.guess_bits
    assert bits("password1990") < bits("qwertyuiop12") + 20 < bits("x8Kq2#mZp0Lw") + 20 and bits("aaaaaaaaaaaa") < 15


def test_prose_code_and_addresses_are_no_secrets(spark):
    # Made-up texts and passwords for the test.
    harmless = ["password is incorrect.", "The secret authentication.", "token = self.get_token_from_header(request)",
                "see token https://docs.example.com/api/page", "private_key: /etc/ssl/private/server.key", "password = os.environ.get(name)",
                "Das secret Zusammenarbeitsvertrag", "la credential responsabilidades."]
    keys = ["password is xkqzvwpdmfhrtb", "token: jqxvkzwpygbnfd", "secret = prod_key_9f8a7d6c5b4e3f21", "api_key = x8Kq2#mZp0Lw!v"]
    found = {r.doc_id: [s.kind for s in r.secrets] for r in secrets.find_secrets(documents(spark, harmless + keys)).collect()}
    assert ["strong" in found[i] for i in range(len(found))] == [False] * len(harmless) + [True] * len(keys)


def test_fixed_secret_patterns_equal_plain_ones(spark):
    # Random texts from pieces of made-up credentials.
    import re

    draw = random.Random(8)
    pieces = ["token", "API_key", "apikey", "secret", "PassWord", "passwd", " ", "  ", ":", "=", "\"", "'", "AKIA", "Q7" * 9, "0a" * 6, "b", "é🙂", "x-1/", "\n", ","]
    texts = ["".join(draw.choice(pieces) for _ in range(draw.randrange(60))) for _ in range(400)]
    letters = lambda word: "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in word)
    names = "|".join([*map(letters, ("password", "passwd", "secret", "token")), f"{letters('api')}_?{letters('key')}"])
    plain = [("assign", f"({names})[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)]
    for r in secrets.find_secrets(documents(spark, texts)).collect():
        want = [(m.start(), i, kind, m.end()) for i, (kind, pattern, group, least) in enumerate(plain)
                for m in re.finditer(pattern, texts[r.doc_id]) if len(m[group]) >= least]
        assert [(s.kind, s.start, s.end) for s in r.secrets if s.kind != "strong"] == [(k, a, b) for a, _, k, b in sorted(want)]


def test_exact_copies(spark):
    draw = random.Random(3)
    texts = [draw.choice(["hot", f"t{draw.randrange(200)}", f"u{i}"]) for i in range(900)]
    last, size = {t: i for i, t in enumerate(texts)}, Counter(texts)
    docs = documents(spark, texts)
    for capacity in (5, 10_000):
        for r in exact_dedup.find_copies(docs, capacity).collect():
            assert (r.keep_id, r.group_size, r.kept) == (last[texts[r.doc_id]], size[texts[r.doc_id]], last[texts[r.doc_id]] == r.doc_id)
            assert r.text_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
    assert sorted(r.doc_id for r in exact_dedup.drop_copies(docs).collect()) == sorted(last.values())


def test_directory_doubles_until_buckets_fit():
    counts = {i: 1 for i in range(64)} | {5: 40}
    directory = exact_dedup.split_buckets(counts, 6, 16)
    held = Counter()
    for prefix, n in counts.items():
        held[directory[prefix * len(directory) // 64]] += n
    assert all(n <= 16 for b, n in held.items() if b != directory[5 * len(directory) // 64]) and len(directory) == 64


def test_mix_meets_targets(spark):
    rows = [(i, _prose(i, 5 + i % 7), ["a", "b", "c", None][min(3, i % 9)]) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = mixing.mix_sources(docs).collect()
    size = Counter()
    for _, text, source in rows:
        size[source] += len(text.split())
    names = ["a", "b", "c", None]
    weight = dict(zip(names, (5, 2, 1, 5)))
    target, free, budget = {}, set(names), 1.5 * sum(size.values())
    while True:  # share again until no source is above its limit
        share = {s: budget * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > 2 * size[s]}
        if not over:
            target |= share
            break
        target |= {s: 2 * size[s] for s in over}
        budget, free = budget - sum(2 * size[s] for s in over), free - over
    taken = Counter()
    for r in got:
        assert r.target == pytest.approx(target[r.source]) and 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
    assert all(abs(taken[s] - target[s]) < 1.001 for s in names)
    assert sorted(got) == sorted(mixing.mix_sources(docs.repartition(7)).collect())


@pytest.mark.parametrize("sizes, targets", [((50, 20), (75, 30)), ((50, 20, 10), (75, 30, 15))])
def test_mix_of_sources_in_proportion_to_their_weights(spark, sizes, targets):
    docs = spark.createDataFrame([(i, _prose(i, n), "abc"[i]) for i, n in enumerate(sizes)], "doc_id bigint, text string, source string")
    assert [r.target for r in sorted(mixing.mix_sources(docs).collect())] == pytest.approx(targets)
    assert mixing.apply_mix(docs).count() >= len(sizes)


def test_samples_of_very_frequent_labels(spark):
    many = spark.range(30_000_000).selectExpr("id", "if(id < 5, 'rare', 'frequent') as label")
    found = Counter(r.label for r in sample_per_class(many, "id", "label", 20).collect())
    assert found["rare"] == 5 and 5 <= found["frequent"] <= 40


def test_chain_equals_enumeration():
    draw = np.random.default_rng(0)
    scores, moves, lengths = draw.normal(size=(9, 3)), draw.normal(size=(3, 3)), np.array([5, 0, 4])
    got, at = crf.marginals(scores, lengths, moves), 0
    for n in lengths:
        total = np.zeros((n, 3))
        for path in np.ndindex(*[3] * n) if n else ():
            weight = np.exp(sum(scores[at + i, t] for i, t in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
            for i, t in enumerate(path):
                total[i, t] += weight
        if n:
            assert np.allclose(got[at:at + n], total / total.sum(axis=1, keepdims=True))
        at += n


def test_messages_cross_stretches():
    draw = np.random.default_rng(1)
    scores, moves = draw.normal(size=(300, 2)), np.array([[3.0, 0], [0, 3.0]])
    whole = crf.marginals(scores, np.array([300]), moves)
    ahead = np.zeros((300, 2))
    for t in range(300):
        ahead[t] = np.exp(scores[t]) * (ahead[t - 1] @ np.exp(moves) if t else 1)
        ahead[t] /= ahead[t].sum()
    assert np.allclose(whole[-1], ahead[-1])


def test_languages_on_held_out_rows(spark):
    from pyspark.sql import functions as F

    marks = {"aa": "kor", "bb": "zul"}
    texts = [_prose(i, 40, mark=list(marks.values())[i % 2]) for i in range(80)]
    docs = documents(spark, texts).withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "aa").otherwise("bb"))
    model = language.fit_language_model(docs.filter("doc_id < 40"))
    mixed = documents(spark, [*texts, f"{_prose(1, 30, mark='kor')} {_prose(2, 10, mark='zul')}", "123 !?"])
    found = {r.doc_id: r for r in language.identify_language(mixed, model).collect()}
    assert all(found[i].lang_pred == ["aa", "bb"][i % 2] for i in range(80))
    assert found[80].lang_pred == "aa" and 0.15 < found[80].lang_share["bb"] < 0.35 and found[81].lang_pred == "und"


def test_toxic_spans_on_held_out_rows(spark):
    # "grukk" stands for an insult, in several forms.
    forms = ["grukk", "grukker", "grukkish"]
    texts = []
    for i in range(300):
        words = _prose(i, 40).split()
        if i % 4 == 0:
            words[i % 37] = forms[i % 3] + ","
        texts.append(" ".join(words))
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id bigint, toxic int")
    for r in toxicity.tag_toxic_spans(docs, toxicity.fit_toxicity_model(docs, labels)).collect():
        assert (r.score >= 0.7) == (r.doc_id % 4 == 0)
        assert [texts[r.doc_id][s.start:s.end].startswith("grukk") for s in r.toxic_spans] == [True] * (r.doc_id % 4 == 0)


def test_toxic_words_may_occur_in_clean_texts(spark):
    # "grukk" stands for an insult that some clean texts quote.
    texts = []
    for i in range(400):
        words = _prose(i, 40).split()
        if i % 4 == 0 or i % 40 == 1:
            words[i % 37] = "grukk"
        texts.append(" ".join(words))
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(280)], "doc_id bigint, toxic int")
    found = {r.doc_id: r for r in toxicity.tag_toxic_spans(docs, toxicity.fit_toxicity_model(docs, labels)).collect()}
    assert all(found[i].score >= 0.7 and len(found[i].toxic_spans) == 1 for i in range(280, 400, 4))
    assert all(found[i].score < 0.7 for i in range(280, 400) if "grukk" not in texts[i])


def test_fingerprints_follow_order(spark):
    base = _prose(1, 400, 5000).split()
    texts = [" ".join(base), " ".join(base), " ".join(base[:390]), " ".join(base[200:] + base[:200]), _prose(2, 400, 5000), "", "é"]
    rows = {r.doc_id: r for r in order_minhash.compare_edited(documents(spark, texts)).collect()}
    following = texts[1:] + texts[:1]
    for i, (own, after) in enumerate(zip(texts, following)):
        cut = len(own) // 4
        assert rows[i].edited == own[:len(own) - cut] + after[:cut] and rows[i].n_chars == len(own)
    assert rows[0].near_next == 1 and rows[0].fingerprint == rows[1].fingerprint
    assert rows[1].near_next > 0.8 and rows[3].near_next == 0 and rows[4].near_edited > 0.4


def test_fingerprints_of_texts_without_spaces(spark):
    draw = random.Random(4)
    texts = ["".join(chr(draw.randrange(0x4E00, 0x5E00)) for _ in range(600)) for _ in range(3)]
    texts += ["".join(draw.choice("abcdefghijklmnopqrstuvwxyz0123456789+/") for _ in range(5000))]
    for r in order_minhash.compare_edited(documents(spark, texts)).collect():
        assert r.near_edited > 0.4 and r.near_next == 0


def test_near_copies_equal_brute_force(spark):
    draw = random.Random(5)
    base, texts = [_prose(i, 120, 3000).split() for i in range(12)], []
    for i in range(260):
        words = list(base[min(11, draw.randrange(30))])
        for _ in range(draw.randrange(9)):
            words[draw.randrange(120)] = f"new{draw.randrange(60)}"
        texts.append(" ".join(words))
    sets = [frozenset(tuple(t.split()[k:k + 5]) for k in range(116)) for t in texts]
    least = list(range(len(texts)))
    changed = True
    links = [(i, j) for i in range(len(sets)) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    while changed:
        changed = False
        for i, j in links:
            if least[i] != least[j]:
                least[i] = least[j] = min(least[i], least[j])
                changed = True
    found = near_dedup.find_near_copies(documents(spark, texts)).collect()
    assert {r.doc_id: (r.component_id, r.n_shingles, r.kept) for r in found} == {i: (c, len(sets[i]), c == i) for i, c in enumerate(least)}


def test_near_copies_of_one_origin_are_compared_with_it_alone(spark, monkeypatch):
    # Copies made up for the test: each is similar to the origin, but hardly any to another copy.
    draw = random.Random(7)
    origin, texts = _prose(3, 200, 3000).split(), []
    for i in range(300):
        words = list(origin)
        for k in draw.sample(range(4, 196), 4 if i else 0):
            words[k] = f"new{i}x{k}"
        texts.append(" ".join(words))
    compared, confirm = [], near_dedup._confirm

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return confirm(pairs, *rest)

    monkeypatch.setattr(near_dedup, "_confirm", counted)
    found = near_dedup.find_near_copies(documents(spark, texts)).collect()
    assert {r.component_id for r in found} == {0}
    # Once all are linked to their origin, pairs of copies need no comparison.
    assert compared[1] < 30, compared


def test_personal_data(spark):
    # Made-up addresses and numbers for the test.
    texts = ["é mail a.b@c.example.org_x@y.zz now", "ip 10.0.0.255 and 10.0.0.256", "card 4111 1111-1111 1111 or 4111 1111 1111 1112",
             "call +1 (555) 010-9999, +12", "iban GB82 WEST 1234 5698 7654 32 ok", "iban GB83 WEST 1234 5698 7654 32", "9" * 5000]
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.personal]
             for r in pii.find_personal_data(documents(spark, texts)).collect()}
    assert found[0] == [("email", m[0]) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", texts[0])]
    assert found[1] == [("ip", "10.0.0.255")] and found[6] == []
    assert found[3] == [("phone", "+1 (555) 010-9999")] and ("iban", "GB82 WEST 1234 5698 7654 32") in found[4]
    assert "iban" not in [k for k, _ in found[5]]


def test_account_numbers_before_capitals(spark):
    # Published sample account numbers.
    numbers = ["GB82 WEST 1234 5698 7654 32", "DE89370400440532013000", "NO93 8601 1117 947"]
    after = [" Please pay", " BIC", " 2 items", ". Thanks", ""]
    texts = [f"To {n}{a}" for n in numbers for a in after] + ["To DE89370400440532013000X"]
    found = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.personal if s.kind == "iban"]
             for r in pii.find_personal_data(documents(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == [[n] for n in numbers for _ in after] + [[]]


def test_signs_that_are_no_letters_have_no_language(spark):
    model = language.fit_language_model(documents(spark, ["some plain words"] * 3))
    found = language.identify_language(documents(spark, ["² ①", "½ 12 _", "x²"]), model).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {0: "und", 1: "und", 2: "en"}


def test_personal_data_in_long_lists_of_numbers(spark):
    # Card and phone numbers made up for the test.
    draw = random.Random(8)
    part = lambda: draw.choice([str(draw.randrange(10**5)), "4111 1111 1111 1111", "4111-1111-1111-1112", "+49 30 1234567", "é", "5" * 21, "1.2.3.4"])
    texts = [", ".join(part() for _ in range(n)) for n in (1, 63, 64, 65, 5000)]
    patterns = {"card": r"[0-9](?:[ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]", "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"}

    def luhn(digits: str) -> bool:
        return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(digits[::-1])) % 10 == 0

    def valid(kind: str, match: str) -> bool:
        digits = re.sub("[^0-9]", "", match)
        return kind == "ip" or (9 <= len(digits) <= 15 if kind == "phone" else 13 <= len(digits) <= 19 and luhn(digits))

    for r in pii.find_personal_data(documents(spark, texts)).collect():
        for kind, pattern in patterns.items():
            assert [(s.start, s.end) for s in r.personal if s.kind == kind] == [
                m.span() for m in re.finditer(pattern, texts[r.doc_id]) if valid(kind, m[0])]
