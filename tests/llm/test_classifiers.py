import zlib
from collections import Counter

import numpy as np
import pytest
from corpora import documents, prose
from pyspark.sql import functions as F

from shoplens.llm import language, quality, toxicity
from shoplens.llm.common import id_bucket

RUDE = ["blorgface", "snizzlehead", "grumpwit"]  # made up for the test; stands for insults


@pytest.fixture(scope="module")
def labelled(spark):
    """600 documents: every fourth has made-up insults, every third is made-up junk of symbols."""
    rows, labels = [], []
    for i in range(600):
        lang = ["en", "de", "es"][i % 7 % 3]
        words = prose(i, 40 + i % 50, lang).split()
        if i % 4 == 0:
            words[i % 30] = RUDE[i % 3]
            words[(i * 7) % 40] = RUDE[(i + 1) % 3].upper() + "!"
        if i % 3 == 0:
            words = [w.upper() + "$%&"[i % 3] * 3 for w in words]
        rows.append((i, " ".join(words), lang, None))
        labels.append((i, int(i % 3 != 0), int(i % 4 == 0), None))
    return documents(spark, rows).cache(), spark.createDataFrame(labels, "doc_id long, quality int, toxic int, text string").cache()


def test_id_bucket_is_crc32(spark):
    ids = [0, 1, -5, 123456789012]
    got = [r[0] for r in spark.createDataFrame([(i,) for i in [*ids, None]], "id long").select(id_bucket(F.col("id"), 5)).collect()]
    assert got == [zlib.crc32(str(i).encode()) % 5 for i in ids] + [-1]


def test_language_of_held_out_documents(spark, labelled):
    docs, _ = labelled
    model = language.fit(docs, docs.where("doc_id % 5 < 3").select("doc_id", "lang"))
    got = docs.where("doc_id % 5 > 2").select("lang", language.language(spark, F.col("text"), model).alias("p")).collect()
    assert np.mean([r.lang == r.p.lang_pred for r in got]) > 0.97


def test_quality_of_held_out_documents(spark, labelled):
    docs, labels = labelled
    model = quality.fit(docs, labels.where("doc_id % 5 < 3"))
    got = docs.join(labels.drop("text"), "doc_id").where("doc_id % 5 > 2").select("quality", quality.quality(spark, F.col("text"), model).alias("p"))
    assert np.mean([r.quality == (r.p >= 0.7) for r in got.collect()]) > 0.95


def test_toxicity_of_held_out_documents(spark, labelled):
    docs, labels = labelled
    field = toxicity.fit(docs, labels.where("doc_id % 5 < 3"))
    got = docs.join(labels.drop("text"), "doc_id").where("doc_id % 5 > 2").select("toxic", "text", toxicity.toxicity(spark, F.col("text"), field).alias("p")).collect()
    assert np.mean([r.toxic == (r.p.score >= 0.5) for r in got]) > 0.97
    found = Counter(r.text[s.start:s.end].lower() for r in got for s in r.p.spans)
    assert set(RUDE) <= set(found) and sum(found[w] for w in RUDE) > 0.95 * sum(found.values())


def plain_marginals(field, tokens):
    """Forward and backward one token after the other."""
    emission = np.exp(sum(field.weights[s] * k for s, k in zip(tokens.slots, toxicity.STRENGTHS)) + field.bias)
    go, found, at = np.exp(field.moves), [], 0
    for count in tokens.count:
        own = emission[at:at + count]
        at += count
        ahead = [np.array([1.0, 0.0])]
        for e in own:
            ahead.append(ahead[-1] @ go * [1, e])
            ahead[-1] /= ahead[-1].sum()
        back, chances = np.ones(2), []
        for k in range(count - 1, -1, -1):
            both = ahead[k + 1] * back
            chances.append(both[1] / both.sum())
            back = go @ (back * [1, own[k]])
            back /= back.sum()
        found += chances[::-1]
    return np.array(found)


def test_marginals_match_a_plain_pass():
    field, drawn = toxicity.Field(), np.random.default_rng(3)
    field.weights = drawn.normal(0, 2, len(field.weights)).astype(np.float32)
    field.bias, field.moves = 0.1, np.array([[0.2, -1.0], [0.5, 1.0]])
    tokens = toxicity.Tokens(["", prose(1, 700), "one", "...", prose(2, 128), prose(3, 129), ""])
    assert tokens.count.tolist() == [0, 700, 1, 0, 128, 129, 0]
    assert field.marginals(tokens)[0] == pytest.approx(plain_marginals(field, tokens), abs=1e-5)


def test_tokens_hash_words_wherever_they_stand():
    tokens = toxicity.Tokens(["Über über", "x🙂ÜBER, lang"])
    assert len(set(tokens.hashes[0][[0, 1, 3]])) == 1 and len(set(tokens.hashes[0])) == 3
    assert (tokens.start[3], tokens.end[3]) == (2, 6)


@pytest.mark.parametrize("count", [1, 2, 4, 7, 8, 40])
def test_codewords_differ(count):
    codes = language.codewords(count)
    assert len({tuple(row) for row in codes}) == count
    assert count < 2 or (np.abs(codes.sum(axis=0)) < count).all()


def test_odd_documents(spark, odd_docs, odd_rows, labelled, no_docs):
    docs, labels = labelled
    models = [(language.language, language.fit(docs, docs.select("doc_id", "lang")), lambda p: p.score),
              (quality.quality, quality.fit(docs, labels), lambda p: p),
              (toxicity.toxicity, toxicity.fit(docs, labels), lambda p: p.score)]
    for judge, model, score in models:
        got = odd_docs.select("doc_id", "text", judge(spark, F.col("text"), model).alias("p")).collect()
        assert Counter(r.doc_id for r in got) == Counter(r[0] for r in odd_rows)
        assert all(0 <= score(r.p) <= 1 for r in got)
        if judge is language.language:
            assert all((r.p.lang_pred == "und") == (not any(map(str.isalpha, r.text or ""))) for r in got)
        assert no_docs.select(judge(spark, F.col("text"), model)).isEmpty()


def test_fit_without_labels(spark, odd_docs, labelled):
    none = labelled[1].where("false")
    assert language.fit(odd_docs, odd_docs.where("false").select("doc_id", "lang")).predict(["text"]) == [("und", 0.0, False)]
    assert 0 <= quality.fit(odd_docs, none).score("text") <= 1
    assert 0 <= toxicity.fit(odd_docs, none).judge(["text"])[0][0] <= 1
    one = labelled[1].where("toxic = 1 and quality = 1").limit(3)
    assert quality.fit(labelled[0], one).score("text") > 0.9
    assert toxicity.fit(labelled[0], one).judge(["text"])[0][0] > 0.9


@pytest.mark.parametrize("piece", [7, 1000])
def test_long_texts_are_read_in_pieces(monkeypatch, piece):
    drawn = np.random.default_rng(2)
    model = language.LanguageModel(["de", "en", "es"], drawn.integers(-9, 9, (1 << language.TABLE_BITS, 3)).astype(float), np.ones((3, 3)), language.letter_table())
    texts = ["", "a", prose(1, 300), "", prose(2, 2), prose(3, 900, "de")]
    whole = model.bits(texts)
    monkeypatch.setattr(language, "PIECE", piece)
    assert all((a == b).all() for a, b in zip(whole, model.bits(texts)))
