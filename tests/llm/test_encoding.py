import hashlib
import os
import random

import pytest
from corpora import prose
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm import byte_pairs
from shoplens.llm.queries import vocabulary_file


@pytest.fixture(scope="module")
def codec():
    return byte_pairs.BytePairCodec(vocabulary_file()).prepare()


@pytest.fixture(scope="module")
def known():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def odd_texts():
    drawn = random.Random(5)
    letters = ["etaoin  shrdlu'", "ab", "0123456789 .,-_=+", "éèüß漢字🙂\u00a0\u2028\u3000", "\n\t \r", "'s't're"]
    texts = ["", " ", "<|endoftext|>", "a<|endoftext|><|endoftext|> b", "don't  stop", "a" * 5000, " \x1c\x85x", prose(1, 3000)]
    return texts + ["".join(drawn.choices(drawn.choice(letters), k=drawn.randint(1, 80))) for _ in range(1500)]


def test_same_ids_and_round_trip(codec, known):
    texts = odd_texts()
    for text, want in zip(texts, known.encode_batch(texts, add_special_tokens=False)):
        ids = codec.encode(text)
        assert ids.tolist() == want.ids, text[:80]
        assert codec.decode(ids) == text


def test_caches_start_afresh(codec, known, monkeypatch):
    monkeypatch.setattr(byte_pairs, "REMEMBERED_WORDS", 3)
    monkeypatch.setattr(byte_pairs, "REMEMBERED_PAIRS", 3)
    for text in odd_texts()[:200]:
        assert codec.encode(text).tolist() == known.encode(text, add_special_tokens=False).ids


def test_odd_documents(spark, odd_docs, no_docs, known):
    coded = byte_pairs.encoded(spark, F.col("text"), vocabulary_file())
    for r in odd_docs.select("text", coded.alias("c")).collect():
        want = known.encode(r.text or "", add_special_tokens=False).ids
        assert (r.c.token_ids, r.c.n_tokens) == (want, len(want))
        assert r.c.ids_sha256 == hashlib.sha256(",".join(map(str, want)).encode()).hexdigest()
        assert r.c.decoded_sha256 == hashlib.sha256((r.text or "").encode()).hexdigest()
    assert no_docs.select(coded).isEmpty()
