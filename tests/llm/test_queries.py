"""Every column of the corpus jobs against plain Python, over a folder of small made-up tables."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from corpora import WORDS, documents, prose
from tokenizers import Tokenizer

from shoplens.llm import queries

URLS = ["https://A.Example.net/en/x?y", "http://example.net/fr/", "https://shop.example.com/de/#a", "https://b.org/fr/1", "https://b.org/en",
        "//nowhere", None, "ftp://plain.NET", "x://example.com?/de/"]
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
bucket = lambda i, n: zlib.crc32(str(i).encode()) % n


@pytest.fixture(scope="module")
def texts():
    """By doc_id: two languages, copies, near copies, and odd texts."""
    drawn = random.Random(1)
    found = {i: prose(i, 60, "en" if i % 2 else "de") + (" you horrible fools" * 3 if i % 5 == 0 else "") for i in range(300)}
    found |= {300 + i: found[i] for i in range(0, 60, 2)} | {400 + i: found[i] + " end" for i in range(20)}
    return found | {500: None, 501: "", 502: " \t", 503: "token='abcdef0123456789' 漢字", 504: "1 2 3", 505: "".join(drawn.choices("ab \n", k=900))}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, None if i % 7 == 0 or i > 299 else "en" if i % 2 else "de", None if i > 499 else "abc"[i % 3]) for i, t in texts.items()]
    documents(spark, rows).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, i % 2, int(i % 5 == 0)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(i, u, "") for i, u in enumerate(URLS)], "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    vectors = np.random.default_rng(3).normal(size=(250, 16)).astype(np.float32) / 4
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(vectors)] + [(900, None, 1), (901, [0.5] * 16, None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{path}/embeddings.parquet")
    return path


def by_id(df):
    rows = df.collect()
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: r for r in rows}


def test_exact_copies(spark, folder, texts):
    got, alike = by_id(queries.exact_duplicate_documents(spark, folder)), Counter(t or "" for t in texts.values())
    last = {t or "": i for i, t in sorted(texts.items())}
    assert {i: (r.keep_id, r.group_size, r.kept, r.text_sha256) for i, r in got.items()} == {
        i: (last[t or ""], alike[t or ""], last[t or ""] == i, sha(t or "")) for i, t in texts.items()}


def test_near_copies(spark, folder, texts):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        parts = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints, group = {i: fingerprint(t) for i, t in texts.items()}, {i: i for i in texts}
    for i in sorted(texts):  # smaller ids first, so that a whole group takes over the smallest
        todo = [i] if group[i] == i else []
        while todo:
            one = todo.pop()
            near = [j for j in texts if group[j] == j and j > i and (prints[one] ^ prints[j]).bit_count() <= 4]
            group |= {j: i for j in near}
            todo += near
    got = by_id(queries.near_duplicate_documents(spark, folder))
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {i: (f"{prints[i]:016x}", group[i]) for i in texts}


def test_classifiers(spark, folder, texts):
    language, toxic, quality = (by_id(f(spark, folder)) for f in (queries.document_languages, queries.toxic_documents, queries.document_quality))
    assert set(language) == set(toxic) == set(quality) == set(texts)
    for i, text in texts.items():
        assert (language[i].held_out, toxic[i].held_out, quality[i].held_out) == (bucket(i, 4) == 2, bucket(i, 5) == 0, bucket(i, 4) == 2)
        assert (language[i].lang_pred == "und") == (not any(c.isalpha() for c in text or ""))
        assert all(0 <= r.score <= 1 for r in (language[i], toxic[i], quality[i]))
        assert (toxic[i].predicted, quality[i].predicted) == (int(toxic[i].score >= 0.5), int(quality[i].score >= 0.7))
    held = range(300)
    assert np.mean([language[i].lang_pred == ("en" if i % 2 else "de") for i in held if language[i].held_out]) > 0.95
    assert np.mean([toxic[i].predicted == (i % 5 == 0) for i in held if toxic[i].held_out]) > 0.95
    assert np.mean([(quality[i].score > 0.5) == i % 2 for i in held if quality[i].held_out]) > 0.9  # here good texts are English


def test_mixing(spark, folder, texts):
    got, sizes = by_id(queries.mix_documents(spark, folder)), {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in texts.items()}
    source = {i: None if i > 499 else "abc"[i % 3] for i in texts}
    total = Counter()
    for i in texts:
        total[source[i]] += sizes[i]
    weight, target, share = dict(zip(("a", "b", "c", None), (5, 2, 1, 5))), {}, 1.5 * sum(sizes.values())
    while True:
        left = [s for s in total if s not in target]
        rest = (share - sum(target.values())) / (sum(weight[s] for s in left) or 1)
        full = {s: 2 * total[s] for s in left if rest * weight[s] > 2 * total[s]}
        target |= full or {s: rest * weight[s] for s in left}
        if not full:
            break
    taken = Counter()
    for i, r in got.items():
        assert (r.size, r.source_size) == (sizes[i], total[source[i]]) and r.target == pytest.approx(target[source[i]]) and 0 <= r.taken <= 2 * r.size
        taken[source[i]] += r.taken
    assert set(got) == set(texts) and all(abs(taken[s] - target[s]) <= max(sizes.values()) for s in total)


def test_encoding(spark, folder, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    for i, r in by_id(queries.encode_documents(spark, folder)).items():
        ids = tokenizer.encode(texts[i] or "", add_special_tokens=False).ids
        assert tuple(r) == (i, len(ids), sha(",".join(map(str, ids))), sha(tokenizer.decode(ids, skip_special_tokens=False)))


def test_page_verdicts(spark, folder):
    for i, r in by_id(queries.judge_pages(spark, folder)).items():
        after = (URLS[i] or "").partition("://")[2]
        host = re.split("[/?#]", after)[0]
        path, host = re.split("[?#]", after[len(host):])[0], host.lower()
        fits = [rule for rule in RULES if ("." + host).endswith("." + rule.partition("/")[0]) and path.startswith("/" + rule.partition("/")[2])]
        rule = max(fits, key=len, default=None)
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict == RULES.get(rule, r.verdict) and r.verdict in ("allow", "block")


def test_vectors(spark, folder):
    table = {r.vec_id: (np.array(r.embedding, float), r.label) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect() if r.embedding}
    found = queries.nearest_embeddings(spark, folder).collect()
    assert [r["rank"] for r in sorted(found, key=lambda r: (r.query_id, r["rank"]))] == [*range(1, 21)] * 13
    hits = 0
    for q in range(0, 250, 20):
        best = sorted((-float(table[q][0] @ v), i) for i, (v, _) in table.items() if i != q)[:20]
        hits += len({i for _, i in best} & {r.vec_id for r in found if r.query_id == q})
    assert hits >= 0.95 * 260 and all(r.score == pytest.approx(float(table[r.query_id][0] @ table[r.vec_id][0])) for r in found)
    codes = by_id(queries.vector_code_table(spark, folder))
    errors = Counter()
    for i, r in codes.items():
        errors[table[i][1]] += r.error
    assert set(codes) == set(table) and all(r.label_error == errors[table[i][1]] and re.fullmatch("(0[0-9a-f]){8}", r.code) for i, r in codes.items())
    shown = {i: (label + 1) % 10 if i % 7 == 0 else label for i, (_, label) in table.items() if label is not None}
    hard = queries.mine_hard_negatives(spark, folder).collect()
    assert {r.anchor_id for r in hard} == {0, 100, 200}
    assert all(shown[r.anchor_id] == shown[r.positive_id] != shown[r.negative_id] and
               0.3 * r.positive_score <= r.negative_score <= 0.9 * r.positive_score for r in hard)


def test_shards(spark, folder, texts):
    got = by_id(queries.shuffle_documents(spark, folder))
    assert {i: (r.size, r.text_crc32, r.law, r.grown_shard) for i, r in got.items()} == {
        i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode()), "rows", None) for i, t in texts.items()}
    assert max(Counter(r.shard for r in got.values()).values()) == -(-len(texts) // 16)
