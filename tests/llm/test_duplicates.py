import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from corpora import documents
from pyspark.sql import functions as F

from shoplens.llm import exact_dedup, simhash
from shoplens.llm.common import keep_rows
from shoplens.llm.components import connected_components


def expected_groups(rows):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(text or "", []).append(doc_id)
    return groups


@pytest.mark.parametrize("hashes, bits", [(2, 64), (1, 3)])
def test_exact_duplicates_match_equal_texts(odd_docs, odd_rows, hashes, bits):
    """With identifiers of 3 bits chunks collide, so the check must lengthen them."""
    got = exact_dedup.exact_duplicates(odd_docs, hashes, bits).collect()
    groups = expected_groups(odd_rows)
    want = Counter()
    for doc_id, text, *_ in odd_rows:
        ids = groups[text or ""]
        keep = max((i for i in ids if i is not None), default=None)
        want[doc_id, keep, len(ids), doc_id == keep] += 1
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in got) == want


def test_chunks_join_to_the_text(odd_docs):
    joined = odd_docs.where("text is not null").select(F.array_join(exact_dedup.chunks(F.col("text")), "").alias("joined"), "text")
    assert joined.where("joined <> text").isEmpty()


def test_equal_passages_give_equal_chunks(spark):
    drawn = random.Random(7)
    letters = lambda count: "".join(drawn.choices("abcdefghijklmnopqrstuvwxyz     .", k=count))
    passage = letters(20_000)
    docs = documents(spark, [(1, letters(300) + passage, None, None), (2, letters(4111) + passage, None, None)])
    first, second = (set(r[0]) for r in docs.select(exact_dedup.chunks(F.col("text"))).collect())
    assert len(first & second) >= len(second) // 2


def test_exact_duplicates_use_no_python(odd_docs, capsys):
    exact_dedup.exact_duplicates(odd_docs).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_keep_rows_keeps_each_text_once(odd_docs, odd_rows):
    kept = keep_rows(odd_docs, exact_dedup.exact_duplicates(odd_docs))
    assert kept.columns == odd_docs.columns
    texts = [r.text or "" for r in kept.collect()]
    assert Counter(texts) == Counter(set(t or "" for _, t, *_ in odd_rows))


def plain_fingerprint(text, width):
    words = re.findall("[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text))
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


@pytest.mark.parametrize("text", ["", "  ", "One", "one two THREE", "É é A a\x0bb\x1fc", "same " * 50, "a b c d e " * 40])
def test_fingerprint_by_definition(text):
    got = simhash.fingerprint_of(text, 4, step=7)
    assert got % (1 << 64) == plain_fingerprint(text, 4)


def linked(prints, limit):
    """The smallest member of each fingerprint's component, by comparing all pairs."""
    name = {p: p for p in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if bin((a ^ b) % (1 << 64)).count("1") <= limit:
                    name[a] = name[b] = min(name[a], name[b])
    return name


@pytest.mark.parametrize("rows", [2, 8, 8192])
def test_links_connect_what_is_near(spark, monkeypatch, rows):
    """Chains of near fingerprints around a few centres; groups are split, narrowed or left whole."""
    monkeypatch.setattr(simhash, "GROUP_ROWS", rows)
    drawn = random.Random(4)
    prints = set()
    for _ in range(6):
        one = drawn.getrandbits(64)
        for _ in range(12):
            prints.add(one - (1 << 64) if one >> 63 else one)
            for bit in drawn.sample(range(64), drawn.choice([1, 2, 4, 5])):
                one ^= 1 << bit
    prints = sorted(prints)
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    got = {r.node: r.component for r in connected_components(simhash.fingerprint_links(table, 4)).collect()}
    assert {p: got.get(p, p) for p in prints} == linked(prints, 4)


def test_pivot_table_holds_all_distances_and_never_discards_a_near_pair(spark):
    prints = np.random.default_rng(1).integers(-1 << 63, 1 << 63, 200)
    near = prints ^ (0b1011 << 20)
    rows = spark.createDataFrame([(int(p),) for p in np.concatenate([prints, near])], "fingerprint long")
    rows = rows.select("fingerprint", *simhash.pivot_table(F.col("fingerprint"))).toPandas()
    table = simhash.distances(rows)
    plain = [[bin((p ^ int(pivot)) % (1 << 64)).count("1") for pivot in simhash.pivots()] for p in rows["fingerprint"].tolist()]
    assert [sorted(line) for line in table.tolist()] == [sorted(line) for line in plain]
    assert (np.abs(table[:200] - table[200:]).max(axis=1) <= 3).all()


def test_near_duplicates_of_odd_documents(odd_docs, odd_rows, no_docs):
    got = simhash.near_duplicates(odd_docs).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in odd_rows)
    by_print = {}
    for doc_id, text, *_ in odd_rows:
        value = plain_fingerprint(text or "", 4)
        by_print.setdefault(value - (1 << 64) if value >> 63 else value, []).append(doc_id)
    name = linked(sorted(by_print), 4)
    first = {}
    for p, ids in by_print.items():
        first.setdefault(name[p], []).extend(i for i in ids if i is not None)
    for r in got:
        assert r.component_id == min(first[name[r.fingerprint]], default=None)
    assert simhash.near_duplicates(no_docs).isEmpty()
    assert exact_dedup.exact_duplicates(no_docs).isEmpty()


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 100), (70, 71), (71, 70)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(61)} | {70: 70, 71: 70}
