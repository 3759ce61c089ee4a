from collections import Counter

import numpy as np
import pytest
from corpora import documents, prose

from shoplens.llm import sharding


def test_drawn_numbers_follow_the_distribution():
    """Against counting the good rows among the first of a shuffled list, and bounds for very large numbers."""
    rng = np.random.default_rng(3)
    for good, bad, draws in [(7, 5, 6), (3, 40, 20), (30, 2, 31), (1, 1, 1)]:
        rows = np.arange(good + bad)
        want = Counter(int((rng.permutation(rows)[:draws] < good).sum()) for _ in range(3000))
        got = Counter(sharding.hypergeometric(rng, good, bad, draws) for _ in range(3000))
        assert all(abs(want[k] - got[k]) < 200 for k in want | got)
    drawn = [sharding.hypergeometric(rng, 10 ** 12, 3 * 10 ** 12, 10 ** 11) for _ in range(300)]
    assert abs(np.mean(drawn) / 25e9 - 1) < 1e-4 and 0.8 < np.std(drawn) / (1e11 * 3 / 16 * 39 / 40) ** 0.5 < 1.2
    assert sharding.hypergeometric(rng, 0, 5, 3) == 0 and sharding.hypergeometric(rng, 5, 0, 3) == 3


def test_counts_have_the_given_sums():
    blocks, shards = [5, 0, 1000, 17, 3], [256, 256, 256, 257]
    counts = sharding.communication_matrix(np.random.default_rng(1), blocks, shards)
    assert counts.sum(axis=1).tolist() == blocks and counts.sum(axis=0).tolist() == shards and counts.min() >= 0


@pytest.mark.parametrize("shards", [1, 7])
def test_every_row_gets_a_slot(spark, monkeypatch, shards):
    """Many blocks and parts; a third of all rows are equal."""
    monkeypatch.setattr(sharding, "BLOCK_ROWS", 90)
    monkeypatch.setattr(sharding, "PART_ROWS", 40)
    rows = [(i if i % 3 else 0, f"text {i % 50}" if i % 3 else "same", "en", "a") for i in range(2000)]
    got = sharding.shuffled(documents(spark, rows).repartition(3), shards).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter(r[:2] for r in rows)
    sizes = Counter(r.shard for r in got)
    assert set(sizes) == set(range(shards)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in got} == {(s, i) for s, n in sizes.items() for i in range(n)}


def test_all_orders_are_equally_likely(spark):
    """Where each of six rows ends up, over many seeds, without Spark's part of the work."""
    rng, seen = np.random.default_rng(5), Counter()
    for _ in range(6000):
        counts, shards = sharding.communication_matrix(rng, [4, 2], [3, 3]), ([], [])
        for block, share in zip(([0, 1, 2, 3], [4, 5]), counts):
            order = rng.permutation(block)
            for shard, part in zip(shards, np.split(order, share.cumsum()[:-1])):
                shard += part.tolist()
        seen[tuple(sorted(shards[0]))] += 1
    assert len(seen) == 20 and all(abs(n - 300) < 90 for n in seen.values())


def test_seeds_and_odd_documents(spark, odd_docs, no_docs):
    place = lambda seed: sorted((str(r.doc_id), str(r.text)[:60], r.shard, r.slot) for r in sharding.shuffled(odd_docs, 3, seed).collect())
    assert place(1) == place(1) != place(2)
    assert len(place(1)) == odd_docs.count()
    clashing = odd_docs.selectExpr("doc_id", "text as slot", "lang as Shard", "copy as file", "position as row")
    found = sharding.shuffled(clashing, 3)
    assert found.columns == ["doc_id", "file", "row", "shard", "slot"] and found.count() == odd_docs.count()
    assert sharding.shuffled(no_docs, 3).isEmpty()
    assert sharding.shuffled(documents(spark, [(1, prose(1, 5), None, None)]), 3).first().slot == 0
