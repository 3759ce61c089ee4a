"""Hard negatives and vector codes against direct evaluations in plain Python."""

import hashlib
from math import floor

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import hard_negatives, vector_codes
from shoplens.llm.common import whole_numbers

ODD = [None, [None, *[1.0] * 15], [float("nan"), *[1.0] * 15], [float("inf"), *[1.0] * 15], [1e30, *[1.0] * 15], [], [0.0] * 16, [-0.3] * 16]


def drawn(count: int, seed: int = 1) -> list:
    """(vec_id, label, vector) around a few centres; a third of the rows is equal but for the id, and some repeat."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, 16)) * 0.2
    vectors = (centres[rng.integers(0, 6, count)] + rng.normal(size=(count, 16)) * 0.2).astype(np.float32)
    vectors[::3] = vectors[0]
    rows = [(i, int(rng.integers(0, 4)), v.tolist()) for i, v in enumerate(vectors)]
    return rows + rows[5:8] + [(1000 + i, None if i % 3 == 0 else 1, v) for i, v in enumerate(ODD)]


def frame(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, label int, vector array<float>").repartition(5)


def numbers(vector, scale):
    if vector is None or not vector or any(x is None or not abs(x) < 65536 for x in vector):
        return None
    return tuple(floor(scale * x) for x in vector)


def expected_negatives(rows, is_anchor):
    rows = {(i, label, v) for i, label, x in rows if (v := numbers(x, 256)) and label is not None}
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    found = []
    for one in filter(is_anchor, rows):
        scored = sorted((-dot(one[2], r[2]), r[0], r[1]) for r in rows if r != one)
        for p, positive, _ in [s for s in scored if s[2] == one[1]][:5]:
            near = [(n, i) for n, i, label in scored if label != one[1] and 30 * -p <= 100 * -n <= 90 * -p]
            found += [(one[0], positive, k, i, -p, -n) for k, (n, i) in enumerate(near[:10], 1)]
    return sorted(found)


@pytest.mark.parametrize("block, size", [(4096, 65_536), (15, 20)])
def test_hard_negatives(spark, monkeypatch, block, size):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "SLICE", size)
    rows = drawn(300) + [(20, 2, [0.1] * 16)]  # an anchor's id with another vector
    table = frame(spark, rows).select("vec_id", "label", whole_numbers(F.col("vector"), 256).alias("vector"))
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    want = expected_negatives(rows, lambda r: r[0] % 10 == 0)
    assert len(want) > 500 and sorted(map(tuple, got.collect())) == want
    assert hard_negatives.hard_negatives(table.where("false"), F.lit(True)).isEmpty()
    assert hard_negatives.hard_negatives(table, F.lit(False)).isEmpty()


def test_candidates_leave_before_the_last_dimension():
    """Rows of other groups are given up on after a few dimensions."""
    rng = np.random.default_rng(4)
    values = np.rint(rng.normal(size=(16, 4000)) * 5 + 200 * np.sign(rng.normal(size=(16, 4000)))).astype(np.int64)
    anchor = values[:, 0] * np.array([9] * 4 + [1] * 12)
    own, left = hard_negatives.Columns(np.arange(4000), np.zeros(4000), values), []

    def hopeful(least, most):
        left.append(len(least))
        return most >= hard_negatives.kth_largest(least, 5)

    rows, scores = own.scores(anchor, np.arange(4000), hopeful)
    order = np.lexsort((rows, -scores))[:5]
    assert rows[order].tolist() == np.lexsort((np.arange(4000), -(anchor @ values)))[:5].tolist()
    assert left[-1] < 1000


def expected_codes(rows, parts, entries, rounds):
    rows = sorted(((i, v) for i, _, x in rows if (v := numbers(x, 4096))))
    width = len(rows[0][1]) // parts
    cut = lambda v, p: v[p * width:(p + 1) * width]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    books = [[cut(v, p) for _, v in rows[:entries]] for p in range(parts)]
    nearest = lambda v, p: min((distance(cut(v, p), e), k) for k, e in enumerate(books[p]))
    for _ in range(rounds):
        members = [[[] for _ in book] for book in books]
        for _, v in rows:
            for p in range(parts):
                members[p][nearest(v, p)[1]].append(cut(v, p))
        books = [[tuple(sum(x) // len(m) for x in zip(*m)) if m else e for m, e in zip(*pair)] for pair in zip(members, books)]
    found = [(i, "".join(f"{nearest(v, p)[1]:02x}" for p in range(parts)), sum(nearest(v, p)[0] for p in range(parts))) for i, v in rows]
    return found, hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()


@pytest.mark.parametrize("entries", [16, 1000])
def test_vector_codes(spark, entries):
    rows = drawn(200)[:12] if entries > 256 else drawn(200)
    rows += [(1 << 40, 1, [65535.5, -65535.5] * 8), (None, None, [0.5] * 16)] if entries == 16 else []
    table = frame(spark, rows)
    books = vector_codes.fit(table, parts=4, entries=entries, rounds=3)
    ordered = [((1 << 50) if i is None else i, label, v) for i, label, v in rows]  # null ids come last
    want, digest = expected_codes(ordered, 4, entries, 3)
    assert books.sha256() == digest
    got = table.select("vec_id", vector_codes.coded(F.col("vector"), books).alias("of")).select("vec_id", "of.*").collect()
    assert len(got) == len(rows)
    assert sorted(((1 << 50) if r[0] is None else r[0], *r[1:]) for r in got if r.code is not None) == sorted(want)


def test_no_vectors_to_code(spark):
    table = frame(spark, [(1, 1, None), (2, 1, [])])
    books = vector_codes.fit(table)
    assert [r.c for r in table.select(vector_codes.coded(F.col("vector"), books)["code"].alias("c")).collect()] == [None, None]


def test_products_are_exact():
    """The largest numbers allowed, where one product in floating point would be rounded."""
    rng = np.random.default_rng(6)
    a, b = (rng.integers(-(1 << 28) + 1, 1 << 28, (50, 64)) for _ in range(2))
    assert vector_codes.inner_products(a, b).tolist() == [[sum(x * y for x, y in zip(r, s)) for s in b.tolist()] for r in a.tolist()]
