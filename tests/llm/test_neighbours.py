import numpy as np
import pytest

from shoplens.llm import neighbours

SCHEMA = "vec_id long, vector array<float>, score double, cell int, block int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, None, None, None) for i, v in vectors], SCHEMA)


def search(vectors, queries, count):
    found = neighbours.nearest(vectors, queries.withColumnRenamed("vec_id", "query_id"), count).collect()
    lists = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        lists.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return lists


@pytest.mark.parametrize("spread", [0.0, 3.0])
def test_recall_against_all_pairs(spark, monkeypatch, spread):
    """Vectors of different lengths in groups, many cells, and a third of all rows equal."""
    monkeypatch.setattr(neighbours, "CELL", 300)
    monkeypatch.setattr(neighbours, "BLOCK", 30)
    drawn = np.random.default_rng(2)
    centres = drawn.normal(size=(12, 16)) * spread
    data = (centres[drawn.integers(0, 12, 3000)] + drawn.normal(size=(3000, 16))).astype(np.float32)
    data[::3] = data[0]
    rows = table(spark, [(i, v.tolist()) for i, v in enumerate(data)])
    got = search(rows, rows.where("vec_id % 50 = 0"), 20)
    exact, hits = data.astype(float), 0
    for i in range(0, 3000, 50):
        scores = neighbours.inner(np.repeat(exact[i:i + 1], 3000, axis=0), exact)
        order = [j for j in np.lexsort((np.arange(3000), -scores)) if j != i][:20]
        hits += len(set(order) & {j for j, _ in got[i]})
        assert all(score == scores[j] for j, score in got[i])
        assert got[i] == sorted(got[i], key=lambda x: (-x[1], x[0]))
    assert hits / (60 * 20) >= 0.95


def test_odd_vectors(spark):
    rows = table(spark, [(1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]), (6, [None, 1.0]),
                         (7, [float("inf"), 0.0]), (8, [1.0, 0.0]), (None, [1.0, 1.0]), (9, [-1.0, 0.0])])
    assert search(rows, rows, 2) == {
        1: [(8, 1.0), (2, 0.5)], 2: [(1, 0.5), (8, 0.5)], 8: [(1, 1.0), (2, 0.5)], 9: [(2, -0.5), (1, -1.0)]}
    assert search(rows.where("vec_id = 1"), rows.where("vec_id = 1"), 2) == {}
    assert search(rows.where("false"), rows, 2) == {} == search(rows, rows.where("false"), 2)


def test_chi_square_by_drawing():
    drawn = (np.random.default_rng(1).normal(size=(200_000, neighbours.PROJECTED)) ** 2).sum(axis=1)
    for value in (1.0, 5.0, 9.0, 20.0):
        assert neighbours.chi_square(np.array([value]))[0] == pytest.approx((drawn < value).mean(), abs=0.005)


def test_repeated_rows_and_ids(spark):
    """A copied row counts once; another vector with the same id is a neighbour like any other."""
    rows = [(i, [1.0, i / 100]) for i in range(1, 40)]
    once = search(table(spark, rows), table(spark, rows[:3]), 20)
    assert all(len({i for i, _ in found}) == 20 for found in once.values())
    assert search(table(spark, rows * 3), table(spark, rows[:3] * 2), 20) == once
    shared = table(spark, [(1, [1.0, 0.0]), (1, [0.5, 0.0]), (2, [0.25, 0.0])])
    assert search(shared, table(spark, [(1, [1.0, 0.0])]), 5) == {1: [(1, 0.5), (2, 0.25)]}


def test_queries_travel_no_further_in_a_larger_table(spark, monkeypatch):
    """With four times as many groups of vectors, and cells, a query still goes to as few cells."""
    monkeypatch.setattr(neighbours, "CELL", 150)
    sent, route = [], neighbours.routed

    def counted(queries, boxes, longest, first):
        found = route(queries, boxes, longest, first)
        if not first:
            sent.append((len(boxes), found.count() / queries.count()))
        return found

    monkeypatch.setattr(neighbours, "routed", counted)
    drawn = np.random.default_rng(7)
    for groups in (16, 64):
        data = np.repeat(drawn.normal(size=(groups, 16)), 150, axis=0)
        data = data / np.linalg.norm(data, axis=1)[:, None] + drawn.normal(size=data.shape) * 0.01
        data = (data / np.linalg.norm(data, axis=1)[:, None]).astype(np.float32)
        rows = table(spark, [(i, v.tolist()) for i, v in enumerate(data)])
        found = search(rows, rows.where("vec_id % 100 = 0"), 20)
        assert all(j // 150 == i // 150 for i, near in found.items() for j, _ in near)
    (few, before), (many, after) = sent
    assert many >= 4 * few and after < before + 1 < 6
