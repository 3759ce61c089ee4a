"""Approximate nearest neighbours by inner product.

With one more coordinate, which gives all vectors the same length, the largest
inner product is the smallest distance.  Stable (normal) random projections
bring vectors to a few dimensions, where a kd-tree hands out the leaves nearest
to a query one after the other, and their vectors are compared with the query
exactly.  The squared ratio of projected to true distance follows a chi-square
distribution; the search stops when by that distribution a vector nearer than
the worst neighbour so far would almost surely have come up already.

The tree has two levels.  Its top, drawn from a sample, cuts the projected space
into cells, and each vector goes to the task of its cell, which grows the rest.
A query is searched in the nearest cells first.  Then it goes on only to those
that the stopping test, given the neighbours found so far, doesn't rule out.
How far vectors and queries travel depends on how close neighbours are, not on
the size of the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log2

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import matrix, staged

#: Dimensions of the projection; even, so that the chi-square distribution has a closed form.
PROJECTED = 8
#: Chance that a neighbour has come up when the search stops.
SURE = 0.99
#: Rows of a leaf, of a cell and of a block of queries, about.
LEAF, CELL, BLOCK = 256, 16_384, 4_096
#: Most vectors from which the cells are drawn, and the fewest of them in each cell.
SAMPLE, IN_CELL = 20_000, 16
#: Cells in which a query looks for its first neighbours; more than one, as a group of close vectors may be cut.
FIRST = 3


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor zero and has only finite components."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, number) & F.exists(vector, lambda x: x != 0), F.lit(False))


def chi_square(value: np.ndarray) -> np.ndarray:
    """The chi-square distribution function with ``PROJECTED`` degrees of freedom."""
    half = np.minimum(value / 2, 700)
    term = total = np.ones_like(half)
    for k in range(1, PROJECTED // 2):
        term = term * half / k
        total = total + term
    return 1 - np.exp(-half) * total


def tree_leaves(points: np.ndarray) -> list[np.ndarray]:
    """Row numbers of a kd-tree's leaves: halves along the widest dimension until few rows are left."""
    leaves, open_nodes = [], [np.arange(len(points))]
    while open_nodes:
        rows = open_nodes.pop()
        if len(rows) <= LEAF:
            leaves.append(rows)
            continue
        axis = np.ptp(points[rows], axis=0).argmax()
        half = len(rows) // 2
        rows = rows[np.argpartition(points[rows, axis], half)]
        open_nodes += [rows[half:], rows[:half]]
    return leaves


def inner(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row, added up in order, so that equal vectors get exactly equal products."""
    total = np.zeros(len(a))
    for k in range(a.shape[1]):
        total += a[:, k] * b[:, k]
    return total


@dataclass
class Cells:
    """The projection and the top of the tree, a complete binary one: node n has the children 2n and 2n + 1."""
    axes: np.ndarray
    longest: float
    axis: np.ndarray
    cut: np.ndarray

    def points(self, vectors: np.ndarray, known: bool) -> np.ndarray:
        """Projected ``known`` vectors, which have the coordinate that makes all equally long, or queries, where it is 0."""
        points = vectors @ self.axes[:-1]
        if known:
            points += np.sqrt(np.maximum(self.longest ** 2 - (vectors ** 2).sum(axis=1), 0))[:, None] * self.axes[-1]
        return points

    def numbers(self, points: np.ndarray) -> np.ndarray:
        """The cell, from 0, that each point falls into."""
        node = np.ones(len(points), int)
        while len(node) and node[0] < len(self.axis):
            node = 2 * node + (points[np.arange(len(points)), self.axis[node]] > self.cut[node])
        return node - len(self.axis)

    @classmethod
    def drawn(cls, sample: np.ndarray, longest: float, dimensions: int, count: int) -> Cells:
        """At least ``count`` cells with about as many vectors of the sample each, if it is large enough."""
        depth = max(0, min(ceil(log2(max(1, count))), int(log2(max(1, len(sample) // IN_CELL)))))
        axes = np.random.default_rng(11).normal(size=(dimensions + 1, PROJECTED))
        cells = cls(axes, longest, np.zeros(1 << depth, int), np.zeros(1 << depth))
        rows = {1: cells.points(sample, True)}
        for node in range(1, 1 << depth):
            own = rows.pop(node)
            axis = cells.axis[node] = np.ptp(own, axis=0).argmax()
            cells.cut[node] = np.median(own[:, axis])
            above = own[:, axis] > cells.cut[node]
            rows[2 * node], rows[2 * node + 1] = own[~above], own[above]
        return cells


def box_distance(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every box, one column each."""
    return np.stack([(np.maximum(np.maximum(lo - points, points - hi), 0) ** 2).sum(axis=1) for lo, hi in zip(low, high)], axis=1)


def still_open(reach: np.ndarray, lengths: np.ndarray, worst: np.ndarray, longest: float) -> np.ndarray:
    """Whether a vector that scores above ``worst`` may well lie at a squared projected distance of ``reach`` or more."""
    distance = np.maximum(lengths + longest ** 2 - 2 * worst, 1e-300)
    return ~(chi_square(reach / distance) >= SURE)


def search(known: pd.DataFrame, asked: pd.DataFrame, longest: float, count: int) -> pd.DataFrame:
    """The best ``count`` of the ``known`` vectors for each query that beat its ``worst``: query_id, query_hash, vec_id, score."""
    ids, query_ids, start = known["id"].to_numpy(), asked["id"].to_numpy(), asked["worst"].to_numpy()
    vectors, points, queries, targets = (np.stack(x).astype(float) for x in (known["vector"], known["point"], asked["vector"], asked["point"]))
    leaves = tree_leaves(points)
    away = box_distance(targets, *(np.stack([f(points[rows], axis=0) for rows in leaves]) for f in (np.min, np.max)))
    order = away.argsort(axis=1)
    lengths = (queries ** 2).sum(axis=1)
    slack = 1e-9 * longest * np.sqrt(lengths)
    found = pd.DataFrame({"query": np.zeros(0, int), "row": np.zeros(0, int), "score": np.zeros(0)})
    worst, active = start.copy(), np.arange(len(queries))
    for turn in range(len(leaves)):
        active = active[still_open(away[active, order[active, turn]], lengths[active], worst[active], longest)]
        if not len(active):
            break
        near, chosen = [], order[active, turn]
        for leaf in np.unique(chosen):
            own, rows = active[chosen == leaf], leaves[leaf]
            a, b = np.nonzero(queries[own] @ vectors[rows].T >= (worst - slack)[own][:, None])
            near.append((own[a], rows[b]))
        query, row = map(np.concatenate, zip(*near))
        other = query_ids[query] != ids[row]
        other[~other] = (queries[query[~other]] != vectors[row[~other]]).any(axis=1)
        query, row = query[other], row[other]
        new = pd.DataFrame({"query": query, "row": row, "score": inner(queries[query], vectors[row])})
        both = pd.concat([found, new[new["score"].to_numpy() >= start[query]]], ignore_index=True)
        both = both.iloc[np.lexsort((ids[both["row"]], -both["score"], both["query"]))]
        place = both.groupby("query").cumcount()
        found = both[place < count]
        full = found[place[place < count] == count - 1]
        worst[full["query"]] = np.maximum(full["score"], worst[full["query"]])
    return pd.DataFrame({"query_id": query_ids[found["query"]], "query_hash": asked["hash"].to_numpy()[found["query"]],
                         "vec_id": ids[found["row"]], "score": found["score"].to_numpy()})


def in_cells(rows: DataFrame, cells: Cells, known: bool) -> DataFrame:
    """Add ``point`` and ``cell``."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = cells.points(matrix(batch, "vector").astype(float), known)
                batch = batch.append_column("point", pa.array(list(points), pa.list_(pa.float64())))
                yield batch.append_column("cell", pa.array(cells.numbers(points), pa.int32()))

    schema = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
    return rows.mapInArrow(place, f"{schema}, point array<double>, cell int")


def routed(queries: DataFrame, boxes: pd.DataFrame, longest: float, first: bool) -> DataFrame:
    """Each query once for each of the ``FIRST`` nearest cells, or else for all others that may still hold a neighbour."""
    low, high = np.stack(boxes["low"]), np.stack(boxes["high"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                reach, lengths = box_distance(matrix(batch, "point"), low, high), (matrix(batch, "vector").astype(float) ** 2).sum(axis=1)
                near = reach.argsort(axis=1, kind="stable").argsort(axis=1) < FIRST
                row, box = np.nonzero(near if first else ~near & still_open(reach, lengths[:, None], batch["worst"].to_numpy()[:, None], longest))
                yield batch.take(pa.array(row)).set_column(batch.schema.get_field_index("cell"), "cell", pa.array(boxes["cell"].to_numpy()[box], pa.int32()))

    return queries.mapInArrow(send, queries.schema)


def searched(known: DataFrame, asked: DataFrame, parts: int, longest: float, count: int) -> DataFrame:
    """What the queries find in the cells they were sent to.

    Where very many queries meet, they come in blocks, each with the vectors of the cell.
    """
    load = asked.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    load = F.broadcast(staged(load, "neighbours"))  # a row for each cell
    every = lambda number: F.explode(F.sequence(F.lit(0), number - 1))
    known = known.join(load, "cell").withColumn("part", F.pmod(F.xxhash64("id", "vector"), F.lit(parts)).cast("int")).withColumn("block", every(F.col("blocks")))
    asked = asked.join(load, "cell").withColumn("block", F.pmod("hash", "blocks").cast("int")).withColumn("part", every(F.lit(parts)))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "query_hash": [], "vec_id": [], "score": []})
        return search(left, right, longest, count)

    key = ["cell", "part", "block"]
    return known.drop("blocks").groupBy(*key).cogroup(asked.drop("blocks").groupBy(*key)).applyInPandas(
        compare, "query_id long, query_hash long, vec_id long, score double")


def nearest(vectors: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    """The ``count`` vectors with the largest inner product found for each query.

    ``vectors`` has vec_id and vector, ``queries`` query_id and vector; all
    vectors are equally long.  Returns query_id, rank (from 1), vec_id and
    score, with ties in favour of the smaller vec_id.  A query doesn't find
    itself, that is the vector with its id and its components.  Exact copies of
    a row count once, among vectors and among queries; rows that share only the id are
    different ones.  Vectors that are null, zero or not finite take no part, nor
    do rows without id.
    """
    spark = vectors.sparkSession
    clean = lambda df, name: df.where(F.col(name).isNotNull() & usable(F.col("vector"))).select(F.col(name).alias("id"), "vector").distinct()
    # Of equal vectors only those with the smallest ids can be among the neighbours of anything.
    equal = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    known = staged(clean(vectors, "vec_id").withColumn("equal", equal).where(F.col("equal") <= count + 1).drop("equal"), "neighbours")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    rows, longest, dimensions = known.agg(F.count("*"), F.sqrt(F.max(square)), F.max(F.size("vector"))).first()
    if not rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    drawn = known.where(F.pmod(F.xxhash64("vector", "id"), F.lit(ceil(rows / SAMPLE))) == 0).select("vector").collect()
    cells = Cells.drawn(np.array([r.vector for r in drawn], float).reshape(len(drawn), dimensions), longest, dimensions, ceil(rows / CELL))
    parts = ceil(rows / (CELL * len(cells.axis)))  # over 1 only if the sample can't give more cells
    known = staged(in_cells(known, cells, True), "neighbours")
    ends = lambda f: F.array(*[f(F.get("point", F.lit(k))) for k in range(PROJECTED)])
    boxes = known.groupBy("cell").agg(ends(F.min).alias("low"), ends(F.max).alias("high")).toPandas()  # a row for each cell

    asked = in_cells(clean(queries, "query_id").withColumn("hash", F.xxhash64("vector")), cells, False)
    asked = staged(asked.withColumn("worst", F.lit(float("-inf"))), "neighbours")
    first = staged(searched(known, routed(asked, boxes, longest, True), parts, longest, count), "neighbours")
    best = Window.partitionBy("query_id", "query_hash").orderBy(F.col("score").desc(), "vec_id")
    ranked = lambda found: found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
    bound = ranked(first).where(F.col("rank") == count).select(F.col("query_id").alias("id"), F.col("query_hash").alias("hash"), F.col("score").alias("bound"))
    asked = asked.join(bound, ["id", "hash"], "left").withColumn("worst", F.coalesce("bound", "worst")).drop("bound")
    more = searched(known, staged(routed(asked, boxes, longest, False), "neighbours"), parts, longest, count)
    return ranked(first.unionByName(more)).select("query_id", "rank", "vec_id", "score")
