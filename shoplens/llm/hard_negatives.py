"""Hard negatives: rows of other labels almost as similar to an anchor as its positives are.

Similarity is the inner product of whole numbers.  Every task turns its vectors
into columns, one for each dimension, and reads them anchor by anchor, the
dimensions where the anchor is largest first.  The smallest and largest values
of the dimensions not read yet bound what they can still add.  A row whose
bounds rule it out leaves the candidates, so that few rows are read to the end.

Anchors are taken in blocks of bounded size.  A block goes to all tasks, each
of which returns its best rows for every anchor; the vectors themselves are
never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import matrix, staged

#: About how many anchors are searched at a time, and most rows of one set of columns.
BLOCK, SLICE = 4096, 65_536
#: Dimensions read between two looks at the bounds.
STEP = 8

FOUND = "anchor int, positive int, vec_id long, score long"


@dataclass
class Columns:
    """Rows by dimension, with the smallest and largest value of each."""
    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray

    def __post_init__(self):
        self.low, self.high = self.values.min(axis=1), self.values.max(axis=1)

    def scores(self, anchor: np.ndarray, rows: np.ndarray, hopeful: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """(rows, inner products) of those row numbers that stay ``hopeful``, given the least and most they can score."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = anchor[order] * self.low[order], anchor[order] * self.high[order]
        left = lambda x: np.append(np.cumsum(x[::-1])[::-1], 0)
        least, most = left(np.minimum(*ends)), left(np.maximum(*ends))
        scores = np.zeros(len(rows), np.int64)
        for start in range(0, len(order), STEP):
            for d in order[start:start + STEP]:
                scores += anchor[d] * self.values[d, rows]
            end = min(start + STEP, len(order))
            stay = hopeful(scores + least[end], scores + most[end])
            if not stay.all():
                rows, scores = rows[stay], scores[stay]
        return rows, scores


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """A task's rows in sets of at most about ``SLICE``."""
    kept, size = [], 0

    def columns() -> Columns:
        ids, labels = (np.concatenate([b.column(c).to_numpy() for b in kept]) for c in ("vec_id", "label"))
        return Columns(ids, labels, np.ascontiguousarray(np.concatenate([matrix(b, "vector") for b in kept]).T.astype(np.int64)))

    for batch in batches:
        if size + batch.num_rows > SLICE and kept:
            yield columns()
            kept, size = [], 0
        if batch.num_rows:
            kept, size = [*kept, batch], size + batch.num_rows
    if kept:
        yield columns()


def kth_largest(values: np.ndarray, k: int) -> int | float:
    return np.partition(values, -k)[-k] if len(values) >= k else -np.inf


@dataclass
class Best:
    """The ``count`` best rows so far: larger scores first, then smaller ids."""
    count: int
    ids: np.ndarray
    scores: np.ndarray

    @classmethod
    def none(cls, count: int) -> Best:
        return cls(count, np.zeros(0, np.int64), np.zeros(0, np.int64))

    @property
    def worst(self) -> int | float:
        """What a row must score at least to be among the best."""
        return self.scores[-1] if len(self.scores) == self.count else -np.inf

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.append(self.ids, ids), np.append(self.scores, scores)
        order = np.lexsort((ids, -scores))[:self.count]
        self.ids, self.scores = ids[order], scores[order]


def table(anchor: int, positive: int, best: Best) -> pa.RecordBatch:
    size = len(best.ids)
    return pa.RecordBatch.from_pydict({"anchor": np.full(size, anchor, np.int32), "positive": np.full(size, positive, np.int32),
                                       "vec_id": best.ids, "score": best.scores})


@dataclass
class Anchors:
    """A block of anchors: ids, labels, and one vector a row."""
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def positives(self, count: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """Finds the ``count`` best rows of each anchor's label in a task's rows, the anchor itself left out."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = [Best.none(count) for _ in self.ids]
            for own in slices(batches):
                for label in np.unique(self.labels):
                    alike = np.flatnonzero(own.labels == label)
                    for a in np.flatnonzero(self.labels == label):
                        same = alike[own.ids[alike] == self.ids[a]]
                        itself = same[(own.values[:, same] == self.vectors[a][:, None]).all(axis=0)]
                        hopeful = lambda least, most: most >= max(best[a].worst, kth_largest(least, count))
                        rows, scores = own.scores(self.vectors[a], np.setdiff1d(alike, itself, assume_unique=True), hopeful)
                        best[a].add(own.ids[rows], scores)
            yield from (table(a, 0, b) for a, b in enumerate(best))
        return run

    def negatives(self, count: int, windows: dict[int, list[tuple[int, int, int]]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """Finds the ``count`` best rows of other labels in each of an anchor's windows: (positive, least, most score)."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = {(a, p): Best.none(count) for a, own in windows.items() for p, _, _ in own}
            for own in slices(batches):
                for label in np.unique(self.labels):
                    others = np.flatnonzero(own.labels != label)
                    for a in np.flatnonzero(self.labels == label):
                        if a not in windows:
                            continue

                        def hopeful(least: np.ndarray, most: np.ndarray) -> np.ndarray:
                            stay = np.zeros(len(least), bool)
                            for p, low, high in windows[a]:
                                sure = least[(least >= low) & (most <= high)]
                                stay |= (most >= max(low, best[a, p].worst, kth_largest(sure, count))) & (least <= high)
                            return stay

                        rows, scores = own.scores(self.vectors[a], others, hopeful)
                        for p, low, high in windows[a]:
                            inside = (scores >= low) & (scores <= high)
                            best[a, p].add(own.ids[rows[inside]], scores[inside])
            yield from (table(a, p, b) for (a, p), b in best.items())
        return run


def ranked(found: DataFrame, count: int) -> DataFrame:
    """The best of what all tasks found, with ``rank`` from 1."""
    order = Window.partitionBy("anchor", "positive").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives``.

    ``rows`` has vec_id, label and vector (whole numbers, equally long, see
    ``whole_numbers``); ``anchors`` says which rows are anchors.  Positives are the other
    rows of the anchor's label with the largest inner product, negatives rows
    of other labels that score from ``low`` to ``high`` percent of the
    positive.  Ties go to the smaller vec_id.  Returns anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score.

    Rows with a null in vec_id, label or vector take no part, and exact copies
    of a row count once.  Rows that share only the vec_id are different rows.
    """
    spark = rows.sparkSession
    rows = staged(rows.select("vec_id", "label", "vector").dropna().distinct(), "hard-negatives")
    asked = rows.where(anchors)
    blocks = max(1, ceil(asked.count() / BLOCK))
    results = [spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")]
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("vec_id", "label", "vector"), F.lit(blocks)) == block).collect()
        if not own:
            continue
        known = Anchors(*(np.array([r[c] for r in own], np.int64) for c in ("vec_id", "label", "vector")))
        best = ranked(rows.mapInArrow(known.positives(positives), FOUND), positives).collect()  # a few for each anchor of the block
        windows: dict[int, list[tuple[int, int, int]]] = {}
        for r in best:
            least, most = -(-low * r.score // 100), high * r.score // 100
            if least <= most:
                windows.setdefault(r.anchor, []).append((r["rank"], least, most))
        names = spark.createDataFrame([(r.anchor, r["rank"], own[r.anchor].vec_id, r.vec_id, r.score) for r in best],
                                      "anchor int, positive int, anchor_id long, positive_id long, positive_score long")
        found = ranked(rows.mapInArrow(known.negatives(negatives, windows), FOUND), negatives)
        results.append(staged(found.join(F.broadcast(names), ["anchor", "positive"]).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")), "hard-negatives"))
    whole = results[0]
    for more in results[1:]:
        whole = whole.unionByName(more)
    return whole
