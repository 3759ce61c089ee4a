"""Product quantization of vectors in exact whole numbers.

Vectors are cut into parts, and every part is replaced by the number of the
nearest entry in the codebook of its position.  Codebooks are learned by
repeated assignment and averaging over all vectors.

Distances come from matrix products in floating point, which are fast, and are
exact all the same: each number is split into two limbs so small that no sum
of products reaches 2^53, and the products are put together again as 64-bit
whole numbers.  So the codes don't depend on the order of additions, on
partitions or on the machine.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import matrix, staged, whole_numbers

#: Bits of a limb: numbers below 2^28 have two, and up to 2^25 products of limbs can be added up.
LIMB = 14


def limbs(numbers: np.ndarray) -> list[np.ndarray]:
    """Low and high limbs, whose sum low + 2^LIMB * high is the number."""
    return [(numbers & ((1 << LIMB) - 1)).astype(float), (numbers >> LIMB).astype(float)]


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two int64 matrices."""
    total = np.zeros((len(a), len(b)), np.int64)
    for i, left in enumerate(limbs(a)):
        for j, right in enumerate(limbs(b)):
            total += (left @ right.T).astype(np.int64) * (1 << LIMB * (i + j))
    return total


def nearest(vectors: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector the first of the nearest entries, and its squared distance."""
    squares = lambda x: (x * x).sum(axis=1)
    distances = squares(vectors)[:, None] - 2 * inner_products(vectors, entries) + squares(entries)
    chosen = distances.argmin(axis=1)
    return chosen, distances[np.arange(len(vectors)), chosen]


@dataclass
class Codebooks:
    """``entries[part, entry]`` is a vector of whole numbers, ``scale`` times the original ones."""
    entries: np.ndarray
    scale: int

    def parts(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        return iter(np.split(vectors.astype(np.int64), len(self.entries), axis=1))

    def sha256(self) -> str:
        """Of all numbers in decimal, by part, entry and place."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def averaged(rows: DataFrame, books: Codebooks) -> Codebooks:
    """Every entry becomes the mean, rounded down, of the parts nearest to it; unused ones stay."""
    parts, count, width = books.entries.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, used = np.zeros((parts, count, width), np.int64), np.zeros((parts, count), np.int64)
        for batch in batches:
            for k, own in enumerate(books.parts(matrix(batch, "numbers"))):
                member = nearest(own, books.entries[k])[0] == np.arange(count)[:, None]
                used[k] += member.sum(axis=1)
                sums[k] += (member.astype(float) @ own).astype(np.int64)  # below 2^53 for 2^25 rows
        part, entry = np.nonzero(used)
        yield pa.RecordBatch.from_pydict({"part": part.astype(np.int32), "entry": entry.astype(np.int32), "rows": used[part, entry],
                                          "sums": pa.array(sums[part, entry].tolist(), pa.list_(pa.int64()))})

    added = rows.select("numbers").mapInArrow(add, "part int, entry int, rows long, sums array<long>")
    added = added.select("part", "entry", "rows", F.posexplode("sums").alias("place", "sum"))
    # As many rows as the codebooks have numbers.
    means = added.groupBy("part", "entry", "place").agg(F.sum("rows").alias("rows"), F.sum(F.col("sum").cast("decimal(38,0)")).alias("sum"))
    entries = books.entries.copy()
    for r in means.collect():
        entries[r["part"], r["entry"], r["place"]] = int(r["sum"]) // r["rows"]
    return Codebooks(entries, books.scale)


def fit(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> Codebooks:
    """Codebooks learned from all vectors; the first entries are the parts of those with the smallest vec_id.

    ``vectors`` has vec_id and vector; all vectors are equally long, and
    ``parts`` divides their length.  Vectors without whole numbers (see
    ``whole_numbers``) take no part; repeated rows count each time.  With fewer vectors
    than ``entries`` there are fewer entries.
    """
    rows = staged(vectors.select("vec_id", whole_numbers(F.col("vector"), scale).alias("numbers")).where("numbers is not null"), "codebooks")
    first = [r.numbers for r in rows.orderBy(F.col("vec_id").asc_nulls_last(), "numbers").limit(entries).collect()]
    start = np.array(first, np.int64).reshape(len(first), parts, -1 if first else 0)
    books = Codebooks(start.swapaxes(0, 1), scale)
    for _ in range(rounds if first else 0):
        books = averaged(rows, books)
    return books


def coded(vector: Column, books: Codebooks) -> Column:
    """A vector's code and error, as a struct: two hexadecimal digits a part, and the squared distances added up.

    Both are null for vectors without whole numbers.
    """
    @F.arrow_udf("code string, error long")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            known = batch.drop_null()
            codes, errors = np.zeros((len(known), len(books.entries)), np.uint8), np.zeros(len(known), np.int64)
            if len(known):
                for k, own in enumerate(books.parts(known.flatten().to_numpy().reshape(len(known), -1))):
                    codes[:, k], distances = nearest(own, books.entries[k])
                    errors += distances
            place = pa.array(np.cumsum(batch.is_valid().to_numpy(zero_copy_only=False)) - 1, mask=batch.is_null().to_numpy(zero_copy_only=False))
            found = pa.StructArray.from_arrays([pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(errors)], ["code", "error"])
            yield found.take(place)

    return run(whole_numbers(vector, books.scale))
