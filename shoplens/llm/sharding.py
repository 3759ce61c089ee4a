"""Shuffles documents into shards whose sizes differ by one row at most.

The rows are written once, and every file is a block.  How many rows of which
block go to which shard is drawn first, from the distribution that a uniform
shuffle has (hypergeometric, so that every sum comes out exactly).  Then each
block is permuted on its own and cut by these counts, the parts are exchanged,
and each shard is permuted again.  Together that is a uniform shuffle, though
no task ever sees more than a block or a small part of a shard.

The table of counts is drawn in two steps: for groups of blocks in the driver,
at most ``RUNS`` rows, and for the blocks of a group in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from .common import staged, with_place

#: Most rows of a block, and about how many rows of a shard one task puts in order at a time.
BLOCK_ROWS, PART_ROWS = 1 << 20, 4096
RUNS = 256


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` rows taken from ``good`` and ``bad`` ones are good, for numbers of any size.

    Neighbouring chances have a simple ratio.  Beyond twelve standard
    deviations they are smaller than what a double can tell apart.
    """
    low, high, rows = max(0, draws - bad), min(good, draws), good + bad
    if low == high:
        return low
    middle = min(high, max(low, (good + 1) * (draws + 1) // (rows + 2)))
    spread = (draws / rows * (good / rows) * bad * (rows - draws) / max(1, rows - 1)) ** 0.5
    reach = int(12 * spread) + 24
    low, high = max(low, middle - reach), min(high, middle + reach)
    k = np.arange(low, high, dtype=float)
    steps = np.log(good - k) + np.log(draws - k) - np.log(k + 1) - np.log(bad - draws + k + 1)
    chances = np.concatenate(([0.0], np.cumsum(steps)))
    total = np.cumsum(np.exp(chances - chances.max()))
    return low + int(np.searchsorted(total, rng.random() * total[-1], side="right"))


def communication_matrix(rng: np.random.Generator, blocks: list[int], shards: list[int]) -> np.ndarray:
    """How many rows each block gives to each shard; both have the same number of rows in all."""
    counts, room = np.zeros((len(blocks), len(shards)), np.int64), list(map(int, shards))
    for i, left in enumerate(map(int, blocks)):
        rest = sum(room)
        for j, open_rows in enumerate(room):
            rest -= open_rows
            taken = hypergeometric(rng, open_rows, rest, left)
            counts[i, j], left = taken, left - taken
            room[j] -= taken
    return counts


def permuted(seed: int, file: Column, row: Column, rows: Column) -> Column:
    """The new place of a row in its file of ``rows`` rows."""
    @F.pandas_udf("long")
    def run(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        known, places = None, np.zeros(0, int)
        for files, numbers, sizes in batches:
            files, numbers = files.to_numpy(), numbers.to_numpy()
            edges = np.concatenate(([0], np.flatnonzero(files[1:] != files[:-1]) + 1, [len(files)]))
            found = np.zeros(len(files), np.int64)
            for a, b in zip(edges, edges[1:]):
                if a < b and files[a] != known:
                    known = files[a]
                    places = np.random.default_rng([seed, xxhash.xxh64_intdigest(known)]).permutation(sizes.iat[a])
                found[a:b] = places[numbers[a:b]]
            yield pd.Series(found)

    return run(file, row, rows)


def shuffled(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """All rows and columns of ``docs`` with ``shard`` (from 0) and ``slot``, the place in it (from 0 without gaps).

    Every row counts, repeated ones and nulls included.  Columns that are
    already called ``shard`` or ``slot`` are replaced.  The same seed gives the
    same shuffle as long as Spark reads ``docs`` in the same pieces.
    """
    document = F.struct(*[docs[c] for c in docs.columns if c.lower() not in ("shard", "slot")])
    rows = with_place(staged(docs.select(document.alias("document")), "shards", BLOCK_ROWS))
    blocks = staged(rows.groupBy("file").agg(F.count("*").alias("rows"))
                    .withColumn("run", F.pmod(F.xxhash64("file"), F.lit(RUNS)).cast("int")), "shards")
    runs = blocks.groupBy("run").agg(F.sum("rows").alias("rows")).orderBy("run").collect()
    total = sum(r.rows for r in runs)
    sizes = [total // shards + (j < total % shards) for j in range(shards)]
    given = communication_matrix(np.random.default_rng([seed, RUNS]), [r.rows for r in runs], sizes)
    shares = {r.run: share for r, share in zip(runs, given)}

    def deal(own: pd.DataFrame) -> pd.DataFrame:
        own, run = own.sort_values("file"), int(own["run"].iat[0])
        counts = communication_matrix(np.random.default_rng([seed, run]), own["rows"].tolist(), shares[run])
        return pd.DataFrame({"block": own["file"], "rows": own["rows"], "cuts": list(counts.cumsum(axis=1))})

    cuts = staged(blocks.groupBy("run").applyInPandas(deal, "block string, rows long, cuts array<long>"), "shards")
    placed = rows.join(broadcast_if_small(cuts, 1_000_000 // shards), F.col("file") == F.col("block"))
    placed = placed.select("document", "file", "row", "cuts", permuted(seed, F.col("file"), F.col("row"), F.col("rows")).alias("place"))
    # A shard is put in order by random keys, part by part.
    key = F.xxhash64(F.lit(seed), "file", "row")
    parts = -(-total // (shards * PART_ROWS)) or 1
    sent = placed.select("document", "file", "row", key.alias("key"), F.pmod(key, F.lit(parts)).alias("part"),
                         F.size(F.filter("cuts", lambda cut: cut <= F.col("place"))).alias("shard"))
    counted = sent.groupBy("shard", "part").agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("part")) - F.col("rows")
    starts = staged(counted.select("shard", "part", before.alias("start")), "shards")
    order = F.row_number().over(Window.partitionBy("shard", "part").orderBy("key", "file", "row"))
    return (sent.withColumn("order", order).join(broadcast_if_small(starts), ["shard", "part"])
            .select("document.*", "shard", (F.col("start") + F.col("order") - 1).alias("slot")))
