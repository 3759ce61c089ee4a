"""Near-duplicate documents by 64-bit similarity fingerprints.

Every distinct fingerprint carries its Hamming distances to fixed reference
fingerprints (pivots), computed once.  By the triangle inequality, two fingerprints
whose distances to some pivot differ by more than the limit are too far apart,
so the largest coordinate difference discards most pairs and only the
survivors are compared bit by bit.

Pairs come from blocks of bits instead of from a comparison of everything:
with ``limit + 2`` blocks, two fingerprints within the limit agree in at least
two whole blocks.  Fingerprints that share two blocks meet in one task, sorted,
as a stream; tasks report each found group as links to one member, never all
its pairs.  Where very many share two blocks, they must also share one of
``limit + 1`` parts of the other bits, so the work for each fingerprint grows
slowly with the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import staged, text_hash
from .components import connected_components

PIVOTS = 16
#: The columns that hold a fingerprint's distances to the pivots, eight in each.
TABLE = [f"pivots_{k}" for k in range(PIVOTS // 8)]
#: Fingerprints of one key that are compared in one task; larger groups are narrowed, then split.
GROUP_ROWS = 8192


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """The 64-bit fingerprint of a text column, as a long; null counts as empty.

    Words are runs without ASCII white space, with A-Z in lower case.  A bit is
    set if it is set in over half the XXH64 hashes (seed 42) of the text's
    shingles, repeats included.  A text of fewer words is one shingle; a text
    without words has fingerprint 0.
    """
    @F.pandas_udf("long")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint_of(t or "", shingle_words) for t in texts], dtype="int64")

    return run(text)


def fingerprint_of(text: str, shingle_words: int, step: int = 100_000) -> int:
    words = text.encode("utf-8").lower().split()  # of bytes: touches ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    width = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[:-1]))[:len(words) - width + 1].tolist()
    stops = (ends[width - 1:] - 1).tolist()
    digest, total, counts = xxhash.xxh64_digest, len(starts), np.zeros(64, np.int64)
    for k in range(0, total, step):
        hashes = b"".join([digest(joined[a:b], 42) for a, b in zip(starts[k:k + step], stops[k:k + step])])
        counts += set_bits(np.frombuffer(hashes, np.uint8).reshape(-1, 8))
    bits = np.packbits(counts * 2 > total)
    return int.from_bytes(bits.tobytes(), "big", signed=True)


def set_bits(rows: np.ndarray) -> np.ndarray:
    """How many of the rows (8 bytes, most significant first) have each of the 64 bits set."""
    return np.unpackbits(rows, axis=1).sum(axis=0, dtype=np.int64)


def pivots(count: int = PIVOTS) -> np.ndarray:
    """The reference fingerprints: XXH64 hashes of their numbers."""
    return np.array([xxhash.xxh64_intdigest(str(i), 42) for i in range(count)], np.uint64)


def pivot_table(prints: Column) -> list[Column]:
    """The columns ``TABLE``: the Hamming distances to all pivots, one byte each."""
    distance = [F.bit_count(prints.bitwiseXOR(F.lit(int(p)).cast("long"))).cast("long") for p in pivots().view(np.int64)]
    packed = lambda eight: reduce(Column.bitwiseOR, [F.shiftleft(d, 8 * k) for k, d in enumerate(eight)])
    return [packed(distance[8 * n:8 * n + 8]).alias(name) for n, name in enumerate(TABLE)]


def distances(rows: pd.DataFrame) -> np.ndarray:
    """One line of distances for each row, from its columns ``TABLE``."""
    return np.ascontiguousarray(rows[TABLE].to_numpy(np.int64)).view(np.int8)


def cut(bits: list[int], parts: int) -> list[int]:
    """Masks that cut the given bit numbers into ``parts`` runs of nearly equal length."""
    edges = [len(bits) * k // parts for k in range(parts + 1)]
    return [sum(1 << b for b in bits[edges[k]:edges[k + 1]]) for k in range(parts)]


def masked(prints: Column, mask: int) -> Column:
    return prints.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long"))


def block_pairs(max_bits: int) -> list[int]:
    """Masks of every choice of two of ``max_bits + 2`` blocks of bits."""
    return [a | b for a, b in combinations(cut(list(range(64)), max_bits + 2), 2)]


def block_keys(prints: Column, max_bits: int) -> Column:
    """For each of the :func:`block_pairs`, its number and the fingerprint's bits there."""
    return F.array(*[F.struct(F.lit(n).cast("short").alias("pair"), masked(prints, mask).alias("bits"))
                     for n, mask in enumerate(block_pairs(max_bits))])


def narrower_keys(prints: Column, pair: Column, max_bits: int) -> Column:
    """The bits outside block pair number ``pair`` in ``max_bits + 1`` parts; near fingerprints agree in one of them."""
    keys = None
    for n, mask in enumerate(block_pairs(max_bits)):
        others = cut([b for b in range(64) if not mask >> b & 1], max_bits + 1)
        own = F.array(*[F.struct(F.lit(k).cast("short").alias("third"), masked(prints, m).alias("more")) for k, m in enumerate(others)])
        keys = F.when(pair == n, own) if keys is None else keys.when(pair == n, own)
    return keys


def near(prints: np.ndarray, table: np.ndarray, one: int, rest: np.ndarray, max_bits: int) -> np.ndarray:
    """Those of ``rest`` (row numbers) within ``max_bits`` of row ``one``."""
    apart = np.abs(table[rest] - table[one]).max(axis=1)
    rest = rest[apart <= max_bits]
    return rest[np.bitwise_count(prints[rest] ^ prints[one]) <= max_bits]


def links_in_group(prints: np.ndarray, table: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links (row numbers) that connect every component of a group.

    A row already reached needs no second link, so each row is compared only
    with those not reached yet.
    """
    links, left = [], np.arange(len(prints))
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            one = queue.pop()
            found = near(prints, table, one, left, max_bits)
            links += [(one, other) for other in found]
            queue += found.tolist()
            left = np.setdiff1d(left, found, assume_unique=True)
    return links


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` of each other.

    ``prints`` has one long column, ``fingerprint``, without repeats.
    """
    own = ["fingerprint", *TABLE]
    prints = prints.select("fingerprint", *pivot_table(F.col("fingerprint")))
    keyed = prints.select(*own, F.explode(block_keys(F.col("fingerprint"), max_bits)).alias("key")).select(*own, "key.*")
    large = staged(keyed.groupBy("pair", "bits").count().where(F.col("count") > GROUP_ROWS).drop("count"), "simhash")
    more = F.explode(narrower_keys(F.col("fingerprint"), F.col("pair"), max_bits)).alias("key")
    narrowed = keyed.join(large, ["pair", "bits"]).select(*own, "pair", "bits", more).select(*own, "pair", "bits", "key.*")
    narrow = ["pair", "bits", "third", "more"]
    # What still has very many fingerprints is dealt out in parts, and every two parts meet once.
    split = staged(narrowed.groupBy(*narrow).count().where(F.col("count") > GROUP_ROWS)
                   .select(*narrow, F.ceil(2 * F.col("count") / GROUP_ROWS).cast("int").alias("parts")), "simhash")
    few = keyed.join(large, ["pair", "bits"], "left_anti").selectExpr(*own, "pair", "bits", "-1S as third", "0L as more")
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    other = F.sequence(F.lit(0), F.col("parts") - 1)
    dealt = (few.unionByName(narrowed).join(split, narrow, "left")
             .withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn("part", part)
             .withColumn("other", F.explode(F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(other)))
             .select(*own, *narrow, F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")))
    key = [*narrow, "low", "high"]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for batch in batches:
            batch = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
            changed = (batch[key].to_numpy()[1:] != batch[key].to_numpy()[:-1]).any(axis=1)
            starts = np.concatenate(([0], np.flatnonzero(changed) + 1))
            kept = batch.iloc[starts[-1]:]  # its group may go on
            yield group_links(batch.iloc[:starts[-1]], starts, max_bits)
        if kept is not None:
            yield group_links(kept, np.array([0, len(kept)]), max_bits)

    return dealt.repartition(*key).sortWithinPartitions(*key).mapInPandas(search, "a long, b long").distinct()


def group_links(rows: pd.DataFrame, edges: np.ndarray, max_bits: int) -> pd.DataFrame:
    """Links within each run of rows between two neighbouring ``edges``."""
    sizes = np.diff(edges)
    signed, table = rows["fingerprint"].to_numpy(), distances(rows)
    prints = signed.view(np.uint64)
    pairs = edges[:-1][sizes == 2]  # most groups: compared all at once
    pairs = pairs[np.abs(table[pairs] - table[pairs + 1]).max(axis=1) <= max_bits]
    pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= max_bits]
    found = [np.stack([signed[pairs], signed[pairs + 1]], axis=1)]
    for k in np.flatnonzero(sizes > 2):
        own = slice(edges[k], edges[k + 1])
        links = links_in_group(prints[own], table[own], max_bits)
        if links:
            found.append(signed[own][np.array(links)])
    return pd.DataFrame(np.concatenate(found), columns=["a", "b"])


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: doc_id, text_hash, fingerprint (long), component_id.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked, and ``component_id`` is the smallest doc_id that links lead to.
    Null and empty texts have fingerprint 0 and are linked like any other.
    Repeated rows stay; a null doc_id names no component unless nothing else
    is in it.
    """
    rows = staged(docs.select("doc_id", text_hash("text").alias("text_hash"),
                              fingerprint(F.col("text"), shingle_words).alias("fingerprint")), "simhash")
    groups = staged(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")), "simhash")
    links = staged(fingerprint_links(groups.select("fingerprint"), max_bits), "simhash")
    labels = connected_components(links)
    linked = groups.join(labels, F.col("fingerprint") == F.col("node"), "left")
    own = F.coalesce("component", "fingerprint")
    component = linked.groupBy(own.alias("component")).agg(F.min("first_id").alias("component_id"))
    # Fingerprints of a single document without links need no entry.
    named = (linked.where("copies > 1 or component is not null").withColumn("component", own)
             .join(component, "component").select("fingerprint", "component_id"))
    return (rows.join(staged(named, "simhash"), "fingerprint", "left")
            .select("doc_id", "text_hash", "fingerprint", F.coalesce("component_id", "doc_id").alias("component_id")))
