"""Exact duplicates of long documents, found by comparing lists of chunk identifiers.

Texts are cut where their own content says so (after five neighbouring letters
of a certain third of all letters), so equal passages give equal chunks wherever
they stand.  A chunk's
identifier is a hash.  Before lists of identifiers are compared, every distinct
chunk is sent once to the task of its identifier, which checks that no other
text has the same one; if any has, all identifiers get longer and are checked
again.  Equal lists then mean equal texts, and nothing but these short lists is
grouped and joined.

All of it is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import staged, text_hash

#: About a third of all letters: Latin ones whose code is divisible by 3, and ranges of Greek,
#: Cyrillic, Chinese and Korean ones.  Five in a row end a chunk.
CUT = "[" + "".join(f"\\x{{{code:x}}}" for code in range(0, 0x100, 3)) + r"\x{3b1}-\x{3b8}\x{430}-\x{43a}\x{4e00}-\x{6700}\x{ac00}-\x{ba00}]{5}"
#: Chunks have about 900 characters in European languages, at least 64 and at most 8,192.
CHUNKS = r"(?s).{64,8187}?(?:" + CUT + r"|\z)|.{1,8192}"


def chunks(text: Column) -> Column:
    """The text cut into chunks; joined they give the text again."""
    return F.regexp_extract_all(text, F.lit(CHUNKS), F.lit(0))


def identifier(chunk: Column, seed: int, bits: int) -> Column:
    """One hash of a chunk, of which ``bits`` bits count; an identifier has one for each of several seeds."""
    return F.shiftright(F.xxhash64(F.lit(seed), chunk), 64 - bits)


def all_distinct(text: DataFrame, hashes: int, bits: int) -> bool:
    """Whether no two different chunks of the column ``text`` share their identifier."""
    chunk = text.select(F.explode(chunks(F.col("text"))).alias("chunk"))
    names = [f"id{seed}" for seed in range(hashes)]
    keyed = chunk.select(*[identifier(F.col("chunk"), seed, bits).alias(n) for seed, n in enumerate(names)], "chunk")
    return keyed.distinct().groupBy(*names).count().where("count > 1").isEmpty()


def recipe(text: Column, hashes: int, bits: int) -> Column:
    """The text's chunk identifiers in order, as one list for each seed, laid end to end."""
    def hashed(seed: int) -> Column:
        return F.transform(chunks(text), lambda chunk: identifier(chunk, seed, bits))

    return F.flatten(F.array(*map(hashed, range(hashes))))


def exact_duplicates(docs: DataFrame, hashes: int = 2, bits: int = 64) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): keep_id, group_size, kept, text_sha256, text_hash.

    Texts are equal when they are identical; null counts as empty.  Of equal
    texts the row with the largest doc_id is kept.  Rows that repeat both
    doc_id and text are marked alike; a null doc_id is kept only if its group
    has no other.  ``hashes`` and ``bits`` set the length of identifiers at the
    start.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = docs.select("doc_id", text.alias("text"))
    while not all_distinct(texts, hashes, bits):
        hashes += 1
    rows = staged(texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"), text_hash("text").alias("text_hash"),
                               recipe(F.col("text"), hashes, bits).alias("recipe")), "exact-dedup")
    groups = staged(rows.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
                    .where("group_size > 1"), "exact-dedup")
    joined = rows.join(groups, "recipe", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return joined.select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                         F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256", "text_hash")
