"""Jobs over a corpus folder: ``(spark, root) -> DataFrame``, each over its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from . import (byte_pairs, exact_dedup, hard_negatives, language, mixing, neighbours, quality, secrets, sharding, simhash, toxicity,
               url_filter, vector_codes)
from .common import id_bucket, read, staged, whole_numbers

VOCABULARY = "byte_bpe_50k.json"


def vocabulary_file(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode_documents(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    coded = byte_pairs.encoded(spark, F.col("text"), vocabulary or vocabulary_file())
    return read(spark, root, "documents").select("doc_id", coded.alias("coded")).select(
        "doc_id", "coded.n_tokens", "coded.ids_sha256", "coded.decoded_sha256")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its group of near copies."""
    found = simhash.near_duplicates(read(spark, root, "documents"), shingle_words=4, max_bits=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))).drop("text_hash")


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays of those with the same text."""
    return exact_dedup.exact_duplicates(read(spark, root, "documents")).drop("text_hash")


#: Weights of the sources in order of their names, repeating, and how each class's weight moves over a run:
#: strong sources fade, the others come in later.
SOURCE_WEIGHTS = [(5.0, [1.5, 1.0, 0.5]), (2.0, [1.0, 1.0, 1.0]), (1.0, [0.5, 1.0, 1.5])]


def source_weights(docs: DataFrame) -> DataFrame:
    """(source, weight, schedule) for every source of ``docs``, null last."""
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    table = F.array(*[F.struct(F.lit(w).alias("weight"), F.array(*map(F.lit, s)).alias("schedule")) for w, s in SOURCE_WEIGHTS])
    chosen = docs.select("source").distinct().withColumn("of", F.get(table, (number % len(SOURCE_WEIGHTS)).cast("int")))
    return chosen.select("source", "of.weight", "of.schedule")


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document a run over one and a half times the corpus takes, and when first."""
    docs = read(spark, root, "documents")
    plan = mixing.mix(docs, source_weights(docs), share=1.5, most=2).where("copy = 0")
    return plan.select("doc_id", "size", "source_size", "target", "taken", "position")


def secrets_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the plain patterns, and all spans."""
    found = read(spark, root, "documents").select("doc_id", secrets.secrets(F.col("text")).alias("found"))
    count = lambda kind: F.regexp_count("found.base", F.lit(kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2("found.base", 256).alias("base_sha256"), F.col("found.all").alias("spans"))


#: Host and path of addresses that are settled by hand.
PAGE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page may be used, by rule or by its host's links."""
    return url_filter.judge(read(spark, root, "pages"), PAGE_RULES)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read(spark, root, "documents")
    held_out = id_bucket(F.col("doc_id"), 4) == 2
    model = language.fit(docs, docs.where(~held_out).select("doc_id", "lang"))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language(spark, F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score", "found.ambiguous")


def toxicity_model(spark: SparkSession, docs: DataFrame, root: str) -> toxicity.Field:
    """Learned from the labels of four fifths of the documents."""
    return toxicity.fit(docs, read(spark, root, "labels").where(id_bucket(F.col("doc_id"), 5) != 0))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """How toxic every document is, and its offending spans."""
    docs = read(spark, root, "documents")
    found = toxicity.toxicity(spark, F.col("text"), toxicity_model(spark, docs, root))
    scored = docs.select("doc_id", (id_bucket(F.col("doc_id"), 5) == 0).alias("held_out"), found.alias("found"))
    return scored.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.spans")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """How good every document is, learned from the labels of three quarters of them."""
    docs = read(spark, root, "documents")
    held_out = id_bucket(F.col("doc_id"), 4) == 2
    model = quality.fit(docs, read(spark, root, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality(spark, F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth vector."""
    vectors = read(spark, root, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    queries = vectors.where("vec_id % 20 = 0").withColumnRenamed("vec_id", "query_id")
    return neighbours.nearest(vectors, queries, count=20)


def shuffle_documents(spark: SparkSession, root: str, shards: int = 16) -> DataFrame:
    """The shard of every document in a uniform shuffle, its place there, its size and a checksum of its text."""
    dealt = sharding.shuffled(read(spark, root, "documents").select("doc_id", "text"), shards)
    text = F.coalesce("text", F.lit(""))
    return dealt.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def mine_hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every hundredth vector, after every seventh label was moved on by one as noise."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read(spark, root, "embeddings").select("vec_id", label.alias("label"), whole_numbers(F.col("embedding"), 256).alias("vector"))
    return hard_negatives.hard_negatives(rows, F.col("vec_id") % 100 == 0)


def vector_code_table(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's code, its error and that of all vectors with its label, and a digest of the codebooks."""
    vectors = read(spark, root, "embeddings").select("vec_id", "label", F.col("embedding").alias("vector"))
    books = vector_codes.fit(vectors)
    codes = staged(vectors.select("vec_id", "label", vector_codes.coded(F.col("vector"), books).alias("of")), "vector-codes")
    codes = codes.select("vec_id", "label", "of.code", "of.error").where("code is not null")
    errors = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(errors, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256"))
