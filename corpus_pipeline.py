"""Turns a raw corpus into token ids in training order.

Every stage takes ``(spark, docs, sf_dir)``: the documents that its predecessor
kept, and the folder of the corpus tables for what else it needs.  All stages
but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import byte_pairs, exact_dedup, mixing, simhash, toxicity
from shoplens.llm.common import keep_rows, read, staged, with_place
from shoplens.llm.queries import source_weights, toxicity_model, vocabulary_file


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity of 0.5 or more go."""
    found = toxicity.toxicity(spark, F.col("text"), toxicity_model(spark, docs, sf_dir))
    return docs.where(found["score"] < 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with the same text, the one with the largest doc_id stays."""
    return keep_rows(docs, exact_dedup.exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by near-equal fingerprints, the one with the smallest doc_id stays."""
    found = simhash.near_duplicates(docs, shingle_words=4, max_bits=4)
    return keep_rows(docs, found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's target asks for, in the order of a training run."""
    return mixing.in_training_order(docs, mixing.mix(docs, source_weights(docs), share=1.5, most=2))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, in the order in which the files of ``docs`` were written.

    ``file`` and ``row`` give that order, since reading files doesn't keep it.
    """
    docs = with_place(docs.select("doc_id", "source", "text"))
    # Sorted before encoding: drawing the ranges reads the rows once more, and would encode them twice.
    docs = docs.repartitionByRange("file", "row").sortWithinPartitions("file", "row")
    coded = byte_pairs.encoded(spark, F.col("text"), vocabulary_file())
    return docs.select("doc_id", "source", coded.alias("coded"), "file", "row").select("doc_id", "source", "coded.*", "file", "row")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each written as Parquet and read by the next.

    The rows are sorted by ``file`` and ``row``, which is the training order.
    """
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs.orderBy("file", "row")
