"""Reading corpus tables, staging intermediate tables, and drawing labelled rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import work_dir

#: Characters of text that a Python worker turns into arrays at a time.
BATCH_CHARS = 500_000


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def staged(df: DataFrame, purpose: str, file_rows: int = 0) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Later steps then start from files that outlive a lost executor, and Spark
    plans them with the table's true size.  ``file_rows`` is the most rows that
    a file may have, if not 0.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.option("maxRecordsPerFile", file_rows).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_place(df: DataFrame) -> DataFrame:
    """Add ``file`` and ``row``, which sort the rows of a table read from files as they were written.

    Spark deals files out by size, so the rows of a sorted table come back in
    another order.  ``file`` has the numbers that Spark gives its files, padded
    because they outgrow their digits; other files go by name.
    """
    name = F.col("_metadata.file_name")
    number = lambda pattern: F.lpad(F.regexp_extract(name, pattern, 1), 10, "0")
    written = F.concat_ws("-", number(r"^part-(\d+)-"), number(r"-c(\d+)\."))
    return df.select("*", F.when(name.rlike(r"^part-\d+-"), written).otherwise(name).alias("file"), F.col("_metadata.row_index").alias("row"))


#: Components from here on have no whole numbers whose products surely fit 64 bits.
LARGEST = 1 << 16


def whole_numbers(vector: Column, scale: int) -> Column:
    """Every component times ``scale``, rounded down, as an array of int.

    Null if the vector is null or empty, or has a component that is null, not
    finite, or ``LARGEST`` or more in size.
    """
    fits = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST)) & (F.size(vector) > 0)
    return F.when(fits, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int")))


def matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """A column of equally long arrays without nulls, one row each."""
    vectors = batch.column(column)
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def id_bucket(doc_id: Column, buckets: int) -> Column:
    """The CRC-32 of the id's decimal digits, modulo ``buckets``; -1 for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % buckets, F.lit(-1))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_label: int) -> tuple[list[str], list, dict]:
    """A bounded sample of labelled texts for fitting a classifier: texts, their labels, rows per label.

    ``labels`` has doc_id and ``label``.  About ``per_label`` rows of every
    label value are drawn by a hash of their id, the same ones in the same mixed order on every run;
    of these few rows the ids are broadcast to find their texts.  Exact copies
    count once, and rows without id, label or text not at all.
    """
    labels = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).alias("sample_label"))
    counts = dict(map(tuple, labels.groupBy("sample_label").count().collect()))
    share = F.lit(0.0)
    for value, count in counts.items():
        share = F.when(F.col("sample_label") == value, min(1.0, per_label / count)).otherwise(share)
    draw = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000)) / 1_000_000
    texts = (docs.select("doc_id", F.col("text").alias("sample_text")).where("length(sample_text) > 0")
             .join(F.broadcast(labels.where(draw < share)), "doc_id").select("sample_text", "sample_label").distinct())
    rows = sorted(map(tuple, texts.collect()), key=lambda row: (xxhash.xxh64_intdigest(row[0]), row))
    return [text for text, _ in rows], [value for _, value in rows], counts


def in_batches(texts: Iterable[str | None], limit: int = BATCH_CHARS) -> Iterator[list[str]]:
    """Lists of neighbouring texts (null as empty) of about ``limit`` characters or one text."""
    batch, size = [], 0
    for text in texts:
        text = text or ""
        if batch and size + len(text) > limit:
            yield batch
            batch, size = [], 0
        batch.append(text)
        size += len(text) + 1
    if batch:
        yield batch


def text_hash(text: str) -> Column:
    """With the doc_id, names a row even where a doc_id has several texts."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def keep_rows(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose (doc_id, text_hash) has ``kept`` in ``verdicts``, each once.

    All columns of ``docs`` stay.  Rows that repeat doc_id and text count as
    one document.
    """
    seen = staged(verdicts.groupBy("doc_id", "text_hash").agg(F.max("kept").alias("kept"), F.count("*").alias("times"))
                  .where("not kept or times > 1"), "verdicts")
    seen = seen.select(F.col("doc_id").alias("seen_id"), F.col("text_hash").alias("seen_hash"), "kept")
    same = docs["doc_id"].eqNullSafe(seen["seen_id"]) & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == seen["seen_hash"])
    once = docs.join(seen, same, "left_anti")
    repeated = seen.where("kept")
    if repeated.isEmpty():
        return once
    return once.unionByName(docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def calibrated(values: np.ndarray, labels: np.ndarray, weights: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """(slope, offset) of a logistic curve from ``values`` to the probability of label 1.

    Newton steps with a weak pull of the slope towards 0, so that perfectly
    separated labels give a steep but finite curve.
    """
    mean, spread = values.mean(), values.std() or 1.0
    inputs = np.stack([(values - mean) / spread, np.ones(len(values))], axis=1)
    weights = weights / weights.sum() * len(values)
    found, pull = np.zeros(2), np.diag([1e-2, 1e-6]) * len(values) ** 0.5
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ found, -30, 30)))
        slope = inputs.T @ (weights * (labels - chance)) - pull @ found
        curve = (inputs * (weights * chance * (1 - chance))[:, None]).T @ inputs + pull
        step = np.linalg.solve(curve, slope)
        found = found + np.clip(step, -2, 2)
    return found[0] / spread, found[1] - found[0] * mean / spread


def label_weights(labels: np.ndarray, counts: dict) -> np.ndarray:
    """Weights that give sampled rows the label shares of the whole table."""
    return np.array([counts[label] / max(1, (labels == label).sum()) for label in labels.tolist()], float)
