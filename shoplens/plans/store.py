"""Stored recommendation tables, kept in person buckets and merged in place.

A merge rewrites only the buckets that hold a rescored person and points the
new version at the unchanged files of all others.  The new version appears with
one commit, so readers see each person's rows whole, old or new.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.recommend import merge_recommendations
from ..sources import snapshots

DEFAULT_BUCKETS = 16


def person_bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("customer_unique_id"), F.lit(buckets)).cast("int")


def _write(rows: DataFrame, table: str, buckets: int) -> dict[int, str]:
    """Write all buckets in one job: where each is, "" if it has no rows."""
    spark, path = rows.sparkSession, snapshots.new_path()
    target = snapshots.full_path(table, path)
    rows.withColumn("_bucket", person_bucket(buckets)).write.partitionBy("_bucket").parquet(target)
    filled = {r[0] for r in spark.read.parquet(target).select("_bucket").distinct().collect()}
    return {b: f"{path}/_bucket={b}" if b in filled else "" for b in range(buckets)}


def write_recommendations(recs: DataFrame, table: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Replace the stored recommendations with ``recs``."""
    snapshots.commit(recs.sparkSession, table, _write(recs, table, buckets), buckets, note="replace")


def read_recommendations(spark: SparkSession, table: str) -> DataFrame:
    return snapshots.read_current(spark, table)


def upsert_recommendations(spark: SparkSession, table: str, batch: DataFrame) -> None:
    """Merge ``batch`` into the stored table: each rescored person's rows are
    replaced, everyone else's kept.  Only buckets holding a rescored person
    are rewritten; re-running the same batch gives the same table."""
    paths = snapshots.current(spark, table)
    if paths is None:
        raise FileNotFoundError(f"no stored recommendations in {table}")
    batch = batch.checkpoint()  # used three times
    # At most one value per bucket.
    touched = {r[0] for r in batch.select(person_bucket(len(paths))).distinct().collect()}
    filled = [snapshots.full_path(table, paths[b]) for b in touched if paths[b]]
    stored = spark.read.parquet(*filled) if filled else spark.createDataFrame([], batch.schema)
    rewritten = _write(merge_recommendations(stored.select(*batch.columns), batch), table, len(paths)) if touched else {}
    snapshots.commit(spark, table, {b: rewritten[b] if b in touched else path for b, path in paths.items()}, len(paths), note="merge")
