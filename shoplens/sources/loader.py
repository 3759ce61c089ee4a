"""Loading the raw marketplace export into clean tables.

Each table is read under its declared schema (Parquet or headed CSV),
missing-value tokens in text become nulls, and the nine tables are written
to a fresh run folder.  Only when all nine are written is the run committed
in the output's log, so readers never see a half-loaded catalog; a failed
run removes its own folder and fails.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import is_text, token_to_null
from . import snapshots
from .catalog import read_table
from .schemas import CATALOG_TABLES


def normalize_strings(df: DataFrame, missing_as: str | None = None) -> DataFrame:
    """Missing-value tokens in text columns become null; with ``missing_as``
    every text null then becomes that marker.  Other columns are untouched."""
    cols = []
    for f in df.schema.fields:
        if is_text(f.dataType):
            c = token_to_null(F.col(f.name))
            if missing_as is not None:
                c = F.coalesce(c, F.lit(missing_as))
            cols.append(c.alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def _delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created (through the Hadoop file system of the path)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def load_catalog(spark: SparkSession, root: str, out: str, fmt: str = "parquet",
                 names=CATALOG_TABLES, attempts: int = 3, wait_seconds: float = 1.0) -> DataFrame:
    """Load, clean and write the catalog; return (table_name, row_count, column_count).

    A table whose read or write fails is retried, up to ``attempts`` tries
    in all, waiting ``wait_seconds`` then twice as long.  If a table still
    fails, nothing is committed and the error is raised.
    """
    path = snapshots.new_path()
    stage = snapshots.full_path(out, path)
    try:
        for name in names:
            target = f"{stage}/{name}"
            for attempt in range(attempts):
                try:
                    normalize_strings(read_table(spark, root, name, fmt)).write.mode("overwrite").parquet(target)
                    break
                except Exception:
                    if attempt == attempts - 1:
                        raise
                    time.sleep(wait_seconds * (2 ** attempt))
        snapshots.commit(spark, out, {0: path}, note="load_catalog")
    except Exception:
        _delete_own(spark, stage)
        raise
    return catalog_report(spark, out, names)


def read_loaded(spark: SparkSession, out: str, name: str) -> DataFrame:
    """One table of the newest committed load."""
    load = snapshots.current_path(spark, out)
    if load is None:
        raise FileNotFoundError(f"no committed load in {out}")
    return spark.read.parquet(f"{load}/{name}")


def catalog_report(spark: SparkSession, out: str, names=CATALOG_TABLES) -> DataFrame:
    parts = []
    for name in names:
        df = read_loaded(spark, out, name)
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).cast("int").alias("column_count")))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report
