"""Tables that are replaced as a whole or part by part, with a commit log.

A writer first writes all its files under ``snapshots/<id>`` and then adds one
small JSON file to ``_log``, which names the files of one or more parts of a
version.  A version counts once all its parts are logged; of several, readers
take the one finished last.  So a job stopped at any point leaves the table as
it was, and a rerun can go on with the parts still missing.  A table that isn't
cut into parts has one.  One writer per table at a time is assumed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: ``part`` is null in the entry that opens a version; an empty path marks a part without rows.
LOG = "version string, note string, parts int, part int, path string, written string"


def new_id() -> str:
    """Later ids sort after earlier ones."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def new_path() -> str:
    """Where the next snapshot of a table goes, relative to the table."""
    return f"snapshots/{new_id()}"


def full_path(table: str, path: str) -> str:
    return f"{table.rstrip('/')}/{path}"


def log(spark: SparkSession, table: str) -> DataFrame:
    """All commits of ``table``, none if it doesn't exist."""
    try:
        return spark.read.schema(LOG).json(full_path(table, "_log"))
    except AnalysisException as missing:
        if "PATH_NOT_FOUND" not in str(missing):
            raise
        return spark.createDataFrame([], LOG)


def commit(spark: SparkSession, table: str, paths: dict[int | None, str], parts: int = 1, version: str | None = None, note: str = "") -> None:
    """Log where these parts are, all at once."""
    version, now = version or new_id(), new_id()
    rows = [(version, note, parts, part, path, now) for part, path in paths.items()]
    spark.createDataFrame(rows, LOG).coalesce(1).write.mode("append").json(full_path(table, "_log"))


def publish(df: DataFrame, table: str, note: str = "") -> None:
    """Replace the whole table."""
    path = new_path()
    df.write.parquet(full_path(table, path))
    commit(df.sparkSession, table, {0: path}, note=note)


def current(spark: SparkSession, table: str) -> dict[int, str] | None:
    """Where each part of the newest complete version is, or None; as many entries as parts."""
    entries = log(spark, table)
    newest = (entries.groupBy("version", "parts").agg(F.countDistinct("part").alias("logged"), F.max("written").alias("finished"))
              .where("logged = parts").orderBy(F.desc("finished")).first())
    if newest is None:
        return None
    return {r["part"]: r["path"] for r in entries.where((F.col("version") == newest["version"]) & F.col("part").isNotNull()).collect()}


def current_path(spark: SparkSession, table: str) -> str | None:
    """The folder that holds the newest version of a table with one part."""
    paths = current(spark, table)
    return full_path(table, paths[0]) if paths else None


def read_current(spark: SparkSession, table: str) -> DataFrame:
    paths = current(spark, table)
    if paths is None:
        raise FileNotFoundError(f"nothing committed in {table}")
    filled = [full_path(table, path) for path in paths.values() if path]
    if not filled:
        raise FileNotFoundError(f"the newest version of {table} has no rows")
    return spark.read.parquet(*filled)


def unfinished(spark: SparkSession, table: str, job: str) -> tuple[str, str, int, set[int]] | None:
    """(version, note, parts, parts already logged) of the last version whose note starts with ``job``, unless it is complete."""
    last = (log(spark, table).where(F.col("note").startswith(job)).groupBy("version", "note", "parts").agg(F.collect_set("part").alias("done"))
            .orderBy(F.desc("version")).first())
    if last is None or len(last["done"]) == last["parts"]:
        return None
    return last["version"], last["note"], last["parts"], set(last["done"])
