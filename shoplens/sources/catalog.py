"""Reading the marketplace catalog.

Every table is read lazily with its declared schema, so scans prune columns
and push filters down to the files.  A catalog is a plain dict of table name
to DataFrame.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from . import snapshots
from .schemas import CATALOG_TABLES, TABLE_SCHEMAS


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(root, f"{name}.{fmt}")


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one catalog table under its declared schema.

    ``root`` holds one Parquet file or folder (or CSV file) per table, or is
    the output folder of ``load_catalog``, whose newest load is read.
    """
    schema = TABLE_SCHEMAS[name]
    if fmt == "parquet":
        try:
            return spark.read.schema(schema).parquet(table_path(root, name, fmt))
        except AnalysisException as missing:
            load = snapshots.current_path(spark, root) if "PATH_NOT_FOUND" in str(missing) else None
            if load is None:
                raise
            return spark.read.schema(schema).parquet(f"{load}/{name}")
    if fmt == "csv":
        from .csv import read_csv_table
        return read_csv_table(spark, table_path(root, name, fmt), schema)
    raise ValueError(f"unsupported format: {fmt}")


def read_catalog(spark: SparkSession, root: str, names=CATALOG_TABLES,
                 fmt: str = "parquet") -> dict[str, DataFrame]:
    """The named tables of ``root`` as lazy DataFrames."""
    return {name: read_table(spark, root, name, fmt) for name in names}
