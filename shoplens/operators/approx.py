"""Bounded-memory estimates for very large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, column: str, alias: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct non-null values: one row."""
    return df.agg(F.approx_count_distinct(column, rsd).alias(alias))


def heavy_hitters(df: DataFrame, column: str, threshold: float = 0.01) -> DataFrame:
    """Values holding more than ``threshold`` of the non-null rows, with their counts.

    Candidates come from Spark's frequent-items sketch, run at half the
    threshold for margin: it keeps at most 2/threshold counters per task and
    returns every value above that support (plus some that are not).  A
    second pass counts only those candidates, so the reported counts are
    exact and nothing below the threshold is reported.
    """
    values = df.select(F.col(column).cast("string").alias("value")).where(F.col("value").isNotNull())
    total = values.count()
    candidates = values.freqItems(["value"], support=threshold / 2).first()[0] or []
    if not candidates or total == 0:
        return values.sparkSession.createDataFrame([], "value string, count_estimate bigint")
    counted = (values.where(F.col("value").isin(*candidates)).groupBy("value")
               .agg(F.count(F.lit(1)).alias("count_estimate")))
    return counted.where(F.col("count_estimate") > F.lit(threshold * total)).orderBy(F.desc("count_estimate"))


def approx_quantiles(df: DataFrame, value: str, group_cols, accuracy: int = 10000) -> DataFrame:
    """Group size and approximate quartiles (values of the column, rank error ~ n/accuracy)."""
    q = F.percentile_approx(F.col(value).cast("double"), [0.25, 0.5, 0.75], accuracy)
    return (df.where(F.col(value).isNotNull()).groupBy(*group_cols)
            .agg(F.count(F.lit(1)).alias("items"), q.alias("_q"))
            .select(*group_cols, "items", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3")))
