"""Exact order statistics that scale past one task per group.

Exact quartiles need the position of every value in its group's sorted
order.  Sorting whole groups in one task breaks when one group holds a large
share of the rows, so the work is split three ways:

1. rows are pre-aggregated to one row per distinct ``(group, value)`` with its
   multiplicity (map-side combine, so a hot value costs one row);
2. those rows are range-partitioned on ``(group, value)``, which cuts a large
   group across many tasks, and the result is checkpointed so that the
   sampled range bounds can never change under a recomputation;
3. running counts are taken inside each ``(range partition, group)`` slice,
   and each slice is offset by the total of the slices before it, a table
   with one row per slice.

The result gives every distinct value the span ``[lo, hi)`` of 0-based
positions it occupies, from which any quantile or rank is one more
aggregate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ensure_checkpoint_dir, range_partition

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

_C, _LO, _HI, _N, _PART = "_count", "_lo", "_hi", "_n", "_part"


def value_counts(df: DataFrame, group_cols: Sequence[str], value: str, weight: str | None = None) -> DataFrame:
    """One row per distinct ``(group..., value)`` with its multiplicity; null and NaN values are skipped.

    With ``weight`` the input is already counted: each row stands for
    ``weight`` rows with that value.
    """
    keep = F.col(value).isNotNull()
    if isinstance(df.schema[value].dataType, (T.FloatType, T.DoubleType)):
        keep = keep & ~F.isnan(F.col(value))
    size = F.sum(weight).cast("bigint") if weight else F.count(F.lit(1))
    return (df.where(keep)
            .groupBy(*group_cols, value)
            .agg(size.alias(_C)))


def positioned_counts(counts: DataFrame, group_cols: Sequence[str], value: str,
                      partitions: int | None = None) -> DataFrame:
    """Attach to each distinct value its span ``[_lo, _hi)`` of positions and the group size ``_n``.

    ``counts`` comes from :func:`value_counts`.  Group keys must not be null.
    """
    ensure_checkpoint_dir(counts.sparkSession)
    g = list(group_cols)
    ranged = (range_partition(counts, [*g, value], partitions)
              .withColumn(_PART, F.spark_partition_id())
              .checkpoint(eager=True))
    slice_w = (Window.partitionBy(_PART, *g).orderBy(value)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.withColumn("_run", F.sum(_C).over(slice_w))
    slices = ranged.groupBy(_PART, *g).agg(F.sum(_C).alias("_slice"))
    # One row per (range partition, group): at most partitions + groups rows.
    before_w = (Window.partitionBy(*g).orderBy(_PART)
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    offsets = slices.select(
        _PART, *g,
        (F.sum("_slice").over(before_w) - F.col("_slice")).alias("_offset"),
        F.sum("_slice").over(Window.partitionBy(*g)).alias(_N))
    joined = local.join(offsets, [_PART, *g])
    hi = F.col("_offset") + F.col("_run")
    return joined.select(*g, value, _C, (hi - F.col(_C)).alias(_LO), hi.alias(_HI), _N)


def _value_at(index: Column, value: str) -> Column:
    return F.max(F.when((F.col(_LO) <= index) & (index < F.col(_HI)), F.col(value)))


def quantiles_from_positions(positioned: DataFrame, group_cols: Sequence[str], value: str,
                             probs: Mapping[str, float]) -> DataFrame:
    """Linearly interpolated quantiles: the value at position ``p * (n - 1)``."""
    g = list(group_cols)
    n = F.col(_N).cast("double")
    aggs = [F.max(_N).alias("n")]
    for name, p in probs.items():
        pos = (n - F.lit(1.0)) * F.lit(float(p))
        aggs.append(_value_at(F.floor(pos), value).cast("double").alias(f"{name}__lo"))
        aggs.append(_value_at(F.ceil(pos), value).cast("double").alias(f"{name}__hi"))
    agg = positioned.groupBy(*g).agg(*aggs)
    cols = [*g, "n"]
    for name, p in probs.items():
        pos = (F.col("n").cast("double") - F.lit(1.0)) * F.lit(float(p))
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"{name}__lo"), F.col(f"{name}__hi")
        cols.append((lo + frac * (hi - lo)).alias(name))
    return agg.select(*cols)


def exact_quantiles(df: DataFrame, value: str, probs: Mapping[str, float] = QUARTILES,
                    group_cols: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group; nulls are ignored.

    Returns the group columns, ``n`` (non-null values) and one column per
    entry of ``probs``.  Groups without values are absent.  ``weight`` names
    a count column when rows are pre-aggregated.
    """
    counts = value_counts(df, group_cols, value, weight)
    positioned = positioned_counts(counts, group_cols, value)
    return quantiles_from_positions(positioned, group_cols, value, probs)


def box_statistics(df: DataFrame, value: str, group_cols: Sequence[str] = (),
                   weight: str | None = None) -> DataFrame:
    """Quartiles, whiskers at 1.5 IQR and the outlier count of ``value`` per group.

    The lower whisker is the smallest value at or above ``q1 - 1.5 * iqr``,
    the upper whisker the largest at or below ``q3 + 1.5 * iqr``; outliers
    are the rows outside those fences.  Nulls are ignored; ``weight`` names
    a count column when rows are pre-aggregated.
    """
    g = list(group_cols)
    counts = value_counts(df, g, value, weight)
    positioned = positioned_counts(counts, g, value)
    quart = quantiles_from_positions(positioned, g, value, QUARTILES)
    iqr = F.col("q3") - F.col("q1")
    fences = quart.select(*g, "n", "q1", "median", "q3",
                          (F.col("q1") - F.lit(1.5) * iqr).alias("_low_fence"),
                          (F.col("q3") + F.lit(1.5) * iqr).alias("_high_fence"))
    v = F.col(value).cast("double")
    if g:
        joined = positioned.select(*g, value, _C).join(fences, g)
    else:
        one = fences.select(F.struct(*fences.columns).alias("s")).scalar()
        joined = positioned.select(value, _C, *[one[c].alias(c) for c in fences.columns])
    outside = (v < F.col("_low_fence")) | (v > F.col("_high_fence"))
    known = ["n", "q1", "median", "q3"]
    # Without groups one row comes back even for a column without values.
    grouped = joined.groupBy(*g, *known) if g else joined.select(*known, value, _C, "_low_fence", "_high_fence").groupBy()
    whole = [] if g else [F.coalesce(F.max("n"), F.lit(0)).cast("bigint").alias("n"), *[F.max(c).alias(c) for c in known[1:]]]
    return (grouped
            .agg(*whole, F.min(F.when(v >= F.col("_low_fence"), v)).alias("lower_whisker"),
                 F.max(F.when(v <= F.col("_high_fence"), v)).alias("upper_whisker"),
                 F.coalesce(F.sum(F.when(outside, F.col(_C)).otherwise(F.lit(0))), F.lit(0)).cast("bigint").alias("outliers")))
