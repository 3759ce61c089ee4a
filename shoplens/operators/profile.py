"""Table profiling: shape, nulls, numeric and text summaries, histograms,
box statistics, top values and previews, for any table.

Every summary is one or two aggregates over the table; wide tables are
turned into a long ``(column_name, value)`` form so that per-column work is
an ordinary grouped aggregate that Spark combines map-side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import (
    display_name, is_floating, is_missing, is_numeric, is_text, pct, present_value, quoted,
)
from .quantiles import QUARTILES, box_statistics, positioned_counts, quantiles_from_positions, value_counts


def _names_frame(spark: SparkSession, names: Sequence[str], column: str = "column_name") -> DataFrame:
    """A small DataFrame of the schema's column names (bounded by the schema width)."""
    schema = T.StructType([T.StructField(column, T.StringType(), False),
                           T.StructField("_ordinal", T.IntegerType(), False)])
    return spark.createDataFrame([(n, i) for i, n in enumerate(names)], schema)


def table_shape(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, columns and null cells (null, or NaN in floating columns) of one table."""
    nulls = " + ".join(f"count_if{is_missing(f.name, f.dataType)}" for f in df.schema.fields) or "0L"
    return df.agg(F.count(F.lit(1)).alias("row_count"), F.expr(nulls).alias("null_cells")).select(
        F.lit(table_name).alias("table_name"), "row_count",
        F.lit(len(df.columns)).cast("int").alias("column_count"), "null_cells")


def catalog_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row for each table, from one pass over it: table_name, row_count, column_count,
    bytes (logical size) and ``nulls``, the null count of every column."""
    parts = []
    for name, df in tables.items():
        nulls = ", ".join(f"count_if{is_missing(f.name, f.dataType)}" for f in df.schema.fields)
        parts.append(df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                            F.lit(len(df.columns)).cast("int").alias("column_count"), logical_bytes(df).alias("bytes"),
                            F.arrays_zip(F.lit(df.columns).alias("column_name"), F.expr(f"array({nulls})").alias("null_count")).alias("nulls")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def megabytes(size: Column) -> Column:
    return F.bround(size / F.lit(1024.0 * 1024.0), 2)


def null_profile(df: DataFrame) -> DataFrame:
    """Columns holding nulls (or NaN): null_count and null_pct, most nulls first."""
    if not df.columns:
        raise ValueError("table has no columns")
    return (null_profile_tables({"": df}).select("column_name", "null_count", "null_pct")
            .orderBy(F.desc("null_count"), F.asc("column_name")))


def null_profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The null profile of several tables at once, with each table's row count."""
    long = catalog_profile(tables).select("table_name", "row_count", F.inline("nulls")).where("null_count > 0")
    return long.select("table_name", "column_name", "null_count", pct(F.col("null_count"), F.col("row_count")).alias("null_pct"), "row_count")


def _long_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    types = {f.name: f.dataType for f in df.schema.fields}
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), present_value(c, types[c]).alias("value"))
                      for c in cols])
    return df.select(F.inline(pairs))


def describe_numeric(df: DataFrame, approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """Per integer or floating column: count, mean, sample stddev, min, quartiles, max.

    Values are the non-null, non-NaN ones.  Quartiles are exact and linearly
    interpolated, or with ``approx=True`` values of the column whose rank is
    within ``1/accuracy`` of the target, in bounded memory.
    """
    spark = df.sparkSession
    cols = [f.name for f in df.schema.fields if is_numeric(f.dataType)]
    out_schema = ("column_name string, count bigint, mean double, stddev double, min double, "
                  "q1 double, median double, q3 double, max double")
    if not cols:
        return spark.createDataFrame([], out_schema)
    long = _long_numeric(df, cols)
    stats = long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"), F.min("value").alias("min"), F.max("value").alias("max"))
    if approx:
        q = long.where(F.col("value").isNotNull()).groupBy("column_name").agg(
            F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"))
        q = q.select("column_name", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                     F.col("_q")[2].alias("q3"))
    else:
        counts = value_counts(long, ["column_name"], "value")
        q = quantiles_from_positions(positioned_counts(counts, ["column_name"], "value"),
                                     ["column_name"], "value", QUARTILES).drop("n")
    names = _names_frame(spark, cols)
    return (names.join(stats, "column_name", "left").join(q, "column_name", "left")
            .select("column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                    "mean", "stddev", "min", "q1", "median", "q3", "max", "_ordinal")
            .orderBy("_ordinal").drop("_ordinal"))


def _long_text(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])
    return df.select(F.inline(pairs))


def _top_by_column(value_counts_df: DataFrame) -> DataFrame:
    """From (column_name, value, n): count, distinct_count, top_value, top_count."""
    best = F.min(F.struct((-F.col("n")).alias("k"), F.col("value").alias("v")))
    return value_counts_df.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("count"), F.count(F.lit(1)).alias("distinct_count"),
        best.alias("_best")).select(
        "column_name", "count", "distinct_count", F.col("_best.v").alias("top_value"),
        (-F.col("_best.k")).cast("bigint").alias("top_count"))


def describe_categorical(df: DataFrame) -> DataFrame:
    """Per text column: non-null count, distinct values, most frequent value and its count.

    Values compare byte for byte; ties for the most frequent value go to the
    smallest value in binary order.
    """
    spark = df.sparkSession
    cols = [f.name for f in df.schema.fields if is_text(f.dataType)]
    out_schema = "column_name string, count bigint, distinct_count bigint, top_value string, top_count bigint"
    if not cols:
        return spark.createDataFrame([], out_schema)
    counted = (_long_text(df, cols).where(F.col("value").isNotNull())
               .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    top = _top_by_column(counted)
    names = _names_frame(spark, cols)
    return (names.join(top, "column_name", "left")
            .select("column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                    F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
                    "top_value", "top_count", "_ordinal")
            .orderBy("_ordinal").drop("_ordinal"))


def _as_key_text(name: str, dtype: T.DataType) -> Column:
    """A text key equal exactly when two values are equal (zero signs unified)."""
    c = F.col(name)
    if is_floating(dtype):
        c = F.when(c == 0, F.lit(0.0)).otherwise(c)
    return c.cast("string")


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column: type, row and null counts, distinct values, and a
    numeric summary or the most frequent text value."""
    spark = df.sparkSession
    fields = df.schema.fields
    nulls = catalog_profile({"": df}).select("row_count", F.inline("nulls"))
    # Distinct counts and top values from one grouped count over all columns.
    pairs = F.array(*[F.struct(F.lit(f.name).alias("column_name"), _as_key_text(f.name, f.dataType).alias("value"))
                      for f in fields])
    counted = (df.select(F.inline(pairs)).where(F.col("value").isNotNull())
               .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    top = _top_by_column(counted)
    text_cols = {f.name for f in fields if is_text(f.dataType)}
    numeric = describe_numeric(df).drop("count")
    names = spark.createDataFrame(
        [(f.name, f.dataType.simpleString(), i) for i, f in enumerate(fields)],
        "column_name string, data_type string, _ordinal int")
    is_text_col = F.col("column_name").isin(*text_cols) if text_cols else F.lit(False)
    return (names.join(nulls, "column_name", "left")
            .join(top, "column_name", "left")
            .join(numeric, "column_name", "left")
            .select("column_name", "data_type", F.col("row_count").cast("bigint"),
                    F.col("null_count").cast("bigint"),
                    F.when(F.col("row_count") > 0, pct(F.col("null_count"), F.col("row_count"))).alias("null_pct"),
                    F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
                    "mean", "stddev", "min", "q1", "median", "q3", "max",
                    F.when(is_text_col, F.col("top_value")).alias("top_value"),
                    F.when(is_text_col, F.col("top_count")).cast("bigint").alias("top_count"),
                    "_ordinal")
            .orderBy("_ordinal").drop("_ordinal"))


def value_histogram(df: DataFrame, column: str, bins: int = 50) -> DataFrame:
    """Counts in ``bins`` equal-width bins between the column's min and max.

    bin = min(bins, floor(bins * (v - lo) / (hi - lo)) + 1), so the maximum
    falls in the last bin; a constant column lands in bin 1.  Empty bins are
    absent.  Nulls and NaN are ignored.
    """
    dtype = df.schema[column].dataType
    v = present_value(column, dtype)
    vals = df.select(v.alias("v")).where(F.col("v").isNotNull())
    # Two scalar subqueries: the bounds are computed once and inlined.
    bounds = vals.agg(F.struct(F.min("v").alias("lo"), F.max("v").alias("hi"))).scalar()
    lo, hi = F.col("lo"), F.col("hi")
    width = hi - lo
    raw = F.floor(F.lit(float(bins)) * (F.col("v") - lo) / width) + F.lit(1)
    bin_ = F.when(width > 0, F.least(F.lit(bins).cast("bigint"), raw)).otherwise(F.lit(1)).cast("int")
    counted = (vals.select("v", bounds["lo"].alias("lo"), bounds["hi"].alias("hi"))
               .groupBy(bin_.alias("bin"), "lo", "hi").agg(F.count(F.lit(1)).alias("count")))
    b = F.col("bin").cast("double")
    return counted.select(
        "bin", (lo + (b - 1) * (hi - lo) / F.lit(float(bins))).alias("lower"),
        (lo + b * (hi - lo) / F.lit(float(bins))).alias("upper"), "count").orderBy("bin")


def box_stats(df: DataFrame, column: str, by: Sequence[str] | str | None = None) -> DataFrame:
    """n, quartiles, whiskers at 1.5 IQR and outliers of a numeric column, optionally per group."""
    g = [by] if isinstance(by, str) else list(by or [])
    dtype = df.schema[column].dataType
    base = df.select(*g, present_value(column, dtype).alias(column))
    for k in g:
        base = base.where(F.col(k).isNotNull())
    out = box_statistics(base, column, g)
    return out.select(*g, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def top_values(df: DataFrame, column: str, n: int = 10) -> DataFrame:
    """The n most frequent non-null values with counts; ties by value ascending.

    Values are compared in the column's own type and returned as text.
    """
    counted = (df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_v"))
               .agg(F.count(F.lit(1)).alias("count")))
    ranked = top_k(counted, [F.desc("count"), F.asc("_v")], n)
    return ranked.select(F.col("_v").cast("string").alias("value"), "count", "rank")


def top_k(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first n rows under ``order``, numbered 1..n.

    Spark keeps only n rows per task before the final merge, so the numbering
    window sees at most n rows.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order))).orderBy(rank_col)


def rank_all(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number the rows of a small aggregated table 1..m under ``order``.

    Meant for results with one row per member of a bounded domain, such as
    states or payment types; the window runs in a single task.
    """
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order))).orderBy(rank_col)


def preview(df: DataFrame, n: int = 10, order_by: Sequence[Column] | None = None) -> DataFrame:
    """The first n rows under a stated order (all rows when fewer).  Without an
    order the rows are whichever come first and need not repeat."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def table_inventory(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Name, display name, row count and column count of every table."""
    shown = F.create_map(*[F.lit(x) for name in tables for x in (name, display_name(name))])
    return catalog_profile(tables).select("table_name", shown[F.col("table_name")].alias("display_name"), "row_count", "column_count")


def logical_bytes(df: DataFrame) -> Column:
    """Aggregate: UTF-8 bytes of non-null text plus 8 per non-null other value."""
    terms = [f"coalesce(sum(octet_length({quoted(f.name)})), 0L)" if is_text(f.dataType) else f"8L * count({quoted(f.name)})"
             for f in df.schema.fields]
    return F.expr(" + ".join(terms))


def table_size(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Logical size of every table in bytes and megabytes (bytes / 1024^2, 2 decimals)."""
    return catalog_profile(tables).select("table_name", "bytes", megabytes(F.col("bytes")).alias("size_mb"))
