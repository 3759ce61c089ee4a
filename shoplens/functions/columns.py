"""Column expressions shared by the operators.  All are built-in Spark
functions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text values read as missing: the default missing-value strings of pandas'
# CSV reader, which the marketplace export was loaded with.
MISSING_TOKENS: tuple[str, ...] = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
    "None", "<NA>", "#N/A", "#NA", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOATING_TYPES = (T.FloatType, T.DoubleType)


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, FLOATING_TYPES)


def is_numeric(dtype: T.DataType) -> bool:
    """Integer or floating columns; these are the ones numeric summaries cover."""
    return isinstance(dtype, INTEGER_TYPES + FLOATING_TYPES)


def is_text(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.StringType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric(f.dataType)]


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_text(f.dataType)]


def quoted(name: str) -> str:
    """A column name for use in SQL text."""
    return "`" + name.replace("`", "``") + "`"


def is_missing(name: str, dtype: T.DataType) -> str:
    """SQL text that is true for a null cell, or a NaN cell of a floating column.

    Wide tables take one such test for each column; as one SQL text they are
    planned several times faster than as separate column objects.
    """
    c = quoted(name)
    return f"({c} is null or isnan({c}))" if is_floating(dtype) else f"({c} is null)"


def present_value(name: str, dtype: T.DataType) -> Column:
    """The column as double where it holds a number, null for null or NaN."""
    c = F.col(name)
    if is_floating(dtype):
        return F.when(~F.isnan(c), c.cast("double"))
    return c.cast("double")


def token_to_null(c: Column) -> Column:
    """Null for a missing-value token, the value unchanged otherwise."""
    return F.when(~c.isin(*MISSING_TOKENS), c)


def pct(part: Column, total: Column, scale: int = 2) -> Column:
    """``part / total * 100`` rounded half-even; null when total is zero."""
    return F.bround(F.try_divide(part.cast("double") * F.lit(100.0), total.cast("double")), scale)


def month_label(ts: Column) -> Column:
    """``yyyy-MM`` of a timestamp without a zone; null stays null."""
    return F.date_format(ts, "yyyy-MM")


def percent_label(score: Column) -> Column:
    """A probability as text such as ``37.50%``."""
    return F.format_string("%.2f%%", score * F.lit(100.0))


def confidence_band(score: Column) -> Column:
    """high above 0.5, medium above 0.3, low otherwise (strict bounds)."""
    return (F.when(score > 0.5, F.lit("high"))
            .when(score > 0.3, F.lit("medium"))
            .otherwise(F.lit("low")))


def display_name(name: str) -> str:
    """``order_items`` -> ``Order_Items``: each underscore-separated word capitalised."""
    return "_".join(part[:1].upper() + part[1:].lower() for part in name.split("_"))


def hash_fraction(seed: int, cols: list[str | Column]) -> Column:
    """A number in [0, 1) from the MD5 of ``seed|col1|col2...``.

    The first eight hex digits of the digest, read as an unsigned number and
    divided by 2^32.  It depends only on the row's values, so a split built
    on it is the same on any partitioning and for exact copies of a row.
    """
    text = F.concat_ws("|", F.lit(str(seed)), *[(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols])
    digits = F.substring(F.md5(text), 1, 8)
    return F.conv(digits, 16, 10).cast("double") / F.lit(float(2 ** 32))


def thousands(number: Column, decimals: int = 0) -> Column:
    """A number as text with thousands separators, e.g. 12,345 or 1,234.50."""
    return F.format_number(number, decimals)
