"""CSV exchange of marketplace tables.

Exports quote every text value, double inner quotes and keep line breaks
inside quotes; an unquoted empty field is a null and a quoted empty field an
empty string.  Reading needs ``multiLine`` for embedded line breaks, which
makes each file one split; large exports should therefore be written as many
files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# A NUL character never occurs in exported text; naming it as the null token
# leaves unquoted empty fields as the only nulls.
NOT_A_VALUE = "\u0000"

_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
}


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType,
                   multiline: bool = True) -> DataFrame:
    """Read a headed CSV export under a declared schema, keeping text byte for byte."""
    return (spark.read.options(**_CSV_OPTIONS)
            .option("multiLine", str(multiline).lower())
            .option("mode", "FAILFAST")
            .option("recursiveFileLookup", "true")
            # Only an unquoted empty field is null; a quoted empty field is "".
            .option("nullValue", NOT_A_VALUE)
            .option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .schema(schema)
            .csv(path))


def write_csv_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a table as headed CSV that :func:`read_csv_table` reads back unchanged."""
    (df.write.options(**_CSV_OPTIONS)
     .option("quoteAll", "false")
     .option("nullValue", None)
     .option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false")
     .option("lineSep", "\n")
     .mode(mode)
     .csv(path))


def infer_csv_schema(spark: SparkSession, path: str, multiline: bool = True) -> T.StructType:
    """Choose column types for a headed CSV without a declared schema.

    Every column is read as text, missing-value tokens count as null, and in
    one aggregate the values that fail to cast are counted per candidate
    type; each column takes the first type without failures among bigint,
    double and timestamp, else stays text.  Text with a leading zero (zip
    codes) stays text, so no digits are lost.
    """
    from pyspark.sql import functions as F

    from ..functions.columns import token_to_null

    raw = (spark.read.options(**_CSV_OPTIONS).option("multiLine", str(multiline).lower())
           .option("inferSchema", "false").option("recursiveFileLookup", "true").csv(path))
    candidates = [("bigint", T.LongType()), ("double", T.DoubleType()), ("timestamp_ntz", T.TimestampNTZType())]
    aggs = []
    for i, name in enumerate(raw.columns):
        v = token_to_null(F.col(name))
        aggs.append(F.count_if(v.rlike("^0[0-9]")).alias(f"z{i}"))
        for j, (type_name, _) in enumerate(candidates):
            aggs.append(F.count_if(v.isNotNull() & v.try_cast(type_name).isNull()).alias(f"f{i}_{j}"))
    counts = raw.agg(*aggs).first()
    fields = []
    for i, name in enumerate(raw.columns):
        chosen: T.DataType = T.StringType()
        if counts[f"z{i}"] == 0:
            for j, (_, dtype) in enumerate(candidates):
                if counts[f"f{i}_{j}"] == 0:
                    chosen = dtype
                    break
        fields.append(T.StructField(name, chosen, True))
    return T.StructType(fields)
