"""Typed CSV scans of headed, comma-separated exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType

# Timestamp layout of the exports: microseconds, UTC.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# What the parser reports for an unquoted empty field. Spark turns a field equal
# to the null marker into NULL; a private-use character never occurs in the
# data, so a quoted empty field ("") stays an empty string.
UNQUOTED_EMPTY = "\ue000"
# Decimal columns are parsed this wide first, to see digits that do not fit.
WIDE_DECIMAL = DecimalType(38, 18)


def csv_typed_scan(
    spark: SparkSession,
    path: str,
    schema: StructType,
    timestamp_format: str = CSV_TIMESTAMP_FORMAT,
    multi_line: bool = False,
) -> DataFrame:
    """Load headed CSV into ``schema``, failing the load on any malformed value.

    Quoted fields may contain commas and doubled quotes. An empty unquoted field
    is NULL and a quoted empty field is the empty string, so strings round-trip
    exactly, spaces included. Line-delimited files stay splittable; set
    ``multi_line`` only for exports whose quoted fields contain line breaks.

    Every field is checked, also those of columns that the caller doesn't read.
    A number with more decimals than its column fails instead of being rounded.
    """
    decimals = [f for f in schema.fields if isinstance(f.dataType, DecimalType)]
    parsed = StructType([
        StructField(f.name, WIDE_DECIMAL if f in decimals else f.dataType) for f in schema.fields
    ])
    rows = (
        spark.read.schema(parsed)
        .option("columnPruning", False)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", UNQUOTED_EMPTY)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", timestamp_format)
        .option("encoding", "UTF-8")
        .option("multiLine", multi_line)
        .csv(path)
    )
    for f in decimals:
        exact = F.col(f.name).eqNullSafe(F.col(f.name).try_cast(f.dataType))
        message = F.lit(f"a value of {f.name} does not fit {f.dataType.simpleString()}")
        rows = rows.where(F.when(exact, True).otherwise(F.raise_error(message).cast("boolean")))
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_csv_export(df: DataFrame, path: str, timestamp_format: str = CSV_TIMESTAMP_FORMAT) -> None:
    """Write ``df`` as headed CSV readable by ``csv_typed_scan``."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", timestamp_format)
        .option("encoding", "UTF-8")
        .csv(path)
    )
