"""Headered CSV point-of-sale exports read straight from files.

``read_transactions`` scans with every column as text (so identifiers and
times keep their spelling), nulls the missing-value tokens, and, without an
explicit schema, types as double every column whose present values are all
plain numbers, decided by one aggregation.  A folder may mix encodings: each
file is UTF-8 unless some line in it is not valid UTF-8, and ISO-8859-1 then.
Row ids in file order come from ``ordering.with_row_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions import read_null
from tillroll.functions.numbers import PLAIN_NUMBER
from tillroll.functions.text import strip_ws
from tillroll.operators.ordering import with_row_id

UTF8 = "UTF-8"
LATIN1 = "ISO-8859-1"


def read_csv_text(spark: SparkSession, path: str, encoding: str = UTF8) -> DataFrame:
    """Every column as text, quotes doubled inside quoted fields, outer spaces kept."""
    return (
        spark.read.option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("encoding", encoding)
        .option("inferSchema", "false")
        .csv(path)
    )


def file_encodings(spark: SparkSession, path: str) -> DataFrame:
    """(file_path, encoding) for each file under ``path`` that has a line."""
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file_path"), F.is_valid_utf8("value").alias("valid"))
    encoding = F.when(F.bool_and("valid"), UTF8).otherwise(LATIN1)
    return lines.groupBy("file_path").agg(encoding.alias("encoding"))


def _as_utf8(name: str) -> str:
    try:
        return name.encode("latin-1").decode("utf-8")
    except UnicodeError:
        return name


def read_rows(spark: SparkSession, path: str, encoding: str | None = None, row_id: str = "row_id") -> DataFrame:
    """``row_id`` in file order and every column as text, each file in its own encoding unless one is given."""
    if encoding:
        return with_row_id(read_csv_text(spark, path, encoding), row_id)
    # ISO-8859-1 keeps every byte as one character, so the cells of UTF-8 files can be read again from it.
    scanned = read_csv_text(spark, path, LATIN1)
    cols = scanned.columns
    numbered = with_row_id(scanned.select("*", F.col("_metadata.file_path").alias("_file_path")), row_id)
    files = file_encodings(spark, path).select(F.col("file_path").alias("_file_path"), (F.col("encoding") == UTF8).alias("_utf8"))
    again = [F.when(F.col("_utf8"), F.decode(F.encode(F.col(f"`{c}`"), LATIN1), UTF8)).otherwise(F.col(f"`{c}`")).alias(_as_utf8(c)) for c in cols]
    return numbered.join(files, "_file_path", "left").select(row_id, *again)


def read_transactions(
    spark: SparkSession, path: str, schema: StructType | None = None, encoding: str | None = UTF8, row_id: str = "row_id"
) -> DataFrame:
    """Scan a headered CSV export: tokens become null, numeric columns become doubles, rows get ids.

    With ``schema``, each column is converted to its declared type (failures
    null).  Without one, a column is typed double when all its present
    values are plain numbers.  Without ``encoding``, each file's own is used.
    """
    text = read_rows(spark, path, encoding, row_id)
    cols = [c for c in text.columns if c != row_id]
    nulled = text.select(row_id, *[read_null(F.col(c)).alias(c) for c in cols])
    if schema is not None:
        return nulled.select(row_id, *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])
    numeric = nulled.agg(*[
        F.bool_and(F.col(c).isNull() | strip_ws(F.col(c)).rlike(PLAIN_NUMBER)).alias(c) for c in cols
    ]).first()
    return nulled.select(
        row_id,
        *[(strip_ws(F.col(c)).try_cast("double") if numeric[c] else F.col(c)).alias(c) for c in cols],
    )


def read_any_encoding(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """``read_transactions`` with each file's own encoding."""
    return read_transactions(spark, path, schema, encoding=None)
