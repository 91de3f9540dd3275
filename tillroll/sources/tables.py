"""Readers for the landed tables.

Each reader selects only the columns its jobs use, so Parquet scans prune
columns and push filters down.  Sources are addressed by a folder holding
``<name>.parquet`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schema import ROW_ID, SOURCE_COLUMNS


INPUT_PARTITIONS_CONF = "tillroll.input.partitions"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-spread ``df`` on ``key`` over as many partitions as ``tillroll.input.partitions`` says, if it is set.

    Cleaning is CPU-bound text work, and a table that arrives as one small file
    would be read by one task.  Tables of many files need no such setting.
    """
    partitions = df.sparkSession.conf.get(INPUT_PARTITIONS_CONF, None)
    return df.repartition(int(partitions), key) if partitions else df


def read_landed(spark: SparkSession, data_dir: str, with_landed_at: bool = False) -> DataFrame:
    """Landed transactions with their declared text schema: row_id, the 30 source columns as text."""
    df = read_table(spark, data_dir, "txn_raw")
    cols = [F.col(ROW_ID).cast("bigint").alias(ROW_ID)] + [F.col(c).cast("string").alias(c) for c in SOURCE_COLUMNS]
    if with_landed_at:
        cols.append(F.col("landed_at"))
    return spread(df.select(*cols), ROW_ID)


def read_loyalty_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loyalty purchase feed: customer_id, transaction_date (text), amount."""
    return read_table(spark, data_dir, "loyalty_input").select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        F.col("transaction_date").cast("string").alias("transaction_date"),
        F.col("amount").cast("double").alias("amount"),
    )


def read_export_lines(spark: SparkSession, data_dir: str, table: str = "export_lines") -> DataFrame:
    """Raw CSV export lines: file_name, line_no, line (bytes)."""
    return read_table(spark, data_dir, table).select("file_name", "line_no", "line")


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "orders")
