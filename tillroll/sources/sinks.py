"""Sinks: stored tables and exported reports.

Tables are Parquet folders written with ``mode('overwrite')``: a rerun
replaces the earlier contents.  Writers return what they stored, read back
from storage, so callers see exactly the persisted rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_table(df: DataFrame, path: str, partitions: int | None = None) -> None:
    out = df.coalesce(partitions) if partitions else df
    out.write.mode("overwrite").parquet(path)


def read_back(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_tables(tables: dict[str, DataFrame], root: str, order: list[str] | None = None) -> dict[str, str]:
    """Write each table to ``root/<name>`` in ``order`` (parents before children); return the paths."""
    names = order or list(tables)
    paths = {}
    for name in names:
        path = os.path.join(root, name)
        write_table(tables[name], path)
        paths[name] = path
    return paths


def write_split(good: DataFrame, bad: DataFrame, good_path: str, bad_path: str) -> None:
    """Write good rows and bad rows; both are always replaced, even when one side is empty."""
    write_table(good, good_path)
    write_table(bad, bad_path)


def write_csv_report(df: DataFrame, path: str) -> None:
    """Export a table as headered CSV: outer spaces kept, quotes doubled inside quoted fields."""
    (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_csv_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """What ``write_csv_report`` stored, with the types of ``schema``."""
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def name_tables(spark: SparkSession, database: str, paths: dict[str, str]) -> None:
    """Make stored tables known to SQL as ``database.name``.  The names point to the folders, which stay as they are."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, path in paths.items():
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
        whole = path if ":" in path else os.path.abspath(path)
        spark.catalog.createTable(f"`{database}`.`{name}`", path=whole, source="parquet")


def preview_table(spark: SparkSession, path: str, order: list[str], k: int = 5) -> DataFrame:
    """The first ``k`` rows of a stored table by ``order``."""
    return spark.read.parquet(path).orderBy(*order).limit(k)
