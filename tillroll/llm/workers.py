"""Running Python over Arrow batches on the executors, with this package's code at hand there."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

import tillroll

#: Spark applications that have the package already.
_SENT: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Give the package's source to all executors, also to those that join later."""
    context = spark.sparkContext
    if context.applicationId in _SENT:
        return
    folder = tempfile.mkdtemp(prefix="tillroll-code-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    package = Path(tillroll.__file__).parent
    context.addPyFile(shutil.make_archive(f"{folder}/tillroll", "zip", package.parent, package.name))
    _SENT.add(context.applicationId)


def map_arrow(df: DataFrame, batches: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema) -> DataFrame:
    """``df.mapInArrow``, for functions that use this package."""
    send_package(df.sparkSession)
    return df.mapInArrow(batches, schema)
