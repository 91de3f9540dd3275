"""Session helpers: checkpoint and output locations.

Jobs cut long lineages with reliable checkpoints.  The checkpoint folder is
the one the cluster names in ``spark.checkpoint.dir``; only a local session
without that setting (tests, a laptop) gets a private scratch folder.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "tillroll.output.dir"


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master or ""
    return master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only when unset on a local master."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before running tillroll jobs"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-ckpt-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Reliably checkpoint ``df`` so later stages read stored partitions, not a recomputed lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def small_methods(spark: SparkSession) -> Iterator[None]:
    """For running projections of many long expressions.

    Whole-stage code generation puts such a projection into one method, which the JVM then never compiles because of its
    size.  Without it Spark writes many small methods.  The session's setting is put back afterwards.
    """
    before = spark.conf.get("spark.sql.codegen.wholeStage")
    spark.conf.set("spark.sql.codegen.wholeStage", "false")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.codegen.wholeStage", before)


def materialize_wide(df: DataFrame) -> DataFrame:
    """``materialize`` for a projection of many long expressions."""
    with small_methods(df.sparkSession):
        return materialize(df)


def output_root(spark: SparkSession) -> str:
    """Folder for job outputs: ``tillroll.output.dir`` if set, else under the SQL warehouse folder."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    return os.path.join(warehouse.rstrip("/"), "tillroll")
