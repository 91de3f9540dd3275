"""Row identity and row selection shared by the corpus operators.

Document ids may be null or repeated, so an operator that has to come back to
a row does it by content: two 64-bit hashes over the id and the text.  Rows
that agree in both are repeats of each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = ["_key_a", "_key_b"]
_ROW = "_row"


def key_columns(doc_id: Column, text: Column) -> list[Column]:
    """The two hashes that identify a row by id and text."""
    return [F.xxhash64(doc_id, text).alias(KEY[0]), F.xxhash64(text, F.lit(1), doc_id).alias(KEY[1])]


def keep_rows(docs: DataFrame, kept: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` whose key is in ``kept``, one for each key, with the columns of ``docs``.

    ``kept`` has the columns ``KEY``.  Of rows repeated in id and text one
    stays.  The rows travel as one struct, so no column name can clash.
    """
    packed = docs.select(F.struct("*").alias(_ROW), *key_columns(F.col(id_col), F.col(text_col)))
    joined = packed.join(kept.select(*KEY).distinct(), KEY, "left_semi")
    first = Window.partitionBy(*KEY).orderBy(KEY[0])
    return joined.withColumn("_nth", F.row_number().over(first)).filter("_nth = 1").select(f"{_ROW}.*")
