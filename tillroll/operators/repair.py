"""Repairs of quarantined transactions from what the data itself tells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.validation import ERRORS_COL, error_messages, join_messages, with_copy_groups
from tillroll.schema import CUSTOMER_ATTRIBUTES, NONZERO_COLUMNS, ROW_ID, SOURCE_COLUMNS
from tillroll.session import materialize

REPAIRED_COL = "repaired_columns"


def shared_attributes(good: DataFrame) -> DataFrame:
    """(Customer_ID, _shared_<attribute>): the value that all good rows of a customer have, null if they differ."""
    one = lambda c: F.when(F.min(c) == F.max(c), F.min(c)).alias(f"_shared_{c}")
    return good.groupBy("Customer_ID").agg(*map(one, CUSTOMER_ATTRIBUTES))


def _measures() -> dict[str, Column]:
    """Units, unit price and total, where just one of them is null or 0 and follows from the others."""
    units, price, total = (F.col(c) for c in NONZERO_COLUMNS)
    lacks = {c: F.coalesce(F.col(c) == 0, F.lit(True)) for c in NONZERO_COLUMNS}
    one = sum(c.cast("int") for c in lacks.values()) == 1
    whole = F.round(F.try_divide(total, price), 8)
    found = [F.when(whole == F.floor(whole), whole), F.round(F.try_divide(total, units), 8), F.round(units * price, 8)]
    return {c: F.coalesce(F.when(one & lacks[c], value), F.col(c)) for c, value in zip(NONZERO_COLUMNS, found)}


def repair_rows(good: DataFrame, bad: DataFrame) -> DataFrame:
    """Every row of ``bad`` with the cells that can be told, which ones those are, and the errors that remain.

    * Of units, unit price and line total, one that is null or 0 follows from the others.
    * Year and month come from the date.
    * Customer attributes come from the customer's good rows, if those agree.

    A row repeats another if its repaired values equal those of a good row, or of a bad row with a smaller row id.
    """
    shared = materialize(shared_attributes(good))
    values = _measures() | {
        "Year": F.coalesce("Year", F.year("Date").cast("double")),
        "Month": F.coalesce("Month", F.date_format("Date", "MMMM")),
    }
    values |= {c: F.coalesce(c, f"_shared_{c}") for c in CUSTOMER_ATTRIBUTES}
    changed = [F.when(~values[c].eqNullSafe(F.col(c)), F.lit(c)) for c in SOURCE_COLUMNS if c in values]
    repaired = materialize(bad.join(shared, "Customer_ID", "left").select(
        ROW_ID, *[values.get(c, F.col(c)).alias(c) for c in SOURCE_COLUMNS],
        F.array_compact(F.array(*changed)).alias(REPAIRED_COL), F.split(ERRORS_COL, "; ").alias("_before"),
    ))
    # Good rows come first in this order, so a copy of one is always the later row.
    place = lambda is_bad: F.struct(F.lit(is_bad).alias("bad"), F.col(ROW_ID)).alias("_place")
    rows = repaired.select("*", place(True)).unionByName(good.select("*", place(False)), allowMissingColumns=True)
    grouped = with_copy_groups(rows, SOURCE_COLUMNS, "_place").filter("_place.bad")
    still = lambda c: F.array_contains("_before", f"Invalid {c}") & F.col(c).isNull()
    errors = error_messages(still, F.col("_place") > F.col("_first"))
    return grouped.select(ROW_ID, *SOURCE_COLUMNS, REPAIRED_COL, join_messages(errors).alias(ERRORS_COL))


def repaired_cells(repaired: DataFrame) -> DataFrame:
    """(column, repaired): how many cells of each column were repaired."""
    return repaired.select(F.explode(REPAIRED_COL).alias("column")).groupBy("column").agg(F.count(F.lit(1)).alias("repaired"))
