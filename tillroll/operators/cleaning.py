"""Cleaning: null tokens, text, phones, ids, numbers, dates and times.

Every function is one projection over the input: no shuffle, whole-stage
code generation end to end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import (
    clean_numeric, is_read_null, normalize_id, normalize_text, parse_date, parse_mixed_date,
    parse_time, phone_digits, profile_null, read_null, replace_placeholders, to_number,
)
from tillroll.schema import (
    DATE_COLUMN, ID_COLUMNS, NUMERIC_COLUMNS, PHONE_COLUMN, ROW_ID, SOURCE_COLUMNS, TEXT_COLUMNS,
    TIME_COLUMN, VALIDATED_COLUMNS,
)

PRESENT_PREFIX = "_present_"


def normalize_null_tokens(df: DataFrame, cols: list[str] = SOURCE_COLUMNS, key: str = ROW_ID) -> DataFrame:
    """Placeholder tokens and blank cells become null; every other cell is kept as is."""
    return df.select(key, *[replace_placeholders(F.col(c)).alias(c) for c in cols])


def read_nulls(df: DataFrame, cols: list[str] = SOURCE_COLUMNS, key: str = ROW_ID) -> DataFrame:
    """Cells that a CSV reader reads as missing become null."""
    return df.select(key, *[read_null(F.col(c)).alias(c) for c in cols])


def profiled_view(df: DataFrame, cols: list[str] = SOURCE_COLUMNS, key: str = ROW_ID) -> DataFrame:
    """Text view used by profiling: read-null tokens, placeholders and blanks are null."""
    return df.select(key, *[profile_null(F.col(c)).alias(c) for c in cols])


def numeric_view(df: DataFrame, key: str = ROW_ID) -> DataFrame:
    """Profiled view with the measures as numbers (negatives kept, non-numbers null)."""
    cols = [
        to_number(profile_null(F.col(c))).alias(c) if c in NUMERIC_COLUMNS else profile_null(F.col(c)).alias(c)
        for c in SOURCE_COLUMNS
    ]
    return df.select(key, *cols)


def cleaned_column(c: str):
    """The cleaning rule for one source column, applied to the read-null cell."""
    cell = read_null(F.col(c))
    if c == DATE_COLUMN:
        return parse_date(cell)
    if c == TIME_COLUMN:
        return parse_time(cell)
    if c == PHONE_COLUMN:
        return phone_digits(cell)
    if c in ID_COLUMNS:
        return normalize_id(cell)
    if c in NUMERIC_COLUMNS:
        return clean_numeric(cell)
    if c in TEXT_COLUMNS:
        return normalize_text(cell)
    raise ValueError(f"no cleaning rule for column {c}")


def clean_transactions(raw: DataFrame, keep_presence: bool = False) -> DataFrame:
    """row_id and the 30 cleaned columns, typed (Date date, measures double, the rest text).

    With ``keep_presence`` also ``_present_<col>`` for the validated columns:
    true when the source cell was not read-null.
    """
    cols = [F.col(ROW_ID)] + [cleaned_column(c).alias(c) for c in SOURCE_COLUMNS]
    if keep_presence:
        cols += [(~is_read_null(F.col(c))).alias(PRESENT_PREFIX + c) for c in VALIDATED_COLUMNS]
    return raw.select(*cols)


def standardize_dates(raw: DataFrame) -> DataFrame:
    return raw.select(ROW_ID, DATE_COLUMN, parse_date(F.col(DATE_COLUMN)).alias("date_value"))


def standardize_mixed_dates(raw: DataFrame) -> DataFrame:
    return raw.select(ROW_ID, DATE_COLUMN, parse_mixed_date(F.col(DATE_COLUMN)).alias("tx_date"))


def standardize_times(raw: DataFrame) -> DataFrame:
    return raw.select(ROW_ID, TIME_COLUMN, parse_time(F.col(TIME_COLUMN)).alias("time_value"))


def standardize_phones(raw: DataFrame) -> DataFrame:
    return raw.select(ROW_ID, PHONE_COLUMN, phone_digits(F.col(PHONE_COLUMN)).alias("phone_digits"))


def normalize_texts(raw: DataFrame) -> DataFrame:
    return raw.select(ROW_ID, *[normalize_text(F.col(c)).alias(c) for c in TEXT_COLUMNS])


def clean_numerics(raw: DataFrame) -> DataFrame:
    return raw.select(ROW_ID, *[clean_numeric(F.col(c)).alias(c) for c in NUMERIC_COLUMNS])


def normalize_ids(raw: DataFrame) -> DataFrame:
    return raw.select(ROW_ID, *[normalize_id(F.col(c)).alias(c) for c in ID_COLUMNS])
