"""Missing-value tokens.

Exports write missing cells in many ways.  Two token sets are used:

* read-null tokens: what a CSV reader with default settings turns into a
  missing value (cleaning and validation read cells this way);
* placeholder tokens: hand-typed stand-ins for "unknown" that profiling also
  treats as missing, together with cells that are empty or only white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import is_blank

# Cells equal to one of these (exactly, case-sensitive) are missing when read.
READ_NULL_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A"]

# Hand-typed placeholders for a missing value (exact, case-sensitive).
PLACEHOLDER_TOKENS = ["NA", "N/A", "null", "NULL", "-", "?", "None"]


def read_null(c: Column) -> Column:
    """The cell, or null when it is a read-null token."""
    return F.when(c.isin(READ_NULL_TOKENS), F.lit(None)).otherwise(c)


def is_read_null(c: Column) -> Column:
    return c.isNull() | c.isin(READ_NULL_TOKENS)


def replace_placeholders(c: Column) -> Column:
    """The cell, or null when it is a placeholder token, empty or only white space."""
    return F.when(c.isin(PLACEHOLDER_TOKENS) | (c == "") | is_blank(c), F.lit(None)).otherwise(c)


def profile_null(c: Column) -> Column:
    """The cell as profiling sees it: read-null tokens and placeholders become null."""
    return F.when(c.isin(READ_NULL_TOKENS + PLACEHOLDER_TOKENS) | is_blank(c), F.lit(None)).otherwise(c)
