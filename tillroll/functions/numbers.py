"""Numbers, identifiers and phone numbers held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import starts_up_to, strip_ws, within_ws

# A plain decimal number: optional sign, digits with an optional fraction or
# a fraction alone, optional exponent.  Guards the cast, which would also
# accept '1d', 'Infinity' or 'NaN'.
PLAIN_NUMBER = within_ws(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")
_ID_SHAPE = within_ws(r"[0-9]+(?:\.0+)?")


def is_plain_number(c: Column) -> Column:
    """True when the trimmed cell is a plain decimal number."""
    return starts_up_to(c, "9") & c.rlike(PLAIN_NUMBER)


def to_number(c: Column) -> Column:
    """The value of a plain decimal number (negatives kept), else null."""
    # The cast passes over ordinary white space by itself.
    return F.when(c.rlike(PLAIN_NUMBER), F.coalesce(c.try_cast("double"), strip_ws(c).try_cast("double")))


def clean_numeric(c: Column) -> Column:
    """A non-negative number; negatives and non-numbers become null, zero stays."""
    x = to_number(c)
    return F.when(x >= 0, x)


def normalize_id(c: Column) -> Column:
    """Digits optionally followed by '.0...' become a plain integer string; anything else null."""
    digits = F.ltrim(F.substring_index(strip_ws(c), ".", 1), F.lit("0"))
    return F.when(c.rlike(_ID_SHAPE), F.when(digits == "", F.lit("0")).otherwise(digits))


def phone_digits(c: Column, min_digits: int = 10) -> Column:
    """Drop one trailing '.0', keep ASCII digits; fewer than ``min_digits`` gives null."""
    digits = F.regexp_replace(F.regexp_replace(c, r"\.0\z", ""), r"[^0-9]", "")
    return F.when(F.length(digits) >= min_digits, digits)


def round_half_even(x: Column, places: int = 2) -> Column:
    """Round a double by scaling, rounding half to even and unscaling (as NumPy does)."""
    scale = float(10 ** places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


#: Amounts from here on are far beyond any purchase; they are added apart from the others.
LARGE = 1e18


def exact_part(x: Column, scale: int = 10) -> Column:
    """``x`` as a decimal whose sums are exact; null for the values that ``large_part`` has."""
    return F.when(F.abs(x) < LARGE, x.try_cast(f"decimal(38,{scale})"))


def large_part(x: Column) -> Column:
    """``x`` where it is very large, infinite or NaN."""
    return F.when(~(F.abs(x) < LARGE), x)


def join_parts(exact: Column, large: Column) -> Column:
    """One double from the sums of both parts; 0 if there are none."""
    return F.coalesce(exact.cast("double"), F.lit(0.0)) + F.coalesce(large, F.lit(0.0))


def exact_sum(x: Column, scale: int = 10) -> Column:
    """Sum of doubles through a decimal, so the total does not depend on row order.

    Returns a double, 0 without values.  Amounts of 1e18 or more are faults in
    the data.  They are added as doubles, so one of them changes the totals that it is in
    and no others; with several, the last digit can depend on the order.
    """
    return join_parts(F.sum(exact_part(x, scale)), F.sum(large_part(x)))
