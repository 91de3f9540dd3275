"""Calendar dates and times of day written as free text.

Every layout is matched by a regular expression on the whole (trimmed)
value before a date is built, so a layout never accepts a partial match and
failed layouts cost no exception.  A layout only wins when its numbers name
a real day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import starts_up_to, strip_ws, within_ws

# English month names and their three-letter abbreviations, lower case.
MONTH_NAMES = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]
MONTH_ABBREVIATIONS = [m[:3] for m in MONTH_NAMES]

# The ordered layouts of the free-form date parser.  Ambiguous values read
# month-first because the month-first layout comes earlier.
DATE_LAYOUTS = [
    "M-d-yy", "d-M-yy", "M/d/yy", "d/M/yy", "M-d-yyyy", "d-M-yyyy", "M/d/yyyy", "d/M/yyyy",
    "yyyy-M-d", "yyyy/M/d", "d.M.yyyy", "d.M.yy", "yyyyMMdd", "MMddyyyy",
    "MMM d, yyyy", "MMMM d, yyyy", "d MMM yyyy", "d MMMM yyyy",
]

# Shapes that cover the layouts above.  Within one shape the layouts are
# tried in list order, and no value fits two shapes.
_NUM_SEP = r"([0-9]{1,2})([-/])([0-9]{1,2})\2([0-9]{4})"   # M-d-yyyy ... d/M/yyyy
_NUM_SEP_SHORT = _NUM_SEP.replace("{4}", "{2}")            # M-d-yy ... d/M/yy
_YEAR_FIRST = r"([0-9]{4})([-/])([0-9]{1,2})\2([0-9]{1,2})"  # yyyy-M-d, yyyy/M/d
_DOTTED = r"([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})"         # d.M.yyyy
_DOTTED_SHORT = _DOTTED.replace("{4}", "{2}")              # d.M.yy
_YEAR_AHEAD = r"([0-9]{4})([0-9]{2})([0-9]{2})"             # yyyyMMdd
_YEAR_BEHIND = r"([0-9]{2})([0-9]{2})([0-9]{4})"            # MMddyyyy
# MMM d, yyyy / MMMM d, yyyy / d MMM yyyy / d MMMM yyyy
_NAMED = r"[A-Za-z]+ [0-9]{1,2}, [0-9]{4}|[0-9]{1,2} [A-Za-z]+ [0-9]{4}"
_ISO_DATETIME = r"([0-9]{4}-[0-9]{2}-[0-9]{2})[T ](?:[01][0-9]|2[0-3])(?::[0-5][0-9]){2}"
# Every value that one of the shapes above fits, and a few more.  Other cells are settled by this alone.
_ANY_SHAPE = within_ws(
    r"[0-9]{1,4}[-/.][0-9]{1,2}[-/.][0-9]{1,4}(?:[T ][0-9:]{8})?|[0-9]{8}"
    r"|[A-Za-z]+ [0-9]{1,2}, [0-9]{4}|[0-9]{1,2} [A-Za-z]+ [0-9]{4}"
)

_MIXED_SLASH = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
_MIXED_ISO = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
_MIXED_DASH = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{2})$"

_TIME = r"^([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]\z"


def _group(v: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(v, pattern, idx).try_cast("int")


def _month_number(name: Column) -> Column:
    """1 to 12; 0 for any other word."""
    place = F.find_in_set(F.lower(name), F.lit(",".join(MONTH_NAMES + MONTH_ABBREVIATIONS)))
    return F.when(place > 12, place - 12).otherwise(place)


def _date(y: Column, m: Column, d: Column) -> Column:
    """The date y-m-d, or null when it names no real day (strict calendar check)."""
    return F.concat(F.lpad(y.cast("string"), 4, "0"), F.lit("-"), m.cast("string"), F.lit("-"), d.cast("string")).try_cast("date")


def _century(yy: Column, pivot: int) -> Column:
    """Two-digit year: 00..pivot are 20xx, the rest 19xx."""
    return F.when(yy <= pivot, yy + 2000).otherwise(yy + 1900)


def looks_dated(c: Column) -> Column:
    """Whether the cell has a date's shape; no other cell is a date of ``DATE_LAYOUTS``."""
    # Dates end in a digit, with or without white space after it; texts rarely do.
    return starts_up_to(F.substring(c, -1, 1), ":") & c.rlike(_ANY_SHAPE)


def parse_date(c: Column, pivot: int = 50, extra_formats: tuple[str, ...] = ()) -> Column:
    """Free-form sale date to a date: first matching layout of ``DATE_LAYOUTS``, then ISO date-time,
    then any ``extra_formats`` (Spark datetime patterns) in order.

    The shape regexes decide which layouts can apply.  Dates in numbers are put in
    year-month-day order by the same regexes, in one step from the cell as it is.
    """
    fits = lambda shape: c.rlike(within_ws(shape))
    arranged = lambda shape, order: F.regexp_replace(c, within_ws(shape), order)

    def read(shape: str, *orders: str) -> Column:
        return F.coalesce(*[arranged(shape, order).try_cast("date") for order in orders])

    def read_short(shape: str, *orders: str) -> Column:
        """For two-digit years, which the orders put first."""
        century = lambda text: F.when(F.substring(text, 1, 2) <= f"{pivot:02d}", F.lit("20")).otherwise(F.lit("19"))
        return F.coalesce(*[F.concat(century(arranged(shape, order)), arranged(shape, order)).try_cast("date") for order in orders])

    found = lambda pattern: F.regexp_extract(c, pattern, 0)
    named = _date(found("[0-9]{4}").try_cast("int"), _month_number(found("[A-Za-z]+")), found(r"\b[0-9]{1,2}\b").try_cast("int"))
    v = strip_ws(c)
    return F.when(looks_dated(c), (
        F.when(fits(_NUM_SEP_SHORT), read_short(_NUM_SEP_SHORT, "$4-$1-$3", "$4-$3-$1"))
        .when(fits(_NUM_SEP), read(_NUM_SEP, "$4-$1-$3", "$4-$3-$1"))
        .when(fits(_YEAR_FIRST), read(_YEAR_FIRST, "$1-$3-$4"))
        .when(fits(_DOTTED), read(_DOTTED, "$3-$2-$1"))
        .when(fits(_DOTTED_SHORT), read_short(_DOTTED_SHORT, "$3-$2-$1"))
        .when(fits(_YEAR_AHEAD), F.coalesce(read(_YEAR_AHEAD, "$1-$2-$3"), read(_YEAR_BEHIND, "$3-$1-$2")))
        .when(fits(_NAMED), named)
        .when(fits(_ISO_DATETIME), read(_ISO_DATETIME, "$1"))
        .otherwise(F.coalesce(*[F.try_to_date(v, fmt) for fmt in extra_formats]) if extra_formats else None)
    )).otherwise(F.coalesce(*[F.try_to_date(v, fmt) for fmt in extra_formats]) if extra_formats else None)


def parse_mixed_date(c: Column, pivot: int = 68) -> Column:
    """Warehouse reading of a sale date: '/' is M/d/yyyy, '-' is yyyy-MM-dd or M-d-yy."""
    v = strip_ws(c)
    slash = _date(_group(v, _MIXED_SLASH, 3), _group(v, _MIXED_SLASH, 1), _group(v, _MIXED_SLASH, 2))
    iso = _date(_group(v, _MIXED_ISO, 1), _group(v, _MIXED_ISO, 2), _group(v, _MIXED_ISO, 3))
    dash = _date(
        _century(_group(v, _MIXED_DASH, 3), pivot), _group(v, _MIXED_DASH, 1), _group(v, _MIXED_DASH, 2)
    )
    return (
        F.when(v.contains("/"), F.when(v.rlike(_MIXED_SLASH), slash))
        .when(v.contains("-"), F.when(v.rlike(_MIXED_ISO), iso).when(v.rlike(_MIXED_DASH), dash))
    )


def parse_time(c: Column) -> Column:
    """Exactly H:M:S (one or two digits each, hours 0-23) as zero-padded HH:mm:ss, else null."""
    parts = [F.substring_index(c, ":", 1), F.substring_index(F.substring_index(c, ":", 2), ":", -1), F.substring_index(c, ":", -1)]
    return F.when(c.rlike(_TIME), F.concat_ws(":", *[F.lpad(p, 2, "0") for p in parts]))


# Cue for a date-like column: a digit, '-', '/', ':' or a month abbreviation.
DATE_CUE = r"[0-9/:-]|(?=[adfjmnosADFJMNOS])(?i:" + "|".join(MONTH_ABBREVIATIONS) + ")"
