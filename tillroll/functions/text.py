"""White space and control characters.

White space follows Unicode (tab, line breaks, no-break space, the
information separators 0x1C-0x1F, ...), as a Python ``str.split()`` does.
A regular expression decides whether a cell needs any work, since most cells
need none and the built-ins that trim or translate are far slower.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every Unicode white-space character (the set Python's str.isspace accepts).
WHITESPACE = "".join(chr(i) for i in range(sys.maxunicode + 1) if chr(i).isspace())
_NON_SPACE_WHITESPACE = WHITESPACE.replace(" ", "")
def _regex_class(chars: str) -> str:
    """``chars`` as a class that first rules out what begins most cells: visible ASCII characters."""
    return "[[^!-~]&&[" + "".join(rf"\x{{{ord(c):x}}}" for c in chars) + "]]"


# Java regex classes.
WS = _regex_class(WHITESPACE)
# Characters below 32 other than tab, line feed and carriage return.
CONTROL_CHAR = r"[\x00-\x08\x0b\x0c\x0e-\x1f]"
# Words with one space between them, as normalize_text leaves them.  The ranges hold no white space.
_WORD = r"[!-~\x{a1}-\x{167f}\x{3001}-\x{10ffff}]++"
_TIDY = rf"\A{_WORD}(?: {_WORD})*+\z"


def within_ws(pattern: str) -> str:
    """A regex for whole cells that fit ``pattern`` once white space around it is removed."""
    return rf"\A{WS}*(?:{pattern}){WS}*\z"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.btrim(c, F.lit(WHITESPACE))


def worked_out_once(c: Column) -> Column:
    """``c``, which a later filter reads instead of working it out again.

    Spark copies expressions into filters above them, except those that depend on the partition.
    """
    return F.when(F.spark_partition_id() >= 0, c)


def normalize_text(c: Column) -> Column:
    """Strip, collapse inner white-space runs to one space, and turn empty into null."""
    spaced = F.translate(c, _NON_SPACE_WHITESPACE, " " * len(_NON_SPACE_WHITESPACE))
    collapsed = F.when(F.instr(spaced, "  ") > 0, F.regexp_replace(spaced, " {2,}", " ")).otherwise(spaced)
    tidy = F.btrim(collapsed, F.lit(" "))
    return F.when(c.rlike(_TIDY), c).otherwise(F.nullif(tidy, F.lit("")))


def starts_up_to(c: Column, last: str) -> Column:
    """Whether the cell is empty or begins with an ASCII character up to ``last`` or one beyond ASCII.

    Comparing bytes is far faster than a regular expression, so this settles most cells before one is tried.
    """
    return (c < chr(ord(last) + 1)) | (c >= "\x7f")


def is_blank(c: Column) -> Column:
    """Non-empty and made only of white space."""
    return starts_up_to(c, " ") & c.rlike(rf"\A{WS}+\z")


def has_control_char(c: Column) -> Column:
    """Holds a character below 32 other than tab, line feed and carriage return."""
    return c.rlike(CONTROL_CHAR)
