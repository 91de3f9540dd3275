"""Column expressions shared by every job.  All are native Spark expressions."""

from tillroll.functions.dates import parse_date, parse_mixed_date, parse_time
from tillroll.functions.nulls import is_read_null, profile_null, read_null, replace_placeholders
from tillroll.functions.numbers import (
    clean_numeric, exact_sum, normalize_id, phone_digits, round_half_even, to_number,
)
from tillroll.functions.text import has_control_char, is_blank, normalize_text, strip_ws, worked_out_once

__all__ = [
    "parse_date", "parse_mixed_date", "parse_time", "is_read_null", "profile_null", "read_null",
    "replace_placeholders", "clean_numeric", "exact_sum", "normalize_id", "phone_digits",
    "round_half_even", "to_number", "has_control_char", "is_blank", "normalize_text", "strip_ws",
    "worked_out_once",
]
