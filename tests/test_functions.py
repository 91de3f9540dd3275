"""Column functions against hand-derived cases, including odd values."""

import datetime as dt
import re

from pyspark.sql import functions as F

from tillroll.functions import (
    clean_numeric, has_control_char, is_blank, normalize_id, normalize_text, parse_date, parse_mixed_date,
    parse_time, phone_digits, profile_null, read_null, replace_placeholders, round_half_even, to_number,
)

from conftest import one_column


def apply(spark, fn, values):
    df = one_column(spark, values).withColumn("_i", F.monotonically_increasing_id())
    rows = df.select("_i", fn(F.col("v")).alias("out")).orderBy("_i").collect()
    return [r.out for r in rows]


D = dt.date


def test_parse_date_layouts(spark):
    cases = {
        "05-08-23": D(2023, 5, 8), "01-10-24": D(2024, 1, 10), "9/18/2023": D(2023, 9, 18),
        "13-08-23": D(2023, 8, 13), "05.08.23": D(2023, 8, 5), "20230918": D(2023, 9, 18),
        "Sep 8, 2023": D(2023, 9, 8), "September 8, 2023": D(2023, 9, 8), "8 sep 2023": D(2023, 9, 8),
        "8 SEPTEMBER 2023": D(2023, 9, 8), "01-01-50": D(2050, 1, 1), "01-01-51": D(1951, 1, 1),
        "01-01-2051": D(2051, 1, 1), "2024-05-08": D(2024, 5, 8), "2024/5/8": D(2024, 5, 8),
        "8.5.2024": D(2024, 5, 8), "12252024": D(2024, 12, 25), " \t1/15/2040 ": D(2040, 1, 15),
        "2024-05-08T10:11:12": D(2024, 5, 8), "2024-05-08 23:59:59": D(2024, 5, 8),
        "25-12-24": D(2024, 12, 25), "2/29/2024": D(2024, 2, 29),
    }
    assert apply(spark, parse_date, list(cases)) == list(cases.values())


def test_parse_date_rejects(spark):
    bad = ["abc123", "2/30/2023", "2/29/2023", "", "   ", None, "2024-05-08 25:00:00", "Sept 8, 2023",
           "13/13/2024", "5-8-202", "2024-5-8-1", "00/00/0000", "1e6"]
    assert apply(spark, parse_date, bad) == [None] * len(bad)


def test_parse_date_is_small_enough_for_the_jvm_to_compile(spark, capsys):
    """The JVM interprets methods of more than 8,000 bytes, which makes each row far slower."""
    spark.range(1).select(parse_date(F.col("id").cast("string"))).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:\s*(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_parse_mixed_date(spark):
    vals = ["01-01-68", "01-01-69", "2024-05-08", "5/8/2024", "20240508", "May 8, 2024", "5/8/24", "2024-5-8", None]
    assert apply(spark, parse_mixed_date, vals) == [
        D(2068, 1, 1), D(1969, 1, 1), D(2024, 5, 8), D(2024, 5, 8), None, None, None, None, None
    ]


def test_parse_time(spark):
    vals = ["8:42:04", "22:03:55", "4:06:29", "25:61:00", "24:00:00", "7:5", "12:30", "noon", "08:15:30 PM", "", None, "0:0:0"]
    assert apply(spark, parse_time, vals) == [
        "08:42:04", "22:03:55", "04:06:29", None, None, None, None, None, None, None, None, "00:00:00"
    ]


def test_normalize_text(spark):
    vals = [" John   Doe\t", " ", "", None, "a  b\x1c", "N/A", "x\x07y", "Café  au\nlait"]
    assert apply(spark, normalize_text, vals) == ["John Doe", None, None, None, "a b", "N/A", "x\x07y", "Café au lait"]


def test_normalize_text_is_idempotent(spark):
    vals = ["  a  b  ", "\t\tx\n\ny ", "plain", "　wide　space　"]
    once = apply(spark, normalize_text, vals)
    assert apply(spark, normalize_text, once) == once
    for v in once:
        assert v == v.strip() and "  " not in v


def test_phone_digits(spark):
    vals = ["(123) 456-7890", "123-456-7890", "1234567890.0", "+1 2345678901", "12345", "", None, "12345678901234"]
    assert apply(spark, phone_digits, vals) == [
        "1234567890", "1234567890", "1234567890", "12345678901", None, None, None, "12345678901234"
    ]


def test_numbers(spark):
    vals = ["-100", "0", "x", "3.0", "2024.0", "1e6", "$12.5", "1d", " 5 ", "nan", "ten", ".5", None, "Infinity"]
    assert apply(spark, to_number, vals) == [
        -100.0, 0.0, None, 3.0, 2024.0, 1e6, None, None, 5.0, None, None, 0.5, None, None
    ]
    assert apply(spark, clean_numeric, vals) == [
        None, 0.0, None, 3.0, 2024.0, 1e6, None, None, 5.0, None, None, 0.5, None, None
    ]


def test_normalize_id(spark):
    vals = ["47382.0", "007", "0", "12.5", "-5", "1e3", "abc", "", None, " 1001.00 ", "000"]
    assert apply(spark, normalize_id, vals) == ["47382", "7", "0", None, None, None, None, None, None, "1001", "0"]


def test_null_tokens(spark):
    vals = ["?", "-", "\t", "none", "Same-Day", "NA", "nan", " N/A", "", "NULL", "Null"]
    assert apply(spark, replace_placeholders, vals) == [
        None, None, None, "none", "Same-Day", None, "nan", " N/A", None, None, "Null"
    ]
    assert apply(spark, read_null, vals) == ["?", "-", "\t", "none", "Same-Day", None, None, " N/A", None, None, "Null"]
    assert apply(spark, profile_null, vals) == [None, None, None, "none", "Same-Day", None, None, " N/A", None, None, "Null"]


def test_blank_and_control(spark):
    vals = ["  ", "\t", "", "a", None, "x\x1by", "tab\tok"]
    assert apply(spark, is_blank, vals) == [True, True, False, False, None, False, False]
    assert apply(spark, has_control_char, vals) == [False, False, False, False, None, True, False]


def test_round_half_even(spark):
    # Scale, round half to even, unscale: -2.675 * 100 is exactly -267.5 in binary, so it rounds to -268.
    df = spark.createDataFrame([(123.456,), (1.015,), (0.125,), (-2.675,)], "x double")
    out = [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()]
    assert out == [123.46, 1.01, 0.12, -2.68]
    pts = [r[0] for r in spark.createDataFrame([(123.456,)], "x double").select(round_half_even(F.col("x") * F.lit(0.1), 2)).collect()]
    assert pts == [12.35]


def test_parse_date_extra_formats(spark):
    vals = ["2024.05.08", "05-08-24"]
    out = apply(spark, lambda c: parse_date(c, extra_formats=("yyyy.MM.dd",)), vals)
    assert out == [D(2024, 5, 8), D(2024, 5, 8)]
