"""Values that are easy to lose: wide exports, repeated purchases, late originals, columns without numbers.

All rows are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_time
from tillroll.functions.numbers import exact_sum, phone_digits
from tillroll.operators import loyalty, profiling
from tillroll.schema import ROW_ID, SOURCE_COLUMNS

SCHEMA = f"{ROW_ID} bigint, " + ", ".join(f"{c} string" for c in SOURCE_COLUMNS)
GOOD = {
    "Transaction_ID": "11", "Customer_ID": "7", "Name": "Ann Lee", "Email": "ann@example.com", "Phone": "5555550100",
    "Date": "2024-03-05", "Time": "8:00:00", "Year": "2024", "Month": "March", "Age": "30", "Ratings": "4",
    "Total_Purchases": "2", "Amount": "10.5", "Total_Amount": "21",
}


def landed(spark, *rows):
    return spark.createDataFrame([(i, *[{**GOOD, **r}.get(c, "x") for c in SOURCE_COLUMNS]) for i, r in rows], SCHEMA)


def test_purchases_that_differ_only_in_their_id_both_stay(spark):
    feed = spark.createDataFrame(
        [(1, "2024-01-01", 5.0, "a"), (1, "2024-01-01", 5.0, "b"), (1, "2024-01-01", 5.0, "b")],
        "customer_id bigint, transaction_date string, amount double, transaction_id string",
    )
    got = loyalty.prepare_feed(feed)
    assert got.columns == ["customer_id", "transaction_date", "transaction_day", "amount", "transaction_id"]
    assert sorted(r.transaction_id for r in got.collect()) == ["a", "b"]


def test_sums_are_exact_and_survive_very_large_amounts(spark):
    total = lambda *xs: spark.createDataFrame([(float(x),) for x in xs], "x double").agg(exact_sum(F.col("x"))).first()[0]
    assert total(0.1, 0.2, 0.3) == 0.6 and total("inf", 1) == float("inf")
    assert total(1e30, 1) == 1e30 and total(9e17, 0.5, -9e17) == 0.5
    per_customer = spark.createDataFrame([("a", 1e30), ("a", 1.0), ("b", 0.1), ("b", 0.2)], "c string, x double").groupBy("c").agg(exact_sum(F.col("x")))
    assert {tuple(r) for r in per_customer.collect()} == {("a", 1e30), ("b", 0.3)}


def test_a_final_line_break_is_not_part_of_a_time_or_phone(spark):
    row = spark.createDataFrame([("8:42:04\n", "5555550100.0\n")], "t string, p string").select(parse_time(F.col("t")), phone_digits(F.col("p"))).first()
    assert tuple(row) == (None, "55555501000")


def test_columns_without_values_have_their_rows(spark):
    raw = landed(spark, (1, {"Age": "-", "Amount": "0"}), (2, {"Age": "unknown", "Amount": "-0"}))
    described = {r.column: r for r in profiling.describe_numeric(raw).collect()}
    assert described["Age"]["count"] == 0 and described["Age"]["mean"] is None and described["Amount"]["count"] == 2
    profile = {r.column: r for r in profiling.column_profile(raw).collect()}
    assert profile["Amount"].unique_count == 1 and profile["Age"].missing_count == 2
    assert profiling.column_profile(raw.limit(0)).count() == len(SOURCE_COLUMNS)
    missing = [(r.column, r.missing_count) for r in profiling.missing_summary(raw).collect()]
    assert missing == [("Age", 2)]
