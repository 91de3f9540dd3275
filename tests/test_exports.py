"""Export files: what their lines hold, and clean data that reads back unchanged.  All rows are made up for the tests."""

import pytest

from tillroll.plans import quality
from tillroll.schema import SOURCE_COLUMNS
from tillroll.sources import sinks

GOOD = {
    "Transaction_ID": "1", "Customer_ID": "7", "Name": "Ann Lee", "Email": "ann@example.com", "Phone": "5555550100", "Address": "1 Main St",
    "City": "Ulm", "State": "BW", "Zipcode": "89073", "Country": "Germany", "Age": "40", "Gender": "Female", "Income": "High",
    "Customer_Segment": "New", "Date": "2024-02-01", "Year": "2024", "Month": "February", "Time": "8:05:00", "Total_Purchases": "2", "Amount": "10.5",
    "Total_Amount": "21", "Product_Category": "Books", "Product_Brand": "Own", "Product_Type": "Novel", "Feedback": "Good", "Shipping_Method": "Post",
    "Payment_Method": "Cash", "Order_Status": "Shipped", "Ratings": "5", "products": "Atlas",
}


def line(**cells):
    row = GOOD | cells
    return ",".join('"' + row[c].replace('"', '""') + '"' if set(row[c]) & set('," ') else row[c] for c in SOURCE_COLUMNS)


def as_lines(spark, files):
    rows = [(name, i, bytearray(text if isinstance(text, bytes) else text.encode())) for name, texts in files.items() for i, text in enumerate(texts, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line binary")


def test_clean_exports_read_back_unchanged(spark, tmp_path):
    header = ",".join(SOURCE_COLUMNS)
    odd = {"Name": "Bo\x07 \x1bRay\x1b", "Address": '5 "Old Mill" Court, Unit 1', "City": "Zürich", "products": '"', "Payment_Method": "\x07Cash", "Feedback": "\x00ok\\"}
    files = {
        "b.csv": [header, line(), line(Transaction_ID="2", **odd), line(Transaction_ID="3", Amount="0", Age="old")],
        "a.csv": [header, line(Transaction_ID="4"), line(), line(Transaction_ID="5", Email="")],
    }
    rows, paths = quality.run_export_cleaning(as_lines(spark, files), str(tmp_path))
    got = {(r.file_name, r.line_no): r for r in rows.collect()}
    errors = {place: r.Validation_Errors for place, r in got.items()}
    assert errors == {
        ("a.csv", 2): None, ("a.csv", 3): None, ("a.csv", 4): "Missing values; ", ("b.csv", 2): "Duplicate; ", ("b.csv", 3): None,
        ("b.csv", 4): "Invalid Age; Missing values; Zero Amount; ",
    }
    assert got["b.csv", 3].Address == odd["Address"] and got["b.csv", 3].products == '"' and got["b.csv", 3].City == "Zürich"
    for name, columns, wanted in [("clean_csv", SOURCE_COLUMNS, "Validation_Errors is null"), ("quarantine_csv", rows.columns[2:], "Validation_Errors is not null")]:
        stored = rows.filter(wanted).select(*columns)
        back = sinks.read_csv_report(spark, paths[name], stored.schema)
        assert sorted(map(repr, back.collect())) == sorted(map(repr, stored.collect()))
    assert tuple(sinks.read_back(spark, paths["row_counts"]).first()) == (3, 3)
