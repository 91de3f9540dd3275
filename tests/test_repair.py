"""Repairs of quarantined rows, worked out by hand.  All rows are made up for the tests."""

import pytest
from test_operators import landed

from tillroll.operators import repair, validation
from tillroll.plans import quality
from tillroll.sources import sinks

SALE = {"Total_Purchases": "4", "Amount": "25", "Total_Amount": "100"}
ROWS = [
    {"Transaction_ID": "1", **SALE, "Customer_ID": "7", "City": "Oslo", "Email": "a@example.com"},
    {"Transaction_ID": "2", **SALE, "Customer_ID": "7", "City": "Oslo", "Email": "b@example.com"},
    {"Transaction_ID": "3", **SALE, "Amount": "$25"},
    {"Transaction_ID": "4", **SALE, "Total_Purchases": "0", "Total_Amount": "90"},
    {"Transaction_ID": "5", **SALE, "Total_Purchases": "0"},
    {"Transaction_ID": "6", **SALE, "Amount": "0", "Total_Amount": None},
    {"Transaction_ID": "7", **SALE, "Date": "2024-03-05", "Year": None, "Month": "NA"},
    {"Transaction_ID": "8", **SALE, "Customer_ID": "7", "City": None, "Email": None},
    {"Transaction_ID": "1", **SALE, "Customer_ID": "7", "City": None, "Email": "a@example.com"},
    {"Transaction_ID": "3", **SALE, "Total_Amount": "-1"},
    {"Transaction_ID": "9", **SALE, "Customer_ID": None},
]


@pytest.fixture(scope="module")
def repaired(spark):
    good, bad = validation.split_good_bad(validation.validate(landed(spark, ROWS)))
    return {r.row_id: r for r in repair.repair_rows(good, bad).collect()}


def test_each_bad_row_is_repaired_as_far_as_the_data_tells(repaired):
    got = {i: (r.repaired_columns, r.Validation_Errors) for i, r in repaired.items()}
    assert got == {
        3: (["Amount"], None),
        4: ([], "Zero Total_Purchases; "),
        5: (["Total_Purchases"], None),
        6: ([], "Missing values; Zero Amount; "),
        7: (["Year", "Month"], None),
        8: (["City"], "Missing values; "),
        9: (["City"], "Duplicate; "),
        10: (["Total_Amount"], "Duplicate; "),
        11: ([], "Missing values; "),
    }
    assert (repaired[3].Amount, repaired[5].Total_Purchases, repaired[10].Total_Amount) == (25.0, 4.0, 100.0)
    assert (repaired[7].Year, repaired[7].Month, repaired[8].City, repaired[8].Email) == (2024.0, "March", "Oslo", None)


def test_repaired_rows_move_to_the_clean_table_once(spark, tmp_path):
    paths = quality.run_cleaning(landed(spark, ROWS), str(tmp_path))
    stored = lambda name: sorted(r.row_id for r in sinks.read_back(spark, paths[name]).collect())
    before = quality.run_repair(spark, paths)
    assert (stored("clean"), stored("quarantine")) == ([1, 2, 3, 5, 7], [4, 6, 8, 9, 10, 11])
    cells = {tuple(r) for r in sinks.read_back(spark, str(tmp_path / "repaired_cells")).collect()}
    assert cells == {("Amount", 1), ("Total_Purchases", 1), ("Year", 1), ("Month", 1), ("City", 2), ("Total_Amount", 1)}
    # The quarantine as it was before the repair: what an interrupted run leaves behind.
    sinks.write_table(before.drop(repair.REPAIRED_COL), paths["quarantine"])
    quality.run_repair(spark, paths)
    assert stored("clean") == [1, 2, 3, 5, 7]


def test_nothing_to_repair(spark):
    good, bad = validation.split_good_bad(validation.validate(landed(spark, ROWS[:2])))
    assert repair.repair_rows(good, bad).count() == 0
