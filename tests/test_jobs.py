"""The stored outputs of the jobs and the figures of the loyalty programme, worked out by hand.

All rows are made up for the tests.
"""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from test_operators import landed

from tillroll.operators import loyalty, validation
from tillroll.plans import loyalty as loyalty_plans
from tillroll.plans import quality, warehouse


@pytest.fixture(scope="module")
def purchases(spark):
    """Customer 1 buys for 10 and 30, customer 2 for 20; one purchase has no customer."""
    rows = [(1, "2024-01-01", 10.0), (1, "2024-01-11", 30.0), (2, "2024-01-06", 20.0), (None, "2024-01-21", 5.0)]
    return spark.createDataFrame(rows, "customer_id bigint, transaction_date string, amount double")


@pytest.fixture(scope="module")
def accrued(purchases):
    return loyalty.accrue_points(loyalty.prepare_feed(purchases)).cache()


def test_points_and_balances(accrued):
    assert sorted(r.accrued_points for r in accrued.collect()) == [0.5, 1.0, 2.0, 3.0]
    balances = loyalty.point_balances(accrued)
    assert {tuple(r) for r in balances.collect()} == {(1, 4.0), (2, 2.0)}
    attached = {(r.customer_id, r.amount, r.total_point_balance) for r in loyalty.attach_balance(accrued, balances).collect()}
    assert attached == {(1, 10.0, 4.0), (1, 30.0, 4.0), (2, 20.0, 2.0), (None, 5.0, None)}


def test_rfm_measures_count_back_from_the_latest_or_a_given_day(accrued):
    latest = loyalty.rfm_measures(accrued)
    assert {tuple(r) for r in latest.collect()} == {(1, 10, 2, 40.0), (2, 15, 1, 20.0)}
    given = loyalty.rfm_measures(accrued, as_of=dt.date(2024, 1, 12))
    assert {(r.customer_id, r.recency) for r in given.collect()} == {(1, 1), (2, 6)}


def test_rfm_summary_and_programme_report(accrued):
    summary = loyalty.rfm_summary(loyalty.rfm_measures(accrued), accrued).first()
    assert tuple(summary) == (dt.date(2024, 1, 21), 12.5, 12.5, 1.5, 1.5, 30.0, 30.0)
    report = loyalty.loyalty_report(accrued, loyalty.point_balances(accrued)).first()
    assert tuple(report) == (4, dt.date(2024, 1, 1), dt.date(2024, 1, 21), 6.5, 1.625, 2, 6.0, 3.0, 4.0)


def test_segment_shares_leave_out_customers_without_a_score(spark):
    scored = spark.createDataFrame([("Lost",), ("Lost",), ("Lost",), ("Champions",), (None,)], "rfm_segment string")
    assert [tuple(r) for r in loyalty.segment_distribution(scored).collect()] == [("Champions", 1, 25.0), ("Lost", 3, 75.0)]


def test_customer_aggregates(purchases):
    got = {tuple(r) for r in loyalty.customer_aggregates(purchases).collect()}
    day = lambda d: dt.date(2024, 1, d)
    assert got == {(1, 2, 40.0, 20.0, day(1), day(11), 10), (2, 1, 20.0, 20.0, day(6), day(6), 15)}


def test_loyalty_job_exports_every_purchase_as_csv(spark, purchases, tmp_path):
    paths = loyalty_plans.run_loyalty(purchases, str(tmp_path), csv=True)
    exported = spark.read.csv(paths["enriched_csv"], header=True)
    got = {(r.customer_id, r.amount, r.total_point_balance, r.monetary) for r in exported.collect()}
    assert got == {("1", "10.0", "4.0", "40.0"), ("1", "30.0", "4.0", "40.0"), ("2", "20.0", "2.0", "20.0"), (None, "5.0", None, None)}


def test_cleaning_job_exports_both_sides_as_csv(spark, tmp_path):
    raw = landed(spark, [{"Transaction_ID": "11", "products": 'A "fine", long novel'}, {"Transaction_ID": "12", "Date": "someday"}])
    paths = quality.run_cleaning(raw, str(tmp_path), csv=True)
    read = lambda name: spark.read.csv(paths[name], header=True, escape='"').collect()
    (clean,), (bad,) = read("clean_csv"), read("quarantine_csv")
    assert (clean.Transaction_ID, clean.products) == ("11", 'A "fine", long novel')
    assert bad.Transaction_ID == "12" and bad[validation.ERRORS_COL]


def test_a_broken_key_stops_the_load_before_anything_is_stored(spark, tmp_path, monkeypatch):
    good = validation.good_rows(landed(spark, [{}, {"Transaction_ID": "12", "Customer_ID": "8"}]))
    root = str(tmp_path / "warehouse")
    whole = warehouse.warehouse.customer_master
    monkeypatch.setattr(warehouse.warehouse, "customer_master", lambda rows: whole(rows).filter(F.col("customer_id") != "8"))
    with pytest.raises(warehouse.KeyViolation, match="customer_master"):
        warehouse.run_keyed_load(good, root)
    assert not os.path.exists(root)


def test_preview_shows_the_first_rows_by_key(spark, tmp_path):
    good = validation.good_rows(landed(spark, [{"Transaction_ID": str(n), "Customer_ID": str(n)} for n in (13, 11, 12)]))
    paths = warehouse.run_keyed_load(good, str(tmp_path))
    shown = warehouse.preview_stored({name: spark.read.parquet(path) for name, path in paths.items()}, k=2).collect()
    assert len(shown) == 9  # Two of each table, and the only product.
    ids = [str(json.loads(r.row)["transaction_id"]) for r in shown if r.table_name == "sales_transactions"]
    assert sorted(ids) == ["11", "12"]
