"""Customer versions, scores over time and recommendations, worked out by hand.  All rows are made up for the tests."""

import datetime as dt
import random

import pytest

from tillroll.operators import baskets, history, ordering, warehouse


def day(text):
    return dt.date.fromisoformat(text)


def test_versions_are_runs_of_equal_purchases(spark):
    """The guest's rows fill several ranges, so runs and version numbers go over their edges."""
    choose = random.Random(1)
    guest = [("10001", day("2024-01-01") + dt.timedelta(i // 7), "08:00:00", i, choose.choice("NNNG")) for i in range(400)]
    rows = guest + [("1", day("2024-03-01"), "09:00:00", 900, "N"), ("1", day("2024-03-01"), "08:00:00", 901, "N"), ("1", day("2024-02-01"), "10:00:00", 902, "G"), ("2", day("2024-01-01"), "08:00:00", 903, "N")]
    good = spark.createDataFrame([(*r, "Ulm") for r in rows], "Customer_ID string, Date date, Time string, row_id bigint, Customer_Segment string, City string").repartition(3)
    got = {}
    for r in history.customer_history(good, ["City", "Customer_Segment"]).collect():
        got.setdefault(r.customer_id, []).append((r.version, r.customer_segment, r.valid_from, r.valid_to, r.purchases))
    runs = []
    for r in guest:
        if runs and runs[-1][0] == r[4]:
            runs[-1][2] += 1
        else:
            runs.append([r[4], r[1], 1])
    ends = [r[1] for r in runs[1:]] + [None]
    assert sorted(got["10001"]) == [(i, s, start, end, n) for i, ((s, start, n), end) in enumerate(zip(runs, ends), 1)]
    assert sorted(got["1"]) == [(1, "G", day("2024-02-01"), day("2024-03-01"), 1), (2, "N", day("2024-03-01"), None, 2)]
    assert got["2"] == [(1, "N", day("2024-01-01"), None, 1)]


def test_neighbours_and_running_figures_go_over_the_ranges(spark):
    rows = ordering.with_positions(spark.range(50).selectExpr("id", "struct(id) as s"), ["id"], partitions=7)
    out = ordering.neighbour(ordering.neighbour(rows, rows["s"], "before"), rows["s"], "after", ahead=True)
    assert all((r.before and r.before.id, r.after and r.after.id) == (r.id - 1 if r.id else None, r.id + 1 if r.id < 49 else None) for r in out.collect())
    out = ordering.running(ordering.running(rows, rows["id"], "total"), -rows["id"], "most", largest=True)
    assert all((r.total, r.most) == (r.id * (r.id + 1) // 2, 0) for r in out.collect())


@pytest.fixture(scope="module")
def purchases(spark):
    rows = [(1, "2024-01-30", 10.0), (1, "2024-03-02", 5.0), (2, "2024-03-10", 1e30), (2, "2024-07-01", None), (None, "2024-05-01", 1.0), (3, None, 1.0)]
    rows = [(c, d and day(d), a) for c, d, a in rows]
    return spark.createDataFrame(rows, "customer_id bigint, transaction_day date, amount double")


def test_month_ends_carry_earlier_purchases_forward(purchases):
    got = {(str(r.snapshot_date), r.customer_id): (r.recency, r.frequency, r.monetary) for r in history.month_end_scores(purchases).collect()}
    assert got == {
        ("2024-01-31", 1): (1, 1, 10.0), ("2024-03-31", 1): (29, 2, 15.0), ("2024-07-31", 1): (151, 2, 15.0),
        ("2024-03-31", 2): (21, 1, 1e30), ("2024-07-31", 2): (30, 2, 1e30),
    }


def test_moves_count_customers_missing_on_one_side(spark):
    segments = [("2024-01-01", 1, "Lost"), ("2024-01-01", 2, "Lost"), ("2024-04-01", 2, "Champions"), ("2024-04-01", 3, "Lost"), ("2024-10-01", 3, "Lost")]
    segments = spark.createDataFrame([(day(d), c, s) for d, c, s in segments], "period_start date, customer_id bigint, rfm_segment string")
    got = {tuple(r) for r in history.count_moves(history.segment_moves(segments)).collect()}
    first = day("2024-01-01")
    assert got == {(first, "Lost", "Inactive", 1), (first, "Lost", "Champions", 1), (first, "Inactive", "Lost", 1)}


@pytest.mark.parametrize("together", [2, 512])
def test_recommendations_count_common_customers(spark, together):
    bought = {"guest": "abcdefg", "x": "ab", "y": "abc", "z": "h", "w": "ca"}
    rows = [(c, p) for c, ps in bought.items() for p in ps + ps[0]] + [(None, "a"), ("x", None)]
    got = baskets.recommend_products(spark.createDataFrame(rows, "c string, p string"), "c", "p", k=2, together=together).collect()
    table = {(r.product, r.position): (r.recommended_product, r.customers_both, r.confidence) for r in got}
    assert table["a", 1] == ("b", 3, 0.75) and table["a", 2] == ("c", 3, 0.75) and table["c", 1] == ("a", 3, 1.0) and table["g", 2] == ("b", 1, 1.0)
    assert {p for p, _ in table} == set("abcdefg") and len(table) == 14


def test_a_missing_sale_shows_in_the_reconciliation(spark):
    sales = [("a", 99.99), ("a", 250.0), ("b", None), ("c", 30.0)]
    ledger = [("a", "2", day("2024-01-01"), 9), ("b", "3", None, 7), ("b", "4", day("2024-05-01"), 3), ("d", "5", None, 1)]
    got = warehouse.reconcile_ledger(
        spark.createDataFrame(ledger, "customer_id string, transaction_id string, event_date date, balance_after bigint"),
        spark.createDataFrame(sales, "customer_id string, total_amount double"),
    )
    assert {tuple(r) for r in got.collect()} == {("a", 9, 34, -25), ("b", 7, 0, 7), ("c", 0, 3, -3), ("d", 1, 0, 1)}
