"""Operators against brute-force results and hand-derived cases on rows built here."""

import datetime as dt
import re
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillroll.operators import loyalty, ordering, profiling, validation, warehouse
from tillroll.schema import SOURCE_COLUMNS

# A complete, valid landed row; tests override single cells.  Values are made up for the tests.
BASE = {
    "Transaction_ID": "1000001", "Customer_ID": "20001", "Name": "Ada Lane", "Email": "ada@example.com",
    "Phone": "5550001111", "Address": "1 Main Street", "City": "Tavton", "State": "North", "Zipcode": "12345",
    "Country": "Norland", "Age": "40", "Gender": "Female", "Income": "Low", "Customer_Segment": "Gold",
    "Date": "01-02-24", "Year": "2024", "Month": "January", "Time": "8:42:04", "Total_Purchases": "2",
    "Amount": "10.5", "Total_Amount": "21.0", "Product_Category": "Books", "Product_Brand": "Inkwell",
    "Product_Type": "Novel", "Feedback": "Good", "Shipping_Method": "Standard", "Payment_Method": "Cash",
    "Order_Status": "Delivered", "Ratings": "4", "products": "Classic Novel",
}
RAW_SCHEMA = "row_id bigint, " + ", ".join(f"{c} string" for c in SOURCE_COLUMNS)


def landed(spark, rows):
    data = []
    for i, over in enumerate(rows, start=1):
        r = dict(BASE)
        r.update(over)
        data.append(tuple([r.pop("row_id", i)] + [r[c] for c in SOURCE_COLUMNS]))
    return spark.createDataFrame(data, RAW_SCHEMA)


# --- ordering -----------------------------------------------------------------------

def test_positions_match_sort(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["a", "b", "hot", "hot", "hot"]), i, rnd.randint(0, 9)) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, id bigint, w bigint")
    out = ordering.with_positions(df, ["g", "id"], weight="w", partitions=5).toPandas()
    want = pd.DataFrame(rows, columns=["g", "id", "w"]).sort_values(["g", "id"]).reset_index(drop=True)
    want["pos"] = np.arange(1, len(want) + 1)
    want["cum"] = want["w"].cumsum()
    got = out.sort_values(["g", "id"]).reset_index(drop=True)
    assert list(got["_pos"]) == list(want["pos"])
    assert list(got["_cum"]) == list(want["cum"])


def test_group_running_sum_with_hot_group(spark):
    rnd = random.Random(3)
    # One customer holds about a third of the rows; ranges split it across partitions.
    rows = [("hot" if i % 3 == 0 else f"c{rnd.randint(0, 30)}", i, rnd.randint(0, 5)) for i in range(600)]
    rows.append((None, 10_000, 4))
    df = spark.createDataFrame(rows, "cust string, id bigint, pts bigint")
    out = ordering.with_group_running_sum(df, "cust", ["id"], "pts", "bal", partitions=7).toPandas()
    want = pd.DataFrame(rows, columns=["cust", "id", "pts"]).sort_values(["cust", "id"], na_position="last")
    want["bal"] = want.groupby(want["cust"].fillna("<null>"))["pts"].cumsum()
    want["pos"] = np.arange(1, len(want) + 1)
    got = out.set_index("id").loc[want["id"]]
    assert list(got["bal"]) == list(want["bal"])
    assert list(got["_pos"]) == list(want["pos"])


def test_exact_quantiles_match_numpy(spark):
    rnd = random.Random(11)
    groups = {"a": [rnd.randint(0, 50) for _ in range(101)], "b": [5.0], "c": [1, 2, 3, 4, 10], "d": [7, 7, 7, 7]}
    rows = [(g, float(v)) for g, vals in groups.items() for v in vals]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.01, 0.2, 0.25, 0.5, 0.75, 0.99]
    names = [f"q{i}" for i in range(len(probs))]
    got = {r["g"]: r for r in ordering.quantiles_wide(df, "g", "v", probs, names).collect()}
    for g, vals in groups.items():
        for p, n in zip(probs, names):
            assert math.isclose(got[g][n], float(np.percentile(vals, p * 100)), rel_tol=1e-12, abs_tol=1e-12)


def test_rank_bucket_formula(spark):
    df = spark.createDataFrame([(r, 6) for r in range(1, 7)] + [(1, 1)], "r bigint, n bigint")
    out = [x[0] for x in df.select(ordering.rank_bucket(F.col("r"), F.col("n"), 4)).collect()]
    assert out == [1, 1, 2, 3, 4, 4, 1]


def test_sample_is_stable_and_whole(spark):
    df = spark.range(1000).withColumnRenamed("id", "k")
    a = sorted(r.k for r in ordering.sample_rows(df.repartition(3), "k", 5, seed=0).collect())
    b = sorted(r.k for r in ordering.sample_rows(df.repartition(11), "k", 5, seed=0).collect())
    assert a == b and len(set(a)) == 5
    assert ordering.sample_rows(df.limit(3), "k", 5).count() == 3


# --- validation ---------------------------------------------------------------------

def test_validation_messages(spark):
    raw = landed(spark, [
        {},
        {"Date": "abc123"},
        {"Amount": "-100", "Total_Amount": "0"},
        {"Name": "  Ada   Lane\t"},            # equal to row 1 once cleaned: a duplicate
        {"Phone": "12345"},
        {"Time": "25:61:00", "Total_Purchases": "0"},
        {"Transaction_ID": "NA"},
    ])
    out = {r.row_id: r.Validation_Errors for r in validation.validate(raw).collect()}
    assert out[1] is None
    assert out[2] == "Invalid Date; Missing values; "
    assert out[3] == "Invalid Amount; Missing values; Zero Total_Amount; "
    assert out[4] == "Duplicate; "
    assert out[5] == "Missing values; "
    assert out[6] == "Invalid Time; Missing values; Zero Total_Purchases; "
    assert out[7] == "Missing values; "


def test_good_plus_bad_is_input(spark):
    raw = landed(spark, [{}, {"Date": "x"}, {}, {"Amount": "0"}])
    good, bad = validation.split_good_bad(validation.validate(raw))
    assert good.count() + bad.count() == 4
    assert sorted(r.row_id for r in good.collect()) == [1]


def test_audit_messages(spark):
    raw = landed(spark, [{"Amount": "-100", "Total_Amount": "0"}, {"Feedback": "  "}, {}, {"row_id": 9}])
    out = {r.row_id: r.Data_Quality_Issues for r in validation.audit_problem_rows(raw).collect()}
    assert out[1] == "Negative Amount; Zero Total_Amount; "
    assert out[2] == "Empty Feedback; "
    assert out[3] == "Duplicate; " and out[9] == "Duplicate; "


# --- profiling ----------------------------------------------------------------------

def _numbers_table(spark, values):
    return landed(spark, [{"Amount": str(v)} for v in values])


def test_advanced_stats_case(spark):
    raw = _numbers_table(spark, [1, 2, 3, 4, 10])
    row = [r for r in profiling.advanced_stats(raw).collect() if r.column == "Amount"][0]
    assert row.median == 3 and math.isclose(row.variance, 12.5) and row.iqr == 2
    assert math.isclose(row.skewness, 1.697056, rel_tol=1e-6) and math.isclose(row.kurtosis, 3.152, rel_tol=1e-6)
    const = [r for r in profiling.advanced_stats(raw).collect() if r.column == "Year"][0]
    assert const.skewness == 0 and const.kurtosis == 0


def test_iqr_case(spark):
    raw = _numbers_table(spark, [1, 2, 3, 4, 10])
    rows = {r.k: r for r in profiling.iqr_outliers(raw).collect() if r.column == "Amount"}
    assert (rows[1.5].lower, rows[1.5].upper, rows[1.5].outliers) == (-1.0, 7.0, 1)
    assert (rows[3.0].lower, rows[3.0].upper, rows[3.0].outliers) == (-4.0, 10.0, 0)


def test_histogram_counts_sum(spark):
    vals = [0.5, 1, 1, 2, 3.75, 9, 10]
    raw = _numbers_table(spark, vals)
    hist = [r for r in profiling.histograms(raw).collect() if r.column == "Amount"]
    assert len(hist) == 50 and sum(r["count"] for r in hist) == len(vals)
    assert hist[-1]["count"] == 1 and hist[0]["count"] == 1


# --- loyalty --------------------------------------------------------------------------

def test_rfm_quintiles_brute_force(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.choice([0, 1, 1, 2, 5, 9, None]), rnd.randint(1, 6), float(rnd.choice([10, 20, 20, 35, 80, 400])))
            for i in range(1, 61)]
    measures = spark.createDataFrame(rows, "customer_id bigint, recency bigint, frequency bigint, monetary double")
    got = {r.customer_id: r for r in loyalty.rfm_quintiles(measures).collect()}
    pdf = pd.DataFrame(rows, columns=["customer_id", "recency", "frequency", "monetary"])
    r_edges = np.percentile(pdf["recency"].dropna(), [20, 40, 60, 80])
    m_edges = np.percentile(pdf["monetary"], [20, 40, 60, 80])
    ranked = pdf.sort_values(["frequency", "customer_id"]).reset_index(drop=True)
    n = len(ranked)
    f_score = {c: max(1, math.ceil(r * 5 / (n - 1))) for r, c in enumerate(ranked["customer_id"])}
    for c, rec, _, mon in rows:
        r = None if rec is None else 6 - (1 + int(sum(e < rec for e in r_edges)))
        m = 1 + int(sum(e < mon for e in m_edges))
        assert got[c].R_score == r and got[c].M_score == m and got[c].F_score == f_score[c]
        total = None if r is None else r + f_score[c] + m
        assert got[c].RFM_score == total


def test_segments(spark):
    df = spark.createDataFrame([(13,), (12,), (9,), (6,), (4,), (None,)], "s bigint")
    out = [r[0] for r in df.select(loyalty.segment(F.col("s"))).collect()]
    assert out == ["Champions", "Loyal Customers", "Potential Loyalists", "At Risk", "Lost", None]


def test_feed_preparation(spark):
    feed = spark.createDataFrame(
        [(1, "2024-01-05", 10.0), (1, "2024-01-05", 10.0), (2, "01/06/2024", None), (2, "01/06/2024", float("nan")),
         (None, "N/A", 30.0), (3, "2024-02-30", -5.0)],
        "customer_id bigint, transaction_date string, amount double",
    )
    imputed = sorted((r.amount for r in loyalty.impute_missing(feed).collect()), key=lambda x: (x is None, x))
    assert imputed == [-5.0, 10.0, 10.0, 10.0, 10.0, 30.0]     # median of -5, 10, 10, 30 is 10
    prepared = loyalty.prepare_feed(feed).collect()
    assert len(prepared) == 4                                  # the two repeats and the two imputed rows merge
    days = {(r.customer_id, r.transaction_date): r.transaction_day for r in prepared}
    assert days[(2, "01/06/2024")] == dt.date(2024, 1, 6) and days[(3, "2024-02-30")] is None
    conv = loyalty.convert_temporal(feed).select("column_converts").distinct().collect()
    assert [r[0] for r in conv] == [False]


def test_quartiles_top_customers(spark):
    aggs = spark.createDataFrame(
        [(c, n, float(s), float(s) / max(n, 1), None, None, rec) for c, n, s, rec in
         [(1, 5, 500, 1), (2, 1, 20, 40), (3, 3, 90, 3), (4, 2, 60, None), (5, 4, 300, 2), (6, 1, 15, 60)]],
        "customer_id bigint, num_transactions bigint, total_spent double, avg_spent double, "
        "first_purchase date, last_purchase date, recency_days bigint",
    )
    rfm = {r.customer_id: r for r in loyalty.rfm_quartiles(aggs).collect()}
    assert rfm[4].R_rank is None and rfm[4].RFM_score is None
    assert (rfm[1].R_rank, rfm[1].F_rank, rfm[1].M_rank) == (4, 4, 4)
    top = loyalty.top_customers(loyalty.rfm_quartiles(aggs)).collect()
    assert [r.customer_id for r in top][:1] == [1] and [r.position for r in top] == list(range(1, len(top) + 1))


# --- warehouse ------------------------------------------------------------------------

def _good(spark, rows):
    return validation.good_rows(landed(spark, rows))


def test_ledger_case(spark):
    sales = spark.createDataFrame(
        [("9", "7", dt.date(2024, 1, 1), 99.99), ("10", "7", dt.date(2024, 1, 1), None), ("11", "7", dt.date(2024, 1, 2), 250.0),
         ("12", "8", None, 15.0), ("13", "8", dt.date(2024, 1, 1), 5.0)],
        "transaction_id string, customer_id string, date date, total_amount double",
    )
    rows = warehouse.loyalty_ledger(sales).orderBy("loyalty_txn_id").collect()
    assert [r.transaction_id for r in rows] == ["10", "9", "11", "13", "12"]    # ids compare as text
    assert [r.points_earned for r in rows] == [0, 9, 25, 0, 1]
    assert [r.balance_after for r in rows] == [0, 9, 34, 0, 1]                 # null dates last
    assert [r.loyalty_txn_id for r in rows] == [f"L{i:07d}" for i in range(1, 6)]


def test_customer_analytics_case(spark):
    sales = spark.createDataFrame(
        [("1", "c", dt.date(2024, 1, 6), 100.0, "A", 4), ("2", "c", dt.date(2024, 1, 2), 50.0, "B", None),
         ("3", "d", dt.date(2024, 1, 10), 10.0, "A", None)],
        "transaction_id string, customer_id string, date date, total_amount double, product_type string, ratings bigint",
    )
    rows = {r.customer_id: r for r in warehouse.customer_analytics(sales).collect()}
    c = rows["c"]
    assert (c.recency, c.frequency, c.monetary, c.clv_score) == (4, 2, 150.0, 60.0)
    assert c.product_diversity == 2 and c.avg_rating == 4.0 and rows["d"].avg_rating == 0.0


def test_customer_master_first_non_null(spark):
    good = spark.createDataFrame(
        [(1, "c1", None, "X", dt.date(2024, 3, 1)), (2, "c1", "B", "Y", dt.date(2024, 1, 1))],
        "row_id bigint, Customer_ID string, Name string, City string, Date date",
    )
    for c in ["Email", "Phone", "Address", "State", "Zipcode", "Country", "Gender", "Income", "Customer_Segment"]:
        good = good.withColumn(c, F.lit("v"))
    good = good.withColumn("Age", F.lit(30.0))
    row = warehouse.customer_master(good).collect()[0]
    assert (row.name, row.city) == ("B", "X")
    assert (row.customer_since, row.last_purchase_date) == (dt.date(2024, 1, 1), dt.date(2024, 3, 1))


def test_sales_fact_and_product_keys(spark):
    good = _good(spark, [
        {"Transaction_ID": "5.0", "products": "Second"},
        {"Transaction_ID": "5", "Date": "03-04-24", "products": "Second"},
        {"Transaction_ID": "6", "products": "First", "Product_Type": "Poem"},
    ])
    sales = {r.transaction_id: r for r in warehouse.sales_transactions(good, "2025-01-01 00:00:00").collect()}
    assert set(sales) == {"5", "6"} and sales["5"].date == dt.date(2024, 1, 2) and sales["5"].month == 1
    keys = {r.product_full_name: r.product_key for r in warehouse.product_master(good).collect()}
    assert keys == {"Second": "P000001", "First": "P000002"}


def test_month_from_name_when_date_missing(spark):
    good = spark.createDataFrame(
        [(1, "t1", None, 2023.0, "April")], "row_id bigint, Transaction_ID string, Date date, Year double, Month string"
    )
    for c in ["Customer_ID", "Time", "Product_Category", "Product_Brand", "Product_Type", "Shipping_Method",
              "Payment_Method", "Order_Status", "Feedback"]:
        good = good.withColumn(c, F.lit("v"))
    for c in ["Total_Purchases", "Amount", "Total_Amount", "Ratings"]:
        good = good.withColumn(c, F.lit(1.0))
    row = warehouse.sales_transactions(good, "2025-01-01 00:00:00").collect()[0]
    assert (row.year, row.month) == (2023, 4)


def test_key_checks(spark):
    parent = spark.createDataFrame([("a",), ("b",)], "k string")
    child = spark.createDataFrame([("a",), ("z",), ("z",), (None,)], "k string")
    orphans = warehouse.check_foreign_key(child, "k", parent, "k").collect()
    assert [(r.k, r.rows) for r in orphans] == [("z", 2)]
    dup = warehouse.check_primary_key(child, ["k"]).collect()
    assert sorted((r.k or "", r.rows) for r in dup) == [("", 1), ("z", 2)]


# --- CSV exports ----------------------------------------------------------------------


@pytest.mark.parametrize("name", ["txn_raw", "loyalty_input", "export_lines"])
def test_project_tables_readable(spark, small_dir, name):
    assert spark.read.parquet(f"{small_dir}/{name}.parquet").count() > 0


def test_landing_delay_classes(spark):
    rows = [
        (1, "01-02-24", dt.datetime(2024, 1, 2, 9)), (2, "01-02-24", dt.datetime(2024, 1, 5)),
        (3, "01-02-24", dt.datetime(2024, 3, 1)), (4, "abc123", dt.datetime(2024, 1, 2)),
        (5, "01-10-24", dt.datetime(2024, 1, 2)), (6, "01-02-24", dt.datetime(2024, 6, 1)),
    ]
    raw = landed(spark, [{"row_id": i, "Date": d} for i, d, _ in rows])
    stamps = spark.createDataFrame([(i, t) for i, _, t in rows], "row_id bigint, landed_at timestamp_ntz")
    got = {r.delay_class: (r.rows, r.max_delay_days) for r in profiling.landing_delay_report(raw.join(stamps, "row_id")).collect()}
    assert got == {
        "0-1 days": (1, 0), "2-4 days": (1, 3), "31-75 days": (1, 59), "over 75 days": (1, 151),
        "no sale date": (1, None), "landed before sale": (1, -8),
    }


def test_csv_reader_row_ids_types_and_encoding(spark, tmp_path):
    # Made-up export file in Latin-1 with a quoted comma, doubled quotes and null tokens.
    text = 'Transaction_ID,Name,Amount,Time\n1001.0," Zoë ""Z"", Jr",12.5,8:42:04\n1002,NA,,9:00:00\n1003,Bo,-3,\n'
    path = tmp_path / "export.csv"
    path.write_bytes(text.encode("latin-1"))
    folder = tmp_path / "mixed"
    folder.mkdir()
    (folder / "a.csv").write_bytes(text.encode("latin-1"))
    (folder / "b.csv").write_bytes(text.replace("Bo", "Łucja").encode("utf-8"))
    from tillroll.sources import csv as csv_source

    assert {r.encoding for r in csv_source.file_encodings(spark, str(path)).collect()} == {"ISO-8859-1"}
    mixed = csv_source.read_any_encoding(spark, str(folder)).orderBy("row_id").collect()
    assert [r.Name for r in mixed] == [' Zoë "Z", Jr', None, "Bo", ' Zoë "Z", Jr', None, "Łucja"]
    rows = csv_source.read_any_encoding(spark, str(path)).orderBy("row_id").collect()
    assert [r.row_id for r in rows] == [1, 2, 3]
    assert rows[0].Name == ' Zoë "Z", Jr' and rows[1].Name is None
    assert [r.Amount for r in rows] == [12.5, None, -3.0]          # all present values numeric: typed double
    assert rows[0].Transaction_ID == 1001.0 and rows[2].Time is None


def test_cleaning_job_from_csv(spark, tmp_path):
    # Made-up export: one good row, its spacing-only copy, and a row with a negative amount.
    header = ",".join(SOURCE_COLUMNS)
    good = ",".join(BASE[c] for c in SOURCE_COLUMNS)
    copy = good.replace("Ada Lane", "Ada  Lane")
    bad = ",".join("-100" if c == "Amount" else BASE[c] for c in SOURCE_COLUMNS)
    src = tmp_path / "in.csv"
    src.write_text("\n".join([header, good, copy, bad]) + "\n", encoding="utf-8")
    from tillroll.plans import quality

    paths = quality.run_cleaning_csv(spark, str(src), str(tmp_path / "out"))
    clean = spark.read.parquet(paths["clean"]).collect()
    quarantine = {r.row_id: r.Validation_Errors for r in spark.read.parquet(paths["quarantine"]).collect()}
    assert [r.row_id for r in clean] == [1] and clean[0].Name == "Ada Lane"
    assert quarantine == {2: "Duplicate; ", 3: "Invalid Amount; Missing values; "}
    metrics = {(r.rule, r.column): r.rows for r in spark.read.parquet(paths["metrics"]).collect()}
    assert metrics[("good", None)] == 1 and metrics[("bad", None)] == 2 and metrics[("duplicate", None)] == 1


def test_convert_temporal_modes(spark):
    feed = spark.createDataFrame([(1, "2024-01-05", 1.0), (2, "soon", 2.0), (3, None, 3.0)],
                                 "customer_id bigint, transaction_date string, amount double")
    coerce = {r.customer_id: r.transaction_day for r in loyalty.convert_temporal(feed).collect()}
    keep = {r.customer_id: r.transaction_day for r in loyalty.convert_temporal(feed, on_error="keep").collect()}
    assert coerce == {1: dt.date(2024, 1, 5), 2: None, 3: None} and keep == {1: None, 2: None, 3: None}
    ok = feed.filter("customer_id != 2")
    assert [r.transaction_day for r in loyalty.convert_temporal(ok, on_error="keep").orderBy("customer_id").collect()] == [
        dt.date(2024, 1, 5), None
    ]


def test_value_distribution_small_code_lists(spark):
    raw = landed(spark, [{"Gender": g, "Name": f"N{i}"} for i, g in enumerate(["Male", "Female", "Male"] * 5)])
    out = profiling.value_distribution(raw, k=10, max_distinct=2).collect()
    cols = {r.column for r in out}
    assert "Gender" in cols and "Name" not in cols
    male = [r for r in out if r.column == "Gender" and r.value == "Male"][0]
    assert (male["rank"], male["count"], male.more_values) == (1, 10, 0)


def test_cells_that_fail_their_columns_kind(spark):
    # Made-up dates, one number with a letter in it and one control character.
    odd = {1: {"Date": "abc123"}, 2: {"Amount": "12x", "Time": "25:61:00"}, 3: {"Date": "abc123"}, 4: {"Payment_Method": "Ca\x07sh"}}
    raw = landed(spark, [{"row_id": i, **odd.get(i, {})} for i in range(1, 11)])
    rows = {r.row_id: r.failed_columns for r in profiling.unparsable_rows(raw).collect()}
    wanted = {"Date", "Time", "Amount", "Payment_Method"}
    assert {i: [c for c in rows.get(i, []) if c in wanted] for i in range(1, 11)} == {
        i: [c for c in SOURCE_COLUMNS if c in odd.get(i, {})] for i in range(1, 11)
    }
    report = {r.column: r for r in profiling.unparsable_report(raw).collect()}
    assert (report["Date"].unparsable_count, report["Date"].sample_unparsable_values) == (2, "abc123")
    assert (report["Amount"].unparsable_pct, report["Amount"].sample_unparsable_values) == (10.0, "12x")
    assert all(r.unparsable_count == sum(c in failed for failed in rows.values()) for c, r in report.items())


def test_unparsable_cells_are_found_without_a_shuffle(spark):
    """The sample of a column that seldom fails comes from all rows, that of the others from the first."""
    raw = landed(spark, [{"Amount": f"{i}x" if i % 2 else "5", "Total_Amount": "12?" if i in (3, 38) else "7"} for i in range(40)])
    report = {r.column: r for r in profiling.unparsable_report(raw, samples=2, early_rows=10).collect()}
    assert (report["Amount"].unparsable_count, report["Amount"].sample_unparsable_values) == (20, "1x | 3x")
    assert (report["Total_Amount"].unparsable_count, report["Total_Amount"].sample_unparsable_values) == (2, "12?")
    plan = profiling.unparsable_rows(raw)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_copies_with_repeated_and_null_keys(spark, monkeypatch):
    """Few copies are sent to every task, many are shuffled; both give each row its group."""
    rows = [(1, "a", None), (2, "a", None), (2, None, "a"), (None, "a", None), (5, "b", "b"), (5, "b", "b"), (6, "c", "c")]
    df = spark.createDataFrame(rows, "row_id bigint, x string, y string")
    want = sorted([(1, "a", 1, 3), (2, "a", 1, 3), (2, None, 2, 1), (None, "a", 1, 3), (5, "b", 5, 2), (5, "b", 5, 2), (6, "c", 6, 1)], key=str)
    for few in (1_000_000, 0):
        monkeypatch.setattr(validation, "FEW_ROWS", few)
        got = validation.with_copy_groups(df, ["x", "y"])
        assert sorted([(r.row_id, r.x, r._first, r._copies) for r in got.collect()], key=str) == want
        assert few == 0 or "SortMergeJoin" not in got._jdf.queryExecution().executedPlan().toString()


def test_cleaned_rows_are_stored_with_small_methods(spark, monkeypatch):
    """The long cleaning projection runs without whole-stage code; the session's own setting comes back."""
    from tillroll import session

    setting = "spark.sql.codegen.wholeStage"
    seen = []
    store = session.materialize
    monkeypatch.setattr(session, "materialize", lambda df: seen.append(spark.conf.get(setting)) or store(df))
    before = spark.conf.get(setting)
    assert session.materialize_wide(spark.range(3)).count() == 3
    assert seen == ["false"] and spark.conf.get(setting) == before


def test_reports_from_shared_counts_are_the_same(spark):
    """Reports that share one count of the cells or one summary of the measures say what they say alone."""
    odd = [{"Amount": a, "City": c} for a in ("1", "1.0", "-0", "0", "x", "NA", None, "7") for c in ("Norbury", " ", "?", None, "norbury")]
    raw = landed(spark, odd).coalesce(1)
    cells, summary = profiling.count_cells(raw), profiling.numeric_summary(raw)
    rows = lambda df: [tuple(r) for r in df.collect()]
    for name in ("column_profile", "cardinality_report", "categorical_summary", "value_distribution", "top_values", "category_counts"):
        report = getattr(profiling, name)
        assert rows(report(raw, cells=cells)) == rows(report(raw)), name
    for report in (profiling.advanced_stats, profiling.distribution_shape):
        assert rows(report(raw, summary)) == rows(report(raw))


def test_audit_reports_share_their_issues(spark):
    """The three audit reports say the same from issues found once."""
    raw = landed(spark, [{}, {"row_id": 3}, {"Amount": "0"}, {"Amount": "-2", "City": " "}, {"Date": "soon"}])
    audited = validation.audit_issues(raw)
    for report in (validation.audit_problem_rows, validation.quality_score, validation.issue_breakdown):
        assert sorted(report(raw, audited).collect()) == sorted(report(raw).collect())


def executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_unparsable_cells_are_judged_once(spark):
    raw = landed(spark, [{"row_id": i, "Date": "abc123"} for i in range(1, 4)])
    filters = [line for line in executed_plan(profiling.unparsable_rows(raw)).splitlines() if "Filter (" in line]
    assert filters and not any("RLIKE" in line for line in filters)


def test_invalid_cells_are_judged_in_small_methods(spark):
    raw = landed(spark, [{"row_id": 1, "Amount": "-5"}, {"row_id": 2}])
    found = validation.flag_invalid_cells(raw)
    assert [(r.row_id, r.column, r.value) for r in found.collect()] == [(1, "Amount", "-5")]
    # A star marks what is put into one method.
    assert not any("RLIKE" in line for line in executed_plan(found).splitlines() if re.match(r"\W*\*\(\d+\)", line))


def test_type_suggestions_take_first_cells_without_a_window(spark):
    raw = landed(spark, [{"row_id": i, "Name": None if i < 3 else "a-b" if i in (4, 6) else "ab", "City": "x/y" if i == 6 else "xy"} for i in range(1, 7)])
    first = {r.column for r in profiling.suggest_types(raw, sample=2).collect()}
    assert "Name" in first and "City" not in first
    assert "City" in {r.column for r in profiling.suggest_types(raw, sample=6).collect()}
    assert "Window" not in executed_plan(profiling.suggest_types(raw))
