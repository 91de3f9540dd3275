"""Loyalty programme queries over the purchase feed and the clean transactions, and the loyalty job."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import history, loyalty, repurchase, validation
from tillroll.operators.cleaning import clean_transactions
from tillroll.schema import NUMERIC_COLUMNS, ROW_ID, SOURCE_COLUMNS
from tillroll.session import materialize, output_root
from tillroll.sources import sinks
from tillroll.sources.tables import read_landed, read_loyalty_feed


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_loyalty_feed(spark, data_dir)


def _prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return loyalty.prepare_feed(_feed(spark, data_dir))


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing feed amounts filled with the median amount (repeats counted)."""
    return loyalty.impute_missing(_feed(spark, data_dir))


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per group of identical feed rows, with the number removed."""
    return loyalty.drop_duplicate_rows(_feed(spark, data_dir))


def convert_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed dates parsed, with a flag telling whether the whole column converted."""
    return loyalty.convert_temporal(_feed(spark, data_dir)).select(
        "customer_id", "transaction_date", "transaction_day", "column_converts"
    )


def prepare_loyalty_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed with amounts imputed, repeats removed and dates parsed; stores how many rows each step changed."""
    report = loyalty.prepare_report(_feed(spark, data_dir))
    sinks.write_table(report, os.path.join(output_root(spark), "loyalty_feed", "preparation"), partitions=1)
    return _prepared(spark, data_dir)


def accrue_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points at 0.1 per currency unit on every prepared purchase."""
    return loyalty.accrue_points(_prepared(spark, data_dir), rate=0.1)


def point_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's total points."""
    return loyalty.point_balances(loyalty.accrue_points(_prepared(spark, data_dir), rate=0.1), initial=0.0)


def rfm_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer."""
    return loyalty.rfm_measures(_prepared(spark, data_dir))


def rfm_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM quintile scores and segment per customer."""
    return loyalty.rfm_quintiles(loyalty.rfm_measures(_prepared(spark, data_dir)))


def approx_rfm_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM quintile scores with sketch-based value edges (rank error 1/20000), for very large customer sets."""
    return loyalty.rfm_quintiles(loyalty.rfm_measures(_prepared(spark, data_dir)), approx_accuracy=20000)


def attach_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prepared purchase with its customer's balance."""
    accrued = loyalty.accrue_points(_prepared(spark, data_dir), rate=0.1)
    # Stored, so that Spark shuffles both sides and can split a customer with very many purchases.
    return loyalty.attach_balance(accrued, materialize(loyalty.point_balances(accrued)))


def attach_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prepared purchase with its customer's balance, RFM measures, scores and segment."""
    prepared = _prepared(spark, data_dir)
    accrued = loyalty.accrue_points(prepared, rate=0.1)
    rfm = loyalty.rfm_quintiles(loyalty.rfm_measures(prepared))
    return loyalty.attach_rfm(accrued, materialize(loyalty.point_balances(accrued).join(rfm, "customer_id", "full")))


def rfm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reference date and mean and median of the RFM measures."""
    prepared = _prepared(spark, data_dir)
    return loyalty.rfm_summary(loyalty.rfm_measures(prepared), prepared)


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per RFM segment."""
    return loyalty.segment_distribution(loyalty.rfm_quintiles(loyalty.rfm_measures(_prepared(spark, data_dir))))


def loyalty_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row programme report."""
    accrued = loyalty.accrue_points(_prepared(spark, data_dir), rate=0.1)
    return loyalty.loyalty_report(accrued, loyalty.point_balances(accrued))


def customer_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer purchase aggregates of the raw feed, columns found by name."""
    return loyalty.customer_aggregates(_feed(spark, data_dir))


def customer_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of the per-customer purchase aggregates."""
    return loyalty.customer_summary_stats(loyalty.customer_aggregates(_feed(spark, data_dir)))


def rfm_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM quartile ranks of the per-customer aggregates."""
    return loyalty.rfm_quartiles(loyalty.customer_aggregates(_feed(spark, data_dir)))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five customers with the highest quartile RFM score."""
    return loyalty.top_customers(loyalty.rfm_quartiles(loyalty.customer_aggregates(_feed(spark, data_dir))), k=5)


# --- the loyalty job ------------------------------------------------------------------

def run_loyalty(
    feed: DataFrame, out_dir: str, customer: str = "customer_id", date: str = "transaction_date",
    amount: str = "amount", rate: float = 0.1, initial: float = 0.0, as_of: datetime.date | None = None,
    csv: bool = False,
) -> dict[str, str]:
    """Prepare the feed, accrue points, total balances, score RFM quintiles and export the results.

    Exports: enriched purchases (points, balance, RFM), the RFM table, the
    balance table, the programme report and the preparation counts.  With
    ``csv`` the enriched purchases are also exported as CSV.
    """
    prepared = materialize(loyalty.prepare_feed(feed, customer, date, amount))
    accrued = loyalty.accrue_points(prepared, amount=amount, rate=rate)
    balances = materialize(loyalty.point_balances(accrued, customer=customer, initial=initial))
    rfm = materialize(loyalty.rfm_quintiles(loyalty.rfm_measures(prepared, customer=customer, amount=amount, as_of=as_of), customer=customer))
    # One stored row for each customer and one join, which Spark can split where a customer has very many purchases.
    customers = materialize(balances.join(rfm, customer, "full"))
    enriched = accrued.join(customers, customer, "left")
    outputs = {
        "enriched_purchases": enriched,
        "rfm": rfm,
        "balances": balances,
        "loyalty_report": loyalty.loyalty_report(accrued, balances),
        "preparation": loyalty.prepare_report(feed, amount),
    }
    paths = {}
    for name, df in outputs.items():
        paths[name] = os.path.join(out_dir, name)
        sinks.write_table(df, paths[name])
    if csv:
        paths["enriched_csv"] = os.path.join(out_dir, "enriched_purchases_csv")
        sinks.write_csv_report(sinks.read_back(feed.sparkSession, paths["enriched_purchases"]), paths["enriched_csv"])
    return paths


def loyalty_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the loyalty job on the feed; return balance and RFM per customer from the stored exports."""
    paths = run_loyalty(_feed(spark, data_dir), os.path.join(output_root(spark), "loyalty"))
    balances = sinks.read_back(spark, paths["balances"])
    rfm = sinks.read_back(spark, paths["rfm"])
    return balances.join(rfm, "customer_id", "full").select(
        "customer_id", "total_point_balance", "recency", "frequency", "monetary", "R_score", "F_score", "M_score",
        "RFM_score", "rfm_segment",
    )


def loyalty_from_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loyalty balance and RFM quintiles per customer of the clean main transactions."""
    good = validation.good_rows(read_landed(spark, data_dir))
    tx = good.select(
        F.col("Customer_ID"), F.col("Date").alias("_day"), F.col("Total_Amount").alias("_amount")
    )
    accrued = loyalty.accrue_points(tx, amount="_amount", rate=0.1)
    balances = loyalty.point_balances(accrued, customer="Customer_ID")
    measures = loyalty.rfm_measures(tx, customer="Customer_ID", day="_day", amount="_amount")
    rfm = loyalty.rfm_quintiles(measures, customer="Customer_ID")
    return balances.join(rfm, "Customer_ID", "full").select(
        "Customer_ID", "total_point_balance", "recency", "frequency", "monetary", "R_score", "F_score", "M_score",
        "RFM_score", "rfm_segment",
    )


def run_wide_loyalty(rows: DataFrame, out_dir: str) -> tuple[DataFrame, dict[str, str]]:
    """The loyalty job on cleaned transactions of all 30 columns: every purchase keeps them, with points, balance and scores.

    Stores the purchases, the scores and the balances as CSV, and how many cells were
    filled and repeated rows removed.  Returns the purchases and the paths.
    """
    filled, counts = loyalty.fill_gaps(rows, NUMERIC_COLUMNS, [ROW_ID, "Transaction_ID", "Customer_ID", "Date", "Time"])
    kept = materialize(filled.groupBy(*SOURCE_COLUMNS).agg(F.min(ROW_ID).alias(ROW_ID)).select(ROW_ID, *SOURCE_COLUMNS))
    accrued = loyalty.accrue_points(kept, amount="Total_Amount", rate=0.1)
    balances = materialize(loyalty.point_balances(accrued, customer="Customer_ID"))
    measures = loyalty.rfm_measures(kept, customer="Customer_ID", day="Date", amount="Total_Amount")
    rfm = materialize(loyalty.rfm_quintiles(measures, customer="Customer_ID"))
    customers = materialize(balances.join(rfm, "Customer_ID", "full"))
    enriched = accrued.join(customers, "Customer_ID", "left").select(*accrued.columns, *customers.columns[1:])
    enriched = materialize(enriched)
    removed = rows.sparkSession.createDataFrame([(rows.count() - kept.count(),)], "removed_duplicates bigint")
    outputs = {"purchases_csv": enriched, "rfm_csv": rfm, "balances_csv": balances, "filled_cells_csv": counts, "removed_rows_csv": removed}
    paths = {name: os.path.join(out_dir, name) for name in outputs}
    for name, df in outputs.items():
        sinks.write_csv_report(df, paths[name])
    return enriched, paths


def export_loyalty_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction with all its columns, its points, and its customer's balance and RFM scores."""
    cleaned = clean_transactions(read_landed(spark, data_dir))
    return run_wide_loyalty(materialize(cleaned), os.path.join(output_root(spark), "loyalty_transactions"))[0]


# --- scores over time ---------------------------------------------------------------

def rfm_month_end_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM measures, scores and segment of every customer at each month's end."""
    return history.month_end_scores(_prepared(spark, data_dir))


def run_segment_migration(prepared: DataFrame, out_dir: str) -> str:
    """Store each customer's segments in neighbouring quarters; returns the path."""
    path = os.path.join(out_dir, "segment_moves")
    sinks.write_table(history.segment_moves(materialize(history.quarter_segments(prepared))), path)
    return path


def customer_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers moving between RFM segments from one quarter to the next."""
    path = run_segment_migration(_prepared(spark, data_dir), os.path.join(output_root(spark), "loyalty"))
    return history.count_moves(sinks.read_back(spark, path))


# --- chances of another purchase -------------------------------------------------------

def repurchase_chances(spark: SparkSession, data_dir: str, as_of: datetime.date = datetime.date(2025, 1, 1)) -> DataFrame:
    """Each customer's chance of buying within 60 days of ``as_of``, and of a test date before it; stores how good the test's are."""
    chances = materialize(repurchase.repurchase_chances(_prepared(spark, data_dir), "customer_id", "transaction_day", as_of))
    sinks.write_table(repurchase.accuracy(chances), os.path.join(output_root(spark), "repurchase", "test_accuracy"), partitions=1)
    return chances.drop("purchases")
