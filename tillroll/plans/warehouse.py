"""Warehouse queries built from the clean transactions, the two warehouse loads, and
customer value over the shared orders table."""

from __future__ import annotations

import datetime
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import exact_sum
from tillroll.operators import baskets, demand, history, people, validation, warehouse
from tillroll.session import materialize, output_root
from tillroll.sources import sinks
from tillroll.sources.tables import read_landed, read_loyalty_feed, read_orders

# Load time stamped on the sales fact by the registered queries.
INGESTED_AT = "2025-01-01 00:00:00"
# Where SQL finds the stored keyed tables.
DATABASE = "tillroll_warehouse"


def _good(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.good_rows(read_landed(spark, data_dir))


def customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed customer dimension."""
    return warehouse.customer_master(_good(spark, data_dir))


def product_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed product dimension, numbered by first appearance."""
    return warehouse.product_master(_good(spark, data_dir))


def sales_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed sales fact, one row per transaction id."""
    return warehouse.sales_transactions(_good(spark, data_dir), INGESTED_AT)


def customer_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer recency, frequency, spend, diversity, rating and lifetime value."""
    return warehouse.customer_analytics(warehouse.sales_transactions(_good(spark, data_dir), INGESTED_AT))


def loyalty_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points ledger with running balances."""
    return warehouse.loyalty_ledger(warehouse.sales_transactions(_good(spark, data_dir), INGESTED_AT))


def flat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat customer table (distinct customer column combinations)."""
    return warehouse.flat_customers(_good(spark, data_dir))


def flat_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat product table keyed by category and brand."""
    return warehouse.flat_products(_good(spark, data_dir))


def flat_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat nine-column sales projection."""
    return warehouse.flat_sales(_good(spark, data_dir))


def flat_customer_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat per-customer spend, rating and units."""
    return warehouse.flat_customer_analytics(_good(spark, data_dir))


def flat_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat unrounded loyalty points per clean row."""
    return warehouse.flat_loyalty(_good(spark, data_dir))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids of the clean rows that are null or repeated, with their row counts."""
    return warehouse.check_primary_key(_good(spark, data_dir), ["Transaction_ID"])


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loyalty-feed customers missing from the customer master."""
    parent = warehouse.customer_master(_good(spark, data_dir))
    feed = read_loyalty_feed(spark, data_dir).select(
        F.col("customer_id"), F.col("customer_id").cast("string").alias("_key")
    )
    orphans = warehouse.check_foreign_key(feed, "_key", parent, "customer_id")
    return orphans.select(F.col("_key").cast("bigint").alias("customer_id"), "rows")


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated versions of each customer's location, income band and segment."""
    return history.customer_history(_good(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every product, the ten others that most of its customers bought as well."""
    return baskets.recommend_products(_good(spark, data_dir), "Customer_ID", "products", k=10)


def people_behind_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who made each purchase; stores the customer ids that several people use and the people who use several ids."""
    found = materialize(people.people_behind_purchases(_good(spark, data_dir)))
    out_dir = os.path.join(output_root(spark), "people")
    sinks.write_table(people.shared_ids(found), os.path.join(out_dir, "shared_ids"))
    sinks.write_table(people.people_with_several_ids(found), os.path.join(out_dir, "people_with_several_ids"))
    return found


# --- loads ------------------------------------------------------------------------

class KeyViolation(RuntimeError):
    """Raised when a warehouse table breaks a primary or foreign key; nothing is stored."""


def _key_report(tables: dict[str, DataFrame]) -> list[str]:
    problems = []
    for name, keys in warehouse.PRIMARY_KEYS.items():
        bad = warehouse.check_primary_key(tables[name], keys).count()
        if bad:
            problems.append(f"{name}: {bad} null or repeated {'/'.join(keys)} values")
    for child, ccol, parent, pcol in warehouse.FOREIGN_KEYS:
        bad = warehouse.check_foreign_key(tables[child], ccol, tables[parent], pcol).count()
        if bad:
            problems.append(f"{child}.{ccol}: {bad} values missing from {parent}.{pcol}")
    return problems


def _stored_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    out = None
    for name, path in paths.items():
        one = sinks.read_back(spark, path).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        out = one if out is None else out.unionByName(one)
    return out


def build_keyed_tables(good: DataFrame, ingested_at: str | None = None) -> dict[str, DataFrame]:
    """The five keyed tables, not stored yet.  Raises ``KeyViolation`` if a primary or foreign key is broken.

    The clean rows and the sales fact are checkpointed so the checks and later writes read the same rows.
    """
    good = materialize(good)
    sales = materialize(warehouse.sales_transactions(good, ingested_at))
    tables = {
        "customer_master": materialize(warehouse.customer_master(good)),
        "product_master": materialize(warehouse.product_master(good)),
        "sales_transactions": sales,
        "customer_analytics": materialize(warehouse.customer_analytics(sales)),
        "loyalty_transactions": materialize(warehouse.loyalty_ledger(sales)),
    }
    problems = _key_report(tables)
    if problems:
        raise KeyViolation("; ".join(problems))
    return tables


def store_keyed_tables(tables: dict[str, DataFrame], root: str, database: str | None = None) -> dict[str, str]:
    """Store parents before children; with ``database``, SQL finds the stored tables there by their names."""
    paths = sinks.write_tables(tables, root, order=warehouse.KEYED_TABLES)
    if database:
        sinks.name_tables(tables["sales_transactions"].sparkSession, database, paths)
    return paths


def run_keyed_load(good: DataFrame, root: str, ingested_at: str | None = None, database: str | None = None) -> dict[str, str]:
    """Build the five keyed tables and store them.  Any key violation stops the load before the first write."""
    return store_keyed_tables(build_keyed_tables(good, ingested_at), root, database)


def _note_source(spark: SparkSession, root: str, data_dir: str | None) -> None:
    sinks.write_table(spark.createDataFrame([(data_dir,)], "data_dir string"), os.path.join(root, "load_source"), partitions=1)


def load_warehouse(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Load the keyed warehouse and note where its rows came from; returns the stored tables' paths."""
    root = os.path.join(output_root(spark), "warehouse_keyed")
    good = materialize(_good(spark, data_dir))
    # No source is noted while the tables change.
    _note_source(spark, root, None)
    paths = run_keyed_load(good, root, INGESTED_AT, DATABASE)
    _note_source(spark, root, data_dir)
    return paths


def open_warehouse(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The stored keyed tables.  They are loaded first only if no finished load from ``data_dir`` is stored."""
    root = os.path.join(output_root(spark), "warehouse_keyed")
    try:
        source = sinks.read_back(spark, os.path.join(root, "load_source")).first()
    except AnalysisException:
        source = None
    if source and source.data_dir == data_dir:
        sinks.name_tables(spark, DATABASE, {name: os.path.join(root, name) for name in warehouse.KEYED_TABLES})
    else:
        load_warehouse(spark, data_dir)
    return {name: spark.table(f"{DATABASE}.{name}") for name in warehouse.KEYED_TABLES}


def load_keyed_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the keyed warehouse from the clean rows; one row per stored table with its row count."""
    return _stored_counts(spark, load_warehouse(spark, data_dir))


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger balances against earned points; the number of customers with a difference is stored beside the warehouse."""
    sales = materialize(warehouse.sales_transactions(_good(spark, data_dir), INGESTED_AT))
    checked = materialize(warehouse.reconcile_ledger(warehouse.loyalty_ledger(sales), sales))
    differing = checked.agg(F.count_if(F.col("difference") != 0).alias("customers_with_difference"))
    sinks.write_table(differing, os.path.join(output_root(spark), "ledger_differences"))
    return checked


def warehouse_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by month, country and category from the stored warehouse, with all subtotals."""
    tables = open_warehouse(spark, data_dir)
    return warehouse.sales_report(tables["sales_transactions"], tables["customer_master"])


def preview_stored(tables: dict[str, DataFrame], k: int = 5) -> DataFrame:
    """The first ``k`` rows of each stored keyed table by its key, each row as one JSON text with its nulls."""
    out = None
    for name, table in tables.items():
        rows = table.orderBy(*warehouse.PRIMARY_KEYS[name]).limit(k)
        one = rows.select(F.lit(name).alias("table_name"), F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row"))
        out = one if out is None else out.unionByName(one)
    return out


def preview_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five rows of every table of the stored keyed warehouse."""
    return preview_stored(open_warehouse(spark, data_dir))


def run_flat_load(good: DataFrame, root: str) -> dict[str, str]:
    """Store the five flat tables (no keys checked, repeats kept)."""
    good = materialize(good)
    return sinks.write_tables(warehouse.flat_warehouse(good), root, order=warehouse.KEYED_TABLES)


def load_flat_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flat warehouse from the clean rows; one row per stored table with its row count."""
    root = os.path.join(output_root(spark), "warehouse_flat")
    return _stored_counts(spark, run_flat_load(_good(spark, data_dir), root))


# --- customer value over shared orders -------------------------------------------

def customer_value(orders: DataFrame, customer: str, order_key: str, day: str, total: str) -> DataFrame:
    """Recency, frequency (distinct orders), exact spend and lifetime value per customer."""
    per_all = orders.groupBy(customer).agg(
        F.max(day).alias("_last"),
        F.count_distinct(order_key).alias("frequency"),
        exact_sum(F.col(total)).alias("monetary"),
    )
    # The snapshot is bound once as a column, so its subquery runs once.
    per = per_all.filter(F.col(customer).isNotNull()).withColumn(
        "snapshot_date", per_all.select(F.max("_last")).scalar()
    )
    per = per.withColumn("recency", F.datediff("snapshot_date", "_last").cast("bigint"))
    return per.select(
        customer,
        "recency",
        F.col("frequency").cast("bigint"),
        F.col("monetary").cast("double"),
        (F.col("monetary") * F.col("frequency") / (F.col("recency") + 1)).alias("clv_score"),
        "snapshot_date",
    )


def order_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each ordering customer is worth: recency, frequency, spend and lifetime value."""
    orders = read_orders(spark, data_dir).select(
        "o_custkey", "o_orderkey", F.to_date("o_orderdate").alias("_day"), F.col("o_totalprice").cast("double").alias("_total")
    )
    return customer_value(orders, "o_custkey", "o_orderkey", "_day", "_total")


def demand_forecast(spark: SparkSession, data_dir: str, as_of: datetime.date = datetime.date(2025, 1, 1)) -> DataFrame:
    """Units of every product type in the next four weeks, and in a test on the last four; stores the test's errors."""
    sales = _good(spark, data_dir)
    forecast = materialize(demand.forecast_units(sales, "Product_Type", "Date", "Total_Purchases", as_of))
    sinks.write_table(demand.forecast_errors(forecast), os.path.join(output_root(spark), "demand", "test_errors"), partitions=1)
    return forecast.drop("last_units")
