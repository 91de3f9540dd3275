"""Warehouse tables built from clean transactions, and their key checks.

Keyed model: customer and product dimensions, a sales fact with one row per
transaction id, per-customer analytics and a points ledger with running
balances.  Flat model: plain projections and distincts with no keys.

"First seen" choices use ``min_by(value, row_id)`` inside one aggregation,
so a customer or transaction with many rows never needs a window over its
rows.  Surrogate keys and the ledger order use the distributed global
ordering in ``ordering``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import exact_sum
from tillroll.functions.numbers import exact_part, join_parts, large_part
from tillroll.operators.ordering import with_group_running_sum, with_positions
from tillroll.schema import CUSTOMER_ATTRIBUTES, ROW_ID

# English month names, for sales rows without a parsed date.
MONTH_NUMBERS = {
    "January": 1, "February": 2, "March": 3, "April": 4, "May": 5, "June": 6,
    "July": 7, "August": 8, "September": 9, "October": 10, "November": 11, "December": 12,
}

KEYED_TABLES = ["customer_master", "product_master", "sales_transactions", "customer_analytics", "loyalty_transactions"]
PRIMARY_KEYS = {
    "customer_master": ["customer_id"],
    "product_master": ["product_key"],
    "sales_transactions": ["transaction_id"],
    "customer_analytics": ["customer_id"],
    "loyalty_transactions": ["loyalty_txn_id"],
}
# (child table, child column, parent table, parent column)
FOREIGN_KEYS = [
    ("sales_transactions", "customer_id", "customer_master", "customer_id"),
    ("customer_analytics", "customer_id", "customer_master", "customer_id"),
    ("loyalty_transactions", "customer_id", "customer_master", "customer_id"),
    ("loyalty_transactions", "transaction_id", "sales_transactions", "transaction_id"),
]


def _first_non_null(c: str) -> Column:
    """Value of ``c`` on the earliest row where it is not null."""
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(ROW_ID)))


# ----------------------------------------------------------------------------
# Keyed model
# ----------------------------------------------------------------------------

def customer_master(good: DataFrame) -> DataFrame:
    """One row per customer: each attribute first non-null by row order; first and last purchase."""
    per = good.filter(F.col("Customer_ID").isNotNull()).groupBy("Customer_ID").agg(
        *[_first_non_null(c).alias(c) for c in CUSTOMER_ATTRIBUTES],
        F.min("Date").alias("customer_since"),
        F.max("Date").alias("last_purchase_date"),
    )
    return per.select(
        F.col("Customer_ID").alias("customer_id"),
        F.col("Name").alias("name"), F.col("Email").alias("email"), F.col("Phone").alias("phone"),
        F.col("Address").alias("address"), F.col("City").alias("city"), F.col("State").alias("state"),
        F.col("Zipcode").alias("zipcode"), F.col("Country").alias("country"),
        F.col("Age").cast("bigint").alias("age"), F.col("Gender").alias("gender"),
        F.col("Income").cast("string").alias("income"), F.col("Customer_Segment").alias("customer_segment"),
        F.lit(True).alias("is_loyalty_member"),
        F.col("customer_since"),
        F.lit(0).cast("bigint").alias("total_loyalty_points"),
        F.lit(0).cast("bigint").alias("bonus_points"),
        F.lit(None).cast("date").alias("last_points_update"),
        F.col("last_purchase_date"),
    )


def product_master(good: DataFrame) -> DataFrame:
    """Distinct products keyed P000001... in order of first appearance."""
    keys = ["Product_Category", "Product_Brand", "Product_Type", "products"]
    firsts = good.groupBy(*keys).agg(F.min(ROW_ID).alias("_first"))
    ranked = with_positions(firsts, ["_first"], pos_col="_rank")
    return ranked.select(
        F.format_string("P%06d", F.col("_rank")).alias("product_key"),
        F.col("Product_Category").alias("product_category"),
        F.col("Product_Brand").alias("product_brand"),
        F.col("Product_Type").alias("product_type"),
        F.col("products").alias("product_full_name"),
        F.lit(True).alias("is_active"),
    )


def sales_transactions(good: DataFrame, ingested_at: str | None = None) -> DataFrame:
    """One row per transaction id from its earliest row, typed, with calendar fields and load metadata."""
    fields = [
        "Customer_ID", "Date", "Year", "Month", "Time", "Total_Purchases", "Amount", "Total_Amount",
        "Product_Category", "Product_Brand", "Product_Type", "Shipping_Method", "Payment_Method",
        "Order_Status", "Ratings", "Feedback",
    ]
    first = good.filter(F.col("Transaction_ID").isNotNull()).groupBy("Transaction_ID").agg(
        F.min_by(F.struct(*[F.col(c) for c in fields]), F.col(ROW_ID)).alias("r")
    )
    month_map = F.create_map(*[x for name, num in MONTH_NUMBERS.items() for x in (F.lit(name), F.lit(num))])
    stamp = F.lit(ingested_at).cast("timestamp_ntz") if ingested_at else F.localtimestamp()

    def r(c: str) -> Column:
        return F.col("r." + c)

    return first.select(
        F.col("Transaction_ID").alias("transaction_id"),
        r("Customer_ID").alias("customer_id"),
        r("Date").alias("date"),
        F.coalesce(F.year(r("Date")), r("Year").cast("bigint")).cast("bigint").alias("year"),
        F.coalesce(F.month(r("Date")), F.try_element_at(month_map, r("Month"))).cast("bigint").alias("month"),
        r("Time").alias("time"),
        r("Total_Purchases").cast("bigint").alias("total_purchases"),
        r("Amount").alias("amount"),
        r("Total_Amount").alias("total_amount"),
        r("Product_Category").alias("product_category"),
        r("Product_Brand").alias("product_brand"),
        r("Product_Type").alias("product_type"),
        r("Shipping_Method").alias("shipping_method"),
        r("Payment_Method").alias("payment_method"),
        r("Order_Status").alias("order_status"),
        r("Ratings").cast("bigint").alias("ratings"),
        r("Feedback").alias("feedback"),
        stamp.alias("ingestion_timestamp"),
        F.lit("PASS").alias("data_quality_flag"),
        F.lit(None).cast("string").alias("reject_reason"),
    )


def customer_analytics(sales: DataFrame) -> DataFrame:
    """Recency, frequency, spend, product diversity, rating and lifetime value per customer.

    One aggregation per customer (the null customer included) feeds both the
    table-wide snapshot date and the per-customer rows, so the sales lineage
    is computed once.
    """
    per_all = sales.groupBy("customer_id").agg(
        F.max("date").alias("_last"),
        F.count_distinct("transaction_id").alias("frequency"),
        exact_sum(F.col("total_amount")).alias("monetary"),
        F.count_distinct("product_type").alias("product_diversity"),
        F.avg("ratings").alias("_rating"),
    )
    # Table-wide scalars are bound once as columns, so each subquery runs once.
    customers = per_all.filter(F.col("customer_id").isNotNull())
    per = customers.withColumn("snapshot_date", per_all.select(F.max("_last")).scalar())
    # A customer without any dated sale takes the largest recency of all customers.
    per = per.withColumn("_largest", F.datediff("snapshot_date", customers.select(F.min("_last")).scalar()))
    per = per.withColumn("recency", F.coalesce(F.datediff("snapshot_date", "_last"), F.col("_largest")).cast("bigint"))
    return per.select(
        "customer_id",
        "recency",
        F.col("frequency").cast("bigint"),
        F.col("monetary").cast("double"),
        F.lit(1).cast("bigint").alias("rfm_score"),
        F.lit("Medium").alias("segment"),
        F.col("product_diversity").cast("bigint"),
        F.coalesce(F.col("_rating"), F.lit(0.0)).alias("avg_rating"),
        (F.col("monetary") * F.col("frequency") / (F.col("recency") + 1)).alias("clv_score"),
        "snapshot_date",
    )


def loyalty_ledger(sales: DataFrame) -> DataFrame:
    """One EARN row per sale with a running balance per customer and a global ledger id.

    Order: customer, then date (nulls last), then transaction id, ids as text.
    """
    base = sales.select(
        F.col("customer_id"), F.col("transaction_id"), F.col("date"),
        F.floor(F.coalesce(F.col("total_amount"), F.lit(0.0)) / 10).cast("bigint").alias("points_earned"),
    )
    ledger = with_group_running_sum(
        base, "customer_id", [F.col("date").asc_nulls_last(), F.col("transaction_id").asc_nulls_last()],
        "points_earned", "balance_after", pos_col="_pos",
    )
    return ledger.select(
        F.format_string("L%07d", F.col("_pos")).alias("loyalty_txn_id"),
        "customer_id", "transaction_id", "points_earned",
        F.lit(0).cast("bigint").alias("points_redeemed"),
        F.lit(0).cast("bigint").alias("bonus_points"),
        F.col("balance_after").cast("bigint"),
        F.col("date").alias("event_date"),
        F.lit("EARN").alias("event_type"),
    )


def reconcile_ledger(ledger: DataFrame, sales: DataFrame) -> DataFrame:
    """Each customer's last ledger balance against the points that the sales themselves earned."""
    # The last row by date, undated ones after all others, then by transaction id.
    order = F.struct(F.col("event_date").isNull(), "event_date", "transaction_id")
    balances = ledger.groupBy("customer_id").agg(F.max_by("balance_after", order).alias("_balance"))
    points = F.floor(F.coalesce("total_amount", F.lit(0.0)) / 10).cast("bigint")
    earned = sales.groupBy("customer_id").agg(F.sum(points).alias("_earned"))
    both = balances.join(earned, "customer_id", "full").filter(F.col("customer_id").isNotNull())
    both = both.select("customer_id", F.coalesce("_balance", F.lit(0)).alias("ledger_balance"), F.coalesce("_earned", F.lit(0)).alias("points_earned"))
    return both.withColumn("difference", F.col("ledger_balance") - F.col("points_earned"))


def sales_report(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales by month, customer country and product category, with all subtotals: null stands for all values.

    Sales are added up per customer first, so the subtotals, which count each customer
    once, are made from far fewer rows.
    """
    dimensions = ["sale_month", "country", "product_category"]
    placed = sales.join(customers.select("customer_id", "country"), "customer_id", "left")
    amount = F.col("total_amount")
    per_customer = placed.groupBy(F.trunc("date", "month").alias("sale_month"), "country", "product_category", "customer_id").agg(
        F.count(F.lit(1)).alias("_sales"), F.sum("total_purchases").alias("_units"),
        F.sum(exact_part(amount)).alias("_exact"), F.sum(large_part(amount)).alias("_large"),
    )
    return per_customer.cube(*dimensions).agg(
        F.sum("_sales").alias("transactions"), F.sum("_units").alias("units"),
        join_parts(F.sum("_exact"), F.sum("_large")).alias("revenue"), F.count_distinct("customer_id").alias("customers"),
    )


def keyed_warehouse(good: DataFrame, ingested_at: str | None = None) -> dict[str, DataFrame]:
    """The five keyed tables, by name."""
    sales = sales_transactions(good, ingested_at)
    return {
        "customer_master": customer_master(good),
        "product_master": product_master(good),
        "sales_transactions": sales,
        "customer_analytics": customer_analytics(sales),
        "loyalty_transactions": loyalty_ledger(sales),
    }


# ----------------------------------------------------------------------------
# Flat model
# ----------------------------------------------------------------------------

FLAT_CUSTOMER_COLUMNS = ["Customer_ID"] + CUSTOMER_ATTRIBUTES


def flat_customers(good: DataFrame) -> DataFrame:
    """Distinct combinations of the 13 customer columns; Customer_ID repeats."""
    return good.select(*FLAT_CUSTOMER_COLUMNS).distinct()


def flat_products(good: DataFrame) -> DataFrame:
    """Distinct (category_brand, category, brand, type); the id repeats across types."""
    pid = F.concat(F.col("Product_Category"), F.lit("_"), F.col("Product_Brand"))
    return good.select(
        pid.alias("Product_ID"), "Product_Category", "Product_Brand", "Product_Type"
    ).distinct()


def flat_sales(good: DataFrame) -> DataFrame:
    """Nine-column projection of every clean row; repeated ids kept."""
    return good.select(
        "Transaction_ID", "Customer_ID", "Total_Amount", "Product_Category", "Shipping_Method",
        "Payment_Method", "Order_Status", "Ratings", "Feedback",
    )


def flat_customer_analytics(good: DataFrame) -> DataFrame:
    """Total spend, mean rating and units bought per customer over every clean row."""
    return good.filter(F.col("Customer_ID").isNotNull()).groupBy("Customer_ID").agg(
        exact_sum(F.col("Total_Amount")).alias("total_spend"),
        F.avg("Ratings").alias("avg_rating"),
        exact_sum(F.col("Total_Purchases")).alias("total_purchases"),
    )


def flat_loyalty(good: DataFrame, rate: float = 0.1) -> DataFrame:
    """Unrounded points of ``rate`` times the line total for every clean row."""
    return good.select("Transaction_ID", "Customer_ID", (F.col("Total_Amount") * F.lit(rate)).alias("Loyalty_Points"))


def flat_warehouse(good: DataFrame) -> dict[str, DataFrame]:
    return {
        "customer_master": flat_customers(good),
        "product_master": flat_products(good),
        "sales_transactions": flat_sales(good),
        "customer_analytics": flat_customer_analytics(good),
        "loyalty_transactions": flat_loyalty(good),
    }


# ----------------------------------------------------------------------------
# Key checks
# ----------------------------------------------------------------------------

def check_primary_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values that are null or carried by more than one row, with their row counts."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return counts.filter(any_null | (F.col("rows") > 1))


def check_foreign_key(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Non-null child values absent from the parent, with their row counts."""
    refs = child.filter(F.col(child_col).isNotNull()).groupBy(child_col).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows")
    )
    keys = parent.select(F.col(parent_col).alias("_parent_key")).distinct()
    return refs.join(keys, refs[child_col] == keys["_parent_key"], "left_anti")
