"""Which products the same customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.ordering import with_positions
from tillroll.session import materialize

#: Products of one customer that are paired in one row's work.
TOGETHER = 512


def recommend_products(purchases: DataFrame, customer: str, product: str, k: int = 10, together: int = TOGETHER) -> DataFrame:
    """For each product the ``k`` others that most customers bought as well, ties by name.

    A customer's products become one list of numbers, however often they were bought.  Long lists are cut into
    parts of ``together`` products and each pair of parts goes to a task of its own, so a
    customer who bought nearly everything is spread out.
    """
    bought = purchases.select(F.col(customer).alias("_customer"), F.col(product).alias("product")).dropna()
    # Numbers follow the names, so that they settle ties.
    catalogue = with_positions(bought.select("product").distinct(), ["product"], "_id").select("product", "_id")
    baskets = bought.join(catalogue, "product").groupBy("_customer").agg(F.sort_array(F.collect_set("_id")).alias("_items"))
    starts = F.sequence(F.lit(1), F.size("_items"), F.lit(together))
    parts = F.transform(starts, lambda at: F.slice("_items", at, together))
    baskets = materialize(baskets.select("_customer", parts.alias("_parts")))

    cells = baskets.select("_customer", "_parts", F.posexplode("_parts").alias("_i", "_left"))
    cells = cells.select("_customer", "_i", "_left", F.posexplode("_parts").alias("_j", "_right")).filter("_i <= _j")
    cells = cells.repartition("_customer", "_i", "_j")
    pairs = cells.select("_right", F.explode("_left").alias("a")).select("a", F.explode("_right").alias("b")).filter("a < b")
    both = materialize(pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("customers_both")))

    ways = F.explode(F.array(F.struct(F.col("a").alias("a"), F.col("b").alias("b")), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    best = Window.partitionBy("a").orderBy(F.desc("customers_both"), "b")
    ranked = both.select("customers_both", ways.alias("way")).select("way.*", "customers_both")
    ranked = ranked.withColumn("position", F.row_number().over(best).cast("bigint")).filter(F.col("position") <= k)
    buyers = baskets.select(F.explode(F.flatten("_parts")).alias("a")).groupBy("a").agg(F.count(F.lit(1)).alias("_buyers"))
    named = ranked.join(buyers, "a").join(catalogue.withColumnRenamed("_id", "a"), "a")
    others = catalogue.select(F.col("_id").alias("b"), F.col("product").alias("recommended_product"))
    return named.join(others, "b").select(
        "product", "position", "recommended_product", "customers_both", (F.col("customers_both") / F.col("_buyers")).alias("confidence")
    )
