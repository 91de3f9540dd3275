"""Connected components of a link table, by alternating stars.

Each round links every node's larger neighbours to the smallest one around it, then
does the same from the smaller side.  Trees become stars in a number of rounds
that grows with the logarithm of their depth.  A hub with very many links costs no
more than its rows: its smallest neighbour is an ordinary minimum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import materialize


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """One half round over links (a, b) with a > b."""
    if larger:
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links
    least = around.groupBy("a").agg(F.min("b").alias("_m")).select(F.col("a").alias("_a"), F.least("_m", "a").alias("_m"))
    met = around.join(least, F.col("a") == F.col("_a"))
    if larger:
        return met.filter("b > a").select(F.col("b").alias("a"), F.col("_m").alias("b")).distinct()
    # The node itself and its other neighbours all go to the smallest.
    both = F.explode(F.array(F.col("a"), F.col("b")))
    return met.select(both.alias("a"), F.col("_m").alias("b")).filter("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b: bigint) but the roots: the smallest node that it can reach."""
    apart = links.filter("a != b")
    now = materialize(apart.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        mark = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = mark
        now = materialize(_star(_star(now, True), False))
