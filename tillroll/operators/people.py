"""People behind customer ids: purchases joined by email, phone or name.

Stored tables are joined here, so that adaptive execution can split the rows of a frequent
phone number or a large group of people.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.schema import ROW_ID
from tillroll.session import materialize

# Entries that stand for a missing email or name.
PLACEHOLDERS = ["-", "?"]


def connected_groups(links: DataFrame) -> DataFrame:
    """(node, group) for every node of ``links`` (a, b): nodes have the same group if a chain of links joins them.

    Each pass merges every node into whichever of itself and its neighbours comes first: by turns in the nodes' own order
    and in one drawn anew.  The first joins all nodes around a smaller one at once.  The second makes the nodes left fewer by
    a constant factor on average, also along a chain, so the number of passes grows with the logarithm of the table.
    The group is one of its nodes.
    """
    apart = links.filter("a != b")
    edges = materialize(apart.unionByName(apart.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    merges = []
    while not edges.isEmpty():
        order = lambda c: F.xxhash64(c, F.lit(len(merges))) if len(merges) % 2 else F.col(c)
        place = lambda c: F.struct(order(c).alias("order"), F.col(c).alias("node"))
        nearest = edges.groupBy("a").agg(F.min(place("b")).alias("_near"))
        merges.append(materialize(nearest.select(F.col("a").alias("node"), F.least("_near", place("a"))["node"].alias("group"))))
        for end in ("a", "b"):
            moved = merges[-1].select(F.col("node").alias(end), F.col("group").alias(f"_{end}"))
            edges = edges.join(moved, end)
        edges = materialize(edges.filter("_a != _b").select(F.col("_a").alias("a"), F.col("_b").alias("b")).distinct())
    if not merges:
        return apart.select(F.col("a").alias("node"), F.col("b").alias("group"))
    return reduce(_follow, reversed(merges))


def _follow(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Where the nodes of ``earlier`` end up after the later merges."""
    onward = later.select(F.col("node").alias("group"), F.col("group").alias("_last"))
    return materialize(earlier.join(onward, "group", "left").select("node", F.coalesce("_last", "group").alias("group")))


def _identities() -> Column:
    """What a purchase says about who made it: email, phone, and name with customer id."""
    known = lambda c: F.when(~F.col(c).isin(PLACEHOLDERS), F.lower(c))
    said = lambda kind, value, within=F.lit(""): F.when(
        value.isNotNull() & within.isNotNull(), F.struct(F.lit(kind).alias("kind"), within.alias("within"), value.alias("value"))
    )
    return F.array_compact(F.array(
        said("email", known("Email")), said("phone", F.col("Phone")), said("name", known("Name"), F.col("Customer_ID")),
    ))


def people_behind_purchases(rows: DataFrame) -> DataFrame:
    """(row_id, customer_id, person_id): purchases with the same email, phone, or customer id and name are one person's.

    So are purchases that a chain of such matches joins.  ``person_id`` is the person's smallest row id.  Every purchase is
    linked to the first one with the same email, phone or name; what only one purchase has makes no link.
    """
    known = materialize(rows.select(
        F.monotonically_increasing_id().alias("node"), ROW_ID, F.col("Customer_ID").alias("customer_id"), _identities().alias("_all")
    ))
    said = known.select("node", F.inline("_all"))
    # The value comes first because rows are sorted by it fastest.
    same = ["value", "within", "kind"]
    firsts = said.groupBy(*same).agg(F.min("node").alias("_first"), F.count(F.lit(1)).alias("_n")).filter("_n > 1").drop("_n")
    links = said.join(materialize(firsts), same).select(F.col("node").alias("a"), F.col("_first").alias("b"))
    purchases = known.drop("_all")
    grouped = materialize(purchases.join(connected_groups(links), "node").select("node", "group", ROW_ID))
    persons = materialize(grouped.groupBy("group").agg(F.min(ROW_ID).alias("person_id")))
    found = materialize(grouped.join(persons, "group").select("node", "person_id"))
    return purchases.join(found, "node", "left").select(ROW_ID, "customer_id", F.coalesce("person_id", ROW_ID).alias("person_id"))


def shared_ids(people: DataFrame) -> DataFrame:
    """(customer_id, people): customer ids that several people use."""
    pairs = people.filter("customer_id IS NOT NULL").select("customer_id", "person_id").distinct()
    return pairs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("people")).filter("people > 1")


def people_with_several_ids(people: DataFrame) -> DataFrame:
    """(person_id, customer_ids): people who use several customer ids."""
    pairs = people.filter("customer_id IS NOT NULL").select("customer_id", "person_id").distinct()
    return pairs.groupBy("person_id").agg(F.count(F.lit(1)).alias("customer_ids")).filter("customer_ids > 1")
