"""How customers change: dated attribute versions, scores at every month's end, moves between segments.

A customer may hold a large share of all rows.  Attribute versions are therefore
found along one global order in which ranges of rows lie apart, with neighbours and
running figures carried over the edges of the ranges.  Scores over time add purchases up once, per customer and
month, and carry the totals forward.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import exact_sum
from tillroll.functions.numbers import exact_part, join_parts, large_part
from tillroll.operators.loyalty import QUINTILES, segment, value_bucket
from tillroll.operators.ordering import neighbour, quantiles_wide, rank_buckets, running, with_positions
from tillroll.schema import ROW_ID
from tillroll.session import materialize

TRACKED_COLUMNS = ["City", "State", "Country", "Income", "Customer_Segment"]
INACTIVE = "Inactive"


def customer_history(good: DataFrame, tracked: list[str] = TRACKED_COLUMNS) -> DataFrame:
    """One row per version of a customer's ``tracked`` values: the longest runs of purchases that agree in all.

    Purchases are ordered by date, time and row id.  A version is valid from
    its first purchase to the start of the next one; values that return make a new version.
    """
    order = ["Customer_ID", "Date", "Time", ROW_ID]
    rows = good.filter(F.col("Customer_ID").isNotNull()).select(*order, *tracked)
    placed = with_positions(rows, order)
    state = F.struct("Customer_ID", *tracked)
    seen = neighbour(placed, state, "_before")
    other_customer = F.col("_before").isNull() | (F.col("_before.Customer_ID") != F.col("Customer_ID"))
    starts = materialize(
        seen.filter(F.col("_before").isNull() | (F.col("_before") != state))
        .select("_part", "_pos", "Customer_ID", "Date", *tracked, other_customer.alias("_first"))
    )
    numbered = running(starts, F.lit(1).cast("bigint"), "_number")
    numbered = running(numbered, F.when(F.col("_first"), F.col("_number") - 1), "_earlier", largest=True)
    ahead = neighbour(numbered, F.struct("_pos", "Customer_ID", "Date"), "_next", ahead=True)
    end = placed.select(F.max("_pos") + 1).scalar()
    return ahead.select(
        F.col("Customer_ID").alias("customer_id"),
        (F.col("_number") - F.col("_earlier")).alias("version"),
        *[F.col(c).alias(c.lower()) for c in tracked],
        F.col("Date").alias("valid_from"),
        F.when(F.col("_next.Customer_ID") == F.col("Customer_ID"), F.col("_next.Date")).alias("valid_to"),
        (F.coalesce(F.col("_next._pos"), end) - F.col("_pos")).alias("purchases"),
    )


def score_periods(measures: DataFrame, period: str, customer: str = "customer_id") -> DataFrame:
    """``measures`` (period, customer, recency, frequency, monetary) with quintile scores and segment within each period.

    The rules are those of ``loyalty.rfm_quintiles``: recency and spend by value,
    frequency by rank with ties by customer.
    """
    measures = materialize(measures)
    pair = lambda name: F.struct(F.struct(F.col(period), F.lit(name).alias("measure")).alias("of"), F.col(name).cast("double").alias("value"))
    values = measures.select(F.explode(F.array(pair("recency"), pair("monetary"))).alias("m")).select("m.*").filter("value is not null")
    names = [f"e{i + 1}" for i in range(len(QUINTILES))]
    edges = quantiles_wide(values, "of", "value", QUINTILES, names)
    kept = lambda name: F.max(F.when(F.col("of.measure") == name, F.array(*names))).alias(f"_{name}")
    edges = edges.groupBy(F.col(f"of.{period}").alias(period)).agg(kept("recency"), kept("monetary"))
    frequent = measures.select(period, F.col("frequency").cast("double").alias("value"), customer)
    f_scores = rank_buckets(frequent, period, "value", customer, len(QUINTILES) + 1, "F_score").select(period, customer, "F_score")

    def bucket(name: str) -> Column:
        return value_bucket(F.col(name), [F.col(f"_{name}")[i] for i in range(len(QUINTILES))]).cast("bigint")

    # One row of edges for each period.
    scored = measures.join(f_scores, [period, customer]).join(F.broadcast(edges), period)
    scored = scored.withColumn("R_score", 6 - bucket("recency")).withColumn("M_score", bucket("monetary"))
    scored = scored.withColumn("RFM_score", F.col("R_score") + F.col("F_score") + F.col("M_score"))
    return scored.select(
        period, customer, "recency", "frequency", "monetary", "R_score", "F_score", "M_score", "RFM_score",
        segment(F.col("RFM_score")).alias("rfm_segment"),
    )


def _dated(purchases: DataFrame, customer: str, day: str) -> DataFrame:
    return purchases.filter(F.col(customer).isNotNull() & F.col(day).isNotNull())


def month_end_scores(
    purchases: DataFrame, customer: str = "customer_id", day: str = "transaction_day", amount: str = "amount"
) -> DataFrame:
    """Measures, scores and segment of every customer as they stood at the end of each month with purchases."""
    monthly = _dated(purchases, customer, day).groupBy(customer, F.last_day(day).alias("_month")).agg(
        F.max(day).alias("_last"), F.count(F.lit(1)).alias("_rows"),
        F.sum(exact_part(F.col(amount))).alias("_exact"), F.sum(large_part(F.col(amount))).alias("_large"),
    )
    monthly = materialize(monthly)
    # A customer has at most one row a month here, so its window is short.
    months = Window.partitionBy(customer).orderBy("_month")
    so_far = months.rowsBetween(Window.unboundedPreceding, 0)
    carried = monthly.select(
        customer, "_month", "_last",
        F.sum("_rows").over(so_far).alias("frequency"),
        join_parts(F.sum("_exact").over(so_far), F.sum("_large").over(so_far)).alias("monetary"),
        F.lead("_month").over(months).alias("_until"),
    )
    ends = monthly.select(F.sort_array(F.collect_set("_month"))).scalar()
    carried = carried.withColumn("_ends", ends)
    lasting = F.filter("_ends", lambda end: (end >= F.col("_month")) & (F.col("_until").isNull() | (end < F.col("_until"))))
    snapshots = carried.select("*", F.explode(lasting).alias("snapshot_date"))
    return score_periods(
        snapshots.select("snapshot_date", customer, F.datediff("snapshot_date", "_last").cast("bigint").alias("recency"), "frequency", "monetary"),
        "snapshot_date", customer,
    )


def quarter_segments(
    purchases: DataFrame, customer: str = "customer_id", day: str = "transaction_day", amount: str = "amount"
) -> DataFrame:
    """Each customer's segment in every quarter with a purchase, by that quarter's purchases alone."""
    measured = materialize(
        _dated(purchases, customer, day).groupBy(F.trunc(day, "quarter").alias("period_start"), customer).agg(
            F.max(day).alias("_last"), F.count(F.lit(1)).alias("frequency"), exact_sum(F.col(amount)).alias("monetary")
        )
    )
    latest = measured.groupBy("period_start").agg(F.max("_last").alias("_reference"))
    measures = measured.join(F.broadcast(latest), "period_start").select(
        "period_start", customer, F.datediff("_reference", "_last").cast("bigint").alias("recency"), "frequency", "monetary"
    )
    return score_periods(measures, "period_start", customer).select("period_start", customer, "rfm_segment")


def segment_moves(segments: DataFrame, customer: str = "customer_id") -> DataFrame:
    """(period_start, customer, from_segment, to_segment) for each quarter and the one after it, if both have purchases.

    ``segments`` is what ``quarter_segments`` gives.  A customer who is missing in one of the two is 'Inactive' there.
    """
    known = segments.select("period_start").distinct()
    before = F.add_months("period_start", -3).alias("period_start")
    pairs = F.broadcast(known.join(known.select(before), "period_start", "left_semi"))
    segment_in = segments.select("period_start", customer, F.col("rfm_segment").alias("from_segment"), F.lit(None).cast("string").alias("to_segment"))
    segment_out = segments.select(before, customer, F.lit(None).cast("string").alias("from_segment"), F.col("rfm_segment").alias("to_segment"))
    both = segment_in.unionByName(segment_out).join(pairs, "period_start", "left_semi")
    state = lambda name: F.coalesce(F.max(name), F.lit(INACTIVE)).alias(name)
    return both.groupBy("period_start", customer).agg(state("from_segment"), state("to_segment"))


def count_moves(moves: DataFrame) -> DataFrame:
    """Customers for each move from one segment to another."""
    return moves.groupBy("period_start", "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))
