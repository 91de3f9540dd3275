"""Loyalty points, balances and customer scoring (RFM).

Per-customer figures are one ``groupBy`` each (partial aggregation absorbs
the guest account, which can hold a large share of all purchases).
Table-wide scalars such as the reference date and the quantile edges are
scalar subqueries: computed once, then used as constants.  Rank-based
scores share one distributed global ordering (``ordering.rank_buckets``).
Money is summed through decimals so totals do not depend on row order.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import exact_sum, parse_date, round_half_even, strip_ws, to_number
from tillroll.operators.ordering import exact_quantiles, quantiles_wide, rank_buckets
from tillroll.operators.profiling import PERCENTILE_NAMES, PERCENTILES
from tillroll.session import materialize

QUINTILES = [0.2, 0.4, 0.6, 0.8]
SEGMENTS = [(13, "Champions"), (10, "Loyal Customers"), (7, "Potential Loyalists"), (5, "At Risk")]
LOST = "Lost"
UNKNOWN = "Unknown"

# Column-name candidates, tried in order, ignoring case.
CUSTOMER_CANDIDATES = ["customer_id", "cust_id", "client_id", "user_id", "member_id", "id"]
AMOUNT_CANDIDATES = ["amount", "total", "total_amount", "order_value", "price", "grand_total", "transaction_amount"]
DATE_CANDIDATES = ["date", "transaction_date", "txn_date", "order_date", "purchase_date", "created_at"]


def _present(c: Column) -> Column:
    """Null for null and NaN, so NaN never counts as a value."""
    return F.when(~F.isnan(c), c)


def exact_median(df: DataFrame, col: str) -> Column:
    """Median (mean of the middle two for an even count) of non-null, non-NaN values, as a scalar."""
    vals = df.select(_present(F.col(col).cast("double")).alias("_v")).filter(F.col("_v").isNotNull())
    counts = vals.groupBy(F.lit(0).alias("_g"), "_v").agg(F.count(F.lit(1)).alias("_c"))
    q = exact_quantiles(counts, "_g", "_v", "_c", [0.5])
    return q.select(F.max("q")).scalar()


# ----------------------------------------------------------------------------
# Preparing the purchase feed
# ----------------------------------------------------------------------------

def impute_missing(feed: DataFrame, amount: str = "amount") -> DataFrame:
    """Null or NaN amounts take the median of the present amounts; keys and dates are never imputed."""
    median = exact_median(feed, amount)
    filled = F.when(F.col(amount).isNull() | F.isnan(F.col(amount)), median).otherwise(F.col(amount))
    return feed.withColumn(amount, filled)


def fill_gaps(rows: DataFrame, numeric: Sequence[str], kept: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``rows`` without gaps, and (column, filled): how many cells of each column were filled.

    ``numeric`` columns take their median, found for all of them in one ordering; a
    column without values keeps its gaps.  ``kept`` columns keep theirs.  All other columns are text
    and get 'Unknown'.
    """
    pair = lambda c: F.struct(F.lit(c).alias("column"), _present(F.col(c)).alias("value"))
    long = rows.select(F.explode(F.array(*map(pair, numeric))).alias("m")).select("m.*")
    medians = {r.column: r.median for r in quantiles_wide(long, "column", "value", [0.5], ["median"]).collect()}
    filled = {c: F.coalesce(_present(F.col(c)), F.lit(m)) for c, m in medians.items()}
    filled |= {c: F.coalesce(F.col(c), F.lit(UNKNOWN)) for c in rows.columns if c not in {*numeric, *kept}}
    count = lambda c: F.struct(F.lit(c).alias("column"), F.count_if(_present(F.col(c)).isNull() if c in medians else F.col(c).isNull()).alias("filled"))
    counts = rows.agg(F.array(*map(count, filled)).alias("all")).select(F.explode("all").alias("c")).select("c.*")
    return rows.withColumns(filled), counts


def drop_duplicate_rows(feed: DataFrame) -> DataFrame:
    """One row per group of identical rows (nulls and NaN equal) with the number removed."""
    cols = feed.columns
    return feed.groupBy(*cols).agg((F.count(F.lit(1)) - 1).cast("bigint").alias("removed"))


def convert_temporal(
    feed: DataFrame, date: str = "transaction_date", out: str = "transaction_day", on_error: str = "coerce"
) -> DataFrame:
    """Parse the date column and report whether every present value parsed.

    ``on_error='coerce'`` nulls the values that fail; ``on_error='keep'``
    converts the column only when every present value parses, and otherwise
    leaves it as text (the parsed column is then null throughout).
    """
    parsed = parse_date(F.col(date))
    present = F.col(date).isNotNull() & (strip_ws(F.col(date)) != "")
    failures = feed.select(F.count_if(present & parsed.isNull())).scalar()
    converts = failures == 0
    if on_error == "keep":
        parsed = F.when(converts, parsed)
    elif on_error != "coerce":
        raise ValueError("on_error must be 'coerce' or 'keep'")
    return feed.withColumn(out, parsed).withColumn("column_converts", converts)


def prepare_feed(
    feed: DataFrame, customer: str = "customer_id", date: str = "transaction_date", amount: str = "amount",
    out_date: str = "transaction_day",
) -> DataFrame:
    """Impute amounts, drop rows repeated in all columns, parse the date.

    Returns customer, date text, day and amount, then the feed's other columns.
    """
    deduped = impute_missing(feed, amount).distinct()
    others = [c for c in feed.columns if c not in (customer, date, amount)]
    return deduped.select(customer, date, parse_date(F.col(date)).alias(out_date), amount, *others)


def prepare_report(feed: DataFrame, amount: str = "amount") -> DataFrame:
    """How many amounts were imputed and how many repeated rows were removed."""
    imputed = feed.select(F.count_if(F.col(amount).isNull() | F.isnan(F.col(amount)))).scalar()
    rows = feed.select(F.count(F.lit(1))).scalar()
    distinct = impute_missing(feed, amount).distinct().select(F.count(F.lit(1))).scalar()
    return feed.sparkSession.range(1).select(
        imputed.cast("bigint").alias("imputed_amounts"), (rows - distinct).cast("bigint").alias("removed_duplicates")
    )


# ----------------------------------------------------------------------------
# Points and balances
# ----------------------------------------------------------------------------

def accrue_points(df: DataFrame, amount: str = "amount", rate: float = 0.1, out: str = "accrued_points") -> DataFrame:
    """Points = amount x rate, rounded to cents, halves to even."""
    return df.withColumn(out, round_half_even(F.col(amount) * F.lit(rate), 2))


def point_balances(
    accrued: DataFrame, customer: str = "customer_id", points: str = "accrued_points", initial: float = 0.0
) -> DataFrame:
    """Per customer: the exact sum of accrued points plus the initial balance."""
    return (
        accrued.filter(F.col(customer).isNotNull())
        .groupBy(customer)
        .agg((exact_sum(F.col(points)) + F.lit(float(initial))).alias("total_point_balance"))
    )


def attach_balance(accrued: DataFrame, balances: DataFrame, customer: str = "customer_id") -> DataFrame:
    """Every purchase with its customer's total balance (null for a null customer)."""
    return accrued.join(balances, customer, "left")


# ----------------------------------------------------------------------------
# RFM by quintiles (points programme)
# ----------------------------------------------------------------------------

def rfm_measures(
    prepared: DataFrame, customer: str = "customer_id", day: str = "transaction_day", amount: str = "amount",
    as_of: date | None = None,
) -> DataFrame:
    """Recency (days to ``as_of``, or to the latest day of all rows), frequency (rows) and monetary (exact sum)."""
    per_all = prepared.groupBy(customer).agg(
        F.max(day).alias("_last"), F.count(F.lit(1)).alias("frequency"), exact_sum(F.col(amount)).alias("monetary")
    )
    # The null customer's group takes part in the reference date only.
    reference = F.lit(as_of) if as_of else per_all.select(F.max("_last")).scalar()
    per = per_all.filter(F.col(customer).isNotNull())
    return per.select(
        customer,
        F.datediff(reference, F.col("_last")).cast("bigint").alias("recency"),
        F.col("frequency").cast("bigint"),
        F.col("monetary").cast("double"),
    )


def value_bucket(x: Column, edges: Sequence[Column]) -> Column:
    """1 + number of edges strictly below x."""
    total = F.lit(1)
    for e in edges:
        total = total + F.when(e < x, 1).otherwise(0)
    return total


def segment(score: Column) -> Column:
    expr = None
    for threshold, name in SEGMENTS:
        expr = F.when(score >= threshold, name) if expr is None else expr.when(score >= threshold, name)
    return F.when(score.isNotNull(), expr.otherwise(LOST))


def _edges(measures: DataFrame, cols: Sequence[str], approx_accuracy: int | None) -> DataFrame:
    """One row per measure column with edges e1..e4 (20/40/60/80% quantiles)."""
    names = ["e1", "e2", "e3", "e4"]
    long = measures.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in cols
        ])).alias("m")
    ).select("m.*").filter(F.col("value").isNotNull())
    if approx_accuracy:
        agg = long.groupBy("measure").agg(
            F.percentile_approx("value", F.array(*[F.lit(p) for p in QUINTILES]), approx_accuracy).alias("_e")
        )
        return agg.select("measure", *[F.col("_e")[i].alias(n) for i, n in enumerate(names)])
    return quantiles_wide(long, "measure", "value", QUINTILES, names).withColumnRenamed("column", "measure")


def rfm_quintiles(
    measures: DataFrame, customer: str = "customer_id", approx_accuracy: int | None = None
) -> DataFrame:
    """R and M scored 1-5 by value quintile edges, F by rank quintile; summed and segmented.

    With ``approx_accuracy`` the value edges come from quantile sketches
    (rank error about 1/accuracy) instead of an exact distributed sort.
    The per-customer measures are checkpointed once because the edges, the
    frequency ranks and the final scores all read them.
    """
    measures = materialize(measures)
    edges = _edges(measures, ["recency", "monetary"], approx_accuracy)
    # Two rows (one per measure) folded into one row of eight edges.
    wide = edges.agg(*[
        F.max(F.when(F.col("measure") == m, F.col(f"e{i}"))).alias(f"{m}_e{i}")
        for m in ("recency", "monetary") for i in range(1, 5)
    ])
    r_edges = [wide.select(f"recency_e{i}").scalar() for i in range(1, 5)]
    m_edges = [wide.select(f"monetary_e{i}").scalar() for i in range(1, 5)]

    freq = measures.select(
        F.lit("frequency").alias("measure"), F.col("frequency").cast("double").alias("value"), F.col(customer)
    )
    f_scores = rank_buckets(freq, "measure", "value", customer, 5, "F_score").select(customer, "F_score")

    scored = measures.join(f_scores, customer, "left")
    r = F.when(F.col("recency").isNotNull(), 6 - value_bucket(F.col("recency"), r_edges)).cast("bigint")
    m = F.when(F.col("monetary").isNotNull(), value_bucket(F.col("monetary"), m_edges)).cast("bigint")
    scored = scored.withColumn("R_score", r).withColumn("M_score", m)
    total = (F.col("R_score") + F.col("F_score") + F.col("M_score")).cast("bigint")
    scored = scored.withColumn("RFM_score", total).withColumn("rfm_segment", segment(F.col("RFM_score")))
    return scored.select(
        customer, "recency", "frequency", "monetary", "R_score", F.col("F_score").cast("bigint"), "M_score",
        "RFM_score", "rfm_segment",
    )


def attach_rfm(with_balance: DataFrame, rfm: DataFrame, customer: str = "customer_id") -> DataFrame:
    """Every purchase with its customer's RFM measures, scores and segment."""
    return with_balance.join(rfm, customer, "left")


def rfm_summary(measures: DataFrame, prepared: DataFrame, day: str = "transaction_day") -> DataFrame:
    """Reference date, and mean and median of recency, frequency and monetary value."""
    cols = ["recency", "frequency", "monetary"]
    long = measures.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in cols])).alias("m")
    ).select("m.*").filter(F.col("value").isNotNull())
    medians = quantiles_wide(long, "measure", "value", [0.5], ["median"])
    means = measures.agg(*[F.avg(c).alias(f"{c}_mean") for c in cols])
    reference = prepared.select(F.max(day)).scalar()

    def med(c: str) -> Column:
        return medians.filter(F.col("measure") == c).select("median").scalar()

    return means.select(
        reference.alias("reference_date"),
        F.col("recency_mean"), med("recency").alias("recency_median"),
        F.col("frequency_mean"), med("frequency").alias("frequency_median"),
        F.col("monetary_mean"), med("monetary").alias("monetary_median"),
    )


def segment_distribution(rfm: DataFrame) -> DataFrame:
    """Customers per segment and their share of all segmented customers."""
    seg = rfm.filter(F.col("rfm_segment").isNotNull())
    total = seg.select(F.count(F.lit(1))).scalar()
    return seg.groupBy("rfm_segment").agg(F.count(F.lit(1)).cast("bigint").alias("customers")).select(
        "rfm_segment", "customers", F.try_divide(F.col("customers") * 100.0, total).alias("pct")
    ).orderBy("rfm_segment")


def loyalty_report(accrued: DataFrame, balances: DataFrame, day: str = "transaction_day") -> DataFrame:
    """One row: purchases, date range, point totals, customers and balance figures."""
    b = balances.agg(
        F.count(F.lit(1)).alias("customers"), exact_sum(F.col("total_point_balance")).alias("total_balance"),
        F.avg("total_point_balance").alias("mean_balance"), F.max("total_point_balance").alias("top_balance"),
    )
    return accrued.agg(
        F.count(F.lit(1)).cast("bigint").alias("transactions"),
        F.min(day).alias("first_date"), F.max(day).alias("last_date"),
        exact_sum(F.col("accrued_points")).alias("total_points"),
        F.avg("accrued_points").alias("mean_points"),
    ).select(
        "*",
        b.select(F.col("customers").cast("bigint")).scalar().alias("customers"),
        b.select("total_balance").scalar().alias("total_balance"),
        b.select("mean_balance").scalar().alias("mean_balance"),
        b.select("top_balance").scalar().alias("top_balance"),
    )


# ----------------------------------------------------------------------------
# Customer aggregates and RFM by quartiles (exploratory profile)
# ----------------------------------------------------------------------------

def find_column(df: DataFrame, candidates: Sequence[str]) -> str | None:
    """First candidate present among the columns, ignoring case."""
    by_lower = {c.lower(): c for c in df.columns}
    for cand in candidates:
        if cand.lower() in by_lower:
            return by_lower[cand.lower()]
    return None


def customer_aggregates(
    df: DataFrame, customer: str | None = None, amount: str | None = None, date: str | None = None
) -> DataFrame:
    """Per customer: purchase count (present amounts), total and mean spend, first and last day, recency.

    Columns not given are found by name.  Without an amount column the count
    is the row count and spend is null; without a date column the date
    figures are omitted.
    """
    customer = customer or find_column(df, CUSTOMER_CANDIDATES)
    amount = amount or find_column(df, AMOUNT_CANDIDATES)
    date = date or find_column(df, DATE_CANDIDATES)
    if customer is None:
        raise ValueError("no customer column found")
    cols = [F.col(customer)]
    if amount:
        text = dict(df.dtypes)[amount] == "string"
        value = to_number(F.col(amount)) if text else F.col(amount).cast("double")
        cols.append(_present(value).alias("_amount"))
    if date:
        cols.append(parse_date(F.col(date).cast("string")).alias("_day"))
    base = df.select(*cols)
    aggs = []
    if amount:
        aggs += [
            F.count("_amount").alias("num_transactions"),
            exact_sum(F.col("_amount")).alias("total_spent"),
        ]
    else:
        aggs += [
            F.count(F.lit(1)).alias("num_transactions"),
            F.lit(None).cast("double").alias("total_spent"),
        ]
    if date:
        aggs += [F.min("_day").alias("first_purchase"), F.max("_day").alias("last_purchase")]
    per_all = base.groupBy(customer).agg(*aggs)
    per = per_all.filter(F.col(customer).isNotNull())
    out = per.withColumn("num_transactions", F.col("num_transactions").cast("bigint"))
    out = out.withColumn(
        "avg_spent", F.try_divide(F.col("total_spent"), F.when(F.col("num_transactions") > 0, F.col("num_transactions")))
    )
    select = [customer, "num_transactions", "total_spent", "avg_spent"]
    if date:
        latest = per_all.select(F.max("last_purchase")).scalar()
        out = out.withColumn("recency_days", F.datediff(latest, F.col("last_purchase")).cast("bigint"))
        select += ["first_purchase", "last_purchase", "recency_days"]
    return out.select(*select)


def customer_summary_stats(aggregates: DataFrame) -> DataFrame:
    """Count, mean, sample std, min, seven percentiles and max of the three spend measures."""
    cols = ["num_transactions", "total_spent", "avg_spent"]
    long = aggregates.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in cols])).alias("m")
    ).select("m.*").filter(F.col("value").isNotNull())
    moments = long.groupBy("measure").agg(
        F.count("value").cast("bigint").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"),
    )
    pct = quantiles_wide(long, "measure", "value", PERCENTILES, PERCENTILE_NAMES)
    out = moments.join(pct, "measure", "left").select(
        "measure", "count", "mean", "std", "min", *PERCENTILE_NAMES, "max"
    )
    order = F.array(*[F.lit(c) for c in cols])
    return out.orderBy(F.array_position(order, F.col("measure")))


def rfm_quartiles(aggregates: DataFrame, customer: str = "customer_id") -> DataFrame:
    """R, F and M ranks 1-4 by quartile of rank (ties by customer), summed.

    The three rankings share one global ordering of (measure, value, customer).
    """
    specs = [("R", "recency_days"), ("F", "num_transactions"), ("M", "total_spent")]
    long = aggregates.select(
        F.col(customer),
        F.explode(F.array(*[
            F.struct(F.lit(tag).alias("measure"), F.col(c).cast("double").alias("value")) for tag, c in specs
        ])).alias("m"),
    ).select(customer, "m.*").filter(F.col("value").isNotNull())
    ranked = rank_buckets(long, "measure", "value", customer, 4, "_bucket")
    wide = ranked.groupBy(customer).agg(
        *[F.max(F.when(F.col("measure") == tag, F.col("_bucket"))).alias(f"_{tag}") for tag, _ in specs]
    )
    out = aggregates.join(wide, customer, "left")
    out = out.withColumn("R_rank", (5 - F.col("_R")).cast("bigint"))
    out = out.withColumn("F_rank", F.col("_F").cast("bigint")).withColumn("M_rank", F.col("_M").cast("bigint"))
    out = out.withColumn("RFM_score", (F.col("R_rank") + F.col("F_rank") + F.col("M_rank")).cast("bigint"))
    return out.drop("_R", "_F", "_M")


def top_customers(rfm: DataFrame, customer: str = "customer_id", k: int = 5) -> DataFrame:
    """The ``k`` highest RFM scores (ties by customer), numbered 1..k; a top-k, not a sort."""
    top = rfm.filter(F.col("RFM_score").isNotNull()).orderBy(F.col("RFM_score").desc(), F.col(customer).asc()).limit(k)
    # At most k rows: numbering them needs no partitioning.
    w = Window.orderBy(F.col("RFM_score").desc(), F.col(customer).asc())
    return top.select(
        F.row_number().over(w).cast("bigint").alias("position"), customer, "RFM_score", "R_rank", "F_rank", "M_rank",
        "total_spent",
    )
