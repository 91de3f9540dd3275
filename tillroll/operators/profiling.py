"""Profiling and data-quality reports.

Every report reads its table in a small, fixed number of passes whatever
the column count: wide aggregations compute one figure for all columns at
once, and per-value figures come from one (column, value, count) table.
Top-k per column uses a ``row_number`` filter, which Spark turns into a
partial limit before the shuffle, so a column with millions of distinct
values never reaches one task whole.  Percentiles are exact and
distributed (``ordering.exact_quantiles``).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import has_control_char, parse_date, parse_time, profile_null, to_number, worked_out_once
from tillroll.functions.dates import DATE_CUE
from tillroll.functions.numbers import is_plain_number
from tillroll.operators.cleaning import numeric_view, profiled_view
from tillroll.operators.ordering import quantiles_wide
from tillroll.session import materialize, small_methods
from tillroll.schema import (
    CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, ROW_ID, SOURCE_COLUMNS, TEMPORAL_COLUMNS,
)

PERCENTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
PERCENTILE_NAMES = ["p01", "p05", "p25", "p50", "p75", "p95", "p99"]
KEY_CANDIDATES = ["transaction_id", "txn_id", "invoice_no", "invoice_number", "order_id", "bill_no", "receipt_no"]


def _pct(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double") * 100.0, den)


def _long(df: DataFrame, cols: Sequence[str], value_type: str = "string", key: str | None = None) -> DataFrame:
    """Unpivot ``cols`` into (column, value) rows (plus ``key`` when given)."""
    ids = [key] if key else []
    narrow = df.select(*ids, *[F.col(c).cast(value_type).alias(c) for c in cols])
    return narrow.unpivot(ids, list(cols), "column", "value")


def value_counts(view: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column, value, count) over ``cols``, with null as a value of its own."""
    return _long(view, cols).groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))


def count_cells(raw: DataFrame) -> DataFrame:
    """Stored (column, value, count) of the profiled view, for several reports on the same table."""
    return materialize(value_counts(profiled_view(raw), SOURCE_COLUMNS))


def _text_counts(raw: DataFrame, cells: DataFrame | None) -> DataFrame:
    """The value counts of the text columns: from ``cells`` (of ``count_cells``) if given, else counted anew."""
    if cells is None:
        return value_counts(profiled_view(raw), CATEGORICAL_COLUMNS)
    return cells.filter(F.col("column").isin(CATEGORICAL_COLUMNS))


def _row_count(df: DataFrame) -> Column:
    """Row count of ``df`` as a scalar subquery, usable in any projection."""
    return df.select(F.count(F.lit(1))).scalar()


def _order_by_schema(df: DataFrame, cols: Sequence[str], name: str = "column") -> DataFrame:
    pos = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col(name))
    return df.withColumn("_order", pos).orderBy("_order").drop("_order")


# ----------------------------------------------------------------------------
# Table-level reports
# ----------------------------------------------------------------------------

def dataset_overview(raw: DataFrame) -> DataFrame:
    """Size, missing cells, duplicate rows and column kinds, in one row."""
    view = profiled_view(raw)
    missing = sum((F.col(c).isNull().cast("long") for c in SOURCE_COLUMNS), F.lit(0).cast("long"))
    distinct_rows = view.groupBy(*SOURCE_COLUMNS).count().select(F.count(F.lit(1))).scalar()
    n_cols = len(SOURCE_COLUMNS)
    stats = view.agg(F.count(F.lit(1)).alias("rows"), F.sum(missing).alias("missing_cells"))
    return stats.select(
        F.col("rows").cast("bigint"),
        F.lit(n_cols).cast("bigint").alias("columns"),
        (F.col("rows") * n_cols).cast("bigint").alias("cells"),
        F.coalesce(F.col("missing_cells"), F.lit(0)).cast("bigint").alias("missing_cells"),
        _pct(F.col("missing_cells"), F.col("rows") * n_cols).alias("missing_pct"),
        (F.col("rows") - distinct_rows).cast("bigint").alias("duplicate_rows"),
        _pct(F.col("rows") - distinct_rows, F.col("rows")).alias("duplicate_pct"),
        F.lit(len(NUMERIC_COLUMNS)).cast("bigint").alias("numeric_columns"),
        F.lit(len(TEMPORAL_COLUMNS)).cast("bigint").alias("temporal_columns"),
        F.lit(n_cols - len(NUMERIC_COLUMNS) - len(TEMPORAL_COLUMNS)).cast("bigint").alias("categorical_columns"),
    )


def _every_column(per_col: DataFrame, cols: Sequence[str], counts: Sequence[str]) -> DataFrame:
    """``per_col`` with a row for each of ``cols``, also those without any value; their ``counts`` are 0."""
    named = per_col.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in cols])).alias("column"))
    return named.join(per_col, "column", "left").withColumns({c: F.coalesce(c, F.lit(0)) for c in counts})


def _column_counts(raw: DataFrame, cells: DataFrame | None = None) -> DataFrame:
    """Per column of the numeric view: non-null, null and distinct non-null counts, and n."""
    # Adding zero turns -0.0 into 0.0, which is the same number but another text.
    if cells is None:
        view = numeric_view(raw).withColumns({c: F.col(c) + F.lit(0.0) for c in NUMERIC_COLUMNS})
        counts = value_counts(view, SOURCE_COLUMNS)
    else:
        measures = cells.filter(F.col("column").isin(NUMERIC_COLUMNS))
        numbers = measures.withColumn("value", (to_number(F.col("value")) + F.lit(0.0)).cast("string"))
        counts = _text_counts(raw, cells).unionByName(numbers.groupBy("column", "value").agg(F.sum("count").alias("count")))
    per_col = counts.groupBy("column").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("count")).otherwise(0)).alias("non_null_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("count")).otherwise(0)).alias("missing_count"),
        F.count(F.col("value")).alias("unique_count"),
    )
    per_col = _every_column(per_col, SOURCE_COLUMNS, ["non_null_count", "missing_count", "unique_count"])
    return per_col.withColumn("_n", _row_count(raw))


def column_profile(raw: DataFrame, cells: DataFrame | None = None) -> DataFrame:
    """Type, non-null and null counts, null share and distinct values of every column."""
    per_col = _column_counts(raw, cells)
    out = per_col.select(
        "column",
        F.when(F.col("column").isin(NUMERIC_COLUMNS), F.lit("double")).otherwise(F.lit("string")).alias("dtype"),
        F.col("non_null_count").cast("bigint"),
        F.col("missing_count").cast("bigint"),
        _pct(F.col("missing_count"), F.col("_n")).alias("missing_pct"),
        F.col("unique_count").cast("bigint"),
    )
    return _order_by_schema(out, SOURCE_COLUMNS)


def missing_summary(raw: DataFrame) -> DataFrame:
    """Columns with missing values, most missing first (ties by name)."""
    missing = [F.count_if(F.col(c).isNull()).alias(c) for c in SOURCE_COLUMNS]
    counted = numeric_view(raw).agg(F.count(F.lit(1)).alias("_n"), *missing)
    per_col = counted.unpivot(["_n"], SOURCE_COLUMNS, "column", "missing_count").filter(F.col("missing_count") > 0)
    # One row per column at most: the ranking window runs over a bounded table.
    w = Window.orderBy(F.col("missing_count").desc(), F.col("column").asc())
    return per_col.select(
        "column",
        F.col("missing_count").cast("bigint"),
        _pct(F.col("missing_count"), F.col("_n")).alias("missing_pct"),
        F.row_number().over(w).cast("bigint").alias("position"),
    ).orderBy("position")


def cardinality_report(raw: DataFrame, cells: DataFrame | None = None) -> DataFrame:
    """Distinct count and share of rows; 'High' above 0.5, 'Medium' above 0.05, else 'Low'."""
    per_col = _column_counts(raw, cells)
    share = F.try_divide(F.col("unique_count").cast("double"), F.col("_n"))
    out = per_col.select(
        "column",
        F.col("unique_count").cast("bigint"),
        _pct(F.col("unique_count"), F.col("_n")).alias("unique_pct"),
        F.when(share > 0.5, "High").when(share > 0.05, "Medium").otherwise("Low").alias("cardinality"),
    )
    return out.orderBy(F.col("unique_count").desc(), "column")


def duplicate_summary(raw: DataFrame) -> DataFrame:
    """Surplus copies over all columns and over the transaction id text."""
    view = profiled_view(raw)
    n = _row_count(raw)
    all_groups = view.groupBy(*SOURCE_COLUMNS).count().select(F.count(F.lit(1))).scalar()
    id_groups = view.groupBy("Transaction_ID").count().select(F.count(F.lit(1))).scalar()
    base = raw.sparkSession.range(1)
    rows = base.select(
        F.explode(F.array(
            F.struct(F.lit("all").alias("subset"), (n - all_groups).alias("duplicates")),
            F.struct(F.lit("Transaction_ID").alias("subset"), (n - id_groups).alias("duplicates")),
        )).alias("d")
    ).select("d.*")
    return rows.select(
        "subset", F.col("duplicates").cast("bigint"), _pct(F.col("duplicates"), n).alias("duplicate_pct")
    )


def key_uniqueness(raw: DataFrame, candidates: Sequence[str] = KEY_CANDIDATES) -> DataFrame:
    """For each candidate key name: present (case-insensitive), distinct values (null counts once), unique."""
    view = profiled_view(raw)
    by_lower = {c.lower(): c for c in SOURCE_COLUMNS}
    n = _row_count(raw)
    items = []
    for cand in candidates:
        col = by_lower.get(cand.lower())
        if col is None:
            items.append(F.struct(
                F.lit(cand).alias("candidate"), F.lit(False).alias("present"),
                F.lit(None).cast("bigint").alias("unique_count"), F.lit(None).cast("bigint").alias("total_rows"),
                F.lit(None).cast("boolean").alias("is_unique"),
            ))
            continue
        distinct = view.groupBy(col).count().select(F.count(F.lit(1))).scalar()
        items.append(F.struct(
            F.lit(cand).alias("candidate"), F.lit(True).alias("present"),
            distinct.cast("bigint").alias("unique_count"), n.cast("bigint").alias("total_rows"),
            (distinct == n).alias("is_unique"),
        ))
    return raw.sparkSession.range(1).select(F.explode(F.array(*items)).alias("k")).select("k.*")


# ----------------------------------------------------------------------------
# Numeric columns
# ----------------------------------------------------------------------------

def numbers_long(raw: DataFrame) -> DataFrame:
    """(column, value) for every plain number of the measure columns (negatives kept)."""
    nums = raw.select(ROW_ID, *[to_number(profile_null(F.col(c))).alias(c) for c in NUMERIC_COLUMNS])
    return _long(nums, NUMERIC_COLUMNS, "double", key=ROW_ID).filter(F.col("value").isNotNull())


def _moments(nums: DataFrame) -> DataFrame:
    m = F.count("value")
    g1, g2 = F.skewness("value"), F.kurtosis("value")
    std = F.stddev_samp("value")
    agg = nums.groupBy("column").agg(
        m.alias("count"), F.avg("value").alias("mean"), std.alias("std"), F.var_samp("value").alias("variance"),
        F.min("value").alias("min"), F.max("value").alias("max"), g1.alias("_g1"), g2.alias("_g2"),
    )
    cnt = F.col("count").cast("double")
    constant = F.col("min") == F.col("max")
    skew = (
        F.when(cnt < 3, F.lit(None).cast("double"))
        .when(constant, F.lit(0.0))
        .otherwise(F.col("_g1") * F.sqrt(cnt * (cnt - 1)) / (cnt - 2))
    )
    kurt = (
        F.when(cnt < 4, F.lit(None).cast("double"))
        .when(constant, F.lit(0.0))
        .otherwise(((cnt + 1) * F.col("_g2") + 6) * (cnt - 1) / ((cnt - 2) * (cnt - 3)))
    )
    return agg.withColumn("skew", skew).withColumn("kurtosis", kurt).drop("_g1", "_g2")


def numeric_summary(raw: DataFrame) -> DataFrame:
    """Moments and exact percentiles of every measure column (internal wide form)."""
    nums = numbers_long(raw)
    moments = _moments(nums)
    pct = quantiles_wide(nums, "column", "value", PERCENTILES, PERCENTILE_NAMES)
    return _every_column(moments.join(pct, "column", "left"), NUMERIC_COLUMNS, ["count"])


def describe_numeric(raw: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Count, mean, sample std, min, seven percentiles, max, adjusted skew and excess kurtosis."""
    s = numeric_summary(raw) if summary is None else summary
    out = s.select(
        "column", F.col("count").cast("bigint"), "mean", "std", "min", *PERCENTILE_NAMES, "max", "skew", "kurtosis"
    )
    return _order_by_schema(out, NUMERIC_COLUMNS)


def advanced_stats(raw: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Median, sample variance, skewness, kurtosis and interquartile range."""
    s = numeric_summary(raw) if summary is None else summary
    out = s.select(
        "column", F.col("p50").alias("median"), "variance", F.col("skew").alias("skewness"), "kurtosis",
        (F.col("p75") - F.col("p25")).alias("iqr"),
    )
    return _order_by_schema(out, NUMERIC_COLUMNS)


def distribution_shape(raw: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Range, mean, median, std and skew / tail labels."""
    s = numeric_summary(raw) if summary is None else summary
    out = s.select(
        "column",
        (F.col("max") - F.col("min")).alias("range"), "mean", F.col("p50").alias("median"), "std",
        F.when(F.col("skew") > 0, "Right-skewed").when(F.col("skew") < 0, "Left-skewed").otherwise("Symmetric").alias("skew_label"),
        F.when(F.col("kurtosis") > 0, "Heavy-tailed").otherwise("Light-tailed").alias("tail_label"),
    )
    return _order_by_schema(out, NUMERIC_COLUMNS)


def _quartiles(nums: DataFrame) -> DataFrame:
    return quantiles_wide(nums, "column", "value", [0.25, 0.5, 0.75], ["q1", "median", "q3"])


def iqr_outliers(raw: DataFrame, factors: Sequence[float] = (1.5, 3.0)) -> DataFrame:
    """Values strictly outside q1 - k*iqr .. q3 + k*iqr, per column and fence factor."""
    nums = numbers_long(raw)
    q = _every_column(_quartiles(nums), NUMERIC_COLUMNS, []).withColumn("iqr", F.col("q3") - F.col("q1"))
    fences = q.select(
        "column", "q1", "q3", "iqr", F.explode(F.array(*[F.lit(float(k)) for k in factors])).alias("k")
    ).withColumn("lower", F.col("q1") - F.col("k") * F.col("iqr")).withColumn("upper", F.col("q3") + F.col("k") * F.col("iqr"))
    # Fences: one row per (column, factor) -> a bounded broadcast.
    hits = nums.join(F.broadcast(fences.select("column", "k", "lower", "upper")), "column").groupBy("column", "k").agg(
        F.count_if((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))).alias("outliers")
    )
    n = _row_count(raw)
    out = fences.join(hits, ["column", "k"], "left").select(
        "column", "k", "q1", "q3", "iqr", "lower", "upper",
        F.coalesce(F.col("outliers"), F.lit(0)).cast("bigint").alias("outliers"),
        _pct(F.coalesce(F.col("outliers"), F.lit(0)), n).alias("outlier_pct"),
    )
    return out.orderBy(F.array_position(F.array(*[F.lit(c) for c in NUMERIC_COLUMNS]), F.col("column")), "k")


def box_stats(raw: DataFrame) -> DataFrame:
    """Quartiles, whiskers (most extreme values inside 1.5 IQR fences) and the count beyond."""
    nums = numbers_long(raw)
    q = _quartiles(nums)
    fences = q.select(
        "column", "q1", "median", "q3",
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"),
    )
    v = F.col("value")
    per = nums.join(F.broadcast(fences.select("column", "_lo", "_hi")), "column").groupBy("column").agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
        F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).alias("beyond"),
    )
    out = fences.join(per, "column").select(
        "column", "q1", "median", "q3", "lower_whisker", "upper_whisker", F.col("beyond").cast("bigint")
    )
    return _order_by_schema(out, NUMERIC_COLUMNS)


def histograms(raw: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width histograms between min and max; the last bin holds the maximum; empty bins kept."""
    nums = numbers_long(raw)
    rng = nums.groupBy("column").agg(F.min("value").alias("_min"), F.max("value").alias("_max"))
    rng = rng.select(
        "column",
        F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")).alias("lo"),
        F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    x, lo, w = F.col("value"), F.col("lo"), F.col("w")
    b0 = F.least(F.greatest(F.floor((x - lo) / w) + 1, F.lit(1)), F.lit(bins))
    # Settle values that floating point puts one bin off the stated edges.
    b = (
        F.when((b0 > 1) & (x < lo + (b0 - 1) * w), b0 - 1)
        .when((b0 < bins) & (x >= lo + b0 * w), b0 + 1)
        .otherwise(b0)
    )
    counts = nums.join(F.broadcast(rng), "column").groupBy("column", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("count")
    )
    grid = rng.select("column", "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, ["column", "bin"], "left").select(
        "column", F.col("bin").cast("bigint"),
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )
    return out.orderBy(F.array_position(F.array(*[F.lit(c) for c in NUMERIC_COLUMNS]), F.col("column")), "bin")


def correlations(raw: DataFrame) -> DataFrame:
    """Pearson r of every pair of measures over the rows where both are numbers."""
    nums = raw.select(*[to_number(profile_null(F.col(c))).alias(c) for c in NUMERIC_COLUMNS])
    pairs = [(a, b) for i, a in enumerate(NUMERIC_COLUMNS) for b in NUMERIC_COLUMNS[i + 1:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        r = F.try_divide(F.regr_sxy(F.col(b), F.col(a)), F.sqrt(F.regr_sxx(F.col(b), F.col(a)) * F.regr_syy(F.col(b), F.col(a))))
        aggs.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), r.alias("r")).alias(f"_p{i}"))
    wide = nums.agg(*aggs)
    return wide.select(F.explode(F.array(*[F.col(f"_p{i}") for i in range(len(pairs))])).alias("p")).select("p.*")


def high_correlations(raw: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Pairs with |r| strictly above ``threshold``, strongest first."""
    corr = correlations(raw).filter(F.col("r").isNotNull() & (F.abs("r") > threshold))
    order = F.array(*[F.lit(c) for c in NUMERIC_COLUMNS])
    # At most 15 pairs: the ranking window runs over a bounded table.
    w = Window.orderBy(
        F.abs("r").desc(), F.array_position(order, F.col("column_a")), F.array_position(order, F.col("column_b"))
    )
    return corr.withColumn("position", F.row_number().over(w).cast("bigint")).orderBy("position")


# ----------------------------------------------------------------------------
# Categorical columns
# ----------------------------------------------------------------------------

def categorical_summary(raw: DataFrame, cells: DataFrame | None = None) -> DataFrame:
    """Distinct count and most frequent value (ties to the smallest) of every text column."""
    counts = _text_counts(raw, cells).filter(F.col("value").isNotNull())
    per = counts.groupBy("column").agg(
        F.count(F.lit(1)).alias("unique_count"),
        F.min_by(F.col("value"), F.struct((-F.col("count")).alias("c"), F.col("value").alias("v"))).alias("mode"),
        F.max("count").alias("mode_count"),
    )
    cols = raw.sparkSession.createDataFrame([(c,) for c in CATEGORICAL_COLUMNS], "column string")
    n = _row_count(raw)
    out = cols.join(per, "column", "left").select(
        "column",
        F.coalesce(F.col("unique_count"), F.lit(0)).cast("bigint").alias("unique_count"),
        F.coalesce(F.col("mode"), F.lit("N/A")).alias("mode"),
        F.coalesce(F.col("mode_count"), F.lit(0)).cast("bigint").alias("mode_count"),
        _pct(F.coalesce(F.col("mode_count"), F.lit(0)), n).alias("mode_pct"),
    )
    return _order_by_schema(out, CATEGORICAL_COLUMNS)


def _top_k(counts: DataFrame, k: int, nulls_last: bool = True) -> DataFrame:
    """Rank (column, value, count) rows by count desc, value asc; keep ranks 1..k per column."""
    value_order = F.col("value").asc_nulls_last() if nulls_last else F.col("value").asc()
    w = Window.partitionBy("column").orderBy(F.col("count").desc(), value_order)
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def value_distribution(
    raw: DataFrame, k: int = 10, max_distinct: int | None = None, cells: DataFrame | None = None
) -> DataFrame:
    """Top ``k`` non-null values per text column, share of non-null rows, values left over.

    With ``max_distinct``, only columns with at most that many distinct
    values are reported (the short listing of small code lists).
    """
    counts = _text_counts(raw, cells).filter(F.col("value").isNotNull())
    totals = counts.groupBy("column").agg(F.sum("count").alias("_nn"), F.count(F.lit(1)).alias("_distinct"))
    if max_distinct is not None:
        totals = totals.filter(F.col("_distinct") <= max_distinct)
    top = _top_k(counts, k)
    # One row per column at most: a bounded broadcast.
    out = top.join(F.broadcast(totals), "column").select(
        "column", F.col("rank").cast("bigint"), "value", F.col("count").cast("bigint"),
        _pct(F.col("count"), F.col("_nn")).alias("pct"),
        F.greatest(F.col("_distinct") - k, F.lit(0)).cast("bigint").alias("more_values"),
    )
    return out.orderBy(F.array_position(F.array(*[F.lit(c) for c in CATEGORICAL_COLUMNS]), F.col("column")), "rank")


def top_values(
    raw: DataFrame, k: int = 10, cols: Sequence[str] = SOURCE_COLUMNS, cells: DataFrame | None = None
) -> DataFrame:
    """Top ``k`` values per column with null as a value of its own (after every text on ties)."""
    counts = value_counts(profiled_view(raw), cols) if cells is None else cells.filter(F.col("column").isin(list(cols)))
    top = _top_k(counts, k)
    out = top.select("column", F.col("rank").cast("bigint"), "value", F.col("count").cast("bigint"))
    return out.orderBy(F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("column")), "rank")


def category_counts(raw: DataFrame, k: int = 20, distinct_below: int = 200, cells: DataFrame | None = None) -> DataFrame:
    """Bar-chart data: top ``k`` values (null included) of text columns with few distinct values."""
    counts = _text_counts(raw, cells)
    small = (
        counts.groupBy("column").agg(F.count("value").alias("_d"))
        .filter(F.col("_d") < distinct_below).select("column")
    )
    # At most one row per column: a bounded broadcast.
    qualifying = counts.join(F.broadcast(small), "column", "left_semi")
    top = _top_k(qualifying, k)
    out = top.select("column", F.col("rank").cast("bigint"), "value", F.col("count").cast("bigint"))
    return out.orderBy(F.array_position(F.array(*[F.lit(c) for c in CATEGORICAL_COLUMNS]), F.col("column")), "rank")


# ----------------------------------------------------------------------------
# Dates
# ----------------------------------------------------------------------------

def date_parse_report(raw: DataFrame, column: str = "Date", samples: int = 10) -> DataFrame:
    """Parsed and failed counts, the first failures by row id, and the span of parsed dates."""
    view = raw.select(ROW_ID, profile_null(F.col(column)).alias("_v"))
    parsed = view.withColumn("_d", parse_date(F.col("_v")))
    failed = F.col("_v").isNotNull() & F.col("_d").isNull()
    stats = parsed.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count("_d").alias("parsed"),
        F.count_if(failed).alias("failed"),
        F.min("_d").alias("earliest"),
        F.max("_d").alias("latest"),
    )
    # First failures: a top-k (per-partition limit, then merge), never a full sort.
    first = parsed.filter(failed).orderBy(ROW_ID).limit(samples)
    sample = first.select(
        F.transform(F.array_sort(F.collect_list(F.struct(F.col(ROW_ID), F.col("_v")))), lambda s: s["_v"]).alias("s")
    ).scalar()
    return stats.select(
        F.lit(column).alias("column"),
        F.col("parsed").cast("bigint"), F.col("failed").cast("bigint"),
        _pct(F.col("parsed"), F.col("_n")).alias("parsed_pct"),
        _pct(F.col("failed"), F.col("_n")).alias("failed_pct"),
        F.coalesce(sample, F.array().cast("array<string>")).alias("sample_failures"),
        "earliest", "latest",
        F.datediff("latest", "earliest").cast("bigint").alias("span_days"),
    )


def future_dates(raw: DataFrame, as_of: str = "2025-01-01 00:00:00", column: str = "Date") -> DataFrame:
    """Rows whose parsed date lies after ``as_of`` (time of day ignored)."""
    d = parse_date(F.col(column))
    return raw.select(ROW_ID, column, d.alias("date_value")).filter(
        F.col("date_value").cast("timestamp_ntz") > F.lit(as_of).cast("timestamp_ntz")
    )


# Delay classes in days between the sale date and the landing time.
DELAY_CLASSES = [(0, 1, "0-1 days"), (2, 4, "2-4 days"), (5, 30, "5-30 days"), (31, 75, "31-75 days")]


def landing_delay_report(raw_with_landing: DataFrame) -> DataFrame:
    """How late transactions land: rows per delay class between sale date and landing time.

    The delay is whole days from the parsed sale date to the landing day.
    Classes: the fixed ranges above, 'over 75 days', 'landed before sale'
    (a negative delay) and 'no sale date' (unparsable or missing).  Each row
    has the count, the share of all rows and the largest delay in the class;
    a streaming deployment sizes its lateness allowance from this table.
    """
    delay = F.datediff(F.to_date("landed_at"), parse_date(F.col("Date")))
    label = F.when(delay.isNull(), F.lit("no sale date")).when(delay < 0, F.lit("landed before sale"))
    for lo, hi, name in DELAY_CLASSES:
        label = label.when((delay >= lo) & (delay <= hi), F.lit(name))
    label = label.otherwise(F.lit("over 75 days"))
    order = [name for _, _, name in DELAY_CLASSES] + ["over 75 days", "landed before sale", "no sale date"]
    per = raw_with_landing.select(label.alias("delay_class"), delay.alias("_d")).groupBy("delay_class").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.max("_d").cast("bigint").alias("max_delay_days")
    )
    n = _row_count(raw_with_landing)
    out = per.select("delay_class", "rows", _pct(F.col("rows"), n).alias("pct"), "max_delay_days")
    return out.orderBy(F.array_position(F.array(*[F.lit(c) for c in order]), F.col("delay_class")))


# ----------------------------------------------------------------------------
# Type detection and unparsable cells
# ----------------------------------------------------------------------------

def _is_number(c: Column) -> Column:
    return is_plain_number(c)


def _type_figures(raw: DataFrame, numeric: float, date: float, controls: bool = True) -> DataFrame:
    """One row: for column i, ``n{i}`` (non-null cells) and ``t{i}`` (its detected kind).

    Without ``controls``, texts with control characters are not told from other texts.
    """
    view = profiled_view(raw)
    # 2 for a number, which always has a cue of a date, and 1 for any other cell with one.
    cues = lambda v: F.when(_is_number(v), 2).when(v.rlike(DATE_CUE), 1).when(v.isNotNull(), 0)
    control = lambda v: has_control_char(v) if controls else F.lit(False)
    marked = view.select(
        *[cues(F.col(c)).alias(f"cue{i}") for i, c in enumerate(SOURCE_COLUMNS)],
        *[control(F.col(c)).alias(f"ctl{i}") for i, c in enumerate(SOURCE_COLUMNS)],
    )
    aggs = []
    for i, _ in enumerate(SOURCE_COLUMNS):
        cue = F.col(f"cue{i}")
        aggs += [
            F.count(cue).alias(f"n{i}"), F.count_if(cue == 2).alias(f"num{i}"), F.count_if(cue > 0).alias(f"cue{i}"),
            F.count_if(f"ctl{i}").alias(f"ctl{i}"),
        ]
    wide = marked.agg(*aggs)
    kinds = []
    for i, _ in enumerate(SOURCE_COLUMNS):
        nn = F.col(f"n{i}")
        kinds.append(
            F.when(nn == 0, "all-null")
            .when(F.col(f"num{i}") >= nn * numeric, "numeric-like")
            .when(F.col(f"cue{i}") >= nn * date, "date-like")
            .when(F.col(f"ctl{i}") > 0, "text-with-control-chars")
            .otherwise("text")
            .alias(f"t{i}")
        )
    return wide.select(*[F.col(f"n{i}") for i in range(len(SOURCE_COLUMNS))], *kinds)


def detect_types(raw: DataFrame, numeric: float = 0.5, date: float = 0.08) -> DataFrame:
    """Kind of every column from its non-null cells, in one pass over the table."""
    wide = _type_figures(raw, numeric, date)
    items = [
        F.struct(F.lit(c).alias("column"), F.col(f"t{i}").alias("detected_type"), F.col(f"n{i}").cast("bigint").alias("non_null_count"))
        for i, c in enumerate(SOURCE_COLUMNS)
    ]
    return wide.select(F.explode(F.array(*items)).alias("t")).select("t.*")


def _failing_cells(raw: DataFrame, numeric: float = 0.5, date: float = 0.08) -> tuple[dict[str, Column], DataFrame]:
    """The columns of ``raw`` that can fail with whether their cell does, and (column, detected_type, non_null_count).

    One row of figures is fetched first, so each column is judged in place by its own rule.  All texts are of type
    'text' here: those with control characters are the ones with a failing cell.
    """
    with small_methods(raw.sparkSession):
        figures = _type_figures(raw, numeric, date, controls=False).first()
    failing, kinds = {}, []
    for i, c in enumerate(SOURCE_COLUMNS):
        v, kind = F.col(c), figures[f"t{i}"]
        present = profile_null(v).isNotNull()
        kinds.append((c, kind, figures[f"n{i}"]))
        if kind == "numeric-like":
            failing[c] = present & ~_is_number(v)
        elif kind == "text":
            failing[c] = present & has_control_char(v)
        elif kind == "date-like":
            failing[c] = present & (parse_time(v) if c == "Time" else parse_date(v)).isNull()
    types = raw.sparkSession.createDataFrame(kinds, "column string, detected_type string, non_null_count bigint")
    return failing, types


def _first_values(cells: DataFrame, cols: Sequence[str], k: int) -> DataFrame:
    """(column, value, _first) of the first ``k`` distinct values of each column, by their first row id."""
    values = _long(cells, cols, key=ROW_ID).filter("value IS NOT NULL").groupBy("column", "value").agg(F.min(ROW_ID).alias("_first"))
    ranked = values.withColumn("_rank", F.row_number().over(Window.partitionBy("column").orderBy("_first")))
    return ranked.filter(F.col("_rank") <= k).drop("_rank")


def unparsable_report(raw: DataFrame, samples: int = 10, early_rows: int = 1000) -> DataFrame:
    """Per column: failing cells under the detected type, their share and the first distinct failures.

    The first ``early_rows`` rows settle the samples of every column that fails often.  Only the others'
    failures are looked for, and shuffled, in the whole table.
    """
    failing, types = _failing_cells(raw)
    cells = raw.select(ROW_ID, *[F.when(f, F.col(c)).alias(c) for c, f in failing.items()])
    none = F.lit(None).cast("string")
    cells = cells.withColumns({c: none for c in SOURCE_COLUMNS if c not in failing})
    wide = cells.agg(F.count(F.lit(1)).alias("_n"), *[F.count(c).alias(c) for c in SOURCE_COLUMNS])
    counts = wide.unpivot(["_n"], SOURCE_COLUMNS, "column", "unparsable_count")

    last = raw.select(ROW_ID).orderBy(ROW_ID).limit(early_rows).agg(F.max(ROW_ID)).first()[0]
    first = materialize(_first_values(cells.filter(F.col(ROW_ID) <= F.lit(last)), SOURCE_COLUMNS, samples))
    settled = [r["column"] for r in first.groupBy("column").count().filter(F.col("count") == samples).collect()]
    open_columns = [c for c in failing if c not in settled]
    if open_columns:
        first = first.filter(F.col("column").isin(settled)).unionByName(_first_values(cells, open_columns, samples))
    sample = first.groupBy("column").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("_first", "value"))), lambda s: s["value"]), " | "
        ).alias("sample_unparsable_values")
    )
    out = types.join(counts, "column").join(sample, "column", "left").select(
        "column",
        "non_null_count",
        "unparsable_count",
        F.round(_pct(F.col("unparsable_count"), F.col("_n")), 4).alias("unparsable_pct"),
        F.when((F.col("detected_type") == "text") & (F.col("unparsable_count") > 0), "text-with-control-chars")
        .otherwise(F.col("detected_type")).alias("detected_type"),
        F.coalesce(F.col("sample_unparsable_values"), F.lit("")).alias("sample_unparsable_values"),
    )
    return out.orderBy(F.col("unparsable_count").desc(), "column")


def unparsable_rows(raw: DataFrame) -> DataFrame:
    """Rows with at least one failing cell, and the failing columns in schema order; nothing is shuffled."""
    failing, _ = _failing_cells(raw)
    names = F.array_compact(F.array(F.lit(None).cast("string"), *[F.when(f, F.lit(c)) for c, f in failing.items()]))
    return raw.select(ROW_ID, worked_out_once(names).alias("failed_columns")).filter(F.size("failed_columns") > 0)


def suggest_types(raw: DataFrame, sample: int = 20) -> DataFrame:
    """'numeric' for measures; 'possible_datetime' when a column's first non-null cells hold - / or :.

    Each column's first cells are a limit of their own, so no task holds or sorts more than ``sample`` of them.
    """
    view = profiled_view(raw)

    def cue(c: str) -> DataFrame:
        first = view.select(ROW_ID, F.col(c).alias("value")).filter("value IS NOT NULL").orderBy(ROW_ID).limit(sample)
        return first.agg(F.bool_or(F.col("value").rlike("[-/:]")).alias("_cue")).select(F.lit(c).alias("column"), "_cue")

    cues = reduce(DataFrame.unionByName, [cue(c) for c in SOURCE_COLUMNS if c not in NUMERIC_COLUMNS]).filter("_cue")
    numeric = raw.sparkSession.createDataFrame([(c, "numeric") for c in NUMERIC_COLUMNS], "column string, suggested_type string")
    dated = cues.select("column", F.lit("possible_datetime").alias("suggested_type"))
    return _order_by_schema(numeric.unionByName(dated), SOURCE_COLUMNS)


# ----------------------------------------------------------------------------
# Approximate figures for very large tables
# ----------------------------------------------------------------------------

def approx_distinct_counts(raw: DataFrame, lg_k: int = 14) -> DataFrame:
    """HyperLogLog distinct counts of every column (numbers for measures), one pass.

    Mergeable DataSketches HLL sketches with 2^lg_k buckets (relative standard
    error about 1.04 / 2^(lg_k/2), 0.8% at the default).  Numbers are hashed
    by their canonical text, so '3' and '3.0' are one value.
    """
    view = numeric_view(raw)
    wide = view.agg(*[
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c).cast("string"), lg_k)), F.lit(0)).alias(c)
        for c in SOURCE_COLUMNS
    ])
    long = wide.unpivot([], SOURCE_COLUMNS, "column", "approx_unique")
    return long.select("column", F.col("approx_unique").cast("bigint"))


def approx_percentiles(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Seven percentiles per measure from quantile sketches (rank error about 1/accuracy)."""
    nums = numbers_long(raw)
    probs = F.array(*[F.lit(p) for p in PERCENTILES])
    agg = nums.groupBy("column").agg(F.percentile_approx("value", probs, accuracy).alias("_q"))
    out = agg.select("column", *[F.col("_q")[i].alias(name) for i, name in enumerate(PERCENTILE_NAMES)])
    return _order_by_schema(out, NUMERIC_COLUMNS)
