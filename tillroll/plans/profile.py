"""Profiling and audit queries over the landed transactions, and the two report bundles."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import cleaning, loyalty, ordering, profiling, validation
from tillroll.schema import ROW_ID, SOURCE_COLUMNS
from tillroll.session import materialize, output_root
from tillroll.sources import sinks
from tillroll.sources.tables import read_landed


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir)


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, missing cells, duplicate rows and column kinds."""
    return profiling.dataset_overview(_raw(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, null and distinct counts of every column."""
    return profiling.column_profile(_raw(spark, data_dir))


def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns with missing values, most missing first."""
    return profiling.missing_summary(_raw(spark, data_dir))


def duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus copies of whole rows and of transaction ids."""
    return profiling.duplicate_summary(_raw(spark, data_dir))


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which candidate transaction keys exist and whether they are unique."""
    return profiling.key_uniqueness(_raw(spark, data_dir))


def cardinality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct-value class (High / Medium / Low) of every column."""
    return profiling.cardinality_report(_raw(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moments and exact percentiles of the measure columns."""
    return profiling.describe_numeric(_raw(spark, data_dir))


def advanced_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, variance, skewness, kurtosis and IQR of the measure columns."""
    return profiling.advanced_stats(_raw(spark, data_dir))


def distribution_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skew and tail labels of the measure columns."""
    return profiling.distribution_shape(_raw(spark, data_dir))


def categorical_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct count and mode of every text column."""
    return profiling.categorical_summary(_raw(spark, data_dir))


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten non-null values of every text column."""
    return profiling.value_distribution(_raw(spark, data_dir))


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten values of every column, missing counted as a value."""
    return profiling.top_values(_raw(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar-chart counts of the low-cardinality text columns."""
    return profiling.category_counts(_raw(spark, data_dir))


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside the interquartile fences, for factors 1.5 and 3."""
    return profiling.iqr_outliers(_raw(spark, data_dir))


def correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of measures."""
    return profiling.correlations(_raw(spark, data_dir))


def high_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairs with |r| above 0.7."""
    return profiling.high_correlations(_raw(spark, data_dir))


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """50-bin equal-width histograms of the measures."""
    return profiling.histograms(_raw(spark, data_dir))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and points beyond them for every measure."""
    return profiling.box_stats(_raw(spark, data_dir))


def date_parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many sale dates parse, the first failures and the parsed span."""
    return profiling.date_parse_report(_raw(spark, data_dir))


def future_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions dated after 2025-01-01."""
    return profiling.future_dates(_raw(spark, data_dir), as_of="2025-01-01 00:00:00")


def landing_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per class of delay between sale date and landing time."""
    return profiling.landing_delay_report(read_landed(spark, data_dir, with_landed_at=True))


def detect_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detected kind of every column."""
    return profiling.detect_types(_raw(spark, data_dir))


def unparsable_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells failing their column's detected kind, counted and sampled."""
    return profiling.unparsable_report(_raw(spark, data_dir))


def unparsable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with at least one failing cell."""
    return profiling.unparsable_rows(_raw(spark, data_dir))


def suggest_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type suggestions from each column's first values."""
    return profiling.suggest_types(_raw(spark, data_dir))


def audit_problem_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with a data-quality issue, values untouched."""
    return validation.audit_problem_rows(_raw(spark, data_dir))


def quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rows without any audit issue."""
    return validation.quality_score(_raw(spark, data_dir))


def issue_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit issues counted by kind, with recommended actions."""
    return validation.issue_breakdown(_raw(spark, data_dir))


def head_tail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last five rows in file order."""
    rows = ordering.edge_rows(_raw(spark, data_dir), ROW_ID, 5)
    return rows.select("end", ROW_ID, *SOURCE_COLUMNS)


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five rows drawn uniformly with seed 0, repeatable whatever the partitioning."""
    return ordering.sample_rows(_raw(spark, data_dir), ROW_ID, k=5, seed=0)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct counts of every column."""
    return profiling.approx_distinct_counts(_raw(spark, data_dir))


def approx_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based percentiles of the measures."""
    return profiling.approx_percentiles(_raw(spark, data_dir))


# --- bundles ----------------------------------------------------------------------

def _store_reports(spark: SparkSession, reports: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Store every report and return (report, rows, path) read back from storage."""
    rows = []
    for name, df in reports.items():
        path = os.path.join(out_dir, name)
        sinks.write_table(df, path)
        rows.append((name, path))
    stored = None
    for name, path in rows:
        one = sinks.read_back(spark, path).agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
            F.lit(name).alias("report"), "rows", F.lit(path).alias("path")
        )
        stored = one if stored is None else stored.unionByName(one)
    return stored


def run_profile(raw: DataFrame, out_dir: str) -> DataFrame:
    """Exploratory profile bundle: overview, columns, measures, text columns, correlations,
    histograms, box plots and per-customer purchase aggregates with quartile RFM.
    """
    spark = raw.sparkSession
    view = cleaning.profiled_view(raw)
    customers = materialize(loyalty.customer_aggregates(view, customer="Customer_ID", amount="Total_Amount", date="Date"))
    # Several reports read these counts, so the cells are counted once.
    cells = profiling.count_cells(raw)
    reports = {
        "dataset_overview": profiling.dataset_overview(raw),
        "column_profile": profiling.column_profile(raw, cells=cells),
        "missing_summary": profiling.missing_summary(raw),
        "duplicate_summary": profiling.duplicate_summary(raw),
        "key_uniqueness": profiling.key_uniqueness(raw),
        "suggest_types": profiling.suggest_types(raw),
        "describe_numeric": profiling.describe_numeric(raw),
        "categorical_summary": profiling.categorical_summary(raw, cells=cells),
        "top_values": profiling.top_values(raw, cells=cells),
        "category_counts": profiling.category_counts(raw, cells=cells),
        "correlations": profiling.correlations(raw),
        "histograms": profiling.histograms(raw, bins=50),
        "box_stats": profiling.box_stats(raw),
        "iqr_outliers": profiling.iqr_outliers(raw),
        "head_tail_rows": ordering.edge_rows(raw, ROW_ID, 5),
        "customer_aggregates": customers,
        "customer_summary_stats": loyalty.customer_summary_stats(customers),
        "rfm_quartiles": loyalty.rfm_quartiles(customers, customer="Customer_ID"),
    }
    return _store_reports(spark, reports, out_dir)


def profile_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the full exploratory profile of the landed transactions; one row per stored report."""
    return run_profile(_raw(spark, data_dir), os.path.join(output_root(spark), "profile"))


def run_audit(raw: DataFrame, out_dir: str, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """Non-destructive audit bundle: statistics, problem rows, unparsable cells, score and breakdown."""
    spark = raw.sparkSession
    # Several reports read these, so they are computed once.
    cells = profiling.count_cells(raw)
    summary = materialize(profiling.numeric_summary(raw))
    audited = materialize(validation.audit_issues(raw))
    reports = {
        "dataset_overview": profiling.dataset_overview(raw),
        "column_profile": profiling.column_profile(raw, cells=cells),
        "cardinality_report": profiling.cardinality_report(raw, cells=cells),
        "describe_numeric": profiling.describe_numeric(raw, summary),
        "advanced_stats": profiling.advanced_stats(raw, summary),
        "distribution_shape": profiling.distribution_shape(raw, summary),
        "value_distribution": profiling.value_distribution(raw, cells=cells),
        "high_correlations": profiling.high_correlations(raw),
        "date_parse_report": profiling.date_parse_report(raw),
        "future_dates": profiling.future_dates(raw, as_of=as_of),
        "unparsable_report": profiling.unparsable_report(raw),
        "unparsable_rows": profiling.unparsable_rows(raw),
        "problem_rows": validation.audit_problem_rows(raw, audited),
        "quality_score": validation.quality_score(raw, audited),
        "issue_breakdown": validation.issue_breakdown(raw, audited),
        "sample_rows": ordering.sample_rows(raw, ROW_ID, k=5, seed=0),
    }
    return _store_reports(spark, reports, out_dir)


def data_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the audit of the landed transactions; one row per stored report."""
    return run_audit(_raw(spark, data_dir), os.path.join(output_root(spark), "audit"))
