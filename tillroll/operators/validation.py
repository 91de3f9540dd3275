"""Validation rules, the clean/quarantine split and the non-destructive audit.

Messages are collected into an array in rule order with one projection;
only the whole-row duplicate rule needs a shuffle, of hashes.  Duplicates are
found with an aggregation (partial aggregation absorbs a hot group of copies)
of the rows with equal hashes, never with a window over the copies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import (
    clean_numeric, is_blank, is_read_null, parse_date, parse_time, read_null, to_number,
)
from tillroll.operators.cleaning import PRESENT_PREFIX, clean_transactions, cleaned_column, read_nulls
from tillroll.session import materialize, materialize_wide
from tillroll.schema import (
    CATEGORICAL_COLUMNS, NONZERO_COLUMNS, NUMERIC_COLUMNS, ROW_ID, SOURCE_COLUMNS, TEXT_COLUMNS,
    VALIDATED_COLUMNS,
)

ERRORS_COL = "Validation_Errors"
ISSUES_COL = "Data_Quality_Issues"


# Up to so many rows are sent to every task instead of shuffling the whole table.
FEW_ROWS = 1_000_000


def with_copy_groups(df: DataFrame, cols: list[str], key: str = ROW_ID) -> DataFrame:
    """Add ``_first`` (smallest key among rows equal on ``cols``, nulls equal) and ``_copies``.

    Rows without a copy get ``_copies`` 1 and ``_first`` their own key.  Only rows whose hash
    occurs twice are compared in full, so the table is not shuffled unless much of it is copies.
    """
    sent = lambda small: F.broadcast(small) if small.count() <= FEW_ROWS else small
    # The hash passes over nulls, so where they are is hashed too.
    marked = df.withColumn("_mark", F.xxhash64(*cols, *[F.isnull(c) for c in cols]))
    shared = materialize(marked.groupBy("_mark").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("_mark"))
    alike = materialize(marked.join(sent(shared), "_mark", "left_semi").select(F.col(key).alias("_key"), "_mark", *cols))
    groups = alike.groupBy(*cols).agg(F.min("_key").alias("_first"), F.count(F.lit(1)).alias("_copies")).filter("_copies > 1")
    groups = groups.withColumnsRenamed({c: f"_g{i}" for i, c in enumerate(cols)})
    same = [F.col(c).eqNullSafe(F.col(f"_g{i}")) for i, c in enumerate(cols)]
    copies = materialize(alike.join(groups, same).select("_key", F.col("_mark").alias("_same"), "_first", "_copies").distinct())
    joined = marked.join(sent(copies), F.col(key).eqNullSafe(F.col("_key")) & (F.col("_mark") == F.col("_same")), "left")
    return joined.select(
        *df.columns, F.coalesce("_first", key).alias("_first"), F.coalesce("_copies", F.lit(1).cast("bigint")).alias("_copies")
    )


def join_messages(msgs: Column) -> Column:
    """Each message followed by '; ', or null when there is none."""
    return F.when(F.size(msgs) > 0, F.concat(F.array_join(msgs, "; "), F.lit("; ")))


def error_messages(invalid: Callable[[str], Column], duplicate: Column) -> Column:
    """The messages of a cleaned row in rule order; ``invalid`` tells whether cleaning a column failed."""
    any_null = F.lit(False)
    for c in SOURCE_COLUMNS:
        any_null = any_null | F.col(c).isNull()
    msgs = [F.when(invalid(c), F.lit(f"Invalid {c}")) for c in VALIDATED_COLUMNS]
    msgs += [F.when(any_null, F.lit("Missing values")), F.when(duplicate, F.lit("Duplicate"))]
    msgs += [F.when(F.col(c) == 0, F.lit(f"Zero {c}")) for c in NONZERO_COLUMNS]
    return F.array_compact(F.array(*msgs))


def validate(raw: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Clean every row and collect its validation errors in rule order.

    Rules: 'Invalid <col>' for present cells whose cleaning fails (Date, Time,
    then ids and measures in schema order); 'Missing values' if any cleaned
    column is null; 'Duplicate' if an earlier row (smaller row_id) has the same
    30 cleaned values; 'Zero <col>' for the measures that must not be zero.
    Returns row_id, the 30 cleaned columns, ``_errors`` (array) and
    Validation_Errors (text or null).

    ``earlier`` holds rows that were cleaned before, with smaller row ids.  New rows can be
    duplicates of them too; only those that have a copy among the new rows are shuffled.
    """
    # Cleaning is the costly, regex-bound part; it is stored once so that the
    # duplicate aggregation and the join back read the same cleaned rows.
    cleaned = materialize_wide(clean_transactions(raw, keep_presence=True))
    rows = cleaned.withColumn("_new", F.lit(True))
    if earlier is not None:
        same = [earlier[c].eqNullSafe(cleaned[c]) for c in SOURCE_COLUMNS]
        copied = earlier.join(cleaned, same, "left_semi").select(ROW_ID, *SOURCE_COLUMNS)
        rows = rows.unionByName(copied, allowMissingColumns=True)
    grouped = with_copy_groups(rows, SOURCE_COLUMNS).filter("_new")
    invalid = lambda c: F.col(PRESENT_PREFIX + c) & F.col(c).isNull()
    errors = error_messages(invalid, F.col(ROW_ID) > F.col("_first"))
    return grouped.select(
        ROW_ID, *SOURCE_COLUMNS, errors.alias("_errors"), join_messages(errors).alias(ERRORS_COL)
    )


def split_good_bad(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Good rows (no error; row_id and cleaned columns) and bad rows (with Validation_Errors)."""
    good = validated.filter(F.col(ERRORS_COL).isNull()).select(ROW_ID, *SOURCE_COLUMNS)
    bad = validated.filter(F.col(ERRORS_COL).isNotNull()).select(ROW_ID, *SOURCE_COLUMNS, ERRORS_COL)
    return good, bad


def good_rows(raw: DataFrame) -> DataFrame:
    """Cleaned rows that pass every validation rule."""
    return split_good_bad(validate(raw))[0]


def validation_metrics(validated: DataFrame) -> DataFrame:
    """Rows flagged per rule and column, plus good and bad totals; pct of all rows.

    One pass: the per-rule counts are conditional counts of a single
    aggregation, unpivoted afterwards.
    """
    errs = F.col("_errors")
    specs: list[tuple[str, str | None, Column]] = []
    for c in VALIDATED_COLUMNS:
        specs.append(("invalid", c, F.array_contains(errs, f"Invalid {c}")))
    specs.append(("missing", None, F.array_contains(errs, "Missing values")))
    specs.append(("duplicate", None, F.array_contains(errs, "Duplicate")))
    for c in NONZERO_COLUMNS:
        specs.append(("zero", c, F.array_contains(errs, f"Zero {c}")))
    specs.append(("good", None, F.size(errs) == 0))
    specs.append(("bad", None, F.size(errs) > 0))
    aggs = [F.count_if(cond).alias(f"_m{i}") for i, (_, _, cond) in enumerate(specs)]
    aggs.append(F.count(F.lit(1)).alias("_n"))
    wide = validated.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(col).cast("string").alias("column"), F.col(f"_m{i}").alias("rows"))
        for i, (rule, col, _) in enumerate(specs)
    ])
    long = wide.select(F.col("_n"), F.explode(rows).alias("m")).select("m.*", "_n")
    long = long.filter((F.col("rows") > 0) | F.col("rule").isin("good", "bad"))
    return long.select(
        "rule", "column", F.col("rows").cast("bigint").alias("rows"),
        F.try_divide(F.col("rows") * 100.0, F.col("_n")).alias("pct"),
    )


def error_hotspots(validated: DataFrame, columns: list[str] = TEXT_COLUMNS, fewer_than: int = 200) -> DataFrame:
    """How often each validation error comes with each value of the category columns.

    Categories are those of ``columns`` with ``fewer_than`` so many distinct values.  ``lift`` compares a value's
    share of rows with the error to that of all rows.  Sketches rule out the columns with far more values, so
    names or addresses are never shuffled; the others are counted exactly.  Rows are counted by value and
    combination of errors first, so a frequent value costs one row for each combination.
    """
    sketches = validated.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(c, 14)).alias(c) for c in columns]).first()
    # The sketches are off by 1% or so.  One column at least is needed; the exact count judges it.
    near = [c for c in columns if (sketches[c] or 0) < 1.2 * fewer_than] or columns[:1]
    cells = validated.unpivot(["_errors"], near, "column", "value").filter("value IS NOT NULL")
    counts = materialize(cells.groupBy("column", "value", "_errors").agg(F.count(F.lit(1)).alias("_n")))
    values = counts.groupBy("column", "value").agg(F.sum("_n").alias("rows"))
    few = values.groupBy("column").agg(F.count(F.lit(1)).alias("_values")).filter(F.col("_values") < fewer_than)
    flagged = counts.select("column", "value", F.explode("_errors").alias("message"), "_n")
    flagged = flagged.groupBy("column", "value", "message").agg(F.sum("_n").alias("flagged"))
    overall = validated.groupBy("_errors").agg(F.count(F.lit(1)).alias("_n"))
    overall = overall.select(F.explode("_errors").alias("message"), "_n").groupBy("message").agg(F.sum("_n").alias("_with"))
    total = validated.select(F.count(F.lit(1))).scalar()
    share = F.col("flagged") / F.col("rows")
    return flagged.join(values, ["column", "value"]).join(few, "column", "left_semi").join(overall, "message").select(
        "column", "value", "message", "rows", "flagged",
        (F.col("flagged") * 100.0 / F.col("rows")).alias("rate_pct"), (share / (F.col("_with") / total)).alias("lift"),
    )


# ----------------------------------------------------------------------------
# Single-rule flags over the landed rows.
# ----------------------------------------------------------------------------

def flag_missing(raw: DataFrame) -> DataFrame:
    """Rows with a read-null cell: row_id, missing_columns (schema order), message."""
    names = F.array_compact(F.array(*[F.when(is_read_null(F.col(c)), F.lit(c)) for c in SOURCE_COLUMNS]))
    return (
        raw.select(ROW_ID, names.alias("missing_columns"))
        .filter(F.size("missing_columns") > 0)
        .withColumn("message", F.lit("Missing values"))
    )


def flag_invalid_cells(raw: DataFrame) -> DataFrame:
    """One row per present date, time, id or measure cell whose cleaning fails."""
    cells = F.array_compact(F.array(*[
        F.when(
            ~is_read_null(F.col(c)) & cleaned_column(c).isNull(),
            F.struct(F.lit(c).alias("column"), F.col(c).alias("value"), F.lit(f"Invalid {c}").alias("message")),
        )
        for c in VALIDATED_COLUMNS
    ]))
    return raw.select(ROW_ID, F.explode(cells).alias("cell")).select(ROW_ID, "cell.*")


def flag_duplicates(raw: DataFrame, keep: str = "first") -> DataFrame:
    """Whole-row copies over the read-null source columns (exact text, nulls equal).

    ``keep='first'``: rows with an earlier copy, with first_row_id.
    ``keep='none'``: every row of a group with copies, with the group size.
    """
    view = read_nulls(raw)
    grouped = with_copy_groups(view, SOURCE_COLUMNS)
    if keep == "first":
        return grouped.filter(F.col(ROW_ID) > F.col("_first")).select(
            ROW_ID, F.col("_first").alias("first_row_id"), F.lit("Duplicate").alias("message")
        )
    if keep == "none":
        return grouped.filter(F.col("_copies") > 1).select(
            ROW_ID, F.col("_copies").alias("copies"), F.lit("Duplicate").alias("message")
        )
    raise ValueError("keep must be 'first' or 'none'")


def _cells(raw: DataFrame, cols: list[str], cond, value=None, message: str = "") -> DataFrame:
    items = []
    for c in cols:
        fields = [F.lit(c).alias("column")]
        if value is not None:
            fields.append(value(c).alias("value"))
        fields.append(F.lit(f"{message} {c}").alias("message"))
        items.append(F.when(cond(c), F.struct(*fields)))
    return raw.select(ROW_ID, F.explode(F.array_compact(F.array(*items))).alias("cell")).select(ROW_ID, "cell.*")


def flag_zero_amounts(raw: DataFrame) -> DataFrame:
    """Zero in a quantity or amount column (by the numeric cleaning rule)."""
    return _cells(raw, NONZERO_COLUMNS, lambda c: clean_numeric(read_null(F.col(c))) == 0, message="Zero")


def flag_negative_values(raw: DataFrame) -> DataFrame:
    """Negative plain numbers in the measure columns, with their value."""
    return _cells(
        raw, NUMERIC_COLUMNS, lambda c: to_number(F.col(c)) < 0, value=lambda c: to_number(F.col(c)), message="Negative"
    )


def flag_blank_text(raw: DataFrame) -> DataFrame:
    """Text cells that are not read-null, not empty and only white space."""
    return _cells(raw, CATEGORICAL_COLUMNS, lambda c: ~is_read_null(F.col(c)) & is_blank(F.col(c)), message="Empty")


# ----------------------------------------------------------------------------
# Audit: problems reported, values untouched.
# ----------------------------------------------------------------------------

def audit_issues(raw: DataFrame) -> DataFrame:
    """Every landed row with its issue array ``_issues`` and counts per issue kind.

    Issues in order: 'Missing values' (a read-null cell, or an unparsable
    Date or Time), 'Duplicate' (every copy), 'Negative <col>', 'Zero <col>',
    'Empty <col>'.
    """
    df = with_copy_groups(read_nulls(raw), SOURCE_COLUMNS)
    df = df.withColumn("Date_parsed", parse_date(F.col("Date"))).withColumn("Time_parsed", parse_time(F.col("Time")))
    missing = F.col("Date_parsed").isNull() | F.col("Time_parsed").isNull()
    for c in SOURCE_COLUMNS:
        missing = missing | F.col(c).isNull()
    negatives = [F.when(to_number(F.col(c)) < 0, F.lit(f"Negative {c}")) for c in NUMERIC_COLUMNS]
    zeros = [F.when(clean_numeric(F.col(c)) == 0, F.lit(f"Zero {c}")) for c in NONZERO_COLUMNS]
    blanks = [F.when(is_blank(F.col(c)), F.lit(f"Empty {c}")) for c in CATEGORICAL_COLUMNS]
    # Each kind's messages are built once; the issue list and the counts reuse them.
    kinds = df.select(
        ROW_ID, "Date_parsed", "Time_parsed",
        F.array_compact(F.array(
            F.when(missing, F.lit("Missing values")), F.when(F.col("_copies") > 1, F.lit("Duplicate"))
        )).alias("_rows"),
        F.array_compact(F.array(*negatives)).alias("_neg"),
        F.array_compact(F.array(*zeros)).alias("_zero"),
        F.array_compact(F.array(*blanks)).alias("_blank"),
    )
    return kinds.select(
        ROW_ID, "Date_parsed", "Time_parsed",
        F.concat("_rows", "_neg", "_zero", "_blank").alias("_issues"),
        F.size("_neg").alias("_negatives"),
        F.size("_zero").alias("_zeros"),
        F.size("_blank").alias("_blanks"),
    )


def audit_problem_rows(raw: DataFrame, audited: DataFrame | None = None) -> DataFrame:
    """Rows with at least one issue: row_id, Date_parsed, Time_parsed, Data_Quality_Issues."""
    audited = audit_issues(raw) if audited is None else audited
    return audited.filter(F.size("_issues") > 0).select(
        ROW_ID, "Date_parsed", "Time_parsed", join_messages(F.col("_issues")).alias(ISSUES_COL)
    )


def quality_score(raw: DataFrame, audited: DataFrame | None = None) -> DataFrame:
    """Rows, problem rows, clean rows and their shares."""
    audited = audit_issues(raw) if audited is None else audited
    agg = audited.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.size("_issues") > 0).alias("problem_rows")
    )
    return agg.select(
        F.col("rows").cast("bigint"),
        F.col("problem_rows").cast("bigint"),
        (F.col("rows") - F.col("problem_rows")).cast("bigint").alias("clean_rows"),
        F.try_divide((F.col("rows") - F.col("problem_rows")) * 100.0, F.col("rows")).alias("quality_pct"),
        F.try_divide(F.col("problem_rows") * 100.0, F.col("rows")).alias("problem_pct"),
    )


_RECOMMENDATIONS = [
    ("Missing Values", "Handle {} rows with missing values"),
    ("Duplicates", "Review {} duplicate rows"),
    ("Negative Values", "Investigate {} negative values"),
    ("Zero Values", "Review {} zero values"),
    ("Empty Strings", None),
]


def issue_breakdown(raw: DataFrame, audited: DataFrame | None = None) -> DataFrame:
    """Issue counts by kind (rows for missing and duplicates, cells otherwise) with an action."""
    audited = audit_issues(raw) if audited is None else audited
    wide = audited.agg(
        F.count_if(F.array_contains("_issues", "Missing values")).alias("k0"),
        F.count_if(F.array_contains("_issues", "Duplicate")).alias("k1"),
        F.sum("_negatives").alias("k2"),
        F.sum("_zeros").alias("k3"),
        F.sum("_blanks").alias("k4"),
    )
    items = []
    for i, (issue, rec) in enumerate(_RECOMMENDATIONS):
        n = F.coalesce(F.col(f"k{i}"), F.lit(0)).cast("bigint")
        text = F.format_string(rec.replace("{}", "%d"), n) if rec else F.lit(None).cast("string")
        items.append(F.struct(F.lit(issue).alias("issue"), n.alias("count"), text.alias("recommendation")))
    long = wide.select(F.explode(F.array(*items)).alias("i")).select("i.*").filter(F.col("count") > 0)
    # At most five rows: the ordering window runs over a bounded table.
    w = Window.orderBy(F.col("count").desc(), F.col("issue").asc())
    return long.withColumn("position", F.row_number().over(w).cast("bigint"))
