"""Cleaning and validation queries over the landed transactions, and the cleaning job.

Each query takes a Spark session and the folder holding the landed tables
and returns a DataFrame.  ``run_cleaning`` is the production job: it stores
the clean table, the quarantine and the rule counts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import profile_null
from tillroll.operators import cleaning, repair, validation
from tillroll.schema import ROW_ID, SOURCE_COLUMNS
from tillroll.session import materialize, output_root
from tillroll.sources import csv as csv_source
from tillroll.sources import exports, sinks
from tillroll.sources.tables import read_export_lines, read_landed


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir)


# --- column cleaning -----------------------------------------------------------

def normalize_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placeholder tokens ('NA', '-', '?', ...) and blank cells become real nulls."""
    return cleaning.normalize_null_tokens(_raw(spark, data_dir))


def standardize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free-form sale dates parsed by an ordered list of layouts."""
    return cleaning.standardize_dates(_raw(spark, data_dir))


def standardize_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale dates read as the warehouse load reads them (M/d/yyyy, M-d-yy or ISO)."""
    return cleaning.standardize_mixed_dates(_raw(spark, data_dir))


def standardize_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Times of day validated and zero-padded to HH:mm:ss."""
    return cleaning.standardize_times(_raw(spark, data_dir))


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """White space tidied in the free-text columns; empty becomes null."""
    return cleaning.normalize_texts(_raw(spark, data_dir))


def standardize_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone numbers reduced to digits; fewer than ten digits become null."""
    return cleaning.standardize_phones(_raw(spark, data_dir))


def clean_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures as non-negative doubles; negatives and non-numbers null."""
    return cleaning.clean_numerics(_raw(spark, data_dir))


def normalize_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifiers exported as floats ('47382.0') as plain integer strings."""
    return cleaning.normalize_ids(_raw(spark, data_dir))


# --- rule flags -----------------------------------------------------------------

def flag_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a missing cell and the names of the missing columns."""
    return validation.flag_missing(_raw(spark, data_dir))


def flag_invalid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present date, time, id or measure cells that cleaning cannot turn into a value."""
    return validation.flag_invalid_cells(_raw(spark, data_dir))


def flag_duplicates_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-row repeats, sparing the earliest copy."""
    return validation.flag_duplicates(_raw(spark, data_dir), keep="first")


def flag_duplicates_all_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every copy of a whole-row repeat, with the size of its group."""
    return validation.flag_duplicates(_raw(spark, data_dir), keep="none")


def flag_zero_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero quantities and amounts."""
    return validation.flag_zero_amounts(_raw(spark, data_dir))


def flag_negative_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative numbers in the measure columns."""
    return validation.flag_negative_values(_raw(spark, data_dir))


def flag_blank_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text cells holding only white space."""
    return validation.flag_blank_text(_raw(spark, data_dir))


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with no missing cell after null-token replacement, unchanged."""
    raw = _raw(spark, data_dir)
    complete = F.lit(True)
    for c in SOURCE_COLUMNS:
        complete = complete & profile_null(F.col(c)).isNotNull()
    return raw.filter(complete)


def keep_first_per_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest row of each normalised transaction id, and how many later rows it drops."""
    raw = _raw(spark, data_dir)
    ids = cleaning.normalize_ids(raw).filter(F.col("Transaction_ID").isNotNull())
    return ids.groupBy("Transaction_ID").agg(
        F.min(ROW_ID).alias(ROW_ID), (F.count(F.lit(1)) - 1).cast("bigint").alias("dropped")
    )


# --- the clean / quarantine split -----------------------------------------------

def validated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed row cleaned, with its validation errors."""
    return validation.validate(_raw(spark, data_dir))


def validation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows flagged per cleaning rule and column, with good and bad totals."""
    return validation.validation_metrics(validated_rows(spark, data_dir))


def error_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which countries, brands, payment methods and other categories carry each validation error unusually often."""
    return validation.error_hotspots(materialize(validated_rows(spark, data_dir)))


def good_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows that pass every rule (the input of the warehouse and loyalty jobs)."""
    return validation.good_rows(_raw(spark, data_dir))


def run_cleaning(raw: DataFrame, out_dir: str, csv: bool = False) -> dict[str, str]:
    """Clean, validate and split ``raw``; store clean rows, quarantine and rule counts under ``out_dir``.

    With ``csv`` the clean rows and the quarantine are also exported as CSV.

    The validated rows are checkpointed once, so the three outputs come from
    one computation and a lost executor re-reads stored partitions.
    """
    validated = materialize(validation.validate(raw))
    good, bad = validation.split_good_bad(validated)
    paths = {
        "clean": os.path.join(out_dir, "clean_transactions"),
        "quarantine": os.path.join(out_dir, "quarantine"),
        "metrics": os.path.join(out_dir, "validation_metrics"),
    }
    sinks.write_split(good, bad, paths["clean"], paths["quarantine"])
    sinks.write_table(validation.validation_metrics(validated), paths["metrics"], partitions=1)
    if csv:
        for name in ("clean", "quarantine"):
            paths[f"{name}_csv"] = f"{paths[name]}_csv"
            sinks.write_csv_report(sinks.read_back(raw.sparkSession, paths[name]), paths[f"{name}_csv"])
    return paths


def run_cleaning_csv(spark: SparkSession, src: str, out_dir: str, csv: bool = False) -> dict[str, str]:
    """The cleaning job straight from headered CSV exports: encoding decided per file, rows numbered
    in file order, every column read as text, then cleaned, validated and stored under ``out_dir``."""
    text = csv_source.read_rows(spark, src, row_id=ROW_ID)
    raw = text.select(ROW_ID, *[F.col(c).cast("string").alias(c) for c in SOURCE_COLUMNS])
    return run_cleaning(raw, out_dir, csv)


def clean_and_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job and return every stored row: clean rows and quarantined rows with reasons."""
    out_dir = os.path.join(output_root(spark), "cleaning")
    paths = run_cleaning(_raw(spark, data_dir), out_dir)
    good = sinks.read_back(spark, paths["clean"]).withColumn(validation.ERRORS_COL, F.lit(None).cast("string"))
    bad = sinks.read_back(spark, paths["quarantine"])
    return good.unionByName(bad)


def run_repair(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Repair the quarantine that ``run_cleaning`` stored at ``paths`` and return every row that it held.

    Rows without remaining errors are added to the clean table, the others stay in quarantine.  If the job
    ends between the two writes, the next run finds the added rows to be copies and does not add them again.
    """
    good, bad = sinks.read_back(spark, paths["clean"]), sinks.read_back(spark, paths["quarantine"])
    repaired = materialize(repair.repair_rows(good, bad))
    right, wrong = validation.split_good_bad(repaired)
    right.write.mode("append").parquet(paths["clean"])
    sinks.write_table(wrong, paths["quarantine"])
    sinks.write_table(repair.repaired_cells(repaired), os.path.join(os.path.dirname(paths["clean"]), "repaired_cells"), partitions=1)
    return repaired


def repair_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the landed rows, repair the quarantined ones and move those now right to the clean table."""
    return run_repair(spark, run_cleaning(_raw(spark, data_dir), os.path.join(output_root(spark), "repair")))


# --- raw CSV exports ------------------------------------------------------------

def detect_export_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: UTF-8 when every line is valid UTF-8, else ISO-8859-1."""
    return exports.detect_encoding(read_export_lines(spark, data_dir))


def run_export_ingest(lines: DataFrame, out_path: str) -> str:
    """Decode and split export lines and store them as a text table."""
    sinks.write_table(exports.parse_exports(lines), out_path)
    return out_path


def ingest_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw CSV export files into text rows, store them, and return the stored rows."""
    out_path = os.path.join(output_root(spark), "exports", "landed_exports")
    run_export_ingest(read_export_lines(spark, data_dir), out_path)
    return sinks.read_back(spark, out_path)


def export_ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines read, parsed and padded, and cells nulled, for each file of both deliveries."""
    tables = [read_export_lines(spark, data_dir, name).withColumn("source_table", F.lit(name)) for name in ("export_lines", "resent_lines")]
    return exports.ingest_metrics(tables[0].unionByName(tables[1]))


def run_export_cleaning(lines: DataFrame, out_dir: str) -> tuple[DataFrame, dict[str, str]]:
    """Clean the rows of all files together; store clean rows and quarantine as CSV, and how many rows each has.

    Returns every row with file_name, line_no and Validation_Errors, and the paths.
    The file's name and the line in it take the place of a row id, so the first copy of a
    row is that of the first file by name.
    """
    place = F.struct("file_name", "line_no")
    validated = materialize(validation.validate(exports.parse_exports(lines).select(place.alias(ROW_ID), *SOURCE_COLUMNS)))
    good, bad = validation.split_good_bad(validated)
    paths = {name: os.path.join(out_dir, name) for name in ("clean_csv", "quarantine_csv", "row_counts")}
    sinks.write_csv_report(good.drop(ROW_ID), paths["clean_csv"])
    sinks.write_csv_report(bad.drop(ROW_ID), paths["quarantine_csv"])
    is_good = F.col(validation.ERRORS_COL).isNull()
    counts = validated.agg(F.count_if(is_good).alias("clean_rows"), F.count_if(~is_good).alias("quarantined_rows"))
    sinks.write_table(counts, paths["row_counts"])
    return validated.select(f"{ROW_ID}.*", *SOURCE_COLUMNS, validation.ERRORS_COL), paths


def clean_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the CSV export files into a clean and a quarantined CSV data set; returns every row with its errors."""
    return run_export_cleaning(read_export_lines(spark, data_dir), os.path.join(output_root(spark), "exports"))[0]
