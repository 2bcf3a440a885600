"""Ingestion and validation of delivered CSV files and the raw feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotcast.functions.validity import expectations
from slotcast.operators.profiles import check_expectations
from slotcast.plans.ingest import load_test_files, load_train_files
from slotcast.queries.data import get_output_folder
from slotcast.sources.deliveries import validate_headers
from slotcast.sources.tables import read_table


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file's header before loading and report any failure reasons."""
    result_columns = (
        "n_columns",
        "missing_names",
        "has_repeats",
        "leaks_demand",
        "passed",
    )
    files = read_table(spark, data_dir, "csv_files")
    return validate_headers(files).select("file_id", "file_kind", *result_columns)


def ingest_train_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load train CSV files and return each line's status and, if valid, its parsed values."""
    files = read_table(spark, data_dir, "csv_files")
    return load_train_files(files, get_output_folder(spark, "train_load")).lines()


def ingest_test_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load test CSV files like `ingest_train_csv`, rejecting any file with a demand column."""
    files, train = (
        read_table(spark, data_dir, name) for name in ("csv_files", "demand_train")
    )
    return load_test_files(files, train, get_output_folder(spark, "test_load")).lines()


def feed_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed rows that fail each validation rule and report the first failing message."""
    feed = read_table(spark, data_dir, "demand_feed")
    return check_expectations(feed, expectations(), "message_id")
