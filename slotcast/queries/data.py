"""Helpers for reading job inputs from a data folder and resolving output locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotcast.operators.readings import prepare_readings, union_with_origin
from slotcast.sources.folders import Folder
from slotcast.sources.scratch import get_application_folder, create_scratch_folder
from slotcast.sources.tables import read_table, get_table_path
from slotcast.streaming.job import read_stream

ROW_KEY = ("origin", "row_id")
OUTPUT_DIR_CONFIG_KEY = "slotcast.output.dir"


def get_output_folder(spark: SparkSession, name: str) -> Folder:
    """Return the folder for a job's side outputs: quarantined rows, models and prediction files.

    Uses the session's `OUTPUT_DIR_CONFIG_KEY` directory if set, otherwise a scratch folder that is
    deleted on exit.
    """
    output_dir = spark.conf.get(OUTPUT_DIR_CONFIG_KEY, None)
    return (
        Folder(spark, output_dir) / name
        if output_dir
        else create_scratch_folder(spark, name)
    )


def get_shared_folder(spark: SparkSession, name: str, cache_key: object = ()) -> Folder:
    """Like `get_output_folder`, but lets jobs in one application reuse each other's outputs.

    Jobs share a scratch folder if they pass the same ``name`` and ``cache_key``.
    """
    if spark.conf.get(OUTPUT_DIR_CONFIG_KEY, None):
        return get_output_folder(spark, name)
    return get_application_folder(spark).child_for(name, cache_key)


def stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_stream(spark, get_table_path(data_dir, table_name), table_name)


def read_train_and_test(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "demand_train"), read_table(
        spark, data_dir, "demand_test"
    )


def read_prepared_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_readings(read_table(spark, data_dir, "demand_train"))


def read_prepared_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_readings(read_table(spark, data_dir, "demand_test"))


def read_prepared_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prepared union of train and test, keyed by `ROW_KEY`."""
    return prepare_readings(union_with_origin(*read_train_and_test(spark, data_dir)))
