"""Cross-validation folds and holdout splits of the train set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotcast.operators.lookups import enrich
from slotcast.operators.splits import Holdout, cell_folds, day_folds
from slotcast.sources.tables import read_table


def folds_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rows to five balanced folds grouped by cell, to validate on unseen locations."""
    train = read_table(spark, data_dir, "demand_train")
    return enrich(train, cell_folds(train)).select("row_id", "geohash", "fold_no")


def folds_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rows to two balanced folds grouped by day. Fails with fewer than two days."""
    train = read_table(spark, data_dir, "demand_train")
    return enrich(train, day_folds(train)).select("row_id", "day_no", "fold_no")


def temporal_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the last day 'valid' and the rest 'fit', as in forecasting. Fails on an empty split."""
    train = read_table(spark, data_dir, "demand_train")
    usage = Holdout.of(train).usage().alias("usage")
    return train.select("row_id", usage, "geohash", "day_no", "time_text", "demand")
