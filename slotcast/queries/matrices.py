"""Feature matrices for the four forecast schemes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotcast.operators.profiles import compute_feature_drift
from slotcast.operators.splits import Holdout
from slotcast.plans import features
from slotcast.queries.data import read_train_and_test


def features_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 35 features for every train and test row, using statistics from the full train set."""
    return features.build_baseline_matrix(*read_train_and_test(spark, data_dir)).drop(
        "demand"
    )


def features_cell_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 35 baseline features per cell fold, excluding demand from the held-out cells."""
    return features.build_cell_fold_matrix(*read_train_and_test(spark, data_dir)).drop(
        "demand"
    )


def features_day_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 37 features per day fold, excluding the held-out days from the target encodings."""
    return features.build_day_fold_matrix(*read_train_and_test(spark, data_dir)).drop(
        "demand"
    )


def features_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 57 features for the fit (earlier days), validation (last day), refit and test sets."""
    train, test = read_train_and_test(spark, data_dir)
    return features.build_temporal_matrix(train, test, Holdout.of(train)).drop("demand")


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift between the refit and test sets for each of the 57 temporal features."""
    return compute_feature_drift(
        features_temporal(spark, data_dir), features.TEMPORAL_FEATURES
    )
