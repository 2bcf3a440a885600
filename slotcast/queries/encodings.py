"""Jobs that compute per-key demand statistics, target encodings and diagnostic reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.frames import repartition_to_cores
from slotcast.operators import key_reports
from slotcast.operators.effects import fit_joint_effects
from slotcast.operators.encoding import (
    build_area_backoff,
    build_fold_encoding,
    with_out_of_fold_encoding,
    compute_past_day_statistics,
    build_plain_encoding,
    build_smoothed_encoding,
)
from slotcast.operators.encoding_audits import audit_encoding_leakage
from slotcast.operators.key_sets import (
    ALL_KEY_SETS,
    OVERALL,
    PLACE_AND_TIME_KEY_SETS,
    PLAIN_KEY_SETS,
)
from slotcast.operators.key_statistics import (
    KeyStatistics,
    compute_key_moments,
    summarize_moments,
)
from slotcast.operators.lookups import RowExpansion, enrich
from slotcast.operators.splits import CELL_FOLDS, cell_folds, get_training_folds
from slotcast.plans.features import PLAIN_ENCODINGS, SMOOTHED_ENCODINGS
from slotcast.queries.data import (
    ROW_KEY,
    read_prepared_rows,
    read_prepared_test,
    read_prepared_train,
)
from slotcast.sources.scratch import materialize


def target_stats_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the count, sum, mean and stddev of demand per key for all eleven key sets."""
    statistics_df = summarize_moments(
        compute_key_moments(read_prepared_train(spark, data_dir), ALL_KEY_SETS)
    )
    return materialize(statistics_df, "target_statistics")


def encode_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode train and test rows with the mean train demand per key.

    A train row's encoding includes its own target.
    """
    statistics = KeyStatistics.fit(read_prepared_train(spark, data_dir), PLAIN_KEY_SETS)
    encoded_df = enrich(
        read_prepared_rows(spark, data_dir), build_plain_encoding(statistics)
    )
    return encoded_df.select(*ROW_KEY, *PLAIN_ENCODINGS)


def encode_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode test rows with train means, shrinking rare keys toward the global mean."""
    statistics = KeyStatistics.fit(
        read_prepared_train(spark, data_dir), (*ALL_KEY_SETS, OVERALL)
    )
    encoded_df = enrich(
        read_prepared_test(spark, data_dir), build_smoothed_encoding(statistics)
    )
    return encoded_df.select("row_id", *SMOOTHED_ENCODINGS)


def encode_leave_one_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode train rows with the smoothed mean demand of the other rows with the same key."""
    train_df = read_prepared_train(spark, data_dir)
    statistics = KeyStatistics.fit(train_df, (*ALL_KEY_SETS, OVERALL))
    encoded_df = enrich(
        train_df, build_smoothed_encoding(statistics, leave_out_where="true")
    )
    return encoded_df.select("row_id", *SMOOTHED_ENCODINGS)


def encode_out_of_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each train row for validation, using statistics from the other day fold."""
    encoded_df = with_out_of_fold_encoding(read_prepared_train(spark, data_dir))
    return encoded_df.select("row_id", "fold_no", *PLAIN_ENCODINGS)


def encode_in_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each train row for training, once per cell fold whose training set includes it."""
    train_df = read_prepared_train(spark, data_dir)
    projected_df = train_df.select(
        "row_id", "geohash", "slot", "road_type", "lanes", "demand"
    )
    folded_df = materialize(
        enrich(repartition_to_cores(projected_df), cell_folds(train_df, "own_fold")),
        "folded",
    )
    folds = range(1, CELL_FOLDS + 1)
    training_fold = F.explode(get_training_folds("own_fold", CELL_FOLDS))
    expansion = RowExpansion(
        lambda df: df.withColumn("fold_no", training_fold), {"fold_no": folds}
    )
    encoded_df = enrich(
        folded_df,
        build_fold_encoding(folded_df, CELL_FOLDS, whole_cells=True),
        copies=expansion,
    )
    return encoded_df.selectExpr("fold_no AS held_out_fold", "row_id", *PLAIN_ENCODINGS)


def encode_past_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every row using only earlier days, to prevent target leakage in backtests."""
    readings_df = read_prepared_rows(spark, data_dir)
    key_sets = (OVERALL, *PLACE_AND_TIME_KEY_SETS)
    encoded_df = enrich(
        readings_df,
        build_smoothed_encoding(compute_past_day_statistics(readings_df, key_sets)),
    )
    return encoded_df.select(
        *ROW_KEY, *(f"{key_set.name}_mean" for key_set in key_sets)
    )


def encode_prefix_backoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each test row with its cell's mean demand.

    Unseen cells back off to the longest geohash prefix present in train.
    """
    encoded_df = enrich(
        read_prepared_test(spark, data_dir),
        build_area_backoff(read_prepared_train(spark, data_dir)),
    )
    return encoded_df.select("row_id", "grain", "n_rows", "demand_mean")


def encoding_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure target leakage on train rows for each encoding scheme and key set."""
    return audit_encoding_leakage(read_prepared_train(spark, data_dir))


def cell_slot_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit cell and slot effects jointly, so cell demand is not confounded by observation times."""
    return fit_joint_effects(read_prepared_train(spark, data_dir))


def smoothing_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare smoothing strengths for each key set by their error on the last train day."""
    return key_reports.compute_smoothing_errors(
        read_prepared_train(spark, data_dir), ALL_KEY_SETS
    )


def unseen_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per key set, how many test rows get a fallback because of an unseen or null key."""
    return key_reports.unseen_keys(read_prepared_rows(spark, data_dir), ALL_KEY_SETS)


def lookup_sizes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality and rows per key of each key set."""
    return key_reports.estimate_key_counts(
        read_prepared_train(spark, data_dir), ALL_KEY_SETS
    )
