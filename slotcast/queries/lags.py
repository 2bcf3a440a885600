"""Lag and rolling-window features, with data leakage audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotcast.operators import lag_audits
from slotcast.operators.key_reports import compute_naive_forecast_errors
from slotcast.operators.lags import (
    REFERENCE_DAY,
    PreviousDayHistory,
    build_row_day_lags,
    build_single_day_lags,
    with_other_day_stats,
)
from slotcast.operators.lookups import Enrichment, enrich
from slotcast.operators.readings import POSITION_COLUMNS, latest_day, filter_by_day
from slotcast.operators.rolling import ALL_ROLLING, with_rolling
from slotcast.operators.strict_lags import LAG_COLUMNS, StrictLags
from slotcast.queries.data import (
    ROW_KEY,
    get_output_folder,
    read_prepared_rows,
    read_prepared_test,
    read_prepared_train,
)


def lags_reference_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag and rolling features for every row from a fixed, complete reference day."""
    source = filter_by_day(read_prepared_train(spark, data_dir), REFERENCE_DAY)
    return _apply_lags(spark, data_dir, build_single_day_lags(source))


def lags_latest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag and rolling features from the latest train day, even if it is incomplete."""
    train = read_prepared_train(spark, data_dir)
    return _apply_lags(
        spark, data_dir, build_single_day_lags(filter_by_day(train, latest_day(train)))
    )


def lags_by_row_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `lags_reference_day`, but reference-day rows use an earlier day to avoid leakage."""
    return _apply_lags(
        spark, data_dir, build_row_day_lags(read_prepared_train(spark, data_dir))
    )


def lags_previous_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return previous-day demand for each row's cell, at the same slot and up to 3 hours before."""
    history = PreviousDayHistory.fit(
        read_prepared_train(spark, data_dir), rolling=False
    )
    return _apply_lags(spark, data_dir, history.lags())


def lags_other_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return other-day mean demand for each row's cell and slot, a fallback for missing lags."""
    rows = with_other_day_stats(read_prepared_rows(spark, data_dir))
    return rows.select(*ROW_KEY, "n_rows", "n_days", "other_days_mean")


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling demand statistics for each train reading, partitioned by cell and day."""
    rolling_df = with_rolling(read_prepared_train(spark, data_dir))
    return rolling_df.select("row_id", *(statistic.name for statistic in ALL_ROLLING))


def rolling_previous_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `rolling_stats` for each row's cell and slot on the previous day."""
    history = PreviousDayHistory.fit(
        read_prepared_train(spark, data_dir), fallbacks=False
    )
    return _apply_lags(spark, data_dir, history.rolling())


def lag_matches_expanded(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the readings averaged into the previous-day lag of each test (cell, day, slot) key."""
    train = read_prepared_train(spark, data_dir)
    test = read_prepared_test(spark, data_dir)
    return lag_audits.match_previous_day(train, test)


def lag_repeat_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute previous-day lags without averaging, quarantining rows with duplicate matches."""
    rows = read_prepared_rows(spark, data_dir).select(*ROW_KEY, *POSITION_COLUMNS)
    strict_lags = StrictLags.fit(read_prepared_train(spark, data_dir))
    result_df = strict_lags.sort_out(rows, get_output_folder(spark, "strict_lags"))
    return result_df.select(
        *ROW_KEY, "status", "n_repeated", "max_matches", *LAG_COLUMNS
    )


def lag_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with target leakage and unmatched rows for each lag scheme and day."""
    return lag_audits.audit_lag_leakage(
        read_prepared_train(spark, data_dir), read_prepared_test(spark, data_dir)
    )


def lag_offset_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate demand with previous-day lags at offsets up to 4 hours, for feature selection."""
    return lag_audits.compute_offset_correlations(read_prepared_train(spark, data_dir))


def naive_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily error metrics for four naive forecasts that serve as model baselines."""
    return compute_naive_forecast_errors(read_prepared_train(spark, data_dir))


def _apply_lags(spark: SparkSession, data_dir: str, lags: Enrichment) -> DataFrame:
    return enrich(read_prepared_rows(spark, data_dir), lags).select(
        *ROW_KEY, *lags.columns
    )
