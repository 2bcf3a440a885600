"""Compare every job that can be expressed in SQL with its reference query, run in DuckDB."""

from __future__ import annotations

import re
from functools import partial

import pytest

from slotcast.errors import DataCheckError
from slotcast.queries import (
    blending,
    blending_sql,
    encodings,
    encodings_sql,
    imputation,
    imputation_sql,
    ingestion,
    ingestion_sql,
    lags,
    lags_sql,
    matrices,
    matrices_sql,
    profiling,
    profiling_sql,
    row_features,
    row_features_sql,
    splits,
    splits_sql,
    upkeep,
    upkeep_sql,
)
from slotcast.session import run_concurrently
from tests import made_up
from tests.compare import assert_same_rows, get_executed_plan, run_sql

REFERENCE_SQL_BY_QUERY = {
    matrices.features_baseline: matrices_sql.BASELINE_MATRIX,
    matrices.features_cell_folds: matrices_sql.CELL_FOLD_MATRIX,
    matrices.features_day_folds: matrices_sql.DAY_FOLD_MATRIX,
    matrices.features_temporal: matrices_sql.TEMPORAL_MATRIX,
    matrices.feature_drift_report: matrices_sql.FEATURE_DRIFT,
    ingestion.csv_header_check: ingestion_sql.HEADER_CHECK_RESULTS,
    ingestion.ingest_train_csv: ingestion_sql.TRAIN_LINES,
    ingestion.ingest_test_csv: ingestion_sql.TEST_LINES,
    ingestion.feed_validation_report: ingestion_sql.FEED_FAILURES,
    profiling.input_profile: profiling_sql.DAY_PROFILE,
    profiling.target_profile: profiling_sql.TARGET_PROFILE,
    profiling.repeated_reading_report: profiling_sql.DUPLICATE_READINGS,
    profiling.slot_gap_report: profiling_sql.SLOT_GAPS,
    row_features.time_features: row_features_sql.TIME_FEATURES,
    row_features.road_weather_features: row_features_sql.ATTRIBUTE_FEATURES,
    imputation.imputation_lookups: imputation_sql.TYPICAL_VALUES,
    imputation.impute_fixed_defaults: imputation_sql.IMPUTED_WITH_FIXED_DEFAULTS,
    imputation.impute_global_defaults: imputation_sql.IMPUTED_WITH_GLOBAL_DEFAULTS,
    splits.folds_by_cell: splits_sql.CELL_FOLDS,
    splits.folds_by_day: splits_sql.DAY_FOLDS,
    splits.temporal_holdout: splits_sql.HOLDOUT,
    encodings.target_stats_table: encodings_sql.KEY_STATISTICS,
    encodings.encode_plain: encodings_sql.PLAIN_ENCODING,
    encodings.encode_smoothed: encodings_sql.SMOOTHED_ENCODING,
    encodings.encode_leave_one_out: encodings_sql.LEAVE_ONE_OUT_ENCODING,
    encodings.encode_out_of_fold: encodings_sql.OUT_OF_FOLD_ENCODING,
    encodings.encode_in_fold: encodings_sql.IN_FOLD_ENCODING,
    encodings.encode_past_days: encodings_sql.PAST_DAY_ENCODING,
    encodings.encode_prefix_backoff: encodings_sql.AREA_BACKOFF,
    encodings.encoding_leakage_audit: encodings_sql.DEMAND_CORRELATIONS,
    encodings.smoothing_sweep: encodings_sql.SMOOTHING_ERRORS,
    encodings.unseen_key_report: encodings_sql.UNSEEN_KEYS,
    lags.lags_reference_day: lags_sql.REFERENCE_DAY_LAGS,
    lags.lags_latest_day: lags_sql.LATEST_DAY_LAGS,
    lags.lags_by_row_day: lags_sql.ROW_DAY_LAGS,
    lags.lags_previous_day: lags_sql.PREVIOUS_DAY_LAGS,
    lags.lags_other_days: lags_sql.OTHER_DAY_MEANS,
    lags.rolling_stats: lags_sql.ROLLING_STATISTICS,
    lags.rolling_previous_day: lags_sql.PREVIOUS_DAY_ROLLING,
    lags.lag_matches_expanded: lags_sql.PREVIOUS_DAY_MATCHES,
    lags.lag_repeat_guard: lags_sql.STRICT_LAGS,
    lags.lag_leakage_audit: lags_sql.LEAKAGE_AUDIT,
    lags.lag_offset_correlation: lags_sql.OFFSET_CORRELATIONS,
    lags.naive_forecast_backtest: lags_sql.NAIVE_FORECAST_ERRORS,
    blending.fold_average_forecast: blending_sql.FOLD_AVERAGES,
    blending.forecast_intervals: blending_sql.PREDICTION_INTERVALS,
    blending.r2_by_fold: blending_sql.FOLD_ACCURACY,
    blending.error_by_segment: blending_sql.SEGMENT_ERRORS,
    blending.blend_two_grid: blending_sql.TWO_MODEL_GRID,
    blending.blend_three_grid: blending_sql.THREE_MODEL_GRID,
    blending.ridge_stack: blending_sql.RIDGE_STACK,
    blending.stack_cross_fitted: blending_sql.CROSS_FITTED_STACKS,
    blending.ensemble_submission: blending_sql.ENSEMBLE_FORECAST,
    blending.submission_checks: blending_sql.FORECAST_VIOLATIONS,
    blending.submission_profile: blending_sql.FORECAST_PROFILES,
    upkeep.train_upsert: upkeep_sql.MERGED_TRAIN,
    upkeep.reading_history: upkeep_sql.READING_VERSIONS,
    upkeep.encode_refresh: upkeep_sql.REFRESHED_ENCODINGS,
    upkeep.encode_backfill: upkeep_sql.RECOMPUTED_STATISTICS,
    upkeep.lag_backfill: upkeep_sql.RECOMPUTED_LAGS,
}

QUERIES_REQUIRING_TWO_DAYS = (
    matrices.features_day_folds,
    matrices.features_temporal,
    splits.folds_by_day,
    splits.temporal_holdout,
    matrices.feature_drift_report,
)
QUERIES_SUPPORTING_EMPTY_INPUT = (
    matrices.features_baseline,
    ingestion.feed_validation_report,
    profiling.target_profile,
    imputation.impute_global_defaults,
    encodings.encode_prefix_backoff,
    encodings.smoothing_sweep,
    encodings.unseen_key_report,
    lags.lag_leakage_audit,
    lags.lag_offset_correlation,
    blending.blend_two_grid,
    blending.blend_three_grid,
    blending.ridge_stack,
    blending.stack_cross_fitted,
    upkeep.train_upsert,
    upkeep.reading_history,
    upkeep.encode_backfill,
    upkeep.lag_backfill,
)


@pytest.fixture(scope="module")
def flat_dir(tmp_path_factory):
    """Write tables with one train day, constant demand, null temperatures and identical model scores."""
    tables = made_up.make_edge_case_tables(seed=11)
    for row in tables["demand_train"]:
        row.update(day_no=47, demand=0.3, temperature=None, weather=None)
    for row in tables["past_rows"]:
        row["demand"] = row["demand"] and 0.3
    for row in tables["past_scores"]:
        row["log_score"] = row["past_id"] / 300
    return made_up.write_tables(tmp_path_factory.mktemp("flat"), **tables)


@pytest.fixture(scope="module")
def only_test_rows_dir(tmp_path_factory):
    tables = made_up.make_edge_case_tables()
    test_only_tables = {
        name: rows if name == "demand_test" else [] for name, rows in tables.items()
    }
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), **test_only_tables)


def check(job, session, data_dir):
    result_df = job(session, data_dir)
    assert_same_rows(result_df, run_sql(REFERENCE_SQL_BY_QUERY[job], data_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_executed_plan(result_df)
    )


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_QUERY)
def test_job_matches_reference_sql(
    job, spark, large_scale, sample_dir, awkward_dir, flat_dir
):
    cases = [(spark, sample_dir), (spark, awkward_dir), (large_scale, awkward_dir)]
    if job not in QUERIES_REQUIRING_TWO_DAYS:
        cases.append((spark, flat_dir))
    run_concurrently(spark, [partial(check, job, *case) for case in cases])


@pytest.mark.parametrize("job", QUERIES_REQUIRING_TWO_DAYS)
def test_job_raises_on_single_day_input(job, spark, flat_dir):
    with pytest.raises(DataCheckError, match="or more"):
        job(spark, flat_dir)


@pytest.mark.parametrize("job", QUERIES_SUPPORTING_EMPTY_INPUT)
def test_job_matches_reference_sql_on_empty_tables(job, spark, only_test_rows_dir):
    check(job, spark, only_test_rows_dir)
