"""Jobs that evaluate and blend model scores logged by an earlier run, and validate forecasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.frames import create_small_df
from slotcast.models.blending import (
    THREE_MODEL_GRID,
    TWO_MODEL_GRID,
    BlendDataset,
    select_best_blend,
)
from slotcast.models.cross_fitting import HeldOutFit, cross_fit
from slotcast.operators import scores as score_log
from slotcast.operators.forecast_checks import check_forecasts, profile_forecasts
from slotcast.plans.ensemble import (
    IS_LABELLED_SQL,
    IS_TEST_SQL,
    LOGGED_MODELS,
    blend_logged_scores,
    get_complete_cases,
)
from slotcast.queries.data import get_output_folder
from slotcast.sources.scratch import materialize
from slotcast.sources.tables import read_table


def fold_average_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's forecast per test row, averaged over the folds that scored the row."""
    rows_df, scores_df = _read_past_run(spark, data_dir)
    test_ids_df = rows_df.filter(IS_TEST_SQL).select("past_id")
    return score_log.model_predictions(scores_df).join(test_ids_df, "past_id")


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's test forecast with a 90% interval based on its validation errors."""
    rows_df, scores_df = _read_past_run(spark, data_dir)
    predictions_df = score_log.model_predictions(scores_df).select(
        "past_id", "model_name", "prediction"
    )
    materialized_df = materialize(predictions_df, "predictions")
    margins_df = score_log.error_margins(
        rows_df.filter(IS_LABELLED_SQL), materialized_df
    )
    test_predictions_df = materialized_df.join(
        rows_df.filter(IS_TEST_SQL), "past_id", "left_semi"
    )
    return score_log.with_intervals(test_predictions_df, margins_df)


def r2_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's out-of-fold R2, overall and per fold, to assess its stability."""
    rows_df, scores_df = _read_past_run(spark, data_dir)
    return score_log.fold_accuracy(rows_df.filter(IS_LABELLED_SQL), scores_df)


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's bias and RMSE by cell, hour, road type and weather."""
    rows_df, scores_df = _read_past_run(spark, data_dir)
    return score_log.segment_errors(rows_df.filter(IS_LABELLED_SQL), scores_df)


def blend_two_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the R2 of every blend of models a and b in 5% steps, and flag the best."""
    return _build_grid_report(spark, data_dir, LOGGED_MODELS[:2], TWO_MODEL_GRID).drop(
        "percent_b"
    )


def blend_three_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the R2 of the 46 balanced three-model blends, and flag the best."""
    return _build_grid_report(spark, data_dir, LOGGED_MODELS, THREE_MODEL_GRID)


def blend_weights_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the optimal convex blend of three models, to show how far grid search falls short."""
    dataset = BlendDataset.of(
        get_complete_cases(*_read_past_run(spark, data_dir), LOGGED_MODELS),
        LOGGED_MODELS,
    )
    values = [None] * 4
    if dataset.n_rows:
        blend = dataset.best_convex()
        values = [*blend.weights.values(), blend.r2]
    schema = (
        "n_rows bigint, weight_a double, weight_b double, weight_c double, r2 double"
    )
    return create_small_df(spark, [(dataset.n_rows, *values)], schema)


def ridge_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge regression of demand on three models' predictions.

    Unlike a weighted average, it corrects for bias.
    """
    cases_df = get_complete_cases(*_read_past_run(spark, data_dir), LOGGED_MODELS)
    dataset = BlendDataset.of(materialize(cases_df, "cases"), LOGGED_MODELS)
    values = [None] * 5
    if dataset.n_rows:
        blend = dataset.ridge()
        values = [blend.intercept, *blend.weights.values(), blend.r2]
    fit_schema = (
        "intercept double, coef_a double, coef_b double, coef_c double, r2 double"
    )
    return create_small_df(
        spark, [(dataset.n_rows, *values)], f"n_rows bigint, {fit_schema}"
    )


def stack_cross_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ridge stacking with grid search, evaluating each on held-out folds only.

    Each row is assigned to the lowest-numbered fold that scored it.
    """
    first_fold = F.min("fold_no").alias("fold_no")
    cases_df = get_complete_cases(
        *_read_past_run(spark, data_dir), LOGGED_MODELS, first_fold
    )
    result = cross_fit(materialize(cases_df, "cases"), LOGGED_MODELS)

    def to_row(fit: HeldOutFit) -> tuple:
        blend = fit.blend
        fold_values = (fit.fold_no is None, fit.fold_no or 0, fit.n_rows)
        fit_values = (
            blend.intercept,
            *blend.weights.values(),
            blend.r2,
            fit.heldout_r2,
        )
        return (blend.method, *fold_values, *fit_values, result.chosen().blend.method)

    schema = (
        "method string, overall boolean, fold_no bigint, n_rows bigint, intercept double,"
        " weight_a double, weight_b double, weight_c double, fit_r2 double, heldout_r2 double,"
        " chosen string"
    )
    return create_small_df(spark, map(to_row, result.fits if result else []), schema)


def ensemble_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast test rows with the better of the ridge and grid blends, and write the submission."""
    return blend_logged_scores(
        *_read_past_run(spark, data_dir), get_output_folder(spark, "submission")
    )


def submission_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that each submission has exactly one in-range value per test row and no others."""
    expected_df = read_table(spark, data_dir, "past_rows").filter(IS_TEST_SQL)
    submissions_df = read_table(spark, data_dir, "past_submissions")
    return check_forecasts(submissions_df, expected_df, "past_id", by=["entry_name"])


def submission_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the mean, standard deviation and range of each submission to help spot anomalies."""
    return profile_forecasts(
        read_table(spark, data_dir, "past_submissions"), by=["entry_name"]
    )


def _read_past_run(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "past_rows"), read_table(
        spark, data_dir, "past_scores"
    )


def _build_grid_report(
    spark: SparkSession,
    data_dir: str,
    models: Sequence[str],
    grid: Sequence[Sequence[int]],
) -> DataFrame:
    dataset = BlendDataset.of(
        get_complete_cases(*_read_past_run(spark, data_dir), models), models
    )
    blends = dataset.grid(grid)
    best_blend = select_best_blend(blends)
    rows = [
        (*percents, dataset.n_rows, blend.r2, blend is best_blend)
        for percents, blend in zip(grid, blends)
    ]
    percent_schema = ", ".join(f"percent_{model} int" for model in models)
    return create_small_df(
        spark, rows, f"{percent_schema}, n_rows bigint, r2 double, is_best boolean"
    )
