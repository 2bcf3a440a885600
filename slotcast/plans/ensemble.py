"""Build a prediction file from the logged scores of three externally trained models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.models.blending import BlendDataset, fit_ridge_and_grid
from slotcast.operators.scores import predictions_by_row
from slotcast.plans.reports import blend_to_dict
from slotcast.plans.submission import publish_submission
from slotcast.sources.folders import Folder
from slotcast.sources.scratch import materialize

LOGGED_MODELS = ("a", "b", "c")
IS_LABELLED_SQL = "split_name = 'valid' AND demand IS NOT NULL"
IS_TEST_SQL = "split_name = 'test'"


def get_complete_cases(
    df: DataFrame, scores: DataFrame, models: Sequence[str], *extra_columns: Column
) -> DataFrame:
    """Return the labelled validation rows that have a prediction from each of ``models``."""
    actuals_df = df.filter(IS_LABELLED_SQL).select("past_id", "demand")
    return actuals_df.join(
        predictions_by_row(scores, models, *extra_columns), "past_id"
    ).dropna()


def blend_logged_scores(df: DataFrame, scores: DataFrame, folder: Folder) -> DataFrame:
    """Fit ridge stacking and a weight grid search, and publish the better forecast to ``folder``.

    Missing test predictions are imputed with the mean demand of the rows used for fitting.
    ``n_missing`` counts the imputed predictions in each row.
    """
    prediction_columns = [f"pred_{model}" for model in LOGGED_MODELS]
    joined_df = df.select("past_id", "split_name", "demand").join(
        predictions_by_row(scores, LOGGED_MODELS), "past_id", "left"
    )
    predictions_df = materialize(joined_df, "predictions")
    dataset = BlendDataset.of(
        predictions_df.filter(IS_LABELLED_SQL).dropna(), LOGGED_MODELS
    )
    blends = fit_ridge_and_grid(dataset)

    n_missing = F.expr(
        " + ".join(f"int({column} IS NULL)" for column in prediction_columns)
    )
    forecast_df = (
        predictions_df.filter(IS_TEST_SQL)
        .withColumn("n_missing", n_missing)
        .fillna(dataset.mean_demand, prediction_columns)
        .select(
            "past_id",
            blends["final"].column().alias("demand"),
            F.lit(blends["final"].method).alias("method"),
            "n_missing",
        )
    )
    report = {"blends": {name: blend_to_dict(blend) for name, blend in blends.items()}}
    publish_submission(forecast_df, df.filter(IS_TEST_SQL), "past_id", folder, report)
    return forecast_df
