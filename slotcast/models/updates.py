"""Incremental model updates, whose cost scales with the new rows rather than the full history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from slotcast.models import trees
from slotcast.models.boosting import Booster
from slotcast.sources.scratch import materialize


def unexplained(booster: Booster, feature_matrix: DataFrame) -> DataFrame:
    """Return ``feature_matrix`` with the model's residuals as ``target``, for continued training.

    The result is materialized, so the existing trees score each row only once regardless of how
    many rounds follow.
    """
    scored_df = booster.with_score(feature_matrix)
    residuals_df = scored_df.selectExpr(
        "row_id", *booster.features, "target - log_score AS target"
    )
    return materialize(residuals_df, "unexplained")


def merge_boosters(boosters: Sequence[Booster]) -> Booster:
    """Merge boosters, each fitted to its predecessors' residuals, into one additive model."""
    features = list(boosters[0].features)
    if any(list(booster.features) != features for booster in boosters):
        raise ValueError("only models of the same features can be added up")
    model = trees.join([booster.model for booster in boosters])
    return Booster(model, features, sum(booster.start for booster in boosters))
