"""Incremental nightly model training, which avoids retraining on the full history."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.frames import create_small_df
from slotcast.models import stages, updates
from slotcast.models.boosting import Booster, TrainingData, with_predictions
from slotcast.models.settings import (
    FIXED_LENGTH_MODEL,
    FULL_BUDGET,
    Budget,
    TreeSettings,
)
from slotcast.operators.readings import get_distinct_days, filter_by_day
from slotcast.plans.backtests import PAST_FEATURES, WARM_UP_DAYS, past_only_matrix
from slotcast.session import run_concurrently
from slotcast.sources.folders import Folder
from slotcast.sources.scratch import materialize
from slotcast.sources.versions import Version, VersionedTable

# At a learning rate of 0.04, 20 rounds fit about half of a day's residual, so earlier days
# retain influence.
UPDATE_MODEL = replace(FIXED_LENGTH_MODEL, max_rounds=20)

_BACKTEST_SCHEMA = (
    "day_no bigint, version_no int, learned_rows bigint, rounds int, n_rows bigint,"
    " stale_rmse double, updated_rmse double"
)


@dataclass(frozen=True)
class NightlyModel:
    """A versioned boosted model in which each version appends trees to the previous one.

    A nightly run writes only its new trees and commits a manifest listing all parts. An interrupted
    run therefore does not affect readers, and any earlier version can be served until it expires.
    """

    folder: Folder
    features: Sequence[str] = PAST_FEATURES
    first: TreeSettings = FIXED_LENGTH_MODEL
    update: TreeSettings = UPDATE_MODEL
    budget: Budget = FULL_BUDGET

    @property
    def versions(self) -> VersionedTable:
        return VersionedTable(self.folder)

    def learn(self, matrix_df: DataFrame, through_day: int) -> Version:
        """Train on the new days of a materialized ``matrix_df``, up to and including ``through_day``.

        No other days are read, so late corrections to an already trained day are ignored. If there
        are no new rows the current version is returned, which makes reruns idempotent. An
        interrupted run resumes from its checkpointed rounds.
        """
        current = self.versions.current()
        new_df = matrix_df.filter(F.col("day_no") <= through_day)
        if current:
            new_df = new_df.filter(F.col("day_no") > current.facts["last_day"])
        last_day = new_df.agg(F.max("day_no")).first()[0]
        if current and last_day is None:
            return current

        residual_df = (
            updates.unexplained(self._booster_of(current), new_df)
            if current
            else new_df
        )
        training_data = TrainingData.of(
            residual_df, self.features, partition_rows=self.budget.partition_rows
        )
        settings = self.budget.limit(self.update if current else self.first)
        new_booster = stages.fit(training_data, settings, self.folder / "_fits")
        part = self.versions.new_part()
        new_booster.save(part)
        parts = {**(current.parts if current else {}), part.name: new_booster.rounds}
        metadata = {
            "last_day": last_day,
            "learned_rows": training_data.n_rows,
            "rounds": sum(parts.values()),
        }
        return self.versions.commit(parts, metadata)

    def booster(self, version_no: int | None = None) -> Booster:
        """Load the booster for the given version, defaulting to the current version."""
        version = (
            self.versions.current()
            if version_no is None
            else self.versions.version(version_no)
        )
        if not version:
            raise FileNotFoundError(
                f"there is no model in {self.folder.path}; call learn first"
            )
        return self._booster_of(version)

    def _booster_of(self, version: Version) -> Booster:
        load_tasks = [
            partial(Booster.load, self.folder / part) for part in version.parts
        ]
        return updates.merge_boosters(run_concurrently(self.folder.spark, load_tasks))


def backtest_nightly_updates(train_df: DataFrame, model: NightlyModel) -> DataFrame:
    """Run a walk-forward backtest of a new ``model``, evaluating each day before training on it.

    ``updated_rmse`` is the demand RMSE of the previous night's version, and ``stale_rmse`` is that
    of the first version, trained only on the warm-up days. ``learned_rows`` counts the rows read
    by the run that created the version. The result is empty if no days follow the warm-up.
    """
    matrix_df = materialize(past_only_matrix(train_df), "matrix", ["day_no"])
    days = get_distinct_days(train_df)
    rmse_exprs = [
        F.expr(f"sqrt(avg(pow(pred_{name} - demand, 2)))")
        for name in ("stale", "updated")
    ]
    boosters, report_rows = {}, []
    for day in days[WARM_UP_DAYS:]:
        version = model.learn(matrix_df, through_day=day - 1)
        if version.facts["last_day"] >= day:
            raise FileExistsError(
                f"the model in {model.folder.path} has seen day {day} already"
            )
        boosters["updated"] = model.booster(version.number)
        boosters.setdefault("stale", boosters["updated"])
        predictions_df = with_predictions(filter_by_day(matrix_df, day), boosters)
        training_stats = (version.facts["learned_rows"], version.facts["rounds"])
        report_rows.append(
            (
                day,
                version.number,
                *training_stats,
                *predictions_df.agg(F.count("*"), *rmse_exprs).first(),
            )
        )
    return create_small_df(train_df.sparkSession, report_rows, _BACKTEST_SCHEMA)
