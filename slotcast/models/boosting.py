"""Training data and fitted model for gradient-boosted trees with squared error loss."""

from __future__ import annotations

import math
import threading
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.errors import DataCheckError
from slotcast.frames import row_digest
from slotcast.functions.numbers import to_demand
from slotcast.models.blocks import RESIDUAL_COLUMN, BinnedRows, feature_array_sql
from slotcast.models.settings import PARTITION_ROWS
from slotcast.models.trees import SCORE, VECTOR, TreeEnsemble, assemble_vector
from slotcast.sources.folders import Folder

# Below this many rows per sub-ensemble, the overhead of another job outweighs the speedup.
_MIN_ROWS_PER_ENSEMBLE = 5000
# Large training sets request ``min_tasks`` tasks for every this many partitions.
_PARTITIONS_PER_SPREAD = 8


@dataclass(frozen=True)
class TrainingData:
    """Training rows and optional validation rows, flagged ``held_out``, for evaluating each round.

    ``start`` is the base score: the mean training target, predicted before the first round.
    ``digest`` is a fingerprint that changes with any value of any row. A forest is trained as
    ``n_groves`` jobs over ``n_partitions`` blocks of rows, with a target of ``n_tasks`` tasks. All
    three are derived from the row count and never from the cluster size.
    """

    frame: DataFrame
    features: Sequence[str]
    n_rows: int
    n_held_out: int
    n_partitions: int
    n_groves: int
    n_tasks: int
    start: float
    digest: str
    _binned: dict[int, BinnedRows] = field(
        default_factory=dict, init=False, compare=False
    )
    _binning: threading.Lock = field(
        default_factory=threading.Lock, init=False, compare=False
    )

    @classmethod
    def of(
        cls,
        train_df: DataFrame,
        features: Sequence[str],
        validation_df: DataFrame | None = None,
        partition_rows: int = PARTITION_ROWS,
        min_tasks: int = 4,
    ) -> TrainingData:
        """Build training data from a materialized feature matrix, which is read again for binning.

        ``min_tasks`` lets a small training set use several cores if it has enough rows. The work is
        split by tree, since every extra partition would send another full set of histograms.
        """
        columns = ["row_id", *features, "target"]
        df = train_df.select(*columns, F.lit(False).alias("held_out"))
        if validation_df is not None:
            df = df.union(validation_df.select(*columns, F.lit(True)))
        array_expr = f"{feature_array_sql(df, features)} AS features"
        packed_df = df.selectExpr("row_id", array_expr, "target", "held_out")
        n_rows, n_held_out, n_distinct_ids, base_score, digest = packed_df.agg(
            F.count_if(~F.col("held_out")),
            F.count_if("held_out"),
            F.count_distinct("row_id"),
            F.expr("double(float(avg(target) FILTER (WHERE NOT held_out)))"),
            row_digest(packed_df.columns),
        ).first()
        if not n_rows:
            raise DataCheckError("there are no rows to learn from")
        if validation_df is not None and not n_held_out:
            raise DataCheckError("there are no rows to validate on")
        if n_distinct_ids != n_rows + n_held_out:
            raise DataCheckError("every row of a fit needs a row_id of its own")
        n_partitions = math.ceil(n_rows / partition_rows)
        n_ensembles = max(
            1, min(min_tasks // n_partitions, n_rows // _MIN_ROWS_PER_ENSEMBLE)
        )
        n_scaled_tasks = math.ceil(min_tasks * n_partitions / _PARTITIONS_PER_SPREAD)
        parallelism = (
            n_partitions,
            n_ensembles,
            min(n_partitions, max(2, min_tasks, n_scaled_tasks)),
        )
        return cls(
            df, list(features), n_rows, n_held_out, *parallelism, base_score, digest
        )

    def unexplained(self) -> DataFrame:
        """Return the rows with their initial residuals: the target minus the base score."""
        return self.frame.withColumn(
            RESIDUAL_COLUMN, F.col("target").cast("double") - self.start
        )

    def binned(self, max_bins: int) -> BinnedRows:
        """Return the binned rows, cached per ``max_bins`` and shared by all fits on this data."""
        with self._binning:
            if max_bins not in self._binned:
                self._binned[max_bins] = BinnedRows.of(
                    self.unexplained(),
                    self.features,
                    max_bins,
                    self.n_partitions,
                    self.n_tasks,
                )
            return self._binned[max_bins]

    def with_residuals(self) -> DataFrame:
        """Return `unexplained` with the features assembled into a vector for Spark ML estimators.

        Spark ML samples by position within a partition, so rows are partitioned and sorted by
        ``row_id`` to keep sampling deterministic.
        """
        residuals_df = self.unexplained()
        partitioned_df = residuals_df.repartition(
            self.n_partitions, "row_id"
        ).sortWithinPartitions("row_id")
        return partitioned_df.select(
            "row_id",
            "held_out",
            assemble_vector(self.features).alias(VECTOR),
            RESIDUAL_COLUMN,
        )


@dataclass(frozen=True)
class Booster:
    """A fitted model whose score is the base score ``start`` plus the weighted sum of its trees.

    ``errors`` holds the validation MSE after each round that was run, if there were validation rows.
    ``stopped_by`` names the stopping rule that ended training, or is 'limit' or 'pause'.
    ``fit_errors`` holds the training error after each retained round, keyed by the data's digest.
    """

    model: TreeEnsemble
    features: Sequence[str]
    start: float
    errors: Sequence[float] = ()
    stopped_by: str = "limit"
    fit_errors: Mapping[str, Sequence[float]] = field(default_factory=dict)

    @property
    def rounds(self) -> int:
        return self.model.getNumTrees

    @property
    def curve(self) -> list[float]:
        """The validation RMSE after each round that was run."""
        return [math.sqrt(error) for error in self.errors]

    def ending(self) -> dict[str, int | str]:
        """Return an early stopping summary for reports."""
        rounds = {"best_round": self.rounds, "rounds_run": len(self.errors)}
        return {**rounds, "stopped_by": self.stopped_by}

    def continues(self, other: Booster) -> bool:
        """Return whether ``other`` has the same features and its trees are a prefix of this model's."""
        return list(self.features) == list(other.features) and self.model.begins_with(
            other.model
        )

    def with_score(self, df: DataFrame, output_column: str = "log_score") -> DataFrame:
        """Add the model's prediction of the target as ``output_column``."""
        scored_df = self.model.with_score(df, self.features)
        return scored_df.withColumn(output_column, F.col(SCORE) + self.start).drop(
            SCORE
        )

    def importances(self, training_data: TrainingData) -> dict[str, float]:
        """Return each feature's share of the total reduction in training error.

        Standard gain importance sums the trees' gains regardless of their weights. Here each tree
        is weighted by the actual error reduction of its round.
        """
        train_df = training_data.unexplained().filter("NOT held_out")
        errors = self.fit_errors.get(training_data.digest) or self.model.errors(
            train_df, self.features
        )
        initial_error = train_df.agg(F.var_pop(RESIDUAL_COLUMN)).first()[0]
        reductions = np.maximum(-np.diff([initial_error, *errors]), 0)
        tree_importances = np.array(
            [tree.importances(len(self.features)) for tree in self.model.trees]
        )
        gains = reductions @ tree_importances
        return dict(
            zip(self.features, (gains / (gains.sum() or 1)).tolist(), strict=True)
        )

    def save(self, folder: Folder) -> None:
        self.model.save(folder / "trees")
        metadata = {
            name: value for name, value in vars(self).items() if name != "model"
        }
        folder.write_json("booster.json", metadata)

    @classmethod
    def load(cls, folder: Folder) -> Booster:
        model = TreeEnsemble.load(folder / "trees")
        return cls(model, **folder.read_json("booster.json"))


def with_predictions(df: DataFrame, boosters: Mapping[str, Booster]) -> DataFrame:
    """Add a ``pred_<name>`` column with each model's predicted demand.

    If every model is a prefix of the longest one, their shared trees are evaluated only once.
    """
    longest = max(boosters.values(), key=lambda booster: booster.rounds, default=None)
    if len(boosters) > 1 and all(map(longest.continues, boosters.values())):
        rounds = [booster.rounds for booster in boosters.values()]
        predictions = {
            f"pred_{name}": to_demand(F.col(SCORE)[index] + booster.start)
            for index, (name, booster) in enumerate(boosters.items())
        }
        scored_df = longest.model.with_scores_after(df, longest.features, rounds)
        return scored_df.withColumns(predictions).drop(SCORE)
    for name, booster in boosters.items():
        scored_df = booster.with_score(df, f"pred_{name}")
        df = scored_df.withColumn(f"pred_{name}", to_demand(F.col(f"pred_{name}")))
    return df
