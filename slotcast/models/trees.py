"""Weighted tree ensembles for gradient boosting: training, scoring and persistence."""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.models.blocks import (
    RESIDUAL_COLUMN,
    BinnedRows,
    BlockDataset,
    float_features_sql,
)
from slotcast.models.export import save_for_spark_ml
from slotcast.models.levels import grow_trees
from slotcast.models.routes import TreeRouter
from slotcast.models.settings import TreeSettings
from slotcast.models.tree import Tree
from slotcast.session import run_concurrently
from slotcast.sources.folders import Folder
from slotcast.sources.shipping import distribute_library

# Names of the models' input and output columns.
VECTOR, SCORE = "_features", "_score"

_TREES_FILE = "trees.npz"
# Number of trees whose split results are held in memory at once for a batch of rows.
_TREE_BATCH_SIZE = 256


@dataclass(frozen=True)
class TreeEnsemble:
    """Trees and their weights. Attribute names match Spark ML's ensemble models."""

    trees: Sequence[Tree]
    treeWeights: Sequence[float]
    numFeatures: int

    @property
    def getNumTrees(self) -> int:
        return len(self.trees)

    def with_score(self, rows: DataFrame, features: Sequence[str]) -> DataFrame:
        """Add the `SCORE` column, the weighted sum of the trees' predictions."""
        distribute_library(rows.sparkSession)

        def predict(*values: pa.Array) -> pa.Array:
            return pa.array(sum(self._steps(values)))

        feature_cols = map(F.expr, float_features_sql(rows, features))
        return rows.withColumn(SCORE, F.arrow_udf(predict, "double")(*feature_cols))

    def with_scores_after(
        self, rows: DataFrame, features: Sequence[str], rounds: Sequence[int]
    ) -> DataFrame:
        """Add `SCORE` as an array of staged predictions, one per round count in ``rounds``."""
        distribute_library(rows.sparkSession)

        def staged_predict(*values: pa.Array) -> pa.Array:
            cumulative = enumerate(accumulate(self._steps(values)), start=1)
            scores_by_round = {
                round_no: total for round_no, total in cumulative if round_no in rounds
            }
            flattened = np.column_stack(
                [scores_by_round[round_no] for round_no in rounds]
            ).ravel()
            return pa.ListArray.from_arrays(
                np.arange(0, len(flattened) + 1, len(rounds)), flattened
            )

        feature_cols = map(F.expr, float_features_sql(rows, features))
        return rows.withColumn(
            SCORE, F.arrow_udf(staged_predict, "array<double>")(*feature_cols)
        )

    def begins_with(self, other: TreeEnsemble) -> bool:
        """Return whether the trees and weights of ``other`` are a prefix of this ensemble's."""
        return list(self.treeWeights[: other.getNumTrees]) == list(
            other.treeWeights
        ) and all(
            np.array_equal(left.splits, right.splits)
            and np.array_equal(left.values, right.values)
            for left, right in zip(self.trees, other.trees)
        )

    def errors(self, rows: DataFrame, features: Sequence[str]) -> list[float]:
        """Return the mean squared error against `RESIDUAL_COLUMN` after each round."""
        distribute_library(rows.sparkSession)

        def sum_squared_errors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            squared_errors = np.zeros(len(self.trees))
            n_rows = 0
            for batch in batches:
                residuals = batch[0].to_numpy(zero_copy_only=False)
                n_rows = n_rows + batch.num_rows
                for index, contribution in enumerate(self._steps(batch.columns[1:])):
                    residuals = residuals - contribution
                    squared_errors[index] += np.square(residuals).sum()
            yield pa.record_batch({"n_rows": [n_rows], "squares": [squared_errors]})

        input_df = rows.selectExpr(RESIDUAL_COLUMN, *float_features_sql(rows, features))
        partial_sums = input_df.mapInArrow(
            sum_squared_errors, "n_rows bigint, squares array<double>"
        )
        by_round = partial_sums.select("n_rows", F.posexplode("squares")).groupBy("pos")
        mse_df = by_round.agg(F.sum("col") / F.sum("n_rows"))
        return [mse for _, mse in sorted(mse_df.collect())]

    def save(self, folder: Folder) -> None:
        """Save in Spark ML format, and as NumPy arrays that `load` reads without a Spark job."""
        column_params = {"featuresCol": VECTOR, "predictionCol": SCORE}
        save_for_spark_ml(
            folder, self.trees, self.treeWeights, self.numFeatures, **column_params
        )
        np.savez_compressed(
            buffer := io.BytesIO(),
            weights=self.treeWeights,
            n_features=self.numFeatures,
            n_splits=[len(tree.splits) for tree in self.trees],
            splits=np.concatenate([tree.splits for tree in self.trees]),
            values=np.concatenate([tree.values for tree in self.trees]),
        )
        folder.write_bytes(_TREES_FILE, buffer.getvalue())

    @classmethod
    def load(cls, folder: Folder) -> TreeEnsemble:
        arrays = np.load(io.BytesIO(folder.read_bytes(_TREES_FILE)))
        splits = np.split(arrays["splits"], np.cumsum(arrays["n_splits"])[:-1])
        values = np.split(arrays["values"], np.cumsum(arrays["n_splits"] + 1)[:-1])
        weights = arrays["weights"].tolist()
        n_features = int(arrays["n_features"])
        return cls(list(map(Tree, splits, values)), weights, n_features)

    def _steps(self, values: Sequence[pa.Array]) -> Iterator[np.ndarray]:
        """Yield each round's contribution to the scores of a batch of rows."""
        columns = [array.to_numpy(zero_copy_only=False) for array in values]
        leaf_values = (
            weight * tree.values for tree, weight in zip(self.trees, self.treeWeights)
        )
        for router in self._routes:
            yield from router.pick(leaf_values, columns.__getitem__, len(columns[0]))

    @cached_property
    def _routes(self) -> list[TreeRouter]:
        starts = range(0, len(self.trees), _TREE_BATCH_SIZE)
        return [
            TreeRouter(self.trees[start : start + _TREE_BATCH_SIZE]) for start in starts
        ]


def assemble_vector(features: Sequence[str]) -> Column:
    return array_to_vector(F.array(*_cast_to_double(features)))


def grow(
    rows: BlockDataset | DataFrame,
    settings: TreeSettings,
    rounds_before: int,
    n_groves: int = 1,
) -> TreeEnsemble:
    """Train the next `TreeSettings.forest_rounds` rounds as one forest on the same residuals.

    Each tree samples its own rows and features. Its weight is the learning rate times the fraction
    of the residual remaining after the forest's earlier trees. The forest is split into up to
    ``n_groves`` groups of consecutive trees, which train concurrently, each making its own passes
    over ``rows``. A DataFrame of Spark ML vectors is binned first.
    """
    if isinstance(rows, DataFrame):
        with _bin_vectors(rows, settings.max_bins).blocks() as blocks, blocks.cached():
            return grow(blocks, settings, rounds_before, n_groves)
    n_trees = min(settings.forest_rounds, settings.max_rounds - rounds_before)
    boundaries = sorted(
        {rounds_before + n_trees * i // n_groves for i in range(n_groves + 1)}
    )
    jobs = [
        partial(grow_trees, rows, settings, range(*bounds))
        for bounds in pairwise(boundaries)
    ]
    rate = settings.learning_rate
    weights = [float(rate * (1 - rate) ** index) for index in range(n_trees)]
    return TreeEnsemble(
        list(chain(*run_concurrently(rows.spark, jobs))), weights, len(rows.edges)
    )


def join(models: Sequence[TreeEnsemble], rounds: int | None = None) -> TreeEnsemble:
    """Concatenate ``models`` into one ensemble, optionally keeping the first ``rounds`` trees."""
    trees = [tree for model in models for tree in model.trees]
    weights = [weight for model in models for weight in model.treeWeights]
    return TreeEnsemble(trees[:rounds], weights[:rounds], models[0].numFeatures)


def _cast_to_double(features: Sequence[str]) -> list[Column]:
    return [F.expr(f"double({name})") for name in features]


def _bin_vectors(rows: DataFrame, max_bins: int) -> BinnedRows:
    array_df = rows.withColumn(VECTOR, vector_to_array(VECTOR))
    n_partitions = rows.rdd.getNumPartitions()
    features = [f"{VECTOR}[{index}]" for index in range(len(array_df.first()[VECTOR]))]
    return BinnedRows.of(array_df, features, max_bins, n_partitions, n_partitions)
