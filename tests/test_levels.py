"""Tests for growing trees from per-block histograms, using small synthetic regression problems."""

from __future__ import annotations

import gc
import tracemalloc
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import functions as F

from slotcast.models import levels, stages, trees
from slotcast.models.boosting import Booster, TrainingData
from slotcast.models.settings import TreeSettings
from slotcast.models.tree import SPLIT_DTYPE, Tree
from slotcast.sources.shipping import distribute_library
from tests.test_boosting import (
    INPUT_COLUMNS,
    SMALL_TREE_SETTINGS,
    make_regression_data,
    rmse,
    collect_scores,
)


def reference_tree_predictions(
    features: np.ndarray, target: np.ndarray, depth: int, min_rows: int
) -> np.ndarray:
    """Return per-row predictions from a tree fitted by exhaustive split search at every node."""
    predictions = np.full(len(target), target.mean())
    masks = [column <= value for column in features.T for value in np.unique(column)]
    masks = [mask for mask in masks if min_rows <= mask.sum() <= len(mask) - min_rows]
    if depth and masks:
        best_mask = min(
            masks,
            key=lambda mask: sum(m.sum() * target[m].var() for m in (mask, ~mask)),
        )
        for mask in (best_mask, ~best_mask):
            predictions[mask] = reference_tree_predictions(
                features[mask], target[mask], depth - 1, min_rows
            )
    return predictions


def test_deep_multi_block_tree_matches_reference(spark):
    cardinalities = {"a": 90, "b": 60, "c": 5, "d": 3, "e": 2}
    feature_exprs = [
        f"pmod(hash(id, '{name}'), {size}) AS {name}"
        for name, size in cardinalities.items()
    ]
    target_expr = "a + b * e + 9 * c * d + pmod(hash(id), 4093) / 256 AS target"
    matrix = spark.range(6000).selectExpr("id AS row_id", *feature_exprs, target_expr)
    settings = TreeSettings(1, share=1, min_leaf_rows=5, max_depth=9, max_rounds=1)
    booster = stages.fit(
        TrainingData.of(matrix, list(cardinalities), partition_rows=1000), settings
    )
    pdf = matrix.toPandas()
    expected = reference_tree_predictions(
        pdf[list(cardinalities)].to_numpy(), pdf.target.to_numpy(), 9, 5
    )
    assert len(set(expected)) > 256
    np.testing.assert_allclose(collect_scores(booster, matrix), expected, atol=1e-4)


def test_block_size_does_not_affect_trees(spark, monkeypatch):
    monkeypatch.setattr(stages, "FORESTS_PER_STAGE", 1)
    matrix = make_regression_data(spark, n_rows=9000)
    validation_df = make_regression_data(spark, 9000, 500)
    large_block_model, small_block_model = (
        stages.fit(
            TrainingData.of(matrix, INPUT_COLUMNS, validation_df, size),
            replace(SMALL_TREE_SETTINGS, max_depth=3),
        )
        for size in (9000, 1000)
    )
    assert collect_scores(small_block_model, validation_df) == collect_scores(
        large_block_model, validation_df
    )
    assert small_block_model.errors == pytest.approx(
        large_block_model.errors, rel=1e-12
    )
    assert rmse(small_block_model, validation_df) == pytest.approx(
        min(small_block_model.curve)
    )


def test_fit_raises_on_null_target(spark):
    matrix = make_regression_data(spark).withColumn(
        "target", F.expr("if(row_id = 7, NULL, target)")
    )
    with pytest.raises(Exception, match="finite number"):
        stages.fit(TrainingData.of(matrix, INPUT_COLUMNS), SMALL_TREE_SETTINGS)


def test_saved_model_gives_same_scores_in_spark_ml(spark, folder):
    matrix = make_regression_data(spark)
    booster = stages.fit(
        TrainingData.of(matrix, INPUT_COLUMNS),
        replace(SMALL_TREE_SETTINGS, max_depth=4),
    )
    booster.save(folder)
    assert collect_scores(Booster.load(folder), matrix) == collect_scores(
        booster, matrix
    )
    assembled_df = matrix.withColumn(trees.VECTOR, trees.assemble_vector(INPUT_COLUMNS))
    scored_df = (
        GBTRegressionModel.load((folder / "trees").path)
        .transform(assembled_df)
        .orderBy("row_id")
    )
    spark_ml_scores = [row[trees.SCORE] + booster.start for row in scored_df.collect()]
    np.testing.assert_allclose(
        spark_ml_scores, collect_scores(booster, matrix), rtol=1e-12
    )


def test_split_search_on_wide_level_does_not_copy_histogram():
    n_leaves, n_features, n_bins = 128, 40, 96
    settings = TreeSettings(1, share=1, min_leaf_rows=1)
    grower = levels._TreeGrower(settings, [np.arange(n_bins - 1.0)] * n_features)
    # Odd-numbered leaves are empty. The others have two rows that differ in only one feature.
    even_leaves = np.arange(0, n_leaves, 2)
    histogram = np.zeros((n_leaves, n_features, n_bins), complex)
    histogram[even_leaves, :, 0] = 2j
    histogram[even_leaves, even_leaves % n_features] = 0
    histogram[even_leaves, even_leaves % n_features, even_leaves % 90] = -(2**16) + 1j
    histogram[even_leaves, even_leaves % n_features, -1] = 2**16 + 1j
    growing_tree = levels._GrowingTree(
        0, Tree(np.empty(0, SPLIT_DTYPE), np.zeros(n_leaves)), range(n_leaves)
    )

    tracemalloc.start()
    tree = grower._split(growing_tree, histogram.reshape(n_leaves, -1)).tree
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    expected = [(leaf, leaf % n_features, leaf % 90, 2) for leaf in even_leaves]
    assert tree.splits[["leaf", "feature", "bin", "gain"]].tolist() == expected
    assert peak_bytes < histogram.nbytes / 4


def test_workers_freeze_gc_only_once(spark):
    def get_freeze_counts(_partition):
        grower = levels._TreeGrower(
            TreeSettings(1, share=1, min_leaf_rows=1), [np.zeros(1)]
        )
        list(grower.advance([], []))
        yield gc.get_freeze_count()
        new_objects = [[] for _ in range(1000)]
        list(grower.advance(new_objects[0], []))
        yield gc.get_freeze_count()

    distribute_library(spark)
    rdd = spark.sparkContext.parallelize([], 1)
    first_count, second_count = rdd.mapPartitions(get_freeze_counts).collect()
    assert 10_000 < second_count <= first_count
