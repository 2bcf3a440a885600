"""Tests for scoring rows with many synthetic trees at once."""

from __future__ import annotations

import tracemalloc
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest

from slotcast.models.routes import TreeRouter
from slotcast.models.tree import SPLIT_DTYPE, Tree
from slotcast.models.trees import SCORE, TreeEnsemble


def make_random_tree(rng: np.random.Generator, depth: int) -> Tree:
    splits, open_leaves = [], [0]
    for level in range(depth):
        leaves_to_split = rng.permutation(open_leaves)[: rng.integers(1, 9)]
        open_leaves = []
        for leaf in leaves_to_split:
            splits.append((level, leaf, rng.integers(3), 0, rng.integers(12), 1))
            open_leaves += [leaf, len(splits)]
    return Tree(np.array(splits, SPLIT_DTYPE), rng.random(len(splits) + 1))


def reference_predict(tree: Tree, columns: np.ndarray) -> np.ndarray:
    leaves = np.zeros(columns.shape[1], int)
    for new_leaf, split in enumerate(tree.splits, start=1):
        leaves[
            (leaves == split["leaf"]) & (columns[split["feature"]] > split["threshold"])
        ] = new_leaf
    return tree.values[leaves]


@pytest.mark.parametrize("n_rows", [0, 1, 64, 1001])
def test_each_feature_is_read_once_for_all_trees(n_rows):
    rng = np.random.default_rng(n_rows)
    trees = [make_random_tree(rng, depth) for depth in range(9)]
    columns = rng.integers(12, size=(3, n_rows)).astype(float)
    get_column = Mock(side_effect=columns.__getitem__)
    actual = list(
        TreeRouter(trees).pick([tree.values for tree in trees], get_column, n_rows)
    )
    np.testing.assert_array_equal(
        actual, [reference_predict(tree, columns) for tree in trees]
    )
    assert get_column.call_count == 3


def test_large_mixed_depth_ensemble_matches_reference(spark):
    rng = np.random.default_rng(1)
    trees = [make_random_tree(rng, index % 12) for index in range(600)]
    weights = rng.random(600)
    columns = rng.integers(12, size=(3, 500)).astype(float)
    columns[0, ::7] = np.nan
    df = spark.createDataFrame(
        pd.DataFrame(columns.T, columns=list("abc")).reset_index()
    )
    actual = (
        TreeEnsemble(trees, weights, 3)
        .with_score(df, list("abc"))
        .toPandas()
        .sort_values("index")
    )
    expected = sum(
        weight * reference_predict(tree, columns)
        for tree, weight in zip(trees, weights)
    )
    np.testing.assert_array_equal(actual[SCORE], expected)


def test_split_masks_of_large_block_are_packed_incrementally():
    n_rows, n_bins = 100_000, 96
    splits = [
        np.array([(0, 0, 0, bin_no, 0, 1)], SPLIT_DTYPE) for bin_no in range(n_bins)
    ]
    router = TreeRouter([Tree(split, np.zeros(2)) for split in splits], "bin")
    bins = (np.arange(n_rows) % n_bins).astype(np.uint8)
    leaf_values = np.arange(2, dtype=np.uint8)
    tracemalloc.start()
    n_above = sum(router.pick([leaf_values] * n_bins, lambda feature: bins, n_rows))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    np.testing.assert_array_equal(n_above, bins)
    assert peak_bytes < 0.75 * n_rows * n_bins


def test_floats_follow_same_branches_as_doubles_without_upcasting(spark):
    values = np.float32(1) + np.arange(6, dtype=np.float32) * np.finfo(np.float32).eps
    thresholds = [
        *values.tolist(),
        *(values[:-1].astype(float) + values[1:]) / 2,
        1e300,
        -1e300,
    ]
    trees = [
        Tree(np.array([(0, 0, 0, 0, threshold, 1)], SPLIT_DTYPE), np.arange(2.0))
        for threshold in thresholds
    ]
    expected = [
        sum(value > threshold for threshold in thresholds) for value in values.tolist()
    ]
    predictions = TreeRouter(trees).pick(
        [tree.values for tree in trees], lambda feature: values, 6
    )
    assert sum(predictions).tolist() == expected

    df = spark.createDataFrame([(value,) for value in values.tolist()], "a float")
    scored_df = TreeEnsemble(trees, [1] * len(trees), 1).with_score(df, ["a"])
    assert [row[SCORE] for row in sorted(scored_df.collect())] == expected
    assert "as double" not in scored_df._jdf.queryExecution().executedPlan().toString()
