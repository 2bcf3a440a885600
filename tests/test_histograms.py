"""Tests for building the histograms of several trees in one pass, using synthetic data."""

from __future__ import annotations

import tracemalloc
from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest
from pyspark import RDD

from slotcast.models import blocks, levels, trees
from slotcast.models.blocks import Block, FeatureBundle
from slotcast.models.boosting import TrainingData
from slotcast.models.histograms import accumulate_histograms, teams
from slotcast.models.tree import SPLIT_DTYPE, Tree
from tests.test_boosting import INPUT_COLUMNS, SMALL_TREE_SETTINGS, make_regression_data


@pytest.mark.parametrize(("n_rows", "n_passes"), [(0, 12), (100_000, 4)])
def test_trees_sharing_a_pass_get_independent_histograms(n_rows, n_passes):
    rng = np.random.default_rng(0)
    n_bins = [3, 5, 256]
    columns = [rng.integers(size, size=n_rows, dtype=np.uint8) for size in n_bins]
    bundles = [
        FeatureBundle(
            [0, 1],
            columns[0] * 5 + columns[1],
            np.indices((3, 5), np.uint8).reshape(2, -1),
        ),
        FeatureBundle([2], columns[2], np.arange(256, dtype=np.uint8)[None]),
    ]
    offsets = np.cumsum([0, *n_bins])
    widths = [1] * 7 + [2, 3, 4, 255, 300]
    leaf_assignments = [
        rng.integers(width + 1, size=n_rows, dtype=np.uint16) for width in widths
    ]
    row_stats = rng.integers(-(2**20), 2**20, n_rows) + 1j
    histograms = [np.zeros((width, offsets[-1]), complex) for width in widths]
    accumulate_histograms(histograms, leaf_assignments, row_stats, bundles, offsets)
    assert len(list(teams(histograms, n_rows))) == n_passes
    for histogram, leaf_indices in zip(histograms, leaf_assignments):
        expected = np.zeros((len(histogram) + 1, offsets[-1]), complex)
        for offset, column in zip(offsets, columns):
            np.add.at(expected, (leaf_indices, offset + column.astype(int)), row_stats)
        np.testing.assert_array_equal(histogram, expected[1:])


def test_level_histograms_are_not_cached(spark):
    settings = replace(SMALL_TREE_SETTINGS, max_depth=4)
    matrix = make_regression_data(spark, n_rows=900)
    single_block, multi_block = (
        TrainingData.of(matrix, INPUT_COLUMNS, None, size).with_residuals()
        for size in (900, 300)
    )
    with patch.object(
        RDD, "persist", autospec=True, side_effect=RDD.persist
    ) as persist_spy:
        actual = trees.grow(multi_block, settings, 0)
    assert persist_spy.call_count == 1
    for tree, expected in zip(
        actual.trees, trees.grow(single_block, settings, 0).trees, strict=True
    ):
        assert tree.toDebugString == expected.toDebugString


@pytest.mark.parametrize(("largest", "n_passes"), [(2**28, 1), (2**40, 2)])
def test_sums_and_counts_share_one_pass_only_when_exact(largest, n_passes):
    rng = np.random.default_rng(1)
    bins = (rng.random(4095) < 0.01).astype(np.uint8)
    row_stats = rng.integers(-largest, largest // 4, len(bins)) + 1j
    bundles = [FeatureBundle([0], bins, np.arange(2, dtype=np.uint8)[None])]
    histogram = np.zeros((1, 3), complex)
    with patch.object(np, "bincount", wraps=np.bincount) as bincount_spy:
        accumulate_histograms(
            [histogram], [np.ones_like(bins)], row_stats, bundles, np.array([0, 3])
        )
    assert bincount_spy.call_count == n_passes
    assert histogram[0].tolist() == [
        row_stats[bins == bin_no].sum() for bin_no in range(3)
    ]


def make_synthetic_block(
    block_no: int, n_rows: int, n_train_rows: int, n_values: int
) -> Block:
    """Build a block of three features; the first two use ``n_values`` bins, offset per block."""
    rng = np.random.default_rng(block_no)
    low_cardinality = rng.integers(n_values, size=(2, n_rows)) + 5 * (block_no % 8)
    columns = np.vstack(
        [low_cardinality, rng.integers(80 + block_no, size=n_rows)]
    ).astype(np.uint8)
    draws = rng.integers(2**32, size=n_train_rows, dtype=np.uint32)
    return Block(
        block_no,
        n_train_rows,
        draws,
        blocks._bundle_features(columns),
        rng.normal(size=n_rows),
    )


def test_blocks_with_compatible_bundles_are_aggregated_together():
    shapes = [(20_000, 15_000, 12), (900, 900, 40), (900, 0, 12), (20_000, 20_000, 12)]
    input_blocks = [
        make_synthetic_block(block_no, *shape) for block_no, shape in enumerate(shapes)
    ]
    grower = levels._TreeGrower(
        replace(SMALL_TREE_SETTINGS, max_depth=4), [np.arange(95.0)] * 3
    )
    roots = [levels._GrowingTree.new(round_no) for round_no in range(3)]
    growing_trees = [
        *roots,
        *dict(grower.advance(roots, grower.report(roots, input_blocks))).values(),
    ]
    with patch("slotcast.models.histograms.teams", wraps=teams) as teams_spy:
        combined = list(grower._histograms(growing_trees, input_blocks))
    assert [call.args[1] for call in teams_spy.call_args_list] == [35_000, 900]
    per_block = zip(
        *(grower._histograms(growing_trees, [block]) for block in input_blocks)
    )
    for actual, expected in zip(combined, per_block, strict=True):
        np.testing.assert_array_equal(actual, sum(expected))


def test_task_buffers_a_bounded_number_of_rows(monkeypatch):
    monkeypatch.setattr(levels, "_ROWS_COUNTED_TOGETHER", 2500)
    input_blocks = (
        make_synthetic_block(block_no, 1000, 900, 12) for block_no in range(7)
    )
    groups = [
        [block.number for block in group]
        for group in levels._group_compatible_blocks(input_blocks)
    ]
    assert groups == [[0, 1, 2], [3, 4, 5], [6]]


def test_task_does_not_hold_all_forest_histograms_in_memory():
    n_trees = 40
    n_leaves = 128
    block = make_synthetic_block(0, 500, 500, 40)
    grower = levels._TreeGrower(SMALL_TREE_SETTINGS, [np.arange(95.0)] * 3)
    wide_tree = Tree(np.empty(0, SPLIT_DTYPE), np.zeros(n_leaves))
    growing_trees = [
        levels._GrowingTree(round_no, wide_tree, range(n_leaves))
        for round_no in range(n_trees)
    ]
    tracemalloc.start()
    reports = list(grower.report(growing_trees, [block]))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [round_no for round_no, _ in reports] == list(range(n_trees))
    assert (
        peak_bytes
        < n_trees * np.zeros((n_leaves, grower.starts[-1]), complex).nbytes / 3
    )
