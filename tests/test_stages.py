"""Tests for the resource usage of multi-stage training on a small synthetic regression dataset."""

from __future__ import annotations

from dataclasses import replace
from unittest.mock import patch

import pytest

from slotcast.models import blocks, stages
from slotcast.models.boosting import TrainingData
from slotcast.models.trees import TreeEnsemble
from tests.test_boosting import INPUT_COLUMNS, SMALL_TREE_SETTINGS, make_regression_data


@pytest.fixture(autouse=True)
def short_stages(monkeypatch):
    monkeypatch.setattr(stages, "FORESTS_PER_STAGE", 1)


def test_blocks_are_built_once_and_reused_across_stages_and_fits(spark, monkeypatch):
    build_count = spark.sparkContext.accumulator(0)
    original_build = blocks._assembled

    def counting_build(*args):
        build_count.add(1)
        return original_build(*args)

    monkeypatch.setattr(blocks, "_assembled", counting_build)
    training_data = TrainingData.of(
        make_regression_data(spark), INPUT_COLUMNS, partition_rows=50
    )
    for min_leaf_rows in (2, 5):
        stages.fit(
            training_data, replace(SMALL_TREE_SETTINGS, min_leaf_rows=min_leaf_rows)
        )
    assert build_count.value == training_data.n_partitions


def test_stages_do_not_leak_shuffles(spark):
    def get_shuffle_ids() -> set[str]:
        tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
        return set(tracker.shuffleStatuses().keys().mkString(",").split(","))

    training_data = TrainingData.of(
        make_regression_data(spark), INPUT_COLUMNS, partition_rows=50
    )
    stages.fit(training_data, SMALL_TREE_SETTINGS)
    baseline_shuffle_ids = get_shuffle_ids()
    stages.fit(training_data, replace(SMALL_TREE_SETTINGS, max_rounds=8))
    assert get_shuffle_ids() <= baseline_shuffle_ids


def test_importances_reuse_recorded_errors_without_rescoring(spark, folder):
    training_data = TrainingData.of(
        make_regression_data(spark),
        INPUT_COLUMNS,
        make_regression_data(spark, 5000),
        partition_rows=100,
    )
    stages.fit(training_data, SMALL_TREE_SETTINGS, folder, pause_after=1)
    booster = stages.fit(training_data, SMALL_TREE_SETTINGS, folder)
    rescored_importances = replace(booster, fit_errors={}).importances(training_data)
    with patch.object(
        TreeEnsemble, "errors", side_effect=AssertionError("the rows were scored again")
    ):
        assert booster.importances(training_data) == pytest.approx(
            rescored_importances, abs=1e-12
        )
