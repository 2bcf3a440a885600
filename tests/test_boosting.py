"""Test fitting, early stopping, resuming and saving boosted trees on synthetic regression data."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from slotcast.errors import DataCheckError
from slotcast.models import stages, trees
from slotcast.models.boosting import Booster, TrainingData
from slotcast.models.settings import FOLD_MODELS, HOLDOUT_MODELS, Budget, TreeSettings
from slotcast.models.stopping import PatienceRule, ToleranceRule
from slotcast.session import run_concurrently
from slotcast.sources.folders import Folder
from tests.compare import assert_same_rows

INPUT_COLUMNS = ["signal", "noise", "constant"]
SMALL_TREE_SETTINGS = TreeSettings(
    0.5, share=0.8, min_leaf_rows=2, max_depth=2, max_rounds=4, forest_step=1
)
STUMP_SETTINGS = TreeSettings(
    0.2, share=0.8, min_leaf_rows=2, max_depth=1, patience=4, forest_step=0.6
)


def make_regression_data(spark, start=0, n_rows=200):
    uniform_expr = "pmod(hash(id, {}), 1000) / 1000"
    return spark.range(start, start + n_rows, numPartitions=1).selectExpr(
        "id AS row_id",
        f"{uniform_expr.format(1)} AS signal",
        f"{uniform_expr.format(2)} AS noise",
        "1 AS constant",
        f"signal + {uniform_expr.format(3)} AS target",
    )


def fitted(matrix, settings=SMALL_TREE_SETTINGS, feature_cols=INPUT_COLUMNS):
    return stages.fit(TrainingData.of(matrix, feature_cols), settings)


def rmse(booster, matrix):
    rmse_expr = F.expr("sqrt(avg(pow(log_score - target, 2)))")
    return booster.with_score(matrix).agg(rmse_expr).first()[0]


def collect_scores(booster, matrix) -> list[float]:
    return [
        row.log_score for row in booster.with_score(matrix).orderBy("row_id").collect()
    ]


@pytest.fixture(scope="module")
def valid(spark):
    return make_regression_data(spark, 5000, 1000)


@pytest.fixture(scope="module")
def rows(spark, valid):
    return TrainingData.of(make_regression_data(spark), INPUT_COLUMNS, valid)


@pytest.fixture(scope="module")
def undisturbed(rows):
    return stages.fit(rows, STUMP_SETTINGS)


@pytest.fixture
def grown():
    """Yield a function that lists the starting round of each forest trained during the test."""
    with patch.object(trees, "grow", wraps=trees.grow) as grow_spy:
        yield lambda: [call.args[2] for call in grow_spy.call_args_list]


@pytest.mark.parametrize(
    ("errors", "patience", "best"),
    [([3], 2, 1), ([3, 2, 2, 2], 5, 2), ([3, 2, 4, 1], 2, 4), ([3, 2, 4, 4, 1], 2, 2)],
)
def test_patience_rule_selects_best_round(errors, patience, best):
    assert PatienceRule(patience).kept_rounds(errors) == best


@pytest.mark.parametrize(
    ("errors", "kept"),
    [
        ([3], 1),
        ([3, 4, 1], 1),
        ([6, 4, 3, 1], 2),
        ([9, 6, 4], 3),
        ([0.02, 0.004, 0.0001], 2),
    ],
)
def test_tolerance_rule_keeps_expected_rounds(errors, kept):
    assert ToleranceRule(0.5).kept_rounds(errors) == kept


def test_tolerance_rule_matches_spark_ml_early_stopping(rows):
    vectors_df = rows.with_residuals()
    gbt = GBTRegressor(featuresCol=trees.VECTOR, maxDepth=1, maxIter=9, stepSize=0.25)
    early_stopping_gbt = gbt.copy().setParams(
        validationIndicatorCol="held_out", validationTol=0.02
    )
    full_model = gbt.fit(vectors_df.where("NOT held_out"))
    errors = full_model.evaluateEachIteration(vectors_df.where("held_out"), "squared")
    assert (
        1
        < ToleranceRule(0.02).kept_rounds(errors)
        == early_stopping_gbt.fit(vectors_df).getNumTrees
        < 9
    )


def test_tree_depths_respect_leaf_limits():
    assert [settings.depth for settings in FOLD_MODELS.values()] == [7, 8]
    assert [settings.depth for settings in HOLDOUT_MODELS.values()] == [7, 8, 6]


def test_training_budget_adjusts_settings():
    assert Budget().limit(FOLD_MODELS["a"]) == FOLD_MODELS["a"]
    assert Budget(round_limit=4000).limit(FOLD_MODELS["a"]).max_rounds == 3000
    assert [
        Budget().refit(SMALL_TREE_SETTINGS, best_round).max_rounds
        for best_round in (1, 155, 1000)
    ] == [200, 201, 1300]
    assert [settings.forest_rounds for settings in HOLDOUT_MODELS.values()] == [
        40,
        40,
        20,
    ]
    assert Budget(forest_step=0).limit(FOLD_MODELS["a"]).forest_rounds == 1
    assert Budget(stride=2).limit(SMALL_TREE_SETTINGS).learning_rate == 0.75


@pytest.mark.parametrize("forest_step", [0, 0.75])
def test_each_round_shrinks_explained_residual_by_learning_rate(spark, forest_step):
    matrix = spark.range(100).selectExpr(
        "id AS row_id",
        "id % 2 AS big",
        "id div 2 % 2 AS small",
        "10D * big + 2 * small AS target",
    )
    settings = TreeSettings(
        0.25, 1, 1, max_depth=1, max_rounds=3, forest_step=forest_step
    )
    booster = fitted(matrix, settings, ["big", "small"])
    assert rmse(booster, matrix) == pytest.approx(np.hypot(5 * 0.75**3, 1))


def test_single_round_forests_match_numpy_boosting(spark):
    matrix = make_regression_data(spark).selectExpr(
        "row_id", "floor(10 * signal) AS x", "target"
    )
    x, target = matrix.toPandas()[["x", "target"]].to_numpy().T
    expected = np.full(len(x), target.mean())
    for _ in range(6):
        residuals = target - expected
        stumps = [
            np.where(
                x <= split, residuals[x <= split].mean(), residuals[x > split].mean()
            )
            for split in range(9)
        ]
        expected += 0.3 * min(
            stumps, key=lambda stump: np.sum((residuals - stump) ** 2)
        )
    settings = TreeSettings(0.3, 1, 1, max_depth=1, max_rounds=6, forest_step=0)
    np.testing.assert_allclose(
        collect_scores(fitted(matrix, settings, ["x"]), matrix), expected, atol=1e-5
    )


def test_early_stopping_keeps_best_round(undisturbed, valid, folder):
    booster = undisturbed
    assert booster.stopped_by == "patience" and booster.rounds > STUMP_SETTINGS.patience
    assert len(booster.curve) == booster.rounds + STUMP_SETTINGS.patience
    assert booster.curve[booster.rounds - 1] == min(booster.curve)
    assert rmse(booster, valid) == pytest.approx(min(booster.curve))

    reloaded = Booster.load(folder.publish(booster.save))
    assert (reloaded.ending(), reloaded.curve) == (booster.ending(), booster.curve)
    assert_same_rows(reloaded.with_score(valid), booster.with_score(valid))


def test_fit_resumed_after_repeated_failures_produces_same_model(
    rows, valid, undisturbed, folder, grown, monkeypatch
):
    def raise_connection_error(*args):
        raise ConnectionError("the cluster went away")

    monkeypatch.setattr(stages, "FORESTS_PER_STAGE", 2)
    paused = stages.fit(rows, STUMP_SETTINGS, folder, pause_after=1)
    assert paused.ending() == {"best_round": 6, "rounds_run": 6, "stopped_by": "pause"}
    # Fail the second stage twice: before it writes anything, then just before its last file.
    for patch_target, attribute in [(trees, "join"), (Folder, "write_json")]:
        with patch.object(
            patch_target, attribute, raise_connection_error
        ), pytest.raises(ConnectionError):
            stages.fit(rows, STUMP_SETTINGS, folder)
    resumed = stages.fit(rows, STUMP_SETTINGS, folder)

    assert grown() == [0, 3, 6, 9, 6, 9, *range(6, len(undisturbed.errors), 3)]
    assert (resumed.ending(), resumed.errors) == (
        undisturbed.ending(),
        undisturbed.errors,
    )
    assert collect_scores(resumed, valid) == collect_scores(undisturbed, valid)


def test_stopping_rules_share_checkpoints_and_completed_fit_is_not_retrained(
    rows, valid, undisturbed, folder, grown
):
    tolerance_model = stages.fit(rows, STUMP_SETTINGS, folder, ToleranceRule(0.06))
    assert (
        tolerance_model.stopped_by == "tolerance"
        and 1 < tolerance_model.rounds < undisturbed.rounds
    )
    assert tolerance_model.errors == undisturbed.errors[: tolerance_model.rounds + 1]
    assert grown() == list(range(0, tolerance_model.rounds + 1, 3))
    assert rmse(tolerance_model, valid) == pytest.approx(tolerance_model.curve[-2])
    for _ in range(2):
        assert collect_scores(
            stages.fit(rows, STUMP_SETTINGS, folder), valid
        ) == collect_scores(undisturbed, valid)
        assert grown() == list(range(0, len(undisturbed.errors), 3))
    assert len(list(Path(folder.path).glob("*/residuals-*"))) == 1


def test_checkpoints_are_reused_when_max_rounds_is_raised_or_lowered(
    rows, valid, undisturbed, folder, grown
):
    short_settings, long_settings = (
        replace(STUMP_SETTINGS, max_rounds=n * STUMP_SETTINGS.forest_rounds)
        for n in (2, 1000)
    )
    first_model = stages.fit(rows, short_settings, folder)
    assert (first_model.stopped_by, first_model.errors) == (
        "limit",
        undisturbed.errors[:6],
    )
    assert collect_scores(
        stages.fit(rows, long_settings, folder), valid
    ) == collect_scores(undisturbed, valid)
    rerun_model = stages.fit(rows, short_settings, folder)
    assert (rerun_model.ending(), collect_scores(rerun_model, valid)) == (
        first_model.ending(),
        collect_scores(first_model, valid),
    )
    assert (
        stages.fit(rows, replace(STUMP_SETTINGS, max_rounds=9), folder).errors
        == undisturbed.errors[:9]
    )
    assert grown() == list(range(0, len(undisturbed.errors), 3))


def test_checkpoints_are_not_reused_for_different_data_or_settings(
    spark, folder, grown
):
    matrix = make_regression_data(spark)
    one_round_settings = replace(SMALL_TREE_SETTINGS, max_rounds=1)
    modified_df = matrix.withColumn("target", F.expr("if(row_id = 7, 0.5, target)"))
    for df, seed in [
        (matrix, 1),
        (matrix.repartition(3), 1),
        (modified_df, 1),
        (matrix, 2),
    ]:
        stages.fit(
            TrainingData.of(df, INPUT_COLUMNS),
            replace(one_round_settings, seed=seed),
            folder,
        )
    assert len(grown()) == len(folder.names()) == 3


def test_fit_leaves_no_cached_dataframes(spark, undisturbed):
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_fit_is_independent_of_row_order_and_partitioning(spark):
    matrix = make_regression_data(spark)
    shuffled_df = matrix.repartition(5, "noise").sortWithinPartitions("signal")
    assert_same_rows(
        fitted(shuffled_df).with_score(matrix), fitted(matrix).with_score(matrix)
    )


def test_fit_is_independent_of_parallelism_and_concurrent_fits(spark, monkeypatch):
    matrix = make_regression_data(spark, n_rows=40_000)

    def fit_and_score():
        training_data = TrainingData.of(matrix, INPUT_COLUMNS, partition_rows=10_000)
        assert training_data.with_residuals().rdd.getNumPartitions() == 4
        return collect_scores(
            stages.fit(training_data, SMALL_TREE_SETTINGS), make_regression_data(spark)
        )

    expected = fit_and_score()
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    assert run_concurrently(spark, [fit_and_score, fit_and_score]) == [
        expected,
        expected,
    ]


def test_small_fit_parallelizes_over_trees_and_large_fit_over_rows(spark):
    matrix = make_regression_data(spark, n_rows=20_000)
    datasets = [
        TrainingData.of(matrix, INPUT_COLUMNS, partition_rows=n)
        for n in (20_000, 10_000, 2000)
    ]
    assert [(dataset.n_partitions, dataset.n_groves) for dataset in datasets] == [
        (1, 4),
        (2, 2),
        (10, 1),
    ]
    first, second = (
        collect_scores(
            stages.fit(datasets[0], SMALL_TREE_SETTINGS), make_regression_data(spark)
        )
        for _ in range(2)
    )
    assert first == second


@pytest.mark.parametrize("n_groves", [3, 9])
def test_subforests_merge_into_one_forest_of_distinct_trees(rows, n_groves):
    settings = replace(SMALL_TREE_SETTINGS, learning_rate=0.2, max_rounds=100)
    forest = trees.grow(rows.with_residuals(), settings, 10, n_groves)
    assert forest.treeWeights == pytest.approx([0.2 * 0.8**i for i in range(5)])
    assert len({tree.toDebugString.partition("\n")[2] for tree in forest.trees}) == 5


def test_splits_can_separate_any_two_slots(spark):
    slots_df = spark.range(96 * 3).selectExpr(
        "id AS row_id", "id % 96 AS slot", "1D * slot AS target"
    )
    settings = TreeSettings(1, share=1, min_leaf_rows=1, max_depth=7, max_rounds=1)
    assert rmse(fitted(slots_df, settings, ["slot"]), slots_df) == 0


def test_signal_dominates_feature_importances(spark):
    training_data = TrainingData.of(make_regression_data(spark), INPUT_COLUMNS)
    importances = stages.fit(training_data, SMALL_TREE_SETTINGS).importances(
        training_data
    )
    assert sum(importances.values()) == pytest.approx(1)
    assert importances["signal"] > 0.8 and importances["constant"] == 0


def test_training_data_rejects_empty_splits_and_duplicate_row_ids(spark):
    df = make_regression_data(spark)
    empty_df = make_regression_data(spark, n_rows=0)
    invalid_cases = {
        "to learn": (empty_df, None),
        "to validate": (df, empty_df),
        "of its own": (df, df),
    }
    for message, (train_df, validation_df) in invalid_cases.items():
        with pytest.raises(DataCheckError, match=message):
            TrainingData.of(train_df, INPUT_COLUMNS, validation_df)
