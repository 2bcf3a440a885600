"""Check approximate and fitted results against exact NumPy computations."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from slotcast.errors import DataCheckError
from slotcast.frames import create_small_df
from slotcast.models.blending import (
    THREE_MODEL_GRID,
    BlendDataset,
    select_best_blend,
    fit_ridge_and_grid,
)
from slotcast.operators.key_reports import estimate_key_counts
from slotcast.operators.key_sets import GEO
from slotcast.operators.order_statistics import group_median_approx
from slotcast.operators.profiles import compute_demand_quantiles
from slotcast.queries import blending, encodings, imputation, profiling
from slotcast.queries.data_sql import with_reading_ctes
from slotcast.queries.encodings_sql import KEY_STATISTICS
from slotcast.queries.imputation_sql import IMPUTED_WITH_FIXED_DEFAULTS
from tests import made_up
from tests.compare import compute_r2, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_readings(data_dir: str, relation: str = "train") -> pd.DataFrame:
    return run_sql(with_reading_ctes(f"SELECT * FROM {relation}"), data_dir).to_pandas()


def is_within_quantiles(
    value: float, values: pd.Series, low: float, high: float
) -> bool:
    sorted_values, n = np.sort(values), len(values)
    low_rank = max(1, math.floor(low * n))
    high_rank = min(n, math.ceil(high * n))
    return sorted_values[low_rank - 1] <= value <= sorted_values[high_rank - 1]


def make_cases(spark, demand: np.ndarray, predictions: np.ndarray) -> BlendDataset:
    schema = "demand double, pred_a double, pred_b double, pred_c double"
    rows = np.column_stack([demand, predictions]).tolist()
    return BlendDataset.of(create_small_df(spark, rows, schema), "abc")


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    groups = load_readings(data_dir).groupby(["q4", "hour"]).demand
    actual = profiling.demand_quantiles_approx(spark, data_dir).collect()
    assert {(row.q4, row.hour): row.n_rows for row in actual} == groups.size().to_dict()
    for row in actual:
        values = groups.get_group((row.q4, row.hour))
        for p, quantile in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            assert is_within_quantiles(quantile, values, p - 0.005, p + 0.005)


def test_approximate_imputation_uses_median_of_correct_group(spark, data_dir):
    key = ["origin", "row_id"]
    imputed = (
        imputation.impute_temperature_approx(spark, data_dir).toPandas().set_index(key)
    )
    exact = run_sql(IMPUTED_WITH_FIXED_DEFAULTS, data_dir).to_pandas().set_index(key)
    assert imputed.temperature_from.sort_index().equals(
        exact.temperature_from.sort_index()
    )

    observed = load_readings(data_dir).dropna(subset="temperature")
    rows = load_readings(data_dir, "readings").join(imputed.add_prefix("new_"), on=key)
    for row in rows.itertuples():
        group = observed
        if row.new_temperature_from == "given":
            assert row.new_temperature == row.temperature
            continue
        if row.new_temperature_from != "global":
            group = group[group.geohash == row.geohash]
        if row.new_temperature_from == "geo_hour":
            group = group[group.hour == row.hour]
        assert is_within_quantiles(row.new_temperature, group.temperature, 0.49, 0.51)


def test_key_counts_are_within_five_percent(spark, data_dir):
    exact = run_sql(KEY_STATISTICS, data_dir).to_pandas().groupby("key_set").n_rows
    actual = encodings.lookup_sizes_approx(spark, data_dir).collect()
    assert {row.key_set: row.n_rows for row in actual} == exact.sum().to_dict()
    for row in actual:
        assert row.n_keys == pytest.approx(exact.size()[row.key_set], rel=0.05, abs=2)
        assert row.rows_per_key == row.n_rows / row.n_keys


def test_sketches_stay_accurate_when_merged_across_partitions(spark):
    n = 400_009
    df = spark.range(0, n, 1, 40).selectExpr(
        "1 AS k", "string(id) AS geohash", f"id * 7919 % {n} / {n} AS demand"
    )
    quantiles = compute_demand_quantiles(df, ["k"]).select("p50", "p90", "p99").first()
    assert list(quantiles) == pytest.approx([0.5, 0.9, 0.99], abs=0.005)
    median = group_median_approx(df, ["k"], "demand").first().median_value
    assert median == pytest.approx(0.5, abs=0.01)
    assert estimate_key_counts(df, [GEO]).first().n_keys == pytest.approx(n, rel=0.05)


def test_joint_effects_match_dense_ridge_regression(spark, data_dir):
    train = load_readings(data_dir)
    target = np.log1p(train.demand.to_numpy())
    factors = {"geo": train.geohash, "slot": train.slot.astype(str)}
    design = pd.concat(
        {name: pd.get_dummies(keys) for name, keys in factors.items()}, axis=1
    )
    x = design.to_numpy(float)
    effects = np.linalg.solve(
        x.T @ x + 15 * np.eye(x.shape[1]), x.T @ (target - target.mean())
    )

    actual = {
        row[:2]: row for row in encodings.cell_slot_effects(spark, data_dir).collect()
    }
    assert {key: row.n_rows for key, row in actual.items()} == design.sum().to_dict()
    fitted = [actual[key].fitted for key in design.columns]
    np.testing.assert_allclose(fitted, target.mean() + effects, atol=1e-10)


@pytest.mark.parametrize(
    "situation", ["all help", "one harms", "two are equal", "one is perfect"]
)
def test_best_convex_blend_is_no_worse_than_fine_grid_search(spark, situation):
    rng = np.random.default_rng(3)
    demand = rng.uniform(0.3, 0.7, 200)
    errors = rng.normal(0, 0.03, (200, 3))
    errors[:, 2] = {
        "all help": errors[:, 2],
        "one harms": 2 * errors[:, 0] + errors[:, 1],
        "two are equal": errors[:, 0],
        "one is perfect": 0,
    }[situation]
    predictions = demand[:, None] + errors

    blend = make_cases(spark, demand, predictions).best_convex()
    weights = np.array(list(blend.weights.values()))
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1, abs=1e-12)
    assert blend.r2 == pytest.approx(
        compute_r2(demand, predictions @ weights), abs=1e-12
    )
    weight_grid = (
        np.array([a, b, 100 - a - b]) / 100 for a in range(101) for b in range(101 - a)
    )
    assert (
        blend.r2
        >= max(compute_r2(demand, predictions @ w) for w in weight_grid) - 1e-12
    )


def test_continuous_weights_are_no_worse_than_grid_weights(spark, data_dir):
    continuous_best = blending.blend_weights_continuous(spark, data_dir).first()
    grid_best = blending.blend_three_grid(spark, data_dir).where("is_best").first()
    assert continuous_best.n_rows == grid_best.n_rows
    assert continuous_best.r2 >= grid_best.r2


def test_ridge_is_selected_only_when_strictly_better(spark):
    demand = np.linspace(0.1, 0.7, 100)
    perfect_preds = np.column_stack([demand] * 3)
    dataset = make_cases(spark, demand, perfect_preds)
    assert fit_ridge_and_grid(dataset)["final"] == select_best_blend(
        dataset.grid(THREE_MODEL_GRID)
    )
    assert fit_ridge_and_grid(dataset)["final"].weights == {
        "a": 0.2,
        "b": 0.45,
        "c": 0.35,
    }
    assert (
        fit_ridge_and_grid(make_cases(spark, demand, perfect_preds + 0.2))[
            "final"
        ].method
        == "ridge"
    )


def test_blending_with_empty_input(spark, tmp_path):
    empty_dir = made_up.write_tables(tmp_path, past_rows=[], past_scores=[])
    assert blending.blend_weights_continuous(spark, empty_dir).first() == (
        0,
        None,
        None,
        None,
        None,
    )
    with pytest.raises(DataCheckError, match="no row"):
        blending.ensemble_submission(spark, empty_dir)
