"""Check that tasks stay small and shuffles stay few as tables grow, using synthetic readings."""

from __future__ import annotations

import re
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from slotcast.operators import encoding, lookups, skew
from slotcast.operators.encoding_audits import compute_demand_correlations
from slotcast.operators.key_sets import GEO, GEO_SLOT, SLOT
from slotcast.operators.key_statistics import compute_key_moment_parts
from slotcast.operators.lags import PreviousDayHistory
from slotcast.operators.profiles import compute_feature_drift
from slotcast.operators.rolling import ALL_ROLLING, compute_rolling_parts, with_rolling
from slotcast.queries import encodings, matrices
from slotcast.sources.tables import read_table
from tests.compare import assert_same_rows, get_executed_plan
from tests.test_skew import N_ROWS, get_max_partition_fraction, make_skewed_readings

TASK_ROWS = 1000


@pytest.fixture
def small_tasks(large_scale, monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", TASK_ROWS)
    return large_scale


def is_replicated_after_all_shuffles(df, column: str) -> bool:
    plan = get_executed_plan(df)
    explode_match = re.search(rf"Generate explode.*\[{column}#\d+\]\n", plan)
    return explode_match.start() < plan.index("Exchange hashpartitioning")


def test_rolling_window_partitions_scale_with_row_count(small_tasks):
    readings_df = make_skewed_readings(small_tasks)
    regular_df, hot_df = compute_rolling_parts(readings_df, ["geohash"], ALL_ROLLING)
    assert regular_df.rdd.getNumPartitions() >= N_ROWS / TASK_ROWS
    with patch.object(skew, "TASK_ROWS", N_ROWS):
        assert_same_rows(
            regular_df.union(hot_df), with_rolling(readings_df, ["geohash"])
        )


def test_cell_statistics_partitions_scale_with_row_count(small_tasks):
    readings_df = make_skewed_readings(small_tasks)
    (cell_stats_df,) = compute_key_moment_parts(
        readings_df, [GEO, GEO_SLOT], ["day_no"]
    )
    assert cell_stats_df.rdd.getNumPartitions() >= N_ROWS / TASK_ROWS
    assert cell_stats_df.agg(F.sum("n_rows")).first()[0] == 2 * N_ROWS


@pytest.mark.parametrize(
    ("hot", "n_by_bytes"), [("'hot'", 1), ("string(id % 499)", 0), ("NULL", 0)]
)
def test_only_hot_cells_are_aggregated_in_partitions_sized_by_bytes(
    small_tasks, hot, n_by_bytes
):
    readings_df = make_skewed_readings(small_tasks, hot=hot).withColumn(
        "own_fold", F.expr("row_id % 3")
    )
    (cell_stats_df,) = compute_key_moment_parts(
        readings_df, [GEO, GEO_SLOT], ["own_fold"]
    )
    plan = get_executed_plan(cell_stats_df)
    assert plan.count("ENSURE_REQUIREMENTS") == n_by_bytes
    assert plan.count("REPARTITION_BY_NUM") == 1 + n_by_bytes
    with patch.object(skew, "TASK_ROWS", N_ROWS):
        assert_same_rows(
            cell_stats_df,
            *compute_key_moment_parts(readings_df, [GEO, GEO_SLOT], ["own_fold"]),
        )


@pytest.mark.parametrize("hot", ["'hot'", "string(id % 499)"])
def test_large_lookup_partitions_scale_with_row_count(small_tasks, hot):
    readings_df = make_skewed_readings(small_tasks, hot=hot)
    lookup_df = readings_df.groupBy("geohash").count()
    joined_df = lookups.look_up(
        readings_df, lookup_df, lookups.identity_key_map("geohash")
    )
    assert get_max_partition_fraction(joined_df) < 3 * TASK_ROWS / N_ROWS
    assert_same_rows(
        joined_df, readings_df.join(lookup_df, "geohash").select(*joined_df.columns)
    )


@pytest.mark.parametrize(("n_days", "by_day"), [(3, False), (20, True)])
def test_lag_join_shuffles_by_day_only_with_many_days(large_scale, n_days, by_day):
    readings_df = make_skewed_readings(large_scale).withColumn(
        "day_no", F.pmod(F.xxhash64("row_id"), n_days)
    )
    lags = PreviousDayHistory.fit(readings_df, rolling=False).lags()
    joined_df = lookups.enrich(readings_df, lags)
    assert (
        bool(
            re.search("Exchange hashpartitioning.*day_no", get_executed_plan(joined_df))
        )
        == by_day
    )
    with patch.object(lookups, "broadcast_limit", return_value=2**30):
        assert_same_rows(joined_df, lookups.enrich(readings_df, lags))


def test_whole_cell_encoding_is_fitted_once_for_all_folds(spark):
    folds_df = make_skewed_readings(spark).withColumns(
        {
            "own_fold": F.pmod(F.hash("geohash"), 5) + 1,
            "road_type": F.lit(""),
            "lanes": F.lit(2.0),
        }
    )
    cell_encoding = encoding.build_fold_encoding(folds_df, 5, whole_cells=True)
    assert (
        cell_encoding.lookups[0].table.count()
        == folds_df.select("geohash").distinct().count()
    )
    df = folds_df.withColumn("fold_no", F.expr("int(row_id % 5 + 1)"))
    expected = lookups.enrich(df, encoding.build_fold_encoding(folds_df, 5))
    assert_same_rows(
        lookups.enrich(df, cell_encoding).select(*expected.columns), expected
    )


def test_in_fold_training_rows_are_replicated_after_all_shuffles(
    large_scale, awkward_dir
):
    encoded_df = encodings.encode_in_fold(large_scale, awkward_dir)
    assert is_replicated_after_all_shuffles(encoded_df, "fold_no")


def test_cell_fold_rows_are_replicated_after_all_shuffles(large_scale, awkward_dir):
    matrix = matrices.features_cell_folds(large_scale, awkward_dir)
    assert is_replicated_after_all_shuffles(matrix, "fold_no")


def test_refit_rows_are_replicated_after_all_shuffles(large_scale, awkward_dir):
    matrix = matrices.features_temporal(large_scale, awkward_dir)
    assert is_replicated_after_all_shuffles(matrix, "usage")


def test_day_fold_rows_are_replicated_after_all_shuffles(large_scale, awkward_dir):
    matrix = matrices.features_day_folds(large_scale, awkward_dir)
    assert is_replicated_after_all_shuffles(matrix, "fold_no")


def test_correlations_aggregate_each_row_once(spark):
    mean_columns = {
        "geo_mean": F.expr("demand + length(geohash)"),
        "slot_mean": F.expr("slot - demand"),
    }
    encoded_df = make_skewed_readings(spark).withColumns(mean_columns)
    report_df = compute_demand_correlations(encoded_df, [GEO, SLOT])
    assert "Expand" not in get_executed_plan(report_df)
    pdf = encoded_df.toPandas()
    expected = {name: pdf.demand.corr(pdf[f"{name}_mean"]) for name in ("geo", "slot")}
    actual = dict(report_df.select("key_set", "overall_corr").collect())
    assert actual == pytest.approx(expected, rel=1e-9)


def test_drift_does_not_group_values_by_feature_name(spark):
    usage_expr = "array('fit', 'refit', 'test')[int(id div 2)] AS usage"
    matrix = spark.range(6).selectExpr(
        usage_expr, "float(id) AS rising", "float(1) AS flat"
    )
    report_df = compute_feature_drift(matrix, ["rising", "flat"])
    assert not re.search(r"keys=\[feature.*partial_avg", get_executed_plan(report_df))
    assert sorted(report_df.collect()) == [
        ("flat", 1, 0, 1, 0, None, False),
        ("rising", 2.5, 0.5, 4.5, 0.5, 4, True),
    ]
