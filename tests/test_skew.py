"""Tests that hot keys are detected and salted without changing results."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from slotcast.frames import add_codegen_barrier
from slotcast.operators.lookups import look_up, identity_key_map
from slotcast.operators.order_statistics import group_median, group_mode
from slotcast.operators.packing import pack, unpack_sql
from slotcast.operators.rolling import ALL_ROLLING, compute_rolling_parts, with_rolling
from slotcast.operators.skew import SALTS_PER_PARTITION, HotKeys, find_hot_keys
from slotcast.operators.windows import with_running_totals
from slotcast.session import get_shuffle_partitions
from tests.compare import assert_same_rows, get_executed_plan

N_ROWS = 30_000
# Dense ids, ids spread across the full bigint range, and dense ids with extreme outliers.
ROW_ID_EXPRESSIONS = [
    "id",
    "xxhash64(id)",
    "if(id < 4, (id - 1) * 4000000000000000000, id)",
]


def make_skewed_readings(session, row_id="id", hot="'hot'"):
    """Create readings where half of the rows share the same geohash and slot."""
    return session.range(N_ROWS).selectExpr(
        f"{row_id} AS row_id",
        f"if(id % 2 = 0, {hot}, string(id % 499)) AS geohash",
        "48L AS day_no",
        "int(if(id % 2 = 0, 30, id % 96)) AS slot",
        "pmod(hash(id), 100003) / 100003 AS demand",
    )


def get_max_partition_fraction(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_find_hot_keys_detects_only_skewed_key(large_scale):
    hot_keys = find_hot_keys(make_skewed_readings(large_scale), ["geohash"])
    total_salts = SALTS_PER_PARTITION * get_shuffle_partitions(large_scale)
    assert list(hot_keys.pieces.values()) == [total_salts // 2]
    assert not find_hot_keys(make_skewed_readings(large_scale), ["row_id"])


@pytest.mark.parametrize("hot", ["'hot'", "'not in the table'", "NULL"])
def test_large_lookup_distributes_hot_key_evenly(large_scale, hot):
    lookup_df = (
        make_skewed_readings(large_scale)
        .groupBy("geohash")
        .agg(F.avg("demand").alias("level"))
    )
    df = make_skewed_readings(large_scale, hot=hot)
    joined = look_up(df, lookup_df, identity_key_map("geohash"))
    expected = df.join(lookup_df, "geohash", "left").select(*joined.columns)
    assert_same_rows(joined, expected)

    large_scale.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert get_max_partition_fraction(df.repartition("geohash")) > 0.5
        assert get_max_partition_fraction(joined) < 0.25
    finally:
        large_scale.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_lookup_is_broadcast_only_within_threshold(spark, large_scale):
    def get_lookup_plan(session):
        lookup_df = make_skewed_readings(session).groupBy("geohash").count()
        return get_executed_plan(
            look_up(
                make_skewed_readings(session), lookup_df, identity_key_map("geohash")
            )
        )

    assert "SortMergeJoin" not in get_lookup_plan(spark)
    assert "SortMergeJoin" in get_lookup_plan(large_scale)


def test_lookup_overwrites_existing_column(spark):
    df = spark.range(2).selectExpr("id AS row_id", "-1L AS level")
    lookup_df = spark.range(1).selectExpr("id AS row_id", "7L AS level")
    result = look_up(df, lookup_df, identity_key_map("row_id"))
    assert result.columns == ["row_id", "level"]
    assert sorted(result.collect()) == [(0, 7), (1, None)]


@pytest.mark.parametrize("row_id", ROW_ID_EXPRESSIONS)
def test_rolling_over_split_group_matches_single_window(large_scale, row_id):
    readings = make_skewed_readings(large_scale, row_id)
    assert len(compute_rolling_parts(readings, ["geohash"], ALL_ROLLING)) == 2
    window = Window.partitionBy("geohash").orderBy("slot", "row_id")
    columns = (feature.over(window).alias(feature.name) for feature in ALL_ROLLING)
    expected = readings.select("row_id", *columns)
    assert_same_rows(with_rolling(readings).select(*expected.columns), expected)


def test_running_totals_over_split_group_match_single_window(large_scale):
    df = make_skewed_readings(large_scale).withColumn(
        "name", F.expr("'same long prefix ' || row_id")
    )
    window = Window.partitionBy("geohash")
    expected = df.withColumns(
        {
            "running_total": F.sum("slot").over(window.orderBy("name")),
            "group_total": F.sum("slot").over(window),
        }
    )
    assert_same_rows(
        with_running_totals(df, ["geohash"], "name", F.col("slot")), expected
    )


def test_medians_of_continuous_values_are_exact(large_scale):
    readings = make_skewed_readings(large_scale)
    expected = readings.toPandas().groupby("geohash").demand.median()
    actual = (
        group_median(readings, ["geohash"], "demand").toPandas().set_index("geohash")
    )
    np.testing.assert_array_equal(actual.median_value.sort_index(), expected)


def test_chunk_search_plan_stays_small_with_a_million_salts(large_scale, monkeypatch):
    def find_hot_keys_with_million_salts(df, keys):
        hot_keys = find_hot_keys(df, keys)
        return HotKeys(dict.fromkeys(hot_keys.pieces, 10**6), hot_keys.piece_rows)

    readings = make_skewed_readings(large_scale)
    expected = group_median(readings, ["geohash"], "demand")
    monkeypatch.setattr(
        "slotcast.operators.windows.find_hot_keys", find_hot_keys_with_million_salts
    )
    medians = group_median(readings, ["geohash"], "demand")
    assert get_executed_plan(medians).count("element_at") < 100
    assert_same_rows(medians, expected)


def test_mode_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    values = "array('y', 'x', 'y', 'x', 'a', NULL, NULL, NULL)"
    df = spark.sql(f"SELECT 1 AS k, explode({values}) AS v")
    assert group_mode(df, ["k"], "v").collect() == [(1, "x", 5)]


def test_unpack_returns_values_only_for_packed_positions(spark):
    df = spark.sql(
        "SELECT 1 AS k, p, p * 10 AS v FROM explode(array(95, 3, 4, 40)) AS t(p)"
    )
    probe_df = pack(df, ["k"], "p", ["v"]).selectExpr(
        "entry", "explode(sequence(-12, 110)) AS p"
    )
    unpacked_df = probe_df.selectExpr("p", f"{unpack_sql('p', 'v')} AS v").dropna()
    assert unpacked_df.collect() == [(3, 30), (4, 40), (40, 400), (95, 950)]


def test_codegen_barrier_preserves_partitioning(spark):
    assert (
        get_max_partition_fraction(add_codegen_barrier(spark.range(0, 500, 1, 5)))
        == 0.2
    )
