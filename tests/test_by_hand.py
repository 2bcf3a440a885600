"""Check jobs on tiny synthetic tables against values calculated by hand from the definitions."""

from __future__ import annotations

import math
import random

import pytest

from slotcast.errors import DataCheckError
from slotcast.frames import create_small_df
from slotcast.operators.profiles import compute_feature_drift
from slotcast.operators.readings import prepare_readings
from slotcast.operators.strict_lags import StrictLags
from slotcast.queries import encodings, imputation, ingestion, lags
from tests import made_up
from tests.made_up import NAN, TRAIN_HEADER, reading

# Cells A and B share a five-character geohash prefix. The mean demand is 3.2 / 8 = 0.4.
A = "aaaaa1"
B = "aaaaa2"
C = "ccccc1"
UNSEEN = "zzzzz1"
TRAIN = [
    reading(
        1, A, 47, "8:00", demand=0.1, road_type="Street", temperature=10.0, lanes=1.0
    ),
    reading(
        2, A, 48, "7:00", demand=0.2, road_type="Highway", temperature=1.0, lanes=2.0
    ),
    reading(3, A, 48, "8:00", demand=0.3, temperature=20.0, weather="Rainy"),
    reading(4, A, 48, "8:10", demand=0.7, temperature=NAN),
    reading(5, A, 49, "8:00", demand=0.7),
    reading(6, B, 48, "8:00", demand=0.8, road_type="Street", temperature=30.0),
    reading(7, B, 48, "23:45", demand=0.4),
    reading(8, C, 47, "9:00", demand=0.0),
]
TEST = [
    reading(11, A, 49, "8:05"),
    reading(12, B, 49, "0:15"),
    reading(13, UNSEEN, 49, "8:00"),
    reading(14, UNSEEN, 49, "12:00"),
]
SINGLE_DAY_LAG_COLUMNS = "lag_0 lag_4 lag_8 roll_mean_4"

# Maps each job to the columns to check and their expected values by row_id.
EXPECTED = {
    encodings.encode_plain: (
        "geo_mean geo_std slot_mean geo_slot_mean q5_mean road_lanes_mean",
        {
            1: (0.4, math.sqrt(0.32 / 4), 2.6 / 5, 0.45, 3.2 / 7, 0.1),
            8: (0, 0, 0, 0, 0, None),
            13: (None, None, 2.6 / 5, None, None, None),
        },
    ),
    # Smoothing toward the global mean with a weight of 15 adds 15 * 0.4 = 6 to each sum.
    encodings.encode_smoothed: (
        "geo_mean geo_slot_mean slot_mean weather_slot_mean geo_std",
        {
            11: (8 / 20, 7.8 / 19, 8.6 / 20, 0.4, math.sqrt(0.08)),
            12: (7.2 / 17, 0.4, 0.4, 0.4, math.sqrt(0.08)),
            14: (0.4, 0.4, 0.4, 0.4, 0),
        },
    ),
    encodings.encode_leave_one_out: (
        "geo_mean geo_slot_mean geo_std",
        {1: (7.9 / 19, 7.7 / 18, math.sqrt(0.08)), 7: (6.8 / 16, 0.4, math.sqrt(0.08))},
    ),
    # Day 48 is fold 1, and days 47 and 49 are fold 2.
    encodings.encode_out_of_fold: (
        "fold_no geo_slot_mean slot_mean q5_mean",
        {1: (2, 0.5, 0.6, 0.48), 3: (1, 0.4, 0.4, 0.4), 7: (1, None, None, 0.4)},
    ),
    encodings.encode_past_days: (
        "overall_mean geo_mean",
        {1: (None, None), 3: (0.05, 0.85 / 16), 6: (0.05, 0.05)},
    ),
    imputation.impute_fixed_defaults: (
        "road_type weather temperature",
        {
            4: ("Highway", "Rainy", 15),
            7: ("Street", "Sunny", 30),
            14: ("Residential", "Sunny", 15),
        },
    ),
    imputation.impute_global_defaults: (
        "road_type weather lanes temperature missing_temperature",
        {
            1: ("Street", "Rainy", 1, 10, 0),
            4: ("Highway", "Rainy", 1.5, 15, 1),
            8: ("Street", "Rainy", 1.5, 15, 1),
        },
    ),
    # On day 48, mean demand is 0.4 for cell A, 0.6 for B, 0.6 for the 8:00 slot and 0.48 overall. The
    # rolling means of A's two readings in the 8:00 slot are 0.25 and 0.4.
    lags.lags_reference_day: (
        SINGLE_DAY_LAG_COLUMNS,
        {
            3: (0.5, 0.2, 0.4, 0.325),
            11: (0.5, 0.2, 0.4, 0.325),
            12: (0.6,) * 4,
            13: (0.6,) * 4,
            14: (0.48,) * 4,
        },
    ),
    lags.lags_latest_day: (SINGLE_DAY_LAG_COLUMNS, {3: (0.7,) * 4, 14: (0.7,) * 4}),
    lags.lags_by_row_day: (
        SINGLE_DAY_LAG_COLUMNS,
        {3: (0.1, 0.4, 0.4, 0.1), 11: (0.5, 0.2, 0.4, 0.325), 14: (0.4,) * 4},
    ),
    # Row 12 is two slots after B's reading at 23:45, but offsets do not wrap at midnight.
    lags.lags_previous_day: (
        "lag_0 lag_2 lag_4 lag_copy lag_diff_4",
        {
            3: (0.1, 0.4, 0.4, 0.1, -0.3),
            11: (0.5, 0.4, 0.2, 0.5, 0.3),
            12: (0.6, 0.6, 0.6, None, 0),
            13: (0.52, 0.52, 0.52, None, 0),
            14: (0.4, 0.4, 0.4, None, 0),
        },
    ),
    lags.rolling_stats: (
        "roll_mean_4 roll_std_4 roll_max_8 roll_min_8",
        {
            2: (0.2, 0, 0.2, 0.2),
            4: (0.4, math.sqrt(0.07), 0.7, 0.2),
            5: (0.7, 0, 0.7, 0.7),
        },
    ),
    lags.rolling_previous_day: (
        "roll_mean_4 roll_max_8 roll_min_8 roll_range",
        {11: (0.325, 0.5, 0.2, 0.3), 12: (0, 0, 0, 0)},
    ),
    lags.lag_repeat_guard: (
        "status n_repeated max_matches lag_0 lag_4",
        {
            3: ("ok", 0, 1, 0.1, None),
            11: ("refused", 1, 2, None, None),
            14: ("ok", 0, 0, None, None),
        },
    ),
}


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory) -> str:
    tables = {"demand_train": TRAIN, "demand_test": TEST}
    return made_up.write_tables(tmp_path_factory.mktemp("tiny"), **tables)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_matches_hand_calculated_values(job, spark, tiny_dir):
    columns, expected = EXPECTED[job]
    rows = job(spark, tiny_dir).select("row_id", *columns.split()).collect()
    actual = {row_id: tuple(values) for row_id, *values in rows}
    for row_id, values in expected.items():
        assert actual[row_id] == pytest.approx(values), f"row {row_id}"


def test_in_fold_encoding_excludes_held_out_cell(spark, tiny_dir):
    # Ordered by row count, cells A, B and C go to folds 1, 2 and 3; folds 4 and 5 are empty.
    encoded_df = encodings.encode_in_fold(spark, tiny_dir).filter("row_id = 6")
    actual = dict(encoded_df.select("held_out_fold", "slot_mean").collect())
    assert actual == pytest.approx({1: 0.8, 3: 0.52, 4: 0.52, 5: 0.52})


def test_only_leave_one_out_means_are_anticorrelated_with_demand_within_key(
    spark, tiny_dir
):
    rows = encodings.encoding_leakage_audit(spark, tiny_dir).collect()
    corr_by_scheme = {
        row.scheme: row.within_corr for row in rows if row.key_set == "geo_slot"
    }
    assert len(rows) == 32 and corr_by_scheme["plain"] is None
    assert corr_by_scheme["leave_one_out"] == pytest.approx(-1) and corr_by_scheme[
        "past_days"
    ] == pytest.approx(0.5)


def test_strict_lookup_reports_duplicate_key_only_when_requested(spark):
    strict_lags = StrictLags.fit(prepare_readings(made_up.frame(spark, TRAIN)))
    readings_df = prepare_readings(
        made_up.frame(spark, [*TEST[1:], reading(15, A, 49, "9:00")])
    )
    assert strict_lags.look_up(readings_df.filter("row_id < 15")).count() == 3
    with pytest.raises(DataCheckError, match="geohash 'aaaaa1', day 48, slot 32"):
        strict_lags.look_up(readings_df)


def test_csv_line_status_reports_first_failed_check(spark, tmp_path):
    status_by_line = {
        "1,u33dc0,48,7:15,Street,2,Allowed,Yes,12.5,Sunny,0.5": "ok",
        "1,u33dc0,48,07:15,,,,,,,1": "ok",
        "1,u33dc0,48,7:15,,,,,,": "fields",
        "1.5,,48,noon,,,,,,,2": "number",
        ",u33dc0,48,noon,,,,,,,2": "key",
        "1,u33dc0,48,24:00,,,,,,,2": "time",
        "1,u33dc0,48,7:15,,,,,,,1.01": "demand",
        "1,u33dc0,48,7:15,,,,,,,": "demand",
    }
    csv_file = {
        "file_id": 1,
        "file_kind": "train",
        "csv_text": "\r\n".join([TRAIN_HEADER, *status_by_line]),
    }
    lines_df = ingestion.ingest_train_csv(
        spark, made_up.write_tables(tmp_path, csv_files=[csv_file])
    )
    assert [line.status for line in lines_df.orderBy("line_no").collect()] == list(
        status_by_line.values()
    )


def test_single_day_input_lists_all_offsets_with_zero_coverage(spark, tmp_path):
    data_dir = made_up.write_tables(tmp_path, demand_train=TRAIN[1:4])
    actual = lags.lag_offset_correlation(spark, data_dir).collect()
    assert sorted(actual) == [(offset, 0, None, 0.0) for offset in range(17)]


def test_only_drifted_features_are_flagged(spark):
    rows = [
        ("refit", 0, 0, 5, 5),
        ("refit", 2, 2, 5, 5),
        ("test", 1, 4, 5, 6),
        ("fit", 9, 9, 9, 9),
    ]
    matrix = create_small_df(
        spark, rows, "usage string, steady int, moved int, fixed int, woken int"
    )
    drift_rows = compute_feature_drift(matrix, matrix.columns[1:]).collect()
    assert {row.feature: (row.shift, row.drifted) for row in drift_rows} == {
        "steady": (0, False),
        "moved": (3, True),
        "fixed": (None, False),
        "woken": (None, True),
    }
