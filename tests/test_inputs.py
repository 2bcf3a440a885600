"""Check that invalid inputs fail the job or are quarantined. All rows are synthetic."""

from __future__ import annotations

import pandas as pd
import pytest

from slotcast.errors import DataCheckError
from slotcast.operators.readings import prepare_readings
from slotcast.plans.features import to_feature_matrix
from slotcast.plans.ingest import load_train_files
from slotcast.sources.deliveries import (
    LARGE_FILE_BYTES,
    validate_headers,
    parse_train_files,
)
from tests import made_up
from tests.made_up import TEST_HEADER, TRAIN_HEADER, reading


@pytest.mark.parametrize("time_text", made_up.INVALID_TIMES)
def test_malformed_time_fails_the_job(spark, time_text):
    with pytest.raises(Exception, match="malformed time"):
        prepare_readings(
            made_up.frame(spark, [reading(1, time_text=time_text)])
        ).collect()


def test_feature_matrix_raises_on_missing_features(spark):
    readings_df = prepare_readings(made_up.frame(spark, [reading(1)]))
    with pytest.raises(DataCheckError, match="features: lag_0$"):
        to_feature_matrix(readings_df, ["row_id"], ["hour", "weather_enc", "lag_0"])


def test_load_accounts_for_every_line_and_file(spark, folder):
    valid_line = "1,u33dc0,48,7:15,,,,,,,0.5"
    invalid_line = "2,u33dc0,48,7:15,,two,,,,,0.5"
    csv_texts = [
        f"{TRAIN_HEADER}\r\n{valid_line}\r\n\r\n{invalid_line}\r\n",
        TEST_HEADER,
    ]
    files = [
        {"file_id": n, "file_kind": "train", "csv_text": text}
        for n, text in enumerate(csv_texts)
    ]
    result = load_train_files(made_up.frame(spark, files, "csv_files"), folder)
    assert result.readings().select("line_no", "row_id", "demand").collect() == [
        (2, 1, 0.5)
    ]
    assert result.quarantine().collect() == [(0, 4, "number", invalid_line)]
    assert result.refused_files().select("file_id", "missing_names").collect() == [
        (1, "demand")
    ]


def test_large_file_is_fully_parsed(spark):
    n_lines = LARGE_FILE_BYTES // 20
    text = "\n".join(
        [TRAIN_HEADER, *(f"{n},u33dc0,48,7:15,,,,,,,0.5" for n in range(n_lines))]
    )
    files = [{"file_id": 1, "file_kind": "train", "csv_text": text}]
    parsed_df = parse_train_files(
        validate_headers(made_up.frame(spark, files, "csv_files"))
    )
    assert (
        parsed_df.where("status = 'ok' AND line_no = row_id + 2").distinct().count()
        == n_lines
    )
