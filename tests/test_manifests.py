"""Tests for tables, model fits, streams and full forecasts on storage without directory renames."""

from __future__ import annotations

from dataclasses import replace
from unittest.mock import patch

import pytest

from slotcast.frames import create_small_df
from slotcast.models import stages, trees
from slotcast.models.boosting import TrainingData
from slotcast.queries import lags, lags_sql, upkeep, upkeep_sql
from slotcast.sources.batches import KeyedTable
from slotcast.sources.folders import PUBLISH_SETTING, Folder
from tests.compare import assert_same_rows, run_sql
from tests.test_boosting import (
    INPUT_COLUMNS,
    SMALL_TREE_SETTINGS,
    make_regression_data,
    collect_scores,
)


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    """Return a new output path in a session that publishes by manifest, as on an object store."""
    session = spark.newSession()
    session.conf.set(PUBLISH_SETTING, "manifest")
    return Folder(session, str(tmp_path / "out"))


def test_manifest_publish_is_atomic_and_does_not_move_data(folder):
    written_folders = []

    def write_output(staging: Folder) -> None:
        written_folders.append(
            staging.write_table(folder.spark.range(len(written_folders) + 1))
        )

    def write_truncated_manifest(
        target, name, content, original_write=Folder.write_bytes
    ):
        original_write(target, name, content[:9])
        if "manifest" in name:
            raise ConnectionError("the cluster went away")

    with patch.object(Folder, "write_bytes", write_truncated_manifest):
        pytest.raises(ConnectionError, folder.publish, write_output)
    assert not folder.exists()
    assert (
        folder.publish(write_output)
        == folder.publish(write_output)
        == folder.content()
        == written_folders[1]
    )
    assert (
        folder.is_file()
        and len(written_folders) == folder.content().read_table().count() == 2
    )


@pytest.mark.parametrize(
    ("scheme", "by_manifest"), [("hdfs", False), ("s3a", True), ("gs", True)]
)
def test_publish_renames_only_on_file_systems_with_atomic_rename(
    spark, tmp_path, scheme, by_manifest
):
    folder = Folder(spark, str(tmp_path / "out"))
    # Only the URI is mocked; the files are still written to local disk.
    with patch.object(Folder, "uri", f"{scheme}://example/out"):
        assert (
            folder.publish(lambda staging: staging.write_json("n", 1)).read_json("n")
            == 1
        )
    assert folder.is_file() == by_manifest


def test_unknown_publish_method_is_rejected_before_writing(folder):
    folder.spark.conf.set(PUBLISH_SETTING, "copy")
    with pytest.raises(ValueError, match="rename or manifest"):
        folder.publish(pytest.fail)


def test_table_supports_mixed_rename_and_manifest_batches(folder):
    table = KeyedTable(folder, ["k"], 2, partition_by=["day"], indexed=True)
    expected = {}
    for batch_no, changes in enumerate(
        [{1: 7, 5: 7, 9: 8}, {5: 8}, {2: 7}, {1: 9}, {}]
    ):
        folder.spark.conf.set(PUBLISH_SETTING, "rename" if batch_no % 2 else "manifest")
        table.upsert(
            create_small_df(folder.spark, changes.items(), "k int, day int"), batch_no
        )
        expected |= changes
        assert sorted(table.read().collect()) == sorted(expected.items())
    keys_df = create_small_df(folder.spark, [[1], [2], [3]], "k int")
    assert sorted(table.lookup(keys_df).collect()) == [(1, 9), (2, 7)]
    assert sorted(table.changes.read().columns) == ["batch_no", "day", "k"]
    assert table.changes.read().count() == 6


def test_fit_resumes_from_manifest_checkpoints(folder, monkeypatch):
    matrix = make_regression_data(folder.spark)
    settings = replace(SMALL_TREE_SETTINGS, max_rounds=6)
    data = TrainingData.of(matrix, INPUT_COLUMNS)
    baseline = stages.fit(data, settings)
    monkeypatch.setattr(stages, "FORESTS_PER_STAGE", 1)
    stages.fit(data, settings, folder, pause_after=1)
    with patch.object(trees, "grow", wraps=trees.grow) as grow_spy:
        assert collect_scores(
            stages.fit(data, settings, folder), matrix
        ) == collect_scores(baseline, matrix)
    assert [call.args[2] for call in grow_spy.call_args_list] == [2, 4]


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(upkeep.lag_backfill, upkeep_sql.RECOMPUTED_LAGS, id="backfill"),
        pytest.param(
            upkeep.encode_refresh, upkeep_sql.REFRESHED_ENCODINGS, id="refresh"
        ),
        pytest.param(lags.lag_repeat_guard, lags_sql.STRICT_LAGS, id="quarantine"),
    ],
)
def test_job_that_writes_tables_matches_reference_sql(folder, awkward_dir, job, sql):
    assert_same_rows(job(folder.spark, awkward_dir), run_sql(sql, awkward_dir))
