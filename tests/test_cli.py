"""Test the command-line interface."""

from __future__ import annotations

import inspect

import pytest

from slotcast import cli
from slotcast.sources.tables import get_table_path

pytestmark = pytest.mark.usefixtures("spark")


def test_run_writes_result(spark, sample_dir, folder):
    assert (
        cli.main(["run", "target_profile", "--data", sample_dir, "--out", folder.path])
        == 0
    )
    assert spark.read.parquet(folder.path).count() == 3


def test_run_preserves_side_outputs(spark, awkward_dir, folder, capsys):
    command = ["run", "ingest_train_csv", "--data", awkward_dir, "--out", folder.path]
    assert cli.main(command) == 0
    quarantine_df = (
        (folder / "_files/train_load/quarantine").read_table().select("raw_text")
    )
    assert (
        quarantine_df.count()
        == spark.read.parquet(folder.path).filter("status <> 'ok'").count()
        > 0
    )
    assert cli.main(command) == 1 and "exists already" in capsys.readouterr().err


def test_stream_processes_backlog_and_restart_is_idempotent(sample_dir, folder, capsys):
    for _ in range(2):
        assert (
            cli.main(
                ["stream", "score_blend", "--data", sample_dir, "--out", folder.path]
            )
            == 0
        )
        assert "n_models" in capsys.readouterr().out
    assert (folder / "rows").names() == ["_staging", "batch_no=0"]


def test_failed_data_check_returns_nonzero_exit_code(sample_dir, folder, capsys):
    train_path = get_table_path(sample_dir, "demand_train")
    assert (
        cli.main(
            [
                "forecast",
                "--train",
                train_path,
                "--test",
                train_path,
                "--out",
                folder.path,
            ]
        )
        == 1
    )
    assert "test must not have these columns: demand" in capsys.readouterr().err
    assert not folder.exists()
