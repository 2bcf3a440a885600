"""Tests that streaming matches batch results despite out-of-order micro-batches and crashes."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from slotcast.queries import streams_sql
from slotcast.sources import indexed
from slotcast.sources.folders import Folder
from slotcast.sources.tables import read_table, get_table_path
from slotcast.streaming.feed import DistrictHourly
from slotcast.streaming.job import read_stream
from slotcast.streaming.serving import FeatureServing, ModelServing
from slotcast.streaming.statistics import RollingState
from tests import made_up
from tests.compare import assert_same_rows, run_sql
from tests.made_up import FAST_BUDGET, message, reading


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    """Return a job folder whose session uses few partitions, since each commits state stores."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return Folder(session, str(tmp_path / "job"))


@pytest.fixture
def rows_read(monkeypatch) -> list[int]:
    """Record the total row count of the files selected by each archive lookup during the test."""
    counts = []

    def select_files_and_count_rows(ids, files, select_files=indexed.files_holding):
        selected_paths = select_files(ids, files)
        counts.append(sum(files[path].n_rows for path in selected_paths))
        return selected_paths

    monkeypatch.setattr(indexed, "files_holding", select_files_and_count_rows)
    return counts


class StreamSourceFolder:
    """A streaming source directory where each added file becomes one micro-batch."""

    def __init__(self, path: Path, tables: list[str]) -> None:
        self.path = str(path / "inbox")
        self.tables = tables

    def put(self, table: str, arrow_table) -> None:
        table_dir = Path(get_table_path(self.path, table))
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table, table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
        )

    def put_third(self, data_dir: str, split_index: int) -> None:
        for table in self.tables:
            arrow_table = pq.read_table(get_table_path(data_dir, table))
            self.put(
                table,
                arrow_table.take(
                    np.random.default_rng(0).permutation(len(arrow_table))[
                        split_index::3
                    ]
                ),
            )

    def run(self, job):
        paths = {table: get_table_path(self.path, table) for table in self.tables}
        spark = job.folder.spark
        return job.catch_up(
            *(read_stream(spark, path, table, 1) for table, path in paths.items())
        )


def run_with_injected_crash(
    job_factory, source: StreamSourceFolder, data_dir: str, monkeypatch
):
    """Stream the last two thirds of the data, crashing after the first publish and restarting."""

    def publish_then_fail(folder, write_fn, original_publish=Folder.publish):
        original_publish(folder, write_fn)
        raise ConnectionError("the cluster went away")

    source.put_third(data_dir, 1)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="the cluster went away"
    ):
        patch.setattr(Folder, "publish", publish_then_fail)
        source.run(job_factory())
    source.put_third(data_dir, 2)
    return source.run(job_factory())


def test_served_features_use_first_fit(folder, awkward_dir, tmp_path, monkeypatch):
    train = read_table(folder.spark, awkward_dir, "demand_train")
    source = StreamSourceFolder(tmp_path, ["demand_test"])
    source.put_third(awkward_dir, 0)
    with pytest.raises(FileNotFoundError, match="fit first"):
        source.run(FeatureServing(folder))
    source.run(FeatureServing(folder).fit(train))
    FeatureServing(folder).fit(train.filter("day_no = 43"))
    result = run_with_injected_crash(
        lambda: FeatureServing(folder), source, awkward_dir, monkeypatch
    )
    assert_same_rows(result, run_sql(streams_sql.SERVED_FEATURES, awkward_dir))


def test_streaming_scores_match_batch_scores(
    folder, awkward_dir, tmp_path, monkeypatch
):
    train, test = (
        read_table(folder.spark, awkward_dir, f"demand_{split}")
        for split in ("train", "test")
    )
    job = ModelServing(folder).fit(train, budget=FAST_BUDGET, tune_rounds=False)
    source = StreamSourceFolder(tmp_path, ["demand_test"])
    source.put_third(awkward_dir, 0)
    source.run(job)
    result = run_with_injected_crash(
        lambda: ModelServing(folder), source, awkward_dir, monkeypatch
    )
    assert result.dropna().count() == test.count()
    assert_same_rows(result, job.forecaster.score(test))


def test_corrections_lower_maximum_and_remove_empty_hour(folder, tmp_path):
    source = StreamSourceFolder(tmp_path, ["demand_feed"])

    def process_batch(*messages):
        source.put("demand_feed", made_up.arrow("demand_feed", list(messages)))
        hourly_df = source.run(DistrictHourly(folder)).select(
            "day_no", "n_readings", "demand_max"
        )
        return sorted(hourly_df.collect())

    assert process_batch(
        message(1, 10, 1, demand=0.9), message(2, 10, 2, demand=0.2)
    ) == [(48, 2, 0.9)]
    assert process_batch(
        message(3, 20, 1, demand=0.1), message(4, 5, 2, demand=1.0)
    ) == [(48, 2, 0.2)]
    assert process_batch(message(5, 99, 1, demand=7.0)) == [(48, 2, 0.2)]
    assert process_batch(
        message(6, 30, 1, day_no=49), message(7, 30, 2, day_no=49)
    ) == [(49, 2, 0.5)]


def test_rolling_state_resets_on_new_day(folder, tmp_path):
    source = StreamSourceFolder(tmp_path, ["demand_train"])

    def process_batch(*readings):
        source.put("demand_train", made_up.arrow("demand_train", list(readings)))
        state = source.run(RollingState(folder))
        return state.select("day_no", "last_row_id", "roll_mean_4").first()

    assert process_batch(reading(1, demand=1.0)) == (48, 1, 1.0)
    assert process_batch(reading(2, day_no=49, demand=0.5), reading(3, demand=1.0)) == (
        49,
        2,
        0.5,
    )
    assert process_batch(reading(4, day_no=49, time_text="6:00", demand=0.0)) == (
        49,
        2,
        0.25,
    )
