"""Tests for the reading version history and the file index that prunes files on lookup."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from slotcast.frames import create_small_df
from slotcast.plans.history import MIN_TRAIN_FILES, ReadingHistory
from slotcast.queries import upkeep_sql
from slotcast.sources.batches import KeyedTable
from slotcast.sources.file_index import MAX_PUSHDOWN_IDS, files_holding, filter_by_ids
from slotcast.sources.folders import Folder
from slotcast.sources.indexed import IndexedTable
from slotcast.sources.tables import TRAIN_COLUMNS, read_table
from tests import made_up
from tests.compare import (
    assert_same_rows,
    get_executed_plan,
    count_scanned_rows,
    run_sql,
)
from tests.made_up import message, reading


def corrupt_files_without_id(folder: Folder, row_id: int) -> int:
    """Corrupt every non-empty file whose id range excludes ``row_id`` and return the count."""
    files = Path(folder.path).rglob("*.parquet")
    id_columns = {file: pq.ParquetFile(file).read()["row_id"] for file in files}
    ids_by_file = {
        file: ids.to_pylist() for file, ids in id_columns.items() if len(ids)
    }
    files_to_corrupt = [
        file for file, ids in ids_by_file.items() if not min(ids) <= row_id <= max(ids)
    ]
    for file in files_to_corrupt:
        file.write_bytes(b"no longer Parquet")
    return len(files_to_corrupt)


def make_feed_df(spark, *messages):
    return made_up.frame(spark, list(messages), "demand_feed")


def test_file_pruning_matches_brute_force_range_check(spark):
    rng = random.Random(0)
    bounds = [
        -(2**63),
        2**63 - 1,
        -1,
        0,
        *(rng.randrange(-(8**n), 8**n) for n in range(1, 21)),
    ]
    files = {
        str(file_no): (*sorted(rng.choices(bounds, k=2)), 1) for file_no in range(200)
    }
    for ids in (
        [],
        [0],
        [-(2**63), None],
        [2**63 - 1],
        [bounds[9] + 1, bounds[12], bounds[12]],
    ):
        expected = [
            name
            for name, (low, high, _) in files.items()
            if any(key is not None and low <= key <= high for key in ids)
        ]
        keys_df = create_small_df(spark, [[key] for key in ids], "key bigint")
        assert files_holding(keys_df, files) == sorted(expected)


def test_small_parts_are_compacted_without_losing_rows(spark, folder):
    table = IndexedTable(folder, "id", "id bigint", max_parts=2)
    assert table.lookup(spark.range(3)).collect() == []
    table.append(spark.range(1000))
    initial_files = set(table.files())
    table = IndexedTable(folder, "id", "id bigint", max_parts=3)
    for start in range(4):
        table.append(spark.range(start, start + 2))
    table.versions.expire()
    assert len(table.versions.current().parts) == 3 and initial_files < set(
        table.files()
    )
    assert table.read().count() == 1008 and table.lookup(spark.range(2, 3)).count() == 3


def test_keyed_lookup_returns_latest_row_across_compactions(spark, folder):
    table, expected = KeyedTable(folder, ["k"], compact_every=2, indexed=True), {}
    for batch_no, changes in enumerate(
        [{1: "a", 5: "b", 9: "c"}, {5: None}, {2: "d"}, {1: "e"}]
    ):
        table.upsert(
            create_small_df(spark, changes.items(), "k int, v string"), batch_no
        )
        expected |= changes
        actual = table.lookup(
            create_small_df(spark, [[1], [2], [5], [7]], "k int")
        ).collect()
        assert dict(actual) == {
            key: value for key, value in expected.items() if key != 9
        }
    assert (folder / "_compacted").exists()


def test_lookup_scans_no_rows_from_files_that_span_but_lack_the_id(spark, tmp_path):
    table = IndexedTable(Folder(spark.newSession(), str(tmp_path)), "id", "id bigint")
    for remainder in range(3):
        table.append(spark.range(remainder, 400_000, 4))
    hit_df, miss_df = (
        table.lookup(spark.range(key, key + 1)) for key in (200_001, 200_003)
    )
    assert len(hit_df.inputFiles()) == len(miss_df.inputFiles()) == 3
    # A Parquet page has at most 20,000 rows.
    assert count_scanned_rows(miss_df) == 0 < count_scanned_rows(hit_df) <= 20_000
    assert hit_df.collect() == [(200_001,)]


@pytest.mark.parametrize("n_ids", [0, 1, MAX_PUSHDOWN_IDS // 2, MAX_PUSHDOWN_IDS])
def test_filter_by_ids_is_correct_for_small_and_large_id_sets(spark, n_ids):
    ids = [-(2**63), 2**63 - 1, *range(0, 900, 3)]
    rows = [(str(key), key) for key in [*ids, *range(50)]]
    keys_df = create_small_df(
        spark, [[key] for key in [None, *ids[:n_ids]] * 2], "k bigint"
    )
    actual = filter_by_ids(
        create_small_df(spark, rows, "v string, k bigint"), keys_df
    ).collect()
    assert sorted(actual) == sorted(row for row in rows if row[1] in ids[:n_ids])


def test_fetching_and_correcting_one_reading_skips_unrelated_files(spark, folder):
    history = ReadingHistory(folder).create(
        made_up.frame(spark, list(map(reading, range(400))))
    )
    history.absorb(
        make_feed_df(spark, message(1, 20, 123, demand=0.2), message(2, 0, 300))
    )

    assert corrupt_files_without_id(folder, 123) == MIN_TRAIN_FILES - 1
    history.absorb(make_feed_df(spark, message(3, 10, 123, demand=0.1)))
    versions_df = history.fetch([123]).orderBy("version_no")
    seconds = (F.second("valid_from"), F.second("valid_to"))
    assert versions_df.select(
        "version_no", "message_id", *seconds, "previous_demand"
    ).collect() == [
        (0, None, None, 10, None),
        (1, 3, 10, 20, 0.5),
        (2, 1, 20, None, 0.1),
    ]
    assert history.fetch([999]).collect() == []


def test_history_handles_overlapping_late_and_replayed_batches(
    spark, awkward_dir, folder
):
    train_df, feed_df = (
        read_table(spark, awkward_dir, f"demand_{name}") for name in ("train", "feed")
    )
    with pytest.raises(FileNotFoundError, match="create first"):
        ReadingHistory(folder).absorb(feed_df)
    history = ReadingHistory(folder).create(train_df)
    history.absorb(feed_df.filter("hour(sent_at) >= 2")).absorb(
        feed_df.filter("hour(sent_at) <= 2")
    )
    files = history.table.files()
    assert history.create(train_df).absorb(feed_df).table.files() == files

    expected = run_sql(upkeep_sql.READING_VERSIONS, awkward_dir)
    assert_same_rows(history.read().select(*expected.column_names), expected)
    before_feed, after_feed = (
        message(0, second, 0)["sent_at"] for second in (-1, 3 * 3600)
    )
    assert_same_rows(history.as_of(before_feed), train_df)
    merged = run_sql(upkeep_sql.MERGED_TRAIN, awkward_dir).select(list(TRAIN_COLUMNS))
    assert_same_rows(history.as_of(after_feed), merged)


def test_hot_key_versions_are_numbered_in_chunks(large_scale, tmp_path):
    rng = random.Random(0)
    ids = rng.choices([1, 1, 9], k=900)
    feed = [
        message(n, rng.randrange(50), row_id, demand=n / 999)
        for n, row_id in enumerate(ids)
    ]
    train = [reading(1), reading(2)]
    data_dir = made_up.write_tables(tmp_path, demand_train=train, demand_feed=feed)
    history = ReadingHistory(Folder(large_scale, str(tmp_path / "history")))
    history.create(read_table(large_scale, data_dir, "demand_train"))
    actual = history.absorb(read_table(large_scale, data_dir, "demand_feed")).read()
    expected = run_sql(upkeep_sql.READING_VERSIONS, data_dir)
    assert "_chunk" in get_executed_plan(actual)
    assert_same_rows(actual.select(*expected.column_names), expected)
