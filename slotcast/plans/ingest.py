"""Ingest delivered CSV files, routing each line or rejected file to exactly one of three tables.

readings/        valid lines, typed, with their source file and line
quarantine/      invalid lines, with their raw text and the rejection reason as ``status``
refused_files/   files that failed header validation, with the reason
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.frames import union_all, repartition_to_cores
from slotcast.functions.validity import OK
from slotcast.operators.readings import latest_day
from slotcast.session import run_concurrently
from slotcast.sources.deliveries import (
    validate_headers,
    parse_test_files,
    parse_train_files,
)
from slotcast.sources.folders import Folder
from slotcast.sources.tables import TEST_COLUMNS, TRAIN_COLUMNS


@dataclass(frozen=True)
class LoadResult:
    """The output tables of a single load."""

    folder: Folder

    def readings(self) -> DataFrame:
        return (self.folder / "readings").read_table()

    def quarantine(self) -> DataFrame:
        return (self.folder / "quarantine").read_table()

    def refused_files(self) -> DataFrame:
        return (self.folder / "refused_files").read_table()

    def lines(self) -> DataFrame:
        """Return the union of valid and quarantined lines; the latter have null value columns."""
        return union_all([self.readings(), self.quarantine().drop("raw_text")])


def load_train_files(files: DataFrame, folder: Folder) -> LoadResult:
    """Load files of kind 'train' into ``folder``, unless the load is already published."""
    validated_files = _validate_headers(files, "train")
    return _publish_load(
        validated_files, parse_train_files(validated_files), TRAIN_COLUMNS, folder
    )


def load_test_files(files: DataFrame, train: DataFrame, folder: Folder) -> LoadResult:
    """Load files of kind 'test' into ``folder``, unless the load is already published.

    Files without a day column default to the day after the last day in ``train``.
    """
    validated_files = _validate_headers(files, "test")
    return _publish_load(
        validated_files,
        parse_test_files(validated_files, latest_day(train) + 1),
        TEST_COLUMNS,
        folder,
    )


def _validate_headers(files: DataFrame, file_kind: str) -> DataFrame:
    return validate_headers(
        repartition_to_cores(files.filter(F.col("file_kind") == file_kind), "file_id")
    )


def _publish_load(
    validated_files: DataFrame,
    lines: DataFrame,
    value_columns: Collection[str],
    folder: Folder,
) -> LoadResult:
    def write_tables(staging: Folder) -> None:
        is_valid = F.col("status") == OK
        tables = {
            "readings": lines.filter(is_valid).drop("raw_text"),
            "quarantine": lines.filter(~is_valid).drop(*value_columns),
            "refused_files": validated_files.filter("NOT passed").drop(
                "csv_text", "names", "passed"
            ),
        }
        write_tasks = [
            partial((staging / name).write_table, df) for name, df in tables.items()
        ]
        lines.persist()
        try:
            run_concurrently(staging.spark, write_tasks)
        finally:
            lines.unpersist()

    return LoadResult(folder.publish(write_tables))
