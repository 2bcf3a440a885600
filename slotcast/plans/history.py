"""Version history of train readings, with a validity period for each version (SCD Type 2)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.frames import create_small_df
from slotcast.functions.validity import OK, reading_status
from slotcast.operators.windows import with_neighbours
from slotcast.sources.folders import Folder
from slotcast.sources.indexed import IndexedTable
from slotcast.sources.scratch import materialize
from slotcast.sources.tables import TRAIN_COLUMNS, build_schema_ddl

MIN_TRAIN_FILES = 4

# These columns are null for train rows, so they sort before any message.
_VERSION_ORDER = {"valid_from": "timestamp", "message_id": "bigint"}


@dataclass(frozen=True)
class ReadingHistory:
    """An append-only history by ``row_id``: train rows as version 0, then valid feed messages.

    Version numbers and end times are derived from the sort order at read time rather than stored,
    so late-arriving messages never require rewriting existing rows.
    """

    folder: Folder

    @property
    def table(self) -> IndexedTable:
        return IndexedTable(
            self.folder, "row_id", build_schema_ddl(TRAIN_COLUMNS | _VERSION_ORDER)
        )

    def create(self, train: DataFrame) -> ReadingHistory:
        """Initialize the history from ``train`` if it does not already exist."""
        if not self.table.exists():
            null_exprs = (
                f"CAST(NULL AS {data_type}) AS {name}"
                for name, data_type in _VERSION_ORDER.items()
            )
            self.table.append(
                train.selectExpr(*TRAIN_COLUMNS, *null_exprs), MIN_TRAIN_FILES
            )
        return self

    def absorb(self, feed: DataFrame) -> ReadingHistory:
        """Append valid messages not yet stored. Feed batches may overlap and arrive out of order.

        Only files that may contain the messages' row IDs are scanned.
        """
        if not self.table.exists():
            raise FileNotFoundError(
                f"there is no history in {self.folder.path}; call create first"
            )
        valid_df = feed.filter(reading_status() == OK).withColumnRenamed(
            "sent_at", "valid_from"
        )
        messages_df = valid_df.select(*TRAIN_COLUMNS, *_VERSION_ORDER).distinct()
        existing_ids_df = self.table.lookup(valid_df).select("message_id").dropna()
        new_versions_df = materialize(
            messages_df.join(existing_ids_df, "message_id", "left_anti"), "new_versions"
        )
        if not new_versions_df.isEmpty():
            self.table.append(new_versions_df)
        return self

    def read(self) -> DataFrame:
        """Return all versions with their ``version_no``, ``valid_to`` and ``previous_demand``.

        Messages are numbered from 1, even if the reading is not in train. A version is valid until
        the next one was sent; the latest version has a null ``valid_to``.
        """
        return _with_validity_periods(self.table.read())

    def fetch(self, row_ids: Sequence[int]) -> DataFrame:
        """Like `read`, but for a few ``row_ids``, scanning only files that may contain them."""
        ids_df = create_small_df(
            self.folder.spark, [[row_id] for row_id in row_ids], "row_id bigint"
        )
        return _with_validity_periods(self.table.lookup(ids_df))

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return a snapshot of train as of ``timestamp``, for reproducing a past forecast."""
        versions_df = self.table.read().filter(
            F.isnull("valid_from") | (F.col("valid_from") <= timestamp)
        )
        latest_version = F.max_by(
            F.struct(*TRAIN_COLUMNS), F.struct(*_VERSION_ORDER)
        ).alias("reading")
        return versions_df.groupBy("row_id").agg(latest_version).select("reading.*")


def _with_validity_periods(versions_df: DataFrame) -> DataFrame:
    is_message = F.isnotnull("message_id").cast("int")
    value_columns = ["valid_from", "demand"]
    windowed_df = with_neighbours(
        versions_df, ["row_id"], list(_VERSION_ORDER), value_columns, is_message
    )
    return windowed_df.selectExpr(
        *versions_df.columns,
        "int(running_total) AS version_no",
        "following.valid_from AS valid_to",
        "preceding.demand AS previous_demand",
    )
