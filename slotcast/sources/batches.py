"""Parquet tables updated in numbered batches, each published atomically and exactly once.

Batch n is published as ``<table>/batch_no=n``. Writing an existing batch number is a no-op, so a
restarted job can safely replay its last step. Published batches are never modified or deleted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.frames import union_all
from slotcast.sources.file_index import files_holding, filter_by_ids, write_indexed
from slotcast.sources.folders import ATTEMPT, BY_MANIFEST, Folder
from slotcast.sources.scratch import materialize

COMPACTION_THRESHOLD = 0.25
_BATCH_DIR_PREFIX = "batch_no="
_INDEX_FILE = "_index.json"


@dataclass(frozen=True)
class BatchTable:
    """Numbered batches, used either as increments of an append-only table or as full snapshots.

    If ``index_by`` names an integer column, every batch records the key range of each of its files.
    """

    folder: Folder
    partition_by: Sequence[str] = ()
    index_by: str | None = None

    def numbers(self) -> list[int]:
        """Return the published batch numbers in ascending order."""
        names = (
            name for name in self.folder.names() if name.startswith(_BATCH_DIR_PREFIX)
        )
        return sorted(int(name.removeprefix(_BATCH_DIR_PREFIX)) for name in names)

    def last_number(self) -> int:
        batch_nos = self.numbers()
        if not batch_nos:
            raise FileNotFoundError(
                f"no batch has been published in {self.folder.path}"
            )
        return batch_nos[-1]

    def part(self, batch_no: int) -> Folder:
        return self.folder / f"{_BATCH_DIR_PREFIX}{batch_no}"

    def files_of(self, batch_no: int) -> Folder:
        """Return the data folder of a batch, whether it was published by rename or by manifest."""
        return self.part(batch_no).content()

    def has(self, batch_no: int) -> bool:
        return self.part(batch_no).exists()

    def append(self, df: DataFrame, batch_no: int) -> DataFrame:
        """Publish a batch unless it already exists, and return the stored batch."""

        def write_staged(staging: Folder) -> None:
            if self.index_by:
                index = write_indexed(df, staging, self.index_by, self.partition_by)
                staging.write_json(_INDEX_FILE, index)
            else:
                staging.write_table(df, self.partition_by)

        return self.part(batch_no).publish(write_staged).read_table()

    def batch(self, batch_no: int) -> DataFrame:
        return self.files_of(batch_no).read_table()

    def latest(self) -> DataFrame:
        return self.batch(self.last_number())

    def read(self, batch_nos: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (all by default) into one DataFrame with a ``batch_no`` column."""
        return self._read_paths(
            [self.files_of(n).path for n in batch_nos or self.numbers()]
        )

    def lookup(self, ids: DataFrame, batch_nos: Sequence[int]) -> DataFrame:
        """Like `read`, but return only the rows matching ``ids``, pruning files by key range."""
        file_ranges = {
            (batch_folder / name).path: key_range
            for batch_folder in map(self.files_of, batch_nos)
            for name, key_range in batch_folder.read_json(_INDEX_FILE).items()
        }
        keys_df = ids.select(self.index_by)
        return filter_by_ids(
            self._read_paths(files_holding(keys_df, file_ranges)), keys_df
        )

    def _read_paths(self, paths: Sequence[str]) -> DataFrame:
        schema_folder = self.files_of(0 if self.has(0) else self.last_number())
        reader = self.folder.spark.read.schema(
            schema_folder.table_schema().add("batch_no", "long")
        )
        renamed_paths = [
            path
            for path in paths
            if path.startswith((self.folder / _BATCH_DIR_PREFIX).path)
        ]
        manifest_paths = sorted(set(paths) - set(renamed_paths))
        dfs = []
        if renamed_paths or not manifest_paths:
            dfs.append(
                reader.option("basePath", self.folder.path).parquet(*renamed_paths)
            )
        if manifest_paths:
            base = self.folder / BY_MANIFEST
            dfs.append(
                reader.option("basePath", base.path)
                .parquet(*manifest_paths)
                .drop(ATTEMPT)
            )
        return union_all(dfs)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, updated by delta batches 0, 1, 2, ...

    An upsert writes only the changed rows, and reads merge the deltas into the latest snapshot.
    Every ``compact_every`` batches a new snapshot is written, but only if the deltas since the last
    one have reached `COMPACTION_THRESHOLD` of its size, so compaction cost also scales with the
    volume of changes. A table with a single integer key can be ``indexed`` to support `lookup`.
    """

    folder: Folder
    keys: Sequence[str]
    compact_every: int = 20
    partition_by: Sequence[str] = ()
    indexed: bool = False

    @property
    def changes(self) -> BatchTable:
        return BatchTable(
            self.folder, self.partition_by, self.keys[0] if self.indexed else None
        )

    @property
    def _compacted(self) -> BatchTable:
        return replace(self.changes, folder=self.folder / "_compacted")

    def upsert(self, changes_df: DataFrame, batch_no: int) -> DataFrame:
        """Upsert a batch with one row per changed key, and return the stored batch."""
        stored_df = self.changes.append(changes_df, batch_no)
        if (
            batch_no
            and batch_no % self.compact_every == 0
            and self._is_worth_compacting(batch_no)
        ):
            self._compacted.append(self.read(through=batch_no), batch_no)
        return stored_df

    def apply(self, changes_df: DataFrame) -> None:
        """Upsert the changes as the next batch. Empty changes are skipped once the table exists."""
        if not self.changes.has(0):
            self.upsert(changes_df, 0)
        elif not (materialized_df := materialize(changes_df, "changes")).isEmpty():
            self.upsert(materialized_df, self.changes.last_number() + 1)

    def read(self, through: int | None = None) -> DataFrame:
        """Return the current rows, or the rows as of batch ``through`` (inclusive)."""
        last_no = self.changes.last_number() if through is None else through
        snapshot_no, snapshot = self._last_copy(last_no)
        base_df = snapshot.read_table()
        if snapshot_no == last_no:
            return base_df

        changes_df = self.changes.read(range(snapshot_no + 1, last_no + 1))
        unchanged_df = base_df.join(changes_df, list(self.keys), "left_anti")
        return unchanged_df.unionByName(self._newest(changes_df)).select(
            *base_df.columns
        )

    def lookup(self, ids: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``ids``, pruning files by key range."""
        last_no = self.changes.last_number()
        snapshot_no, _ = self._last_copy(last_no)
        dfs = [
            self.changes.lookup(
                ids, range(snapshot_no + 1 if snapshot_no else 0, last_no + 1)
            )
        ]
        if snapshot_no:
            dfs.append(self._compacted.lookup(ids, [snapshot_no]))
        return self._newest(union_all(dfs))

    def _newest(self, batches_df: DataFrame) -> DataFrame:
        value_cols = [
            name for name in batches_df.columns if name not in (*self.keys, "batch_no")
        ]
        latest_row = F.max_by(F.struct(*value_cols), "batch_no").alias("row")
        return (
            batches_df.groupBy(*self.keys).agg(latest_row).select(*self.keys, "row.*")
        )

    def _last_copy(self, last_no: int) -> tuple[int, Folder]:
        """Return the number and folder of the latest snapshot as of ``last_no``, or of batch 0."""
        candidates = range(
            last_no - last_no % self.compact_every, 0, -self.compact_every
        )
        snapshot_no = next(filter(self._compacted.has, candidates), 0)
        return snapshot_no, (self._compacted if snapshot_no else self.changes).files_of(
            snapshot_no
        )

    def _is_worth_compacting(self, last_no: int) -> bool:
        snapshot_no, snapshot = self._last_copy(last_no)
        deltas = map(self.changes.files_of, range(snapshot_no + 1, last_no + 1))
        return (
            sum(delta.size_bytes() for delta in deltas)
            >= COMPACTION_THRESHOLD * snapshot.size_bytes()
        )
