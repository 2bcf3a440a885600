"""An append-only table that supports lookups by id without a full scan."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from slotcast.frames import create_small_df
from slotcast.sources.file_index import (
    KeyRange,
    files_holding,
    filter_by_ids,
    write_indexed,
)
from slotcast.sources.folders import Folder
from slotcast.sources.versions import VersionedTable

# Maps each part name to the key ranges of its files.
PartKeyRanges = Mapping[str, Mapping[str, Sequence[int]]]


@dataclass(frozen=True)
class IndexedTable:
    """An append-only table with the given ``schema``, indexed by the integer column ``key``.

    Each append commits a version whose manifest lists the key range of every file, so data and
    index are updated atomically. An id matches about one file per part. When an append would exceed
    ``max_parts``, the smaller half of the parts is compacted into one. This keeps lookups fast
    regardless of the number of appends, and rarely rewrites a large part.
    """

    folder: Folder
    key: str
    schema: str
    max_parts: int = 16

    @property
    def versions(self) -> VersionedTable:
        return VersionedTable(self.folder)

    def exists(self) -> bool:
        return self.versions.current() is not None

    def append(self, rows: DataFrame, min_files: int = 1) -> None:
        parts = dict(self._parts())
        if len(parts) >= self.max_parts:
            row_counts = {
                name: sum(n for *_, n in files.values())
                for name, files in parts.items()
            }
            smallest_parts = sorted(parts, key=row_counts.get)[: len(parts) // 2 + 1]
            files_to_compact = self._files(
                {name: parts.pop(name) for name in smallest_parts}
            )
            parts |= self._write(self._read(files_to_compact))
        self.versions.commit(parts | self._write(rows, min_files))

    def files(self) -> dict[str, KeyRange]:
        """Return the key range of each file in the current version, keyed by path."""
        return self._files(self._parts())

    def read(self) -> DataFrame:
        return self._read(self.files())

    def lookup(self, ids: DataFrame) -> DataFrame:
        """Return all rows matching the key column of ``ids``, pruning files by key range."""
        keys_df = ids.select(self.key).distinct()
        return filter_by_ids(self._read(files_holding(keys_df, self.files())), keys_df)

    def _parts(self) -> PartKeyRanges:
        current = self.versions.current()
        return current.parts if current else {}

    def _files(self, parts: PartKeyRanges) -> dict[str, KeyRange]:
        return {
            (self.folder / part / name).path: KeyRange(*key_range)
            for part, files in parts.items()
            for name, key_range in files.items()
        }

    def _read(self, paths: Iterable[str]) -> DataFrame:
        spark, paths = self.folder.spark, list(paths)
        if not paths:
            return create_small_df(spark, [], self.schema)
        return spark.read.schema(self.schema).parquet(*paths)

    def _write(self, rows: DataFrame, min_files: int = 1) -> PartKeyRanges:
        part = self.versions.new_part()
        return {part.name: write_indexed(rows, part, self.key, min_files=min_files)}
