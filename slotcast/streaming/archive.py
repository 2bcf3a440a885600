"""Archiving of stream events in an indexed table, to keep them out of Spark's state store."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame

from slotcast.sources.indexed import IndexedTable


class BatchEvents(NamedTuple):
    """A batch's deduplicated ``new`` events, and all ``archived`` events matching its ids."""

    new: DataFrame
    archived: DataFrame


@contextmanager
def archiving(batch: DataFrame, archive: IndexedTable) -> Iterator[BatchEvents]:
    """Deduplicate a batch against ``archive``, and archive the new events when the block succeeds.

    Rows are compared on the archive's columns, reading only files that may contain the batch's ids.
    The block must publish its output under the batch number. The archive is updated only after
    that, so a replayed batch either sees the same new events or finds all its output published.
    """
    archived_df = archive.lookup(batch)
    scratch = archive.folder.new_child("_new")
    try:
        new_df = scratch.write_table(
            batch.select(*archived_df.columns).subtract(archived_df)
        ).read_table()
        yield BatchEvents(new_df, archived_df)
        if not new_df.isEmpty():
            archive.append(new_df)
            archive.versions.expire()
    finally:
        scratch.discard()
