"""Segmented storage for search index blocks, so that an index can be extended incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.sources.batches import BatchTable
from slotcast.sources.folders import Folder

# monotonically_increasing_id() stores the row index in the lower 33 bits. A task produces far fewer
# than 2**20 blocks, which leaves 13 bits for the segment number.
_BLOCK_BITS = 20
MAX_SEGMENTS = 2**13


def publish_segment(
    index: Folder, segment: int, blocks: DataFrame, blocks_per_file: int
) -> None:
    """Atomically publish ``blocks`` as a segment, unless that segment number already exists."""
    if not 0 <= segment < MAX_SEGMENTS:
        raise ValueError(
            f"segments are numbered from 0 to {MAX_SEGMENTS - 1}, not {segment}"
        )
    block_id = F.monotonically_increasing_id() + (segment << _BLOCK_BITS)
    blocks_with_ids = blocks.withColumn("block_id", block_id)
    partition = BatchTable(index).part(segment)
    partition.publish(
        lambda target: target.write_table(
            blocks_with_ids, maxRecordsPerFile=blocks_per_file
        )
    )


def require_no_index(folder: Folder) -> None:
    if BatchTable(folder).numbers():
        raise FileExistsError(
            f"{folder.path} holds an index already; add a segment to it instead"
        )


def read_blocks(index: Folder) -> DataFrame:
    """Read the blocks of all currently published segments, each with a unique ``block_id``."""
    return BatchTable(index).read().drop("batch_no")
