"""Self-join on hash buckets that compares all pairs in a bucket without materializing them as rows.

To handle skew, a bucket too large for one task is split into chunks, and each pair of chunks forms
a tile that is processed independently. Smaller buckets form a single tile. Each candidate pair is
compared exactly once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.llm.tasks import (
    Columns,
    map_batches,
    positions_in_groups,
    slice_by_size,
    spread,
)
from slotcast.operators.lookups import look_up

CHUNK_ROWS = 1024
_PAIR_BATCH_SIZE = 2**20
_TILE_KEY = ("bucket", "low_chunk", "high_chunk")


class TileBatch(NamedTuple):
    """A batch of complete tiles in ``rows``; each array has one element per tile.

    A tile pairs each row from ``start`` to ``left_stop`` with the later rows from ``right_start``
    to ``stop``. Tiles with no pairs are omitted.
    """

    rows: pa.RecordBatch
    start: np.ndarray
    left_stop: np.ndarray
    right_start: np.ndarray
    stop: np.ndarray

    def each(self) -> Iterator[tuple[slice, int, int]]:
        """Yield each tile's row slice, with ``left_stop`` and ``right_start`` relative to it."""
        row_slices = map(slice, self.start, self.stop)
        return zip(
            row_slices, self.left_stop - self.start, self.right_start - self.start
        )

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the (left, right) row indices of all pairs in all tiles, in bounded batches."""
        tile, left_offset = positions_in_groups(self.left_stop - self.start)
        left = self.start[tile] + left_offset
        first_right = np.maximum(self.right_start[tile], left + 1)
        n_pairs = self.stop[tile] - first_right
        for batch in slice_by_size(n_pairs, _PAIR_BATCH_SIZE):
            left_idx, right_offset = positions_in_groups(n_pairs[batch])
            yield left[batch][left_idx], first_right[batch][left_idx] + right_offset


def compare_in_buckets(
    entries: DataFrame,
    compare: Callable[[TileBatch], Iterable[Columns]],
    schema: str,
    clique: Column | None = None,
) -> DataFrame:
    """Group ``entries`` by ``bucket``, apply ``compare`` to the tiles, and return its output.

    ``node`` must be unique within a bucket. Rows are passed to ``compare`` in a deterministic
    order, so task retries produce the same output. Entries with the same non-null ``clique`` need
    not be compared; such pairs are skipped for the largest clique of an oversized bucket.
    """

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for rows in _align_batches_to_tiles(batches):
            yield from compare(_build_tile_batch(rows))

    tiled_df = _replicate_to_tiles(
        entries, F.lit(None).cast("int") if clique is None else clique
    )
    sorted_df = spread(tiled_df, _TILE_KEY).sortWithinPartitions(
        *_TILE_KEY, "right_only", "node"
    )
    return map_batches(sorted_df, compare_tiles, schema)


def _replicate_to_tiles(entries: DataFrame, clique: Column) -> DataFrame:
    """Assign each entry to a chunk and replicate it to every tile that includes that chunk.

    "Open" chunks are paired with every chunk in the bucket. "Closed" chunks, numbered after them,
    hold the bucket's largest clique and are paired only with open chunks.
    """
    clique_sizes = entries.groupBy("bucket", clique.alias("clique")).agg(
        F.count("*").alias("n")
    )
    largest_clique = F.expr(
        "max(struct(n, clique)) FILTER (WHERE clique IS NOT NULL) AS largest"
    )
    bucket_sizes = clique_sizes.groupBy("bucket").agg(
        F.sum("n").alias("n"), largest_clique
    )
    large_buckets = bucket_sizes.filter(F.col("n") > CHUNK_ROWS).selectExpr(
        "bucket",
        "largest.clique AS closed_clique",
        f"int(ceil((n - zeroifnull(largest.n)) / {CHUNK_ROWS})) AS n_open",
        f"int(ceil(largest.n / {CHUNK_ROWS})) AS n_closed",
    )
    chunk_sql = "if(closed, n_open + pmod(xxhash64(node), n_closed), pmod(xxhash64(node), n_open))"
    return (
        look_up(entries, large_buckets, {"bucket": "bucket"}, "node")
        .fillna({"n_open": 1, "n_closed": 0})
        .filter("n_open > 0")
        .withColumn("closed", clique == F.col("closed_clique"))
        .withColumn("chunk", F.expr(chunk_sql).cast("int"))
        .withColumn(
            "other",
            F.expr("explode(sequence(0, n_open + if(closed, 0, n_closed) - 1))"),
        )
        .select(
            *entries.columns,
            F.least("chunk", "other").alias("low_chunk"),
            F.greatest("chunk", "other").alias("high_chunk"),
            F.expr("chunk > other").alias("right_only"),
        )
    )


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield complete tiles, buffering each batch's last tile since it may continue in the next."""
    buffered = []
    for batch in batches:
        rows = pa.concat_batches([*buffered, batch])
        last_tile_start = _find_tile_starts(rows)[-1]
        if last_tile_start:
            yield rows.slice(0, last_tile_start)
        buffered = [rows.slice(last_tile_start)]
    yield from buffered


def _find_tile_starts(rows: pa.RecordBatch) -> np.ndarray:
    keys = (rows[name].to_numpy() for name in _TILE_KEY)
    key_changed = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(np.concatenate([[True], key_changed]))


def _build_tile_batch(rows: pa.RecordBatch) -> TileBatch:
    start = _find_tile_starts(rows)
    stop = np.append(start[1:], rows.num_rows)
    left_stop = stop - np.add.reduceat(
        np.asarray(rows["right_only"]), start, dtype=np.intp
    )
    is_diagonal = (
        rows["low_chunk"].to_numpy()[start] == rows["high_chunk"].to_numpy()[start]
    )
    right_start = np.where(is_diagonal, start, left_stop)
    has_pair = (left_stop > start) & (stop > right_start) & (stop - start > 1)
    return TileBatch(
        rows, *(bound[has_pair] for bound in (start, left_stop, right_start, stop))
    )
