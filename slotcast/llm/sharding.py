"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes on a ring of 64-bit hashes, and a row maps to the first node
clockwise from its key. Rows that overflow a full shard move clockwise to the next node whose shard
has capacity. All rows in the arc before a node follow the same probe sequence, so the assignment
needs only one count per arc, regardless of the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.frames import create_small_df
from slotcast.llm.rows import unwrap_rows, with_global_rank, wrap
from slotcast.llm.tasks import Columns, sizes_to_offsets, with_computed_columns
from slotcast.sources.folders import Folder

VIRTUAL_NODES = 256


class HashRing(NamedTuple):
    """A consistent-hash ring: virtual node ``positions`` and owning ``shards``, in clockwise order."""

    positions: np.ndarray
    shards: list[int]

    @classmethod
    def of(cls, n_shards: int, virtual_nodes: int = VIRTUAL_NODES) -> HashRing:
        """Build a ring with ``virtual_nodes`` nodes per shard.

        A node's position depends only on its shard and index, so adding a shard moves no nodes.
        """
        node_keys = (
            b"%d/%d" % divmod(node, virtual_nodes)
            for node in range(n_shards * virtual_nodes)
        )
        positions = np.fromiter(map(xxhash.xxh64_intdigest, node_keys), np.uint64).view(
            np.int64
        )
        sort_order = np.argsort(positions, kind="stable")
        return cls(positions[sort_order], (sort_order // virtual_nodes).tolist())

    def arcs(self, key_positions: pa.Array) -> Columns:
        """Return the index of the first node at or after each position, wrapping around the ring."""
        return [
            np.searchsorted(self.positions, key_positions.to_numpy()) % len(self.shards)
        ]

    def walk(
        self, loads: Sequence[int], capacities: Sequence[int]
    ) -> Iterator[tuple[int, ...]]:
        """Assign arc ``loads`` to shards, yielding (arc, first rank, end rank, shard, first slot).

        Each shard takes rows from its own arcs first, so overflow never displaces a row from its
        primary shard.
        """
        offsets = sizes_to_offsets(loads).tolist()
        next_rank, end_rank = offsets[:-1], offsets[1:]
        shard_sizes = [0] * len(capacities)
        pending_arcs, step = [arc for arc, load in enumerate(loads) if load], 0
        while pending_arcs:
            for arc in pending_arcs:
                shard = self.shards[(arc + step) % len(self.shards)]
                n_assigned = min(
                    end_rank[arc] - next_rank[arc],
                    capacities[shard] - shard_sizes[shard],
                )
                if n_assigned:
                    yield arc, next_rank[arc], next_rank[
                        arc
                    ] + n_assigned, shard, shard_sizes[shard]
                    next_rank[arc] += n_assigned
                    shard_sizes[shard] += n_assigned
            pending_arcs, step = [
                arc for arc in pending_arcs if next_rank[arc] < end_rank[arc]
            ], step + 1


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key_column: str = "doc_id",
    id_column: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (gapless, zero-based within the shard).

    Without ``slack``, shard row counts differ by at most one. With it, a shard may exceed the mean
    by that fraction, and fewer rows move when a shard is added. Rows with the same key are
    co-located and ordered by id unless their shard reaches capacity. The rest then overflow to the
    next shard on the ring, so the bound holds even for a heavily skewed key.

    Null keys and ids are treated like any other value. Duplicate rows each get their own slot. Text
    is only used if it is the key, and is then hashed in full. Empty input gives empty output.
    Existing columns with the same names are overwritten. The amount of data collected and broadcast
    is bounded by the number of virtual nodes.
    """
    if n_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "n_shards and virtual_nodes must be positive, and slack not negative"
        )
    ring = HashRing.of(n_shards, virtual_nodes)
    keyed_df = wrap(df, position=F.xxhash64(key_column), id=F.col(id_column))
    with_arc_df = with_computed_columns(
        keyed_df, F.col("position"), ring.arcs, "arc int"
    )
    ranked_df = with_global_rank(with_arc_df, ["arc", "position", "id"])

    arc_counts = dict(ranked_df.groupBy("arc").count().collect())
    loads = [arc_counts.get(arc, 0) for arc in range(len(ring.shards))]
    assignments_df = create_small_df(
        df.sparkSession,
        ring.walk(loads, _shard_capacities(sum(loads), n_shards, slack)),
        "run_arc int, first_rank bigint, end_rank bigint, shard int, first_slot bigint",
    )
    join_condition = F.expr("arc = run_arc AND rank >= first_rank AND rank < end_rank")
    shard_columns = {
        "shard": F.col("shard"),
        "slot": F.expr("first_slot + rank - first_rank"),
    }
    return unwrap_rows(
        ranked_df.join(F.broadcast(assignments_df), join_condition), shard_columns
    )


def write_shards(sharded_df: DataFrame, folder: Folder) -> Folder:
    """Write the output of `assign_shards` as a new Parquet table partitioned by shard."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    return folder.write_table(sorted_df, partition_by=["shard"])


def _shard_capacities(n_rows: int, n_shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * n_rows / n_shards)] * n_shards
    base_size, remainder = divmod(n_rows, n_shards)
    return [base_size + (shard < remainder) for shard in range(n_shards)]
