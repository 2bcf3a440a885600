"""Bin-pack documents into training sequences, splitting only those longer than one sequence.

Pieces shorter than a sequence are sorted by length and assigned round-robin to pools of bounded
size, so every pool has the same length distribution as the corpus. Each pool is packed by an
island-model grouping genetic algorithm, with islands evolving in separate tasks. Between epochs, a
shuffle migrates each island's best packing to the next island in a ring topology.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotcast.llm.genetic import Island
from slotcast.llm.rows import unwrap_rows, with_global_rank, wrap
from slotcast.llm.tasks import (
    Columns,
    map_batches,
    map_groups,
    sizes_to_offsets,
    positions_in_groups,
    split_text_batches,
    unflatten,
    to_utf8_bytes,
)
from slotcast.llm.tokens import Tokenizer
from slotcast.sources.scratch import materialize

_ISLAND_SCHEMA = (
    "pool bigint, island int, migrant boolean, items array<bigint>, lengths array<int>, "
    "packings array<int>, n_bins bigint, evenness double"
)


@dataclass(frozen=True)
class SearchConfig:
    """Search budget for each pool. ``births`` is the number of offspring per island per epoch."""

    pool_pieces: int = 4096
    islands: int = 3
    population: int = 4
    epochs: int = 3
    births: int = 16
    seed: int = 0


def split_into_pieces(
    documents: DataFrame, tokenizer: Tokenizer, capacity: int
) -> DataFrame:
    """Tokenize each ``text`` and return ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    A document longer than ``capacity`` tokens, including its end token, is split into pieces of
    exactly ``capacity`` tokens, except that the first may be shorter. A null or empty text yields
    one piece containing only the end token. Rows are split independently, regardless of ``doc_id``,
    and other columns are ignored.
    """

    def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            ids, offsets = tokenizer.encode(batch["text"])
            n_full, remainder = np.divmod(np.diff(offsets) - 1, capacity)
            doc_idx, piece_idx = positions_in_groups(n_full + 1)
            lengths = np.where(piece_idx == 0, remainder[doc_idx] + 1, capacity)
            piece_offsets = sizes_to_offsets(lengths)
            starts = piece_offsets[:-1] - offsets[doc_idx]
            yield [
                batch["doc_id"].take(doc_idx),
                piece_idx,
                starts,
                lengths,
                unflatten(ids, piece_offsets),
            ]

    texts_df = documents.select(
        F.col("doc_id").cast("bigint"), to_utf8_bytes("text").alias("text")
    )
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(texts_df, tokenize_and_split, schema)


def pack_pieces(
    pieces: DataFrame, capacity: int, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of `split_into_pieces`.

    The pieces in a sequence are contiguous from offset 0. No sequence exceeds ``capacity``, and no
    pool uses more sequences than best-fit decreasing would. Pieces of equal length are assigned to
    pools in ``doc_id`` order, and duplicate rows are all packed. The job fails if a length is null
    or outside 1 to ``capacity``. Other columns pass through, existing columns with the same names
    are replaced, and empty input produces empty output.
    """
    validated_length = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(F.raise_error(f"the length of a piece must be from 1 to {capacity}"))
    indexed_df = wrap(
        pieces,
        item=F.monotonically_increasing_id(),
        length=validated_length.cast("int"),
    )
    materialized_df = materialize(indexed_df, "pieces")
    short_pieces = materialized_df.filter(F.col("length") < capacity).select(
        "item", "length", "row.doc_id"
    )

    islands = _init_islands(short_pieces, config)
    for epoch in range(config.epochs):
        islands = _evolve_islands(islands, capacity, config, epoch)
    placed_df = materialized_df.join(_select_best_placements(islands), "item", "left")
    columns = {
        "sequence_id": F.coalesce("first_item", "item"),
        "offset": F.zeroifnull("offset"),
    }
    return unwrap_rows(placed_df, columns)


def sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate pieces by ``sequence_id`` into concatenated ``ids``, ``doc_ids`` and ``lengths``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return packed_df.groupBy("sequence_id").agg(
        F.aggregate(pieces["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
            "ids"
        ),
        pieces["doc_id"].alias("doc_ids"),
        pieces["length"].alias("lengths"),
    )


def _init_islands(short_pieces: DataFrame, config: SearchConfig) -> DataFrame:
    ranked_df = with_global_rank(short_pieces, [F.desc("length"), "doc_id"])
    n_pools = max(1, math.ceil(ranked_df.count() / config.pool_pieces))
    longest_first = F.sort_array(F.collect_list(F.struct("rank", "item", "length")))
    pools = ranked_df.groupBy((F.col("rank") % n_pools).alias("pool")).agg(
        longest_first["item"].alias("items"), longest_first["length"].alias("lengths")
    )
    return pools.withColumn("island", F.explode(F.lit(list(range(config.islands)))))


def _evolve_islands(
    islands: DataFrame, capacity: int, config: SearchConfig, epoch: int
) -> DataFrame:
    """Run one epoch, emitting a population row and a migrant row for each island.

    The migrant row sends the island's best packing to the next island. The random generator is
    seeded by pool, island and epoch, so task retries are deterministic.
    """

    def evolve_island(table: pa.Table) -> Columns:
        pool = table["pool"][0].as_py()
        island_id = table["island"][0].as_py()
        items, lengths = (
            table[name][0].values.to_numpy() for name in ("items", "lengths")
        )
        rng = np.random.default_rng([config.seed, pool, island_id, epoch])
        island = Island(lengths, capacity, rng)
        if epoch:
            flat_packings = (
                table.sort_by("migrant")["packings"].combine_chunks().flatten()
            )
            packings = flat_packings.to_numpy().astype(int).reshape(-1, len(lengths))
        else:
            packings = island.founders(config.population)
        fittest = island.evolve(packings, config.population, config.births)
        cost = island.cost(fittest[0])
        next_island_id = (island_id + 1) % config.islands
        population_row = (
            pool,
            island_id,
            False,
            items,
            lengths,
            np.concatenate(fittest, dtype="i4"),
            *cost,
        )
        migrant_row = (
            pool,
            next_island_id,
            True,
            items,
            lengths,
            fittest[0].astype("i4"),
            *cost,
        )
        return list(zip(population_row, migrant_row))

    return map_groups(islands, ["pool", "island"], evolve_island, _ISLAND_SCHEMA)


def _select_best_placements(islands: DataFrame) -> DataFrame:
    """Return each ``item`` with its ``offset`` and its bin's first item in the pool's best packing."""
    best_packing = F.min(
        F.struct("n_bins", "evenness", "island", "items", "lengths", "packings")
    )
    best_df = islands.filter("migrant").groupBy("pool").agg(best_packing.alias("best"))
    assignments = F.inline(F.arrays_zip("best.items", "best.lengths", "best.packings"))
    bin_window = Window.partitionBy("pool", "bin").orderBy(F.desc("length"), "item")
    return best_df.select("pool", assignments.alias("item", "length", "bin")).select(
        "item",
        F.first("item").over(bin_window).alias("first_item"),
        (F.sum("length").over(bin_window) - F.col("length")).alias("offset"),
    )
