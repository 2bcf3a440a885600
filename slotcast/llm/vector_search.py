"""Exact top-k inner product search over a vector approximation file (VA-file).

The index is a table of blocks, with one column of approximations (a few bits per component) and
one of exact vectors. A search has two phases:

1. Filter: query groups scan shards of the approximations to bound each query's best score in each
   block. The kth highest lower bound is a threshold that the kth result is guaranteed to reach.
2. Refine: each query reads only the blocks whose upper bound reaches its threshold, and scores
   their exact vectors in bound order until the top k are final.

Neither side is collected or broadcast, and exact vectors are shuffled only to tasks that need them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.llm.approximations import (
    NO_SCORE,
    VectorApproximations,
    QueryBatch,
    approximate,
    ranks_at_or_above,
)
from slotcast.llm.integers import (
    as_matrix,
    is_finite_vector,
    pack_arrays,
    quantize_vector,
    unpack_arrays,
)
from slotcast.llm.rows import top_k_per_key
from slotcast.llm.segments import publish_segment, read_blocks, require_no_index
from slotcast.llm.tasks import Columns, map_batches, map_cogroups
from slotcast.operators.lookups import look_up, identity_key_map
from slotcast.sources.folders import Folder
from slotcast.sources.scratch import materialize, create_scratch_folder

# Minimum vector dimension assumed when sizing blocks and query groups.
_MIN_WIDTH = 64
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class TilingConfig:
    """Limits on the work per function call within a task. They never affect results.

    A block holds up to ``block_values`` vector components. Each tile pairs a shard of about
    ``shard_blocks`` blocks with a query group of about ``group_values`` components.
    """

    block_values: int = 2**17
    shard_blocks: int = 128
    group_values: int = 2**20


@dataclass(frozen=True)
class VectorIndex:
    """A persisted vector index that can be reused across searches."""

    folder: Folder
    tiling: TilingConfig = TilingConfig()

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        folder: Folder | None = None,
        scale: float = 256,
        bits: int = 6,
        tiling: TilingConfig = TilingConfig(),
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> VectorIndex:
        """Index vectors quantized to floor(``scale`` * x), approximated with ``bits`` per component.

        Vectors are sorted first, so duplicates fill their own blocks, whose bounds are exact. A
        query then reads only the first few of those blocks, however many duplicates there are.

        Rows with a null id or vector, or a null or non-finite component, are dropped. Rows are not
        deduplicated. Vectors may have any length; missing components are treated as zero. Other
        columns are ignored, and empty input produces an index that returns no results.
        """
        if not 1 <= bits <= 8:
            raise ValueError(f"bits must be between 1 and 8, not {bits}")
        index = cls(
            folder or create_scratch_folder(vectors.sparkSession, "vector_file"), tiling
        )
        require_no_index(index.folder)
        (index.folder / "_format").publish(
            lambda output_dir: output_dir.write_json("format.json", [scale, bits])
        )
        if index._scale_and_bits() != [scale, bits]:
            raise ValueError(
                f"{index.folder.path} was begun with another scale or number of bits"
            )
        return index.add(vectors, 0, id_column, vector_column)

    def add(
        self,
        vectors: DataFrame,
        segment: int,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> VectorIndex:
        """Append a segment, indexed as in `build`, without reading the existing segments.

        Each ``segment`` number is written only once, so retries are idempotent. Every block has its
        own quantization cells, so searches stay exact whatever the range of the new vectors.
        """
        (scale, bits), tiling = self._scale_and_bits(), self.tiling

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                ids = batch["id"].to_numpy()
                matrix = as_matrix(batch["vector"])
                rows_per_block = max(
                    1, tiling.block_values // max(matrix.shape[1], _MIN_WIDTH)
                )
                for indices in np.array_split(
                    np.arange(len(ids)), math.ceil(len(ids) / rows_per_block)
                ):
                    id_order = indices[np.argsort(ids[indices], kind="stable")]
                    yield [
                        [approximate(ids[id_order], matrix[id_order], bits)],
                        [pack_arrays(matrix[id_order])],
                    ]

        quantized_df = _quantize_rows(vectors, scale, id_column, vector_column)
        sorted_df = quantized_df.repartitionByRange(
            "vector", "id"
        ).sortWithinPartitions("vector", "id")
        blocks_df = map_batches(
            sorted_df, build_blocks, "approximations binary, exact binary"
        )
        publish_segment(self.folder, segment, blocks_df, tiling.shard_blocks)
        return self

    def search(
        self,
        queries: DataFrame,
        k: int,
        skip_own: bool = True,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> DataFrame:
        """Return the top ``k`` inner products per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

        Ties are broken by the smaller ``vec_id``. If there are fewer than ``k`` candidates, all are
        returned. ``skip_own`` excludes rows with the query's id. Queries are quantized and filtered
        like the indexed rows, then deduplicated by id, keeping the smallest vector.
        """
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        (scale, _), blocks_df = self._scale_and_bits(), read_blocks(self.folder)
        quantized_df = _quantize_rows(queries, scale, id_column, vector_column)
        deduped_df = quantized_df.groupBy(F.col("id").alias("query_id")).agg(
            F.min("vector").alias("vector")
        )
        queries_df = materialize(deduped_df, "queries")
        n_queries, max_dim = queries_df.agg(
            F.count("*"), F.max(F.size("vector"))
        ).first()
        group_size = max(1, self.tiling.group_values // max(max_dim or 0, _MIN_WIDTH))

        scan = partial(_scan_approximations, k=k, skip_own=skip_own)
        schema = "query_id bigint, block_id bigint, upper bigint, lower bigint, vec_id bigint"
        tiles = self._tiles(queries_df, math.ceil(n_queries / group_size), blocks_df)
        bounds_df = materialize(
            map_cogroups(*tiles, ["group", "shard"], scan, schema), "bounds"
        )

        candidates_df, salted_blocks_df = _salt_hot_blocks(
            _select_candidate_blocks(bounds_df, k), blocks_df, group_size
        )
        refine = partial(_exact_top_k, k=k, skip_own=skip_own)
        schema = "query_id bigint, vec_id bigint, score bigint"
        block_queries_df = candidates_df.join(queries_df, "query_id")
        scores_df = map_cogroups(
            block_queries_df, salted_blocks_df, ["block_id", "copy"], refine, schema
        )
        ranked_df = top_k_per_key(scores_df, "query_id", [F.desc("score"), "vec_id"], k)
        return ranked_df.select("query_id", "rank", "vec_id", "score")

    def _scale_and_bits(self) -> list:
        return (self.folder / "_format").content().read_json("format.json")

    def _tiles(
        self, asked: DataFrame, n_groups: int, blocks_df: DataFrame
    ) -> list[DataFrame]:
        """Replicate queries across shards and approximations across groups for cogrouping."""
        n_shards = max(1, math.ceil(blocks_df.count() / self.tiling.shard_blocks))
        n_groups = max(
            1, n_groups, asked.sparkSession.sparkContext.defaultParallelism // n_shards
        )
        return [
            asked.selectExpr(
                "*",
                f"int(pmod(xxhash64(query_id), {n_groups})) AS group",
                f"explode(sequence(0, {n_shards - 1})) AS shard",
            ),
            blocks_df.selectExpr(
                "block_id",
                "approximations",
                f"explode(sequence(0, {n_groups - 1})) AS group",
                f"int(pmod(xxhash64(block_id), {n_shards})) AS shard",
            ),
        ]


def _quantize_rows(
    df: DataFrame, scale: float, id_column: str, vector_column: str
) -> DataFrame:
    id_ = F.col(id_column)
    vector = F.col(vector_column)
    valid_df = df.filter(id_.isNotNull() & is_finite_vector(vector))
    return valid_df.select(
        id_.cast("bigint").alias("id"), quantize_vector(vector, scale).alias("vector")
    )


def _select_candidate_blocks(bounds_df: DataFrame, k: int) -> DataFrame:
    """Return each query's candidate blocks, with its kth highest lower bound as ``floor``."""
    kth_bound_df = top_k_per_key(
        bounds_df, "query_id", [F.desc("lower"), "vec_id"], k
    ).filter(f"rank = {k}")
    thresholds_df = kth_bound_df.selectExpr(
        "query_id", "lower AS floor", "vec_id AS floor_id"
    )
    meets_threshold = (
        "floor IS NULL OR upper > floor OR upper = floor AND vec_id <= floor_id"
    )
    candidates_df = bounds_df.join(thresholds_df, "query_id", "left").filter(
        meets_threshold
    )
    return candidates_df.selectExpr(
        "query_id", "block_id", f"coalesce(floor, {NO_SCORE}) AS floor"
    )


def _salt_hot_blocks(
    visits: DataFrame, blocks_df: DataFrame, queries_per_salt: int
) -> tuple[DataFrame, DataFrame]:
    """Salt query-block pairs and their blocks, with one ``copy`` per ``queries_per_salt`` queries."""
    visits = materialize(visits, "visits")
    salt_counts_df = visits.groupBy("block_id").agg(
        F.ceil(F.count("*") / queries_per_salt).alias("n_copies")
    )
    pairs_df = look_up(
        visits, salt_counts_df, identity_key_map("block_id"), row_id="query_id"
    )
    candidate_blocks_df = blocks_df.join(salt_counts_df, "block_id")
    return (
        pairs_df.selectExpr("*", "pmod(xxhash64(query_id), n_copies) AS copy"),
        candidate_blocks_df.selectExpr(
            "*", "explode(sequence(0L, n_copies - 1)) AS copy"
        ),
    )


def _split_query_batches(
    rows: pa.Table, skip_own: bool
) -> list[tuple[slice, QueryBatch]]:
    queries = QueryBatch(
        rows["query_id"].to_numpy(), as_matrix(rows["vector"]), skip_own
    )
    slices = (
        slice(start, start + _QUERY_BATCH_SIZE)
        for start in range(0, len(rows), _QUERY_BATCH_SIZE)
    )
    return [(row_slice, queries.take(row_slice)) for row_slice in slices]


def _scan_approximations(
    group: pa.Table, shard: pa.Table, k: int, skip_own: bool
) -> Columns:
    """Compute score bounds per query and block, pruning blocks outranked by k others in the shard."""
    batches = _split_query_batches(group, skip_own)
    bounds = np.empty((3, len(group), len(shard)), np.int64)
    for block_idx, serialized in enumerate(shard["approximations"]):
        block = VectorApproximations.read(serialized.as_py())
        for row_slice, queries in batches:
            bounds[:, row_slice, block_idx] = block.most_promising(queries)
    upper, lower, ids = bounds
    is_candidate = upper > NO_SCORE
    if len(shard) > k:
        kth_idx = np.lexsort((ids, -lower))[:, k - 1 : k]
        is_candidate &= ranks_at_or_above(
            upper, ids, *(np.take_along_axis(x, kth_idx, 1) for x in (lower, ids))
        )
    query_idx, block_idx = np.nonzero(is_candidate)
    return [
        group["query_id"].take(query_idx),
        shard["block_id"].take(block_idx),
        *bounds[:, is_candidate],
    ]


def _exact_top_k(visits: pa.Table, stored: pa.Table, k: int, skip_own: bool) -> Columns:
    """Return one block's top-k vectors for each query, dropping scores below the query's threshold."""
    block = VectorApproximations.read(stored["approximations"][0].as_py())
    (exact_vectors,), thresholds = (
        unpack_arrays(stored["exact"][0].as_py()),
        visits["floor"].to_numpy(),
    )
    batches = _split_query_batches(visits, skip_own)
    results = [
        block.search(queries, thresholds[row_slice], exact_vectors, k)
        for row_slice, queries in batches
    ]
    scores, ids = map(np.concatenate, zip(*results))
    meets_threshold = scores >= np.maximum(thresholds, NO_SCORE + 1)[:, None]
    return [
        visits["query_id"].take(np.nonzero(meets_threshold)[0]),
        ids[meets_threshold],
        scores[meets_threshold],
    ]
