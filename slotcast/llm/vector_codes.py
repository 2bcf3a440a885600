"""Product quantization to one byte per subvector, using exact integer k-means over all vectors.

Vectors are split into subvectors, with one codebook per subspace. Each block of vectors is indexed
once into ball trees (`anchor_trees`), without a shuffle, and the trees are persisted. Each k-means
iteration traverses the trees and shuffles only per-centroid sums. All arithmetic uses integers, so
the result does not depend on partitioning.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from slotcast.errors import DataCheckError
from slotcast.llm.anchor_trees import BallTree
from slotcast.llm.integers import (
    as_matrix,
    is_finite_vector,
    pack_arrays,
    quantize_vector,
    unpack_arrays,
)
from slotcast.llm.rows import unwrap_rows, wrap
from slotcast.llm.tasks import (
    Columns,
    flatten,
    map_batches,
    unflatten,
    with_computed_columns,
)
from slotcast.session import run_concurrently
from slotcast.sources.folders import Folder
from slotcast.sources.scratch import materialize, create_scratch_folder

MAX_CODEBOOK_ENTRIES = 256
_BLOCKS_PER_FILE = 64


@dataclass(frozen=True)
class QuantizerConfig:
    """Product quantization settings.

    Each component x is quantized to floor(``scale`` * x). ``block_rows`` does not affect results.
    """

    n_parts: int = 4
    n_entries: int = MAX_CODEBOOK_ENTRIES
    rounds: int = 4
    scale: float = 1024
    block_rows: int = 4096

    def __post_init__(self) -> None:
        if not 1 <= self.n_entries <= MAX_CODEBOOK_ENTRIES:
            raise ValueError(
                f"a codebook has 1 to {MAX_CODEBOOK_ENTRIES} entries, not {self.n_entries}"
            )


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids (``entries``) by (subspace, centroid, dimension), scaled by ``scale``."""

    entries: np.ndarray
    scale: float

    def sha256(self) -> str:
        """Hash all centroid components in order. Codes are compatible only if the digests match."""
        serialized = ",".join(map(str, self.entries.ravel().tolist()))
        return hashlib.sha256(serialized.encode()).hexdigest()

    def encode(self, vectors: DataFrame, vector_column: str = "embedding") -> DataFrame:
        """Encode new vectors as `compress` does. They must not exceed the trained dimension."""
        n_parts, n_entries, subvector_dim = self.entries.shape
        if not n_entries:
            raise DataCheckError("these codebooks were learned from no vectors")
        config = QuantizerConfig(n_parts, scale=self.scale)
        return _assign_codes(
            _build_trees(vectors, vector_column, config, subvector_dim), self.entries
        )

    def decode(
        self, encoded_df: DataFrame, vector_column: str = "embedding"
    ) -> DataFrame:
        """Add the vector reconstructed from each ``code``, using quantization bin midpoints."""
        centroids = (self.entries + 0.5) / self.scale

        def reconstruct(codes: pa.Array) -> Columns:
            centroid_ids = flatten(codes)[0].reshape(len(codes), len(centroids))
            return [
                list(
                    centroids[np.arange(len(centroids)), centroid_ids].reshape(
                        len(codes), -1
                    )
                )
            ]

        return with_computed_columns(
            encoded_df, F.col("code"), reconstruct, f"{vector_column} array<double>"
        )

    def save(self, folder: Folder) -> None:
        folder.write_json(
            "codebooks.json", {"entries": self.entries.tolist(), "scale": self.scale}
        )

    @classmethod
    def load(cls, folder: Folder) -> Codebooks:
        saved = folder.read_json("codebooks.json")
        return cls(np.atleast_3d(np.array(saved["entries"], np.int64)), saved["scale"])


def compress(
    vectors: DataFrame,
    config: QuantizerConfig = QuantizerConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> tuple[Codebooks, DataFrame]:
    """Train codebooks on all vectors, and replace each vector with its ``code`` and ``error``.

    Centroids are initialized from the ``n_entries`` vectors with the smallest ids, or from all
    vectors if there are fewer. Each iteration sets a centroid to the floored mean of its assigned
    subvectors; centroids of empty clusters are unchanged. ``code`` holds each subvector's nearest
    centroid index, the lowest on a tie, and ``error`` is the sum of the squared distances.

    Rows are dropped if the vector is null or has a null or non-finite component. Null ids sort
    last, and rows are not deduplicated. Short and empty vectors are zero-padded to the maximum
    length, rounded up to a multiple of ``n_parts``. Other columns are preserved, except that any
    existing ``code`` or ``error`` is overwritten. Empty input returns empty codebooks and no rows.
    """
    vector = F.col(vector_column)
    n_parts = config.n_parts
    valid_df = vectors.filter(is_finite_vector(vector))

    def collect_seed_vectors() -> pa.Array:
        keyed_df = valid_df.select(F.col(id_column).alias("id"), vector.alias("vector"))
        sort_keys = [F.asc_nulls_last("id"), "vector"]
        seeds_df = materialize(
            keyed_df.orderBy(*sort_keys).limit(config.n_entries), "first_vectors"
        )
        sorted_df = seeds_df.coalesce(1).sortWithinPartitions(*sort_keys)
        return sorted_df.select(
            quantize_vector(F.col("vector"), config.scale)
        ).toArrow()[0]

    def materialize_trees() -> tuple[DataFrame, int]:
        subvector_dim = math.ceil(
            (valid_df.agg(F.max(F.size(vector))).first()[0] or 1) / n_parts
        )
        blocks_df = _build_trees(vectors, vector_column, config, subvector_dim)
        folder = create_scratch_folder(vectors.sparkSession, "part_trees")
        return (
            folder.write_table(
                blocks_df, maxRecordsPerFile=_BLOCKS_PER_FILE
            ).read_table(),
            subvector_dim,
        )

    seeds, (trees_df, subvector_dim) = run_concurrently(
        vectors.sparkSession, [collect_seed_vectors, materialize_trees]
    )
    centroids = (
        as_matrix(seeds, n_parts * subvector_dim)
        .reshape(-1, n_parts, subvector_dim)
        .swapaxes(0, 1)
    )
    for _ in range(config.rounds):
        centroids = _update_centroids(trees_df, centroids)
    return Codebooks(centroids, config.scale), _assign_codes(trees_df, centroids)


def _build_trees(
    vectors: DataFrame, vector_column: str, config: QuantizerConfig, subvector_dim: int
) -> DataFrame:
    """Return each block's ``rows``, without the vector column, and its per-subspace ``trees``."""
    vector = F.col(vector_column)
    wrapped_df = wrap(
        vectors.filter(is_finite_vector(vector)),
        vector=quantize_vector(vector, config.scale),
    )
    rows_df = wrapped_df.withColumn("row", F.col("row").dropFields(vector_column))

    def build_block_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start in range(0, len(batch), config.block_rows):
                block = batch.slice(start, config.block_rows)
                matrix = as_matrix(block["vector"], config.n_parts * subvector_dim)
                if matrix.shape[1] > config.n_parts * subvector_dim:
                    raise DataCheckError(
                        "a vector is longer than the codebooks' entries together"
                    )
                subspaces = np.hsplit(matrix, config.n_parts)
                trees = [
                    pack_arrays(*BallTree.build(subvectors)) for subvectors in subspaces
                ]
                yield [pa.ListArray.from_arrays([0, len(block)], block["row"]), [trees]]

    schema = StructType().add("rows", ArrayType(rows_df.schema["row"].dataType))
    return map_batches(
        rows_df, build_block_trees, f"{schema.toDDL()}, trees array<binary>"
    )


def _deserialise_trees(packed_trees: pa.ListScalar) -> list[BallTree]:
    return [BallTree(*unpack_arrays(tree)) for tree in packed_trees.as_py()]


def _update_centroids(blocks_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration.

    Each task emits at most one sum per centroid component and one count per centroid.
    """
    shape = (*centroids.shape[:2], centroids.shape[2] + 1)

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = np.zeros(shape, np.int64)
        for packed_trees in (row for batch in batches for row in batch["trees"]):
            totals += list(
                map(BallTree.totals, _deserialise_trees(packed_trees), centroids)
            )
        yield [np.flatnonzero(totals), totals[totals != 0]]

    partial_totals_df = map_batches(
        blocks_df.select("trees"), aggregate_partition, "place bigint, total bigint"
    )
    flat_indices, sums = (
        partial_totals_df.groupBy("place").sum("total").toArrow().columns
    )
    totals = np.zeros(shape, np.int64)
    totals.flat[flat_indices.to_numpy()] = sums.to_numpy()
    counts = totals[..., -1:]
    return np.where(counts > 0, totals[..., :-1] // np.maximum(counts, 1), centroids)


def _assign_codes(blocks_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for rows, packed_trees in zip(batch["rows"], batch["trees"]):
                assignments = list(
                    map(BallTree.assign, _deserialise_trees(packed_trees), centroids)
                )
                centroid_ids, distances = np.stack(assignments, axis=-1)
                offsets = np.arange(len(centroid_ids) + 1) * len(centroids)
                codes = unflatten(centroid_ids.astype(np.uint8).ravel(), offsets)
                yield [rows.values, codes, distances.sum(axis=1)]

    schema = StructType().add("row", blocks_df.schema["rows"].dataType.elementType)
    encoded_df = map_batches(
        blocks_df, encode_blocks, f"{schema.toDDL()}, code binary, error bigint"
    )
    return unwrap_rows(encoded_df, {"code": F.col("code"), "error": F.col("error")})
