"""Training rows, binned once and partitioned across the cluster in blocks of bounded size."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cache, partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.errors import DataCheckError
from slotcast.models.routes import (
    FeatureColumn,
    TreeRouter,
    decode,
    downcast_thresholds,
)
from slotcast.models.tree import Tree
from slotcast.sources.shipping import distribute_library

RESIDUAL_COLUMN = "label"

# Approximate sample size for computing quantile bin edges, twice the size Spark ML uses.
BIN_EDGE_SAMPLE_ROWS = 20_000
MAX_BLOCKS_PER_TASK = 24
_BATCHES_PER_SEND = 16
_MAX_BUNDLE_CODES = 256
_BUNDLE_SAMPLE_ROWS = 2048


@dataclass(frozen=True)
class FeatureBundle:
    """Features with few enough distinct bin combinations to be dictionary-encoded together.

    Each row has one code, and ``bins`` maps it to each feature's bin. A histogram of the codes
    therefore yields the histograms of all the features.
    """

    features: list[int]
    codes: np.ndarray
    bins: np.ndarray

    def including(
        self, feature: int, column: np.ndarray, n_bins: int
    ) -> FeatureBundle | None:
        """Return a bundle with ``feature`` added, or None if it would need too many codes."""
        for n_rows in (_BUNDLE_SAMPLE_ROWS, len(column)):
            pairs = self.codes[:n_rows].astype(np.intp) * n_bins + column[:n_rows]
            is_present = np.bincount(pairs) > 0
            if np.count_nonzero(is_present) > _MAX_BUNDLE_CODES:
                return None
        old_codes, feature_bins = np.divmod(np.flatnonzero(is_present), n_bins)
        codes = (np.cumsum(is_present) - 1).astype(np.uint8).take(pairs)
        bins = np.vstack([self.bins[:, old_codes], feature_bins]).astype(column.dtype)
        return FeatureBundle([*self.features, feature], codes, bins)

    @classmethod
    def joined(
        cls, parts: Sequence[FeatureBundle], lengths: Sequence[int]
    ) -> FeatureBundle:
        """Concatenate the first ``lengths`` rows of bundles that have the same features."""
        features = parts[0].features
        codes = [part.codes[:n] for part, n in zip(parts, lengths)]
        if len(features) == 1:
            bins = max((part.bins for part in parts), key=np.size)
            return cls(features, np.concatenate(codes), bins)
        all_bins = np.ascontiguousarray(np.hstack([part.bins for part in parts]).T)
        combinations = all_bins.view(f"V{all_bins[0].nbytes}").ravel()
        _, unique_idx, new_codes = np.unique(
            combinations, return_index=True, return_inverse=True
        )
        end_offsets = np.cumsum([part.bins.shape[1] for part in parts])
        code_maps = np.split(
            new_codes.astype(np.min_scalar_type(len(unique_idx) - 1)), end_offsets[:-1]
        )
        return cls(
            features,
            np.concatenate(list(map(decode, codes, code_maps))),
            all_bins[unique_idx].T,
        )


@dataclass(frozen=True)
class Block:
    """Binned rows: ``n_learned`` training rows followed by the validation rows.

    ``draws`` holds hashes of the training row ids. ``squared_errors`` holds the (training,
    validation) sums of squared errors after each round of the most recent forest.
    """

    number: int
    n_learned: int
    draws: np.ndarray
    bundles: Sequence[FeatureBundle]
    residuals: np.ndarray
    squared_errors: Sequence[tuple[float, float]] = ()

    def columns(self, n_rows: int) -> FeatureColumn:
        """Return a cached accessor that lazily decodes a feature's bins for the first ``n_rows``."""

        @cache
        def get_column(feature: int) -> np.ndarray:
            bundle = next(
                candidate for candidate in self.bundles if feature in candidate.features
            )
            codes = bundle.codes[:n_rows]
            bins = bundle.bins[bundle.features.index(feature)]
            return codes if len(bundle.features) == 1 else decode(codes, bins)

        return get_column

    def after(self, trees: Sequence[Tree], weights: Sequence[float]) -> Block:
        residuals, errors = self.residuals.copy(), []
        train_residuals = residuals[: self.n_learned]
        val_residuals = residuals[self.n_learned :]
        leaf_values = (weight * tree.values for tree, weight in zip(trees, weights))
        for update in TreeRouter(trees, "bin").pick(
            leaf_values, self.columns(len(residuals)), len(residuals)
        ):
            residuals -= update
            errors.append(
                (
                    float(train_residuals @ train_residuals),
                    float(np.square(val_residuals).sum()),
                )
            )
        return replace(self, residuals=residuals, squared_errors=errors)


@dataclass(frozen=True)
class BlockDataset:
    """An RDD of `Block`, with the bin ``edges`` of each feature."""

    spark: SparkSession
    rdd: RDD
    edges: Sequence[np.ndarray]

    @contextmanager
    def cached(self) -> Iterator[BlockDataset]:
        self.rdd.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            yield self
        finally:
            self.rdd.unpersist()

    def after(self, trees: Sequence[Tree], weights: Sequence[float]) -> BlockDataset:
        """Return the dataset with its residuals updated by the weighted ``trees``."""
        return replace(
            self, rdd=self.rdd.map(lambda block: block.after(trees, weights))
        )

    def squared_errors(self) -> list[tuple[float, float]]:
        """Sum the (training, validation) squared errors for each round of the most recent forest."""
        block_errors = self.rdd.map(lambda block: block.squared_errors).collect()
        return [tuple(map(math.fsum, zip(*pairs))) for pairs in zip(*block_errors)]

    def residuals(self) -> DataFrame:
        """Return the serialized residuals per block, from which `BinnedRows.blocks` can resume."""
        rows = self.rdd.map(lambda block: (block.number, block.residuals.tobytes()))
        return self.spark.createDataFrame(rows, "block int, residuals binary")


@dataclass(frozen=True)
class BinnedRows:
    """Blocks keyed by number, built once and reused from shuffle output by every training stage.

    A row's block and its position in that block are determined by ``row_id``, so checkpointed
    residuals stay aligned with their block on any cluster.
    """

    spark: SparkSession
    by_number: RDD
    edges: Sequence[np.ndarray]

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        features: Sequence[str],
        max_bins: int,
        n_blocks: int,
        n_tasks: int,
    ) -> BinnedRows:
        """Bin the rows and distribute the blocks over about ``n_tasks`` partitions.

        ``rows`` must have ``row_id``, ``held_out`` and `RESIDUAL_COLUMN`. Every task sends its own
        histograms, so tasks outnumber cores only when memory requires it.
        """
        distribute_library(rows.sparkSession)
        feature_exprs = [
            f"double({name}) AS _{index}" for index, name in enumerate(features)
        ]
        train_df = rows.filter("NOT held_out")
        sample_df = train_df.filter(
            f"pmod(xxhash64(row_id, 1), {train_df.count()}) < {BIN_EDGE_SAMPLE_ROWS}"
        )
        edges = [
            _compute_bin_edges(column.to_numpy(), max_bins)
            for column in sample_df.selectExpr(*feature_exprs).toArrow()
        ]

        hash_exprs = [
            f"int(pmod(xxhash64(row_id), {n_blocks})) AS block",
            "hash(row_id) AS draw",
        ]
        array_expr = f"{feature_array_sql(rows, features)} AS features"
        keyed_df = rows.selectExpr(
            *hash_exprs, "row_id", "held_out", RESIDUAL_COLUMN, array_expr
        )
        chunks = keyed_df.mapInArrow(
            partial(_binned, edges), "block int, rows binary"
        ).rdd.map(tuple)
        n_cores = max(2, rows.sparkSession.sparkContext.defaultParallelism)
        n_tasks = max(min(n_tasks, n_cores), math.ceil(n_blocks / MAX_BLOCKS_PER_TASK))
        assemble = partial(_assembled, _record_dtype(edges))
        blocks = (
            chunks.partitionBy(n_tasks)
            .groupByKey(n_tasks)
            .map(lambda group: assemble(*group))
        )
        keyed_blocks = blocks.keyBy(lambda block: block.number).partitionBy(n_tasks)
        return cls(rows.sparkSession, keyed_blocks, edges)

    @contextmanager
    def blocks(self, checkpoint_df: DataFrame | None = None) -> Iterator[BlockDataset]:
        """Yield the blocks with residuals from ``checkpoint_df``, or with their initial residuals.

        Checkpointed residuals are shuffled to their blocks. The shuffle files are cleaned up on
        exit, since a long training run would otherwise keep one set on disk per stage.
        """
        if checkpoint_df is None:
            yield BlockDataset(self.spark, self.by_number.values(), self.edges)
            return
        residuals = checkpoint_df.rdd.map(tuple).partitionBy(
            self.by_number.getNumPartitions()
        )
        copartitioned = residuals.union(self.by_number).partitionBy(
            residuals.getNumPartitions()
        )
        yield BlockDataset(
            self.spark, copartitioned.mapPartitions(_with_residuals), self.edges
        )
        residuals.cleanShuffleDependencies()


def float_features_sql(rows: DataFrame, features: Sequence[str]) -> list[str]:
    """Return SQL that casts features to double, leaving float columns as is to halve their size."""
    dtypes = dict(rows.dtypes)
    return [
        name if dtypes.get(name) == "float" else f"double({name})" for name in features
    ]


def feature_array_sql(rows: DataFrame, features: Sequence[str]) -> str:
    """Return SQL that packs the `float_features_sql` expressions into one array.

    Spark processes an array in a loop instead of generating code for each column.
    """
    return f"array({', '.join(float_features_sql(rows, features))})"


def to_feature_matrix(arrays: pa.ListArray, n_features: int) -> np.ndarray:
    """Convert `feature_array_sql` values to a matrix with one row per feature and NaN for nulls."""
    values = arrays.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(arrays), n_features).T.copy()


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return the midpoints between distinct values.

    With more than ``max_bins`` distinct values, keep only those nearest to evenly spaced quantiles.
    """
    distinct, counts = np.unique(values, return_counts=True)
    edges = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= max_bins:
        return edges
    ranks = np.arange(1, max_bins) * len(values) / max_bins
    nearest = np.searchsorted(np.cumsum(counts) - counts / 2, ranks) - 1
    return edges[np.unique(nearest.clip(0, len(edges) - 1))]


def _assign_bins(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return each value's bin index, which is the number of ``edges`` below it.

    With few edges, comparing against all of them is faster than a binary search.
    """
    if len(edges) > np.iinfo(np.uint8).max:
        return np.searchsorted(edges, values)
    is_above_edge = values > downcast_thresholds(edges, values.dtype)[:, None]
    return is_above_edge.view(np.uint8).sum(axis=0, dtype=np.uint8)


def _record_dtype(edges: Sequence[np.ndarray]) -> np.dtype:
    bins_field = ("bins", np.min_scalar_type(max(map(len, edges))), (len(edges),))
    return np.dtype(
        [
            ("row_id", "i8"),
            ("draw", "i4"),
            ("held_out", "?"),
            (RESIDUAL_COLUMN, "f8"),
            bins_field,
        ]
    )


def _binned(
    edges: Sequence[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin and serialize the rows, emitting one chunk per block for each group of batches."""

    def to_records(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        values = to_feature_matrix(batch["features"], len(edges))
        scalar_names = batch.schema.names[:-1]
        columns = {
            name: batch[name].to_numpy(zero_copy_only=False) for name in scalar_names
        }
        if not all(np.isfinite(array).all() for array in (values, *columns.values())):
            raise DataCheckError(
                "every feature and target of a fit must be a finite number"
            )
        records = np.empty(batch.num_rows, _record_dtype(edges))
        for name in records.dtype.names[:-1]:
            records[name] = columns[name]
        for index, feature_edges in enumerate(edges):
            records["bins"][:, index] = _assign_bins(values[index], feature_edges)
        return columns["block"], records

    binned_batches = (to_records(batch) for batch in batches if batch.num_rows)
    while batch_group := list(islice(binned_batches, _BATCHES_PER_SEND)):
        block_ids, records = map(np.concatenate, zip(*batch_group))
        order = np.argsort(block_ids)
        unique_block_ids, offsets = np.unique(block_ids[order], return_index=True)
        chunks = [
            records.take(indices).tobytes() for indices in np.split(order, offsets[1:])
        ]
        yield pa.record_batch({"block": unique_block_ids, "rows": chunks})


def _assembled(record: np.dtype, number: int, pieces: Iterable[bytes]) -> Block:
    """Build a block from its serialized row chunks."""
    rows = np.frombuffer(b"".join(pieces), record)
    rows = rows.take(np.lexsort([rows["row_id"], rows["held_out"]]))
    n_train = np.count_nonzero(~rows["held_out"])
    row_hashes = rows["draw"][:n_train].astype(np.uint32)
    return Block(
        number,
        n_train,
        row_hashes,
        _bundle_features(rows["bins"].T.copy()),
        rows[RESIDUAL_COLUMN].copy(),
    )


def _with_residuals(parts: Iterable[tuple[int, Block | bytes]]) -> Iterator[Block]:
    """Join blocks to their residuals on block number, regardless of which arrives first."""
    blocks, residuals = {}, {}
    for block_id, part in parts:
        (blocks if isinstance(part, Block) else residuals)[block_id] = part
        if block_id in blocks and block_id in residuals:
            yield replace(
                blocks.pop(block_id), residuals=np.frombuffer(residuals.pop(block_id))
            )


def _bundle_features(columns: np.ndarray) -> list[FeatureBundle]:
    bundles = []
    for feature, column in enumerate(columns):
        n_bins = int(column.max()) + 1
        for index, bundle in enumerate(bundles):
            if extended := bundle.including(feature, column, n_bins):
                bundles[index] = extended
                break
        else:
            bundles.append(
                FeatureBundle(
                    [feature], column, np.arange(n_bins).astype(column.dtype)[None]
                )
            )
    return bundles
