"""Grow several trees in parallel, level by level, with one Spark aggregation per level.

Each task sums the residuals of its rows by tree, leaf and bin. These partial histograms are
shuffled by tree, and the receiving task picks that tree's splits. Only the splits are collected to
the driver.
"""

from __future__ import annotations

import gc
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property, partial

import numpy as np
from pyspark import TaskContext

from slotcast.models.blocks import Block, BlockDataset, FeatureBundle
from slotcast.models.histograms import accumulate_histograms, iter_histograms
from slotcast.models.routes import TreeRouter
from slotcast.models.settings import TreeSettings
from slotcast.models.tree import SPLIT_DTYPE, Tree

# Residuals are quantized to this many steps per unit. Their sums are then exact up to about a
# billion rows, so tie-breaking does not depend on the order in which partitions are merged.
_RESIDUAL_QUANTIZATION_STEPS = 2.0**16
# Search for splits in batches of histogram cells small enough to fit in the CPU cache.
_CELL_BATCH_SIZE = 2**15
# Converting per-code sums to a histogram has a fixed cost regardless of row count, so a task
# buffers blocks until it has this many rows.
_ROWS_COUNTED_TOGETHER = 500_000


def grow_trees(rows: BlockDataset, settings: TreeSettings, rounds: range) -> list[Tree]:
    """Grow one tree for each of the ``rounds``, all fitted to the residuals of ``rows``."""
    grower = _TreeGrower(settings, rows.edges)
    states = {round_no: _GrowingTree.new(round_no) for round_no in rounds}
    if rows.rdd.getNumPartitions() == 1:
        return rows.rdd.flatMap(partial(grower.trees_of_only_block, states)).collect()

    n_tasks = min(len(rounds), rows.rdd.getNumPartitions())
    history_rdd = None
    while active := _get_active_trees(states):
        level_rdd = rows.rdd.mapPartitions(partial(grower.report, active)).partitionBy(
            n_tasks
        )
        # All earlier levels combined are no larger than this one. Rereading their shuffle output
        # is cheaper than caching their sums, which needs two more Python workers per task.
        history_rdd = (
            level_rdd
            if history_rdd is None
            else history_rdd.union(level_rdd).partitionBy(n_tasks)
        )
        states.update(
            history_rdd.mapPartitions(partial(grower.advance, active)).collect()
        )
    # Remove shuffle files now; waiting for garbage collection lets them pile up during a long fit.
    history_rdd.cleanShuffleDependencies()
    return [state.tree for state in states.values()]


@dataclass(frozen=True)
class _GrowingTree:
    """Training state of a partially grown tree.

    Of each new pair of leaves, only the one with fewer rows is aggregated (``counted``). The
    histograms of its ``siblings`` are derived by subtraction from the parent histograms. For each
    completed level, ``parents`` holds the histogram indices of the leaves that were split.
    """

    round_no: int
    tree: Tree
    counted: Sequence[int] = ()
    siblings: Sequence[int] = ()
    parents: Sequence[np.ndarray] = ()

    @classmethod
    def new(cls, round_no: int) -> _GrowingTree:
        return cls(round_no, Tree(np.empty(0, SPLIT_DTYPE), np.zeros(1)), counted=[0])

    def places(self) -> np.ndarray:
        """Return each leaf's 1-based index in ``counted``, or 0 if it is not aggregated."""
        indices = np.zeros(len(self.tree.values), np.min_scalar_type(len(self.counted)))
        indices[self.counted] = np.arange(1, len(self.counted) + 1)
        return indices

    def with_siblings(
        self, level: int, counted: np.ndarray, parent_histogram: np.ndarray | None
    ) -> np.ndarray:
        """Return a level's full histogram, deriving siblings as parent minus ``counted``."""
        if not level:
            return counted
        children = np.empty((2, *counted.shape), complex)
        children[0] = counted
        parent_histogram.take(
            self.parents[level - 1], axis=0, out=children[1], mode="clip"
        )
        children[1] -= counted
        return children.reshape(-1, counted.shape[1])


def _get_active_trees(states: dict[int, _GrowingTree]) -> list[_GrowingTree]:
    """Return unfinished trees, sorted so that similar trees, which read similar rows, adjoin."""
    active = (state for state in states.values() if len(state.counted))
    return sorted(active, key=lambda state: state.tree.splits["feature"].tobytes())


@dataclass(frozen=True)
class _TreeGrower:
    """Tree-growing steps that run on executors. See `histograms` for the histogram layout."""

    settings: TreeSettings
    edges: Sequence[np.ndarray]

    @cached_property
    def starts(self) -> np.ndarray:
        """Each feature's column offset in a histogram, followed by the total number of columns."""
        return np.cumsum([0, *(len(edges) + 1 for edges in self.edges)])

    @cached_property
    def thresholds(self) -> np.ndarray:
        """The upper edge of each column's bin."""
        return np.concatenate([np.append(edges, np.inf) for edges in self.edges])

    def report(
        self, states: Sequence[_GrowingTree], blocks: Iterable[Block]
    ) -> Iterator[tuple]:
        """Yield a partition's sparse histograms by round, in the narrowest dtypes that fit."""
        _freeze_worker_gc()
        for state, histogram in zip(states, self._histograms(states, blocks)):
            nonempty = histogram.imag > 0
            cells = histogram.take(np.flatnonzero(nonempty))
            sums = cells.real.astype(
                np.min_scalar_type(-1 - int(abs(cells.real).max(initial=0)))
            )
            counts = cells.imag.astype(
                np.min_scalar_type(int(cells.imag.max(initial=0)))
            )
            yield state.round_no, (
                state.tree.depth,
                np.packbits(nonempty, 1),
                sums,
                counts,
            )

    def advance(
        self, states: Sequence[_GrowingTree], partial_histograms: Iterable[tuple]
    ) -> Iterator[tuple[int, _GrowingTree]]:
        """Merge the histograms of all levels so far and grow this partition's trees one level."""
        _freeze_worker_gc()
        totals = defaultdict(dict)
        for round_no, (level, bitmap, sums, counts) in partial_histograms:
            if level not in totals[round_no]:
                totals[round_no][level] = np.zeros(
                    (len(bitmap), self.starts[-1]), complex
                )
            cells = np.flatnonzero(np.unpackbits(bitmap, 1, self.starts[-1]).view(bool))
            stats = np.empty(len(cells), complex)
            stats.real, stats.imag = sums, counts
            np.add.at(totals[round_no][level].ravel(), cells, stats)
        for state in (
            candidate for candidate in states if candidate.round_no in totals
        ):
            histogram = None
            for level, counted in sorted(totals.pop(state.round_no).items()):
                histogram = state.with_siblings(level, counted, histogram)
            yield state.round_no, self._split(state, histogram)

    def trees_of_only_block(
        self, states: dict[int, _GrowingTree], block: Block
    ) -> list[Tree]:
        """Grow complete trees from a single block, which needs no merging and so no shuffle."""
        _freeze_worker_gc()
        states, histograms = dict(states), {}
        while active := _get_active_trees(states):
            for state, counted in zip(active, self._histograms(active, [block])):
                round_no = state.round_no
                histograms[round_no] = state.with_siblings(
                    state.tree.depth, counted, histograms.get(round_no)
                )
                states[round_no] = self._split(state, histograms[round_no])
                if not len(states[round_no].counted):
                    del histograms[round_no]
        return [state.tree for state in states.values()]

    def _histograms(
        self, states: Sequence[_GrowingTree], blocks: Iterable[Block]
    ) -> Iterator[np.ndarray]:
        """Stream each tree's histogram, materializing them all only if more blocks follow."""
        histograms = (
            np.zeros((len(state.counted), self.starts[-1]), complex) for state in states
        )
        router = TreeRouter([state.tree for state in states], "bin")
        leaf_tables = [state.places() for state in states]
        # Each tree's row sample is derived from the row IDs, so it is independent of partitioning.
        mixes = [
            self._random(state, 0).integers(0, 2**32, 2, np.uint32) for state in states
        ]
        max_hash = int(self.settings.share * (2**32 - 1))

        def get_leaf_indices(block: Block) -> list[np.ndarray]:
            routed = router.pick(
                leaf_tables, block.columns(block.n_learned), block.n_learned
            )
            masks = _iter_sample_masks(block.draws, mixes, max_hash)
            return [
                indices * mask.view(np.uint8) for indices, mask in zip(routed, masks)
            ]

        def build_inputs(batch: Sequence[Block]) -> tuple:
            lengths = [block.n_learned for block in batch]
            bundle_groups = zip(*(block.bundles for block in batch))
            bundles = [FeatureBundle.joined(group, lengths) for group in bundle_groups]
            residuals = np.concatenate(
                [block.residuals[: block.n_learned] for block in batch]
            )
            row_stats = np.rint(residuals * _RESIDUAL_QUANTIZATION_STEPS) + 1j
            leaf_indices = map(np.concatenate, zip(*map(get_leaf_indices, batch)))
            return leaf_indices, row_stats, bundles, self.starts

        pending = None
        for batch in _group_compatible_blocks(blocks):
            if pending:
                histograms = list(histograms)
                accumulate_histograms(histograms, *build_inputs(pending))
            pending = batch
        return (
            iter_histograms(histograms, *build_inputs(pending))
            if pending
            else histograms
        )

    def _split(self, state: _GrowingTree, histogram: np.ndarray) -> _GrowingTree:
        """Apply the best split to each frontier leaf, provided it reduces the squared error."""
        leaves = np.array([*state.counted, *state.siblings])
        tree = state.tree
        level = tree.depth
        totals = histogram[:, : self.starts[1]].sum(axis=1)
        feature_mask = self._offered(state, level, len(leaves)).T
        batch_size = max(1, _CELL_BATCH_SIZE // self.starts[-1])
        batches = (
            slice(start, start + batch_size)
            for start in range(0, len(leaves), batch_size)
        )
        results = (
            self._best_splits(histogram[batch], totals[batch], feature_mask[batch])
            for batch in batches
        )
        best_columns, gains, left_totals = map(np.concatenate, zip(*results))
        to_split = np.flatnonzero(gains > 0)
        columns = best_columns[to_split]

        splits = np.empty(len(to_split), SPLIT_DTYPE)
        splits["level"], splits["leaf"] = level, leaves[to_split]
        splits["feature"] = np.searchsorted(self.starts, columns, "right") - 1
        splits["bin"] = columns - self.starts[splits["feature"]]
        splits["threshold"] = self.thresholds[columns]
        splits["gain"] = gains[to_split] / _RESIDUAL_QUANTIZATION_STEPS**2
        left_ids = leaves[to_split]
        right_ids = len(tree.values) + np.arange(len(to_split))
        left = left_totals[to_split]
        right = totals[to_split] - left_totals[to_split]
        values = np.concatenate([tree.values, _mean(right)])
        values[leaves] = _mean(totals)
        values[left_ids] = _mean(left)
        tree = Tree(np.concatenate([tree.splits, splits]), values)
        if level + 1 >= self.settings.depth:
            return _GrowingTree(state.round_no, tree)
        counted, siblings = np.where(
            left.imag <= right.imag, [left_ids, right_ids], [right_ids, left_ids]
        )
        return _GrowingTree(
            state.round_no, tree, counted, siblings, [*state.parents, to_split]
        )

    def _best_splits(
        self, histogram: np.ndarray, totals: np.ndarray, feature_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each leaf's best split column, its gain, and the totals of its left child."""
        # Skip empty bins: splitting there is equivalent to the previous split, which wins the tie.
        is_candidate = feature_mask.repeat(np.diff(self.starts), axis=1) & (
            histogram.imag > 0
        )
        cells = np.flatnonzero(is_candidate)
        best_columns = np.zeros(len(totals), np.intp)
        gains = np.zeros(len(totals))
        left_totals = 0 * totals
        if not len(cells):
            return best_columns, gains, left_totals

        # Each feature's bins sum to the leaf total, so subtracting it resets the cumulative sum.
        left = histogram.take(cells)
        leaf, feature = np.nonzero(feature_mask & (totals.imag > 0)[:, None])
        feature_starts = np.searchsorted(
            cells, leaf * self.starts[-1] + self.starts[feature]
        )
        left[feature_starts[1:]] -= totals[leaf[:-1]]
        np.cumsum(left, out=left)

        offsets = np.searchsorted(cells, np.arange(len(totals) + 1) * self.starts[-1])
        cell_gains = self._gains(left, totals, np.diff(offsets))
        eligible = np.flatnonzero(np.diff(offsets))
        best = [
            offsets[i] + cell_gains[offsets[i] : offsets[i + 1]].argmax()
            for i in eligible
        ]
        best_columns[eligible] = cells[best] % self.starts[-1]
        gains[eligible], left_totals[eligible] = cell_gains[best], left[best]
        return best_columns, gains, left_totals

    def _gains(
        self, left: np.ndarray, totals: np.ndarray, n_candidates: np.ndarray
    ) -> np.ndarray:
        """Return each candidate's squared-error reduction, or 0 if either child is too small."""
        residual_sum = totals.real.repeat(n_candidates)
        n_rows = totals.imag.repeat(n_candidates)
        n_left = left.imag.copy()
        n_right = n_rows - left.imag
        is_valid = np.minimum(n_left, n_right) >= max(1, self.settings.min_leaf_rows)
        contrast = left.real * n_rows - residual_sum * n_left
        return is_valid * contrast**2 / np.maximum(n_left * n_right * n_rows, 1)

    def _offered(self, state: _GrowingTree, level: int, n_leaves: int) -> np.ndarray:
        """Sample each leaf's candidate features, as a (features, leaves) boolean mask."""
        order = (
            self._random(state, 1 + level)
            .random((len(self.edges), n_leaves))
            .argsort(axis=0)
        )
        n_sampled = math.ceil(self.settings.share * len(self.edges))
        return (order < n_sampled) & (level < self.settings.depth)

    def _random(self, state: _GrowingTree, stream_id: int) -> np.random.Generator:
        return np.random.default_rng(
            [self.settings.seed % 2**64, state.round_no, int(stream_id)]
        )


@cache
def _freeze_worker_gc() -> None:
    """Exclude already loaded objects from garbage collection, once per Python worker.

    A worker runs a collection after every task, and a fit has thousands of short tasks. Scanning
    all imported modules each time can take as long as the task itself.
    """
    if TaskContext.get():
        gc.collect()
        gc.freeze()


def _group_compatible_blocks(blocks: Iterable[Block]) -> Iterator[list[Block]]:
    """Yield batches of blocks that share a feature bundling and can be aggregated together."""
    batches, n_rows = defaultdict(list), 0
    for block in blocks:
        batches[tuple(tuple(bundle.features) for bundle in block.bundles)].append(block)
        n_rows += len(block.residuals)
        if n_rows >= _ROWS_COUNTED_TOGETHER:
            yield from batches.values()
            batches, n_rows = defaultdict(list), 0
    yield from batches.values()


def _iter_sample_masks(
    row_hashes: np.ndarray, mixes: Iterable[np.ndarray], max_hash: int
) -> Iterator[np.ndarray]:
    """Yield each tree's row sampling mask from its (multiplier, offset) pair in ``mixes``."""
    tree_hashes = np.empty_like(row_hashes)
    for multiplier, offset in mixes:
        np.multiply(row_hashes, multiplier | 1, out=tree_hashes)
        tree_hashes += offset
        yield tree_hashes <= max_hash


def _mean(cells: np.ndarray) -> np.ndarray:
    return cells.real / np.maximum(cells.imag, 1) / _RESIDUAL_QUANTIZATION_STEPS
