"""Accumulate the rows of one or more blocks into the histograms of a forest.

A histogram has shape (leaves, bins), with one column for each bin of each feature. Each cell is a
complex number holding the residual sum (real part) and the row count (imaginary part).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, pairwise

import numpy as np

from slotcast.models.blocks import FeatureBundle

# Grouped trees are aggregated by leaf combination, then marginalized per tree. This pays off only
# while there are enough rows per combination and the aggregates fit in the CPU cache.
_MIN_ROWS_PER_COMBINATION = 700
_MAX_COMBINATIONS = 128
# Every bundle reads the same row indices and weights, so batch them to fit in the CPU cache too.
_ROW_BATCH_SIZE = 12_000
# float64 represents every integer up to this value exactly.
_MAX_EXACT_INTEGER = 2.0**53


def accumulate_histograms(
    histograms: Sequence[np.ndarray],
    leaf_indices: Iterable[np.ndarray],
    cases: np.ndarray,
    bundles: Sequence[FeatureBundle],
    offsets: np.ndarray,
) -> None:
    """Add ``cases`` (each row's residual and count, as a complex) to every histogram in place.

    ``leaf_indices`` has one array per histogram with each row's 1-based leaf index, or 0 to skip
    the row. ``offsets`` gives the first column of each feature. Trees with few leaves are grouped
    and aggregated in a single pass, keyed by the combination of their leaf indices.
    """
    for _ in iter_histograms(histograms, leaf_indices, cases, bundles, offsets):
        pass


def iter_histograms(
    histograms: Iterable[np.ndarray],
    leaf_indices: Iterable[np.ndarray],
    cases: np.ndarray,
    bundles: Sequence[FeatureBundle],
    offsets: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield each histogram once it is updated; the streaming form of `accumulate_histograms`."""
    leaf_indices = iter(leaf_indices)
    weights = _PackedWeights(cases)
    columns = _HistogramColumns(bundles, offsets)
    for group in teams(histograms, len(cases)):
        sizes = [len(histogram) + 1 for histogram in group]
        n_combinations = math.prod(sizes)
        combined = next(leaf_indices).astype(
            np.min_scalar_type(n_combinations), copy=False
        )
        for size in sizes[1:]:
            combined = combined * size + next(leaf_indices)
        rows = np.flatnonzero(combined != 0)
        keys, membership = combined.take(rows) - 1, (
            _parts(sizes) if len(group) > 1 else None
        )
        totals = [
            columns.sums(rows, keys, n_combinations - 1, layer.take(rows), membership)
            for layer in weights.layers
        ]
        sums, counts = weights.sums_and_counts(*totals)
        for histogram, end in zip(group, accumulate(map(len, group))):
            histogram.real += sums[end - len(histogram) : end]
            histogram.imag += counts[end - len(histogram) : end]
        yield from group


def teams(histograms: Iterable[np.ndarray], n_rows: int) -> Iterator[list[np.ndarray]]:
    """Yield groups of consecutive ``histograms`` that share a single pass over the rows."""
    limit = min(_MAX_COMBINATIONS, n_rows / _MIN_ROWS_PER_COMBINATION)
    group = []
    n_combinations = 1
    for histogram in histograms:
        if group and n_combinations * (len(histogram) + 1) > limit:
            yield group
            group, n_combinations = [], 1
        group.append(histogram)
        n_combinations *= len(histogram) + 1
    yield group


def _parts(sizes: Sequence[int]) -> np.ndarray:
    """Return the 0/1 matrix mapping each leaf in a group to the combinations that include it."""
    leaf_indices = np.indices(sizes).reshape(len(sizes), -1)[:, 1:]
    return np.vstack(
        [np.eye(size)[1:, indices] for size, indices in zip(sizes, leaf_indices)]
    )


class _PackedWeights:
    """Complex weights stored as real-valued ``layers``, which NumPy sums twice as fast.

    Residuals are integers, so the row count is packed into the fractional part of the same float.
    Counts get a separate layer only if the packed sum could lose precision.
    """

    def __init__(self, cases: np.ndarray) -> None:
        self._scale = 2.0 ** len(cases).bit_length()
        if (abs(cases.real).sum() + 1) * self._scale <= _MAX_EXACT_INTEGER:
            self.layers = [cases.real + cases.imag / self._scale]
        else:
            self.layers = [cases.real.copy(), cases.imag.copy()]

    def sums_and_counts(
        self, totals: np.ndarray, counts: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Unpack layer totals into residual sums and row counts. May overwrite ``totals``."""
        if counts is not None:
            return totals, counts
        sums = np.floor(totals)
        totals -= sums
        totals *= self._scale
        return sums, totals


class _HistogramColumns:
    """Mapping from the codes of each feature bundle in a block to histogram columns."""

    def __init__(self, bundles: Sequence[FeatureBundle], offsets: np.ndarray) -> None:
        self._n_columns, self._bundles = offsets[-1], []
        for bundle in bundles:
            spans = [
                slice(*offsets[feature : feature + 2].tolist())
                for feature in bundle.features
            ]
            if len(spans) == 1:
                self._bundles.append(
                    (bundle.codes, spans[0].stop - spans[0].start, spans, None)
                )
                continue
            one_hot_bins = (
                bins[:, None] == np.arange(span.stop - span.start)
                for bins, span in zip(bundle.bins, spans)
            )
            code_to_bins = np.hstack(list(one_hot_bins), dtype=float)
            self._bundles.append((bundle.codes, len(code_to_bins), spans, code_to_bins))
        self._most_codes = max(n_codes for _, n_codes, _, _ in self._bundles)

    def sums(
        self,
        rows: np.ndarray,
        keys: np.ndarray,
        n_keys: int,
        weights: np.ndarray,
        membership: np.ndarray | None,
    ) -> np.ndarray:
        """Sum the ``weights`` of ``rows`` by key and column.

        If ``membership`` is given, the keys are leaf combinations and are rolled up per leaf.
        """
        total = np.empty(
            (n_keys if membership is None else len(membership), self._n_columns)
        )
        sums_by_code = self._by_code(rows, keys, n_keys, weights)
        for sums, (_, n_codes, spans, code_to_bins) in zip(sums_by_code, self._bundles):
            sums = sums.reshape(n_keys, n_codes)
            sums = sums if membership is None else membership @ sums
            sums = sums if code_to_bins is None else sums @ code_to_bins
            for span in spans:
                width = span.stop - span.start
                total[:, span], sums = sums[:, :width], sums[:, width:]
        return total

    def _by_code(
        self, rows: np.ndarray, keys: np.ndarray, n_keys: int, weights: np.ndarray
    ) -> list[np.ndarray]:
        """Sum the ``weights`` of ``rows`` by key and code, returning one array per bundle."""
        totals = [np.zeros(n_keys * n_codes) for _, n_codes, _, _ in self._bundles]
        keys = keys.astype(np.min_scalar_type(n_keys * self._most_codes))
        n_batches = 1 + len(rows) // max(_ROW_BATCH_SIZE, n_keys * self._most_codes)
        for start, end in pairwise(
            len(rows) * i // n_batches for i in range(n_batches + 1)
        ):
            batch_rows = rows[start:end]
            batch_keys = keys[start:end]
            batch_weights = weights[start:end]
            for total, (codes, n_codes, _, _) in zip(totals, self._bundles):
                cells = batch_keys * n_codes + codes.take(batch_rows, mode="wrap")
                total += np.bincount(cells.astype(np.intp), batch_weights, len(total))
        return totals
