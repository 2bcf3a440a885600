"""Vector-approximation (VA) file block for inner-product search (Weber, Schek and Blott, 1998).

Each dimension's range within the block is quantized into equal-width cells, and a vector is
approximated by its cell indices. Its inner product with a query is then bounded by the inner
products at two corners of its cell.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from slotcast.llm.integers import compact_inner_products, pack_arrays, unpack_arrays
from slotcast.llm.tasks import positions_in_groups

# Sentinel lower than any score or bound.
NO_SCORE = -(2**62)
_MAX_READ_BATCH_SIZE = 64


class QueryBatch(NamedTuple):
    """Integer query vectors and their ids. ``skip_own`` excludes matches with the query's id."""

    ids: np.ndarray
    vectors: np.ndarray
    skip_own: bool

    def take(self, rows: slice) -> QueryBatch:
        return self._replace(ids=self.ids[rows], vectors=self.vectors[rows])

    def of_width(self, width: int) -> np.ndarray:
        """Truncate or zero-pad the vectors to ``width``; missing dimensions count as zero."""
        truncated = self.vectors[:, :width]
        return np.pad(truncated, [(0, 0), (0, width - truncated.shape[1])])


def ranks_at_or_above(
    score: np.ndarray, id_: np.ndarray, other_score: np.ndarray, other_id: np.ndarray
):
    """Check if a result ranks at or above another, by descending score and then ascending id."""
    return (score > other_score) | ((score == other_score) & (id_ <= other_id))


def approximate(ids: np.ndarray, vectors: np.ndarray, bits: int) -> bytes:
    """Serialize id-sorted vectors as `VectorApproximations`, with ``bits`` bits per component."""
    mins = vectors.min(axis=0)
    cell_width = ((vectors.max(axis=0) - mins) >> bits) + 1
    cells = ((vectors - mins) // cell_width).astype(np.uint8)
    bit_planes = np.stack([np.packbits(cells >> bit & 1) for bit in range(bits)])
    return pack_arrays(ids, mins, cell_width, bit_planes.view(np.int8))


class VectorApproximations(NamedTuple):
    """A block's ``ids`` in ascending order, and the lower ``corners`` of their cells."""

    ids: np.ndarray
    corners: np.ndarray
    cell_width: np.ndarray

    @classmethod
    def read(cls, serialized: bytes) -> VectorApproximations:
        ids, mins, cell_width, bit_planes = unpack_arrays(serialized)
        bits = np.unpackbits(
            bit_planes.astype(np.uint8), axis=1, count=len(ids) * len(mins)
        )
        cells = sum(plane << bit for bit, plane in enumerate(bits)).reshape(
            len(ids), -1
        )
        return cls(ids, mins + cells * cell_width, cell_width)

    def bounds(self, queries: QueryBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return upper bounds per (query, vector), and each query's gap to the lower bounds."""
        corner_scores, upper_offset, gap = self._at_corners(queries)
        return _add_score_offset(corner_scores, upper_offset[:, None]), gap

    def most_promising(self, queries: QueryBatch) -> np.ndarray:
        """Return the upper bound, lower bound and id of each query's highest-bounded vector."""
        corner_scores, upper_offset, gap = self._at_corners(queries)
        best = corner_scores.argmax(axis=1)
        upper = _add_score_offset(
            corner_scores[np.arange(len(best)), best], upper_offset
        )
        return np.stack([upper, np.maximum(upper - gap, NO_SCORE), self.ids[best]])

    def search(
        self,
        queries: QueryBatch,
        min_scores: np.ndarray,
        exact_vectors: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k scores and ids, indexed by (query, rank).

        Only vectors whose upper bound reaches ``min_scores`` are considered. Rows of
        ``exact_vectors`` are read in small batches by descending upper bound, and a query stops
        early once its next bound cannot beat its kth score. Unfilled ranks have `NO_SCORE`.
        """
        upper = self.bounds(queries)[0]
        vectors = queries.of_width(len(self.cell_width))
        query, row = np.nonzero(upper >= np.maximum(min_scores, NO_SCORE + 1)[:, None])
        row = row[np.lexsort((-upper[query, row], query))]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        scores, ids = np.full((2, len(min_scores), k), NO_SCORE)
        batch_size = k
        while len(query):
            in_batch = rank < batch_size
            scores, ids = (
                np.pad(arr, [(0, 0), (0, batch_size)]) for arr in (scores, ids)
            )
            scores[:, k:] = NO_SCORE
            scores[query[in_batch], k + rank[in_batch]] = (
                vectors[query[in_batch]] * exact_vectors[row[in_batch]]
            ).sum(axis=1)
            ids[query[in_batch], k + rank[in_batch]] = self.ids[row[in_batch]]
            top_k = np.lexsort((ids, -scores))[:, :k]
            scores, ids = (
                np.take_along_axis(arr, top_k, axis=1) for arr in (scores, ids)
            )
            kth = scores[query, -1], ids[query, -1]
            is_pruned = ranks_at_or_above(*kth, upper[query, row], self.ids[row])
            query, row, rank = (
                arr[~in_batch & ~is_pruned] for arr in (query, row, rank - batch_size)
            )
            batch_size = min(2 * batch_size, _MAX_READ_BATCH_SIZE)
        return scores, ids

    def _at_corners(
        self, queries: QueryBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query, corner) inner products, and each query's upper-bound offset and gap."""
        vectors = queries.of_width(len(self.cell_width))
        max_residual = self.cell_width - 1
        products = compact_inner_products(vectors, self.corners)
        if queries.skip_own:
            first = np.searchsorted(self.ids, queries.ids)
            query, offset = positions_in_groups(
                np.searchsorted(self.ids, queries.ids, "right") - first
            )
            products[query, first[query] + offset] = NO_SCORE
        return (
            products,
            np.maximum(vectors, 0) @ max_residual,
            abs(vectors) @ max_residual,
        )


def _add_score_offset(products: np.ndarray, offset: np.ndarray) -> np.ndarray:
    return np.where(products == NO_SCORE, NO_SCORE, products.astype(np.int64) + offset)
