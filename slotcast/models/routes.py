"""Route the same rows through many trees, using bitsets of 64 rows per machine word."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np

from slotcast.models.tree import Tree

# A row's branch decisions for this many levels fit in one byte. Deeper levels have so many nodes
# that looking up each row's split is cheaper.
_PACKED_LEVELS = 8
# Condition results take one byte each until they are bit-packed. This many fit in the CPU cache.
_CONDITION_BATCH_SIZE = 2**18

FeatureColumn = Callable[[int], np.ndarray]


class TreeRouter:
    """Route rows through ``trees`` by feature value, or by bin if ``split_field`` is 'bin'.

    Trees reuse the same few split conditions, so each distinct condition is evaluated once and
    stored as one bit per row.
    """

    def __init__(self, trees: Sequence[Tree], split_field: str = "threshold") -> None:
        self._trees, self._bound = trees, split_field
        features = np.concatenate([tree.splits["feature"] for tree in trees])
        thresholds = np.concatenate([tree.splits[split_field] for tree in trees])
        # Condition 0 is always false and serves as the placeholder for nodes without a split.
        condition_ids = np.empty(len(features), np.intp)
        self._n_questions = 1
        self._asked = []
        for feature in np.unique(features).tolist():
            mask = features == feature
            distinct, inverse = np.unique(thresholds[mask], return_inverse=True)
            condition_ids[mask] = self._n_questions + inverse
            self._asked.append((feature, self._n_questions, distinct))
            self._n_questions += len(distinct)
        ends = np.cumsum([len(tree.splits) for tree in trees])
        self._paths = list(map(_paths, trees, np.split(condition_ids, ends[:-1])))

    def pick(
        self, leaf_tables: Iterable[np.ndarray], get_column: FeatureColumn, n_rows: int
    ) -> Iterator[np.ndarray]:
        """For each tree, look up every row's leaf in that tree's array in ``leaf_tables``."""
        condition_bits = self._answers(get_column, n_rows)
        path_bits = np.empty((2**_PACKED_LEVELS, condition_bits.shape[1]), np.uint64)
        for tree, (levels, leaves), table in zip(self._trees, self._paths, leaf_tables):
            paths = _traverse_levels(levels, condition_bits, path_bits)[:n_rows]
            if tree.depth <= _PACKED_LEVELS:
                yield decode(paths, table.take(leaves))
            else:
                yield table.take(self._descend(tree, leaves.take(paths), get_column))

    def _answers(self, get_column: FeatureColumn, n_rows: int) -> np.ndarray:
        condition_bits = np.zeros((self._n_questions, n_rows // 64 + 1), np.uint64)
        packed = condition_bits.view(np.uint8)
        batch_size = 1 + _CONDITION_BATCH_SIZE // (n_rows + 1)
        for feature, offset, thresholds in self._asked:
            values = get_column(feature)
            thresholds = downcast_thresholds(thresholds, values.dtype)
            for start in range(0, len(thresholds), batch_size):
                above = np.packbits(
                    values > thresholds[start : start + batch_size, None], axis=1
                )
                packed[
                    offset + start : offset + start + len(above), : above.shape[1]
                ] = above
        return condition_bits

    def _descend(
        self, tree: Tree, leaves: np.ndarray, get_column: FeatureColumn
    ) -> np.ndarray:
        """Return each row's final leaf, continuing from ``leaves`` after the packed levels."""
        features, column_indices = np.unique(
            tree.splits["feature"], return_inverse=True
        )
        columns = np.stack(list(map(get_column, features.tolist())))
        rows = np.arange(len(leaves))
        for level in range(_PACKED_LEVELS, tree.depth):
            right_ids = tree.new_leaves(level).take(leaves)
            above = (
                columns[column_indices[right_ids - 1], rows]
                > tree.splits[self._bound][right_ids - 1]
            )
            leaves = np.where(above & (right_ids > 0), right_ids, leaves)
        return leaves


def downcast_thresholds(thresholds: np.ndarray, dtype: np.dtype) -> np.ndarray:
    """Cast ``thresholds`` to ``dtype``, preserving ``value > threshold`` for values of that type."""
    with np.errstate(over="ignore"):
        downcast = thresholds.astype(dtype)
    if downcast.dtype.kind == "f":
        np.nextafter(
            downcast,
            downcast.dtype.type(-np.inf),
            out=downcast,
            where=downcast > thresholds,
        )
    return downcast


def decode(codes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Look up each of the single-byte ``codes`` in ``table``.

    NumPy indexing first widens every code to eight bytes, so uint8 tables use `bytes.translate`.
    """
    if table.dtype != np.uint8:
        return table.take(codes.astype(np.intp))
    return np.frombuffer(
        codes.tobytes().translate(table.tobytes().ljust(256)), np.uint8
    )


def _paths(tree: Tree, questions: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each path's condition ID at every packed level, and the leaf it reaches.

    ``questions`` holds the condition ID of each split. A path is an integer whose n-th bit is set
    if a row takes the right branch at level n.
    """
    levels = []
    leaves = np.zeros(1, np.intp)
    questions = np.append(0, questions)
    for level in range(min(tree.depth, _PACKED_LEVELS)):
        right_ids = tree.new_leaves(level).take(leaves)
        levels.append(questions.take(right_ids))
        leaves = np.concatenate([leaves, right_ids])
    return levels, leaves


def _traverse_levels(
    levels: Sequence[np.ndarray], condition_bits: np.ndarray, path_bits: np.ndarray
) -> np.ndarray:
    """Return each row's path. ``path_bits`` is a scratch buffer with one row bitset per path."""
    paths = np.zeros(8 * condition_bits.shape[1], np.uint64)
    path_bits[0] = ~np.uint64(0)
    for level, condition_ids in enumerate(levels):
        left = path_bits[: len(condition_ids)]
        right = path_bits[len(condition_ids) : 2 * len(condition_ids)]
        condition_bits.take(condition_ids, axis=0, out=right, mode="clip")
        right &= left
        if level + 1 < len(levels):
            left ^= right
        goes_right = np.unpackbits(np.bitwise_or.reduce(right).view(np.uint8))
        paths |= goes_right.view(np.uint64) << np.uint64(level)
    return paths.view(np.uint8)
