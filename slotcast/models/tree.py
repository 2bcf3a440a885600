"""A regression tree stored as two NumPy arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SPLIT_DTYPE = np.dtype(
    {
        "names": ["level", "leaf", "feature", "bin", "threshold", "gain"],
        "formats": ["i1", "i4", "i4", "i4", "f8", "f4"],
    }
)


@dataclass(frozen=True)
class Tree:
    """A regression tree defined by its ``splits``, in creation order, and its leaf ``values``.

    All rows start in leaf 0. The n-th split moves the rows of its ``leaf`` whose ``feature``
    exceeds its ``threshold`` (equivalently, its ``bin``) to the new leaf n, the right child. The
    left child keeps the parent's leaf ID.
    """

    splits: np.ndarray
    values: np.ndarray

    @property
    def depth(self) -> int:
        return int(self.splits["level"][-1]) + 1 if len(self.splits) else 0

    def new_leaves(self, level: int) -> np.ndarray:
        """Return each leaf's right child at ``level``, or 0 if it is not split at that level."""
        split_indices = np.flatnonzero(self.splits["level"] == level)
        right_ids = np.zeros(len(self.values), np.intp)
        right_ids[self.splits["leaf"][split_indices]] = split_indices + 1
        return right_ids

    def importances(self, n_features: int) -> np.ndarray:
        """Return each feature's fraction of the total gain (reduction in squared error)."""
        gains = np.bincount(self.splits["feature"], self.splits["gain"], n_features)
        return gains / (gains.sum() or 1)

    @property
    def toDebugString(self) -> str:
        split_lines = (
            f"leaf {split['leaf']} to {right_id} if feature {split['feature']} > {split['threshold']}"
            for right_id, split in enumerate(self.splits, start=1)
        )
        leaf_lines = (
            f"leaf {leaf} predicts {value}" for leaf, value in enumerate(self.values)
        )
        return "\n".join(
            [f"tree of {len(self.values)} leaves", *split_lines, *leaf_lines]
        )
