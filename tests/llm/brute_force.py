"""Single-machine reference implementations for validating the operators."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def compute_component_min_ids(
    ids: Sequence[int | None], adjacency: np.ndarray
) -> list[int | None]:
    """Return the minimum id in each node's connected component; ``adjacency`` is symmetric."""
    reachable = (adjacency | np.eye(len(ids), dtype=bool)).astype(np.float32)
    while not np.array_equal(reachable, expanded := np.sign(reachable @ reachable)):
        reachable = expanded
    components = ([ids[index] for index in np.flatnonzero(row)] for row in reachable)
    return [
        min((id_ for id_ in component if id_ is not None), default=None)
        for component in components
    ]


def packed(ids: Sequence[int]) -> bytes:
    return b"".join(id_.to_bytes(4, "little") for id_ in ids)
