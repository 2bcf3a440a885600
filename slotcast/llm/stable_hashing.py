"""Euclidean p-stable locality-sensitive hashing (LSH) of unit vectors (Datar et al., 2004).

For unit vectors, high cosine similarity means small Euclidean distance, which Gaussian projections
approximately preserve. Each hash table quantizes several projections into bins, and vectors with
the same bins share a bucket. With enough tables, a similar pair is unlikely to be missed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

# Bin width as a multiple of the threshold distance. Values near this need the fewest tables.
_WIDTH_TO_DISTANCE_RATIO = 4.5
_MIN_WIDTH = 0.05
# Add projections until about this many unrelated vectors share a bucket. At this size, one matrix
# multiplication over the bucket costs about as much as one more shuffle of its vectors.
_MAX_RANDOM_BUCKET_ROWS = 256
_MIN_PROJECTIONS = 4
# Pairs just below the similarity threshold cannot be separated, so only add a projection if it
# reduces the total number of candidate pairs by this fraction.
_MIN_SAVING = 0.05
_VECTOR_BATCH_SIZE = 1024


@dataclass(frozen=True)
class PStableLsh:
    """``n_tables`` hash tables, each keyed by ``n_projections`` projections binned by ``width``."""

    width: float
    n_projections: int
    n_tables: int
    seed: int = 0

    @classmethod
    def for_recall(
        cls,
        n_vectors: int,
        min_cosine: float,
        recall: float,
        background_cosines: Sequence[float] = (),
    ) -> PStableLsh:
        """Tune the tables so a pair at exactly ``min_cosine`` collides with probability ``recall``.

        ``background_cosines`` holds the cosine similarities of a sample of unrelated pairs. Without
        it, unrelated vectors are assumed to be orthogonal. Text embeddings often share a common
        direction, and then need more projections to separate.
        """
        distance = math.sqrt(2 - 2 * min_cosine)
        width = max(_WIDTH_TO_DISTANCE_RATIO * distance, _MIN_WIDTH)
        p_near = _collision_probability(distance, width)
        rounded = np.round(background_cosines, 2) if len(background_cosines) else [0.0]
        cosines, counts = np.unique(rounded, return_counts=True)
        p_far = np.array(
            [
                _collision_probability(math.sqrt(2 - 2 * cosine), width)
                for cosine in cosines
            ]
        )

        def estimate_collisions(n_projections: int) -> float:
            return n_vectors * np.average(p_far**n_projections, weights=counts)

        n = _MIN_PROJECTIONS
        while estimate_collisions(n) > max(
            _MAX_RANDOM_BUCKET_ROWS,
            estimate_collisions(n + 1) / p_near / (1 - _MIN_SAVING),
        ):
            n += 1
        return cls(width, n, math.ceil(math.log(1 - recall, 1 - p_near**n)))

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the bucket ids of ``unit_vectors``, with shape (n_vectors, n_tables)."""
        directions, shifts, multipliers, salts = _generate_projections(
            self, unit_vectors.shape[1]
        )
        buckets = np.empty((len(unit_vectors), self.n_tables), np.int64)
        for start in range(0, len(unit_vectors), _VECTOR_BATCH_SIZE):
            batch = slice(start, start + _VECTOR_BATCH_SIZE)
            bins = np.floor(
                unit_vectors[batch] @ directions / self.width + shifts
            ).astype(np.int64)
            hash_terms = (bins * multipliers).reshape(
                -1, self.n_tables, self.n_projections
            )
            buckets[batch] = hash_terms.sum(axis=2) + salts
        return buckets


def _collision_probability(distance: float, width: float) -> float:
    ratio = width / max(distance, 1e-9)
    correction = math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-(ratio**2) / 2))
    return math.erf(ratio / math.sqrt(2)) - correction


@lru_cache(maxsize=4)
def _generate_projections(
    hashing: PStableLsh, n_dimensions: int
) -> tuple[np.ndarray, ...]:
    """Generate the projections from the seed, so all tasks get the same without a broadcast."""
    rng = np.random.default_rng([hashing.seed, n_dimensions])
    count = hashing.n_tables * hashing.n_projections
    multipliers, salts = (
        rng.integers(2**63, size=size) for size in (count, hashing.n_tables)
    )
    return (
        rng.standard_normal((n_dimensions, count)),
        rng.random(count),
        multipliers,
        salts,
    )
