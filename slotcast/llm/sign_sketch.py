"""Compact random-hyperplane LSH sketches for estimating cosine similarity (Charikar, 2002).

Each bit is the sign of a vector's projection onto a random hyperplane normal. Two vectors differ in
a bit with probability angle / pi, so their Hamming distance is binomial, regardless of length.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np

SKETCH_WORDS = 4
SKETCH_BITS = 64 * SKETCH_WORDS


def compute_sketches(vectors: np.ndarray) -> np.ndarray:
    """Return the sketches of equal-dimension vectors, indexed by (vector, 64-bit word)."""
    return np.packbits(
        vectors @ _generate_hyperplanes(vectors.shape[1]) > 0, axis=1
    ).view(np.uint64)


def hamming_distances(
    sketches_by_word: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the Hamming distance between the sketches at each ``left`` and ``right`` index pair.

    ``sketches_by_word`` is indexed by (word, vector).
    """
    distances = np.zeros(len(left), np.uint16)
    for word in sketches_by_word:
        distances += np.bitwise_count(word[left] ^ word[right])
    return distances


def hamming_threshold(min_cosine: float, miss: float) -> int:
    """Return the lowest distance that a pair at ``min_cosine`` exceeds with probability <= ``miss``."""
    p_mismatch = math.acos(min_cosine) / math.pi
    tail_probability = 0.0
    for threshold in range(SKETCH_BITS, 0, -1):
        tail_probability += (
            math.comb(SKETCH_BITS, threshold)
            * p_mismatch**threshold
            * (1 - p_mismatch) ** (SKETCH_BITS - threshold)
        )
        if tail_probability > miss:
            return threshold
    return 0


@lru_cache(maxsize=4)
def _generate_hyperplanes(n_dimensions: int) -> np.ndarray:
    """Generate hyperplanes from a fixed seed, so all tasks get the same ones without a broadcast."""
    return np.random.default_rng(
        [n_dimensions, SKETCH_BITS, SKETCH_WORDS]
    ).standard_normal((n_dimensions, SKETCH_BITS))
