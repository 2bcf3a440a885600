"""Exact integer vector arithmetic and compact binary serialisation of integer arrays."""

from __future__ import annotations

import io

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from slotcast.errors import DataCheckError
from slotcast.functions.numbers import is_finite

_MAX_EXACT_FLOAT32 = 2.0**24
_MAX_EXACT_FLOAT64 = 2.0**53
# Below this limit, inner products, distances and their bounds all fit in int64.
_MAX_SAFE_SUM = 2.0**61
_INT_DTYPES = (np.int8, np.int16, np.int32, np.int64)


def is_finite_vector(vector: Column) -> Column:
    """Return whether the vector is non-null and all its components are finite."""
    return F.forall(vector, lambda x: is_finite(x.cast("double"))).eqNullSafe(True)


def quantize_vector(vector: Column, scale: float) -> Column:
    """Cast each component to double, multiply it by ``scale`` and round down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def as_matrix(vectors: pa.Array, min_width: int = 1) -> np.ndarray:
    """Convert integer lists to a zero-padded matrix with at least ``min_width`` columns."""
    lengths = np.asarray(pc.list_value_length(vectors))
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.asarray(
        pc.list_flatten(vectors)
    )
    if (
        squared_norms(matrix.astype(float)).max(initial=0) * matrix.shape[1] ** 0.5
        >= _MAX_SAFE_SUM
    ):
        raise DataCheckError(
            "a vector is too long for 64-bit arithmetic; choose a smaller scale"
        )
    return matrix


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix)


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise inner products of the rows, computed in float64 when that is exact."""
    upper_bound = (
        float(abs(left).max(initial=0))
        * float(abs(right).max(initial=0))
        * left.shape[1]
    )
    dtype = float if upper_bound < _MAX_EXACT_FLOAT64 else np.int64
    return (left.astype(dtype) @ right.astype(dtype).T).astype(np.int64)


def compact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return `inner_products` for comparison only, as float32 when that is exact."""
    upper_bound = float(abs(left).sum(axis=1).max(initial=0)) * float(
        abs(right).max(initial=0)
    )
    if upper_bound < _MAX_EXACT_FLOAT32:
        return left.astype(np.float32) @ right.astype(np.float32).T
    return inner_products(left, right)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return exact pairwise squared Euclidean distances, as float32 when that is sufficient."""
    left_norms = squared_norms(left)
    right_norms = squared_norms(right)
    upper_bound = 2 * (
        float(left_norms.max(initial=0)) + float(right_norms.max(initial=0))
    )
    if upper_bound < _MAX_EXACT_FLOAT32:
        distances = left.astype(np.float32) @ (-2 * right).astype(np.float32).T
    else:
        distances = inner_products(-2 * left, right)
    distances += right_norms.astype(distances.dtype)
    distances += left_norms.astype(distances.dtype)[:, None]
    return distances


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Serialise integer arrays of any shape to bytes, each in the narrowest dtype that fits."""
    buffer = io.BytesIO()
    for array in map(np.asarray, arrays):
        bound = max(array.max(initial=0), -1 - array.min(initial=0))
        np.save(
            buffer,
            array.astype(next(t for t in _INT_DTYPES if bound <= np.iinfo(t).max)),
        )
    return buffer.getvalue()


def unpack_arrays(packed: bytes) -> list[np.ndarray]:
    """Deserialise the output of `pack_arrays` into int64 arrays."""
    buffer, arrays = io.BytesIO(packed), []
    while buffer.tell() < len(packed):
        arrays.append(np.load(buffer).astype(np.int64))
    return arrays
