"""Heap-ordered bounds for k-means (Hamerly and Drake, 2015), on one block of integer vectors.

A vector's *gap* is the distance to its second-nearest centroid minus the distance to its nearest.
When centroids move, the gap shrinks by at most the assigned centroid's shift plus the largest shift
of any other. This *drift* is the same for a whole cluster, so per-vector bounds need no updates: a
vector is pushed onto its cluster's heap keyed by its gap plus the cumulative drift, and is only
re-evaluated once the cumulative drift reaches that key.

Gaps are rounded down and drifts up to integer units, so rounding cannot hide a reassignment.
"""

import heapq
import math
from dataclasses import dataclass

import numpy as np

_DISTANCE_SCALE = 256
# A heap entry packs the key into the high bits and the vector's in-block index into the low bits.
_INDEX_BITS = 16
MAX_BLOCK_VECTORS = 2**_INDEX_BITS
_MAX_KEY = 2 ** (63 - _INDEX_BITS) - 1
_SQRT_TOLERANCE = 1e-12

Heaps = list[list[int]]


@dataclass(frozen=True)
class Centroids:
    """Centroid coordinates, one row of ``points`` per cluster, and their cumulative ``drifts``."""

    points: np.ndarray
    drifts: np.ndarray

    @classmethod
    def start(cls, points: np.ndarray) -> "Centroids":
        return cls(points, np.zeros(len(points), np.int64))

    def moved_to(self, points: np.ndarray) -> "Centroids":
        squared_shifts = paired_squared_distances(self.points, points).tolist()
        shifts = [
            math.isqrt(squared * _DISTANCE_SCALE**2) + (squared > 0)
            for squared in squared_shifts
        ]
        max_shift, second_max_shift = heapq.nlargest(2, [*shifts, 0])
        drifts = (
            min(
                drift + shift + (second_max_shift if shift == max_shift else max_shift),
                _MAX_KEY,
            )
            for drift, shift in zip(self.drifts.tolist(), shifts)
        )
        return Centroids(points, np.fromiter(drifts, np.int64))


def pop_expired(heaps: Heaps, centroids: Centroids) -> tuple[np.ndarray, np.ndarray]:
    """Pop the vectors that may need reassignment and return their indices and clusters."""
    expired: Heaps = []
    for heap, drift in zip(heaps, centroids.drifts.tolist()):
        expired.append([])
        while heap and heap[0] >> _INDEX_BITS <= drift:
            expired[-1].append(heapq.heappop(heap))
    return get_assignments(expired)


def assign_to_nearest(
    heaps: Heaps, indices: np.ndarray, vectors: np.ndarray, centroids: Centroids
) -> np.ndarray:
    """Push each vector onto its nearest centroid's heap and return the assigned clusters."""
    squared_distances = pairwise_squared_distances(vectors, centroids.points)
    rows = np.arange(len(vectors))
    nearest = squared_distances.argmin(axis=1)
    distances = np.sqrt(squared_distances.astype(float))
    upper_bounds = distances[rows, nearest] * (1 + _SQRT_TOLERANCE)
    distances[rows, nearest] = np.inf
    lower_bounds = distances.min(axis=1) * (1 - _SQRT_TOLERANCE)
    gaps = (
        ((lower_bounds - upper_bounds) * _DISTANCE_SCALE)
        .clip(0, _MAX_KEY)
        .astype(np.int64)
    )
    entries = (
        np.minimum(gaps + centroids.drifts[nearest], _MAX_KEY) << _INDEX_BITS | indices
    )
    for cluster, entry in zip(nearest.tolist(), entries.tolist()):
        heapq.heappush(heaps[cluster], entry)
    return nearest


def get_assignments(heaps: Heaps) -> tuple[np.ndarray, np.ndarray]:
    """Return the in-block index and the cluster of each vector in the heaps."""
    entries = np.concatenate([np.array(heap, np.int64) for heap in heaps])
    return entries % MAX_BLOCK_VECTORS, np.repeat(
        np.arange(len(heaps)), list(map(len, heaps))
    )


def pairwise_squared_distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return the exact squared distance from every vector to every point."""
    vectors, points = _cast_for_exact_arithmetic(vectors, points, float, 2**53)
    return (
        (vectors**2).sum(axis=1)[:, None]
        - 2 * (vectors @ points.T)
        + (points**2).sum(axis=1)
    )


def paired_squared_distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return the exact squared distance from each vector to the point in the same row."""
    vectors, points = _cast_for_exact_arithmetic(vectors, points, np.int64, 2**63)
    return ((vectors - points) ** 2).sum(axis=1)


def max_abs_component(vectors: np.ndarray) -> int:
    """Return the largest absolute value of any component."""
    return max(-int(vectors.min(initial=0)), int(vectors.max(initial=0)))


def _cast_for_exact_arithmetic(
    vectors: np.ndarray, points: np.ndarray, dtype: type, limit: int
) -> list[np.ndarray]:
    """Cast both to ``dtype``, or to Python ints if squared distances could reach ``limit``."""
    fits_dtype = (
        vectors.shape[1] * (max_abs_component(vectors) + max_abs_component(points)) ** 2
        < limit
    )
    return [
        matrix.astype(dtype if fits_dtype else object) for matrix in (vectors, points)
    ]
