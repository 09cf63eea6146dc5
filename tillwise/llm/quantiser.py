"""Inverted file index with product-quantised residuals (IVF-PQ) for unit vectors.

See Jégou, Douze and Schmid, "Product Quantization for Nearest Neighbor Search", 2011.
"""

from dataclasses import dataclass
from math import isqrt, sqrt
from typing import Self

import numpy as np

SUBSPACE_WIDTH = 4
CODEWORDS = 64
MIN_SAMPLES_PER_LIST = 8
_KMEANS_ITERATIONS = 10
_ROWS_PER_BATCH = 1024
# Allows for float32 rounding error in squared distances.
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Quantiser:
    """IVF-PQ model with one centroid per inverted list and one codebook per subspace."""

    centres: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_vectors: int) -> Self:
        """Train a quantiser with about sqrt(`num_vectors`) lists on a randomly ordered sample."""
        num_lists = max(1, min(isqrt(num_vectors), len(sample) // MIN_SAMPLES_PER_LIST))
        centroids = _fit_kmeans(sample, num_lists)
        residuals = (sample - centroids[_nearest_centroids(sample, centroids)])[
            : 64 * CODEWORDS
        ]
        return cls(
            centroids,
            np.stack(
                [
                    _fit_kmeans(subvectors, CODEWORDS)
                    for subvectors in _split_subspaces(residuals)
                ]
            ),
        )

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's assigned list, PQ codes and quantisation error."""
        assignments = _nearest_centroids(vectors, self.centres)
        residuals = vectors - self.centres[assignments]
        codes = np.column_stack(
            list(map(_nearest_centroids, _split_subspaces(residuals), self.codebooks))
        )
        reconstructed = self.codebooks[np.arange(len(self.codebooks)), codes].reshape(
            vectors.shape
        )
        return assignments, codes, np.linalg.norm(residuals - reconstructed, axis=1)

    def approximate_cosines(
        self, list_id: int, codes: np.ndarray, queries: np.ndarray
    ) -> np.ndarray:
        """Estimate cosines between a list's encoded vectors and unquantised queries via lookup tables."""
        tables = self.codebooks @ _split_subspaces(queries).transpose(0, 2, 1)
        cosines = np.tile(queries @ self.centres[list_id], (len(codes), 1))
        for table, code in zip(tables, codes.T):
            cosines += table[code]
        return cosines


@dataclass(frozen=True)
class ProbeSelector:
    """Selects the inverted lists to probe so that no pair at or above the threshold is missed.

    `radii` holds each list's maximum member-to-centroid distance, or a negative value if it is empty.
    """

    centres: np.ndarray
    radii: np.ndarray
    threshold: float

    def needed(
        self, vectors: np.ndarray, assignments: np.ndarray, list_ids: np.ndarray
    ) -> np.ndarray:
        """Return a boolean mask of which `list_ids` each vector must probe for neighbours.

        A list's members lie within its radius and are no closer to any other centroid. A list is
        pruned only if no neighbour could meet both conditions, or if it precedes the vector's
        assigned list, in which case the pair is found when that list's members probe.
        """
        vectors = vectors.astype(float)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        centroids = self.centres[list_ids].astype(float)
        assigned_centroids = self.centres[assignments].astype(float)
        sq_norms = (centroids**2).sum(axis=1)
        assigned_sq_norms = (assigned_centroids**2).sum(axis=1, keepdims=True)
        dots = vectors @ centroids.T
        norms = np.sqrt(sq_norms)

        # Rotating the vector towards a centroid by the threshold angle gives the neighbour closest to it.
        orthogonal_norms = _safe_sqrt(sq_norms - dots**2)
        rotated_dots = (
            self.threshold * dots + sqrt(1 - self.threshold**2) * orthogonal_norms
        )
        max_dots = np.where(dots >= self.threshold * norms, norms, rotated_dots)
        in_radius = (
            _safe_sqrt(1 + sq_norms - 2 * max_dots - _TOLERANCE) <= self.radii[list_ids]
        )

        # A neighbour must also lie beyond the bisecting hyperplane between the two centroids.
        sq_distance_gaps = (
            sq_norms
            - 2 * dots
            - assigned_sq_norms
            + 2 * (vectors * assigned_centroids).sum(axis=1, keepdims=True)
        )
        centroid_distances = _safe_sqrt(
            assigned_sq_norms + sq_norms - 2 * assigned_centroids @ centroids.T
        )
        beyond_plane = (
            sq_distance_gaps
            <= 2 * sqrt(2 - 2 * self.threshold) * centroid_distances + _TOLERANCE
        )
        return in_radius & beyond_plane & (list_ids >= assignments[:, None])


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero vectors to unit length and return them as float32."""
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _safe_sqrt(values: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(values, 0))


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    return vectors.reshape(len(vectors), -1, SUBSPACE_WIDTH).transpose(1, 0, 2)


def _distance_scores(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return scores that rank the centroids by Euclidean distance from each point."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    assignments = np.empty(len(points), np.int64)
    for start in range(0, len(points), _ROWS_PER_BATCH):
        rows = slice(start, start + _ROWS_PER_BATCH)
        assignments[rows] = _distance_scores(points[rows], centroids).argmin(axis=1)
    return assignments


def _fit_kmeans(points: np.ndarray, num_clusters: int) -> np.ndarray:
    centroids = points[np.arange(num_clusters) % len(points)]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _nearest_centroids(points, centroids)
        sizes = np.bincount(assignments, minlength=num_clusters)
        sums = np.column_stack(
            [np.bincount(assignments, column, num_clusters) for column in points.T]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
