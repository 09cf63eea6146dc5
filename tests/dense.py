"""Dense-matrix reference implementations for results that cannot be expressed in SQL."""

import numpy as np
import pandas as pd

from tests.compare import run_duckdb_query
from tillwise.queries.common import BASKETS_CTE, CELLS_CTE


def quantity_matrix(data_dir: str) -> pd.DataFrame:
    """Return a zero-filled customer-product matrix of mean quantities, sorted on both axes."""
    quantities = run_duckdb_query(data_dir, f"WITH {CELLS_CTE} FROM cells").to_pandas()
    return quantities.pivot(
        index="customer_id", columns="product_id", values="mean_quantity"
    ).fillna(0)


def z_scores(data_dir: str) -> pd.DataFrame:
    """Standardize the quantity matrix using the population standard deviation."""
    matrix = quantity_matrix(data_dir)
    return ((matrix - matrix.mean()) / matrix.std(ddof=0)).fillna(0)


def basket_matrix(data_dir: str) -> pd.DataFrame:
    """Return a binary purchase matrix of customers by catalogue products."""
    purchases = run_duckdb_query(
        data_dir, f"WITH {BASKETS_CTE} FROM baskets"
    ).to_pandas()
    return pd.crosstab(purchases.customer_id, purchases.product_id).astype(float)


def project_pca(points: np.ndarray) -> np.ndarray:
    """Project centred points onto the top two principal axes, each with largest loading > 0."""
    axes = np.linalg.eigh(points.T @ points).eigenvectors[:, [-1, -2]]
    return points @ axes * np.sign(axes[np.abs(axes).argmax(axis=0), [0, 1]])


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances to the centroids, one row per point."""
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def run_lloyd_kmeans(points: np.ndarray, centroids: np.ndarray, max_iter: int = 300):
    """Return the final cluster labels and each point's squared distance to its final centroid."""
    labels = None
    for _ in range(max_iter):
        prev_labels, labels = labels, squared_distances(points, centroids).round(
            9
        ).argmin(axis=1)
        centroids = np.array(
            [
                points[labels == j].mean(axis=0) if j in labels else c
                for j, c in enumerate(centroids)
            ]
        )
        if np.array_equal(prev_labels, labels):
            break
    return labels, squared_distances(points, centroids)[np.arange(len(points)), labels]


def best_inertia(points: np.ndarray, k: int, n_init: int = 10) -> float:
    """Return the lowest inertia over `n_init` runs with greedy k-means++ initialization."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(n_init):
        centroids = points[rng.integers(len(points), size=1)]
        while len(centroids) < k:
            sq_dists = squared_distances(points, centroids).min(axis=1).clip(0)
            candidates = points[
                rng.choice(len(points), 2 + int(np.log(k)), p=sq_dists / sq_dists.sum())
            ]
            costs = np.minimum(
                sq_dists[:, None], squared_distances(points, candidates)
            ).sum(axis=0)
            centroids = np.vstack([centroids, candidates[costs.argmin()]])
        inertias.append(run_lloyd_kmeans(points, centroids)[1].sum())
    return min(inertias)
