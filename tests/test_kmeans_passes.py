"""Tests comparing a K-Means pass batched across fits with a dense distance computation."""

from itertools import pairwise
from unittest.mock import patch

import numpy as np
import pytest

from tillwise.operators import kmeans
from tillwise.operators.sparse import SparseRows


@pytest.mark.parametrize("spacing", [1, 1e-8, 0])
def test_batched_fits_share_scans_and_distinguish_close_centroids(spacing):
    rng = np.random.default_rng(5)
    matrix = rng.integers(1, 16, (400, 30)) / 3 * (rng.random((400, 30)) < 0.1)
    offsets = np.concatenate([[0], np.count_nonzero(matrix, axis=1).cumsum()])
    sparse_rows = SparseRows(offsets, np.nonzero(matrix)[1], matrix[matrix != 0])
    fit_offsets = np.cumsum([0, 1, *[2] * 10, *[5] * 10, 3])
    centroids = rng.random(30) + spacing * rng.random((fit_offsets[-1], 30))
    weights = rng.random(30) + 0.5

    with patch.object(
        SparseRows, "spread", autospec=True, side_effect=SparseRows.spread
    ) as spread_spy:
        sums = kmeans._compute_cluster_sums(
            sparse_rows, weights, centroids, fit_offsets
        ).reshape(len(centroids), -1)
    assert spread_spy.call_count < len(fit_offsets) / 2

    distances = (np.square(matrix - centroids[:, None]) * weights).sum(axis=2)
    for start, end in pairwise(fit_offsets):
        membership = (
            kmeans.find_nearest_centroids(distances[start:end])
            == np.arange(end - start)[:, None]
        )
        inertia = (membership * distances[start:end]).sum(axis=1)
        expected = np.column_stack(
            [membership.sum(axis=1), inertia, membership @ matrix]
        )
        np.testing.assert_allclose(sums[start:end], expected, rtol=1e-12)
