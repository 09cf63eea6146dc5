"""Cliques of near-identical vectors, whose members are linked without pairwise comparison."""

from dataclasses import dataclass
from math import sqrt
from typing import Self

import numpy as np

NO_CLIQUE = -1
MAX_CLIQUES = 16
# Number of sample vectors searched for cliques, and the minimum needed to form one.
_WITNESSES, _MIN_WITNESSES = 2048, 12
# Margin for single-precision rounding error.
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Cliques:
    """Caps on the unit sphere with an angular radius of half the threshold angle.

    By the triangle inequality, any two vectors in the same cap meet the similarity threshold.
    Missing a clique affects only performance, not correctness.
    """

    centres: np.ndarray
    min_cosine: float

    @classmethod
    def find(cls, sample: np.ndarray, threshold: float) -> Self:
        """Centre a cap on each of the largest clusters in a sample of unit vectors."""
        candidates, centres = sample[:_WITNESSES], []
        adjacency = candidates @ candidates.T >= threshold
        while len(centres) < MAX_CLIQUES:
            cluster = np.flatnonzero(adjacency[adjacency.sum(axis=1).argmax()])
            if len(cluster) < _MIN_WITNESSES:
                break
            vector_sum = candidates[cluster].sum(axis=0)
            centres.append(vector_sum / np.linalg.norm(vector_sum))
            adjacency[cluster] = adjacency[:, cluster] = False
        return cls(
            np.reshape(centres, (-1, sample.shape[1])),
            sqrt((1 + threshold) / 2) + _TOLERANCE,
        )

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of the nearest cap containing each unit vector, or `NO_CLIQUE`."""
        cutoffs = np.full((len(vectors), 1), self.min_cosine)
        return np.hstack([cutoffs, vectors @ self.centres.T]).argmax(axis=1) + NO_CLIQUE

    def thin_out(self, sample: np.ndarray) -> np.ndarray:
        """Downsample each clique to one vector so cliques do not dominate the inverted lists."""
        clique_ids = self.of(sample)
        keep_mask = clique_ids == NO_CLIQUE
        keep_mask[np.unique(clique_ids, return_index=True)[1]] = True
        return sample[keep_mask]
