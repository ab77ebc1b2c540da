"""Two-level centroid index that assigns a vector to a list in about sqrt(n_lists) comparisons."""

from __future__ import annotations

import math

import numpy as np

from modelyard.functions.arrow import unit_rows
from modelyard.operators.search.blocks import VectorBlock
from modelyard.operators.sums import sum_by

BEAM_WIDTH = 3
"""Number of nearest groups whose centroids are searched for each vector."""

_GROUPING_ITERATIONS = 6


def _group(centroids: np.ndarray, n_groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Cluster the centroids with spherical k-means.

    Return the group centroids and the group index of each input centroid.
    """
    points = centroids.astype(np.float32)
    group_centroids = points[:n_groups]
    for _ in range(_GROUPING_ITERATIONS):
        groups = (points @ group_centroids.T).argmax(axis=1)
        non_empty_groups, sums = sum_by(groups, points)
        group_centroids = unit_rows(sums).astype(np.float32)
    return group_centroids, np.searchsorted(non_empty_groups, groups)


def _row_indices_by_group(groups: np.ndarray, n_groups: int) -> list[np.ndarray]:
    ends = np.cumsum(np.bincount(groups, minlength=n_groups))
    return np.split(np.argsort(groups, stable=True), ends[:-1])


class TwoLevelCentroidIndex:
    """Index that clusters the centroids themselves into groups (Nistér and Stewénius, 2006).

    The groups are derived from the centroids alone, so no extra state needs to be persisted.
    Lookups are approximate: if the nearest centroid is outside the ``BEAM_WIDTH`` nearest groups,
    the vector is assigned to another nearby centroid.
    """

    def __init__(self, centroids: np.ndarray):
        self.vectors = centroids
        group_centroids, groups = _group(
            centroids, min(len(centroids), math.isqrt(BEAM_WIDTH * len(centroids)))
        )
        self.tops = VectorBlock(group_centroids)
        self.members = _row_indices_by_group(groups, len(group_centroids))

    def closest(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's approximate nearest centroid index and rounded cosine."""
        groups, _ = self.tops.nearest(unit_vectors, BEAM_WIDTH)
        list_ids = np.empty(groups.shape, np.int64)
        cosines = np.empty(groups.shape)
        for centroid_ids, probe_idx in zip(
            self.members, _row_indices_by_group(groups.ravel(), len(self.members))
        ):
            group_queries = unit_vectors[probe_idx // groups.shape[1]]
            local_idx, cosines.flat[probe_idx] = VectorBlock(
                self.vectors[centroid_ids]
            ).closest(group_queries)
            list_ids.flat[probe_idx] = centroid_ids[local_idx]
        best = np.arange(len(unit_vectors)), cosines.argmax(axis=1)
        return list_ids[best], cosines[best]


def build_centroid_index(
    centroids: np.ndarray, two_levels: bool
) -> VectorBlock | TwoLevelCentroidIndex:
    return (
        TwoLevelCentroidIndex(centroids)
        if two_levels and len(centroids)
        else VectorBlock(centroids)
    )
