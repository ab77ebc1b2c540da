"""An in-memory random projection forest (Dasgupta and Freund, 2008) for use within one task."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from modelyard.functions.arrow import unit_rows


@dataclass(frozen=True)
class RandomProjectionForest:
    """Complete binary trees in heap layout: the root is 1, and node i has children 2i and 2i + 1.

    A vector goes right if its projection onto the node's unit normal exceeds the node's threshold
    in ``cuts``. Leaf ids are unique across the forest, and nearby ids share most of their path.
    """

    normals: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_trees: int, depth: int, seed: int
    ) -> RandomProjectionForest:
        """Split each node at the median along the direction between two of its vectors.

        The vectors are chosen at random, so directions tend to follow the variance in the data.
        Requires at least ``2**depth`` vectors.
        """
        rng, (n_samples, dim) = np.random.default_rng(seed), sample.shape
        normals = np.zeros((n_trees, 1 << depth, dim), np.float32)
        thresholds = np.zeros((n_trees, 1 << depth))
        for tree in range(n_trees):
            rows = sample
            for level_start in (1 << level for level in range(depth)):
                child_bounds = (
                    np.arange(2 * level_start + 1) * n_samples // (2 * level_start)
                )
                bounds = child_bounds[::2]
                midpoints = child_bounds[1::2]
                a, b = rows[rng.integers(bounds[:-1], bounds[1:], (2, level_start))]
                fallback = rng.standard_normal((level_start, dim))
                directions = np.where((a == b).all(axis=1)[:, None], fallback, a - b)
                normals[tree, level_start : 2 * level_start] = unit_rows(directions)
                nodes = np.repeat(
                    np.arange(level_start, 2 * level_start), np.diff(bounds)
                )
                projections = np.einsum("ij,ij->i", rows, normals[tree, nodes])
                order = np.lexsort([projections, nodes])
                rows = rows[order]
                projections = projections[order]
                thresholds[tree, level_start : 2 * level_start] = (
                    projections[midpoints - 1] + projections[midpoints]
                ) / 2
        return cls(normals, thresholds)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id in each tree, with shape ``(n_vectors, n_trees)``."""
        n_trees, n_leaves = self.cuts.shape
        leaf_ids = np.empty((len(vectors), n_trees), np.int32)
        for tree in range(n_trees):
            nodes = np.ones(len(vectors), np.intp)
            for _ in range(n_leaves.bit_length() - 1):
                projections = np.einsum("ij,ij->i", vectors, self.normals[tree, nodes])
                nodes = 2 * nodes + (projections > self.cuts[tree, nodes])
            leaf_ids[:, tree] = (tree - 1) * n_leaves + nodes
        return leaf_ids

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-first order, using one priority queue shared by all trees.

        Each branch not taken is queued with a cost equal to the sum of squared distances from the
        query to the hyperplanes that separate it from that branch.
        """
        n_trees, n_leaves = self.cuts.shape
        heap = [(0.0, tree, 1) for tree in range(n_trees)]
        while heap:
            cost, tree, node = heapq.heappop(heap)
            normals = self.normals[tree]
            thresholds = self.cuts[tree]
            while node < n_leaves:
                margin = float(query.dot(normals[node]) - thresholds[node])
                node = 2 * node + (margin > 0)
                heapq.heappush(heap, (cost + margin * margin, tree, node ^ 1))
            yield (tree - 1) * n_leaves + node
