"""Maximum inner product search over integer vectors sorted by norm, within a single task.

A query's *threshold* is the score and id of its k-th best row so far. Two Cauchy-Schwarz bounds
prune the rows that cannot reach it (Li, Chan, Yiu and Mamoulis, 2017):

- No score exceeds the product of the two norms. Norms are descending, so the scan can stop early.
- After a rotation onto the leading singular vectors, no score exceeds the partial sum over those
  directions plus the product of the two residual norms.

Bounds are floats, padded to cover any rounding error. The remaining rows are scored in integers.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from modelyard.functions.arrow import positions_within_groups

INT64_INFO = np.iinfo(np.int64)

BOUND_TOLERANCE = 1e-9
"""Every bound is increased by this fraction of the product of the two norms."""

_QUERIES_PER_SCAN = 256
_MAX_STRIP_ROWS = 2048
_MAX_GATHER_VALUES = 1 << 18
_RESULT_DTYPE = np.dtype([("query", np.intp), ("id", np.int64), ("score", np.int64)])


class RotatedVectors(NamedTuple):
    """Vectors with ``bounds`` rows whose inner products are upper bounds on the exact scores."""

    ids: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, ids: np.ndarray, vectors: np.ndarray, directions: np.ndarray
    ) -> RotatedVectors:
        points = vectors.astype(np.float64)
        norms = np.linalg.norm(points, axis=1)
        projections = points @ directions.T
        points -= projections @ directions
        residual_norms = np.linalg.norm(points, axis=1)
        return cls(
            ids,
            vectors,
            norms,
            np.column_stack(
                [projections, residual_norms, BOUND_TOLERANCE**0.5 * norms]
            ),
        )

    def take(self, rows: slice | np.ndarray) -> RotatedVectors:
        return RotatedVectors(*(values[rows] for values in self))


def exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise inner products, clamped to the int64 range on overflow."""
    scores = np.einsum("ij,ij->i", left, right, dtype=np.int64)
    if (
        np.iinfo(left.dtype).min * np.iinfo(right.dtype).min * left.shape[1]
        > INT64_INFO.max
    ):
        may_overflow = (
            np.abs(left * right.astype(np.float64)).sum(axis=1) > INT64_INFO.max / 2
        )
        exact_scores = (
            left[may_overflow].astype(object) * right[may_overflow].astype(object)
        ).sum(axis=1)
        scores[may_overflow] = exact_scores.clip(INT64_INFO.min, INT64_INFO.max)
    return scores


class NormScanner:
    """Top-k search over ``rows``, which must be sorted by descending norm, then vector, then id."""

    def __init__(self, rows: RotatedVectors, k: int):
        # Keep only the first k + 1 copies of a vector; the extra one covers an excluded self-match.
        is_needed = np.ones(len(rows.ids), bool)
        is_needed[k + 1 :] = (rows.vectors[k + 1 :] != rows.vectors[: -k - 1]).any(
            axis=1
        )
        self.rows, self.k = rows.take(is_needed), k
        self.n_bounded = self.n_scored = 0

    def search(
        self, queries: RotatedVectors, thresholds: np.ndarray, threshold_ids: np.ndarray
    ) -> np.ndarray:
        """Return up to k ``id, score`` records per ``query`` index that reach its threshold."""
        results = [np.empty(0, _RESULT_DTYPE)]
        for start in range(0, len(queries.ids), _QUERIES_PER_SCAN):
            batch = slice(start, start + _QUERIES_PER_SCAN)
            results.append(
                self._scan(
                    queries.take(batch),
                    thresholds[batch].copy(),
                    threshold_ids[batch].copy(),
                )
            )
            results[-1]["query"] += start
        return np.concatenate(results)

    def _scan(
        self, queries: RotatedVectors, thresholds: np.ndarray, threshold_ids: np.ndarray
    ) -> np.ndarray:
        best, start = np.empty(0, _RESULT_DTYPE), 0
        while start < len(self.rows.ids):
            # Start with small blocks to establish a threshold before scanning many rows.
            stop = start + min(max(start, self.k + 1), _MAX_STRIP_ROWS)
            block = self.rows.take(slice(start, stop))
            min_scores = thresholds.astype(np.float64)
            min_scores[thresholds == INT64_INFO.min] = -np.inf
            active = np.flatnonzero(
                queries.lengths * block.lengths[0] * (1 + BOUND_TOLERANCE) >= min_scores
            )
            if not len(active):
                break
            is_candidate = (
                queries.bounds[active] @ block.bounds.T >= min_scores[active, None]
            )
            self.n_bounded += is_candidate.size
            i, j = np.divmod(np.flatnonzero(is_candidate), len(block.ids))
            pairs = self._score(queries, block, active[i], j)

            threshold = thresholds[pairs["query"]]
            threshold_id = threshold_ids[pairs["query"]]
            qualifies = (pairs["score"] > threshold) | (
                (pairs["score"] == threshold) & (pairs["id"] <= threshold_id)
            )
            best = np.concatenate(
                [best, pairs[qualifies & (pairs["id"] != queries.ids[pairs["query"]])]]
            )
            best = best[np.lexsort([best["id"], ~best["score"], best["query"]])]
            ranks = positions_within_groups(np.bincount(best["query"]))
            kth_best = best[ranks == self.k - 1]
            best = best[ranks < self.k]
            thresholds[kth_best["query"]], threshold_ids[kth_best["query"]] = (
                kth_best["score"],
                kth_best["id"],
            )
            start = stop
        return best

    def _score(
        self,
        queries: RotatedVectors,
        block: RotatedVectors,
        i: np.ndarray,
        j: np.ndarray,
    ) -> np.ndarray:
        pairs = np.empty(len(i), _RESULT_DTYPE)
        batch_size = _MAX_GATHER_VALUES // block.vectors.shape[1] + 1
        pairs["query"], pairs["id"] = i, block.ids[j]
        for start in range(0, len(i), batch_size):
            batch = slice(start, start + batch_size)
            pairs["score"][batch] = exact_inner_products(
                queries.vectors[i[batch]], block.vectors[j[batch]]
            )
        self.n_scored += len(i)
        return pairs
