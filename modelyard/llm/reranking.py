"""Rerank candidates by exact Euclidean distance within a single task.

A matrix product computes many squared distances at once, but floating-point cancellation makes them
approximate. Bounds based on the worst-case rounding error prune most pairs, and exact distances are
computed from element-wise differences only for the remaining ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from modelyard.functions.arrow import positions_within_groups, to_matrix
from modelyard.llm.text_arrays import is_run_start

_MAX_BLOCK_CELLS = 1 << 18
"""Approximate cell limit for an intermediate matrix. A block always holds at least one row."""

_PAIR_DTYPE = np.dtype([("query", np.intp), ("row", np.intp), ("score", np.float64)])

LeafGroup = tuple[np.ndarray, slice]
"""Query indices and the range of candidate rows to compare each of those queries against."""


class Points:
    """The ids, ``embedding`` vectors and squared norms of a set of rows, as NumPy arrays."""

    def __init__(self, rows: pa.Table | pa.RecordBatch, id_column: str = "vec_id"):
        self.ids = np.asarray(rows[id_column])
        self.vectors = to_matrix(rows["embedding"], np.float64)
        self.squares = np.einsum("ij,ij->i", self.vectors, self.vectors)


def _chunks(n_rows: int, cells_per_row: int) -> Iterator[slice]:
    step = max(_MAX_BLOCK_CELLS // max(cells_per_row, 1), 1)
    return (slice(start, start + step) for start in range(0, n_rows, step))


def _score_pairs(
    queries: Points, candidates: Points, query_indices: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    pairs = np.empty(len(rows), _PAIR_DTYPE)
    pairs["query"], pairs["row"] = query_indices, rows
    for chunk in _chunks(len(rows), candidates.vectors.shape[1]):
        differences = (
            candidates.vectors[rows[chunk]] - queries.vectors[query_indices[chunk]]
        )
        pairs["score"][chunk] = np.sqrt(
            np.square(differences, out=differences).sum(axis=1)
        )
    return pairs


def _best(queries: Points, candidates: Points, pairs: np.ndarray, k: int) -> np.ndarray:
    pairs = pairs[
        np.lexsort([pairs["score"], candidates.ids[pairs["row"]], pairs["query"]])
    ]
    ids = candidates.ids[pairs["row"]]
    is_first = is_run_start(pairs["query"]) | is_run_start(ids)
    pairs = pairs[is_first & (ids != queries.ids[pairs["query"]])]
    pairs = pairs[np.lexsort([pairs["score"], pairs["query"]])]
    return pairs[positions_within_groups(np.bincount(pairs["query"])) < k]


def nearest(
    queries: Points, candidates: Points, leaf_groups: Iterable[LeafGroup], k: int
) -> np.ndarray:
    """Return ``query``, ``row`` and ``score`` for the ``k`` nearest candidates in each query's leaf groups.

    The query's own id is excluded and ties are broken by the smaller id. Duplicate ids count once,
    using their nearest vector.
    """
    relative_error = 8 * (candidates.vectors.shape[1] + 4) * np.finfo(np.float64).eps
    thresholds = np.full(len(queries.ids), np.inf)
    results = [np.empty(0, _PAIR_DTYPE)]
    for group_queries, rows in leaf_groups:
        _, distinct_indices = np.unique(candidates.ids[rows], return_index=True)
        for chunk in _chunks(len(group_queries), rows.stop - rows.start):
            query_indices = group_queries[chunk]
            sq_norm_sums = (
                queries.squares[query_indices, None] + candidates.squares[rows]
            )
            approx_sq_dists = (
                sq_norm_sums
                - 2 * queries.vectors[query_indices] @ candidates.vectors[rows].T
            )
            error = relative_error * sq_norm_sums
            # Bound by the nearest k + 1 distinct ids, since at most one of them is the query's own.
            if len(distinct_indices) > k:
                upper_bounds = np.partition(
                    (approx_sq_dists + error).take(distinct_indices, axis=1), k
                )[:, k]
                thresholds[query_indices] = np.fmin(
                    thresholds[query_indices], upper_bounds
                )
            i, j = np.nonzero(
                ~(approx_sq_dists - error > thresholds[query_indices, None])
            )
            pairs = _score_pairs(queries, candidates, query_indices[i], rows.start + j)
            has_ties = len(pairs) > (k + 1) * len(query_indices)
            results.append(_best(queries, candidates, pairs, k) if has_ties else pairs)
    return _best(queries, candidates, np.concatenate(results), k)
