"""Top-k search by matrix multiplication, run per task on a bounded block of queries and base rows."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, IntegerType, StructType

from modelyard.functions.arrays import MIN_NORM
from modelyard.functions.arrow import (
    list_lengths,
    positions_within_groups,
    to_matrix,
    unit_rows,
)

SCORE_SCALE = 1e9
ROUTING_COLUMNS = ("vector", "list_id", "lists", "floor")
"""Columns used internally by a search and excluded from its result."""

_QUERIES_PER_MATMUL = 128
_SCORES_PER_MATMUL = 1 << 23
_MATMULS_PER_GATHER = 32
"""Scoring one gathered pair costs about as much as this many pairs in a dense matrix product."""


def result_schema(queries: DataFrame, members: DataFrame) -> StructType:
    """Return the output schema of ``ListSearcher.match`` for these inputs."""
    schema = StructType()
    for prefix, df in (("", queries), ("neighbor_", members)):
        for field in df.schema:
            if field.name not in ROUTING_COLUMNS:
                schema.add(prefix + field.name, field.dataType)
    return schema.add("rank", IntegerType()).add("score", DoubleType())


def to_finite_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = to_matrix(vectors)
    if not np.isfinite(matrix).all():
        raise ValueError("vectors must hold only finite numbers")
    return matrix


class VectorBlock:
    """An in-memory block of base vectors to search. Ties are broken by lowest row index."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self._rough_error = (vectors.shape[1] + 4) * np.finfo(np.float32).eps

    @cached_property
    def _norms(self) -> np.ndarray:
        squared_norms = np.einsum(
            "ij,ij->i", self.vectors, self.vectors, dtype=np.float64
        )
        return np.maximum(np.sqrt(squared_norms), MIN_NORM)

    @cached_property
    def _single_precision(self) -> np.ndarray:
        unit_vectors = np.empty(self.vectors.shape, np.float32)
        return np.divide(self.vectors, self._norms[:, None], out=unit_vectors)

    @cached_property
    def _earlier_copies(self) -> np.ndarray:
        seen = defaultdict(count)
        return np.array([next(seen[vector.tobytes()]) for vector in self.vectors])

    def nearest(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and rounded cosines of each unit-length query's top ``k``, best first.

        A single-precision pass prunes most rows; the rest are ranked in double precision.
        """
        k = min(k, len(self.vectors))
        rows = np.empty((len(queries), k), np.int64)
        scores = np.empty((len(queries), k))
        batch_size = np.clip(
            _SCORES_PER_MATMUL // len(self.vectors), 1, _QUERIES_PER_MATMUL
        )
        for start in range(0, len(queries), batch_size):
            batch = slice(start, start + batch_size)
            is_candidate = self._contenders(queries[batch], k)
            rows[batch], scores[batch] = self._rank(queries[batch], is_candidate, k)
        return rows, scores

    def closest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Like ``nearest``, but return only the best row for each query."""
        rows, scores = self.nearest(queries, 1)
        return rows[:, 0], scores[:, 0]

    def cosines(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the rounded cosine of each unit-length query with its paired row in ``rows``."""
        products = np.einsum("ij,ij->i", queries, self.vectors[rows])
        return np.rint(products / self._norms[rows] * SCORE_SCALE) / SCORE_SCALE

    def _contenders(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return a query-by-row mask of the candidates for each query's top ``k``."""
        approx_scores = queries.astype(np.float32) @ self._single_precision.T
        n_stripes = 1 if k == 1 else min(len(self.vectors), 16 * k)
        n_aligned = len(self.vectors) // n_stripes * n_stripes
        stripe_max = (
            approx_scores[:, :n_aligned]
            .reshape(len(queries), -1, n_stripes)
            .max(axis=1)
        )
        # k distinct stripes reach this score, so it is a lower bound on the k-th best score.
        threshold = np.partition(stripe_max, -k, axis=1)[:, [-k]]
        is_candidate = approx_scores >= threshold - self._rough_error
        if np.count_nonzero(is_candidate) > 4 * k * _QUERIES_PER_MATMUL:
            # This many ties suggests duplicate vectors; only the first k copies can be in the top k.
            is_candidate &= self._earlier_copies < k
        return is_candidate

    def _rank(
        self, queries: np.ndarray, is_candidate: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        query_idx, row_idx = np.divmod(np.flatnonzero(is_candidate), len(self.vectors))
        if len(row_idx) * _MATMULS_PER_GATHER > is_candidate.size:
            products = (queries @ self.vectors.T)[query_idx, row_idx]
        else:
            products = np.einsum("ij,ij->i", queries[query_idx], self.vectors[row_idx])
        scaled_scores = np.rint(products / self._norms[row_idx] * SCORE_SCALE)
        # A composite key sorts by query, then descending score; the stable sort keeps row order.
        order = np.argsort(query_idx * 4 * SCORE_SCALE - scaled_scores, stable=True)
        top_idx = order[
            np.searchsorted(query_idx, np.arange(len(queries)))[:, None] + np.arange(k)
        ]
        return row_idx[top_idx], scaled_scores[top_idx] / SCORE_SCALE

    def may_reach(self, queries: np.ndarray, min_scores: np.ndarray) -> np.ndarray:
        """Return False for each unit-length query whose minimum score no row can reach."""
        batches = np.array_split(queries, 1 + len(queries) // (2 * _QUERIES_PER_MATMUL))
        best = np.concatenate(
            [(batch @ self._single_precision.T).max(axis=1) for batch in batches]
        )
        return best >= min_scores - self._rough_error


class ProjectedVectorBlock(VectorBlock):
    """A block that selects candidates by projecting onto a few orthonormal ``directions``.

    A projected vector holds a unit vector's components along them and the norm of the residual.
    The dot product of two projected vectors is therefore an upper bound on the original cosine.
    """

    def __init__(self, vectors: np.ndarray, directions: np.ndarray):
        super().__init__(vectors)
        self.directions = directions

    def _narrowed(self, unit_vectors: np.ndarray) -> np.ndarray:
        components = unit_vectors @ self.directions.T
        residual_norms = np.linalg.norm(
            unit_vectors - components @ self.directions, axis=1
        )
        return np.column_stack([components, residual_norms]).astype(np.float32)

    @cached_property
    def _narrow(self) -> np.ndarray:
        return self._narrowed(self.vectors / self._norms[:, None])

    def _contenders(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Score a shortlist exactly, then keep all rows whose bound reaches its k-th best score."""
        bounds = self._narrowed(queries) @ self._narrow.T
        shortlist_size = min(3 * k, len(self.vectors))
        shortlist = np.argpartition(bounds, -shortlist_size, axis=1)[
            :, -shortlist_size:
        ]
        cosines = (
            np.einsum("qd,qrd->qr", queries, self.vectors[shortlist])
            / self._norms[shortlist]
        )
        threshold = np.partition(cosines, -k, axis=1)[:, [-k]]
        is_candidate = bounds >= threshold - 2 * self._rough_error
        if np.count_nonzero(is_candidate) * _MATMULS_PER_GATHER > is_candidate.size:
            # With this many candidates, a float32 product of the full vectors prunes them faster.
            is_candidate &= super()._contenders(queries, k)
        return is_candidate


class ListSearcher:
    """Search base rows grouped by ``list_id``. Each query specifies the ``lists`` to probe."""

    def __init__(
        self,
        table: pa.Table,
        make_block: Callable[[np.ndarray], VectorBlock] = VectorBlock,
    ):
        self.make_block = make_block
        self.table = table.sort_by(
            [("list_id", "ascending"), ("id", "ascending")]
        ).combine_chunks()

    @cached_property
    def _lists(self) -> dict[int, tuple[int, VectorBlock]]:
        vectors = to_finite_matrix(self.table["vector"])
        ids, starts = np.unique(self.table["list_id"], return_index=True)
        blocks = map(self.make_block, np.split(vectors, starts[1:]))
        return {
            list_id: (start, block)
            for list_id, start, block in zip(ids, starts, blocks)
        }

    @cached_property
    def _id_order(self) -> np.ndarray:
        return np.asarray(pc.rank(self.table["id"]))

    def match(self, queries: pa.Table, k: int, skip_self: bool) -> pa.Table:
        """Return each query's top ``k`` members. A ``floor`` column sets a minimum score."""
        query_idx, member_idx, scores = self._candidates(queries, k + skip_self)
        mask = np.ones(len(query_idx), bool)
        if skip_self:
            not_self = pc.not_equal(
                queries["id"].take(query_idx), self.table["id"].take(member_idx)
            )
            mask &= np.asarray(not_self, bool)
        if "floor" in queries.column_names:
            mask &= scores >= np.asarray(queries["floor"])[query_idx]
        query_idx = query_idx[mask]
        member_idx = member_idx[mask]
        scores = scores[mask]
        return build_top_k_results(
            queries, self.table, self._id_order, query_idx, member_idx, scores, k
        )

    def _candidates(self, queries: pa.Table, k: int) -> tuple[np.ndarray, ...]:
        """Return query indices, member indices and scores of the top ``k`` in each probed list."""
        unit_vectors = unit_rows(to_finite_matrix(queries["vector"]))
        probed_lists = np.asarray(pc.list_flatten(queries["lists"]))
        list_order = np.argsort(probed_lists, stable=True)
        query_idx = np.repeat(np.arange(len(queries)), list_lengths(queries["lists"]))[
            list_order
        ]
        ids, starts = np.unique(probed_lists[list_order], return_index=True)

        min_scores = (
            np.asarray(queries["floor"]) if "floor" in queries.column_names else None
        )
        unit_vectors_f32 = unit_vectors.astype(np.float32)
        parts = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for list_id, rows in zip(ids, np.split(query_idx, starts[1:])):
            if list_id not in self._lists:
                continue
            start, block = self._lists[list_id]
            if min_scores is not None:
                rows = rows[block.may_reach(unit_vectors_f32[rows], min_scores[rows])]
            top_idx, scores = block.nearest(unit_vectors[rows], k)
            parts.append(
                (
                    np.repeat(rows, top_idx.shape[1]),
                    start + top_idx.ravel(),
                    scores.ravel(),
                )
            )
        return tuple(map(np.concatenate, zip(*parts)))


def build_top_k_results(
    queries: pa.Table,
    members: pa.Table,
    id_order: np.ndarray,
    query_idx: np.ndarray,
    member_idx: np.ndarray,
    scores: np.ndarray,
    k: int,
) -> pa.Table:
    """Build each query's top-``k`` result rows from scored (query, member) index pairs."""
    n_matches = np.bincount(query_idx, minlength=len(queries))
    rank = positions_within_groups(n_matches) + 1
    top_idx = np.lexsort((id_order[member_idx], -scores, query_idx))[rank <= k]
    unmatched = np.flatnonzero(n_matches == 0)

    def pad_with_nulls(values: np.ndarray) -> pa.Array:
        values = pa.array(values)
        return pa.concat_arrays([values, pa.nulls(len(unmatched), values.type)])

    query_rows = drop_routing_columns(queries).take(
        np.concatenate([query_idx[top_idx], unmatched])
    )
    neighbor_rows = drop_routing_columns(members).take(
        pad_with_nulls(member_idx[top_idx])
    )
    return pa.table(
        dict(zip(query_rows.column_names, query_rows.columns))
        | {
            f"neighbor_{name}": neighbor_rows[name]
            for name in neighbor_rows.column_names
        }
        | {"rank": pad_with_nulls(rank[rank <= k].astype(np.int32))}
        | {"score": pad_with_nulls(scores[top_idx])}
    )


def drop_routing_columns(table: pa.Table) -> pa.Table:
    return table.select(
        [name for name in table.column_names if name not in ROUTING_COLUMNS]
    )
