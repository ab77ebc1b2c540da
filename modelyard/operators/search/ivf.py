"""Inverted file (IVF) search (Jégou, Douze and Schmid, 2011).

Each query probes only the lists whose centroids are nearest to it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from modelyard.functions.arrow import (
    batch_udf,
    to_lists,
    to_struct,
    unit_rows,
    with_struct_fields,
)
from modelyard.operators.search.blocks import VectorBlock, to_finite_matrix
from modelyard.operators.search.compressed import CompressedLists
from modelyard.operators.search.hierarchy import build_centroid_index
from modelyard.operators.search.kmeans import Centroids
from modelyard.operators.search.lists import (
    ListJoin,
    SearchLimits,
    StoredLists,
    VectorSet,
)
from modelyard.operators.vectors import l2_normalize
from modelyard.workspace import materialize


def ivf_add(
    df: DataFrame, centroids: np.ndarray, two_levels: bool = False
) -> DataFrame:
    """Assign each vector to its nearest centroid, adding ``list_id`` and ``centroid_cosine``.

    With ``two_levels``, the assignment is approximate; see ``TwoLevelCentroidIndex``.
    """
    centroid_index = build_centroid_index(centroids, two_levels)

    def assign(vectors: pa.Array) -> pa.Array:
        if not len(centroid_index.vectors):
            raise ValueError("there are no centroids to file vectors under")
        list_ids, cosines = centroid_index.closest(unit_rows(to_finite_matrix(vectors)))
        return to_struct(list_id=list_ids.astype(np.int32), centroid_cosine=cosines)

    assignment = batch_udf(assign, "struct<list_id: int, centroid_cosine: double>")(
        "vector"
    )
    return with_struct_fields(df, assignment)


def index_members(
    df: DataFrame, centroids: np.ndarray, two_levels: bool = False
) -> DataFrame:
    """Prepare rows for a stored index: assign lists with ``ivf_add`` and L2-normalize vectors."""
    assigned = l2_normalize(
        ivf_add(df.select("id", "vector"), centroids, two_levels), "vector"
    )
    return assigned.selectExpr("id", "list_id", "centroid_cosine", "unit AS vector")


class IvfIndex:
    """IVF index whose centroids are sent to every task and whose members stay in a DataFrame."""

    def __init__(
        self, join: ListJoin | StoredLists | CompressedLists, sizes: np.ndarray
    ):
        self.join = join
        self.centroids = join.centroids
        self.members = join.members
        self.sizes = sizes

    @classmethod
    def build(
        cls,
        base: DataFrame | VectorSet,
        centroids: Centroids,
        limits: SearchLimits = SearchLimits(),
        *,
        keep: bool = True,
    ) -> IvfIndex:
        """Build an index by assigning ``base`` to the centroids trained on it.

        Empty lists are dropped, unless the centroids use two levels. With ``keep=False``, a large
        base is not materialized, so assignments are recomputed whenever the members are read.
        """
        base = VectorSet.of(base)
        centroids = centroids.without_empty()
        members = ivf_add(base.rows, centroids.vectors, centroids.two_levels)
        if keep and base.n_bytes > limits.broadcast_bytes:
            members = materialize(members)
        sizes = None if keep else centroids.sizes
        return cls(
            ListJoin(members, centroids.vectors, base.n_bytes, limits, sizes),
            centroids.sizes,
        )

    def probe(
        self, queries: DataFrame, n_probe: int, min_candidates: int = 0
    ) -> DataFrame:
        """Add ``lists``, each query's nearest non-empty lists in order, and ``n_candidates``.

        A query probes more than ``n_probe`` lists if that is needed to reach ``min_candidates``.
        """
        non_empty_ids = np.flatnonzero(self.sizes)
        centroid_index = VectorBlock(self.centroids[non_empty_ids])
        sizes = self.sizes[non_empty_ids]

        def select_lists(vectors: pa.Array) -> pa.Array:
            unit_vectors = unit_rows(to_finite_matrix(vectors))
            ranked = np.empty((len(vectors), 0), int)
            if len(non_empty_ids):
                ranked, _ = centroid_index.nearest(
                    unit_vectors, max(n_probe, min_candidates)
                )
            n_preceding = np.cumsum(sizes[ranked], axis=1) - sizes[ranked]
            is_probed = (np.arange(ranked.shape[1]) < n_probe) | (
                n_preceding < min_candidates
            )
            lists = to_lists(
                is_probed.sum(axis=1),
                pa.array(non_empty_ids[ranked[is_probed]], pa.int32()),
            )
            return to_struct(
                lists=lists, n_candidates=(sizes[ranked] * is_probed).sum(axis=1)
            )

        probe_udf = batch_udf(
            select_lists, "struct<lists: array<int>, n_candidates: bigint>"
        )
        return with_struct_fields(queries, probe_udf("vector"))

    def search(
        self,
        queries: DataFrame,
        k: int = 1,
        n_probe: int = 1,
        *,
        min_candidates: int = 0,
        skip_self: bool = False,
    ) -> DataFrame:
        """Return the exact top ``k`` neighbours within each query's ``n_probe`` nearest lists."""
        return self.join.search(
            self.probe(queries, n_probe, min_candidates), k, skip_self
        )
