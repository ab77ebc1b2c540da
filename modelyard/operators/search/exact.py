"""Exact k-nearest-neighbour search."""

from __future__ import annotations

import math
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame

from modelyard.operators.search.kmeans import max_lists
from modelyard.operators.search.lists import ListJoin, SearchLimits, VectorSet
from modelyard.operators.search.rings import RingIndex


def knn_join(
    queries: DataFrame | VectorSet,
    base: DataFrame | VectorSet,
    k: int,
    limits: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Return each query's ``k`` nearest base rows, or all base rows if there are fewer."""
    return ExactSearch(base, limits).search(queries, k)


def nn_classify(neighbors: DataFrame, label: str) -> DataFrame:
    """Return one row per query, with its nearest neighbour's label as ``predicted``.

    ``is_correct`` is false where the query has no neighbour or either label is null.
    """
    return neighbors.filter("coalesce(rank, 1) = 1").selectExpr(
        "*",
        f"neighbor_{label} AS predicted",
        f"(neighbor_{label} = {label}) IS TRUE AS is_correct",
    )


class ExactSearch:
    """Exact search over a base set that is prepared once and reused across searches.

    A small base is broadcast. For a large base and a small query set, the queries are broadcast
    instead. When both sides are large, the base is indexed in a ``RingIndex``, which prunes rows
    that provably cannot be among a query's nearest neighbours. With ``many_searches``, a large base
    is always indexed and is never rescanned.
    """

    def __init__(
        self,
        base: DataFrame | VectorSet,
        limits: SearchLimits = SearchLimits(),
        *,
        many_searches: bool = False,
    ):
        self.many_searches = many_searches
        self.base = VectorSet.of(base)
        self.limits = limits
        single_list = self.base.rows.selectExpr("*", "0 AS list_id")
        self._flat = ListJoin(single_list, np.zeros((1, 0)), self.base.n_bytes, limits)

    def search(
        self, queries: DataFrame | VectorSet, k: int = 1, *, skip_self: bool = False
    ) -> DataFrame:
        """Return each query's ``k`` nearest neighbours.

        ``skip_self`` excludes the base row that has the same id as the query.
        """
        queries = VectorSet.of(queries)
        limits = self.limits
        if not self._flat.fits_broadcast and self.many_searches:
            return self._rings.search(queries.rows, k, skip_self=skip_self)
        n_base = self.base.n_rows
        if (
            n_base <= limits.tile_rows
            or n_base * queries.n_rows <= limits.flat_pairs
            or (not self._flat.fits_broadcast and queries.are_few(limits))
        ):
            flat_queries = queries.rows.selectExpr("*", "array(0) AS lists")
            return self._flat.search(flat_queries, k, skip_self)
        return self._rings.search(queries.rows, k, skip_self=skip_self)

    @cached_property
    def _rings(self) -> RingIndex:
        # Capping the cluster count is safe: fewer clusters prune less but give the same results.
        n_clusters = math.ceil(self.base.n_rows / self.limits.list_rows)
        return RingIndex(
            self.base, min(n_clusters, max_lists(self.base.width)), self.limits
        )
