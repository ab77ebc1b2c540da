"""Faster k-NN search using adaptive per-query probing and low-dimensional projections."""

from __future__ import annotations

import math
from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count

from modelyard.functions.arrow import unit_rows
from modelyard.operators.search.blocks import ProjectedVectorBlock
from modelyard.operators.search.exact import ExactSearch, knn_join
from modelyard.operators.search.ivf import IvfIndex
from modelyard.operators.search.lists import SearchLimits, VectorSet
from modelyard.operators.search.rings import RingIndex
from modelyard.operators.sums import second_moments
from modelyard.workspace import materialize

RECALL_SAMPLE_SIZE = 512
"""Approximate number of queries sampled and searched exactly to measure recall."""


def probe_depths(
    index: IvfIndex,
    queries: DataFrame,
    k: int,
    max_probe: int,
    *,
    skip_self: bool = False,
) -> DataFrame:
    """Return each query's exact top ``k``, with the number of probes to find each as ``depth``.

    The depth is null beyond ``max_probe``. ``probe_order`` holds the query's nearest IVF lists.
    """
    members = index.members.selectExpr("id", "vector", "list_id AS list")
    probes = index.probe(queries, max_probe).selectExpr(
        "id", "vector", "lists AS probe_order"
    )
    neighbors = ExactSearch(members, index.join.limits).search(
        probes, k, skip_self=skip_self
    )
    depth = "nullif(array_position(probe_order, neighbor_list), 0) AS depth"
    return neighbors.selectExpr("id", "rank", "probe_order", depth)


def estimate_n_probes(index: IvfIndex, k: int, recall: float, seed: int = 42) -> int:
    """Estimate the number of probes needed to reach ``recall``, using sampled index members."""
    queries = VectorSet(index.members.select("id", "vector")).sample(
        RECALL_SAMPLE_SIZE, seed
    )
    depths = probe_depths(index, queries, k, len(index.sizes), skip_self=True)
    return depths.selectExpr(f"int(ceil(percentile(depth, {recall})))").first()[0] or 1


def measure_recall(
    results: DataFrame, queries: VectorSet, base: VectorSet, k: int, seed: int = 42
) -> float | None:
    """Measure recall@k of ``results`` against an exact search on a sample of the queries.

    A neighbour that ties with the true k-th neighbour also counts as a hit.
    """
    ground_truth = knn_join(queries.sample(RECALL_SAMPLE_SIZE, seed), base, k).filter(
        "rank > 0"
    )
    thresholds = materialize(
        ground_truth.groupBy("id").agg(
            F.min("score").alias("floor"), count("*").alias("n")
        )
    )
    n_hits = (
        results.join(broadcast(thresholds), "id")
        .filter("score >= floor - 1e-6")
        .count()
    )
    return thresholds.selectExpr(f"try_divide({n_hits}, sum(n))").first()[0]


def approximate_knn(
    queries: DataFrame | VectorSet,
    base: DataFrame | VectorSet,
    k: int,
    *,
    reach: float = 0.4,
    n_clusters: int | None = None,
    skip_self: bool = False,
    seed: int = 42,
    limits: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Return ``k`` approximate nearest neighbours per query.

    The base is partitioned into ``n_clusters``, by default about sqrt(n). A query searches its own
    cluster, then those whose boundary lies within ``reach`` times the distance to its k-th
    neighbour there. Queries in dense clusters therefore stay local, while outliers probe more
    clusters. A neighbour within that fraction of the distance is never missed, and a ``reach`` of
    1 is exact.
    """
    queries = VectorSet.of(queries)
    base = VectorSet.of(base)
    if not base.n_rows:
        return knn_join(queries, base, k, limits)
    index = RingIndex(base, n_clusters or 1 + math.isqrt(base.n_rows), limits, seed)
    if queries.rows is base.rows:
        return index.search_base(k, reach, skip_self=skip_self)
    return index.search(queries.rows, k, reach, skip_self=skip_self)


def projected_knn(
    queries: DataFrame,
    base: DataFrame | VectorSet,
    k: int,
    *,
    width: int = 32,
    limits: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Select candidates on a ``width``-dimensional projection, then rerank on the full vectors.

    The projection consists of the base's principal directions and the residual norm. Each
    candidate set expands until all other rows are ruled out, so the result is exact regardless of
    the vectors' rank.
    """
    base = VectorSet.of(base)
    moments = second_moments(base.rows, "vector", base.width, unit_rows)
    directions = np.linalg.eigh(moments).eigenvectors.T[::-1][: width - 1].copy()
    block_factory = partial(ProjectedVectorBlock, directions=directions)
    return knn_join(queries, base, k, replace(limits, make_block=block_factory))
