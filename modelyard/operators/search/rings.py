"""An IVF index whose clusters are split into rings, so angular bounds can prune most of them.

A ring holds a cluster's members within one range of angles from the centroid. Outliers fall into
separate outer rings, so they do not loosen the bounds for the rest of their cluster.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_union, count, expr

from modelyard.functions.arrow import map_batches, to_lists, unit_rows
from modelyard.operators.search.blocks import to_finite_matrix
from modelyard.operators.search.ivf import IvfIndex, ivf_add
from modelyard.operators.search.kmeans import COARSE_TOLERANCE, ivf_train
from modelyard.operators.search.lists import (
    ListJoin,
    SearchLimits,
    StoredLists,
    VectorSet,
    compute_list_sizes,
)
from modelyard.operators.search.sweep import BOUNDS_PER_BATCH, ProbeFilter, sweep_lists
from modelyard.sources.folders import is_reachable
from modelyard.sources.stored import StoredTable
from modelyard.workspace import materialize, shared_folder, new_work_folder

RING_COSINES = (0.9, 0.7, 0.5)
"""Cosine similarity thresholds between consecutive rings."""

N_RINGS = len(RING_COSINES) + 1

_ANGLE_TOLERANCE = 2e-4
"""Allows for the error in angular bounds caused by rounding cosines to nine decimals."""


def _cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def angle_lower_bounds(
    queries: np.ndarray,
    centroids: np.ndarray,
    min_angles: np.ndarray,
    max_angles: np.ndarray,
    reach: float,
) -> np.ndarray:
    """Return a lower bound on the angle between each query and the members of each ring.

    A member is at most ``max_angles`` from its centroid. It is at least ``min_angles`` from that
    centroid, and therefore from all centroids, including the one nearest to the query. It also
    lies beyond the hyperplane that bisects those two centroids. The bound is guaranteed only when
    ``reach`` is 1; a lower value overestimates the distance to that hyperplane.
    """
    cosines = queries @ centroids.T
    max_cosines = cosines.max(axis=1, keepdims=True)
    nearest_centroids = centroids[cosines.argmax(axis=1)]
    centroid_distances = np.sqrt(
        np.maximum(2 - 2 * nearest_centroids @ centroids.T, 1e-6)
    )
    to_plane = (
        np.arcsin(np.minimum((max_cosines - cosines) / centroid_distances, 1)) / reach
    )
    to_centroid = _cosines_to_angles(cosines)[..., None]
    to_nearest = _cosines_to_angles(max_cosines)[..., None]
    to_ring = np.maximum(to_centroid - max_angles, min_angles - to_nearest)
    return np.maximum(to_ring, to_plane[..., None]).reshape(
        len(queries), min_angles.size
    )


def _compute_ring_stats(
    members: DataFrame, n_lists: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each ring's member count and a two-row array of its minimum and maximum angles."""
    aggregations = count("*"), F.max("centroid_cosine"), F.min("centroid_cosine")
    stats = members.groupBy("list_id").agg(*aggregations).toArrow()
    list_ids, counts, *cosines = (column.to_numpy() for column in stats.columns)
    # Empty rings get infinite angles, so they are always pruned.
    sizes = np.zeros(n_lists, np.int64)
    angle_ranges = np.full((2, n_lists), np.inf)
    sizes[list_ids], angle_ranges[:, list_ids] = counts, _cosines_to_angles(cosines)
    return sizes, angle_ranges


class RingIndex:
    """An index of a non-empty base vector set, partitioned by ring.

    A large base is written to storage, and only the rings that queries probe are read.
    """

    def __init__(
        self, base: VectorSet, n_clusters: int, limits: SearchLimits, seed: int = 42
    ):
        trained = ivf_train(
            base, n_clusters, seed=seed, tolerance=COARSE_TOLERANCE
        ).without_empty()
        ring_expr = " + ".join(
            f"int(centroid_cosine < {cosine}D)" for cosine in RING_COSINES
        )
        members = ivf_add(base.rows, trained.vectors)
        members = members.withColumn(
            "list_id", expr(f"list_id * {N_RINGS} + {ring_expr}")
        )
        n_lists = N_RINGS * len(trained.vectors)
        spark = members.sparkSession
        is_small = base.n_bytes <= limits.broadcast_bytes
        self._sweeps = not is_small and is_reachable(shared_folder(spark))
        if is_small or self._sweeps:
            # For a large base, assignments are recomputed for the list files, its only stored copy.
            members = materialize(members) if is_small else members
            sizes, self._edges = _compute_ring_stats(members, n_lists)
            self._join = ListJoin(members, trained.vectors, base.n_bytes, limits, sizes)
        else:
            table = StoredTable(
                spark, new_work_folder(spark, "rings"), cluster_by="list_id"
            )
            list_stats = compute_list_sizes(table.replace(members).read(), n_lists)
            self._join = StoredLists(table, trained.vectors, *list_stats, limits)
            _, self._edges = _compute_ring_stats(self._join.members, n_lists)
        self._clusters = IvfIndex(self._join, trained.sizes)
        self._base, self.members = base.rows, self._clusters.members

    def search(
        self, queries: DataFrame, k: int, reach: float = 1.0, *, skip_self: bool = False
    ) -> DataFrame:
        """Return each query's top ``k`` neighbors. The search is exact when ``reach`` is 1."""
        if self._sweeps:
            # The rings to probe per query grow with the base, so select them inside its task.
            probe_filter = self._in_reach(reach)
            probes = self._with_own_rings(queries, k + skip_self)
            results = self._join.sweep(
                probes, queries.count(), k, skip_self, probe_filter
            )
            return results.drop("neighbor_centroid_cosine")
        probes = self.lists_in_reach(queries, k, reach, skip_self)
        if reach < 1:
            # Probe the rings that set the score threshold again, even if the filter pruned them.
            probes = self._with_own_rings(
                probes.withColumnRenamed("lists", "far"), k + skip_self
            )
            probes = probes.withColumn("lists", array_union("lists", "far")).drop("far")
        return self._join.search(probes, k, skip_self).drop("neighbor_centroid_cosine")

    def search_base(
        self, k: int, reach: float = 1.0, *, skip_self: bool = False
    ) -> DataFrame:
        """Run ``search`` with the base rows as queries, without storing or shuffling them again."""
        if not self._sweeps:
            return self.search(self._base, k, reach, skip_self=skip_self)
        probe_filter = self._in_reach(reach)
        n_neighbors = k + skip_self
        columns = self._base.columns
        files = self._join.list_files(n_neighbors)
        queries = files.as_queries(self._base.sparkSession).select(*columns)
        probes = self._with_own_rings(queries, n_neighbors)
        results = sweep_lists(
            probes, files, k, skip_self, self._join.limits.make_block, probe_filter
        )
        results = results.drop("neighbor_centroid_cosine")
        if (surplus := self._join.without_surplus_copies(n_neighbors).surplus) is None:
            return results
        # The files omit duplicates that can never rank in a top k, but those still need results.
        duplicates = materialize(surplus.select(*columns))
        return results.unionByName(
            self.search(duplicates, k, reach, skip_self=skip_self)
        )

    def _with_own_rings(self, queries: DataFrame, min_rows: int) -> DataFrame:
        """Add ``lists``: the rings of the nearest clusters that total at least ``min_rows``."""
        rings_expr = f"flatten(transform(lists, c -> sequence(c * {N_RINGS}, (c + 1) * {N_RINGS} - 1)))"
        probes = self._clusters.probe(queries, 1, min_rows).drop("n_candidates")
        return probes.withColumn("lists", expr(rings_expr))

    def _in_reach(self, reach: float) -> ProbeFilter:
        if not 0 < reach <= 1:
            raise ValueError(f"reach must be above 0 and at most 1, not {reach}")
        centroids = self._join.centroids
        angle_ranges = self._edges.reshape(2, -1, N_RINGS)

        def probe_filter(
            unit_vectors: np.ndarray, thresholds: np.ndarray
        ) -> np.ndarray:
            bounds = angle_lower_bounds(unit_vectors, centroids, *angle_ranges, reach)
            return bounds <= _cosines_to_angles(thresholds)[:, None] + _ANGLE_TOLERANCE

        return probe_filter

    def lists_in_reach(
        self, queries: DataFrame, k: int, reach: float = 1.0, skip_self: bool = False
    ) -> DataFrame:
        """Add each query's score threshold and the rings to probe.

        ``floor`` is the k-th best score in the nearest clusters, and ``lists`` holds the rings
        that may contain a score at least that high.
        """
        probe_filter = self._in_reach(reach)
        initial_probes = self._with_own_rings(
            queries.select("id", "vector"), k + skip_self
        )
        initial_results = self._join.search(initial_probes, k, skip_self)
        thresholds = initial_results.filter(f"rank = {k}").selectExpr(
            "id", "score AS floor"
        )
        with_thresholds = queries.join(thresholds, "id", "left").fillna(-1.0, ["floor"])

        # An outlier query probes every ring, so use smaller chunks as the ring count grows.
        chunk_size = max(1, BOUNDS_PER_BATCH // self._edges[0].size)

        def add_lists(batch: pa.RecordBatch) -> Iterable[pa.RecordBatch]:
            for start in range(0, batch.num_rows, chunk_size):
                chunk = batch.slice(start, chunk_size)
                unit_vectors = unit_rows(to_finite_matrix(chunk["vector"]))
                probe_mask = probe_filter(unit_vectors, np.asarray(chunk["floor"]))
                lists = to_lists(
                    probe_mask.sum(axis=1),
                    pa.array(np.nonzero(probe_mask)[1], pa.int32()),
                )
                yield chunk.append_column("lists", lists)

        schema = with_thresholds.selectExpr(
            "*", "CAST(NULL AS array<int>) AS lists"
        ).schema
        return map_batches(with_thresholds, add_lists, schema)
