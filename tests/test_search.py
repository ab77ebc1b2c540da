"""Tests comparing the search operators with brute force under each physical strategy."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from modelyard.operators.search import (
    ExactSearch,
    IvfIndex,
    SearchLimits,
    VectorSet,
    approximate_knn,
    index_members,
    ivf_add,
    ivf_train,
    knn_join,
    nn_classify,
    projected_knn,
)
from modelyard.operators.search.blocks import VectorBlock, ProjectedVectorBlock
from modelyard.operators.search.rings import (
    N_RINGS,
    RING_COSINES,
    RingIndex,
    angle_lower_bounds,
)
from modelyard.operators.search.tiles import ShardLayout
from modelyard.sources.index_store import IndexStore
from tests.brute_force import unit
from tests.support import (
    assert_same_rows,
    executed_plan,
    collect_by_key,
    collect_sorted_tuples,
)

STRATEGIES = {
    "broadcast base": SearchLimits(),
    "broadcast clusters": SearchLimits(tile_rows=2, flat_pairs=0, list_rows=40),
    "tiles": SearchLimits(broadcast_bytes=0, tile_rows=150),
    "tiled clusters": SearchLimits(
        broadcast_bytes=0, tile_rows=100, flat_pairs=0, list_rows=40
    ),
}


def clustered_points(n: int, seed: int = 0) -> np.ndarray:
    """Generate ten tight clusters plus outliers. A third of the rows are the same vector."""
    rng = np.random.default_rng(seed)
    points = np.eye(16)[rng.integers(0, 10, n)] + rng.normal(0, 0.08, (n, 16))
    points[1::10] = rng.normal(0, 1, points[1::10].shape)
    points *= rng.uniform(0.5, 20, (n, 1))
    points[::3] = np.arange(16)
    return points.astype(np.float32)


def frame(spark, points: np.ndarray, **columns):
    table = pa.table({"id": np.arange(len(points)), "vector": list(points), **columns})
    return spark.createDataFrame(table).repartition(5)


def brute_force_neighbours(
    queries, base, k: int, skip_self: bool = False
) -> list[tuple]:
    rows = []
    for i, scores in enumerate((unit(queries) @ unit(base).T).round(9)):
        order = [
            j for j in np.argsort(-scores, stable=True) if not (skip_self and j == i)
        ]
        rows += [
            (i, int(j), rank, float(scores[j])) for rank, j in enumerate(order[:k], 1)
        ]
    return rows


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_exact_self_search_matches_brute_force(spark, strategy):
    points = clustered_points(600)
    df = frame(spark, points)
    result = ExactSearch(df, STRATEGIES[strategy]).search(df, 4, skip_self=True)
    assert_same_rows(
        collect_sorted_tuples(result),
        brute_force_neighbours(points, points, 4, skip_self=True),
    )
    assert not any(
        join in executed_plan(result) for join in ("Cartesian", "NestedLoop")
    )


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_base_smaller_than_k_returns_all_rows_with_ties_broken_by_id(spark, strategy):
    base = frame(spark, np.array([[2.0, 0], [5, 0], [3, 4]]), label=["a", None, "c"])
    query = frame(spark, np.array([[1, 0]], np.float32), label=["a"])
    result = knn_join(query, base, 10, STRATEGIES[strategy])
    assert result.columns == [
        "id",
        "label",
        "neighbor_id",
        "neighbor_label",
        "rank",
        "score",
    ]
    assert [row[2:] for row in collect_sorted_tuples(result)] == [
        (0, "a", 1, 1),
        (1, None, 2, 1),
        (2, "c", 3, 0.6),
    ]


def test_small_query_set_scans_large_base_without_cogroup(spark):
    points = clustered_points(600)
    query_points = clustered_points(5, seed=1)
    limits = SearchLimits(broadcast_bytes=1000)
    result = knn_join(frame(spark, query_points), frame(spark, points), 3, limits)
    assert_same_rows(
        collect_sorted_tuples(result), brute_force_neighbours(query_points, points, 3)
    )
    assert "CoGroup" not in executed_plan(result)


def test_query_without_candidates_is_retained_and_marked_incorrect(spark):
    query = frame(spark, np.array([[1.0, 0]]), label=["a"])
    predictions = nn_classify(knn_join(query, query.filter("id < 0"), 3), "label")
    assert collect_sorted_tuples(
        predictions.select("id", "score", "predicted", "is_correct")
    ) == [(0, None, None, False)]


@pytest.mark.parametrize("vector", [None, [1.0], [1.0, float("nan")]])
def test_invalid_vector_raises(spark, vector):
    df = spark.createDataFrame(
        [(0, [1.0, 0.0]), (1, vector)], "id int, vector array<float>"
    )
    with pytest.raises(PythonException, match="vectors must"):
        knn_join(df.coalesce(1), df.filter("id = 0"), 1).collect()


@pytest.mark.parametrize("strategy", ["broadcast base", "tiles"])
def test_probing_all_lists_is_exact_and_single_probe_searches_nearest_list(
    spark, strategy
):
    points = clustered_points(500)
    query_points = clustered_points(200, seed=1)
    base = frame(spark, points)
    queries = frame(spark, query_points)
    index = IvfIndex.build(base, ivf_train(base, 6), STRATEGIES[strategy])
    result = index.search(queries, 3, n_probe=6).select(
        "id", "neighbor_id", "rank", "score"
    )
    assert_same_rows(
        collect_sorted_tuples(result), brute_force_neighbours(query_points, points, 3)
    )

    base_assignments = collect_by_key(index.members, "id")
    query_assignments = collect_by_key(ivf_add(queries, index.centroids), "id")
    for i, row in collect_by_key(index.search(queries), "id").items():
        assert (
            base_assignments[row["neighbor_id"]]["list_id"]
            == query_assignments[i]["list_id"]
        )
        assert row["n_candidates"] == index.sizes[query_assignments[i]["list_id"]]


def test_centroids_do_not_depend_on_partitioning(spark):
    df = frame(spark, clustered_points(300))
    first = ivf_train(df, 12)
    second = ivf_train(df.coalesce(1), 12)
    np.testing.assert_allclose(first.vectors, second.vectors, atol=1e-12)
    assert first.sizes.min() > 0


def test_ivf_train_rejects_too_many_lists_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr("modelyard.operators.search.kmeans.MAX_CENTROID_BYTES", 1024)
    with pytest.raises(ValueError, match="list counts"):
        ivf_train(frame(spark, clustered_points(30)), 20)


@pytest.mark.parametrize("strategy", ["broadcast base", "tiles"])
def test_approximate_search_auto_tunes_for_unclustered_data(spark, strategy):
    points = np.random.default_rng(3).normal(size=(500, 24)).astype(np.float32)
    df = frame(spark, points)
    result = collect_sorted_tuples(
        approximate_knn(df, df, 5, skip_self=True, limits=STRATEGIES[strategy])
    )
    expected = {
        row[:2] for row in brute_force_neighbours(points, points, 5, skip_self=True)
    }
    assert len(result) == len(expected)
    assert len({row[:2] for row in result} & expected) >= 0.95 * len(expected)


@settings(max_examples=25, deadline=None)
@given(
    st.integers(0, 999),
    st.integers(1, 1500),
    st.integers(1, 20),
    st.sampled_from([1, 1e-4]),
)
def test_float32_prefilter_matches_brute_force(seed, n, k, spread):
    rng = np.random.default_rng(seed)
    base, queries = (1 + spread * rng.normal(size=(m, 8)) for m in (n, 5))
    base[::3] = queries[0]
    indices, _ = VectorBlock(base).nearest(unit(queries), k)
    assert list(indices.ravel()) == [
        row[1] for row in brute_force_neighbours(queries, base, k)
    ]


@settings(max_examples=25, deadline=None)
@given(
    st.integers(0, 999),
    st.integers(1, 900),
    st.integers(1, 20),
    st.sampled_from([0, 0.02, 1]),
)
def test_projected_prefilter_matches_brute_force(seed, n, k, residual_scale):
    rng = np.random.default_rng(seed)
    scale = np.repeat([1, residual_scale], 4)
    base, queries = (scale * rng.normal(size=(m, 8)) for m in (n, 5))
    indices, _ = ProjectedVectorBlock(base, np.eye(8)[:4]).nearest(unit(queries), k)
    assert list(indices.ravel()) == [
        row[1] for row in brute_force_neighbours(queries, base, k)
    ]


def test_projected_search_matches_brute_force_on_full_rank_vectors(spark):
    rng = np.random.default_rng(5)
    centres = unit(rng.normal(size=(150, 128)))[rng.integers(0, 150, 20_000)]
    points = (centres + rng.normal(0, 0.06, centres.shape)).astype(np.float32)
    query_points = points[:200]
    base_points = points[200:]
    result = projected_knn(frame(spark, query_points), frame(spark, base_points), 10)
    assert_same_rows(
        collect_sorted_tuples(result),
        brute_force_neighbours(query_points, base_points, 10),
    )


def test_angle_lower_bounds_hold_and_prune_most_rings():
    points = unit(clustered_points(2000))
    centroids = np.eye(16)[:10]
    cosines = (points @ centroids.T).max(axis=1)
    rings = N_RINGS * (points @ centroids.T).argmax(axis=1) + sum(
        cosines < c for c in RING_COSINES
    )
    ring_edges = np.full((2, 10 * N_RINGS), np.inf)
    min_angles = np.full((2000, 10 * N_RINGS), np.inf)
    for ring in set(rings):
        ring_edges[:, ring] = np.arccos(
            [cosines[rings == ring].max(), cosines[rings == ring].min()]
        )
        min_angles[:, ring] = np.arccos(
            (points @ points[rings == ring].T).max(axis=1).clip(-1, 1)
        )
    bounds = angle_lower_bounds(
        points, centroids, *ring_edges.reshape(2, 10, N_RINGS), reach=1
    )
    assert (bounds <= min_angles + 1e-7).all()
    assert (bounds[cosines > 0.9][:, np.unique(rings)] > np.arccos(0.9)).mean() > 0.85


def test_pruning_is_robust_to_outliers(spark):
    rng = np.random.default_rng(6)
    points = unit(rng.normal(size=(40, 32)))[np.arange(8000) // 200]
    points += rng.normal(0, 0.04, points.shape)
    points[::10] = rng.normal(size=(800, 32))
    query_points = points[::41] + 0.001
    index = RingIndex(
        VectorSet(frame(spark, points)), 160, SearchLimits(broadcast_bytes=0)
    )
    list_sizes = dict(index.members.groupBy("list_id").count().collect())
    candidate_lists = (
        index.lists_in_reach(frame(spark, query_points), 10).select("lists").collect()
    )
    assert np.mean(
        [sum(map(list_sizes.get, row.lists)) for row in candidate_lists]
    ) < 0.2 * len(points)
    result = index.search(frame(spark, query_points), 10)
    assert_same_rows(
        collect_sorted_tuples(result), brute_force_neighbours(query_points, points, 10)
    )


def test_stored_index_search_reads_only_probed_lists(spark, out, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    store = IndexStore(spark, out)
    centroids = np.eye(16)[:10]
    store.rebuild(
        centroids, index_members(frame(spark, clustered_points(600)), centroids)
    )
    result = store.open(SearchLimits(broadcast_bytes=0)).search(
        frame(spark, centroids[[2, 5]])
    )
    (scan,) = re.findall(r"FileScan parquet.*", executed_plan(result))
    assert "In(list_id, [2,5])" in scan and re.search(
        r"PartitionFilters: \[[^]]*bucket", scan
    )


def test_ivf_train_raises_when_not_converged(spark):
    with pytest.raises(RuntimeError, match="still moving"):
        ivf_train(frame(spark, clustered_points(300)), 12, tolerance=1e-9, max_passes=2)


def test_only_single_list_shards_exceed_row_limit():
    list_sizes = np.array([10_000, 0, *[30] * 98])
    layout = ShardLayout(unit(clustered_points(100)), list_sizes, tile_rows=200)
    assert layout.sizes.sum() == list_sizes.sum()
    assert ((layout.sizes <= 200) | (np.bincount(layout.of_list) == 1)).all()
