"""Tests that shuffle volume stays bounded when the search base is too large to broadcast."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from modelyard.operators.search import (
    ExactSearch,
    IvfIndex,
    SearchLimits,
    approximate_knn,
    index_members,
    ivf_train,
    knn_join,
    probe_depths,
    projected_knn,
)
from modelyard.operators.search.blocks import VectorBlock, ListSearcher
from modelyard.operators.search.sweep import RunningTopK
from modelyard.sources.folders import is_reachable
from modelyard.sources.index_store import IndexStore
from modelyard.workspace import materialize
from tests.support import assert_same_rows, track_shuffle_bytes, collect_sorted_tuples
from tests.test_search import (
    STRATEGIES,
    clustered_points,
    frame,
    brute_force_neighbours,
)

LARGE_BASE_LIMITS = SearchLimits(
    broadcast_bytes=0, tile_rows=256, flat_pairs=0, list_rows=100
)

# Unclustered data cannot be pruned, so every query must probe every list.
BASE, ASKED = np.split(
    np.random.default_rng(0).normal(size=(3200, 128)).astype("f4"), [2400]
)


@pytest.fixture(scope="module")
def base(spark):
    return materialize(frame(spark, BASE))


@pytest.fixture(scope="module")
def queries(spark):
    return materialize(frame(spark, ASKED))


def collect_search_rows(
    spark, search_fn, max_shuffle_bytes: float = 1.5 * (BASE.nbytes + ASKED.nbytes)
) -> list[tuple]:
    with track_shuffle_bytes(spark) as get_shuffle_bytes:
        rows = collect_sorted_tuples(search_fn())
    assert get_shuffle_bytes() < max_shuffle_bytes
    return rows


def test_exact_search_shuffles_each_vector_once(spark, base, queries):
    result = collect_search_rows(
        spark, lambda: knn_join(queries, base, 1, LARGE_BASE_LIMITS)
    )
    assert_same_rows(result, brute_force_neighbours(ASKED, BASE, 1))


@pytest.mark.parametrize("skip_self", [False, True])
def test_ties_are_broken_by_lowest_id_regardless_of_block_order(skip_self):
    points = clustered_points(300)
    table = pa.table({"id": np.arange(300), "vector": list(points)})
    top_k = RunningTopK(table, table.schema, 3, skip_self, VectorBlock)
    for start in reversed(range(0, 300, 2)):
        top_k.meet(table.slice(start, 2), np.arange(300))
    result = [tuple(row.values()) for row in top_k.answers().to_pylist()]
    assert_same_rows(result, brute_force_neighbours(points, points, 3, skip_self))


def test_search_falls_back_to_tiles_when_shared_storage_is_unreachable(
    spark, monkeypatch, tmp_path
):
    assert is_reachable(f"file:{tmp_path}") and not is_reachable(
        "unknown://store/shared"
    )
    for module in ("lists", "rings"):
        monkeypatch.setattr(
            f"modelyard.operators.search.{module}.is_reachable", lambda _: False
        )
    monkeypatch.delattr("modelyard.operators.search.lists.ListFiles")
    points = clustered_points(600)
    result = knn_join(
        frame(spark, points), frame(spark, points), 4, STRATEGIES["tiled clusters"]
    )
    assert_same_rows(
        collect_sorted_tuples(result), brute_force_neighbours(points, points, 4)
    )


def test_low_dimensional_vectors_are_not_shuffled_with_ring_ids(spark):
    points, query_points = BASE[:, :16], ASKED[:, :16]
    base, queries = (
        materialize(frame(spark, vectors)) for vectors in (points, query_points)
    )
    max_shuffle_bytes = 3 * (points.nbytes + query_points.nbytes)
    result = collect_search_rows(
        spark, lambda: knn_join(queries, base, 1, LARGE_BASE_LIMITS), max_shuffle_bytes
    )
    assert_same_rows(result, brute_force_neighbours(query_points, points, 1))


def test_large_approximate_graph_matches_broadcast_result(spark, base):
    def build_graph(limits: SearchLimits = LARGE_BASE_LIMITS):
        return approximate_knn(base, base, 5, reach=0.05, skip_self=True, limits=limits)

    assert_same_rows(
        collect_search_rows(spark, build_graph, 3 * BASE.nbytes),
        collect_sorted_tuples(build_graph(SearchLimits())),
    )


def test_index_with_few_large_lists_is_not_shuffled(spark, base, queries):
    centroids = ivf_train(base, 2)
    limits = SearchLimits(broadcast_bytes=0, tile_rows=512)
    index = IvfIndex.build(base, centroids, limits)
    result = collect_search_rows(
        spark, lambda: index.search(queries), 1.5 * ASKED.nbytes
    )
    assert_same_rows(
        result, collect_sorted_tuples(IvfIndex.build(base, centroids).search(queries))
    )


def test_probe_depths_shuffles_each_vector_once(spark, base, queries):
    centroids = ivf_train(base, 8)
    large_index, broadcast_index = (
        IvfIndex.build(base, centroids, limits)
        for limits in (LARGE_BASE_LIMITS, SearchLimits())
    )
    result = collect_search_rows(
        spark, lambda: probe_depths(large_index, queries, 10, 8)
    )
    assert result == collect_sorted_tuples(
        probe_depths(broadcast_index, queries, 10, 8)
    )


def test_projected_search_shuffles_each_vector_once(spark, base, queries):
    result = collect_search_rows(
        spark, lambda: projected_knn(queries, base, 10, limits=LARGE_BASE_LIMITS)
    )
    assert_same_rows(result, brute_force_neighbours(ASKED, BASE, 10))


def test_unpruned_search_does_not_shuffle_base_or_partial_results(spark, base, queries):
    result = collect_search_rows(
        spark, lambda: knn_join(queries, base, 10, STRATEGIES["tiles"]), BASE.nbytes
    )
    assert_same_rows(result, brute_force_neighbours(ASKED, BASE, 10))


def test_stored_index_shuffles_each_query_once_regardless_of_n_probe(
    spark, base, queries, out
):
    store = IndexStore(spark, out)
    centroids = np.eye(128)[:8]
    store.rebuild(centroids, index_members(base, centroids))
    result = collect_search_rows(
        spark, lambda: store.open(LARGE_BASE_LIMITS).search(queries, 10, n_probe=4)
    )
    assert_same_rows(
        result, collect_sorted_tuples(store.open().search(queries, 10, n_probe=4))
    )


def test_labels_are_propagated_without_extra_shuffle(spark, base, queries):
    def get_label(row_id: int) -> str | None:
        return str(row_id % 3) if row_id % 3 else None

    inputs = [
        df.selectExpr("*", "string(nullif(id % 3, 0)) AS label")
        for df in (queries, base)
    ]
    expected = [
        (i, get_label(i), j, get_label(j), *rest)
        for i, j, *rest in brute_force_neighbours(ASKED, BASE, 1)
    ]
    assert_same_rows(
        collect_search_rows(spark, lambda: knn_join(*inputs, 1, LARGE_BASE_LIMITS)),
        expected,
    )


def test_small_query_set_does_not_shuffle_index(spark, base, queries):
    limits = SearchLimits(broadcast_bytes=100_000, tile_rows=1024)
    index = IvfIndex.build(base, ivf_train(base, 2), limits)
    query_subset = queries.filter("id < 50")
    columns = ["id", "neighbor_id", "rank", "score"]
    result = collect_search_rows(
        spark,
        lambda: index.search(query_subset, 1, 2).select(columns),
        BASE.nbytes / 10,
    )
    assert_same_rows(result, brute_force_neighbours(ASKED[:50], BASE, 1))


def test_repeated_searches_of_prepared_base_shuffle_only_queries(spark, base, queries):
    searcher = ExactSearch(base, LARGE_BASE_LIMITS, many_searches=True)
    assert collect_sorted_tuples(searcher.search(queries.filter("id < 0"))) == []
    result = collect_search_rows(
        spark, lambda: searcher.search(queries), 1.5 * ASKED.nbytes
    )
    assert_same_rows(result, brute_force_neighbours(ASKED, BASE, 1))


def test_vectors_with_string_ids_are_shuffled_once(spark, base, queries):
    inputs = [
        df.selectExpr("concat('1:', id) AS id", "vector") for df in (queries, base)
    ]
    expected = [
        (f"1:{i}", f"1:{j}", *rest)
        for i, j, *rest in brute_force_neighbours(ASKED, BASE, 1)
    ]
    assert_same_rows(
        collect_search_rows(spark, lambda: knn_join(*inputs, 1, LARGE_BASE_LIMITS)),
        expected,
    )


def test_centroid_sum_shuffle_does_not_scale_with_partition_count(spark, base):
    def train_centroids(n_partitions: int) -> tuple[np.ndarray, int]:
        df = materialize(base.repartition(n_partitions))
        with track_shuffle_bytes(spark) as get_shuffle_bytes:
            centroids = ivf_train(df, 16, tolerance=1).vectors
        return centroids, get_shuffle_bytes()

    n_partitions = 4 * spark.sparkContext.defaultParallelism
    (baseline_centroids, baseline_bytes), (scaled_centroids, scaled_bytes) = (
        train_centroids(n_partitions),
        train_centroids(n_partitions + 64),
    )
    assert scaled_bytes < baseline_bytes + BASE.nbytes / 10
    np.testing.assert_allclose(scaled_centroids, baseline_centroids, rtol=0, atol=1e-12)


def test_broadcast_queries_do_not_shuffle_index_with_many_lists(spark, base, queries):
    limits = SearchLimits(broadcast_bytes=500_000, tile_rows=256, few_queries=10)
    centroids = ivf_train(base, 200)
    index = IvfIndex.build(base.coalesce(4), centroids, limits)
    result = collect_search_rows(spark, lambda: index.search(queries), BASE.nbytes / 5)
    assert result == collect_sorted_tuples(
        IvfIndex.build(base, centroids).search(queries)
    )


@pytest.mark.parametrize("skip_self", [False, True])
def test_running_top_k_handles_interleaved_large_small_and_unprobed_lists(skip_self):
    rng = np.random.default_rng(2)
    list_ids = np.maximum(rng.integers(-20, 100, 1500), 0)
    table = pa.table(
        {"id": rng.permutation(1500), "vector": list(clustered_points(1500))}
    )
    members = table.append_column("list_id", pa.array(list_ids))
    query_table = table.append_column(
        "lists", pa.array([[i % 90, i % 90 + 1] for i in list_ids])
    )
    top_k = RunningTopK(query_table, members.schema, 3, skip_self, VectorBlock)
    for start in range(0, 1500, 500):
        top_k.meet_lists(members.slice(start, 500), top_k.named_lists())
    assert top_k.answers().equals(
        ListSearcher(members).match(query_table, 3, skip_self)
    )


@pytest.mark.parametrize("skip_self", [False, True])
def test_duplicate_vectors_keep_their_neighbours_in_large_graph(spark, skip_self):
    points = clustered_points(600)
    limits = STRATEGIES["tiled clusters"]
    df = materialize(frame(spark, points))
    result = approximate_knn(df, df, 4, reach=1, skip_self=skip_self, limits=limits)
    assert_same_rows(
        collect_sorted_tuples(result),
        brute_force_neighbours(points, points, 4, skip_self),
    )


@pytest.mark.parametrize("n_lists", [1, 12])
def test_index_stored_for_query_workload_matches_broadcast_index(spark, n_lists):
    df = materialize(frame(spark, clustered_points(600)))
    limits = SearchLimits(broadcast_bytes=0, tile_rows=150, few_queries=10)
    centroids = ivf_train(df, n_lists, tolerance=1)
    index = IvfIndex.build(df, centroids, limits, keep=False)
    index.join.store(k=3, n_queries=600)
    assert index.join.without_surplus_copies(3).sizes.sum() == 400 + 3
    expected = collect_sorted_tuples(IvfIndex.build(df, centroids).search(df, 3))
    assert_same_rows(collect_sorted_tuples(index.search(df, 3)), expected)
