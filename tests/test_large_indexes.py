"""Check two-level centroids, quantized IVF lists and refined k-NN graphs against exact scores."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose

from modelyard.operators.search import IvfIndex, SearchLimits, ivf_train
from modelyard.operators.search.compressed import QuantizedListSearcher
from modelyard.operators.search.hierarchy import BEAM_WIDTH, TwoLevelCentroidIndex
from modelyard.plans import benchmarks, search
from modelyard.sources.compressed_store import CompressedStore
from modelyard.sources.outputs import Outputs
from modelyard.workspace import materialize
from tests import brute_force
from tests.brute_force import unit
from tests.support import (
    collect_by_key,
    records,
    track_shuffle_bytes,
    collect_sorted_tuples,
)
from tests.test_search import frame


def clustered_vectors(n: int, dim: int, seed: int = 0) -> np.ndarray:
    centers = np.random.default_rng(0).normal(size=(40, dim))
    rng = np.random.default_rng(seed)
    return (centers[rng.integers(0, 40, n)] + rng.normal(0, 0.7, (n, dim))).astype(
        np.float32
    )


@pytest.mark.parametrize("n_lists", [1, 2, 5, 4096])
def test_assigns_vector_to_best_centroid_in_nearest_groups(n_lists):
    centroids = unit(clustered_vectors(n_lists, 24))
    vectors = unit(clustered_vectors(1000, 24, seed=1))
    index = TwoLevelCentroidIndex(centroids)
    cosines = vectors @ centroids.T
    assert sorted(np.concatenate(index.members)) == list(range(n_lists))

    beams = np.argsort(-vectors @ unit(index.tops.vectors).T)[:, :BEAM_WIDTH]
    candidates = [
        np.concatenate([index.members[group] for group in beam]) for beam in beams
    ]
    list_ids, scores = index.closest(vectors)
    assert list(list_ids) == [
        ids[row[ids].argmax()] for ids, row in zip(candidates, cosines)
    ]
    assert_allclose(scores, cosines[np.arange(1000), list_ids], atol=1e-9)
    assert np.mean(list_ids == cosines.argmax(axis=1)) > 0.9
    assert (
        len(index.members) + np.mean([len(ids) for ids in candidates])
        < 5 * n_lists**0.5
    )


def test_two_level_training_matches_flat_quality_and_reports_list_sizes(spark):
    vectors = clustered_vectors(6000, 24)
    vectors[::3] = vectors[0]
    base_df = materialize(frame(spark, vectors))
    flat_centroids, two_level_centroids = (
        ivf_train(base_df, 600, two_levels=two_levels) for two_levels in (False, True)
    )
    assert two_level_centroids.mean_cosine > flat_centroids.mean_cosine - 0.002

    members = (
        IvfIndex.build(base_df, two_level_centroids).members.orderBy("id").toArrow()
    )
    assert list(np.bincount(members["list_id"], minlength=600)) == list(
        two_level_centroids.sizes
    )
    expected_cosines = (
        unit(vectors) * two_level_centroids.vectors[members["list_id"]]
    ).sum(axis=1)
    assert_allclose(members["centroid_cosine"], expected_cosines, atol=1e-9)


def test_load_benchmark_stays_within_bounds_with_two_level_index(spark, sample_dir):
    _, base, cosines = brute_force.vector_holdout_split(sample_dir, parts=10)
    for row in records(
        benchmarks.ann_load_benchmark(spark, sample_dir, two_level_lists=1)
    )[1:]:
        assert (
            row["mean_score"] >= cosines[: row["n_queries"]].max(axis=1).mean() - 0.05
        )
        assert row["mean_candidates"] < 20 + 3 * len(base) / row["n_lists"]


BASE = clustered_vectors(12_000, 126)
QUERIES = clustered_vectors(300, 126, seed=1)


@pytest.fixture(scope="module")
def indexes(spark, tmp_path_factory) -> tuple[IvfIndex, CompressedStore]:
    base_df = materialize(frame(spark, BASE))
    uncompressed_index = IvfIndex.build(
        base_df, ivf_train(base_df, 40), SearchLimits(broadcast_bytes=0)
    )
    store = CompressedStore(spark, str(tmp_path_factory.mktemp("index")))
    store.rebuild(uncompressed_index, code_bytes=32, n_probe=4)
    return uncompressed_index, store


@pytest.mark.parametrize("tile_rows", [32_768, 250])
def test_compressed_search_reaches_90_percent_recall_with_exact_scores(
    spark, indexes, tile_rows
):
    index = indexes[1].open(limits=SearchLimits(tile_rows=tile_rows))
    cosines = unit(QUERIES) @ unit(BASE).T
    neighbors = (
        index.search(frame(spark, QUERIES), 10, 4).orderBy("id", "rank").toArrow()
    )
    scores = neighbors["score"].to_numpy().reshape(300, 10)
    assert_allclose(
        scores.ravel(), cosines[neighbors["id"], neighbors["neighbor_id"]], atol=1e-6
    )
    assert (np.diff(scores) <= 0).all()
    assert np.mean(scores >= np.sort(cosines)[:, [-10]] - 1e-6) >= 0.9


def test_compressed_search_shuffles_under_a_quarter_of_uncompressed_bytes(
    spark, indexes
):
    queries_df = materialize(frame(spark, QUERIES))
    shuffle_sizes = []
    for index in (indexes[0], indexes[1].open()):
        with track_shuffle_bytes(spark) as get_shuffle_bytes:
            assert len(records(index.search(queries_df, 10, 4))) == 3000
        shuffle_sizes.append(get_shuffle_bytes())
    assert shuffle_sizes[0] > BASE.nbytes and shuffle_sizes[1] < shuffle_sizes[0] / 4


def test_lookup_tables_match_decoding_and_only_shortlisted_vectors_are_read(indexes):
    quantized_lists = indexes[1].open().join
    searcher = QuantizedListSearcher(
        quantized_lists.members.toArrow(),
        quantized_lists.quantizer,
        quantized_lists.folder,
        shortlist=4,
    )
    codes = np.random.default_rng(0).integers(0, 256, (50, 32))
    queries = unit(QUERIES[:5])
    decoded = quantized_lists.quantizer.decode(codes, 3)
    assert_allclose(
        quantized_lists.quantizer.products(queries, codes, 3),
        queries @ decoded.T,
        atol=1e-5,
    )

    query_table = pa.table(
        {"id": range(5), "vector": list(queries), "lists": [list(range(40))] * 5}
    )
    assert (
        len(searcher.match(query_table, 3, skip_self=False))
        == 15
        < searcher.is_read.sum()
        <= 60
    )


def test_duplicate_vectors_break_ties_by_lowest_id(spark, out):
    vectors = clustered_vectors(900, 5)
    vectors[::3] = vectors[0]
    base_df = materialize(frame(spark, vectors))
    store = CompressedStore(spark, out)
    store.rebuild(
        IvfIndex.build(base_df, ivf_train(base_df, 4)), code_bytes=32, n_probe=1
    )
    neighbors_df = store.open().search(base_df.filter("id = 3"), 3, skip_self=True)
    assert collect_sorted_tuples(neighbors_df.select("rank", "neighbor_id")) == [
        (1, 0),
        (2, 6),
        (3, 9),
    ]


def test_compressed_search_job_meets_recall_target_and_reuses_index(
    spark, data_dir, out
):
    queries, base, cosines = brute_force.vector_holdout_split(data_dir)
    neighbors = collect_by_key(
        search.search_compressed_index(spark, data_dir, out=out), "query_id", "rank"
    )
    index_by_id = {row["vec_id"]: i for i, row in enumerate(base)}
    rows = [
        [neighbors[query["vec_id"], rank] for rank in range(1, 11)] for query in queries
    ]
    scores = np.array([[row["score"] for row in ranked] for ranked in rows])
    neighbor_indices = np.array(
        [[index_by_id[row["neighbor_id"]] for row in ranked] for ranked in rows]
    )
    assert_allclose(scores, np.take_along_axis(cosines, neighbor_indices, 1), atol=1e-6)
    recall = np.mean(scores >= np.sort(cosines)[:, [-10]] - 1e-6)
    assert recall >= 0.9 and Outputs(spark, out).last_report()[
        "recall"
    ] == pytest.approx(recall)

    rerun_df = search.search_compressed_index(
        spark, data_dir, index_path=f"{out}/index"
    )
    assert collect_by_key(rerun_df, "query_id", "rank") == neighbors
    assert len(CompressedStore(spark, f"{out}/index").model.commits()) == 1


def graph_recall(graph: pa.Table, vectors: np.ndarray) -> float:
    cosines = unit(vectors) @ unit(vectors).T
    np.fill_diagonal(cosines, -np.inf)
    distinct_edges = graph.group_by(["id", "neighbor_id"]).aggregate([])
    assert len(distinct_edges) == len(graph) == 10 * len(vectors)
    assert_allclose(
        graph["score"], cosines[graph["id"], graph["neighbor_id"]], atol=1e-6
    )
    return np.mean(
        graph["score"] >= np.partition(cosines, -10)[graph["id"], -10] - 1e-6
    )
