from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from modelyard.llm import queries
from modelyard.llm.forest import RandomProjectionForest
from modelyard.llm.neighbors import ForestIndex
from modelyard.llm.reranking import Points, nearest
from modelyard.sources.tables import create_small_df
from tests.llm import corpora
from tests.support import assert_same_rows, read_table_rows, collect_sorted_tuples

SCHEMA = "vec_id long, embedding array<float>"


def brute_force(vectors: dict[int, list], query_ids, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        candidates = (
            (math.dist(vectors[query_id], v), i)
            for i, v in vectors.items()
            if i != query_id
        )
        rows += [
            (query_id, rank, i, d)
            for rank, (d, i) in enumerate(sorted(candidates)[:k], 1)
        ]
    return rows


def compute_recall(actual: list[tuple], vectors: dict[int, list], query_ids) -> float:
    ground_truth = brute_force(vectors, query_ids, 10)
    assert [row[:2] for row in actual] == sorted(row[:2] for row in ground_truth)
    assert actual == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    assert all(
        d == pytest.approx(math.dist(vectors[q], vectors[i]), 1e-12)
        for q, _, i, d in actual
    )
    return len(
        {(q, i) for q, _, i, _ in actual} & {(q, i) for q, _, i, _ in ground_truth}
    ) / len(ground_truth)


def test_recall_generalizes_to_held_out_queries(spark):
    rng = np.random.default_rng(0)
    points = 2 * rng.normal(size=(30, 24))[np.arange(6000) % 30] + rng.normal(
        size=(6000, 24)
    )
    vectors = dict(enumerate(points.astype(np.float32).tolist()))
    df = create_small_df(spark, list(vectors.items()), SCHEMA)
    index = ForestIndex.build(df, leaf_rows=32, sample_values=24 * 1500, block_rows=700)
    n_leaves = index.leaves_for_recall(df.filter("vec_id % 61 = 1"), 10, 0.97)
    actual = collect_sorted_tuples(
        index.search(df.filter("vec_id % 61 = 0"), n_leaves=n_leaves)
    )
    assert compute_recall(actual, vectors, range(0, 6000, 61)) >= 0.93
    assert index.rows.count() == 6000 and n_leaves < 0.05 * len(index.leaf_sizes)


def test_splits_heavily_duplicated_vector_and_breaks_ties_by_smallest_id(spark):
    points = np.random.default_rng(1).normal(size=(600, 4)).astype(np.float32)
    points[::3] = 1
    vectors = dict(enumerate(points.tolist()))
    df = create_small_df(spark, list(vectors.items()), SCHEMA)
    result = ForestIndex.build(df, n_trees=2, block_rows=50).search(
        df.filter("vec_id % 6 = 0")
    )
    assert collect_sorted_tuples(result) == brute_force(vectors, range(0, 600, 6), 10)


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark, caplog):
    valid_vectors = {
        -100: [1.0, 0.0],
        1: [0.0, 1.0],
        2: [0.0, -1.0],
        3: [2.0**120, -(2.0**120)],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 5000,
    ]
    rows = [
        *valid_vectors.items(),
        (1, valid_vectors[1]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    df = corpora.with_conflicting_columns(create_small_df(spark, rows, SCHEMA))
    assert_same_rows(
        collect_sorted_tuples(ForestIndex.build(df).search(df)),
        brute_force(valid_vectors, valid_vectors, 10),
    )
    assert "1 vectors are not 2 wide" in caplog.text


@pytest.mark.parametrize("listed", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_search_returns_no_rows_without_queries_or_neighbors(spark, listed):
    df = create_small_df(spark, listed, SCHEMA)
    assert ForestIndex.build(df).search(df.filter("vec_id = 0")).collect() == []


def test_traversal_starts_at_query_leaves_and_visits_every_leaf():
    sample = np.random.default_rng(2).normal(size=(256, 6))
    forest = RandomProjectionForest.fit(sample, n_trees=3, depth=4, seed=0)
    visit_order = list(forest.visit(sample[7]))
    assert visit_order[:3] == forest.leaves(sample[7:8])[0].tolist() and sorted(
        visit_order
    ) == list(range(48))
    assert set(np.bincount(forest.leaves(sample).ravel())) == {16}


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.integers(0, 12), st.integers(0, 3), st.integers(0, 3)), min_size=1
    ),
    st.sampled_from([0.0, 1e9]),
    st.integers(1, 4),
    st.integers(1, 20),
)
def test_reranking_is_exact_with_ties_duplicate_ids_and_float_cancellation(
    rows, origin, k, leaf_rows
):
    ids = [i for i, _, _ in rows]
    vectors = [[origin + x, origin + y] for _, x, y in rows]
    points = Points(pa.table({"vec_id": ids, "embedding": vectors}))
    all_indices = np.arange(len(ids))
    leaves = [
        slice(i, min(i + leaf_rows, len(ids))) for i in range(0, len(ids), leaf_rows)
    ]
    pairs = nearest(
        points, points, [(all_indices, leaf) for leaf in leaves], k
    ).tolist()
    for query_idx, vector in enumerate(vectors):
        candidates = [
            (math.dist(vector, v), i)
            for i, v in zip(ids, vectors)
            if i != ids[query_idx]
        ]
        min_distances = {
            i: distance for distance, i in sorted(candidates, reverse=True)
        }
        expected = sorted(min_distances, key=lambda i: (min_distances[i], i))[:k]
        actual = [
            (ids[row], score)
            for pair_query_idx, row, score in pairs
            if pair_query_idx == query_idx
        ]
        assert actual == [(i, pytest.approx(min_distances[i], 1e-12)) for i in expected]


def test_job_recall(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(sample_dir, "embeddings")
    }
    result = queries.nearest_embeddings(spark, sample_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert (
        compute_recall(
            collect_sorted_tuples(result), vectors, [i for i in vectors if i % 100 == 0]
        )
        >= 0.9
    )
