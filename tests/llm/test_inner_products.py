"""Tests for exact inner-product search against brute force with arbitrary-precision integers."""

from __future__ import annotations

import logging
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from modelyard.llm import queries, queries_sql
from modelyard.llm.inner_products import NormIndex
from modelyard.llm.norm_scan import INT64_INFO, NormScanner, RotatedVectors
from modelyard.sources.tables import create_small_df
from tests.llm import corpora
from tests.support import assert_matches_sql, collect_sorted_tuples

Vectors = dict[int, list[float]]


def table(spark, rows: Vectors | list[tuple]):
    rows = list(rows.items()) if isinstance(rows, dict) else rows
    return create_small_df(
        spark, rows, "vec_id long, embedding array<double>"
    ).repartition(3)


def brute_force_top_k(
    query_vectors: Vectors, index_vectors: Vectors, k: int, scale: float = 256
) -> list[tuple]:
    def score(a: list[float], b: list[float]) -> int:
        dot_product = sum(
            math.floor(scale * x) * math.floor(scale * y) for x, y in zip(a, b)
        )
        return max(INT64_INFO.min, min(INT64_INFO.max, dot_product))

    rows = []
    for query_id, query in sorted(query_vectors.items()):
        ranked = sorted(
            (-score(query, v), i) for i, v in index_vectors.items() if i != query_id
        )[:k]
        rows += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(ranked, 1)
        ]
    return rows


def skewed_vectors(n_rows: int, dim: int) -> np.ndarray:
    """Generate vectors with long-tailed norms and most of their variance in a few directions."""
    rng = np.random.default_rng(0)
    rotation = np.linalg.svd(rng.normal(size=(dim, dim))).U
    points = (rng.normal(size=(n_rows, dim)) * 0.7 ** np.arange(dim)) @ rotation
    return points * rng.lognormal(0, 1, (n_rows, 1))


def scan_in_one_task(vectors: np.ndarray, k: int, n_directions: int) -> NormScanner:
    ids = np.arange(len(vectors))
    directions = np.linalg.svd(vectors.astype(float), full_matrices=False).Vh[
        :n_directions
    ]
    rows = RotatedVectors.of(ids, vectors, directions)
    scanner = NormScanner(rows.take(np.lexsort([ids, *vectors.T, -rows.lengths])), k)
    actual = scanner.search(
        rows, np.full(len(ids), INT64_INFO.min), np.full(len(ids), INT64_INFO.max)
    )

    scores = vectors.astype(np.int64) @ vectors.T
    ranked = np.argsort(-scores, stable=True)[:, : k + 1]
    expected = [
        (q, i, scores[q, i]) for q in ids for i in ranked[q][ranked[q] != q][:k]
    ]
    assert actual.tolist() == expected
    return scanner


@settings(deadline=None, max_examples=150)
@given(
    arrays(
        np.int8,
        st.tuples(st.integers(1, 40), st.integers(1, 4)),
        elements=st.integers(-2, 2),
    ),
    st.integers(1, 6),
    st.integers(1, 4),
)
def test_pruning_is_exact_with_many_ties(vectors, k, n_directions):
    scan_in_one_task(vectors, k, n_directions)


def test_both_bounds_prune_most_pairs():
    scanner = scan_in_one_task(
        np.floor(256 * skewed_vectors(2000, 32)).astype(np.int32), k=5, n_directions=6
    )
    assert scanner.n_bounded < 0.05 * 2000**2
    assert scanner.n_scored < 0.5 * scanner.n_bounded


@pytest.mark.parametrize("block_values", [1 << 22, 8 * 7])
def test_search_is_exact_for_any_block_size(spark, block_values):
    points = np.random.default_rng(1).normal(size=(600, 8)).round(1)
    points[::3], points[1::50] = points[0] * 3, 0
    index_vectors = dict(zip(range(-300, 300), points.tolist(), strict=True))
    query_vectors = {
        i: vector for i, vector in index_vectors.items() if i % 10 in (0, 1)
    }
    index = NormIndex.build(table(spark, index_vectors), block_values=block_values)
    assert collect_sorted_tuples(
        index.search(table(spark, query_vectors), k=4)
    ) == brute_force_top_k(query_vectors, index_vectors, 4)


def test_search_terminates_before_low_norm_vectors(spark, caplog):
    index_vectors = dict(enumerate(skewed_vectors(3000, 8).tolist()))
    query_vectors = {i: index_vectors[i] for i in range(0, 3000, 100)}
    index = NormIndex.build(table(spark, index_vectors), block_values=8 * 40)
    with caplog.at_level(logging.INFO, "modelyard"):
        assert collect_sorted_tuples(
            index.search(table(spark, query_vectors))
        ) == brute_force_top_k(query_vectors, index_vectors, 5)
    assert "0 queries go on from row 320 of 3000" in caplog.messages


def test_handles_edge_case_and_invalid_rows(spark):
    valid_vectors = {
        **{1: [1.0, 2.0], 2: [0.0, 0.0], 3: [], 4: [-0.001], 5: [0.5, -1.0, 7.0]},
        **{
            INT64_INFO.max: [1.0, 2.0],
            INT64_INFO.min: [1.0, 2.0],
            6: [3e9, 1.0],
            7: [-4e12, 4e12],
        },
    }
    invalid_rows = [
        (None, [9.0]),
        (8, None),
        (9, [1.0, None]),
        (10, [math.nan]),
        (11, [-math.inf]),
    ]
    df = corpora.with_conflicting_columns(
        table(spark, [*valid_vectors.items(), (1, valid_vectors[1]), *invalid_rows])
    )
    index = NormIndex.build(
        df.selectExpr("*", "1 AS position", "2 AS length", "3 AS vector")
    )
    assert collect_sorted_tuples(index.search(df, k=20)) == brute_force_top_k(
        valid_vectors, valid_vectors, 20
    )

    higher_dim_query = {99: [1.0, 1.0, 1.0, 5.0]}
    assert collect_sorted_tuples(
        index.search(table(spark, higher_dim_query), k=2)
    ) == brute_force_top_k(higher_dim_query, valid_vectors, 2)


def test_empty_and_single_row_inputs_return_no_results(spark):
    empty_df = table(spark, [])
    single_row_df = table(spark, {0: [1.0]})
    for index_df, query_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        result = NormIndex.build(index_df).search(query_df)
        assert (
            result.columns == ["query_id", "rank", "vec_id", "score"]
            and not result.collect()
        )


def test_job_matches_sql(spark, sample_dir):
    result = queries.highest_inner_products(spark, sample_dir)
    assert_matches_sql(result, sample_dir, queries_sql.HIGHEST_INNER_PRODUCTS)
