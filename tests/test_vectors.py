from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose

from modelyard.functions.arrays import vector_validation_error
from modelyard.models.layers import Linear
from modelyard.operators.tensors import (
    ANY_LENGTH,
    TensorSpec,
    cast_tensor,
    check_tensors,
    compare_outputs,
)
from modelyard.operators.vectors import (
    average_vectors,
    l2_normalize,
    linear_project,
    pairwise_distances,
    random_project,
)
from tests.brute_force import unit
from tests.support import (
    assert_same_rows,
    collect_by_key,
    records,
    collect_sorted_tuples,
)

NAN, INF = float("nan"), float("inf")


def vectors(spark, values: list, element_type: str = "float"):
    return spark.createDataFrame(
        list(enumerate(values)), f"id int, v array<{element_type}>"
    )


def column(df, name: str) -> list:
    return [row[name] for row in records(df.orderBy("id"))]


def test_vector_validation_errors(spark):
    df = vectors(
        spark,
        [None, [], [1.0, None], [NAN, 1.0], [1.0, -INF], [0.0, -0.0], [0.0, -1.0]],
    )
    validated_df = df.selectExpr(
        "id", f"{vector_validation_error('v', 2, allow_zero=False)} AS problem"
    )
    assert column(validated_df, "problem") == [
        "missing",
        "wrong_length",
        *["not_finite"] * 3,
        "zero",
        None,
    ]


def test_l2_normalize_preserves_zero_and_null_vectors(spark):
    normalized_df = l2_normalize(
        vectors(spark, [[3.0, 4.0], [0.0, 0.0], None]), "v"
    ).drop("v")
    assert_same_rows(
        collect_sorted_tuples(normalized_df),
        [(0, 5.0, [0.6, 0.8]), (1, 0.0, [0, 0]), (2, None, None)],
        1e-7,
    )


def test_linear_projection_returns_null_for_invalid_vectors(spark):
    layer = Linear(np.array([[1.0, 2.0]]), np.array([0.5]))
    projected_df = linear_project(
        vectors(spark, [[1.0, 1.0], [1.0], [NAN, 0.0], None]), "v", [layer], "p"
    )
    assert column(projected_df, "p") == [[3.5], None, None, None]


def test_random_projection_is_a_seeded_affine_map(spark):
    layer = Linear.untrained(4, 500, seed=7)
    assert 0.49 < np.abs(layer.params).max() <= 0.5 and abs(layer.params.mean()) < 0.02
    assert not np.allclose(layer.params, Linear.untrained(4, 500, seed=8).params)
    points = [[1.0, 2.0, 3.0, 4.0], [0.0] * 4]
    projected_df = random_project(vectors(spark, points), "v", [500], seed=7)
    assert_allclose(
        column(projected_df, "proj500"),
        unit(points @ layer.weight.T + layer.bias),
        atol=1e-7,
    )


@pytest.mark.parametrize("width", [3, 37])
def test_weighted_mean_vectors(spark, width):
    points = np.random.default_rng(0).normal(size=(30, width))
    weights = np.arange(1.0, 31)
    df = spark.createDataFrame(
        pa.table({"g": np.arange(30) % 2, "v": list(points), "w": weights})
    )
    for g, row in collect_by_key(
        average_vectors(df, ["g"], "v", width, "w"), "g"
    ).items():
        assert row["n_rows"] == 15
        assert_allclose(
            row["mean"], np.average(points[g::2], axis=0, weights=weights[g::2])
        )


@pytest.mark.parametrize("p", [1, 2])
def test_pairwise_distances_across_multiple_blocks(spark, p):
    points = np.random.default_rng(0).normal(size=(90, 3))
    distances_df = pairwise_distances(
        vectors(spark, points.tolist(), "double"), "id", "v", "90", p=p, block_rows=16
    )
    expected = np.linalg.norm(points[:, None] - points, ord=p, axis=2)
    assert_same_rows(
        collect_sorted_tuples(distances_df),
        [(*pair, float(d)) for pair, d in np.ndenumerate(expected)],
    )


def test_cast_tensor_rounds_and_does_not_wrap_on_overflow(spark):
    float16_df = cast_tensor(
        vectors(spark, [[0.1, None, 1e6], None]), "v", "float16", "cast"
    )
    assert column(float16_df, "cast") == [[0.0999755859375, None, INF], None]
    int32_df = cast_tensor(
        vectors(spark, [[2**31 - 1, 2**31]], "bigint"), "v", "int32", "cast"
    )
    assert column(int32_df, "cast") == [[2**31 - 1, None]]


def test_compare_outputs_tolerance_is_relative_to_second_input(spark):
    left_df = vectors(spark, [[1.0], [2.0], [NAN], [INF]])
    right_df = vectors(spark, [[2.0], [1.0], [NAN], [INF]])
    comparison_df = compare_outputs(left_df, right_df, ["id"], "v", atol=0.0, rtol=0.5)
    assert column(comparison_df, "status") == ["close", "differs", "differs", "close"]


def test_check_tensors_supports_variable_length_axis(spark):
    df = spark.createDataFrame(
        [
            (0, "IDS", "INT64", [1, 3], [1, 2, 3]),
            (1, "IDS", "INT64", [2, 2], [1, 2, 3]),
        ],
        "id int, tensor string, dtype string, shape array<int>, ints array<bigint>",
    )
    invalid_df = check_tensors(
        df, {"IDS": TensorSpec("INT64", (ANY_LENGTH,), max_batch=4)}
    )
    assert collect_sorted_tuples(invalid_df.select("id", "problem")) == [(1, "length")]
