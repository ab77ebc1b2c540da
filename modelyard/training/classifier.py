"""A linear discriminant analysis (LDA) classifier on L2-normalized vectors, fit in closed form."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from modelyard.functions.arrays import l2_norm
from modelyard.functions.arrow import batch_udf, to_matrix, to_struct, unit_rows
from modelyard.operators.search import knn_join
from modelyard.operators.sums import second_moments
from modelyard.operators.vectors import l2_normalize, average_unit_vectors
from modelyard.workspace import materialize


def fit_classifier(
    labelled_df: DataFrame, label_col: str, dim: int, shrinkage: float = 0.1
) -> DataFrame:
    """Return one ``class, weights, bias`` row per label, using two aggregations over ``vector``.

    The classes share a pooled covariance matrix, regularized towards the identity by ``shrinkage``
    to keep it invertible. The head stays a DataFrame, so the number of classes is not limited.
    """
    class_means_df = materialize(
        average_unit_vectors(labelled_df, [label_col], "vector", dim)
    )
    total_scatter = second_moments(labelled_df, "vector", dim, unit_rows)
    between_scatter = second_moments(
        class_means_df, "transform(mean, x -> x * sqrt(n_rows))", dim
    )
    # Each unit vector adds 1 to the trace, so the trace equals the row count.
    n_rows = max(1, round(np.trace(total_scatter)))
    covariance = (total_scatter - between_scatter) / n_rows + np.eye(
        dim
    ) * shrinkage / dim
    # Avoid inv: it can deadlock in OpenBLAS 0.3.30 after the process forks to launch the JVM.
    precision = np.linalg.pinv(covariance, hermitian=True)

    def compute_discriminant(means: pa.Array, class_counts: pa.Array) -> pa.Array:
        means = to_matrix(means)
        weights = means @ precision
        bias = (
            np.log(np.asarray(class_counts) / n_rows)
            - (weights * means).sum(axis=1) / 2
        )
        return to_struct(weights=weights, bias=bias)

    discriminant_udf = batch_udf(
        compute_discriminant, "struct<weights: array<double>, bias: double>"
    )
    fitted_df = class_means_df.withColumn("output", discriminant_udf("mean", "n_rows"))
    return fitted_df.selectExpr(f"{label_col} AS class", "output.*")


def classify(df: DataFrame, head_df: DataFrame) -> DataFrame:
    """Replace ``vector`` with the highest-scoring ``predicted`` class; ties go to the first class.

    An extra dimension pads every class's parameters to the same norm (Bachrach et al., 2014). This
    reduces maximum inner product search to cosine similarity search, which ``knn_join`` handles
    for any number of classes.
    """
    params_df = head_df.selectExpr(
        "class AS id", "array_append(weights, bias) AS params"
    )
    max_norm = params_df.selectExpr(f"max({l2_norm('params')})").collect()[0][0] or 0.0
    padding_expr = f"sqrt(greatest({max_norm**2!r}D - pow({l2_norm('params')}, 2), 0))"
    padded_df = params_df.selectExpr(
        "id", f"array_append(params, {padding_expr}) AS vector"
    )

    passthrough_cols = [column for column in df.columns if column != "vector"]
    queries_df = l2_normalize(df, "vector").selectExpr(
        *passthrough_cols, "concat(unit, array(1F, 0F)) AS vector"
    )
    return knn_join(queries_df, padded_df, 1).selectExpr(
        *passthrough_cols, "neighbor_id AS predicted"
    )
