"""Select, average and score saved checkpoints of linear heads.

Each run stores its checkpoints as ``array<struct<epoch, params>>``, in the order they were saved.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from modelyard.functions.arrays import bind, is_finite_vector
from modelyard.functions.arrow import batch_udf, to_matrix
from modelyard.operators.sums import second_moments


def usable_checkpoints(checkpoints: str, n_params: int) -> str:
    """Return a SQL expression for the valid checkpoints, sorted by descending epoch.

    A valid checkpoint has a non-null epoch and ``n_params`` finite values. Checkpoints are
    deduplicated by epoch, keeping the most recently saved.
    """
    is_valid = f"c.epoch IS NOT NULL AND {is_finite_vector('c.params', n_params)}"
    add_index = "(c, i) -> struct(c.epoch AS epoch, i AS saved_no, c.params AS params)"
    return bind(
        "newest",
        f"sort_array(transform(filter({checkpoints}, c -> {is_valid}), {add_index}), false)",
        "filter(newest, (c, i) -> NOT c.epoch <=> get(newest, i - 1).epoch)",
    )


def average_last_checkpoints(runs: DataFrame, n_params: int, n_last: int) -> DataFrame:
    """Average each run's ``params`` over its last ``n_last`` valid epochs, without a shuffle."""
    last = f"slice({usable_checkpoints('checkpoints', n_params)}, 1, {n_last})"
    # Use explode to drop runs with no valid checkpoints; a filter would evaluate the array twice.
    latest = runs.selectExpr(
        "run_id", f"explode(filter(array({last}), c -> size(c) > 0)) AS last"
    )
    sum_expr = f"""aggregate(last.params, array_repeat(0D, {n_params}),
        (total, params) -> zip_with(total, params, (a, b) -> a + b))"""
    return latest.selectExpr(
        "run_id",
        "reverse(last.epoch) AS epochs",
        f"transform({sum_expr}, x -> x / size(last)) AS params",
    )


def score_linear_heads(
    heads: DataFrame, examples: DataFrame, n_features: int, n_targets: int
) -> DataFrame:
    """Evaluate each head's ``params`` on ``examples``, adding ``n_rows`` and ``mcrmse``.

    ``examples`` has the columns ``state, labels``. A linear head's squared error is a quadratic
    form in their second moments, so these are aggregated in one pass and every head is scored
    without a join against the examples.
    """
    width = n_features + 1 + n_targets
    moments = second_moments(examples, "concat(state, array(1D), labels)", width)
    n_rows = round(moments[n_features, n_features])

    def score(params: pa.Array) -> pa.Array:
        if n_rows == 0:
            return pa.nulls(len(params), pa.float64())
        weights = to_matrix(params, np.float64).reshape(
            len(params), n_targets, n_features + 1
        )
        neg_identity = np.broadcast_to(
            -np.eye(n_targets), (len(params), n_targets, n_targets)
        )
        residual_coefs = np.concatenate([weights, neg_identity], axis=2)
        sse = ((residual_coefs @ moments) * residual_coefs).sum(axis=2)
        return pa.array(np.sqrt(sse.clip(min=0) / n_rows).mean(axis=1))

    return heads.withColumns(
        {"n_rows": expr(f"{n_rows}L"), "mcrmse": batch_udf(score, "double")("params")}
    )
