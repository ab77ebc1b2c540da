"""Evaluate ensembles of a run's last epochs using stored predictions.

The input has one row per ``run_id, epoch, essay_id`` with ``scores`` and ``truth`` vectors.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, size

from modelyard.functions.arrow import batch_udf, to_matrix, to_struct
from modelyard.operators.ordering import top_k
from modelyard.operators.skew import lookup
from modelyard.workspace import materialize

N_MEMBERS = 3
_PAIRS = list(combinations_with_replacement(range(N_MEMBERS), 2))
_INV_GOLDEN_RATIO = (5**0.5 - 1) / 2
_SEARCH_STEPS = 30


def member_error_moments(predictions: DataFrame, width: int) -> DataFrame:
    """Compute sufficient statistics for scoring any weighted blend of a run's last three epochs.

    Returns ``epochs`` (descending), ``n_essays`` (the number of essays predicted by every member)
    and ``moments``: per target, the mean pairwise products of member errors over those essays.
    """
    predictions = materialize(predictions)
    epochs = predictions.select("run_id", "epoch").distinct()
    latest = top_k(epochs, ["run_id"], ["epoch DESC"], N_MEMBERS)
    members = latest.groupBy("run_id").agg(
        expr("sort_array(collect_list(epoch), false) AS epochs")
    )
    errors = (
        lookup(predictions, members, ["run_id"])
        .filter("array_contains(epochs, epoch)")
        .groupBy("run_id", "epochs", "essay_id")
        .agg(
            expr("count(*) AS n_found"),
            expr(f"{_errors_by_target_expr(width)} AS errors"),
        )
        .filter("n_found = size(epochs)")
        .selectExpr("run_id", "epochs", "posexplode(errors) AS (target, e)")
    )
    products = ", ".join(f"coalesce(avg(e[{i}] * e[{j}]), 0)" for i, j in _PAIRS)
    return (
        errors.groupBy("run_id", "epochs", "target")
        .agg(expr("count(*) AS n_essays"), expr(f"array({products}) AS moments"))
        .groupBy("run_id", "epochs", "n_essays")
        .agg(
            expr(
                "flatten(sort_array(collect_list(struct(target, moments))).moments) moments"
            )
        )
    )


def _errors_by_target_expr(width: int) -> str:
    def error_expr(target: int, member: int) -> str:
        residual = f"double(scores[{target}]) - truth[{target}]"
        return f"max(IF(epoch = get(epochs, {member}), {residual}, NULL))"

    targets = (
        ", ".join(error_expr(t, member) for member in range(N_MEMBERS))
        for t in range(width)
    )
    return f"array({', '.join(f'array({members})' for members in targets)})"


def blend_mcrmse_expr(weights: list[str], width: int) -> str:
    """Return a SQL expression that computes the weighted blend's MCRMSE from ``moments``."""
    terms = [
        f"{1 if i == j else 2} * {weights[i]} * {weights[j]} * moments[t * {len(_PAIRS)} + {n}]"
        for n, (i, j) in enumerate(_PAIRS)
    ]
    rmse = f"sqrt(greatest({' + '.join(terms)}, 0))"
    return f"aggregate(sequence(0, {width - 1}), 0D, (total, t) -> total + {rmse}) / {width}"


def fit_blend_weights(moments: DataFrame) -> DataFrame:
    """Fit the convex combination of each run's members that minimizes MCRMSE.

    Returns one row per member ``epoch``, with its ``blend_weight`` and the run's ``blend_mcrmse``.
    """

    def solve(flat_moments: pa.Array, n_members: pa.Array) -> pa.Array:
        products = to_matrix(flat_moments).reshape(len(flat_moments), -1, len(_PAIRS))
        weights, loss = _minimize_on_simplex(products, np.asarray(n_members))
        return to_struct(weights=weights, mcrmse=loss)

    solve_udf = batch_udf(solve, "struct<weights: array<double>, mcrmse: double>")
    blends = moments.withColumn("blend", solve_udf("moments", size("epochs")))
    members = blends.selectExpr(
        "run_id", "blend", "posexplode(epochs) AS (member, epoch)"
    )
    return members.selectExpr(
        "run_id",
        "epoch",
        "blend.weights[member] AS blend_weight",
        "blend.mcrmse AS blend_mcrmse",
    )


def _minimize_on_simplex(
    products: np.ndarray, n_members: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal weights and loss, vectorized over all runs in a batch.

    The loss is convex, so nested line searches are sufficient.
    """
    products = np.ascontiguousarray(products.T)

    def loss(w2: np.ndarray, w3: np.ndarray) -> np.ndarray:
        w = (1 - w2 - w3, w2, w3)
        terms = (
            (1 if i == j else 2) * w[i] * w[j] * p
            for (i, j), p in zip(_PAIRS, products)
        )
        return np.sqrt(np.maximum(sum(terms), 0)).mean(axis=0)

    def optimize_w2(w3: np.ndarray) -> np.ndarray:
        return _line_search(lambda w2: loss(w2, w3), (1 - w3) * (n_members >= 2))

    w3 = _line_search(lambda w3: loss(optimize_w2(w3), w3), 1.0 * (n_members >= 3))
    w2 = optimize_w2(w3)
    w1 = np.maximum(1 - w2 - w3, 0)
    return np.column_stack([w1, w2, w3]), loss(w2, w3)


def _line_search(
    loss_fn: Callable[[np.ndarray], np.ndarray], upper: np.ndarray
) -> np.ndarray:
    """Minimize ``loss_fn`` elementwise over ``[0, upper]`` using golden-section search."""
    near, far = np.zeros_like(upper), upper
    best = near + (1 - _INV_GOLDEN_RATIO) * (far - near)
    best_loss = loss_fn(best)
    for _ in range(_SEARCH_STEPS):
        trial = near + _INV_GOLDEN_RATIO * (far - near)
        loss = loss_fn(trial)
        improved = loss < best_loss
        near, far = np.where(improved, best, trial), np.where(improved, far, near)
        best = np.where(improved, trial, best)
        best_loss = np.minimum(loss, best_loss)
    for endpoint in (np.zeros_like(upper), upper):
        loss = loss_fn(endpoint)
        best = np.where(loss <= best_loss, endpoint, best)
        best_loss = np.minimum(loss, best_loss)
    return best
