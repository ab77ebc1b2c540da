"""Evaluation metrics: accuracy, Smooth L1 loss and column-wise RMSE."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct
from pyspark.sql.types import ArrayType

from modelyard.functions.arrays import argmax
from modelyard.functions.losses import smooth_l1_loss
from modelyard.operators.ordering import top_k


def accuracy(
    df: DataFrame, prediction: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_queries``, ``n_correct`` and ``accuracy``. A null on either side is incorrect.

    If the prediction is an array of class scores, its argmax is used as the predicted class.
    """
    if isinstance(df.selectExpr(prediction).schema[0].dataType, ArrayType):
        prediction = argmax(prediction)
    counts = df.groupBy(*by).agg(
        expr("count(*) AS n_queries"),
        expr(f"count_if({prediction} = {label}) AS n_correct"),
    )
    return counts.selectExpr("*", "try_divide(n_correct, n_queries) AS accuracy")


def accuracy_by_class(df: DataFrame, prediction: str, label: str) -> DataFrame:
    """Compute accuracy per non-null label, and the class it is most often ``confused_with``."""
    confusion = df.filter(f"{label} IS NOT NULL").groupBy(label, prediction).count()
    misclassified = (
        f"IF({prediction} != {label}, struct(-count, {prediction} AS class), NULL)"
    )
    class_stats = confusion.groupBy(label).agg(
        expr("sum(count) AS n_queries"),
        expr(f"sum(IF({prediction} = {label}, count, 0)) AS n_correct"),
        expr(f"min({misclassified}).class AS confused_with"),
    )
    return class_stats.selectExpr(
        label,
        "n_queries",
        "n_correct",
        "n_correct / n_queries AS accuracy",
        "confused_with",
    )


def element_error_exprs(prediction: str, label: str, n_targets: int) -> list[str]:
    """Return one ``prediction - label`` SQL expression per target."""
    return [f"(double({prediction}[{i}]) - {label}[{i}])" for i in range(n_targets)]


def rmse_exprs(errors: Sequence[str]) -> list[str]:
    return [f"sqrt(avg({error} * {error}))" for error in errors]


def mean_expr(terms: Sequence[str]) -> str:
    return f"({' + '.join(terms)}) / {len(terms)}"


def mcrmse(
    df: DataFrame, prediction: str, label: str, n_targets: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows``, the per-target ``rmse``, and their unweighted mean, ``mcrmse``."""
    rmse = rmse_exprs(element_error_exprs(prediction, label, n_targets))
    return df.groupBy(*by).agg(
        expr("count(*) AS n_rows"),
        expr(f"array({', '.join(rmse)}) AS rmse"),
        expr(f"{mean_expr(rmse)} AS mcrmse"),
    )


def _row_loss_expr(prediction: str, label: str, n_targets: int, beta: float) -> str:
    return mean_expr(
        [
            smooth_l1_loss(e, beta)
            for e in element_error_exprs(prediction, label, n_targets)
        ]
    )


def smooth_l1(
    df: DataFrame,
    prediction: str,
    label: str,
    n_targets: int,
    by: Sequence[str] = (),
    beta: float = 1.0,
) -> DataFrame:
    """Compute ``n_rows`` and the Smooth L1 ``loss``, averaged over rows and targets."""
    loss = _row_loss_expr(prediction, label, n_targets, beta)
    return df.groupBy(*by).agg(expr("count(*) AS n_rows"), expr(f"avg({loss}) AS loss"))


def batched_smooth_l1(
    df: DataFrame,
    prediction: str,
    label: str,
    n_targets: int,
    by: Sequence[str],
    order_by: str,
    batch_size: int,
    beta: float = 1.0,
) -> DataFrame:
    """Compute ``smooth_l1`` plus ``batch_mean_loss``, the mean of the per-batch mean losses.

    All full batches have equal weight, so only the rows of the final partial batch need to be
    identified. A top-k finds them without sorting the whole group.
    """
    last_rows = top_k(df, by, [f"{order_by} DESC"], batch_size)
    loss = _row_loss_expr(prediction, label, n_targets, beta)
    last_losses = last_rows.groupBy(struct(*by).alias("_group")).agg(
        expr(
            f"sort_array(collect_list(struct(rank, {loss} AS loss))).loss AS last_losses"
        )
    )
    totals = smooth_l1(df, prediction, label, n_targets, by, beta).withColumn(
        "_group", struct(*by)
    )
    n_tail = f"int(n_rows % {batch_size})"
    tail_sum = (
        f"aggregate(slice(last_losses, 1, {n_tail}), 0D, (total, x) -> total + x)"
    )
    batch_mean_sum = f"(loss * n_rows - {tail_sum}) / {batch_size} + {tail_sum} / greatest({n_tail}, 1)"
    return totals.join(last_losses, "_group").selectExpr(
        *by,
        "n_rows",
        "loss",
        f"({batch_mean_sum}) / ceil(n_rows / {batch_size}) AS batch_mean_loss",
    )
