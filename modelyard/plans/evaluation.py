"""Jobs that evaluate training runs from their stored predictions and checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from modelyard.functions.arrays import is_finite_vector
from modelyard.operators.checkpoints import (
    average_last_checkpoints,
    score_linear_heads,
    usable_checkpoints,
)
from modelyard.operators.datasets import to_examples, train_test_split
from modelyard.operators.ensembles import (
    N_MEMBERS,
    fit_blend_weights,
    member_error_moments,
    blend_mcrmse_expr,
)
from modelyard.operators.inference import add_encoder_states
from modelyard.operators.metrics import batched_smooth_l1, mcrmse
from modelyard.operators.skew import repartition_small_scan
from modelyard.operators.vectors import average_vectors
from modelyard.plans.inputs import (
    ESSAY_TOKENS,
    HEAD_PARAMS,
    STATE_WIDTH,
    filter_graded_essays,
)
from modelyard.sources.outputs import Outputs
from modelyard.sources.registry import load_text_encoder
from modelyard.sources.tables import MEASURES, Inputs, read_table

_WIDTH = len(MEASURES)
_EPOCH = ("run_id", "epoch")
_VIEW = (*_EPOCH, "essay_id", "view_no")


def _read_valid_predictions(spark: SparkSession, data: Inputs) -> DataFrame:
    """Read the deduplicated predictions whose scores are complete and finite."""
    df = read_table(spark, data, "essay_predictions").filter(
        is_finite_vector("scores", _WIDTH)
    )
    # Scalar columns let Spark deduplicate with a hash aggregate; an array would force a sort.
    unpacked_df = df.selectExpr(
        *_VIEW, *(f"scores[{i}] AS {m}" for i, m in enumerate(MEASURES))
    )
    deduped_df = unpacked_df.dropDuplicates(list(_VIEW))
    return deduped_df.selectExpr(*_VIEW, f"array({', '.join(MEASURES)}) AS scores")


def _read_labeled_predictions(spark: SparkSession, data: Inputs) -> DataFrame:
    """Join unaugmented predictions to their ``truth``, keeping essays with all labels in range."""
    in_range = " AND ".join(f"{measure} BETWEEN 1 AND 5" for measure in MEASURES)
    labels_df = read_table(spark, data, "essays").filter(in_range)
    labels_df = labels_df.selectExpr(
        "essay_id", f"array({', '.join(MEASURES)}) AS truth"
    )
    return (
        _read_valid_predictions(spark, data)
        .filter("view_no = 0")
        .join(labels_df, "essay_id")
    )


def smooth_l1_by_epoch(
    spark: SparkSession, data: Inputs, *, batch_size: int = 8
) -> DataFrame:
    """Recompute each epoch's validation loss, over all essays and as a mean of batch means."""
    df = _read_labeled_predictions(spark, data)
    losses_df = batched_smooth_l1(
        df, "scores", "truth", _WIDTH, _EPOCH, "essay_id", batch_size
    )
    return losses_df.withColumnRenamed("n_rows", "n_essays")


def mcrmse_by_epoch(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute the RMSE of each measure and their mean (MCRMSE) for every epoch."""
    metrics_df = mcrmse(
        _read_labeled_predictions(spark, data), "scores", "truth", _WIDTH, _EPOCH
    )
    return metrics_df.withColumnRenamed("n_rows", "n_essays")


def average_augmented_predictions(spark: SparkSession, data: Inputs) -> DataFrame:
    """Average each epoch's predictions over an essay and its augmented views."""
    group_cols = (*_EPOCH, "essay_id")
    means_df = average_vectors(
        _read_valid_predictions(spark, data), group_cols, "scores", _WIDTH
    )
    return means_df.selectExpr(*group_cols, "int(n_rows) AS n_views", "mean AS scores")


def checkpoint_ensemble_gain(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compare the MCRMSE of each run's last epoch with an equal-weight blend of its last three."""
    last_only_weights = ["1", *["0"] * (N_MEMBERS - 1)]
    equal_weights = ["(1 / size(epochs))"] * N_MEMBERS
    return member_error_moments(
        _read_labeled_predictions(spark, data), _WIDTH
    ).selectExpr(
        "run_id",
        "size(epochs) AS n_epochs",
        "n_essays",
        f"{blend_mcrmse_expr(last_only_weights, _WIDTH)} AS last_mcrmse",
        f"{blend_mcrmse_expr(equal_weights, _WIDTH)} AS ensemble_mcrmse",
    )


def fit_checkpoint_blend(spark: SparkSession, data: Inputs) -> DataFrame:
    """Fit the blend weights of each run's last three epochs to minimize validation error."""
    return fit_blend_weights(
        member_error_moments(_read_labeled_predictions(spark, data), _WIDTH)
    )


def average_checkpoint_weights(
    spark: SparkSession, data: Inputs, *, n_last: int = 3, out: str | None = None
) -> DataFrame:
    """Average each run's last ``n_last`` checkpoints into one more stable model and store it."""
    models_df = average_last_checkpoints(
        read_table(spark, data, "train_runs"), HEAD_PARAMS, n_last
    )
    return (
        Outputs(spark, out, "average_checkpoint_weights")
        .table("models")
        .replace(models_df)
        .read()
    )


def _score_on_holdout(spark: SparkSession, data: Inputs, heads: DataFrame) -> DataFrame:
    essays_df = filter_graded_essays(read_table(spark, data, "essays"))
    holdout_df = train_test_split(
        to_examples(essays_df, "essay_id", "full_text", MEASURES), ["id"]
    ).test
    encoder = load_text_encoder(spark, data).from_layers()
    examples_df = add_encoder_states(
        repartition_small_scan(holdout_df), "text", encoder, ESSAY_TOKENS
    )
    return score_linear_heads(heads, examples_df, STATE_WIDTH, _WIDTH)


def evaluate_saved_checkpoints(spark: SparkSession, data: Inputs) -> DataFrame:
    """Score every run's saved checkpoints on the same holdout set, so that runs are comparable."""
    heads_df = read_table(spark, data, "train_runs").selectExpr(
        "run_id", f"inline({usable_checkpoints('checkpoints', HEAD_PARAMS)})"
    )
    scored_df = _score_on_holdout(spark, data, heads_df)
    return scored_df.selectExpr("run_id", "epoch", "n_rows AS n_essays", "mcrmse")


def weight_averaging_gain(
    spark: SparkSession, data: Inputs, *, n_last: int = 3
) -> DataFrame:
    """Compare the holdout MCRMSE of each run's averaged weights with its last checkpoint."""
    runs_df = read_table(spark, data, "train_runs")
    last_df = average_last_checkpoints(runs_df, HEAD_PARAMS, 1).selectExpr(
        "*", "true AS is_last"
    )
    averaged_df = average_last_checkpoints(runs_df, HEAD_PARAMS, n_last).selectExpr(
        "*", "false"
    )
    return (
        _score_on_holdout(spark, data, last_df.union(averaged_df))
        .groupBy("run_id")
        .agg(
            expr("max(size(epochs)) AS n_epochs"),
            expr("max(IF(is_last, mcrmse, NULL)) AS last_mcrmse"),
            expr("max(IF(is_last, NULL, mcrmse)) AS averaged_mcrmse"),
        )
    )
