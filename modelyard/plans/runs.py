"""Jobs that store and analyse the metric logs of training runs.

Every job deduplicates steps that were logged more than once, keeping the latest row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from modelyard.functions.arrays import is_finite
from modelyard.operators import runs as logs
from modelyard.operators.checkpoints import usable_checkpoints
from modelyard.operators.ordering import with_row_index
from modelyard.plans.inputs import HEAD_PARAMS
from modelyard.sources.metric_store import MetricStore, read_metrics, write_metrics
from modelyard.sources.outputs import Outputs
from modelyard.sources.tables import Inputs, read_table, stream_table
from modelyard.streaming.runs import track_best_epochs, track_latest_metrics

METRICS = ("train_loss", "val_loss", "lr", "grad_norm")
SETTINGS = ("learning_rate", "dropout", "batch_size", "lr_schedule")


def _log(spark: SparkSession, data: Inputs, metric: str | None = None) -> DataFrame:
    return logs.get_latest_values(read_table(spark, data, "metric_logs"), metric)


def _read_validation_losses(spark: SparkSession, data: Inputs) -> DataFrame:
    return logs.epoch_losses(_log(spark, data, "val_loss"))


def store_metric_logs(
    spark: SparkSession, data: Inputs, *, n_deliveries: int = 2, out: str | None = None
) -> DataFrame:
    """Upsert the metric log into a store partitioned by experiment and return its contents.

    The log is loaded in ``n_deliveries`` consecutive time-based batches, one commit each. The load
    is idempotent: committed batches are skipped on a restart or a rerun with the same input. Runs
    whose experiment has changed are moved to the new partition.
    """
    outputs = Outputs(spark, out, "store_metric_logs")
    label_prefix = outputs.label(data, "metric_logs", settings=n_deliveries)
    metric_logs = read_table(spark, data, "metric_logs")
    runs = read_table(spark, data, "train_runs")
    store = MetricStore(spark, outputs.folder("metrics"))
    batches = enumerate(logs.split_by_time(metric_logs, n_deliveries))
    store.load(
        {f"{label_prefix}_{batch_no}": batch for batch_no, batch in batches}, runs
    )
    store.compact_when_doubled()
    return store.read()


def wide_metric_log(
    spark: SparkSession,
    data: Inputs,
    *,
    metrics: Sequence[str] = METRICS,
    out: str | None = None,
) -> DataFrame:
    """Pivot the log to one column per metric, export it as CSV, and read all runs back."""
    pivoted = logs.pivot_metrics(read_table(spark, data, "metric_logs"), metrics)
    path = Outputs(spark, out, "wide_metric_log").folder("metrics_csv")
    write_metrics(pivoted, path)
    return read_metrics(spark, path, pivoted.schema.toNullable().toDDL())


def epoch_metrics(spark: SparkSession, data: Inputs) -> DataFrame:
    """Aggregate each metric per epoch, as both a simple and a batch-size-weighted mean."""
    return logs.epoch_metrics(_log(spark, data))


def running_mean_loss(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute the running mean of the training loss at every step, resetting each epoch."""
    steps = logs.running_mean(_log(spark, data, "train_loss"))
    return steps.selectExpr(
        "run_id", "step", "epoch", "value AS loss", "running_mean AS running_loss"
    )


def best_so_far_epochs(spark: SparkSession, data: Inputs) -> DataFrame:
    """Flag the epochs at which each run reached a new lowest validation loss."""
    return logs.with_running_best(_read_validation_losses(spark, data))


def early_stop_points(
    spark: SparkSession, data: Inputs, *, patience: int = 3
) -> DataFrame:
    """Find where early stopping would have ended each run, and how many epochs it would save."""
    return logs.find_early_stop_points(_read_validation_losses(spark, data), patience)


def top_checkpoints(spark: SparkSession, data: Inputs, *, k: int = 3) -> DataFrame:
    """List the top ``k`` checkpoints to retain for each run, ranked by validation loss."""
    return logs.top_checkpoints(_read_validation_losses(spark, data), k)


def experiment_leaderboard(spark: SparkSession, data: Inputs) -> DataFrame:
    """Rank the runs of each experiment by their best validation loss."""
    runs = read_table(spark, data, "train_runs").select("run_id", "experiment").dropna()
    best_epochs = logs.best_epochs(_read_validation_losses(spark, data)).join(
        runs, "run_id"
    )
    ranked = with_row_index(best_epochs, ["best_loss", "run_id"], by=["experiment"])
    return ranked.selectExpr(
        "run_id",
        "experiment",
        "int(position + 1) AS rank",
        "best_epoch",
        "best_loss",
        "last_loss",
    )


def hyperparameter_comparison(
    spark: SparkSession, data: Inputs, *, settings: Sequence[str] = SETTINGS
) -> DataFrame:
    """Compare hyperparameter combinations by the best validation losses of their runs."""
    best_epochs = logs.best_epochs(_read_validation_losses(spark, data))
    best_run_expr = "min(IF(best_loss IS NULL, NULL, struct(best_loss, run_id))).run_id"
    return (
        read_table(spark, data, "train_runs")
        .join(best_epochs, "run_id", "left")
        .groupBy(*settings)
        .agg(
            expr("count(*) AS n_runs"),
            expr("count(best_loss) AS n_validated"),
            expr("avg(best_loss) AS mean_best_loss"),
            expr("min(best_loss) AS min_best_loss"),
            expr(f"{best_run_expr} AS best_run_id"),
        )
    )


def learning_rate_audit(spark: SparkSession, data: Inputs) -> DataFrame:
    """Check each run's logged learning rate against its configured warm-up and decay schedule."""
    return logs.audit_learning_rates(
        _log(spark, data, "lr"), read_table(spark, data, "train_runs")
    )


def gradient_norm_profile(
    spark: SparkSession, data: Inputs, *, clip_norm: float = 1.0
) -> DataFrame:
    """Compute each run's p50, p95 and maximum gradient norm, and its number of clipped steps."""
    norms = _log(spark, data, "grad_norm").filter(is_finite("value"))
    profile = norms.groupBy("run_id").agg(
        expr("count(*) AS n_steps"),
        expr(f"count_if(value > {clip_norm!r}D) AS n_clipped"),
        expr("max(value) AS max_norm"),
        expr("percentile_approx(value, array(0.5, 0.95), 1000) AS p"),
    )
    return profile.selectExpr("* EXCEPT (p)", "p[0] AS p50", "p[1] AS p95")


def diverged_runs(spark: SparkSession, data: Inputs) -> DataFrame:
    """Find runs whose training loss became NaN or infinite, and the checkpoint to resume from."""
    diverged = (
        _log(spark, data, "train_loss")
        .filter(f"value IS NOT NULL AND NOT {is_finite('value')}")
        .groupBy("run_id")
        .agg(
            expr("count(*) AS n_bad_steps"),
            expr("min(step) AS first_bad_step"),
            expr("min_by(epoch, step) AS bad_epoch"),
        )
    )
    checkpoint_epochs = read_table(spark, data, "train_runs").selectExpr(
        "run_id",
        f"{usable_checkpoints('checkpoints', HEAD_PARAMS)}.epoch AS saved_epochs",
    )
    restart_expr = (
        "array_max(filter(saved_epochs, epoch -> epoch < bad_epoch)) AS restart_epoch"
    )
    return diverged.join(checkpoint_epochs, "run_id", "left").selectExpr(
        *diverged.columns, restart_expr
    )


def stream_latest_metrics(
    spark: SparkSession,
    data: Inputs,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Stream the metric log into a table of the latest value per run and metric."""
    outputs = Outputs(spark, out, "stream_latest_metrics")
    latest_table = outputs.keyed_table("latest", ["run_id", "metric"])
    log_stream = stream_table(spark, data, "metric_logs", files_per_batch)
    track_latest_metrics(
        log_stream, latest_table, outputs.folder("checkpoint"), interval
    ).awaitTermination()
    return latest_table.read()


def stream_best_checkpoint(
    spark: SparkSession,
    data: Inputs,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Track each run's best epoch from a stream, handling late, duplicate and updated losses."""
    outputs = Outputs(spark, out, "stream_best_checkpoint")
    best_table = outputs.keyed_table("best", ["run_id"])
    checkpoint = outputs.folder("checkpoint")
    log_stream = stream_table(spark, data, "metric_logs", files_per_batch)
    track_best_epochs(
        log_stream, outputs.folder("steps"), best_table, checkpoint, interval
    ).awaitTermination()
    return best_table.read().filter("n_epochs > 0")
