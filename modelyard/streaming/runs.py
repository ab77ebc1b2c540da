"""Streaming views of training runs, updated incrementally from the metric log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from modelyard.operators.runs import (
    STEP_KEY,
    best_epochs,
    epoch_losses,
    get_latest_values,
)
from modelyard.sources.stored import KeyedTable
from modelyard.streaming.sinks import for_each_batch, upsert_batch, upsert_stream

BEST_EPOCH_SCHEMA = "run_id bigint, n_epochs int, best_epoch int, best_loss double"


def track_latest_metrics(
    log_df: DataFrame,
    latest_table: KeyedTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the latest row per run and metric, ordered by ``step`` and then ``logged_at``."""
    latest_expr = expr("max(struct(step, logged_at, epoch, value)) AS newest")
    latest_df = log_df.groupBy("run_id", "metric").agg(latest_expr)
    columns = [f"newest.{name}" for name in ("step", "epoch", "value", "logged_at")]
    return upsert_stream(
        latest_df.select("run_id", "metric", *columns),
        latest_table,
        checkpoint,
        interval,
    )


def track_best_epochs(
    log_df: DataFrame,
    steps_path: str,
    best_table: KeyedTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each run's best validation epoch into ``best_table``.

    Logging a step again overwrites its earlier value, so a running minimum would be incorrect.
    Steps are stored at ``steps_path``, clustered by run, and only the runs in a micro-batch are
    read and recomputed. A run with no remaining epochs gets a row with ``n_epochs`` set to 0.
    """
    table_options = {"schema": log_df.schema, "cluster_by": "run_id"}
    steps_table = KeyedTable(
        log_df.sparkSession, steps_path, STEP_KEY, "logged_at", **table_options
    )
    best_table.declare(BEST_EPOCH_SCHEMA)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        upsert_batch(
            steps_table, get_latest_values(batch_df).hint("rebalance", "run_id"), label
        )
        affected_runs_df = batch_df.select("run_id").distinct()
        best_df = best_epochs(epoch_losses(steps_table.read_matching(affected_runs_df)))
        updates_df = affected_runs_df.join(best_df.drop("last_loss"), "run_id", "left")
        upsert_batch(best_table, updates_df.fillna(0, ["n_epochs"]), label)

    return for_each_batch(
        log_df.filter("metric = 'val_loss'"), write_batch, checkpoint, interval
    )
