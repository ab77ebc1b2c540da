"""Analyse metric logs across many training runs.

A log has the columns ``run_id, metric, epoch, step, value, weight, logged_at``. The analyses expect
one row per run, metric and step; use ``get_latest_values`` to deduplicate a raw log.
*Epoch losses* have the columns ``run_id, epoch, val_loss``.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, when

from modelyard.functions.arrays import is_finite
from modelyard.functions.losses import scheduled_learning_rate
from modelyard.operators.ordering import with_running_aggregates, top_k
from modelyard.operators.skew import lookup

Mode = Literal["min", "max"]
STEP_KEY = ("run_id", "metric", "step")
LOSS_DECIMALS = 9
"""Epoch losses are rounded so that equal losses tie regardless of summation order."""


def get_latest_values(log: DataFrame, metric: str | None = None) -> DataFrame:
    """Keep the latest row per run, metric and step, so a resumed run overrides earlier rows."""
    if metric is not None:
        log = log.filter(col("metric") == metric)
    latest = [
        f"max_by({name}, logged_at) AS {name}" for name in ("epoch", "value", "weight")
    ]
    return log.groupBy(*STEP_KEY).agg(
        *map(expr, [*latest, "max(logged_at) AS logged_at"])
    )


def split_by_time(log: DataFrame, n_periods: int) -> list[DataFrame]:
    """Split the log into consecutive equal-length periods, each read with predicate pushdown."""
    min_ts, max_ts = log.selectExpr("min(logged_at)", "max(logged_at)").collect()[0]
    if min_ts is None:
        return []
    periods = []
    for i in range(1, n_periods):
        end = f"TIMESTAMP_NTZ '{min_ts + (max_ts - min_ts) * i / n_periods}'"
        periods.append(log.filter(f"logged_at < {end}"))
        log = log.filter(f"logged_at >= {end}")
    return [*periods, log]


def pivot_metrics(log: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Pivot to one row per run and step, with a column for each metric's latest value."""
    latest = [
        max_by("value", when(col("metric") == metric, col("logged_at"))).alias(metric)
        for metric in metrics
    ]
    return (
        log.filter(col("metric").isin(*metrics)).groupBy("run_id", "step").agg(*latest)
    )


def unpivot_metrics(wide_df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Invert ``pivot_metrics``, returning one ``metric, value`` row per non-null value."""
    id_cols = [column for column in wide_df.columns if column not in metrics]
    return wide_df.unpivot(id_cols, list(metrics), "metric", "value").filter(
        "value IS NOT NULL"
    )


def _filter_finite_epoch_rows(log: DataFrame) -> DataFrame:
    return log.filter(f"epoch IS NOT NULL AND {is_finite('value')}")


def epoch_metrics(log: DataFrame) -> DataFrame:
    """Compute each epoch's mean and weighted mean (positive weights only) of its finite values."""
    weight = "IF(weight > 0, weight, NULL)"
    return (
        _filter_finite_epoch_rows(log)
        .groupBy("run_id", "metric", "epoch")
        .agg(
            expr("count(*) AS n_steps"),
            expr("avg(value) AS mean_value"),
            expr(f"sum(value * {weight}) / sum({weight}) AS weighted_value"),
        )
    )


def epoch_losses(log: DataFrame) -> DataFrame:
    """Compute epoch losses from a single-metric log, omitting epochs with no weighted mean."""
    return (
        epoch_metrics(log.filter("weight > 0"))
        .withColumn("val_loss", F.round("weighted_value", LOSS_DECIMALS))
        .select("run_id", "epoch", "val_loss")
    )


def running_mean(log: DataFrame) -> DataFrame:
    """Add ``running_mean``: the mean of the epoch's finite values up to and including this step."""
    steps = with_running_aggregates(
        _filter_finite_epoch_rows(log),
        ["run_id", "metric", "epoch"],
        "step",
        total=("sum", "value"),
        n=("sum", "1L"),
    )
    mean = "(coalesce(total, 0) + value) / (coalesce(n, 0) + 1) AS running_mean"
    return steps.selectExpr(*log.columns, mean)


def _improved(mode: Mode) -> str:
    return f"coalesce(val_loss {'<' if mode == 'min' else '>'} best_before, true) AS improved"


def with_running_best(losses: DataFrame, mode: Mode = "min") -> DataFrame:
    """Add ``best_before``, the best earlier loss, and ``improved``, true if strictly better."""
    epochs = with_running_aggregates(
        losses, ["run_id"], "epoch", best_before=(mode, "val_loss")
    )
    return epochs.selectExpr("*", _improved(mode))


def find_early_stop_points(
    losses: DataFrame, patience: int, mode: Mode = "min"
) -> DataFrame:
    """Find where each run would stop after ``patience`` consecutive epochs without improvement.

    Returns ``stop_epoch`` (null if the run never stops early), the ``best_epoch`` and
    ``best_loss`` up to that point, and ``epochs_saved``.
    """
    epochs = with_running_aggregates(
        losses,
        ["run_id"],
        "epoch",
        best_before=(mode, "val_loss"),
        n_before=("sum", "1L"),
    ).selectExpr(*losses.columns, "coalesce(n_before, 0) AS place", _improved(mode))
    new_best = "IF(improved, struct(place, epoch, val_loss), NULL)"
    epochs = with_running_aggregates(
        epochs, ["run_id"], "epoch", record=("max", new_best)
    )
    should_stop = f"NOT improved AND place - record.place = {patience}"
    runs = epochs.groupBy("run_id").agg(
        expr(f"min(IF({should_stop}, struct(place, epoch, record), NULL)) AS stop"),
        expr(f"max({new_best}) AS last_record"),
        expr("max(place) AS last_place"),
    )
    return runs.selectExpr(
        "run_id",
        "stop.epoch AS stop_epoch",
        "coalesce(stop.record, last_record).epoch AS best_epoch",
        "coalesce(stop.record, last_record).val_loss AS best_loss",
        "int(coalesce(last_place - stop.place, 0)) AS epochs_saved",
    )


def top_checkpoints(losses: DataFrame, k: int = 3, mode: Mode = "min") -> DataFrame:
    """Return each run's ``k`` best epochs, with their ``rank`` and checkpoint ``file_name``."""
    best = top_k(
        losses,
        ["run_id"],
        [f"val_loss {'ASC' if mode == 'min' else 'DESC'}", "epoch"],
        k,
    )
    name = "format_string('epoch=%02d-val_loss=%.4f.ckpt', epoch, round(val_loss, 4)) AS file_name"
    return best.selectExpr("run_id", "rank", "epoch", "val_loss", name)


def best_epochs(losses: DataFrame) -> DataFrame:
    """Return each run's ``n_epochs``, earliest ``best_epoch``, ``best_loss`` and ``last_loss``."""
    return losses.groupBy("run_id").agg(
        expr("int(count(*)) AS n_epochs"),
        expr("min(struct(val_loss, epoch)).epoch AS best_epoch"),
        expr("min(val_loss) AS best_loss"),
        expr("max_by(val_loss, epoch) AS last_loss"),
    )


def audit_learning_rates(
    rates: DataFrame, runs: DataFrame, tolerance: float = 1e-3
) -> DataFrame:
    """Count logged rates that deviate from the run's schedule by over ``tolerance`` times its peak.

    Runs without a valid schedule configuration are excluded.
    """
    schedules = runs.filter(
        f"""lr_schedule IN ('cosine', 'linear') AND {is_finite("learning_rate")}
        AND learning_rate > 0 AND warmup_steps >= 0 AND warmup_steps < training_steps"""
    ).select("run_id", "learning_rate", "warmup_steps", "training_steps", "lr_schedule")
    expected_rate = scheduled_learning_rate("step", *schedules.columns[1:])
    exceeds_tolerance = f"abs(value - {expected_rate}) > learning_rate * {tolerance!r}D"
    audited = (
        lookup(
            rates.filter(f"step >= 0 AND {is_finite('value')}"), schedules, ["run_id"]
        )
        .selectExpr("run_id", f"IF({exceeds_tolerance}, step, NULL) AS off_step")
        .groupBy("run_id")
        .agg(
            expr("count(*) AS n_steps"),
            expr("count(off_step) AS n_off"),
            expr("min(off_step) AS first_off_step"),
        )
    )
    all_runs = schedules.select("run_id").join(audited, "run_id", "left")
    return all_runs.fillna(0, ["n_steps", "n_off"])
