"""Deterministic full-batch training of multiple configurations at once."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from modelyard.operators.datasets import Split
from modelyard.operators.sums import BatchSumAggregator
from modelyard.training.optimizer import OptimizerState
from modelyard.training.run_folder import Metric, RunFolder
from modelyard.training.scorers import LinearScorer, smooth_l1_sum
from modelyard.training.trainer import cached_passes, require_nonempty_splits


class StepMetrics(NamedTuple):
    """Training metrics from before an update, and validation metrics from after it."""

    step: int
    learning_rate: float
    train_loss: float
    grad_norm: float
    val_loss: float
    val_mcrmse: float


@dataclass
class FitResult:
    run: RunFolder
    state: OptimizerState
    steps: list[StepMetrics] = field(default_factory=list)


class _Evaluation(NamedTuple):
    train_loss: float
    gradient: np.ndarray
    val_loss: float
    val_mcrmse: float


def fit_full_batch(
    split: Split, scorer: LinearScorer, runs: Sequence[RunFolder], n_steps: int
) -> list[FitResult]:
    """Train and save each run: ``n_steps`` updates from the initial parameters, without dropout.

    All runs share one pass per step, which computes both the next gradient and the validation
    metrics for the previous update. A sweep therefore scans the data as often as a single run.
    """
    require_nonempty_splits(split)
    fits = [
        FitResult(run, OptimizerState.start(scorer.initial_params())) for run in runs
    ]
    examples_df = split.rows.select(scorer.input_column, "labels", "is_test")
    with cached_passes(examples_df, split.n_train + split.n_test) as aggregator:
        evals = _evaluate(aggregator, split, scorer, fits)
        for step in range(n_steps):
            learning_rates = [fit.run.config.rate_at(step, n_steps) for fit in fits]
            for fit, lr, before in zip(fits, learning_rates, evals, strict=True):
                fit.state = fit.state.update(
                    before.gradient, lr, scorer, fit.run.config
                )
            prev_evals, evals = evals, _evaluate(aggregator, split, scorer, fits)
            for fit, lr, before, after in zip(
                fits, learning_rates, prev_evals, evals, strict=True
            ):
                train_metrics = before.train_loss, np.linalg.norm(before.gradient)
                fit.steps.append(
                    StepMetrics(
                        step, lr, *train_metrics, after.val_loss, after.val_mcrmse
                    )
                )

    for fit in fits:
        fit.run.log(
            [m for step in fit.steps for m in _build_step_metrics(step, split)], "all"
        )
        fit.run.save_best(scorer.layers(fit.state.params))
    return fits


def _evaluate(
    aggregator: BatchSumAggregator,
    split: Split,
    scorer: LinearScorer,
    fits: Sequence[FitResult],
) -> list[_Evaluation]:
    all_params = np.stack([fit.state.params for fit in fits])
    n_params = all_params.shape[1]
    shape = (len(fits), n_params + 2 + scorer.n_targets)

    def compute_partial_sums(batch: pa.RecordBatch) -> np.ndarray:
        val_batch = batch.filter(batch["is_test"])
        train_batch = batch.filter(pc.invert(batch["is_test"]))
        sums = np.zeros(shape)
        for row, params in zip(sums, all_params, strict=True):
            if train_batch.num_rows:
                row[n_params], row[:n_params] = scorer.loss_and_gradient(
                    params, train_batch
                )
            if val_batch.num_rows:
                errors = scorer.errors(params, val_batch)
                row[n_params + 1], row[n_params + 2 :] = smooth_l1_sum(errors), (
                    errors**2
                ).sum(0)
        return sums

    return [
        _Evaluation(
            train_loss=row[n_params] / split.n_train,
            gradient=row[:n_params] / split.n_train,
            val_loss=row[n_params + 1] / split.n_test,
            val_mcrmse=np.sqrt(row[n_params + 2 :] / split.n_test).mean(),
        )
        for row in aggregator.total(compute_partial_sums, shape)
    ]


def _build_step_metrics(metrics: StepMetrics, split: Split) -> list[Metric]:
    # Each step covers the full dataset, so the epoch number equals the step number.
    epoch_and_step = (metrics.step, metrics.step)
    return [
        Metric("train_loss", *epoch_and_step, metrics.train_loss, split.n_train),
        Metric("lr", *epoch_and_step, metrics.learning_rate),
        Metric("grad_norm", *epoch_and_step, metrics.grad_norm),
        Metric("val_loss", *epoch_and_step, metrics.val_loss, split.n_test),
    ]
