"""Mini-batch training by epochs or steps, with validation, checkpoints, averaging and resuming."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from modelyard.operators.datasets import Split
from modelyard.operators.sums import BatchSumAggregator
from modelyard.training.config import TrainConfig
from modelyard.training.replicas import Replicas
from modelyard.training.run_folder import Checkpoint, Metric, TrainingState, RunFolder
from modelyard.training.schedule import Schedule
from modelyard.training.scorers import LinearScorer, smooth_l1_sum

_MIN_ROWS_PER_TASK = 2000


@contextmanager
def cached_passes(examples: DataFrame, n_rows: int) -> Iterator[BatchSumAggregator]:
    """Cache the examples for repeated passes, coalescing partitions to limit task overhead."""
    cached_df = examples.coalesce(
        max(1, math.ceil(n_rows / _MIN_ROWS_PER_TASK))
    ).persist()
    try:
        yield BatchSumAggregator(cached_df)
    finally:
        cached_df.unpersist()


def require_nonempty_splits(examples: Split) -> None:
    if not examples.n_train or not examples.n_test:
        raise ValueError(
            "training needs at least one training and one validation example"
        )


@dataclass
class TrainingHistory:
    """A run's validated ``checkpoints`` in order, and its ``final`` model once training ends."""

    config: TrainConfig
    checkpoints: list[Checkpoint]
    final: Checkpoint | None = None

    @property
    def kept(self) -> list[Checkpoint]:
        """The top checkpoints by the monitored metric, best first.

        Ties go to the earlier checkpoint, and NaN sorts last.
        """

        def sort_key(checkpoint: Checkpoint) -> tuple[bool, float]:
            value = getattr(checkpoint, self.config.monitor)
            return math.isnan(value), value

        return sorted(self.checkpoints, key=sort_key)[: self.config.keep_checkpoints]

    @property
    def best(self) -> Checkpoint:
        return self.kept[0]

    def improved(self) -> list[bool]:
        """Return whether each checkpoint was strictly better than all earlier ones."""
        return [
            TrainingHistory(self.config, self.checkpoints[:n]).best is checkpoint
            for n, checkpoint in enumerate(self.checkpoints, 1)
        ]

    def is_out_of_patience(self) -> bool:
        patience = self.config.patience
        return (
            bool(patience and self.checkpoints)
            and self.best not in self.checkpoints[-patience:]
        )


def fit(
    examples: Split, scorer: LinearScorer, run: RunFolder, stop_after: float = math.inf
) -> TrainingHistory:
    """Train to completion, or return early once ``stop_after`` steps have been taken.

    Training resumes from the latest complete checkpoint in the run folder, even mid-epoch. Batches
    and dropout masks are derived from hashes of the seed, step and row id, so a resumed run matches
    an uninterrupted one on any cluster.
    """
    require_nonempty_splits(examples)
    schedule = Schedule(run.config, examples.n_train)
    progress = run.latest() or TrainingState.start(scorer.initial_params())
    history = TrainingHistory(run.config, run.validated(progress.step))
    pending_metrics = []
    columns = ("id", scorer.input_column, "labels")
    replicas = Replicas(examples.train.select(*columns), schedule)

    with cached_passes(
        examples.test.select(*columns), examples.n_test
    ) as val_aggregator:
        while progress.step < schedule.n_steps and not history.is_out_of_patience():
            if progress.step >= stop_after:
                return history
            steps = schedule.next_round(progress.step)
            state, metrics = replicas.run_round(scorer, progress.state, steps)
            step, epoch = steps[-1], schedule.epoch_of(steps[-1])
            progress = progress.advanced(state, metrics, schedule.joins_average(step))
            pending_metrics += metrics

            if schedule.validates(step):
                val_metrics = _validate(val_aggregator, scorer, state.params)
                pending_metrics += [
                    Metric(m, epoch, step, x, examples.n_test)
                    for m, x in val_metrics.items()
                ]
                train_loss, progress = progress.recent_loss()
                checkpoint = Checkpoint(
                    step, epoch, state.params, train_loss, **val_metrics
                )
                _keep(checkpoint, history, scorer, run)
            if schedule.saves(step):
                # Save progress last, so a step is committed only after all its output is written.
                run.log(pending_metrics, f"step{step}")
                run.save_latest(progress)
                pending_metrics = []

        history.final = history.checkpoints[-1]
        if progress.n_averaged:
            avg_params = progress.weight_sum / progress.n_averaged
            history.final = replace(
                history.final,
                params=avg_params,
                **_validate(val_aggregator, scorer, avg_params),
            )
    if not run.final_model.exists():
        run.grader(scorer.layers(history.final.params)).save(run.final_model)
    return history


def _validate(
    aggregator: BatchSumAggregator, scorer: LinearScorer, params: np.ndarray
) -> dict[str, float]:
    def sum_errors(batch: pa.RecordBatch) -> np.ndarray:
        errors = scorer.errors(params, batch)
        return np.append([len(errors), smooth_l1_sum(errors)], (errors**2).sum(axis=0))

    sums = aggregator.total(sum_errors, 2 + scorer.n_targets)
    return {
        "val_loss": sums[1] / sums[0],
        "val_mcrmse": np.sqrt(sums[2:] / sums[0]).mean(),
    }


def _keep(
    checkpoint: Checkpoint,
    history: TrainingHistory,
    scorer: LinearScorer,
    run: RunFolder,
) -> None:
    history.checkpoints.append(checkpoint)
    run.save_validated(checkpoint)
    if checkpoint is history.best:
        run.save_best(scorer.layers(checkpoint.params))
    if checkpoint in history.kept:
        run.save_checkpoints(
            {run.file_name(c): scorer.layers(c.params) for c in history.kept}
        )
