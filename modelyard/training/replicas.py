"""Local SGD with periodic averaging (Stich, 2019), running many optimizer steps per Spark job.

The training rows are partitioned once into *replicas* of equal, bounded size. In each *round*,
every replica starts from the shared weights and optimizer moments and runs the round's steps on its
own shard of each batch. Spark then averages the resulting states. With a single replica, this is
ordinary mini-batch training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from modelyard.operators.ordering import with_row_index
from modelyard.operators.sums import BatchSumAggregator
from modelyard.training.optimizer import OptimizerState
from modelyard.training.run_folder import Metric
from modelyard.training.schedule import Schedule
from modelyard.training.scorers import LinearScorer
from modelyard.workspace import materialize, ship_package

_DROPOUT, _SHUFFLE = 1, 2


def _random_bits(ids: np.ndarray, n_words: int, *seeds: int) -> np.ndarray:
    """Return ``n_words`` random 64-bit words per id, determined only by the seeds and that id."""
    bits = ids.astype(np.uint64)[:, None] + np.random.PCG64(seeds).random_raw(n_words)
    # The shifts and multipliers of the SplitMix64 finalizer.
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits = (bits ^ (bits >> np.uint64(shift))) * np.uint64(multiplier)
    return bits


def dropout_factors(
    ids: np.ndarray, n_features: int, rate: float, seed: int, step: int
) -> np.ndarray:
    """Return a dropout mask, 0 if dropped and 1 / (1 - rate) if kept, per seed, step and id."""
    return (_random_bits(ids, n_features, _DROPOUT, seed, step) / 2.0**64 >= rate) / (
        1 - rate
    )


@dataclass(frozen=True)
class Replica:
    """One replica's shard of the training rows, loaded within a Spark task."""

    number: int
    rows: pa.RecordBatch
    schedule: Schedule

    def batches(self, steps: range) -> Iterator[pa.RecordBatch]:
        """Yield this replica's mini-batch for each step, reshuffling every epoch."""
        ids = np.asarray(self.rows["id"])
        seed = self.schedule.config.seed

        @lru_cache(maxsize=1)
        def get_permutation(epoch: int) -> np.ndarray:
            return np.argsort(_random_bits(ids, 1, _SHUFFLE, seed, epoch)[:, 0])

        for step in steps:
            permutation = get_permutation(self.schedule.epoch_of(step))
            yield self.rows.take(permutation[self.schedule.share(step, self.number)])

    def train(
        self, scorer: LinearScorer, initial_state: OptimizerState, steps: range
    ) -> np.ndarray:
        """Return per-step row count, loss and gradient norm, then the state delta, as row sums."""
        config = self.schedule.config
        state = initial_state
        step_stats = np.zeros((len(steps), 3))
        for step, batch, stats in zip(
            steps, self.batches(steps), step_stats, strict=True
        ):
            if len(batch):
                dropout_args = (scorer.n_features, config.dropout, config.seed, step)
                dropout_mask = dropout_factors(np.asarray(batch["id"]), *dropout_args)
                loss, gradient = scorer.loss_and_gradient(
                    state.params, batch, dropout_mask
                )
                stats[:] = len(batch), loss, np.linalg.norm(gradient)
                lr = self.schedule.rate(step)
                state = state.update(gradient / len(batch), lr, scorer, config)
        return np.append(
            step_stats,
            (state.stacked() - initial_state.stacked()) * step_stats[:, 0].sum(),
        )


def _pack_rows(rows: pa.Table) -> pa.Table:
    sink = pa.BufferOutputStream()
    examples = rows.drop_columns("replica").combine_chunks()
    with pa.ipc.new_stream(sink, examples.schema) as writer:
        writer.write_table(examples)
    return pa.table(
        {"replica": rows["replica"][:1], "rows": [sink.getvalue().to_pybytes()]}
    )


def unpack(packed: pa.RecordBatch | pa.Table, schedule: Schedule) -> Iterator[Replica]:
    for replica_id, payload in zip(
        packed["replica"].to_pylist(), packed["rows"], strict=True
    ):
        yield Replica(
            replica_id,
            pa.ipc.open_stream(payload.as_buffer()).read_next_batch(),
            schedule,
        )


class Replicas:
    """Training rows materialized to shared storage, with one packed row and task per replica."""

    def __init__(self, examples_df: DataFrame, schedule: Schedule):
        self.examples = examples_df
        self.schedule = schedule

    @cached_property
    def packed(self) -> DataFrame:
        ship_package(self.examples.sparkSession)
        seed = lit(self.schedule.config.seed)
        n_replicas = self.schedule.n_replicas
        hashed_df = self.examples.withColumn("_draw", xxhash64(seed, "id"))
        sharded_df = with_row_index(hashed_df, ["_draw", "id"]).selectExpr(
            *self.examples.columns, f"int(position % {n_replicas}) AS replica"
        )
        grouped = sharded_df.repartitionById(n_replicas, "replica").groupBy("replica")
        return materialize(grouped.applyInArrow(_pack_rows, "replica int, rows binary"))

    @cached_property
    def _sums(self) -> BatchSumAggregator:
        return BatchSumAggregator(self.packed)

    def run_round(
        self, scorer: LinearScorer, state: OptimizerState, steps: range
    ) -> tuple[OptimizerState, list[Metric]]:
        """Run ``steps`` in one Spark job. Logged gradient norms are averaged across replicas."""
        schedule = self.schedule
        initial_state = state.stacked()

        def train_replicas(packed: pa.RecordBatch) -> np.ndarray:
            return sum(
                replica.train(scorer, state, steps)
                for replica in unpack(packed, schedule)
            )

        totals = self._sums.total(train_replicas, 3 * len(steps) + initial_state.size)
        step_stats = totals[: -initial_state.size].reshape(-1, 3)
        delta = (
            totals[-initial_state.size :].reshape(initial_state.shape)
            / step_stats[:, 0].sum()
        )
        metrics = []
        for step, (n_rows, loss, grad_norm) in zip(steps, step_stats, strict=True):
            epoch_and_step = schedule.epoch_of(step), step
            metrics += [
                Metric("train_loss", *epoch_and_step, loss / n_rows, round(n_rows)),
                Metric("lr", *epoch_and_step, schedule.rate(step)),
                Metric("grad_norm", *epoch_and_step, grad_norm / n_rows),
            ]
        return OptimizerState(*(initial_state + delta), steps[-1]), metrics
