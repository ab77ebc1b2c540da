"""The per-step schedule of a training run. Steps are 1-based and epochs are 0-based."""

from __future__ import annotations

from dataclasses import dataclass

from modelyard.training.config import TrainConfig


def _ceil_div(a: int, b: int) -> int:
    return -(-a // b)


@dataclass(frozen=True)
class Schedule:
    """A step schedule derived from the config and training row count, independent of the cluster."""

    config: TrainConfig
    n_rows: int

    @property
    def step_rows(self) -> int:
        base_size = self.config.batch_size * self.config.accum_steps
        return base_size * _ceil_div(
            self.n_rows, base_size * self.config.max_epoch_steps
        )

    @property
    def epoch_steps(self) -> int:
        return _ceil_div(self.n_rows, self.step_rows)

    @property
    def n_steps(self) -> int:
        return self.config.max_steps or self.config.epochs * self.epoch_steps

    @property
    def n_replicas(self) -> int:
        min_replicas = min(self.config.replicas, self.step_rows, self.n_rows)
        return max(min_replicas, _ceil_div(self.n_rows, self.config.replica_rows))

    def epoch_of(self, step: int) -> int:
        return (step - 1) // self.epoch_steps

    def share(self, step: int, replica_id: int) -> slice:
        """Return the slice of a replica's shuffled rows to use for ``step``.

        An epoch interleaves the replicas' rows round-robin, and each step consumes the next
        ``step_rows`` of them.
        """
        start = (step - 1) % self.epoch_steps * self.step_rows
        bounds = start, min(start + self.step_rows, self.n_rows)
        return slice(
            *(_ceil_div(bound - replica_id, self.n_replicas) for bound in bounds)
        )

    def rate(self, step: int) -> float:
        if self._is_averaging(step):
            return self.config.averaging_rate
        return self.config.rate_at(step, self.config.decay_steps or self.n_steps + 1)

    def validates(self, step: int) -> bool:
        return self._completes(step, self.config.validate_every or self.epoch_steps)

    def saves(self, step: int) -> bool:
        interval = self.config.checkpoint_every
        return self.validates(step) or (
            interval is not None and self._completes(step, interval)
        )

    def joins_average(self, step: int) -> bool:
        return self._is_averaging(step) and self._completes(step, self.epoch_steps)

    def next_round(self, completed_steps: int) -> range:
        """Return the next steps the replicas can run before their weights must be synchronized."""
        last_step = completed_steps + 1
        sync_step = completed_steps + self.config.sync_steps
        while not (
            last_step == sync_step
            or self.saves(last_step)
            or self.joins_average(last_step)
        ):
            last_step += 1
        return range(completed_steps + 1, last_step + 1)

    def _completes(self, step: int, interval: int) -> bool:
        return step % interval == 0 or step == self.n_steps

    def _is_averaging(self, step: int) -> bool:
        remaining_epochs = self.epoch_of(self.n_steps) - self.epoch_of(step)
        return (
            self.config.average_weights
            and remaining_epochs < self.config.averaged_epochs
        )
