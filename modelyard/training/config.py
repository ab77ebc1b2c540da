"""Training run configuration."""

from __future__ import annotations

import json
import math
import tomllib
from dataclasses import dataclass, replace
from pathlib import Path

from modelyard.sources.tables import MEASURES

MONITORS = ("val_loss", "val_mcrmse")

_COUNT_FIELDS = (
    """epochs max_steps batch_size accum_steps max_epoch_steps replicas replica_rows
    sync_steps decay_steps validate_every checkpoint_every keep_checkpoints
    averaged_epochs""".split()
)


@dataclass(frozen=True)
class TrainConfig:
    labels: tuple[str, ...] = MEASURES
    validation_share: float = 0.2
    max_tokens: int = 512
    seed: int = 42
    """Random seed for the train/validation split, per-epoch shuffling and dropout masks."""

    epochs: int = 3
    max_steps: int | None = None
    """If set, the exact number of optimizer steps to run. Overrides ``epochs``."""

    batch_size: int = 8
    accum_steps: int = 1
    """Number of batches accumulated per optimizer step."""

    max_epoch_steps: int = 1000
    """Maximum steps per epoch. The batch size is scaled by the smallest integer that meets it."""

    replicas: int = 4
    replica_rows: int = 32_000
    """Maximum rows per replica. More than ``replicas`` tasks are used if needed to meet it."""

    sync_steps: int = 100
    """Maximum steps between averaging the replicas' weights. Each round is one Spark job."""

    learning_rate: float = 0.03
    lr_schedule: str = "cosine"
    warmup_steps: int = 1
    decay_steps: int | None = None
    """Step at which the learning rate reaches zero. Defaults to just after the last step."""

    weight_decay: float = 0.01
    dropout: float = 0.5
    clip_norm: float | None = 1.0

    validate_every: int | None = None
    checkpoint_every: int | None = None
    """Both intervals are in steps. Validation defaults to once per epoch and always checkpoints."""

    monitor: str = "val_loss"
    keep_checkpoints: int = 3
    patience: int | None = None
    """If set, stop early after this many consecutive validations without improvement."""

    average_weights: bool = False
    averaged_epochs: int = 3
    averaging_rate: float = 0.001
    """Learning rate for the final epochs when averaging. Their mean weights are the result."""

    def __post_init__(self) -> None:
        if self.lr_schedule not in ("cosine", "linear"):
            raise ValueError(
                f"lr_schedule must be cosine or linear, not {self.lr_schedule!r}"
            )
        if not 0 <= self.dropout < 1:
            raise ValueError(
                f"dropout must be at least 0 and below 1, not {self.dropout}"
            )
        if self.monitor not in MONITORS:
            raise ValueError(f"monitor must be one of {MONITORS}, not {self.monitor!r}")
        for name in _COUNT_FIELDS:
            if (count := getattr(self, name)) is not None and count < 1:
                raise ValueError(f"{name} must be positive, not {count}")
        if not self.labels or len(set(self.labels)) < len(self.labels):
            raise ValueError(
                f"labels must name one or more different columns, not {self.labels}"
            )
        object.__setattr__(self, "labels", tuple(self.labels))

    def updated_from(self, path: str) -> TrainConfig:
        """Return a copy with overrides from a TOML or JSON file. Unknown keys raise an error."""
        parse = json.loads if path.endswith(".json") else tomllib.loads
        return replace(self, **parse(Path(path).read_text()))

    def rate_at(self, step: int, total_steps: int) -> float:
        """Return the learning rate: linear warm-up, then decay to zero at ``total_steps``."""
        if step < self.warmup_steps:
            return self.learning_rate * step / self.warmup_steps
        progress = min(
            1.0, (step - self.warmup_steps) / max(1, total_steps - self.warmup_steps)
        )
        if self.lr_schedule == "linear":
            return self.learning_rate * (1 - progress)
        return self.learning_rate * (1 + math.cos(math.pi * progress)) / 2
