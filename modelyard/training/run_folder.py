"""Storage for a training run's artifacts: config, metric log, checkpoints and models."""

from __future__ import annotations

import hashlib
import io
import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from modelyard.models.layers import Linear
from modelyard.models.tokenizers import FileTokenizer
from modelyard.sources.stored import Commit, CommitFolder, StoredTable, to_parquet_bytes
from modelyard.sources.tables import SCHEMAS, to_arrow_table
from modelyard.training.config import TrainConfig
from modelyard.training.graders import Grader, layers_to_table
from modelyard.training.optimizer import OptimizerState

_STATE_FILE = "state.npz"


class Metric(NamedTuple):
    metric: str
    epoch: int
    step: int
    value: float
    weight: int | None = None


@dataclass(frozen=True, eq=False)
class Checkpoint:
    """Weights and metrics at a validation. ``train_loss`` is the mean since the previous one."""

    step: int
    epoch: int
    params: np.ndarray
    train_loss: float
    val_loss: float
    val_mcrmse: float


@dataclass(frozen=True)
class TrainingState:
    """The state needed to resume a run after a step."""

    state: OptimizerState
    losses: np.ndarray
    """Per-step training losses since the last validation."""

    weight_sum: np.ndarray
    n_averaged: int

    @classmethod
    def start(cls, params: np.ndarray) -> TrainingState:
        return cls(OptimizerState.start(params), np.zeros(0), np.zeros_like(params), 0)

    @property
    def step(self) -> int:
        return self.state.n_updates

    def advanced(
        self, state: OptimizerState, metrics: Sequence[Metric], add_to_average: bool
    ) -> TrainingState:
        losses = np.append(
            self.losses, [m.value for m in metrics if m.metric == "train_loss"]
        )
        weight_sum = (
            self.weight_sum + state.params if add_to_average else self.weight_sum
        )
        return TrainingState(
            state, losses, weight_sum, self.n_averaged + add_to_average
        )

    def recent_loss(self) -> tuple[float, TrainingState]:
        """Return the mean of ``losses`` and a copy of this state with ``losses`` cleared."""
        return self.losses.mean(), replace(self, losses=np.zeros(0))


def _serialize_arrays(**fields: object) -> dict[str, bytes]:
    buffer = io.BytesIO()
    np.savez(buffer, **fields)
    return {_STATE_FILE: buffer.getvalue()}


class RunFolder:
    """The artifacts for one config and input, stored in their own directory under ``parent_dir``.

    The run id is a hash of both, so restarting the same run finds its checkpoints, while changing
    either starts a new run. ``checkpoints`` holds the top-k checkpoints and ``latest`` the state to
    resume from. ``best_model`` and ``final_model`` are saved graders, each including the run's
    custom ``tokenizer`` if it has one.
    """

    def __init__(
        self,
        spark: SparkSession,
        parent_dir: str,
        config: TrainConfig,
        data_label: str = "",
        tokenizer: FileTokenizer | None = None,
    ):
        self.config, self.tokenizer = config, tokenizer
        inputs = {"data": data_label, "tokenizer": tokenizer and tokenizer.label}
        config_json = json.dumps(inputs | asdict(config), indent=2).encode()
        self.run_id = int(hashlib.sha256(config_json).hexdigest()[:15], 16)
        self.path = f"{parent_dir}/run-{self.run_id}"
        self.settings = CommitFolder(spark, f"{self.path}/config")
        self.checkpoints = CommitFolder(spark, f"{self.path}/checkpoints")
        self.best_model = StoredTable(spark, f"{self.path}/best_model")
        self.final_model = StoredTable(spark, f"{self.path}/final_model")
        self._latest = CommitFolder(spark, f"{self.path}/latest")
        self._validations = CommitFolder(spark, f"{self.path}/validations")
        self._log = StoredTable(spark, f"{self.path}/metrics")
        if not self.settings.exists():
            self.settings.put({"config.json": config_json})

    def log(self, metrics: Sequence[Metric], label: str) -> None:
        """Append to the metric log. Idempotent per ``label``, even across restarts."""
        now = datetime.now(UTC).replace(tzinfo=None)
        schema_ddl = SCHEMAS["metric_logs"]
        rows = [(self.run_id, *metric, now) for metric in metrics]
        self._log.append_small(
            to_arrow_table(rows, StructType.fromDDL(schema_ddl)), label
        )

    def metrics(self) -> DataFrame:
        """Return the metric log, which any job can use in place of ``metric_logs``."""
        return self._log.read()

    def grader(self, layers: Mapping[str, Linear]) -> Grader:
        return Grader(
            layers, self.config.labels, self.config.max_tokens, self.tokenizer
        )

    def save_best(self, layers: Mapping[str, Linear]) -> None:
        self.grader(layers).save(self.best_model)

    def file_name(self, checkpoint: Checkpoint) -> str:
        step_suffix = f"-step={checkpoint.step}" if self.config.validate_every else ""
        value = getattr(checkpoint, self.config.monitor)
        return f"epoch={checkpoint.epoch:02d}{step_suffix}-{self.config.monitor}={value:.4f}.ckpt"

    def save_checkpoints(self, models: Mapping[str, Mapping[str, Linear]]) -> None:
        """Overwrite the retained checkpoints with ``models``, keyed by file name."""
        self.checkpoints.put(
            {name: to_parquet_bytes(layers_to_table(m)) for name, m in models.items()}
        )

    def save_validated(self, checkpoint: Checkpoint) -> None:
        if not self._validations.has_label(label := str(checkpoint.step)):
            self._validations.put(
                _serialize_arrays(**asdict(checkpoint)), is_full=False, label=label
            )

    def validated(self, last_step: int) -> list[Checkpoint]:
        commits = (c for c in self._validations.live() if int(c.label) <= last_step)
        return [Checkpoint(**self._fields(commit)) for commit in commits]

    def save_latest(self, training_state: TrainingState) -> None:
        fields = asdict(training_state) | {"state": training_state.state.stacked()}
        self._latest.put(_serialize_arrays(**fields), label=str(training_state.step))

    def latest(self) -> TrainingState | None:
        """Return the latest committed training state, if any. Partial writes are ignored."""
        if not self._latest.exists():
            return None
        commit = self._latest.newest()
        fields = self._fields(commit)
        return TrainingState(
            OptimizerState(*fields.pop("state"), int(commit.label)), **fields
        )

    def _fields(self, commit: Commit) -> dict:
        arrays = np.load(
            io.BytesIO(self._latest.files.read(f"{commit.path}/{_STATE_FILE}"))
        )
        return {
            name: value if value.ndim else value.item()
            for name, value in arrays.items()
        }
