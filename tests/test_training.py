from __future__ import annotations

from dataclasses import astuple
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose

from modelyard.models.layers import Linear
from modelyard.operators.datasets import train_test_split
from modelyard.training import replicas, trainer
from modelyard.training.config import TrainConfig
from modelyard.training.run_folder import Checkpoint, RunFolder
from modelyard.training.schedule import Schedule
from modelyard.training.scorers import EncoderScorer, LinearScorer
from tests.support import (
    assert_same_rows,
    counted_jobs,
    collect_by_key,
    collect_sorted_tuples,
)

SCORER = LinearScorer(n_features=2, n_targets=1)


def examples(spark, partitions: int = 1):
    df = spark.range(60, numPartitions=partitions).selectExpr(
        "id", "array(sin(id), cos(id)) AS state", "array(2 * sin(id) + 1) AS labels"
    )
    return train_test_split(df, ["id"])


def test_encoder_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    encoder = {
        "tokens": Linear(rng.normal(size=(5, 4)), np.zeros(0)),
        "mix": Linear.untrained(4, 3, 0),
    }
    scorer = EncoderScorer(encoder, n_targets=2, start=0.0, encoder_rate=1.0)
    params = scorer.initial_params() + rng.normal(0, 0.5, scorer.initial_params().shape)
    batch = pa.record_batch(
        {"tokens": [[0, 1, 1], [3]], "labels": [[0.1, 5.0], [-4.0, 0.3]]}
    )
    dropout_mask = np.array([[2.0, 0, 2], [0, 2, 2]])

    def loss(perturbed_params: np.ndarray) -> float:
        return scorer.loss_and_gradient(perturbed_params, batch, dropout_mask)[0]

    numeric_grad = [
        (loss(params + h) - loss(params - h)) / 2e-6 for h in 1e-6 * np.eye(len(params))
    ]
    assert_allclose(
        scorer.loss_and_gradient(params, batch, dropout_mask)[1],
        numeric_grad,
        atol=1e-7,
    )


def test_dropout_is_unbiased_and_differs_by_step():
    first, second = (
        replicas.dropout_factors(np.arange(-500, 500), 32, 0.25, 42, s) for s in (0, 1)
    )
    assert np.mean(first == 0) == pytest.approx(0.25, abs=0.01)
    assert first.mean() == pytest.approx(1, abs=0.02)
    assert abs(np.corrcoef(first.ravel(), second.ravel())[0, 1]) < 0.03


def build_replicas(df, schedule: Schedule) -> list[replicas.Replica]:
    return list(
        replicas.unpack(replicas.Replicas(df, schedule).packed.toArrow(), schedule)
    )


def test_resume_after_mid_epoch_crash_matches_uninterrupted_run(
    spark, out, monkeypatch
):
    intervals = {"sync_steps": 3, "checkpoint_every": 4, "validate_every": 7}
    config = TrainConfig(max_steps=16, average_weights=True, **intervals)
    baseline_run = RunFolder(spark, f"{out}/a", config)
    baseline = trainer.fit(examples(spark), SCORER, baseline_run)

    run = RunFolder(spark, f"{out}/b", config)
    stopped = trainer.fit(examples(spark), SCORER, run, stop_after=10)
    assert (
        stopped.final is None
        and run.latest().step == 8
        and not run.final_model.exists()
    )

    def crash_at_validation(progress) -> None:
        if progress.step < 14:
            return RunFolder.save_latest(run, progress)
        # Simulate a truncated checkpoint.
        commit_dir = Path(run.path, "latest", "commit=000000005-full-14")
        commit_dir.mkdir()
        (commit_dir / "state.npz").write_bytes(b"PK")
        raise OSError("disk lost")

    monkeypatch.setattr(run, "save_latest", crash_at_validation)
    with pytest.raises(OSError):
        trainer.fit(examples(spark), SCORER, run)

    restarted_run = RunFolder(spark, f"{out}/b", config)
    assert restarted_run.latest().step == 12
    resumed = trainer.fit(examples(spark, partitions=5), SCORER, restarted_run)
    assert [(c.step, c.epoch) for c in resumed.checkpoints] == [
        (7, 1),
        (14, 2),
        (16, 2),
    ]
    for a, b in zip(
        *([*h.checkpoints, h.final] for h in (resumed, baseline)), strict=True
    ):
        assert_allclose(np.hstack(astuple(a)), np.hstack(astuple(b)), atol=1e-12)
    assert_same_rows(
        *(
            collect_sorted_tuples(r.metrics().drop("logged_at"))
            for r in (restarted_run, baseline_run)
        )
    )
    logged = collect_by_key(restarted_run.metrics(), "metric", "step")
    assert sorted(step for metric, step in logged if metric == "train_loss") == list(
        range(1, 17)
    )


@pytest.mark.parametrize("n_replicas", [1, 3])
def test_sync_rounds_match_reference_adamw_with_replica_averaging(
    spark, out, n_replicas
):
    config = TrainConfig(
        epochs=2, batch_size=23, replicas=n_replicas, sync_steps=2, dropout=0.0
    )
    split = examples(spark)
    run = RunFolder(spark, out, config)
    history = trainer.fit(split, SCORER, run)

    def run_local_steps(
        replica: replicas.Replica, state: np.ndarray, steps: range
    ) -> tuple:
        (head, m, v), n_rows = state, 0
        for t, batch in zip(steps, replica.batches(steps)):
            if rows := batch.to_pylist():
                x = np.array([[*row["state"], 1] for row in rows])
                errors = x @ head - [row["labels"][0] for row in rows]
                gradient = errors.clip(-1, 1) @ x / len(x)
                gradient /= max(1, np.linalg.norm(gradient))
                m = 0.9 * m + 0.1 * gradient
                v = 0.999 * v + 0.001 * gradient**2
                update = m / (1 - 0.9**t) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
                lr = 0.03 * (1 + np.cos(np.pi * (t - 1) / 6)) / 2
                head = head - lr * (update + [0.01, 0.01, 0] * head)
                n_rows = n_rows + len(x)
        return (head, m, v), n_rows

    shards, state = build_replicas(split.train, Schedule(config, 48)), np.zeros((3, 3))
    for steps in (range(1, 3), range(3, 4), range(4, 6), range(6, 7)):
        local_states, n_rows = zip(
            *(run_local_steps(replica, state, steps) for replica in shards)
        )
        state = np.average(local_states, axis=0, weights=n_rows)
    assert_allclose(history.final.params, state[0], atol=1e-12)
    losses_df = run.metrics().filter("metric = 'train_loss'").select("step", "weight")
    assert collect_sorted_tuples(losses_df) == list(enumerate([23, 23, 2] * 2, 1))


def test_training_converges_to_true_coefficients(spark, out):
    config = TrainConfig(batch_size=6, dropout=0.0, learning_rate=0.2)
    history = trainer.fit(examples(spark), SCORER, RunFolder(spark, out, config))
    assert_allclose(history.final.params, [2, 0, 1], atol=0.3)


def test_long_run_triggers_few_spark_jobs(spark, out):
    split = examples(spark)
    config = TrainConfig(max_steps=1100, sync_steps=50, validate_every=100)
    with counted_jobs(spark) as n_jobs:
        history = trainer.fit(split, SCORER, RunFolder(spark, out, config))
    assert history.final.step == 1100 and n_jobs() <= 22 + 11 + 9


def test_replica_size_is_bounded_and_each_epoch_reshuffles_and_covers_every_row_once(
    spark,
):
    schedule = Schedule(TrainConfig(max_epoch_steps=10, replica_rows=40), n_rows=250)
    shards = build_replicas(spark.range(250), schedule)
    assert sorted(len(replica.rows) for replica in shards) == [35] * 2 + [36] * 5

    def get_batch_ids(steps: range) -> list[set[int]]:
        batches = zip(*(replica.batches(steps) for replica in shards))
        return [
            {i for local_batch in batch for i in local_batch["id"].to_pylist()}
            for batch in batches
        ]

    first_epoch = get_batch_ids(range(1, 9))
    second_epoch = get_batch_ids(range(9, 17))
    assert first_epoch != second_epoch and [len(batch) for batch in first_epoch] == [
        32
    ] * 7 + [26]
    assert set.union(*first_epoch) == set.union(*second_epoch) == set(range(250))


def test_stops_early_when_patience_is_exhausted(spark, out):
    run = RunFolder(
        spark, out, TrainConfig(epochs=9, batch_size=64, learning_rate=0.0, patience=2)
    )
    assert trainer.fit(examples(spark), SCORER, run).improved() == [True, False, False]
    assert len(run.best_model.commits()) == 1


def test_retains_best_checkpoints_by_monitored_metric():
    val_metrics = [(1.0, np.nan), (2.0, 5.0), (3.0, 4.0), (4.0, 4.0)]
    checkpoints = [
        Checkpoint(step, 0, None, 0.0, *m) for step, m in enumerate(val_metrics)
    ]
    for monitor, expected_steps in (("val_loss", [0, 1]), ("val_mcrmse", [2, 3])):
        history = trainer.TrainingHistory(
            TrainConfig(monitor=monitor, keep_checkpoints=2), checkpoints
        )
        assert [checkpoint.step for checkpoint in history.kept] == expected_steps


def test_schedule_warms_up_decays_and_stays_at_zero():
    config = TrainConfig(learning_rate=1.0, warmup_steps=2)
    assert [config.rate_at(step, 4) for step in range(6)] == pytest.approx(
        [0, 0.5, 1, 0.5, 0, 0]
    )
    accum_config = TrainConfig(batch_size=8, accum_steps=4)
    assert Schedule(accum_config, 42).epoch_steps == 2
    assert [Schedule(accum_config, n).step_rows for n in (1, 32_000, 32_001)] == [
        32,
        32,
        64,
    ]


def test_config_is_loaded_from_file_and_validated(tmp_path):
    (tmp_path / "run.toml").write_text('epochs = 7\nlr_schedule = "linear"')
    assert TrainConfig(seed=1).updated_from(str(tmp_path / "run.toml")) == TrainConfig(
        seed=1, epochs=7, lr_schedule="linear"
    )
    (tmp_path / "bad.json").write_text('{"dropout": 1}')
    with pytest.raises(ValueError, match="dropout"):
        TrainConfig().updated_from(str(tmp_path / "bad.json"))
