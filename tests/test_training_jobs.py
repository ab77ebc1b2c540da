from __future__ import annotations

from collections import defaultdict
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from numpy.testing import assert_allclose

from modelyard.operators.runs import epoch_losses, top_checkpoints
from modelyard.plans import evaluation, serving, training
from modelyard.sources.outputs import Outputs
from modelyard.sources.stored import CommitFolder, StoredTable
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_by_key,
    records,
    read_table_rows,
    collect_sorted_tuples,
)


def load_saved_layers(spark, run_dir: str) -> dict:
    rows = StoredTable(spark, f"{run_dir}/best_model").read_small().to_pylist()
    return {
        row["layer"]: (np.array(row["weight"]), np.array(row["bias"])) for row in rows
    }


def list_retained_checkpoints(spark, run_dir: str) -> set[str]:
    commit_dir = Path(
        CommitFolder(spark, f"{run_dir}/checkpoints")
        .newest()
        .path.removeprefix("file:")
    )
    return {file.name for file in commit_dir.glob("epoch=*")}


def load_logged_metrics(spark, run_dir: str) -> dict[str, dict[int, dict]]:
    by_metric = defaultdict(dict)
    metrics_df = StoredTable(spark, f"{run_dir}/metrics").read()
    for (metric, step), row in sorted(
        collect_by_key(metrics_df, "metric", "step").items()
    ):
        by_metric[metric][step] = row
    return by_metric


def check_predictions(predictions: dict, essays: brute_force.EssaySplit) -> np.ndarray:
    """Check the split, score consistency for identical texts, and validation error.

    Return the predicted scores for the validation set.
    """
    assert len(predictions) == len(essays.validation) + len(essays.training)
    scores_by_text = {}
    for is_validation, split in ((True, essays.validation), (False, essays.training)):
        for essay in split:
            row = predictions[essay["essay_id"]]
            assert row["is_validation"] is is_validation
            assert (
                scores_by_text.setdefault(essay["full_text"], row["scores"])
                == row["scores"]
            )
    scores = np.array(
        [predictions[essay["essay_id"]]["scores"] for essay in essays.validation]
    )
    if essays.is_large:
        baseline = brute_force.mcrmse(essays.errors_of_means)
        assert brute_force.mcrmse(scores - essays.val_y) <= 0.75 * baseline
    return scores


def test_scorer_beats_baseline_and_retains_top_three_checkpoints(spark, data_dir, out):
    essays = brute_force.essays(data_dir)
    outputs = Outputs(spark, out)
    result = collect_by_key(
        training.train_essay_scorer(spark, data_dir, out=out), "essay_id"
    )
    scores = check_predictions(result, essays)
    assert outputs.quarantined("essays").count() == essays.n_unusable

    run_dir = outputs.last_report()["run"]
    metrics_df = StoredTable(spark, f"{run_dir}/metrics").read()
    assert {key[0] for key in collect_by_key(metrics_df, "metric", "step")} == {
        "train_loss",
        "lr",
        "grad_norm",
        "val_loss",
        "val_mcrmse",
    }
    best = collect_by_key(
        top_checkpoints(epoch_losses(metrics_df.filter("metric = 'val_loss'"))), "rank"
    )
    assert brute_force.smooth_l1(scores - essays.val_y) == pytest.approx(
        best[1]["val_loss"]
    )
    assert list_retained_checkpoints(spark, run_dir) == {
        row["file_name"] for row in best.values()
    }


def test_zero_learning_rate_fails_quality_threshold(spark, sample_dir):
    zero_lr_config = replace(training.COSINE_RUN, learning_rate=0.0, epochs=1)
    result = collect_by_key(
        training.train_essay_scorer(spark, sample_dir, config=zero_lr_config),
        "essay_id",
    )
    with pytest.raises(AssertionError, match="0.75"):
        check_predictions(result, brute_force.essays(sample_dir))


def test_best_model_is_saved_only_on_improvement(spark, data_dir, out):
    essays = brute_force.essays(data_dir)
    epochs = records(training.train_essay_scorer_keep_best(spark, data_dir, out=out))
    losses = [row["val_loss"] for row in epochs]
    assert [row["epoch"] for row in epochs] == [0, 1, 2]
    for i, row in enumerate(epochs):
        assert row["val_loss"] == pytest.approx(
            brute_force.smooth_l1(essays.val_errors(row["params"]))
        )
        assert row["saved"] == all(row["val_loss"] < loss for loss in losses[:i])
        assert row["train_loss"] > 0
    if essays.is_large:
        assert min(losses) <= 0.6 * brute_force.smooth_l1(essays.errors_of_means)

    run_dir = Outputs(spark, out).last_report()["run"]
    assert len(StoredTable(spark, f"{run_dir}/best_model").commits()) == sum(
        r["saved"] for r in epochs
    )
    saved_params = np.column_stack(load_saved_layers(spark, run_dir)["head"]).ravel()
    assert list(saved_params) == epochs[int(np.argmin(losses))]["params"]


def test_resumed_run_matches_uninterrupted_run(spark, sample_dir):
    essays = brute_force.essays(sample_dir)
    result = collect_by_key(
        training.resume_essay_training(spark, sample_dir), "mode", "epoch"
    )
    assert len(result) == 6
    for epoch in range(3):
        uninterrupted = result["straight", epoch]
        resumed = result["resumed", epoch]
        assert_allclose(resumed["params"], uninterrupted["params"], atol=1e-9)
        assert epoch == 0 or resumed["params"] != result["resumed", epoch - 1]["params"]
        errors = essays.val_errors(resumed["params"])
        assert resumed["val_loss"] == pytest.approx(brute_force.smooth_l1(errors))


def test_training_stops_at_step_budget_and_validates_mid_epoch(spark, data_dir, out):
    essays = brute_force.essays(data_dir)
    rows = records(training.train_by_step_budget(spark, data_dir, out=out))
    batch_sizes = [
        len(essays.training[i : i + 32]) for i in range(0, len(essays.training), 32)
    ]
    assert [row["step"] for row in rows] == list(range(100, 1101, 100))
    best = sorted(rows, key=lambda row: row["val_loss"])[:3]
    for row in rows:
        assert (row["epoch"], row["kept"]) == (
            (row["step"] - 1) // len(batch_sizes),
            row in best,
        )
        errors = essays.val_errors(row["params"])
        assert row["val_loss"] == pytest.approx(brute_force.smooth_l1(errors))
    if essays.is_large:
        assert best[0]["val_loss"] <= 0.6 * brute_force.smooth_l1(
            essays.errors_of_means
        )

    run_dir = Outputs(spark, out).last_report()["run"]
    name_template = "epoch={epoch:02d}-step={step}-val_loss={val_loss:.4f}.ckpt"
    assert list_retained_checkpoints(spark, run_dir) == {
        name_template.format(**row) for row in best
    }
    metrics = load_logged_metrics(spark, run_dir)
    assert list(metrics["lr"]) == list(metrics["grad_norm"]) == list(range(1, 1101))
    assert [row["weight"] for row in metrics["train_loss"].values()] == (
        batch_sizes * 1100
    )[:1100]
    lr_factors = [
        metrics["lr"][step]["value"] / 0.03 for step in (50, 100, 550, 1000, 1100)
    ]
    assert lr_factors == pytest.approx([0.5, 1, 0.5, 0, 0])


def test_averaged_head_is_saved_as_final_model(spark, data_dir, out):
    essays = brute_force.essays(data_dir)
    *epochs, averaged = records(
        training.train_with_weight_averaging(spark, data_dir, out=out)
    )
    assert [(row["kind"], row["epoch"]) for row in epochs] == [
        ("checkpoint", e) for e in range(10)
    ]
    assert (averaged["kind"], averaged["epoch"]) == ("averaged", 9)
    assert len({tuple(row["params"]) for row in epochs}) == 10
    assert_allclose(
        averaged["params"], np.mean([row["params"] for row in epochs[7:]], axis=0)
    )
    best = sorted(epochs, key=lambda row: row["val_mcrmse"])[:3]
    for row in (*epochs, averaged):
        errors = essays.val_errors(row["params"])
        expected = [
            brute_force.smooth_l1(errors),
            brute_force.mcrmse(errors),
            row in best,
        ]
        assert [row["val_loss"], row["val_mcrmse"], row["kept"]] == pytest.approx(
            expected
        )
    if essays.is_large:
        assert averaged["val_mcrmse"] <= 0.75 * brute_force.mcrmse(
            essays.errors_of_means
        )

    run_dir = Outputs(spark, out).last_report()["run"]
    name_template = "epoch={epoch:02d}-val_mcrmse={val_mcrmse:.4f}.ckpt"
    assert list_retained_checkpoints(spark, run_dir) == {
        name_template.format(**row) for row in best
    }
    lr_rows = load_logged_metrics(spark, run_dir)["lr"].values()
    assert all((row["value"] == 0.001) == (row["epoch"] >= 7) for row in lr_rows)
    predictions = collect_by_key(
        serving.score_essays(spark, data_dir, model=f"{run_dir}/final_model"),
        "essay_id",
    )
    scores = [
        list(predictions[essay["essay_id"]].values())[1:] for essay in essays.validation
    ]
    assert_allclose(
        scores - essays.val_y, essays.val_errors(averaged["params"]), atol=1e-6
    )


def test_finetuning_updates_and_saves_encoder(spark, data_dir, out):
    essays = brute_force.essays(data_dir)
    result = collect_by_key(
        training.finetune_essay_encoder(spark, data_dir, out=out), "essay_id"
    )
    scores = check_predictions(result, essays)
    states = np.array(
        [result[essay["essay_id"]]["state"] for essay in essays.validation]
    )
    assert (np.abs(states - essays.val_x).max(axis=1) > 1e-3).all()

    reference = brute_force.ReferenceModels(data_dir)
    layers = load_saved_layers(spark, Outputs(spark, out).last_report()["run"])
    assert all(
        not np.allclose(layers[name][0], reference.layers[name][0])
        for name in ("tokens", "mix")
    )
    reference.layers |= layers
    assert_allclose(
        states, [reference.state(e["full_text"]) for e in essays.validation], atol=1e-6
    )
    assert_allclose(scores, reference.apply("head", states), atol=1e-9)

    model_path = f"{Outputs(spark, out).last_report()['run']}/best_model"
    predictions = collect_by_key(
        serving.score_essays(spark, data_dir, model=model_path), "essay_id"
    )
    served_scores = [
        list(predictions[essay["essay_id"]].values())[1:] for essay in essays.validation
    ]
    assert_allclose(served_scores, scores, atol=1e-6)


def test_full_batch_log_matches_reference_adamw(spark, data_dir):
    expected = brute_force.full_batch_log(brute_force.essays(data_dir), 0.05, "cosine")
    assert_same_rows(
        collect_sorted_tuples(training.fit_head_full_batch(spark, data_dir)),
        [s[:5] for s in expected],
    )


def test_sweep_runs_are_independent(spark, sample_dir, out):
    essays = brute_force.essays(sample_dir)
    configs = [(2 * 10.0**-n, s) for n in (5, 4, 3, 2, 1) for s in ("cosine", "linear")]
    final_metrics = [
        brute_force.full_batch_log(essays, *config)[-1][4:] for config in configs
    ]
    expected = [
        (*config, *metrics, metrics == min(final_metrics))
        for config, metrics in zip(configs, final_metrics)
    ]
    assert_same_rows(
        collect_sorted_tuples(
            training.head_learning_rate_sweep(spark, sample_dir, out=out)
        ),
        expected,
    )
    assert len(set(Outputs(spark, out).last_report()["runs"])) == 10
    best_params = np.column_stack(load_saved_layers(spark, out)["head"])
    assert brute_force.smooth_l1(essays.val_errors(best_params)) == pytest.approx(
        min(final_metrics)[0]
    )


def test_changed_config_starts_new_run_in_same_output_folder(spark, tiny_dir, out):
    config = replace(training.LINEAR_RUN, epochs=1)

    def train(seed: int) -> list[dict]:
        seeded_config = replace(config, seed=seed)
        return records(
            training.train_essay_scorer_keep_best(
                spark, tiny_dir, config=seeded_config, out=out
            )
        )

    first_run = train(1)
    assert train(2) != first_run and train(1) == first_run
    assert len(list(Path(out, "runs").glob("run-*"))) == 2


def test_intent_head_accuracy_is_comparable_to_nearest_centroid(spark, data_dir, out):
    queries, train_rows, _ = brute_force.vector_holdout_split(data_dir)
    result = collect_by_key(
        training.fit_intent_head(spark, data_dir, out=out), "vec_id"
    )
    assert len(result) == len(queries)
    head = records(Outputs(spark, out).table("head").read().orderBy("class"))
    classes = [row["class"] for row in head]
    assert set(classes) == {row["target"] for row in train_rows} - {None}

    query_vectors = brute_force.directions(queries)
    scores = query_vectors @ np.array([r["weights"] for r in head]).T + [
        r["bias"] for r in head
    ]
    for query, logits in zip(queries, scores):
        row = result[query["vec_id"]]
        assert row["target"] == query["target"]
        assert logits[classes.index(row["predicted"])] == pytest.approx(
            logits.max(), abs=1e-4
        )

    centroids = [
        brute_force.directions([r for r in train_rows if r["target"] == c]).mean(0)
        for c in classes
    ]
    nearest = (query_vectors @ brute_force.unit(centroids).T).argmax(axis=1)
    baseline = sum(classes[i] == query["target"] for i, query in zip(nearest, queries))
    n_correct = sum(row["predicted"] == row["target"] for row in result.values())
    assert Outputs(spark, out).last_report()["n_correct"] == n_correct
    assert len(queries) < 150 or n_correct >= 0.8 * baseline


def load_saved_heads(data_dir: str) -> dict[tuple[int, int], list[float]]:
    return {
        (run["run_id"], ckpt["epoch"]): ckpt["params"]
        for run in read_table_rows(data_dir, "train_runs")
        for ckpt in run["checkpoints"] or []
        if ckpt
        and ckpt["epoch"] is not None
        and brute_force.is_finite_list(ckpt["params"], 198)
    }


def test_averaged_weights_are_compared_with_last_checkpoint(spark, data_dir):
    essays = brute_force.essays(data_dir)
    heads_by_run = defaultdict(list)
    for (run_id, _), params in sorted(load_saved_heads(data_dir).items()):
        heads_by_run[run_id] = [*heads_by_run[run_id][-2:], params]

    def score(heads: list) -> float:
        return brute_force.mcrmse(essays.val_errors(np.mean(heads, axis=0)))

    expected = [
        (i, len(heads), score(heads[-1:]), score(heads))
        for i, heads in heads_by_run.items()
    ]
    assert_same_rows(
        collect_sorted_tuples(evaluation.weight_averaging_gain(spark, data_dir)),
        expected,
    )


def test_saved_checkpoints_are_scored_on_shared_validation_set(spark, data_dir):
    essays = brute_force.essays(data_dir)
    heads = load_saved_heads(data_dir)
    n = len(essays.validation)
    expected = [
        (*key, n, brute_force.mcrmse(essays.val_errors(p))) for key, p in heads.items()
    ]
    assert_same_rows(
        collect_sorted_tuples(evaluation.evaluate_saved_checkpoints(spark, data_dir)),
        expected,
    )


def test_checkpoint_blend_matches_or_beats_grid_search(spark, data_dir):
    labels = {
        r["essay_id"]: [r[m] for m in brute_force.MEASURES]
        for r in read_table_rows(data_dir, "essays")
    }
    labels = {
        i: t for i, t in labels.items() if None not in t and all(1 <= x <= 5 for x in t)
    }
    errors_by_run = defaultdict(lambda: defaultdict(dict))
    for row in read_table_rows(data_dir, "essay_predictions"):
        essay_id = row["essay_id"]
        if (
            row["view_no"] == 0
            and essay_id in labels
            and brute_force.is_finite_list(row["scores"], 6)
        ):
            errors_by_run[row["run_id"]][row["epoch"]][essay_id] = np.subtract(
                row["scores"], labels[essay_id]
            )

    result = collect_by_key(
        evaluation.fit_checkpoint_blend(spark, data_dir), "run_id", "epoch"
    )
    grid = np.array([(60 - b - c, b, c) for b in range(61) for c in range(61 - b)]) / 60
    for run_id, errors_by_epoch in errors_by_run.items():
        blend_epochs = sorted(errors_by_epoch)[-3:]
        common_ids = set.intersection(
            *(set(errors_by_epoch[epoch]) for epoch in blend_epochs)
        )
        if not common_ids:
            continue
        errors = np.array(
            [
                [errors_by_epoch[epoch][essay_id] for essay_id in common_ids]
                for epoch in blend_epochs
            ]
        )
        rows = [result.pop((run_id, epoch)) for epoch in blend_epochs]
        weights = np.array([row["blend_weight"] for row in rows])
        assert (weights >= 0).all() and weights.sum() == pytest.approx(1)
        blend_mcrmse = brute_force.mcrmse(np.tensordot(weights, errors, 1))
        assert [row["blend_mcrmse"] for row in rows] == pytest.approx(
            [blend_mcrmse] * len(rows), abs=1e-7
        )
        candidate_weights = grid[
            grid[:, len(blend_epochs) :].sum(axis=1) == 0, : len(blend_epochs)
        ]
        assert (
            blend_mcrmse
            <= min(
                brute_force.mcrmse(np.tensordot(w, errors, 1))
                for w in candidate_weights
            )
            * 1.00001
        )
    assert not result
