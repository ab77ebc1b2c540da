"""Integration tests for chained jobs, where one job's output is the next job's input."""

from __future__ import annotations

import hashlib
from dataclasses import replace
from datetime import datetime

import numpy as np
import pytest
from numpy.testing import assert_allclose

from modelyard.plans import benchmarks, embeddings, grading, runs, search, training
from modelyard.sources.outputs import Outputs
from modelyard.sources.stored import open_table
from tests import brute_force
from tests.support import collect_by_key, records, read_table_rows, write_tables


def test_stored_corpus_is_indexed_and_searched(spark, tiny_dir, out):
    corpus = records(embeddings.embed_intent_corpus(spark, tiny_dir, out=out))
    table_paths = {"intent_vectors": f"{out}/embeddings"}
    options = {"column": "proj32", "key": ["file_id", "row_no"]}
    search.ivf_build_index(spark, table_paths, width=32, n_lists=4, out=out, **options)
    neighbors_df = search.search_stored_index(
        spark, table_paths, width=32, index_path=f"{out}/index", **options
    )
    vectors = brute_force.unit([row["proj32"] for row in corpus])
    tenth_neighbors = collect_by_key(neighbors_df.filter("rank = 10"), "query_id")
    scores = [
        tenth_neighbors[f"{row['file_id']}:{row['row_no']}"]["score"] for row in corpus
    ]
    assert_allclose(scores, np.sort(vectors @ vectors.T)[:, -10], atol=1e-6)
    with pytest.raises(ValueError, match="no usable vector of width 128"):
        search.knn_exact_top_k(spark, table_paths, **options)


def test_load_benchmark_runs_on_synthetic_corpus(spark, tiny_dir, out):
    embeddings.embed_synthetic_corpus(spark, tiny_dir, n_rows=15, out=out)
    table_paths = {"intent_vectors": f"{out}/embeddings"}
    result_df = benchmarks.ann_load_benchmark(
        spark, table_paths, column="proj8", width=8, key=["intent"]
    )
    assert [tuple(row.values())[:3] for row in records(result_df)] == [
        (0, 13, 2),
        (8, 13, 2),
    ]


def test_holdout_is_classified_using_stored_index(spark, sample_dir):
    rows = records(search.index_and_search_corpus(spark, sample_dir))
    queries, base = brute_force.holdout_split(rows, "file_id", "row_no")
    assert len(rows) == len(brute_force.load_corpus_pairs(sample_dir))
    assert {(r["is_query"], r["score"], r["predicted"]) for r in base} == {
        (False, None, None)
    }
    query_vectors, base_vectors = (
        brute_force.unit([row["vector"] for row in split]) for split in (queries, base)
    )
    list_ids = np.array([row["list_id"] for row in base])
    n_top1_hits = 0
    n_compared = 0
    index_by_key = {(row["file_id"], row["row_no"]): i for i, row in enumerate(base)}
    for query, cosines in zip(queries, query_vectors @ base_vectors.T):
        neighbor_idx = index_by_key[query["neighbor_file_id"], query["neighbor_row_no"]]
        list_cosines = cosines[list_ids == query["list_id"]]
        assert (list_ids[neighbor_idx], base[neighbor_idx]["target"]) == (
            query["list_id"],
            query["predicted"],
        )
        assert [cosines[neighbor_idx], list_cosines.max()] == pytest.approx(
            [query["score"]] * 2, abs=1e-6
        )
        n_top1_hits += query["score"] >= cosines.max() - 1e-6
        n_compared += len(list_cosines)
    assert n_top1_hits >= len(queries) / 2 and n_compared < 0.05 * len(queries) * len(
        base
    )


def test_configured_grader_is_trained_saved_and_applied(spark, sample_dir, out):
    short_config = training.GRADERS["short"]
    configs = {
        "short": short_config,
        "brief": replace(short_config, labels=["syntax"], epochs=1, accum_steps=8),
    }
    result_df = training.train_and_grade_from_config(
        spark, sample_dir, configs=configs, out=out
    )
    graded = collect_by_key(result_df, "config_name", "essay_id")
    essays = read_table_rows(sample_dir, "essays")
    assert len(graded) == 2 * len(essays)

    labelled = [
        e
        for e in essays
        if all(e[m] in brute_force.GRADES for m in short_config.labels)
    ]
    valid_essays = [essay for essay in labelled if essay["full_text"]]
    validation, train = brute_force.holdout_split(
        valid_essays, "essay_id", parts=4, seed=7
    )
    for essay in essays:
        expected_split = (
            "validation"
            if essay in validation
            else "train" if essay in train else "unused"
        )
        assert graded["short", essay["essay_id"]]["side"] == expected_split
        is_ungraded = graded["brief", essay["essay_id"]]["scores"] is None
        assert is_ungraded == (essay["full_text"] is None)
    val_labels, train_labels = (
        np.array([[essay[m] for m in short_config.labels] for essay in split])
        for split in (validation, train)
    )
    scores = np.array(
        [graded["short", essay["essay_id"]]["scores"] for essay in validation]
    )
    assert brute_force.mcrmse(scores - val_labels) <= 0.75 * brute_force.mcrmse(
        train_labels.mean(0) - val_labels
    )

    run_dir = Outputs(spark, f"{out}/short").last_report()["run"]
    (head,) = records(Outputs(spark, run_dir).table("best_model").read())
    states = [
        brute_force.models(sample_dir).state(e["full_text"], 256) for e in validation
    ]
    assert_allclose(
        scores, states @ np.transpose(head["weight"]) + head["bias"], atol=1e-6
    )
    table_paths = {"metric_logs": f"{run_dir}/metrics"}
    best_checkpoint = collect_by_key(runs.top_checkpoints(spark, table_paths), "rank")[
        1
    ]
    assert best_checkpoint["val_loss"] == pytest.approx(
        brute_force.smooth_l1(scores - val_labels)
    )
    last_epoch = collect_by_key(
        runs.epoch_metrics(spark, table_paths), "metric", "epoch"
    )["train_loss", 3]
    assert last_epoch["n_steps"] == -(-len(train) // short_config.batch_size)


def test_grading_uses_best_valid_checkpoint(spark, tiny_dir, tmp_path):
    now = datetime(2024, 1, 1)
    heads = np.random.default_rng(0).normal(size=(3, 198)).astype("f4")
    losses = {
        (1, 0): 0.1,
        (2, 0): 0.4,
        (2, 1): 0.2,
        (2, 2): 0.2,
        (3, 0): 0.2,
        (4, 0): 0.05,
    }
    checkpoints_by_run = {
        1: [(0, heads[0][:5])],
        2: [(0, heads[0]), (1, heads[0]), (1, heads[1]), (2, heads[2]), (9, heads[2])],
        3: [(0, heads[2])],
    }
    texts = {1: "a short text", 2: "", 3: None}
    folder = write_tables(
        tmp_path,
        metric_logs=[
            (run, "val_loss", e, e, loss, 8, now) for (run, e), loss in losses.items()
        ],
        train_runs=[
            (run, "x", now, *[None] * 6, checkpoints)
            for run, checkpoints in checkpoints_by_run.items()
        ],
        essays=list(texts.items()),
    )
    (tmp_path / "model_registry.parquet").symlink_to(
        f"{tiny_dir}/model_registry.parquet"
    )
    graded = collect_by_key(
        grading.grade_with_best_checkpoint(spark, folder), "essay_id"
    )
    assert {(r["run_id"], r["epoch"], r["val_loss"]) for r in graded.values()} == {
        (2, 1, 0.2)
    }
    assert graded.pop(3)["scores"] is None
    for essay_id, row in graded.items():
        state = [*brute_force.models(tiny_dir).state(texts[essay_id]), 1]
        assert_allclose(row["scores"], heads[1].reshape(6, 33) @ state, atol=1e-5)


def test_incremental_embedding_computes_only_new_content(
    spark, tiny_dir, tmp_path, out
):
    # The invalid UTF-8 is synthetic test data.
    unchanged_files = {"kept": b"one", "bad": b"\xff"}
    old_files = unchanged_files | {"moved": b"two", "gone": b"three"}
    new_files = unchanged_files | {
        "Moved": b"two",
        "new": b"four",
        "copy": b"four",
        "": b"",
    }
    files = [
        ("a", version_no, *file)
        for version_no, snapshot in ((2, old_files), (5, new_files))
        for file in snapshot.items()
    ]
    files += [("a", 1, "new", b"four"), ("b", 1, "other", b"three")]
    folder = write_tables(tmp_path, dataset_files=files)
    (tmp_path / "model_registry.parquet").symlink_to(
        f"{tiny_dir}/model_registry.parquet"
    )

    result = collect_by_key(
        embeddings.reembed_changed_files(spark, folder, out=out), "path"
    )
    assert (result["bad"]["status"], result.pop("bad")["embedding"]) == (
        "rejected",
        None,
    )
    assert set(collect_by_key(Outputs(spark, out).quarantined("files"), "path")) == {
        "bad"
    }
    assert {path: row["status"] for path, row in result.items()} == {
        **dict.fromkeys(["kept", "Moved", "other"], "reused"),
        **dict.fromkeys(["new", "copy", ""], "computed"),
    }
    for path, row in result.items():
        content = new_files.get(path, b"three")
        expected = brute_force.unit(
            [brute_force.models(tiny_dir).embedding(content.decode(), 77)]
        )
        assert row["object_hash"] == hashlib.md5(content).hexdigest()
        assert_allclose(row["embedding"], expected[0], atol=1e-5)
    rerun_df = embeddings.embed_dataset_files(spark, folder, out=out)
    assert rerun_df.filter("status = 'computed'").isEmpty()


def test_embedding_one_dataset_preserves_rows_of_other_datasets(
    spark, tiny_dir, tmp_path, out
):
    files = [
        ("a", 1, "old", b"one"),
        ("a", 2, "new", b"two"),
        ("b", 1, "other", b"three"),
    ]
    folder = write_tables(tmp_path, dataset_files=files)
    (tmp_path / "model_registry.parquet").symlink_to(
        f"{tiny_dir}/model_registry.parquet"
    )
    for versions in ({"a": 1}, {"b": 1}, {"a": 2}):
        embeddings.embed_dataset_files(spark, folder, versions=versions, out=out)
    assert set(collect_by_key(open_table(spark, f"{out}/files").read(), "path")) == {
        "new",
        "other",
    }
