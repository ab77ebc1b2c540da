from __future__ import annotations

import json
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from modelyard.plans import datasets, embeddings
from modelyard.sources.outputs import Outputs
from tests import brute_force
from tests.support import (
    collect_by_key,
    records,
    read_table_rows,
    collect_sorted_tuples,
)

WIDTHS = (128, 64, 32, 16, 8)


def test_essays_are_exported_as_multiple_csv_files_with_headers(spark, tiny_dir, out):
    datasets.read_essay_csv(spark, tiny_dir, out=out)
    files = list(Path(out).rglob("part-*.csv"))
    assert len(files) > 1
    assert all(file.read_text().startswith('"essay_id","full_text"') for file in files)


def test_unreadable_files_and_bad_entries_are_quarantined(spark, awkward_dir, out):
    datasets.read_intent_splits(spark, awkward_dir, out=out)
    expected = []
    for file in read_table_rows(awkward_dir, "intent_files"):
        try:
            splits = dict(json.loads(file["body"]).items())
            assert all(isinstance(entries, list) for entries in splits.values())
        except (TypeError, ValueError, AttributeError, AssertionError):
            expected.append((file["file_id"], None, None, "unreadable_file"))
            continue
        expected += [
            (file["file_id"], name, i, "bad_entry")
            for name, entries in splits.items()
            for i, entry in enumerate(entries)
            if not isinstance(entry, list) or list(map(type, entry)) != [str, str]
        ]
    rejected = Outputs(spark, out).quarantined("corpus").drop("path")
    assert Counter(collect_sorted_tuples(rejected)) == Counter(expected)


def test_essay_examples_contain_token_ids_masks_and_labels(spark, data_dir):
    models = brute_force.models(data_dir)
    result = collect_by_key(
        datasets.tokenize_essay_examples(spark, data_dir), "essay_id"
    )
    essays = [
        row
        for row in read_table_rows(data_dir, "essays")
        if row["full_text"] is not None
    ]
    assert len(result) == len(essays)
    for essay in essays:
        row, text = result[essay["essay_id"]], essay["full_text"]
        assert row["n_pieces"] == len(models.pieces(text))
        assert (row["input_ids"], row["attention_mask"]) == models.padded(text, 512)
        scores = [essay[measure] for measure in brute_force.MEASURES]
        assert [x is None for x in row["labels"]] == [x is None for x in scores]
        with np.errstate(over="ignore"):
            assert_array_equal(np.array(row["labels"], "f4"), np.array(scores, "f4"))


def test_epochs_are_independently_shuffled_and_batched(spark, sample_dir):
    ids = sorted(row["essay_id"] for row in read_table_rows(sample_dir, "essays"))
    result = collect_by_key(
        datasets.shuffle_and_batch_epochs(spark, sample_dir), "epoch", "essay_id"
    )
    n = len(ids)
    assert len(result) == 3 * n
    orders = [[result[epoch, i]["position"] for i in ids] for epoch in range(3)]
    assert all(sorted(order) == list(range(n)) for order in orders)
    for a, b in combinations([range(n), *orders], 2):
        assert abs(np.corrcoef(a, b)[0, 1]) < 4 / n**0.5
    for row in result.values():
        assert (row["batch_no"], row["step_no"]) == (
            row["position"] // 8,
            row["position"] // 32,
        )
        assert row["batch_rows"] == min(8, n - 8 * row["batch_no"])


def test_embeds_every_corpus_pair(spark, data_dir):
    models = brute_force.models(data_dir)
    pairs = brute_force.load_corpus_pairs(data_dir)
    result = collect_by_key(
        embeddings.embed_intent_corpus(spark, data_dir), "file_id", "row_no"
    )
    assert len(result) == len(pairs)
    vectors_by_intent = {}
    for pair in pairs:
        row = result[pair["file_id"], pair["row_no"]]
        assert (row["intent"], row["target"]) == (pair["intent"], pair["target"])
        assert_allclose(
            row["emb"], brute_force.unit(models.embedding(row["intent"], 77)), atol=1e-5
        )
        vectors = [row["emb"], *(row[f"proj{dim}"] for dim in WIDTHS)]
        assert tuple(map(len, vectors)) == (96, *WIDTHS)
        assert [np.linalg.norm(v) for v in vectors] == pytest.approx([1] * 6, abs=1e-6)
        assert vectors_by_intent.setdefault(row["intent"], vectors) == vectors


def test_synthetic_and_real_texts_share_embedding_spaces(spark, tiny_dir, tmp_path):
    synthetic = collect_by_key(
        embeddings.embed_synthetic_corpus(spark, tiny_dir), "intent"
    )
    assert set(synthetic) == set(
        map(str, range(len(read_table_rows(tiny_dir, "intent_vectors"))))
    )
    (tmp_path / "corpus.json").write_text('{"train": [["42", "synt"]]}')
    (real,) = records(
        embeddings.embed_intent_corpus(spark, tiny_dir, json_files=str(tmp_path))
    )
    assert {name: real[name] for name in synthetic["42"]} == synthetic["42"]


def test_embedding_rerun_reuses_stored_table_unless_input_changes(
    spark, tiny_dir, tmp_path, out
):
    corpus_dir = tmp_path / "corpus"
    corpus_dir.mkdir()

    def embed() -> list[str]:
        df = embeddings.embed_intent_corpus(
            spark, tiny_dir, json_files=str(corpus_dir), out=out
        )
        return sorted(row["intent"] for row in records(df))

    (corpus_dir / "a.json").write_text('{"train": [["ke", "x"]]}')
    assert embed() == embed() == ["ke"]
    assert len(Outputs(spark, out).table("embeddings").commits()) == 1
    (corpus_dir / "b.json").write_text('{"train": [["na", "x"]]}')
    assert embed() == ["ke", "na"]


def test_random_projections_approximately_preserve_cosine_similarity(spark, sample_dir):
    rows = brute_force.finite_vectors(sample_dir)
    result = collect_by_key(
        embeddings.random_project_embeddings(spark, sample_dir), "vec_id"
    )
    assert len(result) == len(rows)
    inputs = brute_force.unit([[*row["emb"], 1] for row in rows])
    pairs = np.triu_indices(len(rows), 1)
    input_sims = (inputs @ inputs.T)[pairs]
    for dim in WIDTHS:
        projected = np.array([result[row["vec_id"]][f"proj{dim}"] for row in rows])
        assert projected.shape[1] == dim
        assert_allclose(np.linalg.norm(projected, axis=1), 1, atol=1e-6)
        projected_sims = (projected @ projected.T)[pairs]
        assert np.abs(projected_sims - input_sims).mean() <= 1.5 / dim**0.5
        assert np.corrcoef(input_sims, projected_sims)[0, 1] >= 0.25


def test_half_precision_drift(spark, data_dir):
    rows = brute_force.finite_vectors(data_dir)
    result = collect_by_key(embeddings.half_precision_drift(spark, data_dir), "vec_id")
    assert len(result) == len(rows)
    for row in rows:
        with np.errstate(over="ignore"):
            fp16 = [float(np.float16(x)) for x in row["emb"]]
        errors = [abs(a - b) for a, b in zip(row["emb"], fp16)]
        mismatches = [
            np.isinf(b) or error > 1e-5 + 1e-5 * abs(b)
            for error, b in zip(errors, fp16)
        ]
        assert tuple(result[row["vec_id"]].values())[1:] == (
            fp16,
            sum(mismatches),
            max(errors),
        )
