"""Tests for model-specific tokenizers in the training, grading, embedding and serving jobs."""

from __future__ import annotations

import os
import string
import unicodedata
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
import regex
import tokenizers
from numpy.testing import assert_allclose

from modelyard.models.tokenizers import FileTokenizer
from modelyard.plans import embeddings, grading, serving, training
from modelyard.sources.outputs import Outputs
from tests import brute_force
from tests.support import collect_by_key, records, read_table_rows, write_tables

WORDS = {"?": 1, "the": 10, "a": 11, "0": 12, "1": 13}


@pytest.fixture
def word_file(tmp_path) -> str:
    """Save a lowercasing four-word tokenizer (EOS id 7, pad id 5) and return its path."""
    tokenizer = tokenizers.Tokenizer(tokenizers.models.WordLevel(WORDS, "?"))
    tokenizer.normalizer = tokenizers.normalizers.Lowercase()
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Split(" ", "removed")
    tokenizer.post_processor = tokenizers.processors.TemplateProcessing(
        "$A end", None, [("end", 7)]
    )
    tokenizer.enable_padding(pad_id=5)
    tokenizer.save(str(tmp_path / "words.json"))
    return str(tmp_path / "words.json")


def word_ids(text: str, max_length: int) -> list[int]:
    return [
        *[WORDS.get(word, 1) for word in text.lower().split(" ") if word][
            : max_length - 1
        ],
        7,
    ]


def punctuation_ids(models: brute_force.ReferenceModels, text: str) -> list[int]:
    def is_punctuation(character: str) -> bool:
        return (
            character in string.punctuation or unicodedata.category(character)[0] == "P"
        )

    words = regex.findall(
        r"\P{White_Space}+", "".join(f" {c} " if is_punctuation(c) else c for c in text)
    )
    return [2, *[i for word in words[:510] for i in models.word_pieces(word)][:510], 3]


def assert_graded(graded: dict, input_dir: str, tokenize, head=None) -> None:
    models = brute_force.models(input_dir)
    essays = read_table_rows(input_dir, "essays")
    weight, bias = head or models.layers["head"]
    assert len(graded) == len(essays)
    for essay in essays:
        row = graded[essay["essay_id"]]
        text = essay["full_text"]
        if text is None:
            assert row["input_ids"] is None and row["scores"] is None
        else:
            assert row["input_ids"] == tokenize(text)
            assert_allclose(
                row["scores"],
                weight @ models.state_of(tokenize(text)) + bias,
                atol=1e-5,
            )


def test_packaged_model_splits_on_whitespace_and_punctuation(
    spark, awkward_dir, tmp_path, out
):
    texts = [
        "[CLS] the [SEP]",
        "the,a",
        "the , a",
        "a\xa0the\u2003a\x85a\x1cb",
        "«a»—$5+¿b?€",
        " ",
    ]
    essays = [
        (e["essay_id"], e["full_text"]) for e in read_table_rows(awkward_dir, "essays")
    ]
    input_dir = write_tables(tmp_path, essays=[*essays, *enumerate(texts, 10**12)])
    (tmp_path / "model_registry.parquet").symlink_to(
        f"{awkward_dir}/model_registry.parquet"
    )
    graded = collect_by_key(
        grading.grade_with_model_tokenizer(spark, input_dir, out=out), "essay_id"
    )
    assert_graded(
        graded,
        input_dir,
        lambda text: punctuation_ids(brute_force.models(input_dir), text),
    )

    tables_without_registry = {"essays": f"{input_dir}/essays.parquet"}
    regraded_df = grading.grade_with_model_tokenizer(
        spark, tables_without_registry, model=f"{out}/model"
    )
    assert collect_by_key(regraded_df, "essay_id") == graded


def test_grading_uses_tokenizer_saved_by_training_run(spark, tiny_dir, word_file, out):
    config = replace(training.LINEAR_RUN, epochs=1)

    def train(tokenizer: str | None) -> np.ndarray:
        options = {"config": config, "tokenizer": tokenizer, "out": out}
        (epoch,) = records(
            training.train_essay_scorer_keep_best(spark, tiny_dir, **options)
        )
        return np.reshape(epoch["params"], (6, 33))

    default_params = train(None)
    custom_params = train(word_file)
    assert not np.allclose(default_params, custom_params)
    model_path = f"{Outputs(spark, out).last_report()['run']}/best_model"
    graded = collect_by_key(
        grading.grade_with_model_tokenizer(spark, tiny_dir, model=model_path),
        "essay_id",
    )
    assert_graded(
        graded,
        tiny_dir,
        lambda text: word_ids(text, 512),
        (custom_params[:, :-1], custom_params[:, -1]),
    )


def test_embedding_and_serving_accept_custom_tokenizer(spark, tiny_dir, word_file, out):
    models = brute_force.models(tiny_dir)

    def embed(text: str, max_length: int) -> np.ndarray:
        return models.embed_state(models.state_of(word_ids(text, max_length)))

    embeddings.embed_intent_corpus(spark, tiny_dir, out=out)
    reembedded_df = embeddings.embed_intent_corpus(
        spark, tiny_dir, tokenizer=word_file, out=out
    )
    for row in records(reembedded_df):
        assert_allclose(
            row["emb"], brute_force.unit(embed(row["intent"], 77)), atol=1e-5
        )

    requests = brute_force.load_request_texts(tiny_dir, "embed")
    responses = records(
        serving.serve_embedding_requests(spark, tiny_dir, tokenizer=word_file)
    )
    expected = [
        embed(requests[row["request_id"]][row["text_no"]], 16) for row in responses
    ]
    assert responses and np.allclose(
        [row["embedding"] for row in responses], expected, atol=1e-4
    )

    requests = brute_force.load_request_texts(tiny_dir, "tokenize")
    for row in records(
        serving.serve_tokenizer_requests(spark, tiny_dir, tokenizer=word_file)
    ):
        ids = word_ids(requests[row["request_id"]][row["text_no"]], 16)
        assert row["input_ids"] == ids + [5] * (16 - len(ids))


def test_tokenizer_file_defines_special_tokens_and_must_fit_encoder_vocab(
    spark, tiny_dir
):
    tokenizer_path = Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model"
    tokenizer = FileTokenizer.parse(tokenizer_path.read_bytes())
    assert (tokenizer.start_id, tokenizer.end_id, tokenizer.n_ids()) == (1, 2, 32_000)
    with pytest.raises(ValueError, match="32000 ids"):
        serving.score_essays(spark, tiny_dir, tokenizer=str(tokenizer_path))


def test_text_with_no_tokens_gets_finite_scores(spark, awkward_dir, tmp_path):
    tokenizer = tokenizers.Tokenizer(tokenizers.models.WordLevel(WORDS, "?"))
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.WhitespaceSplit()
    tokenizer.save(tokenizer_path := str(tmp_path / "bare.json"))
    graded_df = grading.grade_with_model_tokenizer(
        spark, awkward_dir, tokenizer=tokenizer_path
    )
    scores = [row["scores"] for row in records(graded_df.filter("size(input_ids) = 0"))]
    assert scores and np.isfinite(scores).all()
