from __future__ import annotations

import io

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.testing import assert_allclose
from pyspark.errors import PythonException

from modelyard.models.tokenizers import (
    JsonTokenizer,
    SentencePieceTokenizer,
    WordPieceTokenizer,
)
from modelyard.operators.inference import onnx_predict, predict, tokenize
from modelyard.operators.requests import parse_records
from modelyard.plans.serving import score_table_with_model
from modelyard.sources import registry
from tests import brute_force
from tests.support import collect_by_key, records, collect_sorted_tuples


@settings(max_examples=200, deadline=None)
@given(texts=st.lists(st.text("abke#[] \t\r\n\x0b яé🙂PAD", max_size=30), max_size=5))
def test_wordpiece_tokenizer_matches_longest_match_reference(tiny_dir, texts):
    models = brute_force.models(tiny_dir)
    ids, mask = WordPieceTokenizer(list(models.ids)).encode(
        pa.array(texts, pa.string()), 9
    )
    assert list(zip(ids.tolist(), mask.tolist())) == [
        models.padded(text, 9) for text in texts
    ]


def test_json_tokenizer_encodes_binary_column(spark):
    hf_tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"the": 0, "cat": 1, "?": 2}, "?")
    )
    hf_tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer = JsonTokenizer(hf_tokenizer.to_str(), start_id=None, end_id=9)
    df = spark.createDataFrame(
        enumerate([b"the", b"the cat sat down", b"\xff"]), "id int, b binary"
    )
    assert collect_sorted_tuples(tokenize(df, "b", tokenizer, 4).drop("b")) == [
        (0, 1, [0, 9, 0, 0], [1, 1, 0, 0]),
        (1, 4, [0, 1, 2, 9], [1, 1, 1, 1]),
        (2, None, None, None),
    ]


def test_sentencepiece_tokenizer_adds_special_tokens_and_padding():
    sentencepiece = pytest.importorskip("sentencepiece")
    model_buffer = io.BytesIO()
    sentencepiece.SentencePieceTrainer.train(
        sentence_iterator=iter(["the cat sat"]),
        model_writer=model_buffer,
        model_type="char",
        minloglevel=3,
    )
    piece_ids = sentencepiece.SentencePieceProcessor(
        model_proto=model_buffer.getvalue()
    ).encode("cat")
    ids, _ = SentencePieceTokenizer(model_buffer.getvalue(), 1, 2).encode(
        pa.array(["cat"]), 7
    )
    assert ids.tolist() == [[1, *piece_ids, 2, 0]]


def test_onnx_predict_handles_variable_length_sequences(spark, tiny_dir):
    models = brute_force.models(tiny_dir)
    sequences = [[2, 9, 3], [2, 3], None, [2, 7, 3], [5]]
    df = spark.createDataFrame(
        enumerate(sequences), "id int, ids array<bigint>"
    ).coalesce(1)
    inputs = {"INPUT_IDS": "ids", "ATTENTION_MASK": "transform(ids, id -> 1)"}
    model = registry.load_registered_model(spark, tiny_dir, "text_encoder").exported
    result = collect_by_key(
        onnx_predict(df, model, inputs, "STATE", "state", batch_size=1), "id"
    )
    assert result.pop(2)["state"] is None
    for i, row in result.items():
        assert_allclose(row["state"], models.state_of(sequences[i]), atol=1e-5)
    with pytest.raises(ValueError, match="ATTENTION_MASK"):
        onnx_predict(df, model, {"INPUT_IDS": "ids"}, "STATE", "state")


def test_onnx_predict_handles_image_tensors(spark, tiny_dir):
    pixels = np.arange(0, 240, 10, dtype=np.uint8).reshape(2, 4, 3)
    df = spark.createDataFrame(
        pa.table({"image": [pixels.transpose(2, 0, 1).ravel() / 255]})
    )
    model = registry.load_registered_model(spark, tiny_dir, "image_classifier").exported
    scored_df = onnx_predict(
        df,
        model,
        {"IMAGES": "image"},
        "CLASS_PROBS",
        "logits",
        shapes={"IMAGES": (3, 2, 4)},
    )
    expected = brute_force.models(tiny_dir).logits(pixels.tobytes())
    assert_allclose(scored_df.first().logits, expected, atol=1e-4)


def test_registry_rejects_unknown_and_oversized_models(spark, tiny_dir, monkeypatch):
    with pytest.raises(LookupError):
        registry.load_registered_model(spark, tiny_dir, "nothing")
    monkeypatch.setattr(registry, "MAX_MODEL_BYTES", 1000)
    with pytest.raises(ValueError, match="larger"):
        registry.load_registered_model(spark, tiny_dir, "text_encoder")


def test_user_model_is_saved_loaded_and_applied(spark, tiny_dir, out):
    class UppercaseModel:
        def predict(self, frame):
            return frame["text"].str.upper()

    registry.save_user_model(spark, UppercaseModel(), out)
    scored_df = score_table_with_model(
        spark,
        tiny_dir,
        table="videos",
        keep=[],
        inputs=["path AS text"],
        returns="string",
        model_path=out,
    )
    rows = records(scored_df)
    assert rows and all(row["prediction"] == row["text"].upper() for row in rows)


def test_predict_raises_on_row_count_mismatch(spark):
    class RowDroppingModel:
        def predict(self, frame):
            return frame["id"][1:]

    with pytest.raises(PythonException, match="2 answers for 3 rows"):
        predict(
            spark.range(3, numPartitions=1), RowDroppingModel(), "struct(id)", "bigint"
        ).collect()


def test_parse_records_enforces_json_types(spark):
    body = """{"dataframe_records": [
        {"x": 1, "s": "a", "ok": true}, {"x": 2.5e0, "s": 1, "ok": 1}, {"x": "3"}]}"""
    requests_df = spark.createDataFrame([(7, body)], "request_id bigint, body string")
    assert collect_sorted_tuples(
        parse_records(requests_df, {"x": "double", "s": "string", "ok": "boolean"})
    ) == [
        (7, 0, 1.0, "a", True, "ok"),
        (7, 1, 2.5, None, None, "bad_record"),
        (7, 2, None, None, None, "bad_record"),
    ]
