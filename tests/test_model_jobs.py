"""Compare jobs that run registered models with a row-by-row reference forward pass."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from modelyard.plans import exports, serving, video
from modelyard.sources.outputs import Outputs
from tests import brute_force
from tests.support import collect_by_key, read_table_rows


def load_tensor_items(
    folder: str, tensor_name: str, values_col: str, item_shape: list[int]
) -> dict:
    """Return the batch items of each valid tensor with this name, keyed by (call_id, backend)."""
    item_size = int(np.prod(item_shape))
    items_by_call = {}
    for row in read_table_rows(folder, "tensor_dumps"):
        shape, values = row["shape"] or [None], row[values_col]
        if (
            row["tensor"] == tensor_name
            and shape[1:] == item_shape
            and None not in (shape[0], values)
        ):
            if len(values) == shape[0] * item_size:
                items = [
                    values[i : i + item_size] for i in range(0, len(values), item_size)
                ]
                items_by_call[row["call_id"], row["backend"]] = items
    return items_by_call


def write_modified_registry(folder: str, path, modify_fn) -> str:
    table = pq.read_table(f"{folder}/model_registry.parquet")
    models = {row["model_name"]: row for row in table.to_pylist()}
    modify_fn(models)
    pq.write_table(pa.Table.from_pylist(list(models.values()), table.schema), path)
    return str(path)


def test_every_essay_is_scored(spark, data_dir):
    models = brute_force.models(data_dir)
    essays = read_table_rows(data_dir, "essays")
    result = collect_by_key(serving.score_essays(spark, data_dir), "essay_id")
    assert len(result) == len(essays)
    for essay in essays:
        scores = [
            result[essay["essay_id"]][measure] for measure in brute_force.MEASURES
        ]
        if essay["full_text"] is None:
            assert scores == [None] * 6
        else:
            assert_allclose(
                scores,
                models.apply("head", models.state(essay["full_text"])),
                atol=1e-4,
            )


def test_embedding_requests_get_one_response_each(spark, data_dir, out):
    models = brute_force.models(data_dir)
    texts = brute_force.load_accepted_texts(data_dir, "embed")
    embeddings_df = serving.serve_embedding_requests(
        spark, data_dir, files_per_batch=1, out=out
    )
    result = collect_by_key(embeddings_df, "request_id", "text_no")
    embedding_by_text = {}
    assert set(result) == set(texts)
    for key, text in texts.items():
        assert_allclose(result[key]["embedding"], models.embedding(text, 16), atol=1e-5)
        assert (
            embedding_by_text.setdefault(text, result[key]["embedding"])
            == result[key]["embedding"]
        )

    responses = collect_by_key(spark.read.parquet(f"{out}/responses"), "request_id")
    requests = brute_force.load_request_texts(data_dir, "embed")
    expected_statuses = {
        i: "error" if texts is None else "ok" for i, texts in requests.items()
    }
    assert {i: row["status"] for i, row in responses.items()} == expected_statuses


def test_tokenizer_requests_match_reference(spark, data_dir):
    models = brute_force.models(data_dir)
    texts = brute_force.load_accepted_texts(data_dir, "tokenize")
    result = collect_by_key(
        serving.serve_tokenizer_requests(spark, data_dir), "request_id", "text_no"
    )
    tokens = {
        key: (row["input_ids"], row["attention_mask"]) for key, row in result.items()
    }
    assert tokens == {key: models.padded(text, 16) for key, text in texts.items()}


def test_request_distance_matrices_match_reference(spark, data_dir, out):
    models = brute_force.models(data_dir)
    requests = brute_force.load_request_texts(data_dir, "embed")
    distances_df = serving.request_distance_matrices(spark, data_dir, out=out)
    result = collect_by_key(distances_df, "request_id", "left_no", "right_no")
    assert len(result) == sum(len(texts or []) ** 2 for texts in requests.values())
    for request_id, texts in requests.items():
        if texts:
            vectors, indices = np.array(
                [models.embedding(t, 16) for t in texts]
            ), range(len(texts))
            distances = np.array(
                [
                    [result[request_id, i, j]["distance"] for j in indices]
                    for i in indices
                ]
            )
            assert_allclose(
                distances, np.linalg.norm(vectors[:, None] - vectors, axis=2), atol=1e-4
            )
            assert (distances == distances.T).all() and not distances.diagonal().any()
    rejected = collect_by_key(Outputs(spark, out).quarantined("requests"), "request_id")
    assert set(rejected) == {i for i, texts in requests.items() if texts is None}


def test_text_export_is_verified_on_every_utterance(spark, data_dir, out):
    models = brute_force.models(data_dir)
    rows = [
        row
        for row in read_table_rows(data_dir, "intent_vectors")
        if row["intent"] is not None
    ]
    result = collect_by_key(
        exports.verify_text_model_export(spark, data_dir, out=out), "vec_id"
    )
    for row in rows:
        actual = result[row["vec_id"]]
        expected = models.embedding(row["intent"], 16)
        max_abs_diff = np.abs(actual["embedding"] - expected).max()
        assert max_abs_diff < 1e-5 and actual["is_close"]
        assert actual["max_abs_diff"] == pytest.approx(max_abs_diff, abs=1e-9)
    assert Outputs(spark, out).last_report() == {
        "verdict": "pass",
        "n_rows": len(rows),
        "n_failed": 0,
    }


def test_stale_export_fails_verification(spark, tiny_dir, tmp_path, out):
    def perturb_bias(models: dict) -> None:
        models["text_encoder"]["layers"][-1]["bias"][0] += 0.001

    registry_path = write_modified_registry(
        tiny_dir, tmp_path / "registry.parquet", perturb_bias
    )
    table_paths = {
        "model_registry": registry_path,
        "intent_vectors": f"{tiny_dir}/intent_vectors.parquet",
    }
    assert (
        exports.verify_text_model_export(spark, table_paths, out=out)
        .filter("is_close")
        .isEmpty()
    )
    assert Outputs(spark, out).last_report()["verdict"] == "fail"


def test_export_with_mismatched_signature_is_rejected(spark, tiny_dir, tmp_path):
    def replace_export(models: dict) -> None:
        models["image_classifier"]["exported"] = models["essay_head"]["exported"]

    registry_path = write_modified_registry(
        tiny_dir, tmp_path / "registry.parquet", replace_export
    )
    table_paths = {
        "model_registry": registry_path,
        "videos": f"{tiny_dir}/videos.parquet",
    }
    with pytest.raises(ValueError, match="IMAGES"):
        exports.verify_image_model_export(spark, table_paths)


def test_image_export_is_verified_on_every_frame(spark, data_dir):
    models = brute_force.models(data_dir)
    videos = brute_force.load_video_frames(data_dir)
    frames = {
        (path, i): f
        for path, (_, video_frames) in videos.items()
        for i, f in enumerate(video_frames)
    }
    result = collect_by_key(
        exports.verify_image_model_export(spark, data_dir), "path", "frame_no"
    )
    assert set(result) == set(frames) and all(
        row["is_close"] for row in result.values()
    )
    expected = [models.logits(pixels) for pixels in frames.values()]
    assert_allclose([result[key]["logits"] for key in frames], expected, atol=1e-4)


def test_videos_are_classified_by_mean_logits(spark, data_dir, out):
    models = brute_force.models(data_dir)
    videos = brute_force.load_video_frames(data_dir)
    result = collect_by_key(video.classify_videos(spark, data_dir, out=out), "path")
    for path, (fps, frames) in videos.items():
        if fps >= 1 and len(frames) >= fps:
            logits = [
                models.logits(frames[i * int(fps)])
                for i in range(int(len(frames) / fps))
            ]
            row, mean_logits = result.pop(path), np.mean(logits, axis=0)
            assert_allclose(row["mean_logits"], mean_logits, atol=1e-4)
            assert row["n_samples"] == len(logits)
            assert row["predicted"] == models.image_classes[mean_logits.argmax()]
    assert not result
    unreadable_paths = {
        row["path"] for row in read_table_rows(data_dir, "videos")
    } - set(videos)
    assert (
        set(collect_by_key(Outputs(spark, out).quarantined("videos"), "path"))
        == unreadable_paths
    )


def test_hidden_states_use_first_token_pooling(spark, data_dir):
    models = brute_force.models(data_dir)
    pooled_df = exports.pool_and_project_hidden_states(spark, data_dir)
    result = collect_by_key(pooled_df, "call_id", "backend", "item_no")
    for call_key, items in load_tensor_items(
        data_dir, "HIDDEN_STATES", "floats", [16, 32]
    ).items():
        for item_no, item in enumerate(items):
            row = result.pop((*call_key, item_no))
            first_token = item[:32]
            assert_array_equal(
                np.array(row["first_token"], float), np.array(first_token, float)
            )
            if brute_force.is_finite_list(first_token, 32):
                assert_allclose(
                    row["embedding"],
                    models.embed_state(np.array(first_token)),
                    atol=1e-5,
                )
            else:
                assert row["embedding"] is None
    assert not result


def test_token_tensors_are_encoded_per_batch_item(spark, data_dir):
    models = brute_force.models(data_dir)
    result = collect_by_key(
        exports.encode_token_tensors(spark, data_dir), "call_id", "backend", "item_no"
    )
    masks = load_tensor_items(data_dir, "ATTENTION_MASK", "ints", [16])
    for call_key, items in load_tensor_items(
        data_dir, "INPUT_IDS", "ints", [16]
    ).items():
        if len(masks.get(call_key, [])) != len(items):
            continue
        for item_no, (ids, mask) in enumerate(zip(items, masks[call_key])):
            embedding = result.pop((*call_key, item_no))["embedding"]
            if set(ids) <= set(models.ids.values()) and set(mask) in ({1}, {0, 1}):
                state = models.state_of([i for i, flag in zip(ids, mask) if flag])
                assert_allclose(embedding, models.embed_state(state), atol=1e-5)
            else:
                assert embedding is None
    assert not result
