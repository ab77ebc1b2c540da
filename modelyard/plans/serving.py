"""Batch scoring and streaming inference jobs that use saved models.

``tokenizer`` is the path to a tokenizer file, or a saved model with one, to use for all texts.
If a stream's request IDs are random rather than sequential, set ``scattered_ids`` from its first
run onward.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from modelyard.models.examples import SumModel
from modelyard.operators.inference import (
    embed_texts,
    onnx_predict,
    predict,
    add_encoder_states,
    tokenize,
)
from modelyard.operators.requests import predict_records, decode_texts, parse_records
from modelyard.operators.skew import deal_out, repartition_small_scan
from modelyard.operators.vectors import pairwise_distances
from modelyard.plans.grading import grade_with_stored_model
from modelyard.plans.inputs import (
    ESSAY_TOKENS,
    REQUEST_TOKENS,
    filter_requests_by_endpoint,
    read_embed_request_texts,
)
from modelyard.sources.csv_files import NUMBERS_CSV
from modelyard.sources.outputs import Outputs
from modelyard.sources.registry import (
    UserModel,
    load_registered_model,
    load_text_encoder,
    load_user_model,
    save_user_model,
)
from modelyard.sources.tables import MEASURES, Inputs, read_table, stream_table
from modelyard.streaming.serving import count_requests, score_stream

RECORD_FIELDS = {"a": "bigint", "b": "bigint"}
_STATUS = "IF(error IS NULL, 'ok', 'error') AS status"


def _load_model(outputs: Outputs, model_path: str | None) -> UserModel:
    if model_path is None:
        model_path = outputs.folder("model")
        save_user_model(outputs.spark, SumModel(), model_path)
    return load_user_model(outputs.spark, model_path)


def _serve(
    outputs: Outputs,
    requests: DataFrame,
    build_responses: Callable[[DataFrame], DataFrame],
    interval: str | None,
    scattered_ids: bool,
) -> DataFrame:
    """Process requests received since the last checkpoint and return all responses to date."""
    sink_path = outputs.folder("responses")
    checkpoint_path = outputs.folder("checkpoint")
    score_stream(
        requests, build_responses, sink_path, checkpoint_path, interval, scattered_ids
    ).awaitTermination()
    return outputs.spark.read.schema(build_responses(requests).schema).parquet(
        sink_path
    )


def score_essays(
    spark: SparkSession,
    data: Inputs,
    *,
    model: str | None = None,
    tokenizer: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Score every essay with the registered encoder and head, and write the scores as CSV.

    Set ``model`` to a training run's ``best_model`` or ``final_model`` path to use it instead of
    the registered head.
    """
    outputs = Outputs(spark, out, "score_essays")
    if model is not None:
        return grade_with_stored_model(outputs, data, model, tokenizer)
    essays = repartition_small_scan(
        read_table(spark, data, "essays").select("essay_id", "full_text")
    )
    encoder = load_text_encoder(spark, data, tokenizer=tokenizer)
    encoded_df = add_encoder_states(essays, "full_text", encoder, ESSAY_TOKENS)
    head = load_registered_model(spark, data, "essay_head").exported
    scored_df = onnx_predict(encoded_df, head, {"STATE": "state"}, "SCORES", "scores")
    score_exprs = [
        f"double(scores[{i}]) AS {measure}" for i, measure in enumerate(MEASURES)
    ]
    submission = outputs.table("submission", file_format=NUMBERS_CSV)
    return submission.replace(scored_df.selectExpr("essay_id", *score_exprs)).read()


def score_table_with_model(
    spark: SparkSession,
    data: Inputs,
    *,
    table: str = "lineitem",
    keep: Sequence[str] = ("l_orderkey",),
    inputs: Sequence[str] = ("l_quantity AS a", "l_tax AS b"),
    returns: str = "double",
    model_path: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Score every row of a table with a saved user model, adding a ``prediction`` column.

    ``inputs`` are SQL expressions for the model's input columns. Without ``model_path``, the
    default model returns ``a + b``.
    """
    model = _load_model(Outputs(spark, out, "score_table_with_model"), model_path)
    input_df = read_table(spark, data, table).selectExpr(*keep, *inputs)
    return predict(
        input_df, model, f"struct({', '.join(input_df.columns[len(keep) :])})", returns
    )


def serve_embedding_requests(
    spark: SparkSession,
    data: Inputs,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
    scattered_ids: bool = False,
    tokenizer: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Process the ``embed`` request stream and return the embedding of each accepted text.

    Writes one row per request to the ``responses`` table, with an error for rejected requests.
    """
    encoder = load_text_encoder(spark, data, tokenizer=tokenizer)

    def build_responses(requests: DataFrame) -> DataFrame:
        embedded_df = embed_texts(
            decode_texts(requests), "texts", encoder, REQUEST_TOKENS, "embeddings"
        )
        return embedded_df.selectExpr("request_id", _STATUS, "error", "embeddings")

    requests = stream_table(spark, data, "serving_requests", files_per_batch)
    outputs = Outputs(spark, out, "serve_embedding_requests")
    responses = _serve(
        outputs,
        filter_requests_by_endpoint(requests, "embed", "texts"),
        build_responses,
        interval,
        scattered_ids,
    )
    return responses.selectExpr(
        "request_id", "posexplode(embeddings) AS (text_no, embedding)"
    )


def serve_tokenizer_requests(
    spark: SparkSession,
    data: Inputs,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
    scattered_ids: bool = False,
    tokenizer: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Process the ``tokenize`` request stream and return each accepted text's token IDs and mask.

    Writes one row per request to the ``responses`` table, with an error for rejected requests.
    """
    encoder = load_text_encoder(spark, data, tokenizer=tokenizer)

    def build_responses(requests: DataFrame) -> DataFrame:
        tokenized_df = tokenize(
            decode_texts(requests), "texts", encoder.tokenizer, REQUEST_TOKENS
        )
        return tokenized_df.selectExpr(
            "request_id", _STATUS, "error", "input_ids", "attention_mask"
        )

    requests = stream_table(spark, data, "serving_requests", files_per_batch)
    outputs = Outputs(spark, out, "serve_tokenizer_requests")
    responses = _serve(
        outputs,
        filter_requests_by_endpoint(requests, "tokenize", "texts"),
        build_responses,
        interval,
        scattered_ids,
    )
    explode_expr = (
        "posexplode(arrays_zip(input_ids, attention_mask)) AS (text_no, tokens)"
    )
    return responses.selectExpr("request_id", explode_expr).select(
        "request_id", "text_no", "tokens.*"
    )


def serve_record_requests(
    spark: SparkSession,
    data: Inputs,
    *,
    model_path: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
    scattered_ids: bool = False,
    out: str | None = None,
) -> DataFrame:
    """Score streaming JSON record requests with a saved user model, one response per request."""
    outputs = Outputs(spark, out, "serve_record_requests")
    model = _load_model(outputs, model_path)

    def build_responses(requests: DataFrame) -> DataFrame:
        return predict_records(requests, model, RECORD_FIELDS, "bigint")

    requests = stream_table(spark, data, "serving_requests", files_per_batch)
    return _serve(
        outputs,
        filter_requests_by_endpoint(requests, "invocations", "body"),
        build_responses,
        interval,
        scattered_ids,
    )


def parse_record_requests(spark: SparkSession, data: Inputs) -> DataFrame:
    """Parse JSON record requests into typed rows, flagging invalid records and malformed bodies."""
    requests = filter_requests_by_endpoint(
        read_table(spark, data, "serving_requests"), "invocations", "body"
    )
    return parse_records(requests.distinct(), RECORD_FIELDS)


def request_distance_matrices(
    spark: SparkSession,
    data: Inputs,
    *,
    tokenizer: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Compute pairwise Euclidean distances between the text embeddings within each request."""
    texts = read_embed_request_texts(
        spark, data, Outputs(spark, out, "request_distance_matrices")
    )
    texts = deal_out(texts, "request_id", "text_no")
    encoder = load_text_encoder(spark, data, tokenizer=tokenizer)
    embedded_df = embed_texts(texts, "text", encoder, REQUEST_TOKENS)
    distances = pairwise_distances(
        embedded_df, "text_no", "embedding", "n_texts", by=["request_id"]
    )
    return distances.withColumnsRenamed({"left": "left_no", "right": "right_no"})


def stream_request_counts(
    spark: SparkSession,
    data: Inputs,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
    scattered_ids: bool = False,
    out: str | None = None,
) -> DataFrame:
    """Maintain hourly request counts per endpoint, updating past hours for late-arriving data."""
    outputs = Outputs(spark, out, "stream_request_counts")
    hourly_counts = outputs.keyed_table("hours", ["endpoint", "hour_start"])
    requests = stream_table(spark, data, "serving_requests", files_per_batch)
    checkpoint_path = outputs.folder("checkpoint")
    count_requests(
        requests, hourly_counts, checkpoint_path, interval, scattered_ids
    ).awaitTermination()
    return hourly_counts.read()
