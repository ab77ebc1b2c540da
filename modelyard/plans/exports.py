"""Jobs that verify exported models and process the tensors captured from multiple backends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from modelyard.functions.arrays import all_finite, argmax, has_null
from modelyard.operators.datasets import unbatch
from modelyard.operators.inference import (
    check_image_export,
    check_text_export,
    onnx_predict,
)
from modelyard.operators.skew import repartition_small_scan
from modelyard.operators.tensors import (
    TensorSpec,
    cast_tensor,
    check_tensors,
    compare_outputs,
    compare_tokens,
    finite_abs_diffs_expr,
)
from modelyard.operators.vectors import pool_first_token
from modelyard.operators.video import with_clip_layout, extract_frames, probe_videos
from modelyard.plans.inputs import REQUEST_TOKENS, STATE_WIDTH, read_distinct_videos
from modelyard.sources.outputs import Outputs
from modelyard.sources.registry import (
    load_image_classifier,
    load_registered_model,
    load_text_encoder,
)
from modelyard.sources.tables import Inputs, read_table

# Tensor signatures of the served models. The fp16 backend takes INT32 tokens.
_TOKEN_SPEC = TensorSpec(
    "INT64", (REQUEST_TOKENS,), max_batch=8, dtype_by_backend={"fp16": "INT32"}
)
SIGNATURES = {
    "INPUT_IDS": _TOKEN_SPEC,
    "ATTENTION_MASK": _TOKEN_SPEC,
    "EMBEDDINGS": TensorSpec("FP32", (96,), max_batch=8),
    "HIDDEN_STATES": TensorSpec("FP32", (REQUEST_TOKENS, STATE_WIDTH), max_batch=8),
    "CLASS_PROBS": TensorSpec("FP32", (10,), max_batch=16),
}
TOKEN_TENSORS = ("INPUT_IDS", "ATTENTION_MASK")
OUTPUT_TENSORS = ("EMBEDDINGS", "CLASS_PROBS")
_CALL = ("call_id", "backend")


def _read_tensors(spark: SparkSession, data: Inputs, names: Sequence[str]) -> DataFrame:
    dumps_df = read_table(spark, data, "tensor_dumps").filter(
        col("tensor").isin(*names)
    )
    return dumps_df.dropDuplicates([*_CALL, "tensor"])


def _read_original_and_exported(
    spark: SparkSession, data: Inputs, names: Sequence[str]
) -> list[DataFrame]:
    dumps_df = read_table(spark, data, "tensor_dumps").filter(
        col("tensor").isin(*names)
    )
    return [
        dumps_df.filter(col("backend") == backend).dropDuplicates(["call_id", "tensor"])
        for backend in ("original", "exported")
    ]


def _read_unbatched_items(
    spark: SparkSession, data: Inputs, **tensors: str
) -> DataFrame:
    """Read the given tensors and unbatch them into one row per batch item.

    Each keyword maps an output column to a tensor name. A call is included only if all of these
    tensors are present, well formed and have the same batch size. Duplicate rows are ignored.
    """
    specs = {column: SIGNATURES[name] for column, name in tensors.items()}
    filters = {column: f"tensor = '{name}'" for column, name in tensors.items()}
    is_well_formed = " OR ".join(
        f"({filters[c]} AND {specs[c].can_unbatch()})" for c in tensors
    )
    aggs = [
        f"any_value({specs[c].values}) FILTER (WHERE {filters[c]}) AS {c}"
        for c in tensors
    ]
    sizes = [
        f"array_size({column}) DIV {spec.item_size}" for column, spec in specs.items()
    ]
    calls_df = (
        read_table(spark, data, "tensor_dumps")
        .filter(is_well_formed)
        .groupBy(*_CALL)
        .agg(*map(expr, aggs))
        .filter(" AND ".join(f"{size} = {sizes[0]}" for size in sizes))
    )
    return unbatch(
        calls_df, _CALL, f"int({sizes[0]})", {c: s.item_size for c, s in specs.items()}
    )


def verify_text_model_export(
    spark: SparkSession, data: Inputs, *, out: str | None = None
) -> DataFrame:
    """Compare the outputs of the exported text encoder and its source layers on every utterance."""
    texts_df = (
        read_table(spark, data, "intent_vectors").select("vec_id", "intent").dropna()
    )
    encoder = load_text_encoder(spark, data)
    checks_df = check_text_export(
        repartition_small_scan(texts_df), "intent", encoder, REQUEST_TOKENS
    ).drop("intent")
    return Outputs(spark, out, "verify_text_model_export").verdict(
        checks_df, "is_close"
    )


def verify_image_model_export(
    spark: SparkSession, data: Inputs, *, out: str | None = None
) -> DataFrame:
    """Compare the outputs of the exported image model and its source layers on every frame."""
    videos_df = probe_videos(repartition_small_scan(read_distinct_videos(spark, data)))
    frames_df = extract_frames(
        with_clip_layout(videos_df, length="n_frames", step=1)
    ).filter("problem IS NULL")
    checks_df = check_image_export(frames_df, load_image_classifier(spark, data))
    checks_df = checks_df.select(
        "path", "frame_no", "logits", "max_abs_diff", "is_close"
    )
    return Outputs(spark, out, "verify_image_model_export").verdict(
        checks_df, "is_close"
    )


def check_tensor_signatures(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return captured tensors whose name, dtype, shape or values violate the model signature."""
    violations_df = check_tensors(read_table(spark, data, "tensor_dumps"), SIGNATURES)
    return violations_df.select(*_CALL, "tensor", "problem").distinct()


def cast_token_tensors(spark: SparkSession, data: Inputs) -> DataFrame:
    """Downcast INT64 token tensors to INT32, rejecting any with missing or overflowing values."""
    int64_df = _read_tensors(spark, data, TOKEN_TENSORS).filter("dtype = 'INT64'")
    status_expr = f"""CASE WHEN ints IS NULL OR {has_null("ints")} THEN 'missing'
        WHEN {has_null("ints32")} THEN 'overflow' ELSE 'ok' END AS status"""
    validated_df = cast_tensor(int64_df, "ints", "int32", "ints32").selectExpr(
        "*", status_expr
    )
    return validated_df.selectExpr(
        *_CALL, "tensor", "status", "IF(status = 'ok', ints32, NULL) AS ints32"
    )


def unbatch_model_outputs(spark: SparkSession, data: Inputs) -> DataFrame:
    """Unbatch each call's tokens and embeddings into one row per text."""
    return _read_unbatched_items(
        spark,
        data,
        input_ids="INPUT_IDS",
        attention_mask="ATTENTION_MASK",
        embedding="EMBEDDINGS",
    )


def pool_and_project_hidden_states(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute sentence embeddings from captured hidden states.

    The first token's state is passed through the pooler and projection layers.
    """
    layers = load_registered_model(spark, data, "text_encoder").layers
    items_df = _read_unbatched_items(spark, data, hidden="HIDDEN_STATES")
    pooled_df = pool_first_token(
        items_df, "hidden", STATE_WIDTH, [layers["pool"], layers["proj"]]
    )
    return pooled_df.drop("hidden")


def encode_token_tensors(spark: SparkSession, data: Inputs) -> DataFrame:
    """Run the exported encoder on captured tokens. Invalid items get a null embedding."""
    encoder = load_registered_model(spark, data, "text_encoder")
    is_valid = f"""forall(ids, id -> id BETWEEN 0 AND {len(encoder.vocab) - 1})
        AND forall(mask, flag -> flag IN (0, 1)) AND array_contains(mask, 1L)"""
    input_exprs = {"INPUT_IDS": f"IF({is_valid}, ids, NULL)", "ATTENTION_MASK": "mask"}
    items_df = _read_unbatched_items(
        spark, data, ids="INPUT_IDS", mask="ATTENTION_MASK"
    )
    encoded_df = onnx_predict(
        items_df, encoder.exported, input_exprs, "EMBEDDINGS", "embedding"
    )
    return encoded_df.drop("ids", "mask")


def compare_backend_outputs(
    spark: SparkSession, data: Inputs, *, out: str | None = None
) -> DataFrame:
    """Check per call that the exported backend's outputs are within tolerance of the original."""
    original_df, exported_df = _read_original_and_exported(spark, data, OUTPUT_TENSORS)
    checks_df = compare_outputs(
        original_df, exported_df, ["call_id", "tensor"], "floats"
    )
    return Outputs(spark, out, "compare_backend_outputs").verdict(
        checks_df, "status = 'close'"
    )


def compare_tokenizer_outputs(spark: SparkSession, data: Inputs) -> DataFrame:
    """Check per call that the served and local tokenizers produced identical ids and masks."""
    original_df, exported_df = _read_original_and_exported(spark, data, TOKEN_TENSORS)
    return compare_tokens(original_df, exported_df, ["call_id", "tensor"], "ints")


def backend_error_quantiles(spark: SparkSession, data: Inputs) -> DataFrame:
    """Summarize the absolute error of each backend's outputs against the original backend."""
    outputs_df = _read_tensors(spark, data, OUTPUT_TENSORS)
    original_df = outputs_df.filter("backend = 'original'").selectExpr(
        "call_id", "tensor", "floats AS a"
    )
    errors_df = (
        outputs_df.filter("backend != 'original'")
        .join(original_df, ["call_id", "tensor"])
        .filter("size(a) = size(floats)")
        .selectExpr(
            "backend",
            "tensor",
            f"explode({finite_abs_diffs_expr('a', 'floats')}) AS error",
        )
    )
    summary_df = errors_df.groupBy("backend", "tensor").agg(
        expr("count(*) AS n_values"),
        expr("avg(error) AS mean_error"),
        expr("max(error) AS max_error"),
        expr("percentile_approx(error, array(0.5, 0.9, 0.99), 2000) AS p"),
    )
    return summary_df.selectExpr(
        "* EXCEPT (p)", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99"
    )


def top_class_agreement(spark: SparkSession, data: Inputs) -> DataFrame:
    """Measure how often each image model backend predicts the same top class as the original."""
    images_df = _read_unbatched_items(spark, data, logits="CLASS_PROBS").filter(
        all_finite("logits")
    )
    predictions_df = images_df.selectExpr(
        *_CALL, "item_no", f"{argmax('logits')} AS class"
    )
    original_df = predictions_df.filter("backend = 'original'").selectExpr(
        "call_id", "item_no", "class AS wanted"
    )
    return (
        predictions_df.filter("backend != 'original'")
        .join(original_df, ["call_id", "item_no"])
        .groupBy("backend")
        .agg(expr("count(*) AS n_images"), expr("count_if(class = wanted) AS n_agree"))
        .selectExpr("*", "n_agree / n_images AS agreement")
    )
