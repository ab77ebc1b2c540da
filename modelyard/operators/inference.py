"""Apply tokenizers and models to DataFrame columns.

Each operator is a single Arrow UDF with no shuffle, so it works on both batch and streaming
DataFrames. Null inputs produce null outputs. If a column holds a list of inputs per row, as in a
request, each output column is a list in the same order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, BinaryType, DataType

from modelyard.functions.arrow import (
    batch_udf,
    from_matrix,
    list_lengths,
    map_list_elements,
    skip_nulls,
    to_lists,
    to_matrix,
    to_struct,
    unit_rows,
    with_struct_fields,
)
from modelyard.models.image import ImageClassifier
from modelyard.models.onnx import OnnxModel
from modelyard.models.text import EMBEDDINGS, STATE, TextEncoder
from modelyard.models.tokenizers import Tokenizer
from modelyard.operators.tensors import tolerance_errors
from modelyard.operators.vectors import project_batch, projection_name
from modelyard.sources.registry import UserModel

_TOKENS_PER_CHUNK = 1 << 19
_FRAME_STRUCT_EXPR = "IF(pixels IS NULL, NULL, struct(height, width, pixels))"


def tokenize(
    df: DataFrame, column: str, tokenizer: Tokenizer, max_length: int
) -> DataFrame:
    """Add ``input_ids``, ``attention_mask`` and ``n_pieces``, the token count before truncation.

    Binary columns are decoded as UTF-8; invalid UTF-8 produces null.
    """

    def encode(texts: pa.Array) -> pa.Array:
        pieces = tokenizer.pieces(texts)
        ids, mask = tokenizer.frame(pieces, max_length)
        return to_struct(
            n_pieces=pieces.value_lengths(), input_ids=ids, attention_mask=mask
        )

    fields = {
        "n_pieces": "int",
        "input_ids": "array<bigint>",
        "attention_mask": "array<bigint>",
    }
    return _apply_struct_udf(df, column, _with_chunking(encode, max_length), fields)


def embed_texts(
    df: DataFrame,
    column: str,
    encoder: TextEncoder,
    max_length: int,
    output_col: str = "embedding",
    *,
    normalize: bool = False,
    widths: Sequence[int] = (),
    seed: int = 42,
) -> DataFrame:
    """Add each text's embedding, plus a ``random_project`` of the raw embedding for each width.

    Tokenization, encoding and projection run in one pass, so tokens are never sent to the JVM.
    """

    def embed(texts: pa.Array) -> pa.Array:
        raw = encoder.run(*encoder.tokenizer.encode(texts, max_length))
        embedding = (unit_rows(raw) if normalize else raw).astype(np.float32)
        return to_struct(**{output_col: embedding}, **project_batch(raw, widths, seed))

    fields = dict.fromkeys([output_col, *map(projection_name, widths)], "array<float>")
    return _apply_struct_udf(df, column, _with_chunking(embed, max_length), fields)


def add_encoder_states(
    df: DataFrame,
    column: str,
    encoder: TextEncoder,
    max_length: int,
    with_ids: bool = False,
) -> DataFrame:
    """Add each text's pooled encoder ``state``, used as input features for scoring heads.

    If ``with_ids`` is set, also add the unpadded ``input_ids``.
    """

    def encode(texts: pa.Array) -> pa.Array:
        ids, mask = encoder.tokenizer.encode(texts, max_length)
        tokens = (
            {"input_ids": to_lists(mask.sum(1), pa.array(ids[mask == 1]))}
            if with_ids
            else {}
        )
        return to_struct(
            **tokens, state=encoder.run(ids, mask, STATE).astype(np.float64)
        )

    fields = ({"input_ids": "array<bigint>"} if with_ids else {}) | {
        "state": "array<double>"
    }
    return _apply_struct_udf(df, column, _with_chunking(encode, max_length), fields)


def classify_frames(frames: DataFrame, classifier: ImageClassifier) -> DataFrame:
    """Add ``logits`` to rows of ``height, width, pixels``."""

    def classify(images: pa.Array) -> pa.Array:
        return to_struct(logits=classifier.logits(*images.flatten()).astype(np.float32))

    return _apply_struct_udf(
        frames, _FRAME_STRUCT_EXPR, classify, {"logits": "array<float>"}
    )


def check_text_export(
    df: DataFrame, column: str, encoder: TextEncoder, max_length: int
) -> DataFrame:
    """Add the exported model's ``embedding`` and parity metrics against the original layers."""
    encoder.require_signature()

    def compare(texts: pa.Array) -> pa.Array:
        ids, mask = encoder.tokenizer.encode(texts, max_length)
        original = encoder.from_layers().run(ids, mask, EMBEDDINGS)
        return _compute_parity(
            "embedding", original, encoder.run(ids, mask, EMBEDDINGS)
        )

    return _apply_struct_udf(
        df, column, _with_chunking(compare, max_length), _parity_fields("embedding")
    )


def check_image_export(frames: DataFrame, classifier: ImageClassifier) -> DataFrame:
    """Add the exported model's ``logits`` and parity metrics against the original layers."""
    classifier.require_signature()

    def compare(images: pa.Array) -> pa.Array:
        original = classifier.from_layers().logits(*images.flatten())
        return _compute_parity("logits", original, classifier.logits(*images.flatten()))

    return _apply_struct_udf(
        frames, _FRAME_STRUCT_EXPR, compare, _parity_fields("logits")
    )


def onnx_predict(
    df: DataFrame,
    model: OnnxModel,
    inputs: Mapping[str, str],
    output: str,
    output_col: str,
    *,
    shapes: Mapping[str, Sequence[int]] | None = None,
    batch_size: int = 256,
) -> DataFrame:
    """Run an ONNX model and add one of its output tensors, flattened to ``array<float>``.

    ``inputs`` maps each input tensor to a column of flat lists, and ``shapes`` gives the per-row
    shape of multidimensional inputs. Rows may differ in length if the model supports it.
    """
    if inputs.keys() != model.inputs.keys() or output not in model.outputs:
        raise ValueError(
            f"the model maps {list(model.inputs)} to {list(model.outputs)}"
        )
    shapes = {tensor: tuple((shapes or {}).get(tensor, [-1])) for tensor in inputs}

    def run_same_shape(rows: pa.StructArray) -> pa.Array:
        feed = {
            t: to_matrix(rows.field(t)).reshape(len(rows), *s)
            for t, s in shapes.items()
        }
        result = model.run(feed, output, batch_size)
        return from_matrix(result.reshape(len(rows), -1).astype(np.float32))

    def run(rows: pa.StructArray) -> pa.Array:
        lengths = np.column_stack([list_lengths(tensor) for tensor in rows.flatten()])
        unique_lengths, group_ids = np.unique(lengths, axis=0, return_inverse=True)
        results = [
            run_same_shape(rows.filter(group_ids == i))
            for i in range(len(unique_lengths))
        ]
        merged = pa.chunked_array(results, pa.list_(pa.float32())).combine_chunks()
        return to_struct(
            **{output_col: merged.take(np.argsort(np.argsort(group_ids, stable=True)))}
        )

    all_not_null = " AND ".join(f"{column} IS NOT NULL" for column in inputs.values())
    tensors = ", ".join(f"{column} AS `{tensor}`" for tensor, column in inputs.items())
    return _apply_struct_udf(
        df,
        f"IF({all_not_null}, struct({tensors}), NULL)",
        run,
        {output_col: "array<float>"},
    )


def predict(
    df: DataFrame,
    model: UserModel,
    inputs: str,
    return_type: str,
    output_col: str = "prediction",
) -> DataFrame:
    """Add a user model's predictions as a column of Spark type ``return_type``.

    ``inputs`` is a struct expression, such as ``struct(price AS a, tax AS b)``, whose fields become
    the model's input columns. These are Arrow-backed, so nulls remain distinct from NaN and
    integers keep their precision.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def score(rows: pa.StructArray) -> pa.Array:
        pdf = pa.RecordBatch.from_struct_array(rows).to_pandas(
            types_mapper=pd.ArrowDtype
        )
        predictions = pa.array(
            model.predict(pdf) if len(pdf) else [], from_pandas=False
        )
        if len(predictions) != len(pdf):
            raise ValueError(
                f"the model gave {len(predictions)} answers for {len(pdf)} rows"
            )
        return to_struct(
            **{
                output_col: pa.chunked_array([predictions])
                .cast(arrow_type)
                .combine_chunks()
            }
        )

    return _apply_struct_udf(df, inputs, score, {output_col: return_type})


def _apply_struct_udf(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], pa.Array],
    fields: Mapping[str, str],
) -> DataFrame:
    """Apply ``func`` to non-null inputs and add the resulting struct's fields as columns."""
    return_type = (
        f"struct<{', '.join(f'{name}: {dtype}' for name, dtype in fields.items())}>"
    )
    func = skip_nulls(func)
    input_type = df.selectExpr(column).schema[0].dataType
    if isinstance(input_type, ArrayType):
        func = map_list_elements(func)
        return_type = f"array<{return_type}>"
    elif isinstance(input_type, BinaryType):
        column = f"try_validate_utf8(string({column}))"
    return with_struct_fields(df, batch_udf(func, return_type)(expr(column)))


def _with_chunking(
    func: Callable[[pa.Array], pa.Array], max_length: int
) -> Callable[[pa.Array], pa.Array]:
    """Wrap ``func`` to run in chunks, bounding token matrix memory for any Arrow batch size."""
    chunk_size = max(1, _TOKENS_PER_CHUNK // max_length)

    def chunked(texts: pa.Array) -> pa.Array:
        starts = range(0, max(1, len(texts)), chunk_size)
        return pa.concat_arrays(
            [func(texts.slice(start, chunk_size)) for start in starts]
        )

    chunked.__name__ = func.__name__
    return chunked


def _parity_fields(output_col: str) -> dict[str, str]:
    return {output_col: "array<float>", "max_abs_diff": "double", "is_close": "boolean"}


def _compute_parity(
    output_col: str, original: np.ndarray, exported: np.ndarray
) -> pa.Array:
    n_mismatch, max_abs_diff = tolerance_errors(original, exported)
    return to_struct(
        **{output_col: exported.astype(np.float32)},
        max_abs_diff=max_abs_diff,
        is_close=n_mismatch == 0,
    )
