"""Load models from the model registry, and save and load user-defined Python models."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from modelyard.functions.arrow import to_matrix
from modelyard.models.image import ImageClassifier
from modelyard.models.layers import Linear
from modelyard.models.onnx import OnnxModel
from modelyard.models.text import TextEncoder
from modelyard.models.tokenizers import FileTokenizer, WordPieceTokenizer
from modelyard.sources.files import Files
from modelyard.sources.stored import CommitFolder
from modelyard.sources.tables import Inputs, read_table

MAX_MODEL_BYTES = 1 << 30
"""Every task gets a copy of the model, so larger models are rejected before being collected."""

MAX_TOKENIZER_BYTES = 64 << 20

TOKENIZER_FILE = "_tokenizer"
"""Stem of the tokenizer file saved with a model's layers. Table readers skip ``_``-prefixed files."""

_MODEL_BYTES = """octet_length(exported) + octet_length(array_join(vocab, ' '))
    + 4 * aggregate(layers, 0L, (n, layer) -> n + size(flatten(layer.weight)))"""


@dataclass(frozen=True)
class RegisteredModel:
    """A registry entry with both its trainable layers and its ONNX export for serving."""

    vocab: list[str]
    layers: dict[str, Linear]
    exported: OnnxModel


def load_registered_model(
    spark: SparkSession, data: Inputs, name: str
) -> RegisteredModel:
    entries = read_table(spark, data, "model_registry").where(col("model_name") == name)
    entries = entries.selectExpr(
        f"IF({_MODEL_BYTES} <= {MAX_MODEL_BYTES}, struct(vocab, layers, exported), NULL) AS model"
    )
    matches = entries.coalesce(1).limit(2).toArrow()["model"]
    if len(matches) != 1:
        raise LookupError(f"the registry must hold exactly one model named {name!r}")
    model = matches[0]
    if not model.is_valid:
        raise ValueError(f"model {name!r} is larger than {MAX_MODEL_BYTES} bytes")
    layers = {
        layer["layer"].as_py(): Linear(
            to_matrix(layer["weight"].values), np.asarray(layer["bias"].values)
        )
        for layer in model["layers"]
    }
    return RegisteredModel(
        model["vocab"].as_py(), layers, OnnxModel(model["exported"].as_py())
    )


def load_text_encoder(
    spark: SparkSession,
    data: Inputs,
    name: str = "text_encoder",
    tokenizer: str | None = None,
) -> TextEncoder:
    """Load a registered encoder, using the tokenizer at ``tokenizer`` or its own vocabulary."""
    model = load_registered_model(spark, data, name)
    encoder = TextEncoder(WordPieceTokenizer(model.vocab), model.layers, model.exported)
    return encoder.with_tokenizer(load_tokenizer(spark, tokenizer))


def load_tokenizer(spark: SparkSession, path: str | None) -> FileTokenizer | None:
    """Load a ``tokenizers`` or SentencePiece file, or a saved model's tokenizer if it has one."""
    if path is None:
        return None
    files, paths = Files(spark), [path]
    if not files.is_file(path):
        paths = files.glob(
            CommitFolder(spark, path).newest().path, f"{TOKENIZER_FILE}.*"
        )
    return (
        FileTokenizer.parse(files.read(paths[0], MAX_TOKENIZER_BYTES))
        if paths
        else None
    )


def load_image_classifier(
    spark: SparkSession, data: Inputs, name: str = "image_classifier"
) -> ImageClassifier:
    model = load_registered_model(spark, data, name)
    return ImageClassifier(model.vocab, model.layers, model.exported)


class UserModel(Protocol):
    """Any picklable object that returns one prediction per row of a pandas DataFrame."""

    def predict(self, frame: pd.DataFrame) -> pd.Series: ...


def save_user_model(spark: SparkSession, model: UserModel, path: str) -> None:
    CommitFolder(spark, path).put({"model.pkl": cloudpickle.dumps(model)})


def load_user_model(spark: SparkSession, path: str) -> UserModel:
    """Load the latest model at ``path``. Unpickling runs code, so the folder must be trusted."""
    return cloudpickle.loads(CommitFolder(spark, path).get("model.pkl"))
