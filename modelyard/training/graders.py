"""Saving and loading trained scorers, and using them to score text."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from modelyard.models.layers import Linear
from modelyard.models.text import TextEncoder
from modelyard.models.tokenizers import FileTokenizer
from modelyard.operators.inference import add_encoder_states
from modelyard.sources.registry import TOKENIZER_FILE, load_text_encoder, load_tokenizer
from modelyard.sources.stored import SMALL_FILE, StoredTable, to_parquet_bytes
from modelyard.sources.tables import Inputs
from modelyard.training.scorers import LinearScorer


def layers_to_table(layers: Mapping[str, Linear]) -> pa.Table:
    """Return one ``layer, weight, bias`` row per layer, in the model registry's format."""
    vector_type = pa.list_(pa.float64())
    return pa.table(
        {
            "layer": list(layers),
            "weight": pa.array(
                [x.weight.tolist() for x in layers.values()], pa.list_(vector_type)
            ),
            "bias": pa.array([x.bias for x in layers.values()], vector_type),
        }
    )


@dataclass(frozen=True)
class Grader:
    """A ``head`` layer with one output per label, plus any overrides of the registry's encoder.

    The overrides are the encoder layers fine-tuned with the head, and a custom ``tokenizer``.
    """

    layers: Mapping[str, Linear]
    labels: Sequence[str]
    max_tokens: int
    tokenizer: FileTokenizer | None = None

    def save(self, table: StoredTable) -> None:
        """Save the layers and the tokenizer file in a single commit."""
        metadata = json.dumps({"labels": self.labels, "max_tokens": self.max_tokens})
        layers_table = layers_to_table(self.layers).replace_schema_metadata(
            {"usage": metadata}
        )
        files = {SMALL_FILE: to_parquet_bytes(layers_table)}
        if self.tokenizer:
            files[TOKENIZER_FILE + self.tokenizer.suffix] = self.tokenizer.content
        table.put(files)

    @classmethod
    def load(cls, table: StoredTable) -> Grader:
        layers_table = table.read_small()
        layers = {
            row["layer"]: Linear(np.array(row["weight"]), np.array(row["bias"]))
            for row in layers_table.to_pylist()
        }
        metadata = json.loads(layers_table.schema.metadata[b"usage"])
        return cls(
            layers, tokenizer=load_tokenizer(table.spark, table.path), **metadata
        )

    def encoder(self, spark: SparkSession, inputs: Inputs) -> TextEncoder:
        """Build the encoder, reading the registry only for missing layers or tokenizer."""
        if self.tokenizer and {"tokens", "mix"} <= set(self.layers):
            return TextEncoder(self.tokenizer, self.layers).with_tokenizer(
                self.tokenizer
            )
        base_encoder = load_text_encoder(spark, inputs)
        layers = {**base_encoder.layers, **self.layers}
        return TextEncoder(base_encoder.tokenizer, layers).with_tokenizer(
            self.tokenizer
        )

    def grade(
        self, df: DataFrame, text_col: str, inputs: Inputs, with_ids: bool = False
    ) -> DataFrame:
        """Add a ``scores`` column computed from ``text_col``. Null text gives null scores."""
        head = self.layers["head"]
        encoder = self.encoder(df.sparkSession, inputs)
        encoded_df = add_encoder_states(
            df, text_col, encoder, self.max_tokens, with_ids
        )
        return (
            LinearScorer(head.n_in, head.n_out)
            .predict(encoded_df, head.params)
            .drop("state")
        )
