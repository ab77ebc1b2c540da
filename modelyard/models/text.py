"""Text encoder that maps tokens to a pooled hidden state, and that state to an embedding."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np

from modelyard.models.layers import Linear
from modelyard.models.onnx import OnnxModel
from modelyard.models.tokenizers import FileTokenizer, Tokenizer

STATE = "STATE"
EMBEDDINGS = "EMBEDDINGS"
_TOKENS_PER_RUN = 8192


@dataclass(frozen=True)
class TextEncoder:
    """Runs inference with the exported ONNX model if present, falling back to the NumPy layers.

    Any exported encoder that maps ``INPUT_IDS`` and ``ATTENTION_MASK`` to vectors can be used
    without layers; only training and export validation require them.
    """

    tokenizer: Tokenizer
    layers: Mapping[str, Linear]
    exported: OnnxModel | None = None

    def from_layers(self) -> TextEncoder:
        """Return a copy that runs the NumPy layers in double precision."""
        return replace(self, exported=None)

    def with_tokenizer(self, tokenizer: FileTokenizer | None) -> TextEncoder:
        """Return a copy that uses the model-specific ``tokenizer``, if one is given."""
        if (
            tokenizer
            and "tokens" in self.layers
            and tokenizer.n_ids() > self.layers["tokens"].n_out
        ):
            raise ValueError(
                f"the tokenizer has {tokenizer.n_ids()} ids, more than the encoder knows"
            )
        return replace(self, tokenizer=tokenizer or self.tokenizer)

    def require_signature(self) -> None:
        """Validate that the ONNX model's tensors match the layers and accept any batch shape."""
        token_spec = ("int64", (None, None))
        self.exported.require(
            {"INPUT_IDS": token_spec, "ATTENTION_MASK": token_spec},
            {
                EMBEDDINGS: ("float32", (None, self.layers["proj"].n_out)),
                STATE: ("float32", (None, self.layers["mix"].n_out)),
            },
        )

    def run(
        self, ids: np.ndarray, mask: np.ndarray, output_name: str = EMBEDDINGS
    ) -> np.ndarray:
        if self.exported is not None:
            batch_size = max(1, _TOKENS_PER_RUN // max(1, ids.shape[1]))
            return self.exported.run(
                {"INPUT_IDS": ids, "ATTENTION_MASK": mask}, output_name, batch_size
            )
        pooled = mean_token_vectors(
            self.layers["tokens"].weight, ids[mask == 1], mask.sum(axis=1)
        )
        state = np.tanh(self.layers["mix"](pooled))
        return state if output_name == STATE else self.embed_state(state)

    def embed_state(self, state: np.ndarray) -> np.ndarray:
        return self.layers["proj"](np.tanh(self.layers["pool"](state)))


def mean_token_vectors(
    embedding_table: np.ndarray, ids: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Mean-pool each text's token embeddings, returning zeros for texts with no tokens.

    ``ids`` holds the concatenated token ids of all texts.
    """
    means = np.zeros((len(counts), embedding_table.shape[1]))
    has_tokens = counts > 0
    starts = (np.cumsum(counts) - counts)[has_tokens]
    # Sum one feature at a time, so memory scales with token count rather than tokens x dimensions.
    features = np.ascontiguousarray(embedding_table.T, dtype=np.float64)
    sums = [np.add.reduceat(feature[ids], starts) for feature in features]
    means[has_tokens] = np.column_stack(sums) / counts[has_tokens, None]
    return means
