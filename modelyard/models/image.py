"""Image classifier that maps RGB frames to class logits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from modelyard.models.layers import Linear
from modelyard.models.onnx import OnnxModel

_PIXELS_PER_RUN = 1 << 14


@dataclass(frozen=True)
class ImageClassifier:
    """Runs inference with the exported ONNX model if present, falling back to the NumPy layers."""

    classes: Sequence[str]
    layers: Mapping[str, Linear]
    exported: OnnxModel | None = None

    def from_layers(self) -> ImageClassifier:
        """Return a copy that runs the NumPy layers in double precision."""
        return replace(self, exported=None)

    def require_signature(self) -> None:
        """Validate that the ONNX model accepts RGB images of any size and scores every class."""
        self.exported.require(
            {"IMAGES": ("float32", (None, 3, None, None))},
            {"CLASS_PROBS": ("float32", (None, len(self.classes)))},
        )

    def logits(
        self, heights: pa.Array, widths: pa.Array, pixels: pa.Array
    ) -> np.ndarray:
        """Return class logits for frames of mixed sizes, without resizing or applying softmax."""
        size_keys = (np.asarray(heights, np.int64) << 32) + np.asarray(widths, np.int64)
        scores = np.empty((len(pixels), len(self.classes)))
        for size_key in np.unique(size_keys).tolist():
            (height, width), indices = divmod(size_key, 1 << 32), np.flatnonzero(
                size_keys == size_key
            )
            batch_size = max(1, _PIXELS_PER_RUN // (height * width))
            for rows in np.split(indices, range(batch_size, len(indices), batch_size)):
                flat_pixels = np.frombuffer(
                    b"".join(pixels.take(rows).to_pylist()), np.uint8
                )
                scores[rows] = self._run(
                    flat_pixels.reshape(len(rows), height, width, 3), batch_size
                )
        return scores

    def _run(self, images: np.ndarray, batch_size: int) -> np.ndarray:
        n, height, width, _ = images.shape
        if self.exported is not None:
            channels_first = images.transpose(0, 3, 1, 2) / np.float32(255)
            return self.exported.run(
                {"IMAGES": channels_first}, "CLASS_PROBS", batch_size
            )
        hidden = np.maximum(self.layers["conv"](images.reshape(-1, 3) / 255), 0)
        return self.layers["fc"](hidden.reshape(n, height * width, -1).mean(axis=1))
