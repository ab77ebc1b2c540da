"""ONNX model wrapper that caches the inference session in each Python worker."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np

Signature = Mapping[str, tuple[str, tuple[int | None, ...]]]
"""Maps each tensor name to its dtype and shape, with None for a dynamic axis."""

_NUMPY_TYPES = {"float": "float32", "double": "float64"}


@lru_cache(maxsize=4)
def _create_session(content: bytes):
    import onnxruntime

    options = onnxruntime.SessionOptions()
    # Use a single thread, since Spark already runs one task per core.
    options.intra_op_num_threads = 1
    options.inter_op_num_threads = 1
    return onnxruntime.InferenceSession(
        content, options, providers=["CPUExecutionProvider"]
    )


def _get_signature(tensors) -> Signature:
    signature = {}
    for tensor in tensors:
        element_type = tensor.type.removeprefix("tensor(").removesuffix(")")
        shape = tuple(dim if isinstance(dim, int) else None for dim in tensor.shape)
        signature[tensor.name] = (_NUMPY_TYPES.get(element_type, element_type), shape)
    return signature


@dataclass(frozen=True)
class OnnxModel:
    content: bytes = field(repr=False)

    @property
    def inputs(self) -> Signature:
        return _get_signature(_create_session(self.content).get_inputs())

    @property
    def outputs(self) -> Signature:
        return _get_signature(_create_session(self.content).get_outputs())

    def require(self, inputs: Signature, outputs: Signature) -> None:
        """Validate that the model accepts exactly ``inputs`` and produces at least ``outputs``."""
        if self.inputs != inputs:
            raise ValueError(f"the exported model takes {self.inputs}, not {inputs}")
        if not outputs.items() <= self.outputs.items():
            raise ValueError(f"the exported model gives {self.outputs}, not {outputs}")

    def run(
        self, inputs: Mapping[str, np.ndarray], output_name: str, batch_size: int
    ) -> np.ndarray:
        """Run batched inference on any number of rows and return the named output tensor.

        The last batch is padded to full size. ONNX Runtime selects kernels by shape, so padding
        keeps each row's result bitwise identical regardless of the number of input rows.
        """
        session = _create_session(self.content)
        signature = self.inputs
        n_rows = len(next(iter(inputs.values())))
        if not n_rows:
            dtype, shape = self.outputs[output_name]
            return np.zeros((0, *(dim or 0 for dim in shape[1:])), dtype)
        batch_size = next(
            (shape[0] for _, shape in signature.values() if shape[0]), batch_size
        )
        results = []
        for start in range(0, n_rows, batch_size):
            rows = np.arange(start, start + batch_size).clip(max=n_rows - 1)
            feed = {
                name: x[rows].astype(signature[name][0], copy=False)
                for name, x in inputs.items()
            }
            results.append(session.run([output_name], feed)[0])
        return np.concatenate(results)[:n_rows]
