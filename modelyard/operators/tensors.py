"""Signature validation, casting and model output comparison for tensors stored as rows.

A tensor row has ``tensor`` (its name), ``dtype``, ``shape`` and its flattened values in ``ints``
or ``floats``.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, when

from modelyard.functions.arrays import all_finite, has_null, is_close, is_finite
from modelyard.functions.arrow import (
    batch_udf,
    map_list_elements,
    skip_nulls,
    to_matrix,
    to_struct,
    with_struct_fields,
)

ATOL = 1e-5
RTOL = 1e-5
ANY_LENGTH = -1
_SPARK_TYPES = {
    "float32": "float",
    "float64": "double",
    "int32": "int",
    "int64": "bigint",
}


@dataclass(frozen=True)
class TensorSpec:
    """A model's signature for one tensor. ``item_shape`` excludes the leading batch axis."""

    dtype: str
    item_shape: tuple[int, ...]
    max_batch: int
    dtype_by_backend: Mapping[str, str] = field(default_factory=dict)

    @property
    def values(self) -> str:
        """The name of the column that holds the tensor's values."""
        return "ints" if "INT" in self.dtype else "floats"

    @property
    def item_size(self) -> int:
        return math.prod(self.item_shape)

    def has_item_shape(self) -> str:
        axis_checks = [
            (
                f"get(shape, {axis}) >= 0"
                if n == ANY_LENGTH
                else f"get(shape, {axis}) = {n}"
            )
            for axis, n in enumerate(self.item_shape, start=1)
        ]
        return " AND ".join([f"size(shape) = {1 + len(axis_checks)}", *axis_checks])

    def can_unbatch(self) -> str:
        """Return a SQL predicate checking that shape and values match a whole number of items."""
        size_matches = f"size({self.values}) = get(shape, 0) * {self.item_size}L"
        return (
            f"{self.has_item_shape()} AND {self.values} IS NOT NULL AND {size_matches}"
        )


def check_tensors(df: DataFrame, specs: Mapping[str, TensorSpec]) -> DataFrame:
    """Return the rows that violate their spec, with the first failed check in ``problem``.

    Checks run in this order: ``name``, ``dtype``, ``shape``, ``length`` and ``value``.
    """
    problem = when(~col("tensor").isin(*specs) | isnull("tensor"), "name")
    for name, spec in specs.items():
        problem = problem.when(col("tensor") == name, _tensor_error_column(spec))
    return df.withColumn("problem", problem).filter("problem IS NOT NULL")


def _tensor_error_column(spec: TensorSpec) -> Column:
    dtype = lit(spec.dtype)
    for backend, backend_dtype in spec.dtype_by_backend.items():
        dtype = when(col("backend") == backend, backend_dtype).otherwise(dtype)
    valid_shape = (
        f"{spec.has_item_shape()} AND get(shape, 0) BETWEEN 1 AND {spec.max_batch}"
    )
    size = " * ".join(
        f"double(get(shape, {axis}))" for axis in range(1 + len(spec.item_shape))
    )
    bad_value = (
        has_null("ints") if spec.values == "ints" else f"NOT {all_finite('floats')}"
    )
    error_expr = f"""CASE
        WHEN ({valid_shape}) IS NOT TRUE THEN 'shape'
        WHEN (size({spec.values}) = {size}) IS NOT TRUE THEN 'length'
        WHEN {bad_value} THEN 'value'
    END"""
    return when(col("dtype").eqNullSafe(dtype), expr(error_expr)).otherwise("dtype")


def cast_tensor(df: DataFrame, column: str, dtype: str, name: str) -> DataFrame:
    """Add a column with the values cast to float16, float32, float64, int32 or int64.

    Integer overflow yields null instead of wrapping around. Spark has no 16-bit float type, so
    ``float16`` rounds to the nearest half-precision value and stores it as float32.
    """
    if dtype != "float16":
        return df.withColumn(
            name, expr(f"try_cast({column} AS array<{_SPARK_TYPES[dtype]}>)")
        )

    def to_half(values: pa.Array) -> pa.Array:
        return pa.array(
            _round_to_float16(np.asarray(values)), mask=np.asarray(values.is_null())
        )

    return df.withColumn(
        name, batch_udf(map_list_elements(to_half), "array<float>")(expr(column))
    )


def half_precision_errors(df: DataFrame, column: str, name: str) -> DataFrame:
    """Add float16-rounded copies of equal-length vectors, ``n_mismatch`` and ``max_abs_diff``."""

    def compute_errors(vectors: pa.Array) -> pa.Array:
        original = to_matrix(vectors)
        rounded = _round_to_float16(original)
        n_mismatch, max_abs_diff = tolerance_errors(original, rounded)
        return to_struct(
            **{name: rounded}, n_mismatch=n_mismatch, max_abs_diff=max_abs_diff
        )

    return_type = f"struct<{name}: array<float>, n_mismatch: int, max_abs_diff: double>"
    result_col = batch_udf(skip_nulls(compute_errors), return_type)(expr(column))
    return with_struct_fields(df, result_col)


def _round_to_float16(values: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return values.astype(np.float16).astype(np.float32)


def tolerance_errors(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's mismatch count and maximum absolute difference.

    This is the NumPy counterpart of ``compare_outputs``, for use inside a task.
    """
    a, b = a.astype(np.float64), b.astype(np.float64)
    n_mismatch = np.count_nonzero(~np.isclose(a, b, rtol=RTOL, atol=ATOL), axis=1)
    return n_mismatch.astype(np.int32), np.abs(a - b).max(axis=1, initial=0)


def _full_join_outputs(
    a: DataFrame, b: DataFrame, key: Sequence[str], column: str
) -> DataFrame:
    left = a.selectExpr(*key, f"{column} AS a")
    right = b.selectExpr(*key, f"{column} AS b")
    return left.join(right, list(key), "full")


def finite_abs_diffs_expr(a: str, b: str) -> str:
    """Return a SQL expression for the absolute differences where both arrays are finite."""
    differences = f"zip_with({a}, {b}, (x, y) -> abs(double(x) - y))"
    return f"filter({differences}, d -> {is_finite('d')})"


def compare_outputs(
    a: DataFrame,
    b: DataFrame,
    key: Sequence[str],
    column: str,
    atol: float = ATOL,
    rtol: float = RTOL,
) -> DataFrame:
    """Check ``abs(a - b) <= atol + rtol * abs(b)`` element-wise, for each key in either input.

    ``status`` is ``missing``, ``length``, ``differs`` or ``close``. The last two also populate
    ``n_mismatch`` and ``max_abs_diff``, which only considers finite pairs.
    """
    mismatches = f"zip_with(a, b, (x, y) -> NOT {is_close('x', 'y', atol, rtol)})"
    comparable = "a IS NOT NULL AND size(a) = size(b)"
    metrics_df = _full_join_outputs(a, b, key, column).selectExpr(
        *key,
        "a IS NULL OR b IS NULL AS is_missing",
        f"IF({comparable}, size(array_remove({mismatches}, false)), NULL) AS n_mismatch",
        f"IF({comparable}, array_max({finite_abs_diffs_expr('a', 'b')}), NULL) AS max_abs_diff",
    )
    status = """CASE WHEN is_missing THEN 'missing' WHEN n_mismatch IS NULL THEN 'length'
        WHEN n_mismatch > 0 THEN 'differs' ELSE 'close' END AS status"""
    return metrics_df.selectExpr(*key, status, "n_mismatch", "max_abs_diff")


def compare_tokens(
    a: DataFrame, b: DataFrame, key: Sequence[str], column: str
) -> DataFrame:
    """Compare two integer arrays for equality, for each key in either input.

    Returns ``status`` (``missing``, ``differs`` or ``equal``), ``n_diff`` and ``first_diff``. Null
    elements and positions past the end of the shorter array always count as differences.
    """
    diff_df = _full_join_outputs(a, b, key, column).selectExpr(
        *key, "zip_with(a, b, (x, y) -> (x = y) IS NOT TRUE) AS differs"
    )
    return diff_df.selectExpr(
        *key,
        """CASE WHEN differs IS NULL THEN 'missing'
            WHEN array_contains(differs, true) THEN 'differs' ELSE 'equal' END AS status""",
        "array_size(array_remove(differs, false)) AS n_diff",
        "int(nullif(array_position(differs, true), 0) - 1) AS first_diff",
    )
