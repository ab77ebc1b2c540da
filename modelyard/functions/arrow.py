"""Arrow batches in Python tasks, and their vector columns as NumPy matrices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType, StructType

from modelyard.functions.arrays import MIN_NORM
from modelyard.workspace import ship_package


def batch_udf(
    function: Callable[..., pa.Array], returns: DataType | str
) -> Callable[..., Column]:
    """A column function that gets whole Arrow arrays. Other columns never leave the JVM."""
    ship_package(SparkSession.active())

    def on_batch(*columns: pa.Array) -> pa.Array:
        return function(*columns)

    on_batch.__name__ = getattr(function, "__name__", "on_batch")
    return arrow_udf(on_batch, returns)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, in place of any column of that name.

    For a list of structs, each new column is the list of that field's values.
    """
    result = df.withColumn("_fields", struct)
    data_type = result.schema["_fields"].dataType
    names = getattr(data_type, "elementType", data_type).names
    kept = [name for name in df.columns if name not in names]
    return result.selectExpr(*kept, *(f"_fields.{name} AS {name}" for name in names))


def map_batches(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Turn each Arrow batch of ``df`` into any number of batches."""
    ship_package(df.sparkSession)

    def on_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from function(batch)

    on_partition.__name__ = getattr(function, "__name__", "on_partition")
    return df.mapInArrow(on_partition, schema)


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type | None = None
) -> np.ndarray:
    """Equally long, non-null lists as the rows of a matrix, without a copy where possible."""
    values = np.asarray(pc.list_flatten(vectors), dtype=dtype)
    lengths = list_lengths(vectors)
    width = int(lengths[0]) if len(lengths) else 0
    if vectors.null_count or (lengths != width).any():
        raise ValueError("vectors must be present and equally long")
    return values.reshape(len(vectors), width)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as lists."""
    return to_lists(np.full(len(matrix), matrix.shape[1]), pa.array(matrix.reshape(-1)))


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The length of each list, with 0 for a null one."""
    return np.asarray(pc.list_value_length(lists).fill_null(0), dtype=np.int64)


def to_lists(
    lengths: np.ndarray, values: pa.Array, is_null: pa.Array | None = None
) -> pa.Array:
    """Cut ``values`` into consecutive lists of the given lengths."""
    offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
    return pa.ListArray.from_arrays(offsets, values, mask=is_null)


def to_struct(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Named columns as one struct column; a matrix becomes a vector field."""
    arrays = [
        from_matrix(f) if getattr(f, "ndim", 1) == 2 else f for f in fields.values()
    ]
    return pa.StructArray.from_arrays(arrays, list(fields))


def skip_nulls(
    function: Callable[[pa.Array], pa.Array],
) -> Callable[[pa.Array], pa.Array]:
    """Show ``function`` only the non-null rows, and answer the others with null."""

    def on_present(column: pa.Array) -> pa.Array:
        if not column.null_count:
            return function(column)
        present = np.asarray(column.is_valid())
        return function(column.drop_null()).take(
            pa.array(np.cumsum(present) - 1, mask=~present)
        )

    on_present.__name__ = function.__name__
    return on_present


def map_list_elements(
    function: Callable[[pa.Array], pa.Array],
) -> Callable[[pa.Array], pa.Array]:
    """Apply ``function`` to the entries of all lists in one call, and keep them in their lists."""

    def on_entries(lists: pa.Array) -> pa.Array:
        return to_lists(
            list_lengths(lists), function(pc.list_flatten(lists)), lists.is_null()
        )

    on_entries.__name__ = function.__name__
    return on_entries


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """Each row scaled to length 1, in double precision. A zero row stays zero."""
    matrix = np.asarray(matrix, dtype=np.float64)
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return matrix / np.maximum(norms, MIN_NORM)[:, None]


def positions_within_groups(lengths: np.ndarray) -> np.ndarray:
    """0 to n - 1 for each length n, end to end."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
