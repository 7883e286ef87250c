"""Helpers for numeric array columns: literals, dot products, and NumPy conversion inside tasks."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, arrow_udf, expr, lit, transform, zip_with


def double_sql(value: float) -> str:
    """Format a double as a SQL expression at full precision."""
    return f"double('{float(value)!r}')"


def array_literal(values: Iterable[float]) -> Column:
    """Create a literal array of doubles."""
    return expr(f"CAST(array({', '.join(map(double_sql, values))}) AS array<double>)")


def dot(vector: Column | str, weights: Column | Iterable[float]) -> Column:
    """Compute the dot product of an array column with another array column or with constant weights."""
    weights = weights if isinstance(weights, Column) else array_literal(weights)
    products = zip_with(vector, weights, lambda value, weight: value * weight)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def scale_vector(vector: Column | str, factor: Column) -> Column:
    return transform(vector, lambda value: value * factor)


def vector_sum(vector: Column | str) -> Column:
    """Aggregate equal-length arrays into their element-wise sum."""
    return vector_to_array(Summarizer.sum(array_to_vector(vector)))


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length arrays, plain or packed, to the rows of a matrix. Null elements become NaN."""
    arrays = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if pa.types.is_binary(arrays.type) or pa.types.is_large_binary(arrays.type):
        offsets = np.frombuffer(
            arrays.buffers()[1],
            np.int32 if pa.types.is_binary(arrays.type) else np.int64,
        )
        values = np.frombuffer(
            arrays.buffers()[2][
                offsets[arrays.offset] : offsets[arrays.offset + len(arrays)]
            ]
        )
    else:
        values = arrays.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(arrays), len(values) // max(len(arrays), 1))


def from_matrix(matrix: np.ndarray, nan_as_null: bool = False) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list array."""
    (num_rows, num_cols), values = matrix.shape, matrix.ravel()
    if nan_as_null:
        buffers = [
            pa.py_buffer(np.packbits(~np.isnan(values), bitorder="little")),
            pa.py_buffer(values),
        ]
        values = pa.Array.from_buffers(
            pa.from_numpy_dtype(values.dtype), len(values), buffers
        )
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, values
    )


def pack_matrix_rows(matrix: np.ndarray) -> pa.Array:
    """Pack each row of a matrix of doubles into a binary value, which avoids per-element processing in the JVM."""
    values = np.ascontiguousarray(matrix, np.float64)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * (
        values.shape[1] * values.itemsize
    )
    return pa.Array.from_buffers(
        pa.binary(),
        len(values),
        [None, pa.py_buffer(offsets), pa.py_buffer(values.ravel())],
    )


def pack_vector(vector: Column | str) -> Column:
    """Pack an array column into the binary format of `pack_matrix_rows`."""

    def pack_batch(arrays: pa.Array) -> pa.Array:
        return pack_matrix_rows(to_matrix(arrays))

    return arrow_udf(pack_batch, "binary")(vector)


def unpack_vector(vector: Column | str) -> Column:
    """Unpack a packed binary column into an array column."""

    def unpack_batch(packed_arrays: pa.Array) -> pa.Array:
        return from_matrix(to_matrix(packed_arrays), nan_as_null=True)

    return arrow_udf(unpack_batch, "array<double>")(vector)
