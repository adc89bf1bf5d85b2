"""Helpers for working with vectors as Spark columns, NumPy matrices and exact integers."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    col,
    explode,
    floor,
    greatest,
    lit,
    size,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, IntegralType

from placemill.functions.columns import ColumnOrName, as_column

_INT64_INFO = np.iinfo(np.int64)
# Each dtype is exact for integers up to twice its limit, leaving headroom for a rounded bound.
_EXACT_DTYPES = ((2**23, np.float32), (2**52, np.float64), (2**62, np.int64))


def max_abs_component(vector: Column) -> Column:
    """Return the maximum absolute value in an array of doubles, or 0 if it is empty.

    The result is null if the array is null or contains a null or non-finite component.
    """
    # Spark orders NaN above infinity, and these three functions skip nulls.
    max_abs = greatest(array_max(vector), -array_min(vector), lit(0.0))
    has_no_nulls = array_contains(vector, float("nan")).isNotNull()
    return when(has_no_nulls & (max_abs < float("inf")), max_abs)


def quantize(vector: ColumnOrName, scale: float = 256) -> Column:
    """Quantize each component ``x`` to ``floor(scale * x)``, clamped to the bigint range.

    The result is null if the vector is null or contains a null or non-finite component.
    """
    doubles = as_column(vector).cast("array<double>")
    quantized = transform(doubles, lambda x: floor(x * float(scale)))
    return when(max_abs_component(doubles).isNotNull(), quantized)


def select_integer_vectors(
    df: DataFrame, vector_col: str, *extra_cols: Column
) -> DataFrame:
    """Select ``extra_cols``, ``vector`` and ``dimensions`` where the integer vector has no nulls."""
    data_type = df.select(vector_col).schema[0].dataType
    if not (
        isinstance(data_type, ArrayType)
        and isinstance(data_type.elementType, IntegralType)
    ):
        raise TypeError(f"{vector_col} must hold arrays of integers; quantize it first")
    # Use explode because, with a plain projection, filter pushdown would recompute the vector.
    exploded_vector = explode(array(col(vector_col).cast("array<bigint>"))).alias(
        "vector"
    )
    return (
        df.select(*extra_cols, exploded_vector)
        .filter(
            array_contains(
                col("vector").cast("array<double>"), float("nan")
            ).isNotNull()
        )
        .withColumn("dimensions", size("vector"))
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    components = vectors.flatten().to_numpy()
    return components.reshape(len(vectors), len(components) // len(vectors))


def choose_exact_dtype(bound: float) -> type:
    """Return the fastest dtype that keeps integer arithmetic exact for values up to ``bound``."""
    return next((dtype for limit, dtype in _EXACT_DTYPES if bound <= limit), object)


def to_int64_saturating(integers: np.ndarray) -> np.ndarray:
    """Cast an array with a :func:`choose_exact_dtype` dtype to int64, saturating on overflow."""
    if integers.dtype == object:
        integers = np.clip(integers, _INT64_INFO.min, _INT64_INFO.max)
    return integers.astype(np.int64)
