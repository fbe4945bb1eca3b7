"""Prepare embeddings for clustering and search, including fixed-point conversion for exact arithmetic."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, struct, transform, when

from lotfolio.functions.matrices import to_matrix
from lotfolio.operators.return_vectors import dot

# Below this limit, the inner product and the squared distance of any two vectors fit in 64 bits.
_MAX_SQUARED_NORM = 2.0**60


def to_fixed_point(embedding_col: str, scale: int) -> Column:
    """Convert each component ``x`` to the integer ``floor(scale * x)``.

    The result is null if the vector is null, contains a null or non-finite value, or has a norm too large
    for exact 64-bit arithmetic (2**30 or more after scaling).
    """
    values = col(embedding_col).cast("array<double>")
    is_in_range = dot(values, values) < _MAX_SQUARED_NORM / scale**2
    return when(is_in_range, transform(values, lambda value: floor(scale * value)))


def deduplicate_by_vec_id(df: DataFrame) -> DataFrame:
    """Keep the smallest row per ``vec_id``, for searches that identify rows by id. Rows with a null id are dropped."""
    payload = struct(*df.drop("vec_id").columns)
    return (
        df.dropna(subset="vec_id")
        .groupBy("vec_id")
        .agg(F.min(payload).alias("row"))
        .select("vec_id", "row.*")
    )


def stack_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack one or more equal-length vectors as the rows of a matrix."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return to_matrix(vectors, len(vectors[0]))
