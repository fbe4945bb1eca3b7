"""Convert array columns between Arrow and NumPy for the few steps that run linear algebra on executors."""

import numpy as np
import pyarrow as pa


def flatten_to_numpy(list_array: pa.Array) -> np.ndarray:
    """Flatten an Arrow list array into a 1-D NumPy array, converting null elements to NaN."""
    return list_array.flatten().to_numpy(zero_copy_only=False)


def list_lengths(list_array: pa.Array) -> np.ndarray:
    """Return the length of each list."""
    return list_array.value_lengths().to_numpy()


def to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return flatten_to_numpy(list_array).reshape(len(list_array), width)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split a flat array into consecutive Arrow lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))
