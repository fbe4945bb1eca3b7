"""NumPy helpers for the ragged arrays and 64-bit hashes that tasks work on."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive segments starts, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges of the given starts and lengths, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each segment along the first axis; an empty one gives 0."""
    kind = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), kind)
    filled = np.diff(offsets) > 0
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=kind)
    return sums


def max_rolling_means(
    values: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """For each segment, none being empty, the highest mean of ``width`` values in a row, or of all if it has fewer."""
    widths = np.minimum(np.diff(offsets), width)
    windows = np.diff(offsets) - widths + 1
    starts = concat_ranges(offsets[:-1], windows)
    before = np.append(0, np.cumsum(values))
    sums = before[starts + np.repeat(widths, windows)] - before[starts]
    return np.maximum.reduceat(sums, lengths_to_offsets(windows)[:-1]) / widths


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal neighbouring rows."""
    border = np.zeros(len(columns[0]) + 1, bool)
    for values in columns:
        border[1:-1] |= values[1:] != values[:-1]
    border[[0, -1]] = True
    return np.flatnonzero(border)


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices of about equal weight, none more than one item above ``limit``."""
    offsets = lengths_to_offsets(weights)
    parts = max(1, -(-offsets[-1] // limit))
    part = np.minimum(offsets[:-1] * parts // max(1, offsets[-1]), parts - 1)
    return (
        slice(start, end) for start, end in pairwise(find_run_offsets(part).tolist())
    )


def sliding_uint64_view(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """A view of bytes in which item ``i`` is the 64-bit number that starts at byte ``i``."""
    return np.ndarray(len(data) - 7, f"{byte_order}u8", data, strides=(1,))


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One Arrow binary value for each segment of ``values``."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary_array(
    column: pa.Array | pa.ChunkedArray, kind: str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of ``binary_array``: the values and offsets of a column, with nulls as empty segments."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(kind)
    return values, (offsets - offsets[0]) // values.itemsize
