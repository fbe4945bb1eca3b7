"""Store a batch of texts as one UTF-8 byte array, with words represented as spans of that array."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lotfolio.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    from_binary_array,
    sliding_uint64_view,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

END_TOKEN_HASH = GOLDEN_RATIO_64
_PADDING_BYTES = 16
_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))
_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def pad_bytes(data: np.ndarray) -> np.ndarray:
    """Append zero padding so that a 64-bit value can be read at any byte of ``data``."""
    return np.concatenate([data, np.zeros(_PADDING_BYTES, np.uint8)])


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes, which separate words."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


class Spans(NamedTuple):
    """Non-empty byte ranges of ``data``. The spans of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span."""
        return hash_spans(self.data, self.starts, self.lengths)

    def tokens(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the span hashes with ``END_TOKEN_HASH`` appended to each text, and the per-text offsets."""
        return np.insert(
            self.hashes(), self.offsets[1:], END_TOKEN_HASH
        ), self.offsets + np.arange(len(self.offsets))

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the spans into distinct values and an index per span. Spans must not overlap."""
        boundaries = np.append(
            np.column_stack([self.starts, self.starts + self.lengths]), len(self.data)
        )
        spans_and_gaps = to_binary_array(self.data, boundaries)
        encoded = spans_and_gaps.take(
            np.arange(0, len(spans_and_gaps), 2)
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


class Texts(NamedTuple):
    """A batch of texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``. Padding follows the last text."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build a batch from a string or binary column, treating nulls as empty texts."""
        data, offsets = from_binary_array(column)
        return cls(pad_bytes(data), offsets)

    def lowered(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return self._replace(
            data=self.data + is_upper.view(np.uint8) * np.uint8(ord("a") - ord("A"))
        )

    def without_punctuation(self) -> "Texts":
        """Return the texts with each ASCII punctuation mark replaced by a space."""
        return self._replace(
            data=np.where(_IS_PUNCTUATION[self.data], np.uint8(0x20), self.data)
        )

    def words(self, split_punctuation: bool = False) -> Spans:
        """Split the texts on whitespace. With ``split_punctuation``, each ASCII punctuation mark is its own word."""
        in_word = ~is_space(self.data[: self.offsets[-1]])
        is_boundary = np.empty(len(in_word) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[self.offsets] = True
        if split_punctuation:
            punctuation_positions = np.flatnonzero(_IS_PUNCTUATION[self.data])
            is_boundary[punctuation_positions] = is_boundary[
                punctuation_positions + 1
            ] = True
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        inclusive_ends = np.flatnonzero(is_boundary[1:] & in_word)
        return Spans(
            self.data,
            starts,
            inclusive_ends + 1 - starts,
            np.searchsorted(starts, self.offsets),
        )

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each span by summing the hashes of all its 8-byte chunks. ``data`` must be padded."""

    def hash_chunks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        chunks = (
            sliding_uint64_view(data)[positions]
            & _PREFIX_BYTE_MASKS[np.minimum(bytes_left, 8)]
        )
        return mix64(chunks + bytes_left.view(np.uint64) * GOLDEN_RATIO_64)

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, extra_chunks)
    byte_offsets = 8 * concat_ranges(1, extra_chunks)
    hashes[long_spans] += np.add.reduceat(
        hash_chunks(starts[span_ids] + byte_offsets, lengths[span_ids] - byte_offsets),
        lengths_to_offsets(extra_chunks)[:-1],
    )
    return hashes
