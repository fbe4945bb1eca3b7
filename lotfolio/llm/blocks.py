"""Corpus-wide counts of high-volume keys, such as words, without shuffling one row per occurrence.

Documents are stored in *blocks* of a few megabytes. Each block pre-aggregates its keys and emits one
*request* row per key range, containing the keys in that range. Spark groups the requests by range and
the *responses* by block. Each key is shuffled at most once per block, regardless of its frequency.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, struct
from pyspark.sql.types import StructField, StructType

from lotfolio.llm.arrays import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    find_run_offsets,
)
from lotfolio.llm.frames import BATCH_BYTES, named, slice_by_bytes
from lotfolio.runtime import checkpoint

COUNT_REQUEST_SCHEMA = "block long, key_range long, keys binary, counts binary"
COUNT_RESPONSE_SCHEMA = "block long, key_range long, counts binary"
_KEY_VALUES_PER_BYTE = 16
_COMPRESSION_THRESHOLD_BYTES = 128
_UNCOMPRESSED_TAG = "="  # No Zstandard frame starts with this byte.

BlockProcessor = Callable[[int, pa.Table, pa.Table], pa.Table]
BatchPreprocessor = Callable[[pa.RecordBatch], pa.RecordBatch]


class KeySpace(NamedTuple):
    """Uniformly distributed keys of ``bits`` bits, partitioned into ``n_ranges`` contiguous ranges."""

    bits: int
    n_ranges: int

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Truncate 64-bit hashes to keys, keeping the high bits."""
        return hashes >> (64 - self.bits)

    def range_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the range index of each key."""
        return ((keys >> (self.bits - 32)) * np.uint64(self.n_ranges) >> 32).view(
            np.int64
        )


@dataclass(frozen=True)
class Blocks:
    """Documents checkpointed as one compressed row per block.

    Tasks receive a block as an Arrow table with a long ``doc_id``, a binary ``text`` and the other columns in ``rest``.
    """

    rows: DataFrame
    stored_schema: StructType
    columns: list[str]
    text_bytes: int
    block_bytes: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        block_bytes: int = BATCH_BYTES,
        preprocess: BatchPreprocessor | None = None,
    ) -> "Blocks":
        """Checkpoint ``docs`` in blocks of at most ``block_bytes`` plus one text, regardless of IDs or content.

        ``preprocess`` runs once per block to avoid repeating work in every pass. Its output replaces the documents.
        """

        def serialize_blocks(batches):
            options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
            for batch in batches:
                for row_slice in slice_by_bytes(batch["text"], block_bytes):
                    block = (
                        preprocess(batch[row_slice]) if preprocess else batch[row_slice]
                    )
                    sink = pa.BufferOutputStream()
                    with pa.ipc.new_stream(
                        sink, block.schema, options=options
                    ) as writer:
                        writer.write_batch(block)
                    yield pa.record_batch(
                        {
                            "size": [batch["text"][row_slice].nbytes],
                            "docs": [bytes(sink.getvalue())],
                        }
                    )

        passthrough = struct(*map(named, docs.drop("text").columns)).alias("rest")
        projected_df = docs.select(
            col("doc_id").cast("long"), col("text").cast("binary"), passthrough
        )
        observation = Observation()
        blocks_df = projected_df.mapInArrow(
            serialize_blocks, "size long, docs binary"
        ).observe(observation, F.sum("size").alias("bytes"))
        rows = checkpoint(
            blocks_df.select(monotonically_increasing_id().alias("block"), "docs")
        )
        return cls(
            rows,
            projected_df.schema,
            docs.columns,
            observation.get.get("bytes") or 0,
            block_bytes,
        )

    @property
    def whole_keys(self) -> KeySpace:
        """A key space of full 64-bit hashes, with about one block's worth of keys per range."""
        return KeySpace(64, self.text_bytes // self.block_bytes + 1)

    @property
    def short_keys(self) -> KeySpace:
        """A key space of truncated hashes sized for this corpus. Collisions may occasionally inflate counts."""
        return self.whole_keys._replace(
            bits=max(32, (self.text_bytes * _KEY_VALUES_PER_BYTE).bit_length())
        )

    def map(self, func: Callable[[int, pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func(block_id, docs)`` to each block without a shuffle."""

        def process_batches(batches):
            for batch in batches:
                for row_index in range(len(batch)):
                    yield from func(*_open(batch[row_index:])).to_batches()

        return self.rows.mapInArrow(process_batches, schema)

    def map_with(
        self, side_input: DataFrame, func: BlockProcessor, schema: StructType | str
    ) -> DataFrame:
        """Cogroup the blocks with ``side_input`` on ``block`` and apply ``func(block_id, docs, side_rows)`` to each."""

        def process_cogroup(serialized, side_rows):
            return func(*_open(serialized), side_rows)

        return (
            self.rows.groupBy("block")
            .cogroup(side_input.groupBy("block"))
            .applyInArrow(process_cogroup, schema)
        )

    def rewritten(
        self,
        side_input: DataFrame,
        func: BlockProcessor,
        added_fields: Sequence[StructField] = (),
    ) -> DataFrame:
        """Transform documents with ``map_with``, returning their original columns plus ``added_fields``."""
        result = self.map_with(
            side_input, func, StructType([*self.stored_schema, *added_fields])
        )
        added_names = [field.name for field in added_fields]
        original_columns = [
            (
                col("text").cast("string")
                if name.lower() == "text"
                else col("rest")[name]
            ).alias(name)
            for name in self.columns
            if name.lower() not in added_names
        ]
        return result.select(*original_columns, *added_names)


def _open(serialized: pa.Table | pa.RecordBatch) -> tuple[int, pa.Table]:
    reader = pa.ipc.open_stream(
        serialized["docs"][0].as_buffer(),
        options=pa.ipc.IpcReadOptions(use_threads=False),
    )
    return serialized["block"][0].as_py(), reader.read_all()


def compress_column(column: pa.Array) -> pa.Array:
    """Compress the values of a binary column that exceed the size threshold.

    A very large corpus has so many key ranges that request payloads are small. Small values are only tagged,
    in one vectorized call, so they cost no more than the rows of an ordinary shuffle.
    """
    should_compress = pc.greater(pc.binary_length(column), _COMPRESSION_THRESHOLD_BYTES)
    compressor = zstandard.ZstdCompressor(level=1)
    frames = [
        compressor.compress(value)
        for value in column.filter(should_compress).to_numpy(zero_copy_only=False)
    ]
    tagged = pc.binary_replace_slice(column, 0, 0, _UNCOMPRESSED_TAG)
    return pc.replace_with_mask(tagged, should_compress, pa.array(frames, pa.binary()))


def decompress_column(column: pa.ChunkedArray) -> pa.Array:
    """Decompress a column produced by ``compress_column``."""
    column = column.combine_chunks()
    decompressor = zstandard.ZstdDecompressor()
    is_compressed = pc.invert(pc.starts_with(column, _UNCOMPRESSED_TAG))
    frames = column.filter(is_compressed).to_numpy(zero_copy_only=False)
    values = pa.array([decompressor.decompress(frame) for frame in frames], column.type)
    return pc.replace_with_mask(
        pc.binary_replace_slice(column, 0, 1, ""), is_compressed, values
    )


def pack(values: np.ndarray, offsets: np.ndarray, ascending: bool = False) -> pa.Array:
    """Compress each segment of 64-bit integers as byte planes, delta-encoding first if ``ascending``.

    All-zero high-order planes are omitted, so each segment is prefixed with its plane count.
    """
    encoded = values.astype("<u8")
    if ascending:
        segment_starts = offsets[:-1][np.diff(offsets) > 0]
        encoded[1:] -= encoded[:-1]
        encoded[segment_starts] = values[segment_starts]
    byte_width = (int(encoded.max(initial=1)).bit_length() + 7) // 8
    planes = (
        to_binary_array(encoded.view(np.uint8)[byte::8], offsets)
        for byte in range(byte_width)
    )
    return compress_column(
        pc.binary_join_element_wise(bytes([byte_width]), *planes, b"")
    )


def unpack(
    column: pa.ChunkedArray, ascending: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column produced by ``pack`` into signed integer values and segment offsets."""
    data, byte_offsets = from_binary_array(decompress_column(column))
    byte_widths = data[byte_offsets[:-1]]
    lengths = (np.diff(byte_offsets) - 1) // byte_widths
    values = np.zeros(lengths.sum(), "<i8")
    offsets = lengths_to_offsets(lengths)
    for byte in range(byte_widths.max(initial=0)):
        has_plane = byte_widths > byte
        plane_starts = byte_offsets[:-1] + 1 + byte * lengths
        planes_and_gaps = to_binary_array(
            data,
            np.column_stack([plane_starts, plane_starts + lengths])[has_plane].ravel(),
        )
        plane, _ = from_binary_array(
            planes_and_gaps.take(np.arange(0, len(planes_and_gaps), 2))
        )
        values.view(np.uint8)[byte::8][
            slice(None) if has_plane.all() else np.repeat(has_plane, lengths)
        ] = plane
    if ascending:
        # Subtract each segment's total from the next segment's first value so one cumsum decodes all the deltas.
        segment_starts = offsets[:-1][lengths > 0]
        values[segment_starts[1:]] -= np.add.reduceat(values, segment_starts)[:-1]
        values = values.cumsum()
    return values, offsets


def parcels(
    block_id: int, key_space: KeySpace, keys: np.ndarray, **values: np.ndarray
) -> pa.Table:
    """Pack ``keys`` and their ``values`` into one request row per non-empty key range. Keys must be ascending."""
    key_ranges = key_space.range_of(keys)
    offsets = find_run_offsets(key_ranges)
    shuffle_keys = {
        "block": np.full(len(offsets) - 1, block_id),
        "key_range": key_ranges[offsets[:-1]],
    }
    packed = {name: pack(column, offsets) for name, column in values.items()}
    return pa.table(
        {**shuffle_keys, "keys": pack(keys, offsets, ascending=True), **packed}
    )


def build_count_responses(
    requests: pa.Table, counts: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    """Build one response row per request, with counts in the same order as the requested keys."""
    return requests.select(["block", "key_range"]).append_column(
        "counts", pack(counts, offsets)
    )


def unpack_count_responses(responses: pa.Table) -> np.ndarray:
    """Return the counts from a block's responses, in ascending order of its distinct keys."""
    return unpack(responses.sort_by("key_range")["counts"])[0]


def count_corpus_keys(
    blocks: Blocks, extract_keys: Callable[[pa.Table], np.ndarray], key_space: KeySpace
) -> DataFrame:
    """Return response rows with the corpus-wide count of every key in each block."""

    def build_requests(block_id, docs):
        keys, counts = np.unique(extract_keys(docs), return_counts=True)
        return parcels(block_id, key_space, keys, counts=counts)

    def aggregate_counts(requests):
        keys, offsets = unpack(requests["keys"], ascending=True)
        _, inverse = np.unique(keys, return_inverse=True)
        return build_count_responses(
            requests,
            np.bincount(inverse, unpack(requests["counts"])[0])[inverse],
            offsets,
        )

    return (
        blocks.map(build_requests, COUNT_REQUEST_SCHEMA)
        .groupBy("key_range")
        .applyInArrow(aggregate_counts, COUNT_RESPONSE_SCHEMA)
    )


def lookup_key_counts(keys: np.ndarray, responses: pa.Table) -> np.ndarray:
    """Look up the corpus-wide count of each of a block's keys in its responses from ``count_corpus_keys``."""
    return unpack_count_responses(responses)[np.unique(keys, return_inverse=True)[1]]
