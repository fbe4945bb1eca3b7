"""Deduplicate passages across documents using a distributed suffix array.

A *window* is the first ``min_bytes`` of a suffix. Its *anchor* is its minimizer, the smallest hash of
its k-grams, so equal windows have equal anchors. Consecutive windows usually share an anchor and are
shuffled together as one *fragment* of text.

1. Count the anchors. A window whose anchor occurs once cannot be a duplicate and is filtered out.
2. Range-partition the remaining fragments by anchor, and build each partition's suffix array with
   deep-shallow sorting. Equal windows end up adjacent, and those with the smallest ``doc_id`` are kept.
3. Send the positions of the duplicate windows back to their documents, and remove those spans.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lotfolio.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    sliding_uint64_view,
    split_by_weight,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
)
from lotfolio.llm.blocks import (
    Blocks,
    KeySpace,
    compress_column,
    count_corpus_keys,
    lookup_key_counts,
    decompress_column,
    pack,
    unpack,
)
from lotfolio.llm.frames import BATCH_BYTES
from lotfolio.llm.suffix_sort import sort_suffixes
from lotfolio.llm.texts import Texts, hash_spans

_ADDED_COLUMNS_SCHEMA = "n_bytes long, removed_spans array<struct<start long, length long>>, kept_bytes binary"
_MARK_SCHEMA = "block long, starts binary, sources binary"
_FRAGMENT_SCHEMA = f"{_MARK_SCHEMA}, key_range long, windows binary, ids binary, lanes binary, text binary"
_HASH_BATCH_SIZE = 1 << 14
_SORT_BATCH_SIZE = 1 << 16
_LANES = 256


class _Fragments(NamedTuple):
    """Runs of consecutive windows, each with a start offset, window count, document id and partition key."""

    starts: np.ndarray
    windows: np.ndarray
    ids: np.ndarray
    keys: np.ndarray

    def take(self, selection: np.ndarray) -> "_Fragments":
        return type(self)(*(column[selection] for column in self))


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    hot_anchor: int = 4096,
    block_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes`` substring that also occurs in a document with a smaller id.

    Returns the input rows and columns, with these columns added or replaced:

    * ``n_bytes``: the size of the original text in UTF-8 bytes.
    * ``removed_spans``: the maximal removed spans, as byte ``start`` and ``length``.
    * ``kept_bytes``: the exact bytes that remain.
    * ``text``: the remaining text as valid UTF-8, without partially removed characters. Nulls are preserved.

    Substrings are matched against the original input and never cross document boundaries. Rows with the
    same ``doc_id`` are not deduplicated against each other, and rows with a null id are excluded from matching.

    To avoid skew from common passages, windows whose anchor occurs more than ``hot_anchor`` times are
    first deduplicated within each block and then partitioned by a hash of their full content.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    blocks = Blocks.of(docs, block_bytes)
    key_space = blocks.short_keys

    def extract_anchor_keys(block_docs):
        fragments = _split_into_fragments(
            Texts.of(block_docs["text"]), block_docs["doc_id"], min_bytes, key_space
        )
        # Periodic text can share one anchor over a long run, so count that anchor once per window length.
        return np.repeat(fragments.keys, fragments.windows // min_bytes + 1)

    def partition_fragments(block_id, block_docs, count_responses):
        texts = Texts.of(block_docs["text"])
        fragments = _split_into_fragments(
            texts, block_docs["doc_id"], min_bytes, key_space
        )
        counts = lookup_key_counts(fragments.keys, count_responses)
        candidates = fragments.take((counts > 1) & (counts <= hot_anchor))
        distinct_hot, local_marks = _deduplicate_hot_windows(
            block_id,
            texts.data,
            fragments.take(counts > hot_anchor),
            min_bytes,
            key_space,
        )
        outgoing = _Fragments(*map(np.concatenate, zip(candidates, distinct_hot)))
        messages = _build_fragment_messages(
            block_id, texts.data, outgoing, min_bytes, key_space
        )
        return pa.concat_tables([messages, local_marks], promote_options="default")

    def mark_duplicates(messages):
        return _mark_repeats(messages, min_bytes)

    def remove_duplicates(_, block_docs, marks):
        return _remove_marked_passages(block_docs, marks, min_bytes)

    fragments_df = blocks.map_with(
        count_corpus_keys(blocks, extract_anchor_keys, key_space),
        partition_fragments,
        _FRAGMENT_SCHEMA,
    )
    marks_df = fragments_df.groupBy("key_range").applyInArrow(
        mark_duplicates, _MARK_SCHEMA
    )
    return blocks.rewritten(
        marks_df, remove_duplicates, StructType.fromDDL(_ADDED_COLUMNS_SCHEMA).fields
    )


def _split_into_fragments(
    texts: Texts, doc_ids: pa.ChunkedArray, window_size: int, key_space: KeySpace
) -> _Fragments:
    """Group consecutive windows that share an anchor into fragments, skipping documents with a null id."""
    ends = np.maximum(texts.offsets[1:] - window_size + 1, texts.offsets[:-1])
    n_windows = max(0, texts.offsets[-1] - window_size + 1)
    is_boundary = np.zeros(texts.offsets[-1] + 1, bool)
    is_boundary[texts.offsets] = is_boundary[ends] = True
    anchors = [np.empty(0, np.uint64)]
    previous_minimizer = np.uint64(0)
    for batch_start in range(0, n_windows, _HASH_BATCH_SIZE):
        batch_boundaries = is_boundary[
            batch_start : min(batch_start + _HASH_BATCH_SIZE, n_windows)
        ]
        minimizers = _compute_minimizers(
            texts.data[
                batch_start : batch_start + len(batch_boundaries) + window_size - 1
            ],
            window_size,
        )
        batch_boundaries[0] |= minimizers[0] != previous_minimizer
        batch_boundaries[1:] |= minimizers[1:] != minimizers[:-1]
        anchors.append(minimizers[np.flatnonzero(batch_boundaries)])
        previous_minimizer = minimizers[-1]
    starts = np.flatnonzero(is_boundary[:n_windows])
    doc_indices = texts.owners(starts)
    keys = key_space.keys(mix64(np.concatenate(anchors)))
    fragments = _Fragments(
        starts,
        np.diff(starts, append=n_windows),
        doc_ids.fill_null(0).to_numpy()[doc_indices],
        keys,
    )
    return fragments.take(
        (starts < ends[doc_indices]) & doc_ids.is_valid().to_numpy()[doc_indices]
    )


def _compute_minimizers(data: np.ndarray, window_size: int) -> np.ndarray:
    """Return the smallest k-gram hash in each window of ``data``, where k is about half the window size."""
    chunk_hashes = sliding_uint64_view(data) * GOLDEN_RATIO_64
    chunk_hashes ^= chunk_hashes >> 32
    gram_size = max(8, window_size // 16 * 8)
    hashes = chunk_hashes
    for offset in range(8, gram_size, 8):
        hashes = hashes[:-8] * GOLDEN_RATIO_64 + chunk_hashes[offset:]
    n_covered = 1
    n_grams = window_size - gram_size + 1
    while n_covered < n_grams:
        step = min(n_covered, n_grams - n_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered = n_covered + step
    return hashes


def _find_first_occurrences(
    data: np.ndarray, fragments: _Fragments, window_size: int
) -> np.ndarray:
    """For each window, in fragment order, return the index of an equal window with the smallest document id.

    Equal windows share the low bits of their key (their lane), so suffixes are sorted in batches of lanes.
    """
    window_offsets = lengths_to_offsets(fragments.windows)
    first_indices = np.empty(window_offsets[-1], np.int64)
    lanes = (fragments.keys % _LANES).astype(np.uint8)
    for batch in split_by_weight(
        np.bincount(lanes, fragments.windows).astype(np.int64), _SORT_BATCH_SIZE
    ):
        selected = np.flatnonzero((lanes >= batch.start) & (lanes < batch.stop))
        starts, window_counts, doc_ids, _ = fragments.take(selected)
        order, equals_previous = sort_suffixes(
            data, concat_ranges(starts, window_counts), window_size
        )
        sorted_ids = np.repeat(doc_ids, window_counts)[order]
        sorted_indices = concat_ranges(window_offsets[selected], window_counts)[order]
        run_starts = np.flatnonzero(~equals_previous)
        run_lengths = np.diff(run_starts, append=len(order))
        min_id_positions = np.flatnonzero(
            sorted_ids
            == np.repeat(np.minimum.reduceat(sorted_ids, run_starts), run_lengths)
        )
        first_indices[sorted_indices] = np.repeat(
            sorted_indices[
                min_id_positions[np.searchsorted(min_id_positions, run_starts)]
            ],
            run_lengths,
        )
    return first_indices


def _deduplicate_hot_windows(
    block_id: int,
    data: np.ndarray,
    hot_fragments: _Fragments,
    window_size: int,
    key_space: KeySpace,
) -> tuple[_Fragments, pa.Table]:
    """Return a block's distinct hot windows, and two rows of marks for the remaining copies.

    The first row marks copies in later documents as duplicates. The second links copies in the same
    document to their source window, so they are removed only if the source is.
    """
    starts = concat_ranges(hot_fragments.starts, hot_fragments.windows)
    doc_ids = np.repeat(hot_fragments.ids, hot_fragments.windows)
    first_indices = _find_first_occurrences(data, hot_fragments, window_size)
    is_first = first_indices == np.arange(len(first_indices))
    is_duplicate = doc_ids > doc_ids[first_indices]
    is_linked = ~is_first & ~is_duplicate
    distinct_starts = starts[is_first]
    keys = key_space.keys(
        hash_spans(data, distinct_starts, np.full(len(distinct_starts), window_size))
    )
    marked_starts = np.concatenate([starts[is_duplicate], starts[is_linked]])
    local_marks = {
        "block": [block_id] * 2,
        "key_range": [
            int(mix64(np.array([block_id], np.uint64))[0]) % key_space.n_ranges
        ]
        * 2,
        "starts": pack(
            marked_starts,
            np.array([0, is_duplicate.sum(), len(marked_starts)]),
            ascending=True,
        ),
        "sources": pack(
            starts[first_indices[is_linked]], np.array([0, 0, is_linked.sum()])
        ).take([None, 1]),
    }
    return _Fragments(
        distinct_starts, np.ones_like(distinct_starts), doc_ids[is_first], keys
    ), pa.table(local_marks)


def _build_fragment_messages(
    block_id: int,
    data: np.ndarray,
    fragments: _Fragments,
    window_size: int,
    key_space: KeySpace,
) -> pa.Table:
    fragments = fragments.take(
        np.lexsort((fragments.starts, key_space.range_of(fragments.keys)))
    )
    key_ranges = key_space.range_of(fragments.keys)
    sizes = fragments.windows + window_size - 1
    offsets = find_run_offsets(key_ranges)
    text_chunks = [
        data[concat_ranges(fragments.starts[batch], sizes[batch])]
        for batch in split_by_weight(sizes, _SORT_BATCH_SIZE)
    ]
    return pa.table(
        {
            "block": np.full(len(offsets) - 1, block_id),
            "key_range": key_ranges[offsets[:-1]],
            "starts": pack(fragments.starts, offsets, ascending=True),
            "windows": pack(fragments.windows, offsets),
            "ids": pack(fragments.ids, offsets, ascending=True),
            "lanes": pack(fragments.keys % _LANES, offsets),
            "text": compress_column(
                to_binary_array(
                    np.concatenate([data[:0], *text_chunks]),
                    lengths_to_offsets(sizes)[offsets],
                )
            ),
        }
    )


def _mark_repeats(messages: pa.Table, window_size: int) -> pa.Table:
    """Mark, for each block, the windows in this key range that also occur in a document with a smaller id."""
    local_marks = messages.filter(messages["text"].is_null()).select(
        ["block", "starts", "sources"]
    )
    fragment_rows = messages.filter(messages["text"].is_valid())
    data = Texts.of(decompress_column(fragment_rows["text"])).data
    (window_counts, offsets), doc_ids = (
        unpack(fragment_rows["windows"]),
        unpack(fragment_rows["ids"], ascending=True)[0],
    )
    fragments = _Fragments(
        lengths_to_offsets(window_counts + window_size - 1)[:-1],
        window_counts,
        doc_ids,
        unpack(fragment_rows["lanes"])[0],
    )
    window_doc_ids = np.repeat(doc_ids, window_counts)
    first_indices = _find_first_occurrences(data, fragments, window_size)
    duplicate_indices = np.flatnonzero(window_doc_ids > window_doc_ids[first_indices])
    starts = concat_ranges(
        unpack(fragment_rows["starts"], ascending=True)[0], window_counts
    )[duplicate_indices]
    message_offsets = np.searchsorted(
        duplicate_indices, lengths_to_offsets(window_counts)[offsets]
    )
    marks = pa.table(
        {
            "block": fragment_rows["block"],
            "starts": pack(starts, message_offsets, ascending=True),
        }
    )
    return pa.concat_tables(
        [local_marks, marks.filter(np.diff(message_offsets) > 0)],
        promote_options="default",
    )


def _remove_marked_passages(
    docs: pa.Table, marks: pa.Table, window_size: int
) -> pa.Table:
    texts = Texts.of(docs["text"])
    starts, ends = _find_spans_to_remove(texts, marks, window_size)
    spans = pa.record_batch(
        {"start": starts - texts.offsets[texts.owners(starts)], "length": ends - starts}
    )
    remaining_text = _remove_spans(
        texts, *_align_to_utf8_boundaries(texts, starts, ends)
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "text": pc.if_else(docs["text"].is_valid(), remaining_text, None),
            "rest": docs["rest"],
            "n_bytes": np.diff(texts.offsets),
            "removed_spans": pa.ListArray.from_arrays(
                np.searchsorted(starts, texts.offsets), spans.to_struct_array()
            ),
            "kept_bytes": _remove_spans(texts, starts, ends),
        }
    )


def _find_spans_to_remove(
    texts: Texts, marks: pa.Table, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge duplicate windows into maximal byte spans within each document, and return their starts and ends."""
    is_duplicate = np.zeros(texts.offsets[-1], bool)
    is_duplicate[
        unpack(marks.filter(marks["sources"].is_null())["starts"], ascending=True)[0]
    ] = True
    linked_marks = marks.filter(marks["sources"].is_valid())
    is_duplicate[unpack(linked_marks["starts"], ascending=True)[0]] = is_duplicate[
        unpack(linked_marks["sources"])[0]
    ]
    edges = np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
    starts = edges[::2]
    ends = edges[1::2] + window_size - 1
    merged_span_ids = np.cumsum(starts > np.roll(ends, 1))
    run_offsets = find_run_offsets(merged_span_ids, texts.owners(starts))
    return starts[run_offsets[:-1]], ends[run_offsets[1:] - 1]


def _align_to_utf8_boundaries(
    texts: Texts, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Widen spans until neither end falls on a UTF-8 continuation byte."""
    doc_indices = texts.owners(starts)
    for _ in range(3):
        starts = starts - (
            (texts.data[starts] >> 6 == 0b10) & (starts > texts.offsets[doc_indices])
        )
        ends = ends + (
            (texts.data[ends] >> 6 == 0b10) & (ends < texts.offsets[doc_indices + 1])
        )
    return starts, ends


def _remove_spans(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return the texts with the given spans removed. The spans must be in ascending order."""
    starts = np.maximum(starts, np.append(0, ends)[:-1])
    lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(texts.data)
    )
    keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
    removed_before = lengths_to_offsets(ends - starts)[
        np.searchsorted(starts, texts.offsets)
    ]
    return to_binary_array(texts.data[keep_mask], texts.offsets - removed_before)
