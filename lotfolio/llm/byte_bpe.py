"""Byte-level BPE encoding and decoding, with merges ordered by a hierarchical-bitmap priority queue."""

import base64
import sys
from collections.abc import Callable, Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from lotfolio.llm.arrays import to_binary_array, from_binary_array
from lotfolio.llm.frames import TextMetricsFn, with_text_metrics
from lotfolio.llm.texts import Spans, Texts
from lotfolio.llm.word_cache import (
    ID_TYPE,
    make_cached_encoder,
    encode_each,
    encode_spans,
)

# The GPT-2 pre-tokenization pattern.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# UTF-8 lead bytes of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_UTF8_ERROR_HANDLER = "surrogateescape"


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file into a token-to-rank mapping. Ranks also serve as token IDs."""
    entries = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def encode(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Tokenize documents, adding ``n_tokens`` and ``ids`` (little-endian uint32 values packed as binary).

    Each match of ``SPLIT_PATTERN`` is encoded independently, with no special tokens. Runtime is roughly linear
    in the match length. Null or empty text produces no IDs. No shuffle is required.
    """
    return with_text_metrics(
        docs,
        _make_encoder_factory(docs.sparkSession, ranks),
        "n_tokens long, ids binary",
    )


def decode(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column. Null ``ids`` give empty bytes; unknown IDs raise an error."""
    return with_text_metrics(
        encoded,
        _make_decoder_factory(encoded.sparkSession, ranks),
        "decoded binary",
        source="ids",
    )


def encode_and_decode(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Run ``encode`` and ``decode`` in a single pass, using one Python worker per task instead of two."""
    encoder_factory = _make_encoder_factory(docs.sparkSession, ranks)
    decoder_factory = _make_decoder_factory(docs.sparkSession, ranks)

    def make_round_trip() -> TextMetricsFn:
        encode_batch = encoder_factory()
        decode_batch = decoder_factory()

        def round_trip(texts: Texts) -> dict:
            encoded = encode_batch(texts)
            return encoded | decode_batch(Texts.of(encoded["ids"]))

        return round_trip

    return with_text_metrics(
        docs, make_round_trip, "n_tokens long, ids binary, decoded binary"
    )


def _make_encoder_factory(
    spark: SparkSession, ranks: Mapping[bytes, int]
) -> Callable[[], TextMetricsFn]:
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("A byte-level vocabulary must hold all 256 bytes")
    broadcast_state = spark.sparkContext.broadcast(
        (dict(ranks), _find_newer_unicode_characters(), {}, {})
    )

    def make_encoder() -> TextMetricsFn:
        vocab, newer_chars, chunk_cache, piece_cache = broadcast_state.value
        queue = RankQueue(max(vocab.values()) + 1)
        split = _make_splitter(newer_chars)
        encode_pieces = make_cached_encoder(
            partial(encode_each, encode=lambda piece: merge_bytes(piece, vocab, queue)),
            piece_cache,
        )

        def encode_chunks(chunks: pa.Array) -> pa.Array:
            pieces, chunk_offsets = [], [0]
            for chunk in chunks.to_numpy(zero_copy_only=False):
                pieces += [
                    piece.encode(errors=_UTF8_ERROR_HANDLER)
                    for piece in split(chunk.decode(errors=_UTF8_ERROR_HANDLER))
                ]
                chunk_offsets.append(len(pieces))
            piece_array = pa.array(pieces, pa.binary()).dictionary_encode()
            ids, offsets = from_binary_array(
                encode_pieces(piece_array.dictionary).take(piece_array.indices), ID_TYPE
            )
            return to_binary_array(ids, offsets[chunk_offsets])

        def encode_batch(texts: Texts) -> dict:
            ids, offsets = encode_spans(
                _split_into_chunks(texts),
                make_cached_encoder(encode_chunks, chunk_cache),
            )
            return {"n_tokens": np.diff(offsets), "ids": to_binary_array(ids, offsets)}

        return encode_batch

    return make_encoder


def _make_decoder_factory(
    spark: SparkSession, ranks: Mapping[bytes, int]
) -> Callable[[], TextMetricsFn]:
    id_to_token = {rank: token for token, rank in ranks.items()}
    broadcast_vocab = spark.sparkContext.broadcast(
        pa.array(map(id_to_token.get, range(max(id_to_token) + 2)), pa.binary())
    )

    def decode_batch(packed: Texts) -> dict:
        ids = packed.data[: packed.offsets[-1]].view(ID_TYPE)
        tokens = broadcast_vocab.value.take(
            np.minimum(ids, len(broadcast_vocab.value) - 1)
        )
        if tokens.null_count or (packed.offsets % ids.itemsize).any():
            raise ValueError("The ids do not belong to this vocabulary")
        data, offsets = from_binary_array(tokens)
        return {
            "decoded": to_binary_array(data, offsets[packed.offsets // ids.itemsize])
        }

    return lambda: decode_batch


class RankQueue:
    """A bucket priority queue of positions by rank, with a 64-ary hierarchical bitmap of the non-empty buckets."""

    def __init__(self, n_ranks: int):
        self._upwards: list[list[int]] = []
        while not self._upwards or n_ranks > 1:
            n_ranks = (n_ranks + 63) // 64
            self._upwards.append([0] * n_ranks)
        self._downwards = self._upwards[::-1]
        self._unsorted: set[int] = set()
        self.buckets: dict[int, list[int]] = {}

    def push(self, rank: int, position: int) -> None:
        """Add ``position`` to the bucket for ``rank``."""
        if rank in self.buckets:
            self.buckets[rank].append(position)
            self._unsorted.add(rank)
            return
        self.buckets[rank] = [position]
        for level in self._upwards:
            word = level[rank >> 6]
            level[rank >> 6] = word | 1 << (rank & 63)
            if word:
                break
            rank >>= 6

    def pop(self) -> tuple[int, int]:
        """Pop the leftmost ``(rank, position)`` entry of the lowest rank, using one find-first-set per level."""
        rank = 0
        for level in self._downwards:
            word = level[rank]
            rank = rank << 6 | (word & -word).bit_length() - 1
        bucket = self.buckets[rank]
        if len(bucket) == 1:
            del self.buckets[rank]
            word_index = rank
            for level in self._upwards:
                word_index >>= 6
                level[word_index] = word = level[word_index] & level[word_index] - 1
                if word:
                    break
        elif rank in self._unsorted:
            self._unsorted.remove(rank)
            bucket.sort(reverse=True)
        return rank, bucket.pop()


def merge_bytes(
    piece: bytes, ranks: Mapping[bytes, int], queue: RankQueue
) -> list[int]:
    """Encode a piece as token IDs by merging the lowest-ranked adjacent pair, leftmost first, until none can merge.

    Tokens form a doubly linked list indexed by start byte. Queue entries invalidated by a merge are deleted
    lazily, by skipping them when popped. The queue must be empty on entry and is empty on return.
    """
    get_rank, size = ranks.get, len(piece)
    if piece in ranks:
        return [ranks[piece]]
    next_starts = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    pair_ranks = [get_rank(piece[start : start + 2]) for start in range(size - 1)] + [
        None
    ]
    for start, rank in enumerate(pair_ranks):
        if rank is not None:
            queue.push(rank, start)
    while queue.buckets:
        rank, start = queue.pop()
        if pair_ranks[start] != rank:
            continue
        pair_ranks[next_starts[start]] = None
        next_starts[start] = end = next_starts[next_starts[start]]
        prev_starts[end] = start
        pair_ranks[start] = rank = (
            get_rank(piece[start : next_starts[end]]) if end < size else None
        )
        if rank is not None:
            queue.push(rank, start)
        if (prev_start := prev_starts[start]) >= 0:
            pair_ranks[prev_start] = rank = get_rank(piece[prev_start:end])
            if rank is not None:
                queue.push(rank, prev_start)
    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_starts[start]]])
        start = next_starts[start]
    return ids


def _find_newer_unicode_characters() -> frozenset[str]:
    """Return letters and numbers recognized by ``regex`` but not by Arrow, whose Unicode version matches tiktoken's."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    alnum_chars = pa.array(regex.findall(r"[\p{L}\p{N}]", all_chars))
    return frozenset(
        alnum_chars.filter(pc.invert(pc.utf8_is_alnum(alnum_chars))).to_pylist()
    )


def _make_splitter(unassigned_chars: frozenset[str]) -> Callable[[str], list[str]]:
    """Build a pre-tokenizer that returns the matches of ``SPLIT_PATTERN``, treating ``unassigned_chars`` as symbols."""
    pattern, translation_table = regex.compile(SPLIT_PATTERN), dict.fromkeys(
        map(ord, unassigned_chars), "#"
    )

    def split(text: str) -> list[str]:
        if text.isascii() or unassigned_chars.isdisjoint(text):
            return pattern.findall(text)
        return [
            text[match.start() : match.end()]
            for match in pattern.finditer(text.translate(translation_table))
        ]

    return split


def _split_into_chunks(texts: Texts) -> Spans:
    """Split texts before each space guaranteed to precede non-whitespace. No pattern match crosses these boundaries."""
    space_positions = np.flatnonzero(texts.data == 0x20)
    next_bytes = texts.data[space_positions + 1]
    is_boundary = np.zeros(texts.offsets[-1] + 1, bool)
    is_boundary[
        space_positions[
            (next_bytes > 0x20) & ~np.isin(next_bytes, _MULTIBYTE_SPACE_LEAD_BYTES)
        ]
    ] = True
    is_boundary[texts.offsets[1:] - 1] = False
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Spans(
        texts.data,
        boundaries[:-1],
        np.diff(boundaries),
        np.searchsorted(boundaries, texts.offsets),
    )
