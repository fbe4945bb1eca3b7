"""Cache token ids so that each distinct word is tokenized once rather than at every occurrence."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotfolio.llm.arrays import to_binary_array, from_binary_array
from lotfolio.llm.texts import Spans

ID_TYPE = "<u4"
_CACHE_BYTES = 64 << 20

WordEncoder = Callable[[pa.Array], pa.Array]
"""Maps a binary array of distinct words to a binary array of their token ids."""


def make_cached_encoder(encode: WordEncoder, cache: dict) -> WordEncoder:
    """Wrap ``encode`` so that it only runs on words missing from ``cache``. The cache is cleared when full.

    A Python worker loads a broadcast value once, so a cache inside one is shared by all of that worker's tasks.
    """

    def encode_with_cache(words: pa.Array) -> pa.Array:
        if not cache or cache["words"].nbytes + cache["ids"].nbytes > _CACHE_BYTES:
            cache.update(words=pa.array([], pa.binary()), ids=pa.array([], pa.binary()))
        word_indices = pc.index_in(cache["words"], words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        if len(uncached_words := words.filter(cache_indices < 0)):
            cache_indices[cache_indices < 0] = len(word_indices) + np.arange(
                len(uncached_words)
            )
            ids = pa.concat_arrays([cache["ids"], encode(uncached_words)])
            cache.update(
                words=pa.concat_arrays([cache["words"], uncached_words]), ids=ids
            )
            pa.default_memory_pool().release_unused()
        return cache["ids"].take(cache_indices)

    return encode_with_cache


def encode_spans(spans: Spans, encode: WordEncoder) -> tuple[np.ndarray, np.ndarray]:
    """Return the token ids of all spans in order, and the per-text offsets."""
    words, word_indices = spans.distinct()
    ids, offsets = from_binary_array(encode(words).take(word_indices), ID_TYPE)
    return ids, offsets[spans.offsets]


def encode_each(words: pa.Array, encode: Callable[[bytes], Iterable[int]]) -> pa.Array:
    """Encode each value of a binary array and return the packed token ids as a binary array."""
    ids, offsets = [], [0]
    for word in words.to_numpy(zero_copy_only=False):
        ids += encode(word)
        offsets.append(len(ids))
    return to_binary_array(np.array(ids, ID_TYPE), np.array(offsets))
