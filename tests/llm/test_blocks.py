"""Tests for word splitting, hashing, integer packing, and corpus-wide counts under skew and task failures."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from lotfolio.llm.arrays import lengths_to_offsets
from lotfolio.llm.blocks import (
    Blocks,
    count_corpus_keys,
    lookup_key_counts,
    pack,
    unpack,
)
from lotfolio.llm.texts import Texts
from tests.llm.corpus import row_multiset, split_words


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab\0é \t\n", max_size=40), min_size=1))
def test_words_respect_text_boundaries_and_hash_by_content(texts):
    words = Texts.of(pa.array(texts, pa.string())).words()
    vocabulary, indices = words.distinct()
    assert list(np.diff(words.offsets)) == [len(split_words(text)) for text in texts]
    assert vocabulary.take(indices).to_pylist() == [
        word.encode() for text in texts for word in split_words(text)
    ]
    assert (
        len(set(zip(indices, words.hashes())))
        == len(set(words.hashes()))
        == len(vocabulary)
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 50)), st.booleans())
def test_pack_round_trips_short_and_long_arrays(lengths, ascending):
    offsets = lengths_to_offsets(np.array(lengths, np.int64))
    values = np.random.default_rng(0).integers(-(2**63), 2**63, offsets[-1])
    unpacked = unpack(pa.chunked_array([pack(values, offsets, ascending)]), ascending)
    assert list(map(list, unpacked)) == [list(values), list(offsets)]


def test_short_arrays_of_small_counts_pack_to_about_one_byte_per_value():
    packed = pack(np.arange(100), np.arange(0, 101, 10))
    assert [len(payload) for payload in packed.to_pylist()] == [12] * 10


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 300), st.integers(0, 63))), st.booleans())
def test_unpack_handles_mixed_integer_widths(array_specs, ascending):
    rng = np.random.default_rng(0)
    arrays = [rng.integers(0, 1 << bits, length) for length, bits in array_specs]
    column = pa.chunked_array(
        [
            pack(values, lengths_to_offsets([len(values)]), ascending)
            for values in arrays
        ],
        pa.binary(),
    )
    values, offsets = unpack(column, ascending)
    assert [list(values[start:end]) for start, end in pairwise(offsets)] == list(
        map(list, arrays)
    )


def test_counts_hot_key_in_bounded_blocks_despite_task_failures(spark):
    def hash_words(docs):
        return Texts.of(docs["text"]).words().hashes()

    def flaky_hash_words(docs):
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError
        return hash_words(docs)

    def lookup_word_counts(_, docs, block_counts):
        return pa.table(
            {
                "count": lookup_key_counts(hash_words(docs), block_counts),
                "rows": np.full(len(docs), len(docs)),
            }
        )

    docs = spark.range(0, 9000, numPartitions=2).selectExpr(
        "7 AS doc_id", "if(id % 3 = 0, 'hot', hex(id)) AS text"
    )
    blocks = Blocks.of(docs, block_bytes=3000)
    key_counts = count_corpus_keys(blocks, flaky_hash_words, blocks.whole_keys)
    word_counts = blocks.map_with(
        key_counts, lookup_word_counts, "count long, rows long"
    ).filter("rows < 1200")
    assert row_multiset(word_counts, "count") == Counter({(1,): 6000, (3000,): 3000})
