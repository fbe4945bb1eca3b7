"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import hashlib
import heapq
import random
import sys
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from lotfolio.llm.byte_bpe import (
    SPLIT_PATTERN,
    RankQueue,
    decode,
    encode,
    merge_bytes,
    read_ranks,
)
from lotfolio.llm.frames import resolve_tokenizer_path
from lotfolio.llm.queries import byte_bpe_round_trip
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_multiset,
    make_documents,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@given(
    st.lists(
        st.none()
        | st.tuples(
            st.sampled_from([0, 1, 63, 64, 4095, 4096, 299_999]), st.integers(0, 9)
        )
    )
)
def test_rank_queue_matches_heapq(operations):
    queue, heap = RankQueue(300_000), []
    for entry in operations + [None] * len(operations):
        if entry:
            queue.push(*entry)
            heapq.heappush(heap, entry)
        elif heap:
            assert queue.pop() == heapq.heappop(heap)
    assert not queue.buckets


@settings(deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", min_size=1, max_size=60),
)
def test_merge_bytes_matches_tiktoken_for_any_rank_order(tokens, word):
    ranks = {
        token: rank
        for rank, token in enumerate(
            [bytes([n]) for n in range(256)] + list(map(str.encode, tokens))
        )
    }
    assert merge_bytes(
        word.encode(), ranks, RankQueue(len(ranks))
    ) == make_tiktoken_encoding(ranks).encode_ordinary(word)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, name):
    ranks = read_ranks(resolve_tokenizer_path(name))
    rng = random.Random(4)
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "'s",
        "'",
        "ll",
        "a",
        "é",
        "7",
        "!",
        "\x1c",
        "\x85",
        "\xa0",
        " ",
        "　",
        "€",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(3000)
    ]
    texts.append("".join(rng.choices("etaoinshr", k=100_000)))
    encoding = make_tiktoken_encoding(ranks)
    result = decode(
        encode(
            with_clashing_columns(
                make_documents(spark, [(None, text) for text in texts])
            ),
            ranks,
        ),
        ranks,
    )
    expected = [(text, encoding.encode_ordinary(text or "")) for text in texts]
    assert row_multiset(
        result, "text", "n_tokens", "ids", "decoded", "measures"
    ) == Counter(
        (text, len(ids), pack_token_ids(ids), (text or "").encode(), "measures")
        for text, ids in expected
    )


def test_pretokenization_matches_tiktoken_for_all_assigned_characters(spark):
    # Every byte merges with a preceding "a" or "1", so the token IDs show whether both fall in the same regex match.
    tokens = [
        prefix + bytes([byte]) for prefix in (b"", b"a", b"1") for byte in range(256)
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    assigned_chars = regex.findall(
        r"[^\p{Cn}\p{Co}\p{Cs}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    texts = [
        "".join(f" a{char} 1{char}" for char in assigned_chars[offset::50])
        for offset in range(50)
    ]
    result = (
        encode(make_documents(spark, enumerate(texts)), ranks)
        .select("doc_id", "ids")
        .collect()
    )
    encoding = make_tiktoken_encoding(ranks)
    assert len(result) == len(texts)
    assert [
        doc_id
        for doc_id, ids in result
        if ids != pack_token_ids(encoding.encode_ordinary(texts[doc_id]))
    ] == []


def test_query_matches_tiktoken_on_sample_data(spark, sample_dir, ranks):
    expected = []
    encoding = make_tiktoken_encoding(ranks)
    for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        ids = encoding.encode_ordinary(row["text"])
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (pack_token_ids(ids), row["text"].encode())
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert row_multiset(byte_bpe_round_trip(spark, sample_dir), "*") == Counter(
        expected
    )


def test_invalid_utf8_round_trips(spark, ranks):
    # The input is deliberately invalid UTF-8.
    docs = spark.sql("SELECT string(X'61FF20C3') AS text")
    assert (
        decode(encode(docs, ranks), ranks).select("decoded").first().decoded
        == b"a\xff \xc3"
    )


def test_decode_rejects_unknown_token_ids(spark, ranks):
    with pytest.raises(PythonException, match="do not belong"):
        decode(
            make_documents(spark, [(pack_token_ids([5, 60_000]),)], "ids binary"), ranks
        ).collect()


def test_empty_table(spark, ranks):
    assert decode(encode(make_documents(spark, []), ranks), ranks).collect() == []
