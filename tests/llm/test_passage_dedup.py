"""Tests for suffix sorting and passage deduplication against brute-force reference implementations."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotfolio.llm.passage_dedup import remove_repeated_passages
from lotfolio.llm.queries import repeated_passages
from lotfolio.llm.suffix_sort import sort_suffixes
from lotfolio.llm.texts import pad_bytes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_multiset,
    make_documents,
    apply_random_edits,
    random_text,
    with_clashing_columns,
)


def reference_passage_dedup(rows, min_bytes):
    """Yield the document ID, size in bytes, removed spans and remaining bytes for each row."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_id_by_passage = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - min_bytes + 1):
            min_doc_id_by_passage.setdefault(text[start : start + min_bytes], doc_id)
    for doc_id, text in texts:
        removed_mask = bytearray(len(text))
        for start in range(len(text) - min_bytes + 1):
            if (
                doc_id is not None
                and min_doc_id_by_passage[text[start : start + min_bytes]] < doc_id
            ):
                removed_mask[start : start + min_bytes] = b"\1" * min_bytes
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removed_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )
        yield doc_id, len(text), tuple((run[0], len(run)) for run in runs), kept_bytes


def make_overlapping_corpus():
    rng = random.Random(7)
    passages = [random_text(rng, rng.randint(5, 40)) for _ in range(12)]
    texts = [
        " ".join(
            rng.choice([*passages, random_text(rng, 9)])
            for _ in range(rng.randint(1, 5))
        )
        for _ in range(150)
    ]
    texts += [
        apply_random_edits(rng, rng.choice(texts), 2) for _ in range(30)
    ] + 2 * EDGE_CASE_TEXTS
    rows = list(zip(rng.sample(range(-(2**62), 2**62, 2**40), len(texts)), texts))
    return [
        *rows,
        *rows[:5],
        (None, texts[0]),
        (None, texts[0]),
        (rows[1][0], texts[2]),
    ]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.sampled_from([b"\0", b"\xff", b"a" * 9, b"ab" * 14]), max_size=60),
    st.integers(8, 60),
)
def test_deep_shallow_sort_orders_suffixes_and_finds_ties(parts, depth):
    text = b"".join(parts)
    starts = np.arange(max(0, len(text) - depth + 1))
    order, tied = sort_suffixes(pad_bytes(np.frombuffer(text, np.uint8)), starts, depth)
    prefixes = [text[start : start + depth] for start in order]
    assert sorted(order) == list(starts) and prefixes == sorted(prefixes)
    assert list(tied) == [
        index > 0 and prefix == prefixes[index - 1]
        for index, prefix in enumerate(prefixes)
    ]


@pytest.mark.parametrize(
    "length, hot_anchor, block_bytes",
    [(50, 4096, 1 << 22), (50, 6, 4000), (23, 1, 9000), (8, 40, 9000)],
)
def test_removed_bytes_match_reference(spark, length, hot_anchor, block_bytes):
    rows = make_overlapping_corpus()
    result = remove_repeated_passages(
        make_documents(spark, rows), length, hot_anchor, block_bytes
    ).collect()
    actual = [
        (
            row.doc_id,
            row.n_bytes,
            tuple(map(tuple, row.removed_spans)),
            bytes(row.kept_bytes),
        )
        for row in result
    ]
    assert Counter(actual) == Counter(reference_passage_dedup(rows, length))


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    rows = zip(
        *pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
        .to_pydict()
        .values()
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in reference_passage_dedup(rows, 50)
    ]
    assert row_multiset(repeated_passages(spark, sample_dir), "*") == Counter(expected)


def test_removes_whole_characters_and_preserves_other_columns(spark):
    # In UTF-8, "ä" and "Ф" share their second byte, and "é" and "è" share their first byte.
    docs = with_clashing_columns(
        make_documents(spark, [(1, "ä0123456789é"), (2, "<Ф0123456789è>"), (3, None)])
    )
    result = remove_repeated_passages(docs, min_bytes=10)
    assert row_multiset(
        result, "doc_id", "text", "n_bytes", "block", "`a.b ``c```"
    ) == Counter(
        (*row, "block", "a.b `c`")
        for row in [(1, "ä0123456789é", 14), (2, "<>", 16), (3, None, 0)]
    )
    assert result.filter("doc_id = 2").first().kept_bytes == b"<\xd0\xa8>"


def test_empty_table(spark):
    assert remove_repeated_passages(make_documents(spark, [])).count() == 0
