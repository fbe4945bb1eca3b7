"""Tests for the coordinate index and hard-negative mining against brute-force pairwise scoring."""

import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from lotfolio.llm.coordinate_index import CoordinateIndex, Focus, NormBucket
from lotfolio.llm.hard_negatives import mine_hard_negatives
from tests.llm.corpus import (
    INVALID_VECTORS,
    row_multiset,
    make_documents,
    with_clashing_columns,
)

SCHEMA = "vec_id long, embedding array<double>, label int"


def reference_triples(rows, every):
    valid_rows = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(
            x is not None and abs(x) < 1e7 for x in vector
        ):
            row = label, [math.floor(256 * x) for x in vector]
            valid_rows[vec_id] = min(row, valid_rows.get(vec_id, row))
    for anchor_id, (anchor_label, anchor) in valid_rows.items():
        if anchor_id % every:
            continue
        candidates = (
            (vec_id, *row)
            for vec_id, row in valid_rows.items()
            if vec_id != anchor_id and len(row[1]) == len(anchor)
        )
        ranked = sorted(
            (-math.sumprod(anchor, vector), vec_id, label == anchor_label)
            for vec_id, label, vector in candidates
        )
        for positive_id, positive_score in [
            (vec_id, -negated_score)
            for negated_score, vec_id, same_label in ranked
            if same_label
        ][:5]:
            hard_negatives = [
                (n, -negated_score)
                for negated_score, n, same_label in ranked
                if not same_label
                and 50 * positive_score <= -100 * negated_score <= 95 * positive_score
            ]
            for rank, (negative_id, score) in enumerate(hard_negatives[:3], start=1):
                yield anchor_id, positive_id, rank, negative_id, positive_score, score


@settings(deadline=None, max_examples=200)
@given(st.integers(0, 10**6), st.integers(0, 8), st.sampled_from([1, 4, 200, 10**7]))
def test_index_returns_top_k_rows_per_score_band(seed, dimensions, scale):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-scale, scale + 1, (300, dimensions)) * rng.integers(
        0, 6, (300, 1)
    )
    ids = rng.permutation(300)
    tags = rng.integers(0, 3, 300)
    anchor = vectors[0]
    scores = vectors @ anchor
    lower_bounds, upper_bounds = np.sort(
        rng.choice(scores, (2, rng.integers(1, 4))), axis=0
    )
    expected = [
        (band, vec_id, -negated_score)
        for band, (low, high) in enumerate(zip(lower_bounds, upper_bounds))
        for negated_score, vec_id in sorted(
            (-s, n) for s, n, tag in zip(scores, ids, tags) if tag and low <= s <= high
        )[:3]
    ]
    assert (
        list(
            zip(
                *CoordinateIndex(ids, vectors, tags).search(
                    anchor, 0, lower_bounds, upper_bounds, 3
                )
            )
        )
        == expected
    )


def test_coordinate_ranges_prune_most_candidates_at_high_cosine_threshold():
    directions = np.random.default_rng(0).normal(size=(2000, 8))
    vectors = np.floor(
        1000 * directions / np.linalg.norm(directions, axis=1, keepdims=True)
    ).astype(np.int64)
    bucket = NormBucket(np.arange(2000), vectors, np.linalg.norm(vectors, axis=1))
    for anchor in vectors[:20]:
        candidates = bucket.candidates(Focus.of(anchor), 930_000)
        assert (
            set(np.flatnonzero(vectors @ anchor >= 930_000)) <= set(candidates)
            and len(candidates) < 100
        )


def test_search_skips_low_norm_buckets(monkeypatch):
    rng = np.random.default_rng(0)
    bucket_scans = []
    original_candidates = NormBucket.candidates
    vectors = (rng.normal(size=(5000, 8)) * rng.lognormal(6, 1, (5000, 1))).astype(
        np.int64
    )
    index = CoordinateIndex(np.arange(5000), vectors, np.arange(5000))
    monkeypatch.setattr(
        NormBucket,
        "candidates",
        lambda *args: bucket_scans.append(1) or original_candidates(*args),
    )
    index.search(vectors[0], 0, np.array([-(10**18)]), np.array([10**18]), 5)
    assert len(bucket_scans) < len(index.buckets) / 5


def test_triples_match_brute_force_on_sample_data(spark, sample_dir):
    path = f"{sample_dir}/embeddings.parquet"
    triples = mine_hard_negatives(spark.read.parquet(path), col("vec_id") % 10 == 0)
    expected = Counter(
        reference_triples(zip(*pq.read_table(path).to_pydict().values()), every=10)
    )
    assert (
        row_multiset(triples, *triples.columns) == expected
        and len(expected) == 50 * 5 * 3
    )
    assert dict(triples.dtypes) == dict.fromkeys(triples.columns, "bigint") | {
        "rank": "int"
    }


@pytest.mark.parametrize("session, block_rows", [("spark", 1000), ("strained", 25)])
def test_handles_edge_cases_ties_and_label_skew(request, session, block_rows):
    rng = np.random.default_rng(1)
    vectors = (rng.integers(-2, 3, (120, 4)) / 4).tolist() + [
        [0.5, 0.25, 0.0, 0.25]
    ] * 60
    vectors += [
        *INVALID_VECTORS,
        [0.0] * 4,
        [1e300] * 4,
        [2e6, 0.0, 0.0, 0.0],
        [1.5e6, 0.0, 0.0, 0.0],
    ] * 3
    vectors += [[]] * 6 + rng.random((9, 3)).tolist() + rng.random((9, 3000)).tolist()
    rows = [
        (n - 8, vector, None if n % 31 == 0 else max(n % 5 - 2, 0))
        for n, vector in enumerate(vectors)
    ]
    rows += [
        rows[2],
        (4, vectors[9], 1),
        (None, vectors[1], 0),
        (900, [1.0] * 4, 7),
        (901, [-1.0] * 4, 7),
    ]
    vectors_df = with_clashing_columns(
        make_documents(request.getfixturevalue(session), rows, SCHEMA)
    )
    triples = mine_hard_negatives(
        vectors_df, col("vec_id") % 2 == 0, block_rows=block_rows
    )
    assert row_multiset(triples, *triples.columns) == Counter(
        reference_triples(rows, every=2)
    )


def test_empty_table_returns_no_triples(spark):
    assert (
        mine_hard_negatives(make_documents(spark, [], SCHEMA), lit(True)).collect()
        == []
    )
