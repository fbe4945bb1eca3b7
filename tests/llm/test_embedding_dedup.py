"""Tests for spherical-cap filters and near-duplicate vector grouping against brute-force references."""

from collections import Counter
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest

from lotfolio.llm import linking
from lotfolio.llm.cap_filters import CapFilters, CentredFilters, Cone
from lotfolio.llm.embedding_dedup import find_near_duplicate_vectors
from lotfolio.llm.queries import embedding_duplicates
from tests.llm.corpus import (
    row_multiset,
    make_documents,
    reference_component_ids,
    with_clashing_columns,
)

SCHEMA = "vec_id long, embedding array<double>"


def normalise(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def vectors_at_cosine(rng, unit_vectors, cosine):
    """Return random unit vectors with exactly the given cosine similarity to the input vectors."""
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalise(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=-1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def reference_embedding_dedup(rows):
    ids = [vec_id for vec_id, _ in rows]
    unit_vectors = {}
    for i, (vec_id, vector) in enumerate(rows):
        values = np.array(vector or [], float)
        if vec_id is not None and np.isfinite(values).all() and values.any():
            unit_vectors[i] = normalise(values / np.abs(values).max())
    adjacency = [set() for _ in rows]
    for i, left in unit_vectors.items():
        adjacency[i] = {
            j
            for j, right in unit_vectors.items()
            if len(right) == len(left) and right @ left >= 0.95
        } - {i}
    component_ids = reference_component_ids(ids, adjacency)
    return Counter(
        zip(
            ids,
            map(len, adjacency),
            component_ids,
            (
                vec_id == component_id
                for vec_id, component_id in zip(ids, component_ids)
            ),
        )
    )


def test_list_decoding_finds_all_filters_above_threshold():
    filters = CapFilters.design(24, 1000, 0.9, 0.999, seed=1)
    unit_vectors = normalise(np.random.default_rng(0).standard_normal((20, 24)))
    scores = [
        vector.astype(np.float32) @ (filters.axes @ filters.words)
        for vector in unit_vectors
    ]
    expected_counts = [
        sum(
            (reduce(np.add.outer, codebook_scores) >= filters.level).sum()
            for codebook_scores in vector_scores
        )
        for vector_scores in scores
    ]
    filter_ids, offsets = filters.decode(unit_vectors)
    assert list(np.diff(offsets)) == expected_counts and sum(expected_counts) > 200
    assert all(
        len(set(filter_ids[start:end])) == end - start
        for start, end in pairwise(offsets)
    )


@pytest.mark.parametrize(
    "length, n_vectors", [(3, 100), (64, 10**4), (64, 10**10), (384, 10**7)]
)
def test_pairs_at_threshold_share_a_filter_and_random_pairs_rarely_do(
    length, n_vectors
):
    rng = np.random.default_rng(1)
    filters = CapFilters.design(length, n_vectors, 0.95, 0.9997, seed=0)
    unit_vectors = normalise(rng.standard_normal((3000, length)))
    filter_sets, neighbour_filter_sets = (
        [set(filter_ids[start:end]) for start, end in pairwise(offsets)]
        for filter_ids, offsets in map(
            filters.decode, (unit_vectors, vectors_at_cosine(rng, unit_vectors, 0.95))
        )
    )
    assert (
        np.mean(
            [
                bool(left & right)
                for left, right in zip(filter_sets, neighbour_filter_sets)
            ]
        )
        >= 0.999
    )
    assert np.mean([len(left) for left in filter_sets]) < max(120, 40 * n_vectors**0.1)
    if length > 3:
        assert (
            np.mean(
                [
                    bool(left & right)
                    for left, right in zip(filter_sets, neighbour_filter_sets[1:])
                ]
            )
            < 0.002
        )


@pytest.mark.parametrize("cell_members", [1024, 7])
def test_groups_match_brute_force(spark, cell_members):
    rng = np.random.default_rng(2)
    centres = normalise(rng.standard_normal((40, 32)))
    chain = [centres[1]]
    for _ in range(20):
        chain.append(vectors_at_cosine(rng, chain[-1], 0.96))
    cluster_specs = [
        (centres[0], 0.975),
        (centres[0], 0.99),
        (vectors_at_cosine(rng, centres[0], 0.96), 0.995),
    ]
    dense_clusters = np.vstack(
        [
            vectors_at_cosine(rng, np.tile(centre, (90, 1)), cosine)
            for centre, cosine in cluster_specs
        ]
    )
    vectors = np.vstack(
        [
            centres,
            1e200 * centres[:5],
            vectors_at_cosine(rng, centres, 0.949),
            *chain,
            dense_clusters,
        ]
    ).tolist()
    edge_cases = [
        None,
        [],
        [0.0] * 32,
        [None] + [1.0] * 31,
        [float("nan")] * 32,
        [float("inf")] * 32,
        [1.0, 2.0],
        [2.0, 4.1],
    ]
    rows = list(zip(rng.permutation(1000).tolist(), vectors + 2 * edge_cases))
    rows += [rows[3], (None, vectors[0])]
    result = find_near_duplicate_vectors(
        with_clashing_columns(make_documents(spark, rows, SCHEMA)),
        cell_members=cell_members,
    )
    assert row_multiset(
        result, "vec_id", "n_links", "component_id", "kept"
    ) == reference_embedding_dedup(rows)


def test_large_near_duplicate_group_is_linked_with_few_comparisons(spark, monkeypatch):
    def count_tiles(tiles, *args):
        tile_counts.append(tiles.distinct().count())
        return original_verified(tiles, *args)

    tile_counts = []
    original_verified = linking._verified
    monkeypatch.setattr(linking, "_verified", count_tiles)
    embedding_expr = "transform(sequence(1, 32), axis -> sin(axis) + hash(id, axis) / 3e10) AS embedding"
    result = find_near_duplicate_vectors(
        spark.range(6400).selectExpr("id AS vec_id", embedding_expr), cell_members=64
    )
    assert row_multiset(result, "n_links", "component_id") == Counter({(6399, 0): 6400})
    assert tile_counts[0] < 0.05 * (6400 / 64) ** 2


def random_anisotropic_vectors(rng, n_vectors):
    """Generate unit vectors with a mean pairwise cosine similarity of 0.7, as seen in many real embeddings."""
    return normalise(
        np.sqrt(0.7) * np.eye(64)[0]
        + np.sqrt(0.3 / 64) * rng.standard_normal((n_vectors, 64))
    )


@pytest.mark.parametrize("n_vectors", [4000, 32_000])
def test_anisotropic_vectors_yield_few_candidates_with_high_recall(n_vectors):
    rng = np.random.default_rng(3)
    unit_vectors = random_anisotropic_vectors(rng, 2000)
    filters = CentredFilters.design(
        Cone.around(unit_vectors, 0.95), 64, n_vectors, 0.95, 0.9997, seed=0
    )
    (filter_ids, offsets), (neighbour_filter_ids, neighbour_offsets) = filters.decode(
        unit_vectors
    ), filters.decode(vectors_at_cosine(rng, unit_vectors, 0.95))
    pairs = zip(
        np.split(filter_ids, offsets[1:-1]),
        np.split(neighbour_filter_ids, neighbour_offsets[1:-1]),
    )
    assert np.mean([np.isin(left, right).any() for left, right in pairs]) >= 0.995
    bucket_sizes = np.unique(filter_ids, return_counts=True)[1]
    assert (bucket_sizes * (bucket_sizes - 1)).sum() / len(
        unit_vectors
    ) ** 2 * n_vectors < 30


def test_anisotropic_groups_match_brute_force_including_near_cone_axis(spark):
    rng = np.random.default_rng(4)
    unit_vectors = np.vstack(
        [
            random_anisotropic_vectors(rng, 700),
            vectors_at_cosine(rng, np.tile(np.eye(64)[0], (5, 1)), 0.98),
        ]
    )
    rows = list(
        enumerate(
            np.vstack(
                [unit_vectors, vectors_at_cosine(rng, unit_vectors[:80], 0.951)]
            ).tolist()
        )
    )
    assert row_multiset(
        find_near_duplicate_vectors(make_documents(spark, rows, SCHEMA)), "*"
    ) == reference_embedding_dedup(rows)


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    table = pq.read_table(
        f"{sample_dir}/embeddings.parquet", columns=["vec_id", "embedding"]
    )
    assert row_multiset(
        embedding_duplicates(spark, sample_dir), "*"
    ) == reference_embedding_dedup(list(zip(*table.to_pydict().values())))


def test_empty_table(spark):
    assert (
        find_near_duplicate_vectors(make_documents(spark, [], SCHEMA)).collect() == []
    )
