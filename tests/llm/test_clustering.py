"""Tests for k-means and its pruned nearest-centroid search against brute-force references."""

import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotfolio.llm.clustering import Codebook, cluster_vectors
from lotfolio.llm.queries import embedding_clusters
from tests.llm.corpus import (
    INVALID_VECTORS,
    row_multiset,
    make_documents,
    with_clashing_columns,
)

SCHEMA = "vec_id long, embedding array<double>"


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def find_nearest_centroids(vectors, centroids):
    distances = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def reference_k_means(rows, dimensions, n_clusters, seed):
    valid_rows = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector in rows
        if vector
        and len(vector) == dimensions
        and all(x is not None and abs(x) < 1e7 for x in vector)
    ]
    initial_rows = sorted(
        valid_rows,
        key=lambda row: (row[0] is None, sha256_hex(f"{seed}:{row[0]}"), row[1]),
    )[:n_clusters]
    vectors, centroids = (
        np.array([vector for _, vector in subset])
        for subset in (valid_rows, initial_rows)
    )
    for _ in range(5):
        assignments, _ = find_nearest_centroids(vectors, centroids)
        for cluster in set(assignments):
            centroids[cluster] = (
                vectors[assignments == cluster].sum(axis=0)
                // (assignments == cluster).sum()
            )
    return (
        [vec_id for vec_id, _ in valid_rows],
        *find_nearest_centroids(vectors, centroids),
        centroids,
    )


@settings(deadline=None, max_examples=200)
@given(
    st.integers(0, 10**6),
    st.integers(1, 9),
    st.integers(1, 30),
    st.sampled_from([1, 3, 300, 10**8]),
)
def test_pruned_search_matches_brute_force_including_ties(
    seed, dimensions, n_centroids, scale
):
    rng = np.random.default_rng(seed)
    vectors, centroids = (
        rng.integers(-scale, scale + 1, (size, dimensions))
        for size in (60, n_centroids)
    )
    offset = rng.choice([0, 10**8])
    result = Codebook(centroids + offset).nearest(vectors + offset)
    assert np.array_equal(result[:2], find_nearest_centroids(vectors, centroids))


def test_mean_and_deviation_bounds_each_prune_most_distance_computations():
    rng = np.random.default_rng(0)
    magnitudes = rng.integers(0, 5000, (3000, 1))
    for direction in (np.ones(16, int), np.tile([1, -1], 8)):
        vectors = magnitudes * direction + rng.integers(-9, 10, (3000, 16))
        assert Codebook(vectors[:200]).nearest(vectors).computed < 0.06 * 200 * len(
            vectors
        )


def test_query_matches_reference_k_means_on_sample_data(spark, sample_dir):
    rows = zip(
        *pq.read_table(
            f"{sample_dir}/embeddings.parquet", columns=["vec_id", "embedding"]
        )
        .to_pydict()
        .values()
    )
    ids, assignments, distances, centroids = reference_k_means(rows, 64, 40, seed=2)
    digests = [sha256_hex(",".join(map(str, centroid))) for centroid in centroids]
    expected = Counter(
        (
            vec_id,
            cluster,
            distance,
            distances[assignments == cluster].sum(),
            distances.sum(),
            digests[cluster],
        )
        for vec_id, cluster, distance in zip(ids, assignments, distances)
    )
    result = embedding_clusters(spark, sample_dir)
    assert row_multiset(result, *result.columns) == expected
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]


@pytest.mark.parametrize("count", [7, 500])
def test_handles_edge_cases_and_heavily_duplicated_vector(spark, count):
    vectors = (
        np.random.default_rng(1).normal(size=(60, 4)).tolist()
        + [[0.5, -0.001, 0.0, 2.0]] * 40
    )
    vectors += [
        *INVALID_VECTORS,
        [],
        [0.0] * 4,
        [1.0] * 3,
        [1.0] * 5000,
        [1e300, 0.0, 0.0, 0.0],
        [-3e6, 0.0, 0.0, 0.0],
    ]
    rows = [*enumerate(vectors), (3, vectors[3]), (3, vectors[4]), (None, vectors[5])]
    members, clusters = cluster_vectors(
        with_clashing_columns(make_documents(spark, rows, SCHEMA)), 4, count
    )
    ids, assignments, distances, centroids = reference_k_means(rows, 4, count, seed=0)
    assert row_multiset(members, "vec_id", "cluster", "distance") == Counter(
        zip(ids, assignments, distances)
    )
    assert sorted(clusters.collect()) == [
        (
            cluster,
            centroid,
            (assignments == cluster).sum(),
            distances[assignments == cluster].sum(),
        )
        for cluster, centroid in enumerate(centroids.tolist())
    ]


def test_empty_table_returns_no_clusters(spark, tmp_path):
    make_documents(spark, [], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert embedding_clusters(spark, tmp_path).collect() == []
