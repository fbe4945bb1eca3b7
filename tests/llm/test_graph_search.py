"""Tests for nearest-neighbour graph construction and search against brute-force k-NN."""

import logging

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lotfolio.llm.graph_search import find_nearest_neighbours
from lotfolio.llm.neighbour_graph import build_graph
from lotfolio.llm.queries import embedding_neighbours
from tests.llm.corpus import INVALID_VECTORS, make_documents, with_clashing_columns

SCHEMA = "vec_id long, embedding array<double>"


def table(spark, vectors, first_id=0):
    return spark.createDataFrame(
        pa.table(
            {"vec_id": first_id + np.arange(len(vectors)), "embedding": list(vectors)}
        )
    )


def validate_and_compute_recall(neighbours, vectors_by_id, queries):
    """Assert that each query has the expected result count, ordering and exact scores, then return the recall."""
    results = neighbours.toPandas().sort_values("rank")
    hits = []
    assert set(results.query_id) <= queries.keys()
    for query_id, query in queries.items():
        ids = [
            vec_id
            for vec_id, vector in vectors_by_id.items()
            if vec_id != query_id and len(vector) == len(query)
        ]
        differences = (
            np.array([vectors_by_id[vec_id] for vec_id in ids], float).reshape(
                len(ids), len(query)
            )
            - query
        )
        distances = dict(zip(ids, np.linalg.norm(differences, axis=1)))
        expected_ids, actual = (
            sorted(ids, key=lambda n: (distances[n], n))[:10],
            results[results.query_id == query_id],
        )
        assert (
            list(actual["rank"]) == list(range(1, len(expected_ids) + 1))
            and actual.vec_id.is_unique
        )
        assert list(actual.score) == pytest.approx(
            [distances[vec_id] for vec_id in actual.vec_id], rel=1e-12, abs=0
        )
        assert list(zip(actual.score, actual.vec_id)) == sorted(
            zip(actual.score, actual.vec_id)
        )
        hits += [vec_id in expected_ids for vec_id in actual.vec_id]
    return np.mean(hits)


@pytest.fixture(scope="module")
def cloud():
    return np.random.default_rng(0).normal(size=(6000, 12)).astype(np.float32)


@pytest.fixture(scope="module")
def graph(spark, cloud):
    return build_graph(table(spark, cloud), degree=12, block_values=20_000)


def test_nn_descent_links_nodes_to_most_true_neighbours(graph, cloud):
    adjacency = dict(graph.nodes.select("node", "links").collect())
    true_neighbours = (
        np.argsort(np.linalg.norm(cloud - cloud[node], axis=1))[1:7]
        for node in range(300)
    )
    assert (
        np.mean(
            [
                np.isin(expected_ids, adjacency[node])
                for node, expected_ids in enumerate(true_neighbours)
            ]
        )
        > 0.9
    )
    assert len(adjacency) == 6000 and all(
        12 <= len(set(neighbours) - {node}) == len(neighbours) <= 24
        for node, neighbours in adjacency.items()
    )
    assert max(size for _, size in graph.nodes.groupBy("block").count().collect()) < 400


def test_beam_widens_until_min_recall_is_met_for_unseen_queries(spark, graph, cloud):
    queries = np.random.default_rng(1).normal(size=(40, 12))
    neighbours, recall, beam_width = find_nearest_neighbours(
        graph, table(spark, queries, first_id=10_000), beam=14, min_recall=0.97
    )
    assert (
        validate_and_compute_recall(
            neighbours, dict(enumerate(cloud)), dict(enumerate(queries, 10_000))
        )
        >= 0.95
    )
    assert recall >= 0.97 and 14 < beam_width < 200


def test_warns_when_min_recall_is_unreachable(spark, graph, cloud, caplog):
    with caplog.at_level(logging.WARNING, "lotfolio"):
        result = find_nearest_neighbours(
            graph,
            table(spark, cloud[:200]),
            count=40,
            beam=41,
            min_recall=1,
            max_beam=41,
        )
    assert result.recall < 1 and caplog.messages == [
        f"Recall {result.recall:.3f} at a beam of 41"
    ]


def test_query_has_high_recall_on_sample_data(spark, data_root):
    vectors_by_id = dict(
        zip(
            *pq.read_table(data_root / "sf0.1/embeddings.parquet")
            .select([0, 1])
            .to_pydict()
            .values()
        )
    )
    neighbours = embedding_neighbours(spark, data_root / "sf0.1")
    assert neighbours.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        validate_and_compute_recall(
            neighbours,
            vectors_by_id,
            {
                vec_id: vector
                for vec_id, vector in vectors_by_id.items()
                if vec_id % 100 == 0
            },
        )
        >= 0.98
    )


def test_handles_duplicates_dense_cluster_with_hub_and_edge_cases(spark):
    rng = np.random.default_rng(2)
    hub = 1000 * rng.normal(size=40)
    valid_vectors = [
        hub.tolist(),
        *(hub + 1e-7 * rng.normal(size=(400, 40))).tolist(),
        *[[1.0, -0.0, 2.0, 0.0]] * 400,
    ]
    valid_vectors += [
        *rng.normal(size=(300, 4)).tolist(),
        [1.0, 0.0, 2.0, 0.1],
        *rng.random((3, 5000)).tolist(),
        [7.0],
    ]
    vectors_by_id = dict(enumerate(valid_vectors, -5))
    edge_case_rows = [
        *enumerate([*INVALID_VECTORS, [], [0.0, -0.0, 0.0, 0.0]], 2000),
        (None, valid_vectors[900]),
        (7, vectors_by_id[7]),
    ]
    vectors_df = with_clashing_columns(
        make_documents(spark, [*vectors_by_id.items(), *edge_case_rows], SCHEMA)
    )
    queries_df = vectors_df.where("vec_id % 7 = 0 OR vec_id > 1090")
    neighbours = find_nearest_neighbours(
        build_graph(vectors_df), queries_df, beam=100, task_queries=30
    ).found
    assert (
        validate_and_compute_recall(
            neighbours,
            vectors_by_id,
            {
                n: vector
                for n, vector in vectors_by_id.items()
                if n % 7 == 0 or n > 1090
            },
        )
        >= 0.99
    )


def test_empty_table_returns_no_neighbours(spark, graph):
    empty_df = make_documents(spark, [], SCHEMA)
    assert (
        find_nearest_neighbours(
            build_graph(empty_df), table(spark, np.ones((2, 3)))
        ).found.collect()
        == []
    )
    assert find_nearest_neighbours(graph, empty_df).found.collect() == []
