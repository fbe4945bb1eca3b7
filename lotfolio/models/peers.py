"""Find each stock's most correlated peers by approximate nearest neighbour search, without comparing all pairs.

An inverted file (IVF) index assigns every stock to the cell of its nearest k-means centroid. Each query
then probes only the cells of its nearest few centroids. The number of probes is estimated by running
an exact search for a sample of queries and checking which cells contain their true peers.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, desc, explode, lit, pmod, xxhash64

from lotfolio.functions.matrices import to_list_array, to_matrix
from lotfolio.operators.relational import tile, top_per_key
from lotfolio.runtime import temporary_steps, written_out

_MATCH_SCHEMA = "ticker string, peer string, correlation double"
_KMEANS_ITERATIONS = 8
_MIN_PROBES = 2
_SCORE_BATCH_SIZE = 512


def correlated_peers(
    return_vectors: DataFrame,
    num_peers: int = 5,
    recall: float = 0.96,
    cell_size: int = 8,
    sample_size: int = 32_768,
    num_sample_queries: int = 128,
) -> DataFrame:
    """Return each ticker's top ``num_peers`` peers, ranked by ``place``, with their exact ``correlation``.

    Expects the output of ``normalised_return_vectors``. Centroids are fitted on up to about ``sample_size``
    tickers, with one centroid per ``cell_size`` sampled tickers. All tickers probe as many cells as
    ``num_sample_queries`` of them need to reach the target ``recall``.
    """
    with temporary_steps(return_vectors.sparkSession) as retained:
        queries = written_out(return_vectors.select("ticker", "shape"))
        # Tickers with identical vectors always tie, so only a few of them need to be indexed.
        candidates = written_out(
            top_per_key(queries, ["shape"], ["ticker"], num_peers + 1).drop("place")
        )
        if not (num_candidates := candidates.count()):
            return _select_top_peers(
                return_vectors.sparkSession.createDataFrame([], _MATCH_SCHEMA),
                num_peers,
            )
        sample_df = candidates.withColumn("lot", xxhash64("ticker")).filter(
            pmod("lot", lit(num_candidates)) < sample_size
        )
        sample = sample_df.toArrow().sort_by("lot").combine_chunks()
        centroids = _fit_centroids(
            _to_float32_matrix(sample["shape"].chunk(0)),
            math.ceil(len(sample) / cell_size),
        )
        index_df = written_out(
            candidates.toDF("peer", "peer_shape").withColumn(
                "cell", _assign_cell("peer_shape", centroids)
            )
        )

        num_probes = max(
            _estimate_probe_count(
                sample[-num_sample_queries:], index_df, centroids, num_peers, recall
            ),
            _MIN_PROBES,
        )
        probes = queries.withColumn(
            "cell",
            explode(
                _select_probe_cells("shape", index_df, centroids, num_probes, num_peers)
            ),
        )
        probes, tiled_index, tile_keys = tile(written_out(probes), index_df, ["cell"])
        tiles = probes.groupBy(*tile_keys).cogroup(tiled_index.groupBy(*tile_keys))
        matches = tiles.applyInArrow(
            lambda left, right: _search(left, right, num_peers), _MATCH_SCHEMA
        )
        retained.append(top_peers := written_out(_select_top_peers(matches, num_peers)))
    return top_peers


def _to_float32_matrix(vectors: pa.Array) -> np.ndarray:
    return to_matrix(vectors, len(vectors[0])).astype(np.float32)


def _iter_centroid_scores(
    points: np.ndarray, centroids: np.ndarray
) -> Iterator[np.ndarray]:
    return (
        points[start : start + _SCORE_BATCH_SIZE] @ centroids.T
        for start in range(0, len(points), _SCORE_BATCH_SIZE)
    )


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [scores.argmax(axis=1) for scores in _iter_centroid_scores(points, centroids)]
    )


def _fit_centroids(points: np.ndarray, num_centroids: int) -> np.ndarray:
    """Fit unit centroids by spherical k-means, seeded with the first points. Empty clusters keep their centroid."""
    centroids = points[:num_centroids].copy()
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _find_nearest_centroids(points, centroids), points)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def _assign_cell(vector_col: str, centroids: np.ndarray) -> Column:
    @arrow_udf("long")
    def find_nearest_cell(vectors: pa.Array) -> pa.Array:
        return pa.array(_find_nearest_centroids(_to_float32_matrix(vectors), centroids))

    return find_nearest_cell(vector_col)


def _estimate_probe_count(
    queries: pa.Table,
    index_df: DataFrame,
    centroids: np.ndarray,
    num_peers: int,
    recall: float,
) -> int:
    """Return how many of their nearest cells the sample queries must probe to reach the target ``recall``."""

    def search_exhaustively(batches):
        for batch in batches:
            yield from _search(queries, pa.table(batch), num_peers).to_batches()

    true_peers = _select_top_peers(
        index_df.mapInArrow(search_exhaustively, _MATCH_SCHEMA), num_peers
    )
    peer_cells = true_peers.join(index_df, "peer").select("ticker", "cell").collect()
    scores = dict(
        zip(
            queries["ticker"].to_pylist(),
            _to_float32_matrix(queries["shape"].chunk(0)) @ centroids.T,
        )
    )
    required_probes = [
        (scores[ticker] >= scores[ticker][cell]).sum() for ticker, cell in peer_cells
    ]
    return int(np.quantile(required_probes or [1], recall, method="higher"))


def _select_probe_cells(
    vector_col: str,
    index_df: DataFrame,
    centroids: np.ndarray,
    num_probes: int,
    num_peers: int,
) -> Column:
    """Select the nearest ``num_probes`` cells, adding more until they contain at least ``num_peers`` other tickers."""
    cell_sizes = np.zeros(len(centroids), np.int64)
    for cell, count in index_df.groupBy("cell").count().collect():
        cell_sizes[cell] = count

    @arrow_udf("array<long>")
    def find_probe_cells(vectors: pa.Array) -> pa.Array:
        probe_lists = []
        for scores in _iter_centroid_scores(_to_float32_matrix(vectors), centroids):
            cells = np.argsort(-scores, axis=1)
            probe_mask = (np.arange(len(centroids)) < num_probes) | (
                cell_sizes[cells].cumsum(axis=1) - cell_sizes[cells] <= num_peers
            )
            probe_lists.append(to_list_array(cells[probe_mask], probe_mask.sum(axis=1)))
        return pa.concat_arrays(probe_lists)

    return find_probe_cells(vector_col)


def _select_top_peers(matches: DataFrame, num_peers: int) -> DataFrame:
    ranked = top_per_key(matches, ["ticker"], [desc("correlation"), "peer"], num_peers)
    return ranked.select("ticker", "place", "peer", "correlation")


def _search(queries: pa.Table, candidates: pa.Table, num_peers: int) -> pa.Table:
    """Return the most correlated ``candidates`` for each query, excluding self-matches."""
    dim = len((queries["shape"] or candidates["peer_shape"])[0])
    left, right = (
        to_matrix(vectors.combine_chunks(), dim)
        for vectors in (queries["shape"], candidates["peer_shape"])
    )
    correlations = np.clip(left @ right.T, -1, 1)
    top_k = min(num_peers + 1, len(right))
    columns = np.argpartition(-correlations, top_k - 1, axis=1)[:, :top_k].ravel()
    rows = np.repeat(np.arange(len(left)), top_k)
    matches = pa.table(
        {
            "ticker": queries["ticker"].take(rows),
            "peer": candidates["peer"].take(columns),
            "correlation": correlations[rows, columns],
        }
    )
    return matches.filter(pc.field("ticker") != pc.field("peer"))
