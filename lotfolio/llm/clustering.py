"""K-means using integer arithmetic, so that results do not depend on partitioning.

The nearest centroid is found by the equal-average equal-variance search from vector quantisation
(Lee and Chen; Baek, Jeon and Sung). A vector decomposes into its mean times the all-ones vector, plus an
orthogonal residual whose norm is its *deviation*. For two vectors of ``n`` components,

    squared distance >= n * (difference of means)**2 + (difference of deviations)**2,

so with the centroids sorted by mean, an outward scan can stop once the first term exceeds the best distance.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc_nulls_last,
    col,
    concat,
    count,
    lit,
    sha2,
    try_sum,
)

from lotfolio.functions.matrices import from_matrix, to_matrix
from lotfolio.llm.frames import stage_to_storage
from lotfolio.llm.vectors import to_fixed_point, stack_vectors
from lotfolio.runtime import release

_SEARCH_BATCH_SIZE = 2048
_ROUNDING_TOLERANCE = 1e-9


class ClusteringResult(NamedTuple):
    """``members`` has ``vec_id``, ``cluster`` and the squared ``distance`` to its centroid.

    ``clusters`` has each ``cluster`` with its ``centroid``, ``size`` and ``cluster_inertia``.
    """

    members: DataFrame
    clusters: DataFrame


class NearestCentroids(NamedTuple):
    """Each vector's nearest centroid and squared distance, and the number of distance computations."""

    clusters: np.ndarray
    distances: np.ndarray
    computed: int


class Codebook:
    """Integer centroids, sorted by their mean component."""

    def __init__(self, centroids: np.ndarray):
        self.numbers = np.argsort(centroids.sum(axis=1), kind="stable").astype(np.int32)
        self.centroids = centroids[self.numbers]
        self.heights, self.deviations = _project_onto_diagonal(self.centroids)

    def nearest(self, vectors: np.ndarray) -> NearestCentroids:
        """Find each vector's nearest centroid in a vectorized scan, visiting the closest means first.

        The bounds only prune centroids that are strictly farther, so ties go to the smaller cluster id.
        """
        projections, deviations = _project_onto_diagonal(vectors)
        tolerance = _ROUNDING_TOLERANCE * (1 + np.hypot(projections, deviations))
        clusters = np.zeros(len(vectors), np.int32)
        distances = np.full(len(vectors), np.iinfo(np.int64).max)
        # A cursor past either end of the centroids reads the infinity sentinel.
        centroid_projections = np.append(self.heights, np.inf)
        right = np.searchsorted(self.heights, projections)
        left, active, n_computed = right - 1, np.arange(len(vectors)), 0
        while len(active):
            right_gap, left_gap = (
                np.abs(centroid_projections[cursor[active]] - projections[active])
                for cursor in (right, left)
            )
            positions, gaps = np.where(
                right_gap <= left_gap, right[active], left[active]
            ), np.minimum(right_gap, left_gap)
            right[active] += right_gap <= left_gap
            left[active] -= right_gap > left_gap
            radius = (
                np.sqrt(distances[active]) * (1 + _ROUNDING_TOLERANCE)
                + tolerance[active]
            )
            in_radius = gaps <= radius
            active, positions, gaps, radius = (
                values[in_radius] for values in (active, positions, gaps, radius)
            )

            is_candidate = (
                np.hypot(gaps, deviations[active] - self.deviations[positions])
                <= radius
            )
            rows, positions = active[is_candidate], positions[is_candidate]
            differences = vectors[rows] - self.centroids[positions]
            candidate_ids = self.numbers[positions]
            exact_distances = np.einsum("ij,ij->i", differences, differences)
            is_better = (exact_distances < distances[rows]) | (
                (exact_distances == distances[rows]) & (candidate_ids < clusters[rows])
            )
            clusters[rows[is_better]], distances[rows[is_better]] = (
                candidate_ids[is_better],
                exact_distances[is_better],
            )
            n_computed += len(rows)
        return NearestCentroids(clusters, distances, n_computed)


def cluster_vectors(
    vectors: DataFrame,
    dimensions: int,
    clusters: int,
    iterations: int = 5,
    scale: int = 256,
    seed: int = 0,
) -> ClusteringResult:
    """Cluster rows of ``vec_id`` and ``embedding``, quantising each component ``x`` to ``floor(scale * x)``.

    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``; there are fewer than
    ``clusters`` only if there are too few vectors. Each iteration assigns every vector to its nearest centroid,
    with ties going to the smaller cluster id, and sets each non-empty cluster's centroid to its floored mean.
    A final assignment follows. Each iteration scans all vectors but shuffles only partial sums per centroid.

    Vectors that ``to_fixed_point`` rejects or that lack exactly ``dimensions`` components are dropped. Duplicate
    rows count separately, and rows with a null id are chosen last as initial centroids. An inertia that
    overflows 64 bits is null. Other columns are ignored, and empty input produces no clusters.
    """
    if dimensions < 1 or clusters < 1 or iterations < 0:
        raise ValueError(
            "dimensions and clusters must be positive, and rounds must not be negative"
        )
    points = vectors.select(
        col("vec_id").cast("long"), to_fixed_point("embedding", scale).alias("vector")
    )
    points = stage_to_storage(points.filter(array_size("vector") == dimensions))
    centroids = _init_centroids(points, dimensions, clusters, seed)
    for _ in range(iterations):
        centroids = _update_centroids(points, centroids)
    members = stage_to_storage(_assign_clusters(points, centroids))
    release(points)

    centroid_table = pa.table(
        {
            "cluster": np.arange(len(centroids), dtype=np.int32),
            "centroid": from_matrix(centroids),
        }
    )
    totals = members.groupBy("cluster").agg(
        count("*").alias("size"), try_sum("distance").alias("total")
    )
    cluster_stats = vectors.sparkSession.createDataFrame(centroid_table).join(
        totals, "cluster", "left"
    )
    metric_exprs = (
        "coalesce(size, 0) AS size",
        "if(size IS NULL, 0, total) AS cluster_inertia",
    )
    return ClusteringResult(
        members,
        stage_to_storage(
            cluster_stats.selectExpr("cluster", "centroid", *metric_exprs)
        ),
    )


def _project_onto_diagonal(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's scalar projection onto the diagonal (``mean * sqrt(n)``) and its residual norm."""
    sums = vectors.sum(axis=1)
    dimensions = vectors.shape[1]
    return sums / np.sqrt(dimensions), np.linalg.norm(
        vectors - sums[:, None] / dimensions, axis=1
    )


def _init_centroids(
    points: DataFrame, dimensions: int, clusters: int, seed: int
) -> np.ndarray:
    sample_hash = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    sample = (
        points.withColumn("lot", sample_hash)
        .orderBy(asc_nulls_last("lot"), "vector")
        .limit(clusters)
        .toArrow()
    )
    return to_matrix(sample["vector"].combine_chunks(), dimensions)


def _find_nearest_centroids(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, NearestCentroids]]:
    codebook = Codebook(centroids)
    for batch in batches:
        for start in range(0, len(batch), _SEARCH_BATCH_SIZE):
            chunk = batch[start : start + _SEARCH_BATCH_SIZE]
            yield chunk, codebook.nearest(stack_vectors(chunk["vector"]))


def _update_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration. Partial sums are shuffled as cells of a matrix whose last column is the count."""
    shape = len(centroids), centroids.shape[1] + 1

    def compute_partial_sums(batches):
        sums = np.zeros(shape, np.int64)
        for chunk, nearest in _find_nearest_centroids(batches, centroids):
            np.add.at(
                sums,
                nearest.clusters,
                np.pad(
                    stack_vectors(chunk["vector"]), ((0, 0), (0, 1)), constant_values=1
                ),
            )
        cells = np.flatnonzero(sums)
        yield pa.record_batch({"cell": cells, "total": sums.flat[cells]})

    partial_sums = points.select("vector").mapInArrow(
        compute_partial_sums, "cell long, total long"
    )
    cell_totals = (
        partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    )
    totals = np.zeros(shape, np.int64)
    totals.flat[cell_totals["cell"].to_numpy()] = cell_totals["total"].to_numpy()
    sizes = totals[:, -1:]
    return np.where(sizes > 0, totals[:, :-1] // np.maximum(sizes, 1), centroids)


def _assign_clusters(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    def assign(batches):
        for chunk, nearest in _find_nearest_centroids(batches, centroids):
            yield pa.record_batch(
                [chunk["vec_id"], *nearest[:2]], ["vec_id", "cluster", "distance"]
            )

    return points.mapInArrow(assign, "vec_id long, cluster int, distance long")
