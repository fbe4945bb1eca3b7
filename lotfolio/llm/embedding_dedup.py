"""Near-duplicate embedding detection: generate candidates with spherical-cap filters, then verify by exact cosine."""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)

from lotfolio.llm.cap_filters import CapFilters, CentredFilters, Cone
from lotfolio.llm.frames import stage_to_storage
from lotfolio.llm.linking import (
    CELL_MEMBERS,
    Cell,
    link_groups,
    find_candidate_cell_pairs,
    decode_payload,
    build_posting_lists,
)
from lotfolio.operators.relational import latest_per_key, lookup_join
from lotfolio.operators.return_vectors import dot

_DECODE_BATCH_SIZE = 1024
_CLOSEST_FILTERS = 16
_ROUNDING_TOLERANCE = 1e-9
_ITEM_SCHEMA = "id long, size long, fingerprint binary, family long, signatures array<long>, payload binary"


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    recall: float = 0.9997,
    seed: int = 0,
    cell_members: int = CELL_MEMBERS,
    sample_size: int = 2048,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vec_id`` and ``embedding``.

    Two rows are linked if they share a filter and their double-precision cosine similarity is at least
    ``min_cosine``. A pair exactly at the threshold is found with probability ``recall``, and more similar pairs
    are missed far less often. Exact duplicates are always linked. Vectors that share a dominant direction
    use ``CentredFilters``, with the mean estimated from about ``sample_size`` rows.
    ``n_links`` counts the other directly linked rows, ``component_id`` is the smallest id in the connected
    component, and ``kept`` is true if that is the row's own id. Duplicate rows are linked to each other.

    Rows with a null id are never linked, nor are vectors that are null, empty or zero, or contain a null
    or non-finite value. Vectors of different dimensions are not linked to each other.
    """
    if not (0 < min_cosine < 1 and 0 < recall < 1):
        raise ValueError("min_cosine and recall must lie between 0 and 1")
    embeddings = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    n_vectors = embeddings.count()
    sample = (
        embeddings.sample(min(1.0, sample_size / max(n_vectors, 1)), seed)
        .toArrow()
        .combine_chunks()
        .to_batches()
    )
    cones = {
        dim: Cone.around(_to_unit_vectors(batch, dim)[1], min_cosine)
        for dim, batch in _group_by_dimension(sample)
    }

    def build_filters(dim: int) -> CapFilters | CentredFilters:
        cone = cones.get(dim)
        design_args = (dim, n_vectors, min_cosine, recall, seed)
        return (
            CentredFilters.design(cone, *design_args)
            if cone
            else CapFilters.design(*design_args)
        )

    def build_items(batches):
        get_filters = lru_cache(8)(build_filters)
        for dim, batch in _group_by_dimension(batches):
            for start in range(0, len(batch), _DECODE_BATCH_SIZE):
                yield _build_link_items(
                    batch[start : start + _DECODE_BATCH_SIZE], dim, get_filters
                )

    def find_candidates(signatures_df: DataFrame) -> DataFrame:
        postings = build_posting_lists(signatures_df)
        return find_candidate_cell_pairs(postings, postings)

    def verify_pairs(left_cell: Cell, right_cell: Cell) -> np.ndarray:
        left, right = (
            np.frombuffer(b"".join(cell.payloads)) for cell in (left_cell, right_cell)
        )
        return (
            left.reshape(len(left_cell.ids), -1)
            @ right.reshape(len(right_cell.ids), -1).T
            >= min_cosine
        )

    items = stage_to_storage(
        embeddings.mapInArrow(build_items, _ITEM_SCHEMA).withColumn(
            "row_key", monotonically_increasing_id()
        )
    )
    groups = link_groups(
        items,
        find_candidates,
        verify_pairs,
        cell_members,
        _find_cliques(items, min_cosine, cell_members // 4),
    )
    return groups.selectExpr(
        "id AS vec_id", "n_links", "component_id", "id <=> component_id AS kept"
    )


def _find_cliques(
    items: DataFrame, min_cosine: float, skew_threshold: int
) -> DataFrame | None:
    """Find cliques in hot filters (over ``skew_threshold`` nearby vectors), or return None if no filter is hot.

    Vectors within half the threshold angle of a centroid are all linked to each other, so large groups of
    near-duplicates can skip pairwise comparison.
    """
    closest_filters = items.select(
        "row_key", explode(F.slice("signatures", 1, _CLOSEST_FILTERS)).alias("filter")
    )
    hot_filters = stage_to_storage(
        closest_filters.groupBy("filter").count().filter(col("count") > skew_threshold)
    )
    if hot_filters.isEmpty():
        return None
    assignments = latest_per_key(
        lookup_join(closest_filters, hot_filters, "filter", "inner"),
        ["row_key"],
        ["count", "filter"],
    )
    unit_vectors = stage_to_storage(
        assignments.join(items, "row_key").select(
            "row_key", "filter", decode_payload("double").alias("unit")
        )
    )
    sums = (
        unit_vectors.select("filter", posexplode("unit"))
        .groupBy("filter", "pos")
        .agg(F.sum("col").alias("sum"))
    )
    centroids = sums.groupBy("filter").agg(
        sort_array(collect_list(struct("pos", "sum")))["sum"].alias("centre")
    )
    half_angle_cosine = math.cos(math.acos(min_cosine) / 2) + _ROUNDING_TOLERANCE
    clique_members = lookup_join(unit_vectors, centroids, "filter").filter(
        dot("unit", "centre") > half_angle_cosine * sqrt(dot("centre", "centre"))
    )
    return clique_members.select("row_key", xxhash64("filter").alias("clique"))


def _group_by_dimension(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        dims = pc.list_value_length(batch["embedding"]).fill_null(0).to_numpy()
        for dim in np.unique(dims).tolist():
            yield dim, batch.filter(dims == dim)


def _to_unit_vectors(batch: pa.RecordBatch, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and L2-normalized values of the finite, non-zero vectors in a batch of dimension ``dim``."""
    values = (
        batch["embedding"]
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(batch), dim)
    )
    scales = np.abs(values).max(axis=1, initial=0)
    valid_rows = np.flatnonzero(np.isfinite(scales) & (scales > 0))
    scaled = values[valid_rows] / scales[valid_rows, None]
    return valid_rows, scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _build_link_items(
    batch: pa.RecordBatch,
    dim: int,
    get_filters: Callable[[int], CapFilters | CentredFilters],
) -> pa.RecordBatch:
    """Convert vectors of one dimension to the ``link_groups`` input schema, using the closest filter as ``family``."""
    valid_rows, unit_vectors = _to_unit_vectors(batch, dim)
    records = [(None, None, None, None)] * len(batch)
    if len(valid_rows):
        filter_ids, offsets = get_filters(dim).decode(unit_vectors)
        for row, unit_vector, (start, end) in zip(
            valid_rows, unit_vectors, pairwise(offsets)
        ):
            family = filter_ids[start] if end > start else None
            records[row] = (
                xxhash.xxh3_128_digest(unit_vector),
                family,
                filter_ids[start:end],
                unit_vector.tobytes(),
            )
    fingerprints, families, signatures, payloads = zip(*records)
    return pa.record_batch(
        {
            "id": batch["vec_id"],
            "size": np.full(len(batch), dim),
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "family": pa.array(families, pa.int64()),
            "signatures": pa.array(signatures, pa.list_(pa.int64())),
            "payload": pa.array(payloads, pa.binary()),
        }
    )
