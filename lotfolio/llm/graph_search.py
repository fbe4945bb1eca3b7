"""Approximate nearest neighbours by greedy beam search over a distributed neighbour graph.

Each query keeps a *beam* of the nearest nodes seen so far. Each hop expands the nodes newly added to the
beam, and the search stops when a hop adds none to the beam's top quarter. All queries advance together:
a join looks up the neighbours, and each query vector is sent once to every block that contains any of them.
"""

import logging
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_position,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    get,
    inline,
    isnull,
    lit,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from lotfolio.functions.matrices import flatten_to_numpy, list_lengths, to_list_array
from lotfolio.llm.arrays import split_by_weight, find_run_offsets
from lotfolio.llm.frames import stage_to_storage
from lotfolio.llm.neighbour_graph import NeighbourGraph
from lotfolio.llm.node_blocks import get_block_ids, deduplicate_vectors, unpack_vectors
from lotfolio.operators.relational import lookup_join, tile, top_per_key
from lotfolio.runtime import release

log = logging.getLogger(__name__)

_ENTRY_NODES = 8
_LEADING_SHARE = 0.25
_VALUES_PER_BATCH = 1 << 16
_ROUNDING_TOLERANCE = 1e-9
_QUERY_COLUMNS = "query", "width", "blocks", "vector"
_BEAM_TYPE = "array<struct<distance:double,node:bigint,fresh:boolean>>"
_REQUEST_SCHEMA = "query long, width int, vector binary, radius double, block long, wanted array<long>"


class NeighbourSearchResult(NamedTuple):
    """``found`` has ``query_id``, ``rank``, ``vec_id`` and ``score``; ``recall`` was measured at width ``beam``."""

    found: DataFrame
    recall: float
    beam: int


def find_nearest_neighbours(
    graph: NeighbourGraph,
    queries: DataFrame,
    count: int = 10,
    beam: int = 320,
    min_recall: float = 0.92,
    probe_queries: int = 200,
    max_beam: int = 20_480,
    task_queries: int = 65_536,
) -> NeighbourSearchResult:
    """Find ``count`` nearest neighbours for each ``vec_id`` and ``embedding`` in ``queries``, excluding its own id.

    ``score`` is the exact Euclidean distance in double precision, and ties go to the smaller id. Each search
    starts from a few fixed entry nodes, plus the query's own node if the graph contains its vector.

    Up to ``probe_queries`` queries are also searched by brute force, only to measure recall. While recall is
    below ``min_recall``, all searches resume with double the beam width; a warning is logged if ``max_beam`` is
    not enough. A block requested by more than ``task_queries`` queries in one hop is replicated across tasks.

    Queries are preprocessed like the graph's rows: null, zero and non-finite vectors are dropped and ids are
    deduplicated. Identical vectors are searched once. The result is empty if the graph or ``queries`` is empty.
    """
    if not 0 < count < beam:
        raise ValueError("count must be positive and below beam")
    distinct_vectors, query_members = deduplicate_vectors(queries)
    query_vectors = distinct_vectors.withColumnRenamed("node", "query")
    searcher = _BeamSearch(
        graph.nodes, task_queries if query_vectors.count() > task_queries else None
    )
    # Fetch one extra neighbour, since a query's own node may contain only the self-match.
    ground_truth = _compute_ground_truth_radii(
        graph.nodes,
        query_vectors.orderBy("fingerprint").limit(probe_queries).toArrow(),
        count + 1,
    )
    beams = searcher.search(_select_entry_nodes(graph, query_vectors), beam)
    while (
        recall := _compute_recall(beams, ground_truth, count + 1)
    ) < min_recall and 2 * beam <= max_beam:
        beam *= 2
        previous_beams = beams
        beams = searcher.search(
            beams.select(*_QUERY_COLUMNS, col("beam.node").alias("wanted")), beam
        )
        release(previous_beams)
    release(distinct_vectors, ground_truth)
    log.log(
        logging.INFO if recall >= min_recall else logging.WARNING,
        "Recall %.3f at a beam of %d",
        recall,
        beam,
    )

    nearest_nodes = beams.select("query", inline(F.slice("beam", 1, count + 1)))
    # Duplicate vectors tie on distance, so only their smallest ids can be among the nearest.
    candidates = lookup_join(
        nearest_nodes,
        top_per_key(graph.members, ["node"], ["vec_id"], count + 1).drop("place"),
        "node",
        "inner",
    )
    top_candidates = top_per_key(
        candidates, ["query"], ["distance", "vec_id"], count + 1
    ).select("query", "vec_id", "distance")
    matches = lookup_join(
        query_members.selectExpr("vec_id AS query_id", "node AS query"),
        top_candidates,
        "query",
        "inner",
    )
    ranked = top_per_key(
        matches.filter("vec_id != query_id"),
        ["query_id"],
        ["distance", "vec_id"],
        count,
    )
    return NeighbourSearchResult(
        ranked.selectExpr("query_id", "place AS rank", "vec_id", "distance AS score"),
        recall,
        beam,
    )


def _select_entry_nodes(graph: NeighbourGraph, query_vectors: DataFrame) -> DataFrame:
    """Return each query with the entry nodes for its first hop in the ``wanted`` column."""
    entry_nodes = top_per_key(
        graph.nodes.select("node", "width"), ["width"], [xxhash64("node")], _ENTRY_NODES
    )
    entry_nodes = (
        entry_nodes.groupBy("width")
        .agg(collect_list("node").alias("entries"))
        .join(graph.widths, "width")
    )
    with_entries = lookup_join(
        query_vectors.join(graph.fingerprints, "fingerprint", "left"),
        entry_nodes,
        "width",
        "inner",
    )
    return with_entries.select(
        *_QUERY_COLUMNS,
        array_compact(array_union("entries", array("node"))).alias("wanted"),
    )


class _BeamSearch(NamedTuple):
    nodes: DataFrame
    task_queries: int | None

    def search(self, initial_requests: DataFrame, beam_width: int) -> DataFrame:
        """Return the converged beams. Beams only improve, so evicted nodes never return and no visited set is needed."""
        initial_requests = stage_to_storage(
            initial_requests.withColumn("beam", array().cast(_BEAM_TYPE))
        )
        beams = self._hop(initial_requests.drop("wanted"), initial_requests, beam_width)
        release(initial_requests)
        is_active = array_position("beam.fresh", True).between(
            1, math.ceil(_LEADING_SHARE * beam_width)
        )
        while beams.filter(is_active).count():
            frontier = (
                beams.filter(is_active).select("query", inline("beam")).filter("fresh")
            )
            links = lookup_join(frontier, self.nodes.select("node", "links"), "node")
            neighbours = links.groupBy("query").agg(
                flatten(collect_list("links")).alias("reached")
            )
            requests = neighbours.join(beams, "query").withColumn(
                "wanted", array_except("reached", "beam.node")
            )
            previous_beams = beams
            beams = self._hop(beams, requests, beam_width)
            release(previous_beams)
        return beams

    def _hop(self, beams: DataFrame, requests: DataFrame, beam_width: int) -> DataFrame:
        """Score the ``wanted`` nodes in ``requests`` and stage the updated beams, marking new entries ``fresh``."""
        radius = coalesce(get("beam", beam_width - 1)["distance"], lit(math.inf)).alias(
            "radius"
        )
        requests = requests.select(*_QUERY_COLUMNS, radius, "wanted").mapInArrow(
            _split_by_block, _REQUEST_SCHEMA
        )
        block_requests = requests
        blocks = self.nodes.drop("links")
        keys = ["width", "block"]
        if self.task_queries:
            block_requests, blocks, keys = tile(
                requests := stage_to_storage(requests), blocks, keys, self.task_queries
            )
        scored = (
            block_requests.groupBy(*keys)
            .cogroup(blocks.groupBy(*keys))
            .applyInArrow(_score_candidates, f"query long, near {_BEAM_TYPE}")
        )
        candidates = scored.groupBy("query").agg(
            flatten(collect_list("near")).alias("nearer")
        )
        existing_entries = transform(
            "beam", lambda entry: entry.withField("fresh", lit(False))
        )
        merged = when(isnull("nearer"), existing_entries).otherwise(
            sort_array(concat(existing_entries, "nearer"))
        )
        beams = stage_to_storage(
            beams.join(candidates, "query", "left").select(
                *_QUERY_COLUMNS, F.slice(merged, 1, beam_width).alias("beam")
            )
        )
        release(requests)
        return beams


def _split_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each query's request into one request per ``block`` that contains its candidate nodes."""
    for batch in batches:
        for chunk in split_by_weight(list_lengths(batch["wanted"]), _VALUES_PER_BATCH):
            requests = batch[chunk]
            request_indices = _list_parent_indices(requests["wanted"])
            candidate_ids = flatten_to_numpy(requests["wanted"])
            block_ids = get_block_ids(
                candidate_ids, requests["blocks"].to_numpy()[request_indices]
            )
            order = np.argsort(block_ids, kind="stable")
            offsets = find_run_offsets(block_ids[order], request_indices[order])
            first_indices = order[offsets[:-1]]
            block_requests = requests.select(
                ["query", "width", "vector", "radius"]
            ).take(request_indices[first_indices])
            block_requests = block_requests.append_column(
                "block", pa.array(block_ids[first_indices])
            )
            yield block_requests.append_column(
                "wanted", to_list_array(candidate_ids[order], np.diff(offsets))
            )


def _score_candidates(requests: pa.Table, block: pa.Table) -> pa.Table:
    """Return each request's candidate nodes that are in this block and within its radius, with their distances."""
    candidate_lists = requests["wanted"].combine_chunks()
    request_indices = _list_parent_indices(candidate_lists)
    candidate_ids = flatten_to_numpy(candidate_lists)
    distances = np.zeros(len(candidate_ids))
    is_match = np.zeros(len(candidate_ids), bool)
    if len(candidate_ids) and len(block):
        block = block.sort_by("node")
        queries = unpack_vectors(requests).astype(np.float64)
        vectors = unpack_vectors(block)
        node_ids = block["node"].to_numpy()
        rows = np.searchsorted(node_ids[:-1], candidate_ids)
        chunk_size = max(1, _VALUES_PER_BATCH // vectors.shape[1])
        for start in range(0, len(candidate_ids), chunk_size):
            chunk = slice(start, start + chunk_size)
            distances[chunk] = _euclidean_distances(
                vectors[rows[chunk]], queries[request_indices[chunk]]
            )
        is_match = (node_ids[rows] == candidate_ids) & (
            distances <= requests["radius"].to_numpy()[request_indices]
        )
    entries = (
        pa.record_batch(
            {"distance": distances, "node": candidate_ids, "fresh": is_match}
        )
        .filter(is_match)
        .to_struct_array()
    )
    counts = np.bincount(request_indices[is_match], minlength=len(requests))
    return pa.table(
        {"query": requests["query"], "near": to_list_array(entries, counts)}
    ).filter(counts > 0)


def _list_parent_indices(lists: pa.Array) -> np.ndarray:
    return np.repeat(np.arange(len(lists)), list_lengths(lists))


def _euclidean_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    differences = np.subtract(left, right, dtype=np.float64)
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))


def _compute_ground_truth_radii(
    nodes: DataFrame, probes: pa.Table, count: int
) -> DataFrame:
    """Compute each probe's k-NN radius (``limit``) and neighbour count by brute force, excluding self-matches."""

    def scan_partition(batches):
        probe_vectors = [
            unpack_vectors(probes[row : row + 1])[0] for row in range(len(probes))
        ]
        top_distances = [np.zeros(0)] * len(probes)
        for batch in batches:
            for chunk in split_by_weight(batch["width"].to_numpy(), _VALUES_PER_BATCH):
                dims = batch["width"][chunk].to_numpy()
                vectors_by_dim = {
                    dim: unpack_vectors(batch[chunk].filter(dims == dim))
                    for dim in np.unique(dims)
                }
                for row, vector in enumerate(probe_vectors):
                    if len(vector) in vectors_by_dim:
                        top_distances[row] = np.sort(
                            np.append(
                                top_distances[row],
                                _euclidean_distances(
                                    vectors_by_dim[len(vector)], vector
                                ),
                            )
                        )[:count]
        query_ids = np.repeat(
            probes["query"].to_numpy(),
            np.array([len(distances) for distances in top_distances], np.int64),
        )
        yield pa.record_batch(
            {
                "query": query_ids,
                "distance": np.concatenate([np.zeros(0), *top_distances]),
            }
        )

    candidates = nodes.select("width", "vector").mapInArrow(
        scan_partition, "query long, distance double"
    )
    nearest = top_per_key(candidates, ["query"], ["distance"], count).filter(
        "distance > 0"
    )
    return stage_to_storage(
        nearest.groupBy("query").agg(
            F.max("distance").alias("limit"), F.count("*").alias("expected")
        )
    )


def _compute_recall(beams: DataFrame, ground_truth: DataFrame, count: int) -> float:
    """Return the fraction of the probes' true neighbours that were found, counting distance ties as hits."""
    radius = col("limit") * (1 + _ROUNDING_TOLERANCE)
    hits = size(
        F.filter(
            F.slice("beam.distance", 1, count),
            lambda distance: (distance > 0) & (distance <= radius),
        )
    )
    n_found, n_expected = (
        beams.join(ground_truth, "query").agg(F.sum(hits), F.sum("expected")).first()
    )
    return min(n_found / n_expected, 1.0) if n_expected else 1.0
