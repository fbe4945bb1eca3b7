"""Build an approximate k-nearest-neighbour graph over all vectors with NN-descent.

Based on Dong, Charikar and Li, "Efficient k-nearest neighbor graph construction for generic similarity
measures". A neighbour of a neighbour is likely to be a neighbour, so the nodes in each neighbourhood
are compared pairwise (a local join), and each keeps the nearest found so far. A round takes three shuffles:

1. Join the edges with the vectors, sending each vector once to every block that needs it.
2. Compute pairwise distances in each block's neighbourhoods and emit each node's nearest candidates.
3. Merge the candidates with the current edges to produce the edges for the next round.
"""

import logging
import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, ceil, count, greatest, least, lit

from lotfolio.functions.matrices import to_list_array
from lotfolio.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    mix64,
    concat_ranges,
    find_run_offsets,
)
from lotfolio.llm.frames import stage_to_storage
from lotfolio.llm.node_blocks import (
    BLOCK_KEYS,
    Block,
    get_block_ids,
    get_component_dtype,
    deduplicate_vectors,
    map_blocks,
    join_blocks,
    unpack_vectors,
)
from lotfolio.operators.relational import lookup_join
from lotfolio.runtime import release

log = logging.getLogger(__name__)

_RANDOM_INIT_ROUNDS = 2
_HUB_DEGREE_FACTOR = 4
_MIN_VALUES = 64
_PAIRS_PER_BATCH = 1 << 17
_EDGE_DTYPE = np.dtype(
    [
        ("chooser", "i8"),
        ("node", "i8"),
        ("distance", "f4"),
        ("fresh", "?"),
        ("announced", "?"),
    ]
)
_REQUEST_DTYPE = np.dtype([("node", "i8"), ("block", "i8"), ("choosers", "i4")])
_MEMBERSHIP_DTYPE = np.dtype([("centre", "i8"), ("node", "i8"), ("fresh", "?")])
_NODE_SCHEMA = "node long, width int, block long, vector binary, links array<long>"


class NeighbourGraph(NamedTuple):
    """Materialized graph tables, in which identical vectors share one ``node``.

    ``nodes`` holds each node's ``width``, ``block``, ``vector`` and ``links``. ``fingerprints`` maps a
    vector's fingerprint to its node, ``members`` maps each ``vec_id`` to its node, and ``widths`` holds
    the number of ``blocks`` for each width.
    """

    nodes: DataFrame
    fingerprints: DataFrame
    members: DataFrame
    widths: DataFrame


def build_graph(
    vectors: DataFrame,
    degree: int = 24,
    convergence_threshold: float = 0.2,
    max_rounds: int = 20,
    block_values: int = 1 << 18,
) -> NeighbourGraph:
    """Index the ``vec_id`` and ``embedding`` rows accepted by ``deduplicate_vectors``, by Euclidean distance.

    The graph is initialized from random neighbourhoods. Iteration stops once the fraction of new edges is
    at most ``convergence_threshold``. Each node is then linked to its ``degree`` nearest neighbours and its
    ``degree`` nearest reverse neighbours. Vectors of different dimensions are never linked. A block holds
    at most about ``block_values`` vector components, and a task needs up to ``2 * degree`` times as many.
    """
    if degree < 2:
        raise ValueError("degree must be at least 2")
    descent, (nodes, members) = _NNDescent(
        degree, get_component_dtype(vectors)
    ), deduplicate_vectors(vectors)
    n_neighbourhoods = ceil(count("*") / descent.crowd)
    blocks_for_parallelism = least(
        n_neighbourhoods, lit(vectors.sparkSession.sparkContext.defaultParallelism)
    )
    blocks_for_memory = ceil(
        count("*") * greatest("width", lit(_MIN_VALUES)) / block_values
    )
    n_blocks = greatest(blocks_for_parallelism, blocks_for_memory)
    widths = stage_to_storage(
        nodes.groupBy("width").agg(
            n_blocks.alias("blocks"), n_neighbourhoods.alias("circles")
        )
    )

    @arrow_udf("long")
    def assign_block(node_ids: pa.Array, n_blocks: pa.Array) -> pa.Array:
        return pa.array(get_block_ids(node_ids.to_numpy(), n_blocks.to_numpy()))

    assigned_nodes = lookup_join(nodes.drop("fingerprint"), widths, "width").withColumn(
        "block", assign_block("node", "blocks")
    )
    block_vectors = stage_to_storage(map_blocks(assigned_nodes, descent.pack))
    edges = stage_to_storage(
        map_blocks(
            map_blocks(
                map_blocks(assigned_nodes, descent.seat_at_random), descent.meet
            ),
            descent.choose,
        )
    )
    for round_number in range(1, max_rounds + 1):
        candidates = map_blocks(
            join_blocks(edges, block_vectors, descent.seat_neighbours),
            partial(descent.meet, seed=round_number),
        )
        previous_edges = edges
        edges = stage_to_storage(
            join_blocks(edges.filter("kind != 'requests'"), candidates, descent.choose)
        )
        release(previous_edges)
        counts = dict(edges.groupBy("kind").sum("records").collect())
        n_new = counts.get("new edges", 0)
        n_old = counts.get("old edges", 0)
        log.info("Round %d found %d of %d edges", round_number, n_new, n_new + n_old)
        if n_new <= convergence_threshold * (n_new + n_old):
            break
    grouped_messages = block_vectors.union(
        map_blocks(edges.filter("kind != 'requests'"), descent.announce)
    ).groupBy(*BLOCK_KEYS)
    linked_nodes = stage_to_storage(
        grouped_messages.applyInArrow(
            lambda key, messages: _build_adjacency_lists(Block(key, messages), descent),
            _NODE_SCHEMA,
        )
    )
    release(edges, block_vectors)
    return NeighbourGraph(
        linked_nodes,
        nodes.select("fingerprint", "node"),
        members,
        widths.drop("circles"),
    )


class _NNDescent(NamedTuple):
    """The per-block steps of NN-descent, for vectors of one ``component`` dtype.

    Once a node's in-degree exceeds ``crowd``, it receives only a sample of its new incoming edges, those
    flagged ``announced``. A hub thus sends its vector once per block and receives a bounded number of vectors.
    """

    degree: int
    component: str

    @property
    def crowd(self) -> int:
        return _HUB_DEGREE_FACTOR * self.degree

    def pack(self, block: Block) -> Iterator[pa.Table]:
        yield block.parcels("vectors", self._from_rows(block))

    def seat_at_random(self, block: Block) -> Iterator[pa.Table]:
        """Assign each node to several random neighbourhoods, so that their overlap connects the graph."""
        local_vectors = self._from_rows(block)
        n_neighbourhoods = block.rows["circles"][0].as_py()
        rows, init_rounds = np.divmod(
            np.arange(_RANDOM_INIT_ROUNDS * len(local_vectors)), _RANDOM_INIT_ROUNDS
        )
        centres = init_rounds * n_neighbourhoods + (
            _hash_to_uniform(local_vectors["node"][rows], init_rounds)
            * n_neighbourhoods
        ).astype(np.int64)
        target_blocks = centres % block.blocks
        yield block.parcels(
            "seats",
            _make_records(
                _MEMBERSHIP_DTYPE, centres, local_vectors["node"][rows], True
            ),
            target_blocks,
        )
        yield _build_vector_messages(block, local_vectors, rows, target_blocks)

    def seat_neighbours(self, block: Block) -> Iterator[pa.Table]:
        """Add each edge's target to its source's neighbourhood, and the reverse for ``announced`` edges."""
        local_vectors = self.vectors(block)
        edges = _read_edges(block)
        requests = block.received("requests", _REQUEST_DTYPE)
        source_rows, requested_rows = (
            np.searchsorted(local_vectors["node"], node_ids)
            for node_ids in (edges["chooser"], requests["node"])
        )
        radii = np.where(
            np.bincount(source_rows, minlength=len(local_vectors)) < self.degree,
            np.inf,
            0,
        ).astype(np.float32)
        np.maximum.at(radii, source_rows, edges["distance"].copy())
        local_vectors["radius"], local_vectors["choosers"] = radii, np.bincount(
            requested_rows, requests["choosers"], len(local_vectors)
        )

        sampled = edges[edges["announced"]]
        target_blocks = get_block_ids(edges["node"][edges["announced"]], block.blocks)
        yield block.parcels(
            "seats",
            _make_records(
                _MEMBERSHIP_DTYPE, edges["chooser"], edges["node"], edges["fresh"]
            ),
        )
        yield block.parcels(
            "applicants",
            _make_records(
                _MEMBERSHIP_DTYPE, sampled["node"], sampled["chooser"], sampled["fresh"]
            ),
            target_blocks,
        )
        rows = np.append(requested_rows, source_rows[edges["announced"]])
        yield _build_vector_messages(
            block, local_vectors, rows, np.append(requests["block"], target_blocks)
        )

    def meet(self, block: Block, seed: int = 0) -> Iterator[pa.Table]:
        """Run the local join and emit each node's nearest candidates.

        Each neighbourhood randomly samples up to ``degree`` reverse neighbours, preferring new ones.
        """
        vector_records = self.vectors(block)
        reverse_neighbours = block.received("applicants", _MEMBERSHIP_DTYPE)
        sample_ranks = (
            _hash_to_uniform(
                reverse_neighbours["node"], reverse_neighbours["centre"] ^ seed
            )
            - reverse_neighbours["fresh"]
        )
        sampled = reverse_neighbours[
            _top_k_per_key(reverse_neighbours["centre"], sample_ranks, self.degree)
        ]
        source_rows, target_rows, distances = _find_candidate_pairs(
            vector_records,
            np.append(block.received("seats", _MEMBERSHIP_DTYPE), sampled),
        )
        nearest = _select_nearest_candidates(
            source_rows, target_rows, distances, self.degree
        )
        source_ids = vector_records["node"][source_rows[nearest]]
        target_ids = vector_records["node"][target_rows[nearest]]
        send_reverse = (
            _hash_to_uniform(source_ids, target_ids)
            * vector_records["choosers"][target_rows[nearest]]
            < self.crowd
        )
        candidates = _make_records(
            _EDGE_DTYPE, source_ids, target_ids, distances[nearest], True, send_reverse
        )
        yield block.parcels(
            "offers", candidates, get_block_ids(source_ids, block.blocks)
        )

    def choose(self, block: Block) -> Iterator[pa.Table]:
        """Keep the nearest of each node's current neighbours and candidates, and request their vectors."""
        edges = _read_edges(block)
        edges["fresh"] = False
        edges = np.append(edges, block.received("offers", _EDGE_DTYPE))
        source_rows, target_rows = (
            np.unique(edges[endpoint], return_inverse=True)[1]
            for endpoint in ("chooser", "node")
        )
        edges = edges[
            _select_nearest_candidates(
                source_rows, target_rows, edges["distance"], self.degree, edges["fresh"]
            )
        ]
        target_ids, in_degrees = np.unique(edges["node"], return_counts=True)
        requests = _make_records(_REQUEST_DTYPE, target_ids, block.number, in_degrees)
        yield block.parcels("new edges", edges[edges["fresh"]])
        yield block.parcels("old edges", edges[~edges["fresh"]])
        yield block.parcels(
            "requests", requests, get_block_ids(target_ids, block.blocks)
        )

    def announce(self, block: Block) -> Iterator[pa.Table]:
        edges = _read_edges(block)
        sampled = edges[edges["announced"]]
        yield block.parcels("old edges", edges)
        yield block.parcels(
            "chosen by", sampled, get_block_ids(sampled["node"], block.blocks)
        )

    def vectors(self, block: Block) -> np.ndarray:
        """Return the vector records received by the block, sorted by node id."""
        records = block.received("vectors", self._vector_record(block.width))
        return records.take(np.argsort(records["node"]))

    def _vector_record(self, width: int) -> np.dtype:
        return np.dtype(
            [
                ("node", "i8"),
                ("radius", "f4"),
                ("choosers", "f4"),
                ("vector", self.component, (width,)),
            ]
        )

    def _from_rows(self, block: Block) -> np.ndarray:
        rows = block.rows.sort_by("node")
        return _make_records(
            self._vector_record(block.width),
            rows["node"].to_numpy(),
            math.inf,
            0,
            unpack_vectors(rows),
        )


def _build_adjacency_lists(block: Block, descent: _NNDescent) -> pa.Table:
    """Return one row per node in the block, with its forward and reverse links."""
    local_vectors = descent.vectors(block)
    edges = _read_edges(block)
    reverse_edges = block.received("chosen by", _EDGE_DTYPE)
    reverse_edges = reverse_edges[
        _top_k_per_key(reverse_edges["node"], reverse_edges["distance"], descent.degree)
    ]
    rows = np.searchsorted(
        local_vectors["node"], np.append(edges["chooser"], reverse_edges["node"])
    )
    target_ids = np.append(edges["node"], reverse_edges["chooser"])
    order = np.lexsort((target_ids, rows))
    link_indices = order[find_run_offsets(rows[order], target_ids[order])[:-1]]
    return pa.table(
        {
            "node": local_vectors["node"],
            "width": np.full(len(local_vectors), block.width, np.int32),
            "block": np.full(len(local_vectors), block.number),
            "vector": to_binary_array(
                local_vectors["vector"].ravel(),
                block.width * np.arange(len(local_vectors) + 1),
            ),
            "links": to_list_array(
                target_ids[link_indices],
                np.bincount(rows[link_indices], minlength=len(local_vectors)),
            ),
        }
    )


def _make_records(dtype: np.dtype, *fields: np.ndarray | float) -> np.ndarray:
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields):
        records[name] = values
    return records


def _read_edges(block: Block) -> np.ndarray:
    return np.append(
        block.received("new edges", _EDGE_DTYPE),
        block.received("old edges", _EDGE_DTYPE),
    )


def _hash_to_uniform(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash each pair to a pseudorandom number in [0, 1) that is stable across task retries."""
    return (
        mix64(mix64(left.astype(np.uint64)) * GOLDEN_RATIO_64 + right.astype(np.uint64))
        >> 16
    ) / 2.0**48


def _build_vector_messages(
    block: Block, local_vectors: np.ndarray, rows: np.ndarray, target_blocks: np.ndarray
) -> pa.Table:
    """Build messages that send each row's vector once per target block, even if several neighbourhoods use it."""
    routing_keys = np.sort(target_blocks << 32 | rows)
    target_blocks, rows = np.divmod(
        routing_keys[_first_k_per_sorted_key(routing_keys, 1)], 1 << 32
    )
    return block.parcels("vectors", local_vectors.take(rows), target_blocks)


def _top_k_per_key(keys: np.ndarray, ranks: np.ndarray, limit: int) -> np.ndarray:
    order = np.lexsort((ranks, keys))
    return order[_first_k_per_sorted_key(keys[order], limit)]


def _first_k_per_sorted_key(sorted_keys: np.ndarray, limit: int) -> np.ndarray:
    offsets = find_run_offsets(sorted_keys)
    return concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), limit))


def _select_nearest_candidates(
    source_rows: np.ndarray,
    target_rows: np.ndarray,
    distances: np.ndarray,
    limit: int,
    is_new: np.ndarray | bool = True,
) -> np.ndarray:
    """Return the indices of each source's nearest distinct targets, preferring the old edge among duplicates.

    Sources and targets are row numbers, and a distance's bit pattern sorts in the same order as its
    value, so each sort needs only one packed key.
    """
    pair_keys = source_rows << 32 | target_rows << 1
    order = np.argsort(pair_keys | is_new)
    distinct = order[_first_k_per_sorted_key(pair_keys[order], 1)]
    ranked = distinct[
        np.argsort(
            source_rows[distinct] << 32 | distances[distinct].view(np.int32),
            kind="stable",
        )
    ]
    return ranked[_first_k_per_sorted_key(source_rows[ranked], limit)]


def _find_candidate_pairs(
    vector_records: np.ndarray, memberships: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the source rows, target rows and distances of the candidate pairs in each neighbourhood.

    A pair qualifies if at least one node is new to the neighbourhood and the target is within the source's radius.
    """
    memberships = memberships[np.argsort(memberships["centre"], kind="stable")]
    offsets = find_run_offsets(memberships["centre"])
    member_rows = np.searchsorted(vector_records["node"], memberships["node"])
    sizes = np.diff(offsets)
    vectors = np.ascontiguousarray(vector_records["vector"])
    is_new = memberships["fresh"].copy()
    pair_batches = [(member_rows[:0], member_rows[:0], vector_records["radius"][:0])]
    for size in np.unique(sizes).tolist():
        group_starts = offsets[:-1][sizes == size]
        batch_size = max(1, _PAIRS_PER_BATCH // size**2)
        for start in range(0, len(group_starts), batch_size):
            indices = group_starts[start : start + batch_size, None] + np.arange(size)
            groups, sources, targets, distances = _find_pairs_within_radius(
                vectors[member_rows[indices]],
                vector_records["radius"][member_rows[indices]],
            )
            sources = indices[groups, sources]
            targets = indices[groups, targets]
            is_candidate = (is_new[sources] | is_new[targets]) & (
                member_rows[sources] != member_rows[targets]
            )
            pair_batches.append(
                (
                    member_rows[sources[is_candidate]],
                    member_rows[targets[is_candidate]],
                    distances[is_candidate],
                )
            )
    return tuple(map(np.concatenate, zip(*pair_batches)))


def _find_pairs_within_radius(
    points: np.ndarray, radii: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Find the pairs whose target is within the source's radius, for a batch of neighbourhoods.

    Returns each pair's neighbourhood index, source index, target index and distance. Each neighbourhood
    is centred on its first point and rescaled, so single precision is sufficient regardless of its spread.
    """
    with np.errstate(over="ignore"):
        half_deltas = points / 2 - points[:, :1] / 2
        scales = np.abs(half_deltas).max(
            axis=(1, 2), initial=np.finfo(half_deltas.dtype).tiny
        )
        normalized = (half_deltas / scales[:, None, None]).astype(
            np.float32, copy=False
        )
        products = normalized @ np.ascontiguousarray(normalized.transpose(0, 2, 1))
        squared_norms = np.einsum("cii->ci", products).copy()
        products -= squared_norms[:, None, :] / 2
        thresholds = (squared_norms - (radii / 2 / scales[:, None]) ** 2).astype(
            np.float32
        ) / 2
        groups, sources, targets = np.unravel_index(
            np.flatnonzero(products > thresholds[:, :, None]), products.shape
        )
        distances = (
            np.sqrt(
                np.abs(
                    squared_norms[groups, sources]
                    - 2 * products[groups, sources, targets]
                )
            )
            * 2
            * scales[groups]
        )
        return groups, sources, targets, distances.astype(np.float32)
