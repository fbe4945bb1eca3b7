"""Verify candidate pairs and group them into connected components, for any similarity measure.

Exact duplicates are first collapsed into one member. Members that are likely to be similar (a
*family*) are bucketed into *cells* of bounded size, and candidates are generated per cell rather than
per member. Each cell pair (a *tile*) is verified in a single task, which returns a link count and one
edge per member. Tiles are assigned to tasks by size, so a very large group of near-duplicates is
balanced across many tasks and its pairs are never materialized as rows. Comparisons are skipped
entirely within the group's core, a *clique* whose members are guaranteed to link with each other.
"""

from collections.abc import Callable, Iterator
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from lotfolio.llm.arrays import from_binary_array
from lotfolio.llm.frames import stage_to_storage, with_prefix_sum
from lotfolio.operators.components import connected_components
from lotfolio.operators.relational import broadcast_if_small, lookup_join, tiled_join
from lotfolio.runtime import parallelism

CELL_MEMBERS = 1024
_MEMBER_BYTES = 2048
_NO_CLIQUE = 0
_LINK_COLUMNS = ("row_key", "id", "links", "root")


class Cell(NamedTuple):
    """The members of one cell, in columnar form."""

    row_keys: tuple[int, ...]
    ids: tuple[int, ...]
    copies: tuple[int, ...]
    sizes: tuple[int, ...]
    payloads: tuple[bytes, ...]


def link_groups(
    items: DataFrame,
    find_tiles: Callable[[DataFrame], DataFrame],
    verify: Callable[[Cell, Cell], np.ndarray],
    cell_members: int = CELL_MEMBERS,
    cliques: DataFrame | None = None,
) -> DataFrame:
    """Return each item's ``row_key``, ``id`` and ``size`` with ``n_links``, ``component_id`` and ``leads``.

    ``items`` is a materialized table with a unique ``row_key``, an ``id``, a ``fingerprint`` shared by
    exact duplicates (null: never linked), a ``family`` (null: linked to exact duplicates only), an array
    of ``signatures``, and the ``size`` and binary ``payload`` that ``verify`` uses to build a tile's
    adjacency matrix. ``find_tiles`` maps rows of ``cell``, ``clique`` and ``signatures`` to pairs of
    ``cell_a`` and ``cell_b``. ``leads`` marks one representative row per component. Items with a null
    id are never linked.

    ``cliques`` optionally maps row keys to a ``clique`` whose members are known to link with each other.
    These members are compared only with items outside their clique.
    """
    masked_items = items.withColumn(
        "fingerprint", when(col("id").isNotNull(), col("fingerprint"))
    )
    comparable = masked_items.filter("fingerprint IS NOT NULL")
    members = _deduplicate_members(comparable)
    if cliques is not None:
        members = members.join(cliques, "row_key", "left").withColumn(
            "family", coalesce("clique", "family")
        )
    members = stage_to_storage(_assign_cells(members, cell_members))
    placed = members.filter("cell IS NOT NULL").drop("fingerprint", "family", "size")
    member_signatures = placed.join(items.select("row_key", "signatures"), "row_key")
    clique = lit(_NO_CLIQUE) if cliques is None else coalesce("clique", lit(_NO_CLIQUE))
    tiles = find_tiles(
        member_signatures.select("cell", clique.alias("clique"), "signatures")
    )
    links = _verified(
        assign_tiles_to_tasks(tiles, members),
        placed,
        items.select("row_key", "size", "payload"),
        verify,
    )
    links = stage_to_storage(
        links if cliques is None else links.union(_compute_clique_links(placed))
    )
    components = connected_components(
        links.selectExpr("id AS node_a", "root AS node_b")
    ).toDF("id", "component")
    groups = (
        members.join(
            links.groupBy("row_key").agg(F.sum("links").alias("links")),
            "row_key",
            "left",
        )
        .join(components, "id", "left")
        .selectExpr(
            "fingerprint",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(component, id) AS component_id",
            "if(component < id, NULL, row_key) AS leader",
        )
    )
    item_columns = "row_key", "id", "size"
    grouped = lookup_join(comparable, groups, "fingerprint", "inner")
    singletons = masked_items.filter("fingerprint IS NULL").selectExpr(
        *item_columns, "0L", "id", "true"
    )
    return grouped.selectExpr(
        *item_columns, "n_links", "component_id", "row_key <=> leader AS leads"
    ).union(singletons)


def decode_payload(element_type: str) -> Column:
    """Decode the binary ``payload`` column into an array of ``long`` or ``double``."""

    @arrow_udf(f"array<{element_type}>")
    def unpack(payloads: pa.Array) -> pa.Array:
        values, offsets = from_binary_array(
            payloads, {"long": "<i8", "double": "<f8"}[element_type]
        )
        return pa.ListArray.from_arrays(offsets, values)

    return unpack("payload")


def build_posting_lists(member_signatures: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Build an inverted index of the signatures shared by multiple members, with a ``members`` count per cell."""
    entries = member_signatures.withColumn("signature", explode("signatures")).drop(
        "signatures"
    )
    shared = (
        entries.groupBy("signature").count().filter("count > 1").select("signature")
    )
    postings = lookup_join(entries, shared, "signature", "left_semi").groupBy(
        "signature", "cell", "clique"
    )
    return stage_to_storage(postings.agg(count("*").alias("members"), *extra_aggs))


def find_candidate_cell_pairs(probes: DataFrame, postings: DataFrame) -> DataFrame:
    """Return a row of ``cell_a`` and ``cell_b`` for each signature shared by two members of those cells.

    Posting lists are split by clique, and a clique's list is probed only from outside that clique.
    """
    probes = probes.selectExpr(
        "signature", "cell AS cell_a", "clique AS own_clique", "members"
    )
    cliques = broadcast_if_small(
        postings.filter(col("clique") != _NO_CLIQUE)
        .select("signature", "clique")
        .distinct()
    )
    cross_clique_probes = lookup_join(probes, cliques, "signature", "inner").filter(
        "clique != own_clique"
    )
    probes = probes.withColumn("clique", lit(_NO_CLIQUE)).unionByName(
        cross_clique_probes
    )
    matches = tiled_join(
        probes,
        postings.selectExpr("signature", "clique", "cell AS cell_b"),
        ["signature", "clique"],
    )
    return matches.filter("cell_a != cell_b OR members > 1").select("cell_a", "cell_b")


def assign_tiles_to_tasks(tiles: DataFrame, members: DataFrame) -> DataFrame:
    """Return the ``low`` cell, ``high`` cell and assigned ``task`` of each distinct tile.

    Tiles are weighted using each member's ``cell`` and ``size``, then sorted and split into ranges of
    equal weight, so no task exceeds its share by more than one tile.
    """
    cell_weights = members.groupBy("cell").agg(ceil(_room()))
    tiles = tiles.selectExpr(
        "least(cell_a, cell_b) AS low", "greatest(cell_a, cell_b) AS high"
    ).distinct()
    for side in ("low", "high"):
        tiles = lookup_join(
            tiles, cell_weights.toDF(side, f"{side}_room"), side, "inner"
        )
    tiles = stage_to_storage(
        tiles.selectExpr(
            "low", "high", "low_room + if(low = high, 0, high_room) AS weight"
        )
    )
    (total_weight,) = tiles.agg(F.sum("weight")).first()
    ordered = with_prefix_sum(tiles, ["low", "high"], col("weight"))
    midpoint = (col("total_before") + col("weight") / 2) / (total_weight or 1)
    return ordered.select(
        "low",
        "high",
        (midpoint * parallelism(tiles.sparkSession)).cast("int").alias("task"),
    )


def _room() -> Column:
    """Return an aggregate that sums member weights. An oversized member counts as several."""
    return F.sum(greatest(lit(1), 8 * col("size") / _MEMBER_BYTES))


def _deduplicate_members(items: DataFrame) -> DataFrame:
    first = F.min(struct("id", "row_key", "family", "size")).alias("first")
    deduplicated = items.groupBy("fingerprint").agg(first, count("*").alias("copies"))
    return deduplicated.select("fingerprint", "first.*", "copies")


def _assign_cells(members: DataFrame, cell_members: int) -> DataFrame:
    """Hash-partition each family into as many cells as its total weight requires."""
    with_family = members.filter("family IS NOT NULL")
    cell_counts = with_family.groupBy("family").agg(
        ceil(_room() / cell_members).alias("cells")
    )
    cell = xxhash64("family", pmod(xxhash64("fingerprint"), col("cells")))
    placed = (
        lookup_join(with_family, cell_counts, "family", "inner")
        .withColumn("cell", cell)
        .drop("cells")
    )
    return placed.unionByName(
        members.filter("family IS NULL"), allowMissingColumns=True
    )


def _compute_clique_links(placed: DataFrame) -> DataFrame:
    clique_members = placed.filter("clique IS NOT NULL")
    totals = clique_members.groupBy("clique").agg(
        F.sum("copies").alias("total"), F.min("id").alias("root")
    )
    return lookup_join(clique_members, totals, "clique", "inner").selectExpr(
        "row_key", "id", "total - copies AS links", "root"
    )


def _verified(
    tiles: DataFrame, placed: DataFrame, payloads: DataFrame, verify: Callable
) -> DataFrame:
    def verify_partition(batches):
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        links = (
            link
            for _, tile in groupby(rows, lambda row: row[:2])
            for link in _compute_tile_links(tile, verify)
        )
        while chunk := list(islice(links, 10_000)):
            yield pa.record_batch(list(np.array(chunk, np.int64).T), _LINK_COLUMNS)

    tile_cells = tiles.withColumn("cell", explode(array_distinct(array("low", "high"))))
    return (
        tile_cells.join(placed, "cell")
        .join(payloads, "row_key")
        .repartitionById(parallelism(tiles.sparkSession), "task")
        .sortWithinPartitions("low", "high", "cell")
        .select("low", "high", "cell", "row_key", "id", "copies", "size", "payload")
        .mapInArrow(
            verify_partition, ", ".join(f"{name} long" for name in _LINK_COLUMNS)
        )
    )


def _compute_tile_links(
    rows: Iterator[tuple], verify: Callable
) -> Iterator[tuple[int, int, int, int]]:
    """Yield the row key, id, link count and smallest reachable id of each linked member within a tile."""
    cells = [
        Cell(*zip(*(row[3:] for row in members)))
        for _, members in groupby(rows, lambda row: row[2])
    ]
    left, right = cells[0], cells[-1]
    adjacency = verify(left, right)
    if left is right:
        np.fill_diagonal(adjacency, False)
    if not adjacency.any():
        return
    counts = adjacency @ np.array(right.copies), np.array(left.copies) @ adjacency
    if left is right:
        np.fill_diagonal(adjacency, counts[0] > 0)
    for cell, n_links, roots in zip(
        cells,
        counts,
        _find_component_roots(adjacency, np.array(left.ids), np.array(right.ids)),
    ):
        for index in np.flatnonzero(n_links):
            yield cell.row_keys[index], cell.ids[index], n_links[index], roots[index]


def _find_component_roots(
    adjacency: np.ndarray, row_ids: np.ndarray, column_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find the smallest id reachable from each row and column of the matrix, using breadth-first search."""
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        rows = np.arange(len(row_ids)) == unvisited.argmax()
        columns = np.zeros(len(column_ids), bool)
        frontier = rows
        while frontier.any():
            reached = adjacency[frontier].any(axis=0) & ~columns
            frontier = adjacency[:, reached].any(axis=1) & ~rows
            rows, columns = rows | frontier, columns | reached
        row_ids[rows] = column_ids[columns] = min(
            row_ids[rows].min(), column_ids[columns].min()
        )
        unvisited &= ~rows
    return row_ids, column_ids
