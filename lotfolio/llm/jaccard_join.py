"""An exact Jaccard self-join of documents on word shingles.

With shingles sorted by ascending frequency, two similar sets must share two shingles within short *prefixes*.
Finding these candidates is an overlap join, solved with the size-aware algorithm of Deng, Tao and Li ("Overlap
set similarity joins with theoretical guarantees"): small prefixes are joined on their two-element subsets,
large ones scan the inverted lists, and the size boundary is chosen to minimise the cost for the corpus.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from lotfolio.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from lotfolio.llm.blocks import Blocks, count_corpus_keys, lookup_key_counts
from lotfolio.llm.frames import BATCH_BYTES, stage_to_storage
from lotfolio.llm.linking import (
    CELL_MEMBERS,
    Cell,
    link_groups,
    find_candidate_cell_pairs,
    decode_payload,
    build_posting_lists,
)
from lotfolio.llm.texts import Texts
from lotfolio.operators.relational import latest_per_key, lookup_join

_OVERLAP = 2
_MAX_SIZE_BOUNDARY = 256
_MATRIX_CELLS = 1 << 22
_ITEM_SCHEMA = (
    "block long, place long, id long, size long, fingerprint binary, family long, signatures array<long>, "
    "payload binary"
)
_SUBSETS_SQL = """
    flatten(transform(signatures, (later, place) ->
        transform(slice(signatures, 1, place), earlier -> xxhash64(earlier, later))))
"""


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    boundary: int | None = None,
    cell_members: int = CELL_MEMBERS,
    block_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_shingles``, ``n_links``, ``component_id`` and ``kept`` per row.

    Each document is represented by the set of 64-bit hashes of its ASCII-lowercased shingles of
    ``shingle_words`` words; a shorter document is a single shingle. Two documents are linked when their
    Jaccard similarity is at least ``min_percent`` percent. ``n_links`` counts the other directly linked
    rows, ``component_id`` is the smallest id in the connected component, and ``kept`` marks the row with
    that id (only one copy if the row is duplicated).

    A document with no words or a null id has no links and is kept. Different texts with the same id
    count as one document when computing components. ``boundary`` overrides the maximum size of a small
    prefix; like ``cell_members`` and ``block_bytes``, it does not affect the result.
    Texts are never truncated, and the cost of reading one is linear in its length.
    """
    blocks = Blocks.of(docs.select("doc_id", "text"), block_bytes)
    groups = _group_similar_sets(
        _build_link_items(blocks, shingle_words, min_percent),
        min_percent,
        boundary,
        cell_members,
    )
    return groups.selectExpr(
        "id AS doc_id", "size AS n_shingles", "n_links", "component_id", "leads AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_near_duplicate_groups`` marks as kept, preserving all columns."""
    blocks = Blocks.of(docs)
    items = _build_link_items(blocks, shingle_words, min_percent)
    duplicate_keys = (
        _group_similar_sets(items, min_percent, None, CELL_MEMBERS)
        .filter("NOT leads")
        .select("row_key")
    )

    def drop_block_duplicates(_, block_docs, duplicates):
        return block_docs.filter(
            ~np.isin(np.arange(len(block_docs)), duplicates["place"].to_numpy())
        )

    return blocks.rewritten(
        items.select("row_key", "block", "place").join(duplicate_keys, "row_key"),
        drop_block_duplicates,
    )


def _build_link_items(
    blocks: Blocks, shingle_words: int, min_percent: int
) -> DataFrame:
    """Build each document's shingle set in the schema that ``link_groups`` expects."""
    if shingle_words < 1 or not 50 < min_percent <= 100:
        raise ValueError(
            "shingle_words must be positive, and min_percent above 50 and at most 100"
        )
    key_space = blocks.short_keys

    def extract_shingle_keys(block_docs):
        return key_space.keys(
            _build_shingle_sets(Texts.of(block_docs["text"]), shingle_words)[0]
        )

    def build_block_items(block_id, block_docs, key_counts):
        shingles, offsets = _build_shingle_sets(
            Texts.of(block_docs["text"]), shingle_words
        )
        doc_freqs = lookup_key_counts(key_space.keys(shingles), key_counts)
        summaries = [
            _summarize_shingle_set(
                shingles[start:end], doc_freqs[start:end], min_percent
            )
            for start, end in pairwise(offsets)
        ]
        fingerprints, families, prefixes, payloads = zip(*summaries)
        return pa.table(
            {
                "block": np.full(len(summaries), block_id),
                "place": np.arange(len(summaries)),
                "id": block_docs["doc_id"],
                "size": np.diff(offsets),
                "fingerprint": pa.array(fingerprints, pa.binary()),
                "family": pa.array(families, pa.int64()),
                "signatures": pa.array(prefixes, pa.list_(pa.int64())),
                "payload": pa.array(payloads, pa.binary()),
            }
        )

    items = blocks.map_with(
        count_corpus_keys(blocks, extract_shingle_keys, key_space),
        build_block_items,
        _ITEM_SCHEMA,
    )
    return stage_to_storage(items.withColumn("row_key", monotonically_increasing_id()))


def _build_shingle_sets(
    texts: Texts, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text, and the per-text offsets."""
    words = texts.lowered().words()
    hashes = np.append(words.hashes(), np.zeros(shingle_words, np.uint64))
    n_words = np.diff(words.offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    shingle_starts = concat_ranges(words.offsets[:-1], n_shingles)
    text_lengths = np.repeat(n_words, n_shingles)
    shingles = np.zeros(len(shingle_starts), np.uint64)
    for position in range(shingle_words):
        shingles = shingles * GOLDEN_RATIO_64 + hashes[shingle_starts + position] * (
            position < text_lengths
        )
    shingles = mix64(shingles)
    offsets = lengths_to_offsets(n_shingles)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets] = True
    distinct_indices = np.flatnonzero(is_first_occurrence[:-1])
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _summarize_shingle_set(
    shingles: np.ndarray, doc_freqs: np.ndarray, min_percent: int
) -> tuple:
    """Return a set's fingerprint and, if it can match a different set, its family, prefix and shared shingles.

    Shingles unique to one document sort first in the prefix but can never match, so they are omitted.
    Equal-sized sets that differ only in those shingles have the same similarity to every other set. If
    they also match each other, as documents generated from one template do, they share a fingerprint and
    are searched only once.
    """
    if not len(shingles):
        return None, None, None, None
    size = len(shingles)
    shared = shingles[doc_freqs > 1].view(np.int64)
    doc_freqs = doc_freqs[doc_freqs > 1]
    matches_equivalent_sets = 100 * len(shared) >= min_percent * (
        2 * size - len(shared)
    )
    fingerprint = xxhash.xxh3_128_digest(
        shared if matches_equivalent_sets else shingles, seed=size
    )
    min_overlap = -(-size * min_percent // 100)
    if (slack := len(shared) - min_overlap) < 0 or min_overlap < _OVERLAP:
        return fingerprint, None, None, None
    prefix_indices = np.argsort(doc_freqs, kind="stable")[: slack + _OVERLAP]
    # Near-duplicates differ in their rarest shingles, but share the first prefix shingle over half as frequent as the last.
    family = shared[
        prefix_indices[
            np.argmax(2 * doc_freqs[prefix_indices] > doc_freqs[prefix_indices[-1]])
        ]
    ]
    return fingerprint, family, shared[prefix_indices], shared.tobytes()


def _group_similar_sets(
    items: DataFrame, min_percent: int, boundary: int | None, cell_members: int
) -> DataFrame:
    def find_candidate_tiles(signature_sets: DataFrame) -> DataFrame:
        signature_sets = stage_to_storage(
            signature_sets.withColumn("prefix", F.size("signatures"))
        )
        postings = build_posting_lists(signature_sets, F.max("prefix").alias("prefix"))
        size_boundary = (
            choose_size_boundary(signature_sets, postings)
            if boundary is None
            else boundary
        )
        scanned_pairs = find_candidate_cell_pairs(
            postings.filter(col("prefix") > size_boundary), postings
        )
        large_prefix_pairs = (
            scanned_pairs.groupBy("cell_a", "cell_b")
            .count()
            .filter(col("count") >= _OVERLAP)
            .drop("count")
        )
        # Guard the expression as well as filtering: Spark infers a filter from the explode and evaluates it on every row.
        is_small = col("prefix") <= size_boundary
        subset_postings = build_posting_lists(
            signature_sets.filter(is_small).withColumn(
                "signatures", when(is_small, expr(_SUBSETS_SQL))
            )
        )
        return large_prefix_pairs.union(
            find_candidate_cell_pairs(subset_postings, subset_postings)
        )

    def verify_pairs(left: Cell, right: Cell) -> np.ndarray:
        overlaps = _intersection_sizes(left, right)
        return 100 * overlaps >= min_percent * (
            np.add.outer(left.sizes, right.sizes) - overlaps
        )

    return link_groups(
        items,
        find_candidate_tiles,
        verify_pairs,
        cell_members,
        find_family_cliques(items, min_percent, cell_members),
    )


def find_family_cliques(
    items: DataFrame, min_percent: int, family_size_threshold: int
) -> DataFrame | None:
    """Return ``row_key`` and ``clique`` for sets near the centroid of a large family, or None if no family is large.

    A family is large if it has more than ``family_size_threshold`` distinct fingerprints. Its centroid is
    the set of shingles found in a majority of its rows, so it is at most twice their average size. By the
    triangle inequality, sets within half the Jaccard distance threshold of one centroid all match each
    other, which avoids pairwise comparisons in very large groups of near-duplicates.
    """
    family_items = items.filter("family IS NOT NULL")
    family_sizes = family_items.groupBy("family").agg(
        count("*").alias("rows"), count_distinct("fingerprint").alias("sets")
    )
    large_families = stage_to_storage(
        family_sizes.filter(col("sets") > family_size_threshold)
    )
    if large_families.isEmpty():
        return None
    family_shingles = lookup_join(
        family_items, large_families, "family", "inner"
    ).withColumn("shingle", explode(decode_payload("long")))
    shingle_counts = family_shingles.groupBy(
        xxhash64("family").alias("clique"), "rows", "shingle"
    ).count()
    majority_shingles = stage_to_storage(shingle_counts.filter("2 * count > rows"))
    centroids = majority_shingles.groupBy("clique").agg(
        collect_list("shingle").alias("centre")
    )
    # A near-duplicate missing the shingle used as its group's family key is keyed by another centroid shingle.
    largest_cliques = latest_per_key(
        majority_shingles.selectExpr("shingle AS family", "clique", "rows"),
        ["family"],
        ["rows", "clique"],
    )
    candidates = lookup_join(
        family_items, largest_cliques, "family", "inner"
    ).withColumn("shingles", decode_payload("long"))
    overlap = F.size(array_intersect("shingles", "centre")).cast("long")
    # Equivalent to a Jaccard similarity with the centroid of at least (min_percent + 100) / 2 percent.
    is_near_centroid = (300 + min_percent) * overlap >= (100 + min_percent) * (
        col("size") + F.size("centre")
    )
    return (
        lookup_join(candidates, centroids, "clique", "inner")
        .filter(is_near_centroid)
        .select("row_key", "clique")
    )


def choose_size_boundary(signature_sets: DataFrame, postings: DataFrame) -> int:
    """Return the ``prefix`` size that minimises the subsets enumerated up to it plus the postings scanned above it."""
    posting_lengths = postings.groupBy("signature").count()
    scan_costs = lookup_join(postings, posting_lengths, "signature").selectExpr(
        "prefix", "-count AS cost"
    )
    enumeration_costs = signature_sets.selectExpr(
        "prefix", "bigint(prefix) * (prefix - 1) DIV 2 AS cost"
    )
    costs = (
        enumeration_costs.union(scan_costs)
        .filter(col("prefix") <= _MAX_SIZE_BOUNDARY)
        .groupBy("prefix")
        .sum("cost")
    )
    cost_if_small = np.zeros(_MAX_SIZE_BOUNDARY + 1)
    for prefix_size, cost in costs.collect():
        cost_if_small[prefix_size] = cost
    return int(cost_if_small.cumsum().argmin())


def _intersection_sizes(left: Cell, right: Cell) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the cells' incidence matrices over their shared shingles."""
    sets = [
        np.frombuffer(payload, np.int64) for payload in left.payloads + right.payloads
    ]
    row_indices = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    shingles, col_indices = np.unique(np.concatenate(sets), return_inverse=True)
    in_cell = np.zeros((2, len(shingles)), bool)
    in_cell[(row_indices >= len(left.ids)).view(np.uint8), col_indices] = True
    in_both = in_cell.all(axis=0)
    shared_entries = np.flatnonzero(in_both[col_indices])
    row_indices = row_indices[shared_entries]
    col_indices = (in_both.cumsum() - 1)[col_indices[shared_entries]]
    overlaps = np.zeros((len(left.ids), len(right.ids)), np.int64)
    chunk_width = _MATRIX_CELLS // len(sets)
    for start in range(0, n_shared := int(in_both.sum()), chunk_width):
        incidence = np.zeros(
            (len(sets), min(chunk_width, n_shared - start)), np.float32
        )
        in_chunk = (col_indices >= start) & (col_indices < start + chunk_width)
        incidence[row_indices[in_chunk], col_indices[in_chunk] - start] = 1
        overlaps += (incidence[: len(left.ids)] @ incidence[len(left.ids) :].T).astype(
            np.int64
        )
    return overlaps
