"""Hard negative mining for contrastive training: find rows of another label that score close to a positive.

Anchors and candidates are partitioned into blocks, and each pair of blocks is searched exactly with a
``CoordinateIndex``. Tasks emit only the top-k matches of each search, so the cross product is never shuffled.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    desc,
    floor,
    lit,
    size,
    sort_array,
    struct,
)

from lotfolio.functions.matrices import list_lengths
from lotfolio.llm.arrays import lengths_to_offsets
from lotfolio.llm.coordinate_index import CoordinateIndex
from lotfolio.llm.frames import stage_to_storage
from lotfolio.llm.vectors import to_fixed_point, stack_vectors, deduplicate_by_vec_id
from lotfolio.operators.relational import tile, top_per_key
from lotfolio.runtime import parallelism

_MIN_BLOCK_ROWS = 256
_SCORE_UPPER_BOUND = 1 << 62
_MATCH_COLUMNS = "anchor_id", "band", "vec_id", "score"


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    num_positives: int = 5,
    num_negatives: int = 3,
    min_percent: int = 50,
    max_percent: int = 95,
    scale: int = 256,
    block_rows: int = 16_384,
) -> DataFrame:
    """Build training triplets from rows with ``vec_id``, ``embedding`` and an integer ``label``.

    A row's score is its inner product with the anchor, with each component ``x`` quantized to
    ``floor(scale * x)``. Rows are ranked by descending score, then ascending id. An anchor's positives are the
    top ``num_positives`` other rows with the same label. Each positive is paired with the top ``num_negatives``
    rows of other labels that score between ``min_percent`` and ``max_percent`` of its score, inclusive; anything
    higher is too likely to be mislabelled. A positive with a score below zero therefore has no negatives.
    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id or label, or a vector that ``to_fixed_point`` rejects, are dropped. Vectors of different
    dimensions are never compared. Rows are deduplicated by id, keeping the smallest label and vector. Other
    columns are ignored, and empty input gives empty output. ``block_rows`` bounds memory per task and does not
    affect the result.
    """
    if (
        num_positives < 1
        or num_negatives < 1
        or not 0 <= min_percent < max_percent <= 100
    ):
        raise ValueError(
            "positives and negatives must be at least 1, and 0 <= min_percent < max_percent <= 100"
        )
    candidates = vectors.select(
        col("vec_id").cast("long"),
        col("label").cast("long"),
        to_fixed_point("embedding", scale).alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    candidates = stage_to_storage(
        deduplicate_by_vec_id(candidates.dropna(subset=["label", "vector"])).withColumn(
            "width", size("vector")
        )
    )
    block_rows = min(
        block_rows,
        max(
            candidates.count() // parallelism(candidates.sparkSession), _MIN_BLOCK_ROWS
        ),
    )
    anchors = candidates.filter("is_anchor")

    unbounded_bands = array(
        _make_score_band(lit(0), lit(-_SCORE_UPPER_BOUND), lit(_SCORE_UPPER_BOUND))
    )
    positive_matches = _find_top_matches(
        anchors.withColumn("bands", unbounded_bands),
        candidates,
        ["width", "label"],
        num_positives,
        block_rows,
    )
    positive_pairs = stage_to_storage(
        positive_matches.selectExpr(
            "anchor_id", "vec_id AS positive_id", "score AS positive_score"
        )
    )

    one_percent = col("positive_score").cast("decimal(20,0)") / 100
    negative_band = _make_score_band(
        col("positive_id"),
        ceil(min_percent * one_percent),
        floor(max_percent * one_percent),
    )
    pairs_by_anchor = positive_pairs.filter("positive_score >= 0").groupBy(
        col("anchor_id").alias("vec_id")
    )
    anchors_with_bands = anchors.join(
        pairs_by_anchor.agg(sort_array(collect_list(negative_band)).alias("bands")),
        "vec_id",
    )
    return (
        _find_top_matches(
            anchors_with_bands, candidates, ["width"], num_negatives, block_rows
        )
        .toDF("anchor_id", "positive_id", "negative_id", "negative_score", "rank")
        .join(positive_pairs, ["anchor_id", "positive_id"])
        .select(
            "anchor_id",
            "positive_id",
            "rank",
            "negative_id",
            "positive_score",
            "negative_score",
        )
    )


def _make_score_band(band_id: Column, low: Column, high: Column) -> Column:
    return struct(
        band_id.cast("long").alias("name"),
        low.cast("long").alias("low"),
        high.cast("long").alias("high"),
    )


def _find_top_matches(
    anchors: DataFrame,
    candidates: DataFrame,
    join_keys: Sequence[str],
    top_k: int,
    block_rows: int,
) -> DataFrame:
    """Return the ``top_k`` candidates matching on ``join_keys`` per anchor and score band, ranked by ``place``.

    If ``label`` is a join key, only the anchor itself is excluded. Otherwise all rows with its label are excluded.
    """
    exclude_col = "vec_id" if "label" in join_keys else "label"
    anchors, candidates, tile_keys = tile(
        stage_to_storage(anchors), candidates, join_keys, block_rows
    )
    tiles = anchors.groupBy(*tile_keys).cogroup(candidates.groupBy(*tile_keys))
    schema = ", ".join(f"{name} long" for name in _MATCH_COLUMNS)
    matches = tiles.applyInArrow(
        lambda anchor_block, candidate_block: _search_tile(
            anchor_block, candidate_block, exclude_col, top_k
        ),
        schema,
    )
    return top_per_key(matches, ["anchor_id", "band"], [desc("score"), "vec_id"], top_k)


def _search_tile(
    anchors: pa.Table, candidates: pa.Table, exclude_col: str, top_k: int
) -> pa.Table:
    results = [np.zeros((len(_MATCH_COLUMNS), 0), np.int64)]
    if len(anchors) and len(candidates):
        index = CoordinateIndex(
            candidates["vec_id"].to_numpy(),
            stack_vectors(candidates["vector"]),
            candidates[exclude_col].to_numpy(),
        )
        bands = anchors["bands"].combine_chunks()
        band_ids, lower_bounds, upper_bounds = (
            field.to_numpy() for field in bands.flatten().flatten()
        )
        ids = anchors["vec_id"].to_numpy()
        exclude_values = anchors[exclude_col].to_numpy()
        offsets = lengths_to_offsets(list_lengths(bands))
        for row, anchor in enumerate(stack_vectors(anchors["vector"])):
            band_slice = slice(offsets[row], offsets[row + 1])
            matches = index.search(
                anchor,
                exclude_values[row],
                lower_bounds[band_slice],
                upper_bounds[band_slice],
                top_k,
            )
            anchor_ids = np.full(len(matches.ids), ids[row])
            results.append(
                np.stack(
                    [
                        anchor_ids,
                        band_ids[band_slice][matches.bands],
                        matches.ids,
                        matches.scores,
                    ]
                )
            )
    return pa.table(dict(zip(_MATCH_COLUMNS, np.hstack(results))))
