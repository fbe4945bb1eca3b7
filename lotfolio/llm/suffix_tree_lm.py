"""Score texts with a word-level probabilistic suffix tree.

Based on Ron, Singer and Tishby, "The power of amnesia". Each pass over the corpus adds one tree level.
The tree's size scales with the corpus, so it stays distributed: counts and divergences are aggregated by
key range, and each block receives only the contexts that occur in it. Texts are tokenized only once and
dictionary-encoded: a block stores its distinct tokens, and an index into them for each position.

A context ``c`` seen ``n`` times and followed by ``t`` distinct words discounts each word's count by one and
interpolates with its next shorter suffix: ``P(w | c) = (max(n(c, w) - 1, 0) + t * P(w | suffix)) / n``.
The empty context is the additively smoothed unigram model.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lotfolio.llm.arrays import mix64, lengths_to_offsets, segment_sums
from lotfolio.llm.blocks import (
    COUNT_RESPONSE_SCHEMA,
    COUNT_REQUEST_SCHEMA,
    Blocks,
    KeySpace,
    build_count_responses,
    pack,
    parcels,
    unpack,
)
from lotfolio.llm.frames import BATCH_BYTES, stage_to_storage
from lotfolio.llm.texts import Texts

SMOOTHING = 0.1
# A context id has its key range in the high 32 bits and its rank within that range in the low 32 bits.
# Ids compress much better than hashes.
_ID_KEY_SPACE = KeySpace(64, 1 << 32)
_GAIN_SCHEMA = (
    "block long, key_range long, keys binary, gains binary, parents binary, depth long"
)
_SURPLUS_SCHEMA = "depth long, key_range long, key long, parent_range long, parent long, surplus double"
_SCORE_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
    "score double, mean_depth double"
)


class _Tokens(NamedTuple):
    """A block's dictionary-encoded tokens: sorted distinct ``keys``, and each position's index into them (``rows``).

    Text ``i`` covers the positions from ``offsets[i]`` up to ``offsets[i + 1]``.
    """

    keys: np.ndarray
    rows: np.ndarray
    offsets: np.ndarray


class _NGrams(NamedTuple):
    """A block's distinct n-grams of one length, with sorted hash ``keys`` and corpus-wide training ``counts``.

    Each n-gram seen in training is ``owned`` by exactly one block, which emits its statistics to avoid double counting.
    """

    keys: np.ndarray
    counts: np.ndarray
    owned: np.ndarray


class _Level(NamedTuple):
    """The token positions (``places``) in a block that follow a candidate context of ``depth`` tokens.

    Each position has an index into ``contexts`` and one into the (context, next token) ``pairs``.
    A pair's key is also the key of the longer context it forms. ``admitted`` is a mask over the previous
    level's frequent pairs that selects this level's contexts.
    """

    depth: int
    places: np.ndarray
    contexts: _NGrams
    context_rows: np.ndarray
    pairs: _NGrams
    pair_rows: np.ndarray
    admitted: np.ndarray


_TreeWalker = Callable[[_Tokens, pa.Table], Iterator[_Level]]


def score_with_suffix_tree(
    docs: DataFrame,
    held_out: Column,
    max_depth: int = 3,
    min_count: int = 8,
    min_divergence: float = 2.0,
    block_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Train on the rows that are not ``held_out`` (null is treated as false), and score every row.

    Tokens are 64-bit hashes of the ASCII-lowercased words, plus one end-of-text token per text. A null
    or empty text has only that token. Duplicate rows are each counted. A context of up to
    ``max_depth`` tokens is a candidate if it occurs at least ``min_count`` times, regardless of corpus size.
    It is retained if its predictions diverge from those of its suffix by at least ``min_divergence`` nats,
    summed over its occurrences, or if the surplus from its descendants covers the shortfall.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    the log10 probability of the text under the unigram model (``base_score``) and under the longest
    retained suffix at each token (``score``), and the ``mean_depth`` of those suffixes. If the training
    set is empty, every token is out of vocabulary and both scores are 0.
    """
    if min_count < 2:
        raise ValueError("min_count must be at least 2")
    flagged_df = docs.select(
        "doc_id", "text", held_out.eqNullSafe(True).alias("held_out")
    )
    blocks = Blocks.of(flagged_df, block_bytes, _tokenize_block)
    walk_tree = _make_tree_walker(0, min_count)
    unigram_counts_df = _aggregate_counts(_count_tokens(blocks), min_count)
    n_train, vocab_size = (
        total or 0
        for total in unigram_counts_df.agg(F.sum("n_sent"), F.sum("n_owned")).first()
    )
    level_dfs = [unigram_counts_df]
    for depth in range(1, max_depth + 1):
        next_walker = _make_tree_walker(depth, min_count)
        pair_counts_df = _aggregate_counts(
            _count_context_token_pairs(
                blocks, _build_messages("counts", *level_dfs), next_walker
            ),
            min_count,
        )
        if pair_counts_df.isEmpty():
            break
        walk_tree = next_walker
        level_dfs = [*level_dfs, pair_counts_df]
    messages_df = _build_messages("counts", *level_dfs)
    if len(level_dfs) > 1:
        counts_and_ids_df = messages_df.union(_build_messages("ids", *level_dfs[:-1]))
        escapes_df = _count_escapes(blocks, counts_and_ids_df, walk_tree)
        gains_df = _compute_kl_gains(
            blocks,
            counts_and_ids_df.union(_build_messages("escapes", escapes_df)),
            walk_tree,
            n_train,
            vocab_size + 1,
        )
        messages_df = messages_df.union(
            _build_messages(
                "escapes",
                _prune_contexts(
                    escapes_df, gains_df, len(level_dfs) - 1, min_divergence
                ),
            )
        )
    return _score_documents(blocks, messages_df, walk_tree, n_train, vocab_size + 1)


def _tokenize_block(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Tokenize a block into one row with its packed tokens and per-document ``doc_id`` and ``held_out`` lists."""
    tokens, offsets = Texts.of(docs["text"]).lowered().words().tokens()
    keys, rows = _unique_with_inverse(tokens)
    list_columns = {
        "doc_id": docs["doc_id"],
        "held_out": pc.struct_field(docs["rest"], "held_out"),
        "offsets": offsets,
    }
    return pa.record_batch(
        {
            "keys": pack(keys, lengths_to_offsets([len(keys)]), ascending=True),
            "rows": pack(rows, lengths_to_offsets([len(rows)])),
            **{
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in list_columns.items()
            },
        }
    )


def _unpack_tokens(docs: pa.Table) -> _Tokens:
    offsets = pc.list_flatten(docs["offsets"]).to_numpy()
    return _Tokens(
        unpack(docs["keys"], ascending=True)[0].view(np.uint64),
        unpack(docs["rows"])[0],
        offsets,
    )


def _get_training_mask(docs: pa.Table, tokens: _Tokens) -> np.ndarray:
    return np.repeat(
        ~pc.list_flatten(docs["held_out"]).to_numpy(), np.diff(tokens.offsets)
    )


def _compute_mark_ranks(mask: np.ndarray) -> np.ndarray:
    """Return the zero-based rank of the last true value at or before each position.

    Uses int32 where possible to reduce cache misses in later lookups.
    """
    ranks = np.cumsum(mask, dtype=np.int32 if len(mask) < 1 << 31 else np.int64)
    ranks -= 1
    return ranks


def _unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and the inverse indices, about twice as fast as ``np.unique``.

    Sorting values is faster than an argsort, so each index is packed into the low bits of its key.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    tagged = keys & ~index_mask
    tagged |= np.arange(len(keys), dtype=np.uint64)
    tagged.sort()
    tagged &= index_mask
    order = tagged.view(np.int64)
    sorted_keys = keys.take(order)
    if (
        sorted_keys[1:] < sorted_keys[:-1]
    ).any():  # Keys that differ only in their low bits may be out of order.
        correction = np.argsort(sorted_keys, kind="stable")
        order = order[correction]
        sorted_keys = sorted_keys[correction]
    is_first = np.ones(len(keys), bool)
    is_first[1:] = sorted_keys[1:] != sorted_keys[:-1]
    return sorted_keys.compress(is_first), _select_value_per_key(
        _compute_mark_ranks(is_first), order, len(keys)
    ).astype(np.intp)


def _select_value_per_key(
    values: np.ndarray, key_indices: np.ndarray, n_keys: int
) -> np.ndarray:
    selected = np.zeros(n_keys, values.dtype)
    selected[key_indices] = values
    return selected


def _find_representative_indices(mask: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each n-gram selected by ``mask``, in order, return the index of one of its occurrences in ``rows``."""
    matches = np.flatnonzero(mask.take(rows))
    return _select_value_per_key(
        matches,
        _compute_mark_ranks(mask).take(rows.take(matches)),
        np.count_nonzero(mask),
    )


def _build_messages(topic: str, *response_dfs: DataFrame) -> DataFrame:
    """Build messages for the requesting blocks, with the responses' ``topic`` column as the packed ``values``."""
    responses_df = reduce(DataFrame.union, response_dfs)
    return responses_df.select(
        "block",
        "depth",
        "key_range",
        lit(topic).alias("topic"),
        col(topic).alias("values"),
    )


def _read_messages(
    messages: pa.Table, topic: str, depth: int, ascending: bool = False
) -> np.ndarray:
    """Unpack a block's messages for one topic and depth, in ascending order of the requested keys."""
    matching = messages.filter(
        pc.and_(pc.equal(messages["topic"], topic), pc.equal(messages["depth"], depth))
    )
    return (
        unpack(matching.sort_by("key_range")["values"], ascending)[0]
        if len(matching)
        else np.zeros(0, np.int64)
    )


def _read_context_ids(messages: pa.Table, level: _Level) -> np.ndarray:
    return _read_messages(messages, "ids", level.depth - 1, ascending=True)[
        level.admitted
    ].view(np.uint64)


def _with_depth(depth: int, table: pa.Table) -> pa.Table:
    return table.append_column("depth", pa.array(np.full(len(table), depth)))


def _make_tree_walker(max_depth: int, min_count: int) -> _TreeWalker:
    """Return a function that yields a block's tree levels from the root down. The deepest level needs no pair counts."""

    def walk_tree(tokens, messages):
        def load_pairs(depth, keys, rows):
            encoded_counts = _read_messages(messages, "counts", depth)
            return (
                _NGrams(keys, encoded_counts >> 1, (encoded_counts & 1).astype(bool)),
                rows,
            )

        n_positions = len(tokens.rows)
        is_end = np.zeros(len(tokens.rows), bool)
        is_end[tokens.offsets[1:] - 1] = True
        root, rows = _NGrams(
            np.uint64([0]), np.int64([0]), np.array([False])
        ), np.broadcast_to(0, n_positions)
        level = _Level(
            0,
            np.arange(n_positions),
            root,
            rows,
            *load_pairs(0, tokens.keys, tokens.rows),
            np.array([True]),
        )
        yield level
        for depth in range(1, max_depth + 1):
            is_frequent = level.pairs.counts >= min_count
            is_candidate = is_frequent.copy()
            if depth > 1:
                # A lone end-of-text token is the start-of-text context. Longer contexts must not cross it.
                is_candidate[level.pair_rows[is_end.take(level.places)]] = False
            candidate_rows, extend_indices = np.flatnonzero(
                is_candidate
            ), np.flatnonzero(is_candidate.take(level.pair_rows))
            contexts = _NGrams(*(column.take(candidate_rows) for column in level.pairs))
            positions = level.places.take(extend_indices) + 1
            positions[positions == n_positions] = 0
            rows = (
                _compute_mark_ranks(is_candidate)
                .take(level.pair_rows.take(extend_indices))
                .astype(np.intp)
            )
            keys = tokens.keys.take(tokens.rows.take(positions)) ^ mix64(
                contexts.keys
            ).take(rows)
            level = _Level(
                depth,
                positions,
                contexts,
                rows,
                *load_pairs(depth, *_unique_with_inverse(keys)),
                is_candidate.compress(is_frequent),
            )
            yield level

    return walk_tree


def _count_tokens(blocks: Blocks) -> DataFrame:
    """Build count requests with each block's distinct tokens and their counts in its training texts."""
    key_space = blocks.whole_keys

    def count_block(block_id, docs):
        tokens = _unpack_tokens(docs)
        counts = np.bincount(
            tokens.rows[_get_training_mask(docs, tokens)], minlength=len(tokens.keys)
        )
        return _with_depth(0, parcels(block_id, key_space, tokens.keys, counts=counts))

    return blocks.map(count_block, f"{COUNT_REQUEST_SCHEMA}, depth long")


def _count_context_token_pairs(
    blocks: Blocks, messages_df: DataFrame, walk_tree: _TreeWalker
) -> DataFrame:
    """Build count requests with the pairs at each block's deepest level and their counts in its training texts."""
    key_space = blocks.whole_keys

    def count_block(block_id, docs, messages):
        tokens = _unpack_tokens(docs)
        *_, level = walk_tree(tokens, messages)
        rows = level.pair_rows[_get_training_mask(docs, tokens)[level.places]]
        counts = np.bincount(rows, minlength=len(level.pairs.keys))
        return _with_depth(
            level.depth, parcels(block_id, key_space, level.pairs.keys, counts=counts)
        )

    return blocks.map_with(
        messages_df, count_block, f"{COUNT_REQUEST_SCHEMA}, depth long"
    )


def _aggregate_counts(requests_df: DataFrame, min_count: int) -> DataFrame:
    """Return the global ``counts`` of each request's keys, and ``ids`` for those seen at least ``min_count`` times.

    Each count is encoded as ``2 * count + is_owner``, where the low bit is set only for the block that owns the key.
    """

    def sum_counts(requests):
        requests = requests.sort_by("block")
        keys, offsets = unpack(requests["keys"], ascending=True)
        (distinct_keys, key_indices), counts = (
            _unique_with_inverse(keys.view(np.uint64)),
            unpack(requests["counts"])[0],
        )
        totals = np.bincount(key_indices, counts).astype(np.int64)
        nonzero_indices = np.flatnonzero(counts)
        is_owner = np.zeros(len(keys), bool)
        is_frequent = totals >= min_count
        is_owner[
            _select_value_per_key(
                nonzero_indices, key_indices[nonzero_indices], len(distinct_keys)
            )[totals > 0]
        ] = True
        ids = (requests["key_range"][0].as_py() << 32) + np.cumsum(is_frequent)
        has_id = is_frequent[key_indices]
        extra_columns = {
            "depth": requests["depth"],
            "ids": pack(
                ids[key_indices[has_id]],
                lengths_to_offsets(segment_sums(has_id, offsets)),
                ascending=True,
            ),
            "n_sent": segment_sums(counts, offsets),
            "n_owned": segment_sums(is_owner, offsets),
        }
        responses = build_count_responses(
            requests, 2 * totals[key_indices] + is_owner, offsets
        )
        return pa.table(
            dict(zip(responses.column_names, responses.columns)) | extra_columns
        )

    schema = (
        f"{COUNT_RESPONSE_SCHEMA}, depth long, ids binary, n_sent long, n_owned long"
    )
    return stage_to_storage(
        requests_df.groupBy("key_range").applyInArrow(sum_counts, schema)
    )


def _count_escapes(
    blocks: Blocks, messages_df: DataFrame, walk_tree: _TreeWalker
) -> DataFrame:
    """Return each block's context ids (``keys``) and the number of distinct tokens that follow each (``escapes``)."""

    def count_block(block_id, docs, messages):
        _, *levels = walk_tree(_unpack_tokens(docs), messages)
        requests = []
        for level in levels:
            ids = _read_context_ids(messages, level)
            downcast_rows = level.context_rows.astype(np.min_scalar_type(len(ids)))
            rows = _select_value_per_key(
                downcast_rows, level.pair_rows, len(level.pairs.keys)
            )
            counts = np.bincount(rows.compress(level.pairs.owned), minlength=len(ids))
            requests.append(
                _with_depth(
                    level.depth, parcels(block_id, _ID_KEY_SPACE, ids, counts=counts)
                )
            )
        return pa.concat_tables(requests)

    def sum_counts(requests):
        ids, offsets = unpack(requests["keys"], ascending=True)
        ranks = ids - ids.min()
        escapes = np.bincount(ranks, unpack(requests["counts"])[0])[ranks]
        return requests.drop_columns("counts").append_column(
            "escapes", pack(escapes, offsets)
        )

    grouped_requests = blocks.map_with(
        messages_df, count_block, f"{COUNT_REQUEST_SCHEMA}, depth long"
    ).groupBy("depth", "key_range")
    return stage_to_storage(
        grouped_requests.applyInArrow(
            sum_counts,
            "block long, key_range long, keys binary, depth long, escapes binary",
        )
    )


def _compute_kl_gains(
    blocks: Blocks,
    messages_df: DataFrame,
    walk_tree: _TreeWalker,
    n_train: int,
    n_outcomes: int,
) -> DataFrame:
    """Compute partial ``gains`` that sum to each context's count times its Kullback-Leibler divergence from its suffix.

    Uses leave-one-out estimates, since sparse contexts would otherwise pass the threshold on noise alone.
    The block that owns a context treats every occurrence as a singleton pair, and the blocks that own repeated
    pairs emit corrections, so most blocks have nothing to shuffle. ``parents`` contains the suffix ids.
    """

    def compute_block_gains(block_id, docs, messages):
        root, *levels = walk_tree(_unpack_tokens(docs), messages)
        # Evaluate only one position per owned repeated pair, at its own depth and at all shallower depths.
        representatives = [
            _find_representative_indices(
                level.pairs.owned & (level.pairs.counts > 1), level.pair_rows
            )
            for level in levels
        ]
        is_needed = np.zeros(len(root.places), bool)
        probs = np.zeros(len(root.places))
        for level, owned_indices in zip(levels, representatives):
            is_needed[level.places[owned_indices]] = True
        positions = np.flatnonzero(is_needed)
        counts = root.pairs.counts[root.pair_rows[positions]]
        probs[positions] = (counts - 1 + SMOOTHING) / (
            n_train - 1 + SMOOTHING * n_outcomes
        )
        suffix_rows = np.zeros(len(probs), np.intp)
        suffix_ids = np.uint64([0])
        gain_tables = []
        for level, owned_indices in zip(levels, representatives):
            ids, pairs, (_, totals, is_owner) = (
                _read_context_ids(messages, level),
                level.pairs,
                level.contexts,
            )
            escapes = _read_messages(messages, "escapes", level.depth)
            owned_positions = level.places[owned_indices]
            suffix_probs = probs[owned_positions]
            needed_indices = np.flatnonzero(is_needed[level.places])
            positions = level.places[needed_indices]
            rows = level.context_rows[needed_indices]
            counts = pairs.counts[level.pair_rows[needed_indices]]
            probs[positions] = (counts - 2 + escapes[rows] * probs[positions]) / (
                totals[rows] - 1
            )

            singleton_gains = np.log(np.maximum(escapes - 1, 1) / (totals - 1))
            rows = level.context_rows[owned_indices]
            counts = pairs.counts[level.pair_rows[owned_indices]]
            corrections = counts * (
                np.log(probs[owned_positions] / suffix_probs) - singleton_gains[rows]
            )
            gains = is_owner * totals * singleton_gains + np.bincount(
                rows, corrections, len(ids)
            )

            should_emit = is_owner | (gains != 0)
            parents = suffix_ids[
                suffix_rows[
                    level.places[
                        _find_representative_indices(should_emit, level.context_rows)
                    ]
                ]
            ]
            suffix_rows = _select_value_per_key(
                level.context_rows, level.places, len(probs)
            )
            suffix_ids = ids
            packed = parcels(
                block_id,
                _ID_KEY_SPACE,
                ids[should_emit],
                gains=gains[should_emit].view(np.uint64),
                parents=parents,
            )
            gain_tables.append(_with_depth(level.depth, packed))
        return pa.concat_tables(gain_tables)

    return stage_to_storage(
        blocks.map_with(messages_df, compute_block_gains, _GAIN_SCHEMA)
    )


def _prune_contexts(
    escapes_df: DataFrame, gains_df: DataFrame, max_depth: int, min_divergence: float
) -> DataFrame:
    """Prune bottom-up, setting ``escapes`` to 0 where a subtree's divergence is below ``min_divergence`` per context."""

    def compute_surpluses(group_key, partial_gains, child_surpluses):
        partial_gains = partial_gains.sort_by("block")
        keys, key_indices = np.unique(
            unpack(partial_gains["keys"], ascending=True)[0], return_inverse=True
        )
        surpluses = (
            np.bincount(key_indices, unpack(partial_gains["gains"])[0].view(np.float64))
            - min_divergence
        )
        surpluses[
            np.searchsorted(keys, child_surpluses["parent"].to_numpy())
        ] += child_surpluses["credit"].to_numpy()
        parents = _select_value_per_key(
            unpack(partial_gains["parents"])[0], key_indices, len(keys)
        )
        group_columns = {
            name: np.full(len(keys), value.as_py())
            for name, value in zip(("depth", "key_range"), group_key)
        }
        parent_columns = {
            "parent_range": _ID_KEY_SPACE.range_of(parents.view(np.uint64)),
            "parent": parents,
        }
        return pa.table(
            {**group_columns, "key": keys, **parent_columns, "surplus": surpluses}
        ).filter(surpluses >= 0)

    def zero_pruned_escapes(escapes, retained_contexts):
        keys, offsets = unpack(escapes["keys"], ascending=True)
        retained_escapes = unpack(escapes["escapes"])[0] * np.isin(
            keys, retained_contexts["key"].to_numpy()
        )
        return escapes.select(["block", "key_range", "depth"]).append_column(
            "escapes", pack(retained_escapes, offsets)
        )

    def cogroup_by_range(left_df, right_df):
        return left_df.groupBy("depth", "key_range").cogroup(
            right_df.groupBy("depth", "key_range")
        )

    level_dfs = [gains_df.sparkSession.createDataFrame([], _SURPLUS_SCHEMA).limit(0)]
    for depth in range(max_depth, 0, -1):
        children_df = level_dfs[-1].selectExpr(
            "depth - 1 AS depth", "parent_range AS key_range", "parent", "surplus"
        )
        child_surpluses_df = children_df.groupBy("depth", "key_range", "parent").agg(
            F.sum("surplus").alias("credit")
        )
        level_dfs.append(
            stage_to_storage(
                cogroup_by_range(
                    gains_df.filter(col("depth") == depth), child_surpluses_df
                ).applyInArrow(compute_surpluses, _SURPLUS_SCHEMA)
            )
        )
    cogrouped = cogroup_by_range(
        escapes_df,
        reduce(DataFrame.union, level_dfs).select("depth", "key_range", "key"),
    )
    return stage_to_storage(
        cogrouped.applyInArrow(
            zero_pruned_escapes,
            "block long, key_range long, depth long, escapes binary",
        )
    )


def _score_documents(
    blocks: Blocks,
    messages_df: DataFrame,
    walk_tree: _TreeWalker,
    n_train: int,
    n_outcomes: int,
) -> DataFrame:
    """Score documents by interpolating each token's probability from the root to its longest retained context."""

    def score_block(_, docs, messages):
        tokens = _unpack_tokens(docs)
        root, *levels = walk_tree(tokens, messages)
        unigram_probs = (root.pairs.counts + SMOOTHING) / (
            n_train + SMOOTHING * n_outcomes
        )
        offsets = tokens.offsets
        probs = unigram_probs[tokens.rows]
        depths = np.zeros(len(tokens.rows), np.min_scalar_type(len(levels)))
        for depth, positions, contexts, rows, pairs, pair_rows, _ in levels:
            escapes = _read_messages(messages, "escapes", depth)
            retained = np.flatnonzero(
                (escapes > 0).take(rows) & (depths.take(positions) == depth - 1)
            )
            positions, rows, pair_rows = (
                column.take(retained) for column in (positions, rows, pair_rows)
            )
            backoff_mass = escapes.take(rows) * probs.take(positions)
            probs[positions] = (
                np.maximum(pairs.counts.take(pair_rows) - 1, 0) + backoff_mass
            ) / contexts.counts.take(rows)
            depths[positions] = depth
        return pa.table(
            {
                "doc_id": pc.list_flatten(docs["doc_id"]),
                "held_out": pc.list_flatten(docs["held_out"]),
                "n_tokens": np.diff(offsets),
                "n_known": segment_sums((root.pairs.counts > 0)[tokens.rows], offsets),
                "train_tokens": np.full(len(offsets) - 1, n_train),
                "base_score": segment_sums(
                    np.log10(unigram_probs)[tokens.rows], offsets
                ),
                "score": segment_sums(np.log10(probs), offsets),
                "mean_depth": segment_sums(depths, offsets) / np.diff(offsets),
            }
        )

    return blocks.map_with(messages_df, score_block, _SCORE_SCHEMA)
