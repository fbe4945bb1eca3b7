"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized across all unsorted groups."""

from typing import NamedTuple

import numpy as np

from lotfolio.llm.arrays import (
    sliding_uint64_view,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
)

SHALLOW_DEPTH = 18
_BUCKET_DEPTH = 2


class _Groups(NamedTuple):
    """Suffix groups to sort. Group ``i`` has ``sizes[i]`` consecutive ``members`` and starts at output index ``slots[i]``."""

    members: np.ndarray
    slots: np.ndarray
    sizes: np.ndarray

    def only(self, mask: np.ndarray) -> "_Groups":
        return type(self)(
            self.members[np.repeat(mask, self.sizes)],
            self.slots[mask],
            self.sizes[mask],
        )


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int, shallow_depth: int = SHALLOW_DEPTH
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of the padded ``data`` at ``starts`` by their first ``depth`` bytes.

    Returns the suffix array, as indices into ``starts``, and a mask of the entries whose first
    ``depth`` bytes equal those of the previous entry.
    """
    shallow_depth = min(shallow_depth, depth)
    groups = _multikey_quicksort(
        data, starts, _bucket_by_two_byte_prefix(data, starts), shallow_depth
    )
    order = np.empty(len(starts), np.int64)
    equals_previous = np.zeros(len(starts), bool)
    order[concat_ranges(groups.slots, groups.sizes)] = groups.members
    groups = groups.only(groups.sizes > 1)
    while len(groups.sizes):
        groups, is_leaf = _grow_blind_tries(data, starts, groups, shallow_depth, depth)
        order[concat_ranges(groups.slots, groups.sizes)] = groups.members
        equals_previous[
            concat_ranges(groups.slots[is_leaf] + 1, groups.sizes[is_leaf] - 1)
        ] = True
        groups = groups.only(~is_leaf & (groups.sizes > 1))
    return order, equals_previous


def _bucket_by_two_byte_prefix(data: np.ndarray, starts: np.ndarray) -> _Groups:
    prefixes = data[starts].astype(np.uint16) << 8 | data[starts + 1]
    members = np.argsort(prefixes, kind="stable")
    offsets = find_run_offsets(prefixes[members])
    return _Groups(members, offsets[:-1], np.diff(offsets))


def _extract_sort_keys(
    data: np.ndarray, starts: np.ndarray, depth: np.ndarray | int, max_depth: int
) -> np.ndarray:
    """Encode up to eight bytes of each suffix, from ``depth`` to ``max_depth``, as an order-preserving integer."""
    return sliding_uint64_view(data, ">")[starts + depth] >> (
        8 * np.maximum(depth + 8 - max_depth, 0)
    ).astype(np.uint64)


def _multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, groups: _Groups, max_depth: int
) -> _Groups:
    """Split the groups until each contains one suffix, or suffixes that share their first ``max_depth`` bytes.

    Each pass partitions every group three ways around a random pivot. Only the equal partition advances in depth.
    """
    members, slots, sizes = groups
    depths, keys = np.full(len(sizes), _BUCKET_DEPTH), _extract_sort_keys(
        data, starts[members], _BUCKET_DEPTH, max_depth
    )
    rng = np.random.default_rng(0)
    finished = [groups.only(sizes == 0)]
    while len(sizes):
        offsets = lengths_to_offsets(sizes)
        pivots = np.repeat(keys[offsets[:-1] + rng.integers(sizes)], sizes)
        partitions = [
            np.flatnonzero(mask)
            for mask in (keys < pivots, keys == pivots, keys > pivots)
        ]
        n_less, n_equal, n_greater = (
            np.diff(np.searchsorted(partition, offsets)) for partition in partitions
        )
        next_depths = np.minimum(depths + 8, max_depth)
        keys[partitions[1]] = _extract_sort_keys(
            data,
            starts[members[partitions[1]]],
            np.repeat(next_depths, n_equal),
            max_depth,
        )
        subgroups = _Groups(
            np.concatenate(partitions),
            np.concatenate([slots, slots + n_less, slots + n_less + n_equal]),
            np.concatenate([n_less, n_equal, n_greater]),
        )
        depths = np.concatenate([depths, next_depths, depths])
        is_unsorted = (subgroups.sizes > 1) & (depths < max_depth)
        sorted_groups = subgroups.only(~is_unsorted & (subgroups.sizes > 0))
        finished.append(sorted_groups._replace(members=members[sorted_groups.members]))
        unsorted_indices, slots, sizes = subgroups.only(is_unsorted)
        members, keys, depths = (
            members[unsorted_indices],
            keys[unsorted_indices],
            depths[is_unsorted],
        )
    return _Groups(*map(np.concatenate, zip(*finished)))


def _grow_blind_tries(
    data: np.ndarray,
    starts: np.ndarray,
    groups: _Groups,
    start_depth: int,
    max_depth: int,
) -> tuple[_Groups, np.ndarray]:
    """Add one leaf to each group's blind trie, and split the other members by where they branch from its path.

    A blind trie stores only the depth of each branching node and the byte of each branch. Comparing a member
    with the leaf gives its branch depth, which skips a long common prefix in a single step. Returns the
    branches in left-to-right order, and a mask of those that contain a leaf and the suffixes equal to it.
    """
    members, slots, sizes = groups
    member_starts = starts[members]
    leaf_starts = np.repeat(member_starts[lengths_to_offsets(sizes)[:-1]], sizes)
    branch_depths = _common_prefix_lengths(
        data, member_starts, leaf_starts, start_depth, max_depth
    )
    branch_bytes = data[member_starts + branch_depths].astype(np.int64)
    signs = np.where(
        branch_depths < max_depth,
        np.sign(branch_bytes - data[leaf_starts + branch_depths]),
        0,
    )
    # Sort order: smaller branches by increasing depth, then the leaf, then larger branches by decreasing depth.
    branch_keys = (
        max_depth + signs * (max_depth - branch_depths)
    ) * 256 + branch_bytes * np.abs(signs)
    sort_keys = (
        np.repeat(np.arange(len(sizes)), sizes) * (2 * max_depth + 1) * 256
        + branch_keys
    )
    order = np.argsort(sort_keys, kind="stable")
    offsets = find_run_offsets(sort_keys[order])
    run_starts = offsets[:-1]
    return (
        _Groups(
            members[order], concat_ranges(slots, sizes)[run_starts], np.diff(offsets)
        ),
        signs[order[run_starts]] == 0,
    )


def _common_prefix_lengths(
    data: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    start_depth: int,
    max_depth: int,
) -> np.ndarray:
    """Return common prefix lengths, capped at ``max_depth``, for suffix pairs whose first ``start_depth`` bytes match."""
    prefix_lengths = np.full(len(left), max_depth)
    pending = np.flatnonzero(left != right)
    for depth in range(start_depth, max_depth, 8):
        diff_bits = (
            sliding_uint64_view(data)[left[pending] + depth]
            ^ sliding_uint64_view(data)[right[pending] + depth]
        )
        is_mismatch = diff_bits != 0
        equal_bits = np.bitwise_count(
            ~diff_bits[is_mismatch] & (diff_bits[is_mismatch] - 1)
        )
        prefix_lengths[pending[is_mismatch]] = np.minimum(
            depth + equal_bits.astype(np.int64) // 8, max_depth
        )
        pending = pending[~is_mismatch]
    return prefix_lengths
