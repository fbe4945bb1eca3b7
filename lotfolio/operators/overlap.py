"""Asset co-occurrence and account similarity. Both computations are exact."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from lotfolio.functions.numbers import null_to_zero
from lotfolio.operators.ordered import add_row_number
from lotfolio.operators.relational import (
    broadcast_if_small,
    lookup_join,
    add_column_suffix,
    tiled_join,
    top_per_key,
)
from lotfolio.operators.trades import PER_ACCOUNT_KEYS, filter_valid_trades
from lotfolio.runtime import checkpoint, group_rows

_PAIR_COLUMNS = ["asset_a", "asset_b"]


def assets_held_together(holdings: DataFrame, min_holders: int = 5) -> DataFrame:
    """Return asset pairs held together by at least ``min_holders`` accounts, with their ``lift``.

    To avoid generating every asset pair for very large accounts, up to ``min_holders - 1`` of each
    asset's largest holders (by asset count) are deferred. The smallest common holder of a qualifying
    pair is never deferred, so the pair is always generated as a candidate. Deferred accounts are
    then checked only against the candidate pairs.
    """
    positions = checkpoint(holdings.select(*PER_ACCOUNT_KEYS))
    account_sizes = positions.groupBy("account_id").agg(count("*").alias("width"))
    is_large = F.pow("width", 2) / 2 > group_rows(
        positions.sparkSession
    )  # Pair count exceeds the group size threshold.
    account_count, large_account_count = account_sizes.agg(
        count("*"), count_if(is_large)
    ).first()
    holder_counts = broadcast_if_small(
        positions.groupBy("asset")
        .agg(count("*").alias("holders"))
        .filter(col("holders") >= min_holders)
    )
    positions = lookup_join(positions, holder_counts, "asset", "left_semi")

    if large_account_count:
        large_account_positions = lookup_join(
            positions, account_sizes.filter(is_large), "account_id", "inner"
        )
        deferred = checkpoint(
            top_per_key(
                large_account_positions,
                ["asset"],
                [desc("width"), "account_id"],
                min_holders - 1,
            )
        )
        candidates = checkpoint(
            _count_common_holders(
                positions.join(deferred, list(PER_ACCOUNT_KEYS), "left_anti")
            )
        )
        pairs = _add_deferred_holder_counts(
            candidates, deferred, large_account_positions, min_holders
        )
    else:
        pairs = _count_common_holders(positions)

    pairs = pairs.filter(col("holders_both") >= min_holders)
    for side in "ab":
        pairs = lookup_join(
            pairs, add_column_suffix(holder_counts, side), f"asset_{side}"
        )
    lift = col("holders_both") / col("holders_a") * account_count / col("holders_b")
    return pairs.select(
        *_PAIR_COLUMNS, "holders_both", "holders_a", "holders_b", lift.alias("lift")
    )


def _count_common_holders(positions: DataFrame) -> DataFrame:
    return (
        tiled_join(
            add_column_suffix(positions, "a", "account_id"),
            add_column_suffix(positions, "b", "account_id"),
            ["account_id"],
        )
        .filter("asset_a < asset_b")
        .groupBy(*_PAIR_COLUMNS)
        .agg(count("*").alias("holders_both"))
    )


def _add_deferred_holder_counts(
    pairs: DataFrame, deferred: DataFrame, positions: DataFrame, min_holders: int
) -> DataFrame:
    """Add deferred accounts that hold both assets to the counts of pairs that can still reach ``min_holders``."""
    deferred_by_asset = deferred.groupBy("asset").agg(
        collect_list("account_id").alias("aside")
    )
    candidates = pairs
    for side in "ab":
        candidates = lookup_join(
            candidates, add_column_suffix(deferred_by_asset, side), f"asset_{side}"
        )
    deferred_accounts = array_union(
        *(coalesce(f"aside_{side}", array()) for side in "ab")
    )
    candidates = candidates.filter(
        col("holders_both") + F.size(deferred_accounts) >= min_holders
    ).select(*_PAIR_COLUMNS, explode(deferred_accounts).alias("account_id"))
    for side in "ab":
        candidates = candidates.join(
            add_column_suffix(positions, side, "account_id"),
            ["account_id", f"asset_{side}"],
            "left_semi",
        )
    confirmed = candidates.groupBy(*_PAIR_COLUMNS).agg(count("*").alias("confirmed"))
    return pairs.join(confirmed, _PAIR_COLUMNS, "left").withColumn(
        "holders_both", col("holders_both") + null_to_zero("confirmed")
    )


def similar_accounts(
    buys: DataFrame, threshold: Fraction = Fraction(3, 4), min_assets: int = 5
) -> DataFrame:
    """Return account pairs whose sets of purchased assets have a Jaccard ``similarity`` of at least ``threshold``.

    Identical asset sets are deduplicated before the similarity join and expanded to account pairs afterwards.
    """
    account_assets = checkpoint(
        filter_valid_trades(buys).select(*PER_ACCOUNT_KEYS).distinct()
    )
    accounts = checkpoint(_assign_set_ids(account_assets, min_assets))
    representatives = accounts.filter("account_id = set_id")
    elements = checkpoint(
        lookup_join(account_assets, representatives, "account_id", "inner").select(
            "set_id", "size", "asset"
        )
    )

    identical_pairs = representatives.filter("accounts > 1").selectExpr(
        "set_id AS set_id_a",
        "set_id AS set_id_b",
        "size AS shared_assets",
        "1D AS similarity",
    )
    similar_pairs = checkpoint(
        _similar_sets(elements, threshold).unionByName(identical_pairs)
    )
    set_accounts = accounts.select("set_id", "account_id")
    pairs_with_account_a = checkpoint(
        tiled_join(similar_pairs, add_column_suffix(set_accounts, "a"), ["set_id_a"])
    )
    return (
        tiled_join(
            pairs_with_account_a, add_column_suffix(set_accounts, "b"), ["set_id_b"]
        )
        .filter("set_id_a != set_id_b OR account_id_a < account_id_b")
        .select(
            least("account_id_a", "account_id_b").alias("account_a"),
            greatest("account_id_a", "account_id_b").alias("account_b"),
            "shared_assets",
            "similarity",
        )
    )


def _assign_set_ids(account_assets: DataFrame, min_assets: int) -> DataFrame:
    """Return each account's asset set ``size``, its ``set_id`` and the number of accounts with that set.

    The ``set_id`` is the lowest account ID with the same set. Sets are compared by a 128-bit
    fingerprint computed without collecting their elements.
    """
    fingerprint = struct(
        *(bit_xor(xxhash64(lit(salt), "asset")).alias(salt) for salt in ("low", "high"))
    )
    accounts = (
        account_assets.groupBy("account_id")
        .agg(count("*").alias("size"), fingerprint.alias("fingerprint"))
        .filter(col("size") >= min_assets)
    )
    distinct_sets = accounts.groupBy("fingerprint").agg(
        F.min("account_id").alias("set_id"), count("*").alias("accounts")
    )
    return lookup_join(accounts, distinct_sets, "fingerprint").drop("fingerprint")


def _similar_sets(elements: DataFrame, threshold: Fraction) -> DataFrame:
    """Find similar set pairs using prefix and positional filtering.

    With each set sorted by ascending asset frequency, the first asset shared by two similar sets must
    be followed by enough assets in both to reach the threshold. Candidates are therefore generated by
    joining only on each set's few rarest assets.

    See Xiao et al., "Efficient similarity joins for near duplicate detection".
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    frequencies = broadcast_if_small(
        elements.groupBy("asset").agg(count("*").alias("sets"))
    )
    ranked = add_row_number(
        lookup_join(elements, frequencies, "asset"),
        ["set_id"],
        ["sets", "asset"],
        "rank",
    )
    ranked = ranked.select(
        "set_id", "size", "asset", (col("size") - col("rank") + 1).alias("rest")
    )

    def meets_threshold(overlap: Column, size_a: Column, size_b: Column) -> Column:
        """Check whether sets with these sizes and overlap meet the threshold, using exact integer arithmetic."""
        return overlap * (numerator + denominator) >= (size_a + size_b) * numerator

    size, suffix_size, size_a, size_b = map(col, ("size", "rest", "size_a", "size_b"))
    # Similarity upper bounds: at best, a larger match has this set's size and a smaller match equals its suffix.
    smaller_prefixes = add_column_suffix(
        ranked.filter(meets_threshold(suffix_size, size, size)), "a", "asset"
    )
    larger_prefixes = add_column_suffix(
        ranked.filter(meets_threshold(suffix_size, suffix_size, size)), "b", "asset"
    )
    candidates = checkpoint(
        tiled_join(smaller_prefixes, larger_prefixes, ["asset"])
        .filter("size_a < size_b OR (size_a = size_b AND set_id_a < set_id_b)")
        .filter(meets_threshold(least("rest_a", "rest_b"), size_a, size_b))
        .select("set_id_a", "set_id_b", "size_a", "size_b")
        .distinct()
    )
    set_assets = elements.select("set_id", "asset")
    overlap = col("shared_assets")
    return (
        tiled_join(
            candidates, add_column_suffix(set_assets, "a", "asset"), ["set_id_a"]
        )
        .join(
            add_column_suffix(set_assets, "b", "asset"),
            ["set_id_b", "asset"],
            "left_semi",
        )
        .groupBy(*candidates.columns)
        .agg(count("*").alias("shared_assets"))
        .filter(meets_threshold(overlap, size_a, size_b))
        .select(
            "set_id_a",
            "set_id_b",
            overlap,
            (overlap / (size_a + size_b - overlap)).alias("similarity"),
        )
    )
