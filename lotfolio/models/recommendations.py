"""Recommend assets that an account has not bought yet but is likely to buy.

Accounts are grouped into cohorts (the ``circle`` column) by MinHash of their asset sets, so two accounts share
a cohort with probability equal to their Jaccard similarity (Das et al., "Google News personalization"). Every
account belongs to several MinHash cohorts and one global cohort. An asset's score for an account is its highest
popularity in any of that account's cohorts. All purchases are used, and the cost is linear in their number.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    count,
    desc,
    every,
    explode,
    floor,
    inline,
    isnotnull,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lotfolio.functions.dates import date_literal
from lotfolio.operators.ordered import add_row_number
from lotfolio.operators.relational import lookup_join, tiled_join, top_per_key
from lotfolio.operators.trades import PER_ACCOUNT_KEYS, filter_dated_trades
from lotfolio.runtime import group_rows, release, required_task_count, written_out

_GLOBAL_COHORT = 0
_SHRINKAGE = (
    10  # Pseudo-count added to every cohort's size to down-weight small cohorts.
)
_GLOBAL_COHORT_WEIGHT = 0.001
_PAGE_RANKS = 64


def recommend_assets(
    buys: DataFrame, before: date, top_k: int = 10, num_hashes: int = 8
) -> DataFrame:
    """Return each account's top assets, ranked by ``place``, among those only others bought ``before`` the given date.

    The ranking is exact even though most assets are never scored: for an account with n assets, the
    best candidates are among the n + ``top_k`` most popular assets in each of its cohorts.
    """
    owned = written_out(
        filter_dated_trades(buys)
        .filter(col("trade_date") < date_literal(before))
        .select(*PER_ACCOUNT_KEYS)
        .distinct()
    )
    min_hashes = (F.min(xxhash64(lit(seed), "asset")) for seed in range(num_hashes))
    accounts = written_out(
        owned.groupBy("account_id").agg(
            count("*").alias("assets"),
            array(lit(_GLOBAL_COHORT).cast("long"), *min_hashes).alias("circles"),
        )
    )
    last_rank = (col("assets") + top_k).alias("last_rank")
    members = accounts.select(
        "account_id", last_rank, explode("circles").alias("circle")
    )
    purchases = lookup_join(owned, accounts, "account_id")
    unscored_cols = array("asset").alias("names"), array(
        lit(None).cast("double")
    ).alias("scores")
    candidate_pages = _select_candidate_pages(
        members, _build_popularity_rankings(purchases, members)
    )
    asset_lists = candidate_pages.union(
        purchases.select("account_id", last_rank, *unscored_cols)
    )

    # Repartition by account before exploding the arrays, so each account's lists are merged in one partition.
    # Only skewed accounts with very many assets stay distributed across tasks.
    spark = buys.sparkSession
    rank_limits = accounts.select(last_rank)
    total_ranks, max_rank = (
        rank_limits.agg(F.sum("last_rank"), F.max("last_rank")).fillna(0).first()
    )
    num_partitions = required_task_count(spark, total_ranks * (num_hashes + 1))
    is_skewed = col("last_rank") > group_rows(spark)
    ranked = _top_unowned_assets(
        asset_lists.filter(~is_skewed).repartition(num_partitions, "account_id"), top_k
    )
    return (
        ranked.union(_top_unowned_assets(asset_lists.filter(is_skewed), top_k))
        if max_rank > group_rows(spark)
        else ranked
    )


def _top_unowned_assets(asset_lists: DataFrame, top_k: int) -> DataFrame:
    """Return each account's top unowned assets from its ``names`` and ``scores``. A null score marks an owned asset."""
    scored = (
        asset_lists.select(
            "account_id",
            inline(arrays_zip("names", "scores")).alias("asset", "popularity"),
        )
        .groupBy(*PER_ACCOUNT_KEYS)
        .agg(
            F.max("popularity").alias("score"),
            every(isnotnull("popularity")).alias("is_new"),
        )
    )
    ranked = top_per_key(
        scored.filter("is_new"), ["account_id"], [desc("score"), "asset"], top_k
    )
    return ranked.select("account_id", "place", "asset", "score")


def _select_candidate_pages(members: DataFrame, rankings: DataFrame) -> DataFrame:
    """Return the pages of ``names`` and ``scores`` from each member's cohort ranking, truncated at ``last_rank``."""
    member_pages = members.withColumn(
        "page", explode(sequence(lit(0), _rank_to_page("last_rank")))
    )
    slice_length = least(
        col("last_rank") - col("page") * _PAGE_RANKS, lit(_PAGE_RANKS)
    ).cast("int")
    sliced_cols = (
        F.slice(name, 1, slice_length).alias(name) for name in ("names", "scores")
    )
    return tiled_join(member_pages, rankings, ["circle", "page"]).select(
        "account_id", "last_rank", *sliced_cols
    )


def _build_popularity_rankings(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Rank each cohort's assets by descending popularity and paginate them, up to the last rank any member needs.

    Each ``page`` holds the asset ``names`` and their ``scores``, based on the fraction of members who bought them.
    """
    by_cohort_asset = purchases.withColumn("circle", explode("circles")).groupBy(
        "circle", "asset"
    )
    buyer_counts = written_out(by_cohort_asset.agg(count("*").alias("buyers")))
    weight = when(col("circle") == _GLOBAL_COHORT, _GLOBAL_COHORT_WEIGHT).otherwise(1.0)
    popularity = col("buyers") * weight / (col("count") + _SHRINKAGE)
    ranked = add_row_number(
        buyer_counts.withColumn("descending", -col("buyers")),
        ["circle"],
        ["descending", "asset"],
        "rank",
    )
    cohort_stats = members.groupBy("circle").agg(
        count("*").alias("count"), F.max("last_rank").alias("last_rank")
    )
    rankings = written_out(
        lookup_join(ranked, cohort_stats, "circle", "inner")
        .filter("rank <= last_rank")
        .groupBy("circle", _rank_to_page("rank").alias("page"))
        .agg(
            sort_array(
                collect_list(struct("rank", "asset", popularity.alias("score")))
            ).alias("entries")
        )
        .select(
            "circle",
            "page",
            col("entries.asset").alias("names"),
            col("entries.score").alias("scores"),
        )
    )
    release(buyer_counts)
    return rankings


def _rank_to_page(rank: str) -> Column:
    return floor((col(rank) - 1) / _PAGE_RANKS)
