"""Test the skew-handling operators and the physical plans of queries that use them."""

import re
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from lotfolio import runtime
from lotfolio.operators import relational
from lotfolio.operators.ordered import (
    OrderedGroups,
    highest,
    lowest,
    product,
    add_global_rank,
    total,
)
from lotfolio.operators.rolling import with_smoothed_close, with_trailing_moments
from lotfolio.operators.trades import PER_ACCOUNT_KEYS, POOLED_KEYS, filter_valid_trades
from lotfolio.plans.catalog import QUERIES
from lotfolio.sources.database import get_session_database
from lotfolio.sources.tables import ParquetTables
from tests.comparison import assert_same_table, plan
from tests.tables import make_dataframe, collect_sorted


def make_skewed_dataframe(spark, num_rows: int) -> DataFrame:
    """Build a DataFrame where a third of the rows share one hot key and timestamps are identical or null."""
    timestamp_expr = (
        "if(id % 2 = 0, TIMESTAMP_NTZ '2023-09-03 00:00:00.000001', NULL) AS moment"
    )
    return spark.range(num_rows).selectExpr(
        "if(id % 3 = 0, -1, id % 100) AS key", timestamp_expr, "id"
    )


@pytest.mark.parametrize(
    "scan", [OrderedGroups.through, OrderedGroups.before, OrderedGroups.after]
)
def test_sliced_running_aggregates_match_plain_window(strained, scan):
    df = make_skewed_dataframe(strained, 600).withColumn(
        "value", expr("if(id % 7 < 2 OR id < 90, NULL, 1 + sin(id) / 9)")
    )
    sliced = OrderedGroups.fit(df, ["key"], ["moment", "id"])
    unsliced = OrderedGroups(["key"], ["moment", "id"])
    aggs = {
        agg_fn.__name__: agg_fn("value") for agg_fn in (total, product, lowest, highest)
    }
    assert len(sliced.cuts.points) >= 7
    assert_same_table(
        scan(sliced, df, **aggs).select("id", *aggs),
        scan(unsliced, df, **aggs).select("id", *aggs),
    )


def test_edge_case_tables_trigger_group_slicing(strained, odd_dir):
    buys = filter_valid_trades(ParquetTables(strained, odd_dir)["buys"])
    assert all(
        OrderedGroups.fit(buys, keys, ["trade_ts", "trade_id"]).cuts
        for keys in (POOLED_KEYS, PER_ACCOUNT_KEYS)
    )


def test_only_hot_key_is_split_into_balanced_slices(spark):
    df = make_skewed_dataframe(spark, 1_500_000)
    sliced_df = OrderedGroups.fit(df, ["key"], ["moment", "id"]).cuts.number_slices(df)
    slice_sizes = collect_sorted(
        sliced_df.groupBy("key", "_slice").count(), "key", "count"
    )
    assert len([key for key, _ in slice_sizes if key >= 0]) == 100
    assert max(size for _, size in slice_sizes) < 2 * runtime.DEFAULT_GROUP_ROWS
    assert OrderedGroups.fit(df.where("key >= 0"), ["key"], ["id"]).cuts is None


def test_global_rank_is_computed_across_partitions(strained):
    ranked_df = add_global_rank(
        strained.range(100).withColumn("score", col("id") % 2), "score", ["id"], "rank"
    )
    assert collect_sorted(ranked_df, "rank", "id") == list(
        enumerate([*range(1, 100, 2), *range(0, 100, 2)], start=1)
    )
    assert "hashpartitioning(_slice" in plan(ranked_df).replace("0, _slice", "_slice")


def test_lookup_too_large_to_broadcast_uses_skew_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    df = make_skewed_dataframe(session, 90_000)
    joined_df = relational.lookup_join(df, df.groupBy("key").count(), "key")
    assert len(joined_df.toArrow()) == 90_000 and "skew=true" in plan(joined_df)


def test_tiled_join_matches_plain_join_and_bounds_tile_size(strained):
    left, right = (
        relational.add_column_suffix(
            make_skewed_dataframe(strained, 450).drop("moment"), suffix, "key"
        )
        for suffix in "ab"
    )
    assert_same_table(
        relational.tiled_join(left, right, ["key"]), left.join(right, "key")
    )
    left_tiles, right_tiles, join_keys = relational.tile(left, right, ["key"])
    assert max(
        collect_sorted(
            left_tiles.join(right_tiles, join_keys).groupBy(join_keys).count(), "count"
        )
    ) < (150 * 150 / 20,)


def test_broadcasts_only_tables_below_size_threshold(strained, monkeypatch):
    monkeypatch.setattr(relational, "BROADCAST_BYTES", 1000)
    small_join, large_join = (
        strained.range(9).join(relational.broadcast_if_small(strained.range(n)), "id")
        for n in (9, 900)
    )
    assert "BroadcastExchange" in plan(small_join) and "BroadcastExchange" not in plan(
        large_join
    )


def test_rolling_statistics_are_numerically_stable_over_long_series_with_outliers(
    spark,
):
    prices = np.concatenate(
        [[1e15], np.random.default_rng(0).uniform(1, 1.001, 9000), [0.1] * 400]
    )
    days = [
        date(1970, 1, 1) + timedelta(days=3 * step // 2 - 500)
        for step in range(len(prices))
    ]
    rows = [
        {"ticker": "A", "quote_date": day, "close_price": price}
        for day, price in zip(days, prices)
    ]
    closes = with_smoothed_close(make_dataframe(spark, "metal_quotes", rows), span=20)
    closes = with_trailing_moments(closes, "ticker", "close_price", days=365)
    result = (
        closes.select("smoothed", "trailing.*", "quote_date")
        .toArrow()
        .sort_by("quote_date")
    )

    windows = [
        window.values
        for window in pd.Series(prices, pd.DatetimeIndex(days)).rolling("365D")
    ]
    expected_ema = pd.Series(prices).ewm(span=20, adjust=False).mean()
    assert result["smoothed"].to_pylist() == pytest.approx(
        list(expected_ema), rel=1e-11
    )
    assert result["count"].to_pylist() == [len(window) for window in windows]
    assert result["mean"].to_pylist() == pytest.approx(
        [window.mean() for window in windows], rel=1e-11
    )
    assert result["deviation"].to_pylist()[1:] == pytest.approx(
        [window.std(ddof=1) for window in windows[1:]], rel=1e-9
    )
    assert result["deviation"][-1].as_py() == 0


def test_valuation_prunes_columns_and_pushes_down_filters(spark, sample_dir):
    valuation_plan = plan(QUERIES["position_pnl"](spark, sample_dir))
    assert (
        "GreaterThanOrEqual(quote_date,2024-01-24)" in valuation_plan
        and "GreaterThan(quantity,0" in valuation_plan
    )
    assert not re.search(
        "note|booked_on|volume|Python|Cartesian|NestedLoop|SinglePartition",
        valuation_plan,
    )


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir):
    assert re.search(
        r"row_number\(\), 10, Partial", plan(QUERIES["top_holders"](spark, sample_dir))
    )


def test_intermediate_results_are_written_to_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(runtime.CHECKPOINT_DIR_KEY, str(tmp_path))
    assert all(
        str(tmp_path) in path
        for path in runtime.written_out(session.range(3)).inputFiles()
    )


def test_cluster_session_does_not_fall_back_to_local_database(spark, monkeypatch):
    monkeypatch.setattr("lotfolio.sources.database.is_local", lambda _: False)
    with pytest.raises(RuntimeError, match="jdbcUrl"):
        get_session_database(spark)
