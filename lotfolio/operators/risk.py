"""Risk metrics for current holdings, based on historical returns."""

from collections.abc import Iterable, Iterator
from datetime import date
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array_max,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from lotfolio.functions.dates import Period
from lotfolio.functions.matrices import from_matrix, list_lengths, to_matrix
from lotfolio.functions.numbers import is_positive
from lotfolio.operators.quotes import latest_prices, latest_quote_days, price_window
from lotfolio.operators.relational import broadcast_if_small, lookup_join
from lotfolio.operators.return_vectors import array_sum, return_vectors
from lotfolio.operators.tickers import map_to_assets
from lotfolio.runtime import written_out

_OUTCOMES_PER_BLOCK = 32 << 20  # 256 MB of doubles.
_HOLDINGS_PER_STEP = 512
_WORST_OUTCOME_COLUMNS = ["account_id", "exposure", "worst"]


def value_at_risk(
    holdings: DataFrame,
    tickers: DataFrame,
    quotes: DataFrame,
    as_of: date,
    num_scenarios: int = 250,
    tail_size: int = 13,
) -> DataFrame:
    """Compute each account's ``exposure`` and one-day historical VaR over the last ``num_scenarios`` trading days.

    Among the ``tail_size`` worst days, ``value_at_risk`` is the smallest loss and ``shortfall`` is the
    mean loss (expected shortfall).
    """
    days = latest_quote_days(quotes, as_of, num_scenarios)
    prices = latest_prices(
        quotes.filter(is_positive("close_price")), price_window(as_of)
    )
    market_data = prices.join(return_vectors(quotes, days), "ticker", "left")
    assets = map_to_assets(market_data, tickers).select(
        "asset", "last_price", "returns"
    )
    return _worst_outcomes(holdings, assets, len(days), tail_size).select(
        "account_id",
        "exposure",
        (0 - array_max("worst")).alias("value_at_risk"),
        (0 - array_sum("worst") / size("worst")).alias("shortfall"),
    )


def pair_correlations(
    pairs: DataFrame,
    tickers: DataFrame,
    quotes: DataFrame,
    period: Period,
    min_days: int = 20,
) -> DataFrame:
    """Compute each asset pair's ``correlation`` over the ``common_days`` in ``period`` on which both have a return.

    The correlation is null if there are fewer than ``min_days`` common days or either series is constant on them.
    """
    days = latest_quote_days(quotes.filter(period.holds()), period.last, period.days)
    vectors = broadcast_if_small(
        map_to_assets(return_vectors(quotes, days, missing=None), tickers)
    )
    for side in ("a", "b"):
        side_vectors = vectors.select(
            col("asset").alias(f"asset_{side}"), col("returns").alias(f"returns_{side}")
        )
        pairs = lookup_join(pairs, side_vectors, f"asset_{side}")
    null_vector = array_repeat(lit(None).cast("double"), len(days))
    returns = (coalesce(name, null_vector) for name in ("returns_a", "returns_b"))
    return pairs.withColumn(
        "overlap", _correlate(*returns, len(days), min_days)
    ).select("asset_a", "asset_b", "overlap.*")


def _worst_outcomes(
    holdings: DataFrame, assets: DataFrame, days: int, tail_size: int
) -> DataFrame:
    """Compute the ``exposure`` and ``worst`` daily P&L values of each account that holds any of the ``assets``.

    Accounts are hash-partitioned into blocks whose P&L matrix fits in task memory. An asset's returns are sent once
    per block that holds it rather than once per holding, and accumulated batch by batch. The P&L is never shuffled.
    """

    def aggregate_pnl(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accounts = pa.nulls(0)
        exposures = np.zeros(0)
        pnl = np.zeros(0)
        for batch in batches:
            holder_ids, quantities = batch["holders"].flatten().flatten()
            accounts = accounts.cast(holder_ids.type)
            accounts = pa.concat_arrays(
                [
                    accounts,
                    holder_ids.filter(
                        pc.invert(pc.is_in(holder_ids, accounts))
                    ).unique(),
                ]
            )
            exposures.resize(len(accounts), refcheck=False)
            pnl.resize(len(accounts) * days, refcheck=False)

            account_idx = pc.index_in(holder_ids, accounts).to_numpy().astype(np.intp)
            asset_idx = np.repeat(np.arange(len(batch)), list_lengths(batch["holders"]))
            market_values = (
                quantities.to_numpy() * batch["last_price"].to_numpy()[asset_idx]
            )
            np.add.at(exposures, account_idx, market_values)

            has_returns = batch["returns"].is_valid().to_numpy(zero_copy_only=False)
            returns = np.zeros((len(batch), days))
            market_values = np.where(has_returns[asset_idx], market_values, 0.0)
            returns[has_returns] = to_matrix(batch["returns"].drop_null(), days)
            for start in range(0, len(market_values), _HOLDINGS_PER_STEP):
                chunk = slice(start, start + _HOLDINGS_PER_STEP)
                pnl_idx = account_idx[chunk, None] * days + np.arange(days)
                np.add.at(
                    pnl,
                    pnl_idx.ravel(),
                    (market_values[chunk, None] * returns[asset_idx[chunk]]).ravel(),
                )
        if len(accounts):
            pnl = pnl.reshape(len(accounts), days)
            pnl.sort()
            yield pa.record_batch(
                [accounts, exposures, from_matrix(pnl[:, :tail_size])],
                _WORST_OUTCOME_COLUMNS,
            )

    holdings = written_out(
        holdings.select("account_id", "asset", col("quantity").cast("double"))
    )
    pnl_count = holdings.agg(approx_count_distinct("account_id")).first()[0] * days
    num_blocks = max(
        holdings.sparkSession.sparkContext.defaultParallelism,
        ceil(pnl_count / _OUTCOMES_PER_BLOCK),
    )
    block_id = pmod(xxhash64("account_id"), num_blocks).cast("int").alias("block")
    holders = holdings.groupBy(block_id, "asset").agg(
        collect_list(struct("account_id", "quantity")).alias("holders")
    )
    schema = f"account_id {holdings.dtypes[0][1]}, exposure double, worst array<double>"
    return (
        lookup_join(holders, assets, "asset", "inner")
        .repartitionById(num_blocks, "block")
        .mapInArrow(aggregate_pnl, schema)
    )


def _correlate(left: Column, right: Column, num_days: int, min_days: int) -> Column:
    @arrow_udf("struct<common_days:int,correlation:double>")
    def correlate(left_returns: pa.Array, right_returns: pa.Array) -> pa.Array:
        returns = np.stack(
            [to_matrix(left_returns, num_days), to_matrix(right_returns, num_days)]
        )
        overlap = ~np.isnan(returns).any(axis=0)
        common_days = overlap.sum(axis=1, dtype=np.int32)
        varies = returns.min(axis=2, where=overlap, initial=np.inf) < returns.max(
            axis=2, where=overlap, initial=-np.inf
        )
        is_defined = varies.all(axis=0) & (common_days >= min_days)
        means = (
            returns.sum(axis=2, where=overlap, keepdims=True)
            / np.maximum(common_days, 1)[:, None]
        )
        x, y = np.where(overlap, returns - means, 0.0)
        norm_product = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
        correlation = pa.array(
            (x * y).sum(axis=1) / np.where(is_defined, norm_product, 1.0),
            mask=~is_defined,
        )
        return pa.StructArray.from_arrays(
            [pa.array(common_days), correlation], ["common_days", "correlation"]
        )

    return correlate(left, right)
