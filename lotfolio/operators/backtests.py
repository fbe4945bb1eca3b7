"""Backtesting of exit strategies for purchases against historical prices.

A purchase's exit depends only on its ticker and entry date. Exits are therefore computed once per ticker and
date, so the rows per ticker are bounded by the date range, and then equi-joined to the purchases.
"""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    desc,
    element_at,
    get,
    isnotnull,
    posexplode,
    sort_array,
    struct,
)

from lotfolio.functions.dates import date_literal
from lotfolio.functions.matrices import list_lengths, to_list_array
from lotfolio.operators.price_series import price_spikes
from lotfolio.operators.quotes import SYMBOL_DAY_KEYS, positive_closes
from lotfolio.operators.relational import broadcast_if_small, lookup_join
from lotfolio.operators.tickers import listed_assets
from lotfolio.operators.trades import filter_dated_trades


def backtest_trailing_stop(
    buys: DataFrame,
    tickers: DataFrame,
    quotes: DataFrame,
    as_of: date,
    stop_ratio: float = 0.8,
) -> DataFrame:
    """Return the trailing-stop exit and its ``advantage`` over buy-and-hold for each purchase on a quoted day.

    Price spikes are excluded because one bad tick would trigger every stop. Actual sales and fees are ignored.
    """
    closes = positive_closes(quotes).filter(col("quote_date") <= date_literal(as_of))
    exits = trailing_stop_exits(
        closes.join(price_spikes(quotes), list(SYMBOL_DAY_KEYS), "left_anti"),
        stop_ratio,
    )
    listed_buys = lookup_join(
        filter_dated_trades(buys),
        broadcast_if_small(listed_assets(tickers)),
        "asset",
        "inner",
    )
    buys_with_exits = lookup_join(
        listed_buys.withColumnRenamed("trade_date", "quote_date"),
        exits,
        SYMBOL_DAY_KEYS,
        "inner",
    )
    advantage = col("quantity") * (col("exit_price") - col("last_price"))
    result_cols = (
        "stopped",
        "exit_date",
        "exit_price",
        "peak_price",
        advantage.alias("advantage"),
    )
    return buys_with_exits.select("trade_id", "account_id", "ticker", *result_cols)


def trailing_stop_exits(closes: DataFrame, stop_ratio: float) -> DataFrame:
    """Return ``stopped``, ``exit_date``, ``exit_price``, ``peak_price`` and ``last_price`` per ticker and entry date.

    The exit is the first close at or below ``stop_ratio`` times the running maximum since entry, or the last
    close if the stop never triggers. Each close defines its own stop level, so the exit is the earliest trigger
    among the closes from the entry onwards. The peak is the highest close whose stop triggers on that date.
    """
    if not 0 < stop_ratio < 1:
        raise ValueError("stop_ratio must lie between 0 and 1")

    @arrow_udf("array<int>")
    def find_stop_indices(price_arrays: pa.Array) -> pa.Array:
        indices = [
            find_first_drop_indices(prices.values.to_numpy(), stop_ratio)
            for prices in price_arrays
        ]
        return to_list_array(
            np.concatenate(indices).astype(np.int32), list_lengths(price_arrays)
        )

    sorted_quotes = sort_array(collect_list(struct("quote_date", "close_price")))
    histories = (
        closes.groupBy("ticker")
        .agg(sorted_quotes.alias("days"))
        .withColumn("stop", find_stop_indices("days.close_price"))
    )
    last_quote = element_at("days", -1)
    stop_index = col("stop")
    entries = histories.select(
        "ticker", "days", posexplode("stop").alias("place", "stop")
    )
    quote = get("days", "place")
    candidate_exit = struct(
        stop_index,
        (-quote["close_price"]).alias("negated_peak"),
        get("days", stop_index).alias("fall"),
    )
    entries = entries.select(
        "ticker",
        quote["quote_date"].alias("quote_date"),
        candidate_exit.alias("own"),
        last_quote.alias("last"),
    )

    lookahead_window = (
        Window.partitionBy("ticker")
        .orderBy(desc("quote_date"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    exits = entries.withColumn("first", F.min("own").over(lookahead_window))
    exit_quote = coalesce("first.fall", "last")
    return exits.select(
        *SYMBOL_DAY_KEYS,
        isnotnull("first.fall").alias("stopped"),
        exit_quote["quote_date"].alias("exit_date"),
        exit_quote["close_price"].alias("exit_price"),
        (-col("first.negated_peak")).alias("peak_price"),
        col("last.close_price").alias("last_price"),
    )


def find_first_drop_indices(prices: np.ndarray, ratio: float) -> np.ndarray:
    """For each index ``i``, return the first ``j >= i`` with ``prices[j] <= ratio * prices[i]``, or ``len(prices)``.

    Builds a sparse table of range minima, then uses binary lifting to skip the ranges that stay above
    the threshold, from longest to shortest.
    """
    sparse_table = [np.append(prices, np.inf)]
    range_starts = np.arange(len(prices) + 1)
    for level in range(len(prices).bit_length() - 1):
        sparse_table.append(
            np.minimum(
                sparse_table[-1],
                sparse_table[-1].take(range_starts + (1 << level), mode="clip"),
            )
        )
    indices = range_starts[:-1]
    thresholds = ratio * prices
    for level, range_minima in reversed(list(enumerate(sparse_table))):
        indices = np.minimum(
            indices + (range_minima[indices] > thresholds) * (1 << level), len(prices)
        )
    return indices
