"""Test trailing stops against a day-by-day reference loop and stock splits against exact rational arithmetic."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest

from lotfolio.operators.backtests import trailing_stop_exits
from lotfolio.operators.corporate_actions import dividend_income, split_adjusted_lots
from lotfolio.plans.defaults import AS_OF
from tests.tables import make_dataframe, collect_sorted


def test_trailing_stop_exits_match_reference_loop(spark):
    rng = np.random.default_rng(0)
    closes = []
    expected = []
    for length in (1, 2, 3, 4, 7, 8, 9, 64, 300):
        prices = np.maximum(
            100 + 5 * rng.integers(-2, 3, length).cumsum(), 5.0
        ).tolist()
        days = [date(2020, 1, 1) + timedelta(days=2 * step) for step in range(length)]
        closes += [
            {"ticker": str(length), "quote_date": day, "close_price": close}
            for day, close in zip(days, prices)
        ]
        for entry_idx in range(length):
            stop_indices = (
                i
                for i in range(entry_idx, length)
                if prices[i] <= 0.8 * max(prices[entry_idx : i + 1])
            )
            exit_idx = (
                length - 1
                if (stop_idx := next(stop_indices, None)) is None
                else stop_idx
            )
            exit_values = (
                days[exit_idx],
                prices[exit_idx],
                max(prices[entry_idx : exit_idx + 1]),
            )
            expected.append(
                (
                    str(length),
                    days[entry_idx],
                    stop_idx is not None,
                    *exit_values,
                    prices[-1],
                )
            )
    assert collect_sorted(
        trailing_stop_exits(make_dataframe(spark, "metal_quotes", closes), 0.8)
    ) == sorted(expected)
    assert {row[2] for row in expected} == {True, False}


def test_large_positions_close_exactly_with_non_terminating_split_ratios(spark):
    split_histories = [
        [(11, 10)],
        [(1, 3)],
        [(1100, 1000), (1, 3), (7, 2)],
        [(21, 20), (2, 3), (1, 7)],
    ]
    buys = []
    sells = []
    tickers = []
    actions = []
    expected = []
    for seq, ratios in enumerate(split_histories):
        ticker = f"T{seq}"
        split_factor = math.prod(Fraction(*ratio) for ratio in ratios)
        tickers.append({"seq": seq, "asset": ticker, "ticker": ticker})
        splits = [
            {"kind": "split", "new_shares": new, "old_shares": old}
            for new, old in ratios
        ]
        for month, action in [
            *enumerate(splits, 2),
            (12, {"kind": "dividend", "dividend_per_share": Decimal(1)}),
        ]:
            actions.append(
                {
                    "seq": len(actions),
                    "ticker": ticker,
                    "ex_date": date(2023, month, 1),
                    **action,
                }
            )
        for buy_quantity in (6_000_000_000, 99_999_999_900):
            for unsold_quantity in (Decimal(0), Decimal("0.000002")):
                trade = {
                    "trade_id": len(buys),
                    "account_id": len(buys),
                    "asset": ticker,
                }
                buys.append(
                    trade
                    | {
                        "trade_ts": datetime(2023, 1, 1),
                        "quantity": Decimal(buy_quantity),
                    }
                )
                sells.append(
                    trade
                    | {
                        "trade_ts": datetime(2023, 11, 1),
                        "quantity": int(buy_quantity * split_factor) - unsold_quantity,
                    }
                )
                if remainder := buy_quantity * split_factor - Fraction(
                    sells[-1]["quantity"]
                ):
                    expected.append(
                        (
                            trade["account_id"],
                            pytest.approx(float(remainder), rel=1e-12, abs=0),
                        )
                    )
    rows_by_table = {
        "buys": buys,
        "sells": sells,
        "tickers": tickers,
        "corporate_actions": actions,
    }
    input_dfs = [
        make_dataframe(spark, name, rows) for name, rows in rows_by_table.items()
    ]
    assert len(expected) == len(buys) // 2
    assert (
        collect_sorted(split_adjusted_lots(*input_dfs, AS_OF), "account_id", "quantity")
        == expected
    )
    assert (
        collect_sorted(dividend_income(*input_dfs, AS_OF), "account_id", "shares_held")
        == expected
    )


def test_long_split_history_does_not_overflow(spark):
    split = {"ticker": "A", "kind": "split", "new_shares": 103, "old_shares": 100}
    yearly_splits = [
        split | {"seq": year, "ex_date": date(year, 6, 1)} for year in range(1990, 2020)
    ]
    actions = make_dataframe(spark, "corporate_actions", yearly_splits)
    buys = make_dataframe(
        spark,
        "buys",
        "trade_id,account_id,asset,trade_ts,quantity\n1,1,A,1990-01-01,1000",
    )
    tickers = make_dataframe(spark, "tickers", "seq,asset,ticker\n1,A,A")
    lots = split_adjusted_lots(
        buys, make_dataframe(spark, "sells"), tickers, actions, AS_OF
    )
    assert collect_sorted(lots, "quantity") == [
        (pytest.approx(1000 * 1.03**30, rel=1e-12),)
    ]
