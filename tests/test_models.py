"""Test approximate aggregates against exact results and evaluate ML models on a holdout month."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from lotfolio.plans import accounts, ledgers, metals, shares
from tests.comparison import assert_same_table, run_reference_query
from tests.odd_tables import generate_edge_case_rows
from tests.tables import collect_sorted, write_tables

NEW_YEAR = pd.Timestamp("2024-01-01")
LAST_DAY = pd.Timestamp("2024-01-30")


def table(name: str, data_dir: str) -> pd.DataFrame:
    return run_reference_query(name, data_dir).to_pandas(date_as_object=False)


@pytest.mark.query("approx_active_accounts")
def test_active_account_estimates_are_within_tolerance(result, data_dir):
    trades = table("dated_trades", data_dir).assign(
        month=lambda df: df.trade_date.dt.to_period("M")
    )
    result = result.to_pandas()
    trades_by_asset = dict(list(trades.groupby("asset")))

    assert len(result) == trades.groupby(["asset", "month"]).ngroups
    for row in result.itertuples():
        asset_trades = trades_by_asset[row.asset]
        month = pd.Period(row.trade_month, "M")
        assert row.trades == (asset_trades.month == month).sum()
        for estimate, start_month in (
            (row.month_accounts, month),
            (row.year_accounts, month - 11),
        ):
            assert estimate == pytest.approx(
                asset_trades.account_id[
                    asset_trades.month.between(start_month, month)
                ].nunique(),
                rel=0.03,
            )


@pytest.mark.query("approx_trade_size_quantiles")
def test_purchase_size_quantiles_are_within_tolerance(result, data_dir):
    purchases = table("valid_trades", data_dir).query("side == 'buy' and amount > 0")
    result = result.to_pandas().set_index("asset")

    assert result.purchases.to_dict() == purchases.asset.value_counts().to_dict()
    for asset, amounts in purchases.groupby("asset").amount:
        amounts = np.sort(amounts.astype(float))
        for column, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            rank_bounds = np.floor((quantile - 0.005) * len(amounts)), np.ceil(
                (quantile + 0.005) * len(amounts)
            )
            low, high = amounts[np.clip(rank_bounds, 1, len(amounts)).astype(int) - 1]
            assert low <= result.at[asset, column] <= high


@pytest.mark.query("metal_price_forecast")
def test_metal_forecasts_outperform_naive_baseline(result, data_dir):
    closes = table("metal_closes", data_dir).sort_values(["metal", "quote_date"])
    closes["previous"] = closes.groupby("metal").close_price.shift()
    train_counts = (closes.quote_date < NEW_YEAR).groupby(closes.metal).transform("sum")
    expected = closes[
        (train_counts >= 60) & closes.quote_date.between(NEW_YEAR, LAST_DAY)
    ]
    result = result.to_pandas().sort_values(["metal", "quote_date"])

    assert list(zip(result.metal, result.actual)) == list(
        zip(expected.metal, expected.close_price)
    )
    assert result.eval("0 < band_low <= forecast <= band_high < inf").all()
    error = np.log(result.forecast / result.actual)
    naive_error = np.log(expected.previous / expected.close_price)
    assert error.abs().mean() < naive_error.abs().mean()
    assert 0.8 < result.eval("band_low <= actual <= band_high").mean() < 0.97


@pytest.mark.query("volatility_forecast")
def test_volatility_forecasts_correlate_with_realised_volatility(result, data_dir):
    returns = table("share_returns", data_dir).assign(
        move=lambda df: df.daily_return.abs()
    )
    train_counts = returns[returns.quote_date < NEW_YEAR].ticker.value_counts()
    holdout_moves = (
        returns[returns.quote_date.between(NEW_YEAR, LAST_DAY)].groupby("ticker").move
    )
    realised_volatility = holdout_moves.mean()[holdout_moves.count() >= 10].reindex(
        sorted(train_counts.index[train_counts >= 20])
    )
    result = result.to_pandas().set_index("ticker").sort_index()

    assert result.actual.to_dict() == pytest.approx(
        realised_volatility.to_dict(), nan_ok=True
    )
    assert result.forecast.between(0, 0.2).all()
    nonzero_df = result[result.actual > 0]
    assert 0.7 < (nonzero_df.forecast / nonzero_df.actual).median() < 1.4
    assert (
        len(nonzero_df) < 50
        or nonzero_df.forecast.rank().corr(nonzero_df.actual.rank()) > 0.5
    )


@pytest.mark.query("sale_propensity")
def test_sale_propensity_separates_sold_from_unsold_positions(result, data_dir):
    trades = table("dated_trades", data_dir)
    balances = (
        trades[trades.trade_date < NEW_YEAR]
        .groupby(["account_id", "asset"])
        .signed_quantity.sum()
    )
    sales = trades[
        (trades.side == "sell") & trades.trade_date.between(NEW_YEAR, LAST_DAY)
    ]
    sold_positions = set(zip(sales.account_id, sales.asset))
    result = result.to_pandas().set_index(["account_id", "asset"])

    assert result.was_sold.to_dict() == {
        position: position in sold_positions
        for position in balances.index[balances > 0]
    }
    assert result.probability.between(0, 1).all()
    positive_ranks = result.probability.rank()[result.was_sold]
    roc_auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(result) - len(positive_ranks)
    )
    assert len(result) < 1000 or roc_auc > 0.8


@pytest.mark.query("asset_recommendations")
def test_recommendations_outperform_popularity_baseline(result, data_dir):
    purchases = table("dated_trades", data_dir).query("side == 'buy'")
    train_purchases = purchases[purchases.trade_date < NEW_YEAR]
    popular_assets = list(
        train_purchases.groupby("asset")
        .account_id.nunique()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    holdout_assets = (
        purchases[purchases.trade_date.between(NEW_YEAR, LAST_DAY)]
        .groupby("account_id")
        .asset.agg(set)
    )
    result = result.to_pandas().sort_values("place")

    hits = []
    for account_id, seen_assets in (
        train_purchases.groupby("account_id").asset.agg(set).items()
    ):
        account_recs = result[result.account_id == account_id]
        candidates = [asset for asset in popular_assets if asset not in seen_assets]
        assert list(account_recs.place) == list(range(1, min(10, len(candidates)) + 1))
        assert (
            account_recs.asset.is_unique
            and account_recs.asset.isin(candidates).all()
            and account_recs.score.is_monotonic_decreasing
        )
        if relevant_assets := holdout_assets.get(account_id, set()).intersection(
            candidates
        ):
            hits.append(
                [
                    not relevant_assets.isdisjoint(account_recs.asset),
                    not relevant_assets.isdisjoint(candidates[:10]),
                ]
            )
    assert len(hits) < 300 or np.divide(*np.mean(hits, axis=0)) > 1.2


@pytest.mark.query("account_segments")
def test_segments_are_compact_and_stable(result, data_dir):
    trades = table("valid_trades", data_dir)
    trades = trades.assign(
        is_sale=trades.side == "sell", is_fraction=trades.quantity % 1 != 0
    )
    expected = trades.groupby("account_id").agg(
        {"side": "size", "asset": "nunique", "is_sale": "mean", "is_fraction": "mean"}
    )
    result = result.to_pandas().set_index("account_id").sort_index()

    assert result.drop(columns="segment").values == pytest.approx(expected.values)
    assert set(result.segment) == set(range(5))
    features = result.drop(columns="segment").assign(
        trades=np.log(result.trades), assets=np.log(result.assets)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    squared_distances = (
        (features.values[:, None] - features.groupby(result.segment).mean().values) ** 2
    ).sum(axis=2)
    assert (
        squared_distances[range(len(features)), result.segment].sum()
        < 0.35 * (features.values**2).sum()
    )
    assert (squared_distances.argmin(axis=1) == result.segment).mean() > 0.98


def test_injected_booking_errors_rank_first(spark, tmp_path):
    rng = np.random.default_rng(0)
    buys = [
        {
            "trade_id": trade_id,
            "account_id": trade_id % 10,
            "asset": "Acme",
            "trade_ts": datetime(2024, 1, 1 + trade_id % 25, int(rng.integers(10, 13))),
            "quantity": int(rng.integers(10, 20)) * (1000 if trade_id % 10 == 9 else 1),
            "unit_price": int(rng.integers(48, 53)),
            "fee": 3,
            "booked_on": date(2024, 1, 1 + trade_id % 25),
        }
        for trade_id in range(300)
    ]
    buys[0]["unit_price"] = 5000
    buys[1][
        "quantity"
    ] = 15_000  # Typical for account 9, but an outlier for this account.
    buys[2]["fee"] = 300
    buys[3]["trade_ts"] = datetime(2024, 1, 4, 23, 30)
    buys[4]["booked_on"] = date(2024, 5, 1)
    buys[5]["unit_price"] = 0
    quotes = [
        {
            "seq": day,
            "ticker": "ACM",
            "quote_date": date(2024, 1, day),
            "close_price": 5000 if day == 15 else 50,
        }
        for day in range(10, 26)
    ]
    tables = {
        "buys": buys,
        "share_quotes": quotes,
        "tickers": "seq,asset,ticker\n1,Acme,ACM",
    }
    result = ledgers.unusual_trades(spark, write_tables(tmp_path, tables))

    expected_reasons = [
        "price",
        "size",
        "fee_paid",
        "time_of_day",
        "booking_delay",
        "price",
    ]
    assert collect_sorted(result, "trade_id", "reason") == list(
        enumerate(expected_reasons)
    )
    ranks, scores = zip(*collect_sorted(result, "review_rank", "score"))
    assert ranks == (1, 2, 3, 4, 5, 6) and list(scores) == sorted(scores, reverse=True)


@pytest.mark.query("unusual_trades")
def test_unusual_trades_are_ranked_and_include_price_unit_errors(
    result, data_dir, case
):
    trades = table("valid_trades", data_dir)
    off_market_trades = (
        table("trade_price_check", data_dir).merge(trades).query("price_ratio > 50")
    )
    result = result.to_pandas().sort_values("review_rank")

    assert (
        list(result.review_rank) == list(range(1, len(result) + 1))
        and result.score.is_monotonic_decreasing
    )
    assert (
        len(off_market_trades.merge(result, on=["side", "trade_id"]))
        == len(off_market_trades)
        > 0
    )
    assert case == "odd" or len(result) < 0.03 * len(trades)


@pytest.fixture(scope="module")
def other_future_dir(tmp_path_factory):
    """Write the edge-case tables with trades modified from ``NEW_YEAR`` and closing prices from ``LAST_DAY`` onward."""
    rows_by_table = generate_edge_case_rows(seed=1)
    for ledger in ("buys", "sells"):
        for trade in rows_by_table[ledger]:
            if trade["trade_ts"] and trade["trade_ts"] >= NEW_YEAR:
                trade |= {"asset": "Bolt", "quantity": 777}
    for quote in rows_by_table["share_quotes"] + rows_by_table["metal_quotes"]:
        if quote["close_price"] and quote["quote_date"] >= LAST_DAY.date():
            quote["close_price"] *= 1.15
    return write_tables(tmp_path_factory.mktemp("future"), rows_by_table)


@pytest.mark.parametrize(
    "query",
    [
        accounts.sale_propensity,
        accounts.asset_recommendations,
        shares.volatility_forecast,
        metals.metal_price_forecast,
    ],
)
def test_predictions_have_no_future_data_leakage(
    spark, odd_dir, other_future_dir, query
):
    original_df, modified_df = (
        query(spark, input_dir).drop("actual", "was_sold")
        for input_dir in (odd_dir, other_future_dir)
    )
    assert_same_table(original_df, modified_df)
