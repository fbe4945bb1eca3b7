"""Test realised gains and related metrics against hand-calculated results."""

import pytest

from lotfolio.operators.gains import (
    average_cost_positions,
    describe_sale_matches,
    match_sales,
    repurchases_after_losses,
    yearly_gains,
)
from lotfolio.operators.lots import harvestable_losses
from lotfolio.operators.performance import money_weighted_returns
from lotfolio.plans.defaults import AS_OF
from tests.tables import make_dataframe, collect_sorted


@pytest.fixture
def ledger(spark):
    """Return a factory that builds a single-account, single-asset ledger from ``time,quantity,price,fee`` strings."""

    def make_ledger(*trades: str):
        lines = [
            f"{trade_id},1,Acme,{trade}"
            for trade_id, trade in enumerate(trades, start=1)
        ]
        return make_dataframe(
            spark,
            "buys",
            "\n".join(
                ["trade_id,account_id,asset,trade_ts,quantity,unit_price,fee", *lines]
            ),
        )

    return make_ledger


def test_sales_are_matched_across_lots_with_prorated_fees(ledger):
    buys = ledger("2022-01-01,10,100,10", "2022-06-01,10,120,20")
    sells = ledger("2022-01-11,4,110,1", "2023-01-01,20,130,40")
    matches = match_sales(buys, sells)

    match_details = collect_sorted(
        describe_sale_matches(matches),
        "sell_id",
        "buy_id",
        "quantity",
        "gain",
        "days_held",
    )
    assert match_details == [
        (1, 1, 4, 40, 10),
        (2, 1, 6, 180, 365),
        (2, 2, 10, 100, 214),
    ]
    assert collect_sorted(yearly_gains(matches)) == [
        (1, 2022, 440, 400, 5, 35, 0),
        (1, 2023, 2080, 1800, 58, 222, 0),
    ]


def test_thirty_day_repurchase_window_excludes_start_and_includes_end(ledger):
    timestamps = [
        "2023-03-01 12:00:00",
        "2023-03-01 12:00:01",
        "2023-03-31 12:00:00",
        "2023-03-31 12:00:01",
    ]
    buys = ledger(
        "2023-01-01,5,100,",
        *(f"{timestamp},{10**power},90," for power, timestamp in enumerate(timestamps)),
    )
    result = repurchases_after_losses(buys, ledger("2023-03-01 12:00:00,5,80,"))
    assert collect_sorted(result, "loss", "repurchases", "repurchased_quantity") == [
        (100, 2, 110)
    ]


def test_moving_average_cost_resets_after_overselling(ledger):
    buys = ledger("2023-01-01,10,10,", "2023-03-01,10,20,", "2023-05-01,5,50,")
    sells = ledger("2023-02-01,99,12,", "2023-04-01,5,26,")
    assert collect_sorted(
        average_cost_positions(buys, sells),
        "total_quantity",
        "avg_cost",
        "realised_gain",
    ) == [(10, 35, 50)]


def test_harvestable_loss_is_net_of_gain_on_earlier_lot(spark, ledger):
    buys = ledger("2023-01-01,10,9,", "2023-02-01,10,15,", "2024-01-20,10,8,")
    prices = make_dataframe(
        spark, {"asset": "string", "last_price": "double"}, "asset,last_price\nAcme,10"
    )
    assert collect_sorted(harvestable_losses(buys, ledger(), prices, AS_OF)) == [
        (1, "Acme", 20, 40, True)
    ]


@pytest.mark.parametrize(
    "bought_on, rate",
    [("2023-01-30", 0.21), ("2022-01-30", 0.1), ("1024-01-30", 0.0001905)],
)
def test_irr_compounds_annually_regardless_of_cash_flow_age(
    spark, ledger, bought_on, rate
):
    account_values = make_dataframe(
        spark,
        {"account_id": "bigint", "current_value": "double"},
        "account_id,current_value\n1,121",
    )
    ((actual_rate,),) = collect_sorted(
        money_weighted_returns(
            ledger(f"{bought_on},1,99,1"), ledger(), account_values, AS_OF
        ),
        "annual_rate",
    )
    assert actual_rate == pytest.approx(rate, abs=1e-7)
