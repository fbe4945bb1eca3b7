"""Tests for the valuation operators, using hand-calculated expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from lotfolio.operators.lots import open_lots, lots_without_asset
from lotfolio.operators.quotes import attach_prices
from lotfolio.operators.tickers import attach_tickers, distinct_tickers
from lotfolio.operators.trades import PER_ACCOUNT_KEYS, POOLED_KEYS
from lotfolio.operators.valuation import add_profit, exclude_assets, portfolio_totals
from lotfolio.schemas import SchemaError
from tests.odd_tables import generate_edge_case_rows
from tests.tables import make_dataframe, collect_sorted

AS_OF = date(2024, 1, 30)


def test_sales_consume_lots_in_fifo_order(example):
    expected = [
        (2, 5),
        (3, 5),
        (6, 5),
        (7, 6),
        (8, 2),
        (9, 1),
        (10, 2),
        (11, 2),
        (12, 5),
        (15, 2),
    ]
    assert (
        collect_sorted(open_lots(*example.ledgers), "trade_id", "quantity") == expected
    )


@pytest.mark.parametrize(
    "keys, broadcast_bytes",
    [(POOLED_KEYS, 1 << 20), (POOLED_KEYS, 0), (PER_ACCOUNT_KEYS, 0)],
)
def test_open_lots_match_reference_fifo_implementation(
    strained, monkeypatch, keys, broadcast_bytes
):
    monkeypatch.setattr(
        "lotfolio.operators.relational.BROADCAST_BYTES", broadcast_bytes
    )
    rows = generate_edge_case_rows(seed=2)
    remaining_to_sell: dict[tuple, Decimal] = {}
    for sale in rows["sells"]:
        position_key = tuple(sale[key] for key in keys)
        remaining_to_sell[position_key] = remaining_to_sell.get(position_key, 0) + (
            sale["quantity"] or 0
        )
    expected = []
    for lot in sorted(
        rows["buys"], key=lambda lot: (lot["trade_ts"] or datetime.max, lot["trade_id"])
    ):
        if lot["asset"] is not None and (lot["quantity"] or 0) > 0:
            position_key = tuple(lot[key] for key in keys)
            sold_quantity = min(
                lot["quantity"], max(remaining_to_sell.setdefault(position_key, 0), 0)
            )
            remaining_to_sell[position_key] -= sold_quantity
            expected += [(lot["trade_id"], lot["quantity"] - sold_quantity)] * (
                sold_quantity < lot["quantity"]
            )

    lots = open_lots(
        make_dataframe(strained, "buys", rows["buys"]),
        make_dataframe(strained, "sells", rows["sells"]),
        keys,
    )
    assert collect_sorted(lots, "trade_id", "quantity") == sorted(expected)


def test_fractional_lots_close_exactly_and_null_asset_lots_are_not_consumed(spark):
    buys = make_dataframe(
        spark, "buys", "trade_id,asset,quantity\n1,A,0.1\n2,A,0.2\n3,A,-5\n4,A,\n5,,7"
    )
    sells = make_dataframe(spark, "sells", "trade_id,asset,quantity\n1,A,0.3\n2,,7")
    assert collect_sorted(open_lots(buys, sells)) == []
    assert collect_sorted(lots_without_asset(buys), "trade_id", "quantity") == [(5, 7)]


def test_open_lots_preserves_extra_input_columns(example):
    buys = example["buys"].selectExpr(
        "*", "'spring' AS month", "-1 AS sold", "'x' AS unsold"
    )
    assert set(
        collect_sorted(open_lots(buys, example["sells"]), "month", "sold", "unsold")
    ) == {("spring", -1, "x")}


def test_tickers_are_trimmed_for_deduplication_and_price_join(spark):
    positions = make_dataframe(
        spark,
        {"ticker": "string"},
        [{"ticker": ticker} for ticker in (" ACM\t", "ACM", "", None)],
    )
    prices = make_dataframe(
        spark,
        {"ticker": "string", "last_price": "double"},
        "ticker,last_price\nACM,150",
    )
    assert collect_sorted(distinct_tickers(positions)) == [("ACM",)]
    assert collect_sorted(attach_prices(positions, prices)) == [
        (None, None),
        ("", None),
        (" ACM\t", 150),
        ("ACM", 150),
    ]


def test_add_profit_casts_numeric_strings_and_defaults_missing_fee_to_zero(spark):
    schema = dict.fromkeys(["total_quantity", "avg_price", "last_price"], "string")
    positions = make_dataframe(
        spark,
        schema,
        'total_quantity,avg_price,last_price\n2,10,12.5\n2,10,"1,5"\n2,10,NaN\nx,10,11',
    )
    expected = [(0, None, None, 0), (0, 20, None, 0), (0, 20, None, 0), (0, 20, 5, 25)]
    assert (
        collect_sorted(
            add_profit(positions), "total_fee", "cost_basis", "pnl", "return_pct"
        )
        == expected
    )


@pytest.mark.parametrize("as_table", [False, True])
def test_exclude_assets_ignores_padding_is_case_sensitive_and_keeps_nulls(
    spark, as_table
):
    def make_assets(*names):
        return make_dataframe(
            spark, {"asset": "string"}, [{"asset": name} for name in names]
        )

    assets = make_assets("Acme", "\tAcme", "acme", None)
    assert collect_sorted(
        exclude_assets(assets, make_assets("Acme\xa0") if as_table else ["Acme\xa0"])
    ) == [(None,), ("acme",)]
    assert exclude_assets(assets, make_assets() if as_table else []).count() == 4


def test_operators_raise_on_missing_required_columns(example):
    with pytest.raises(SchemaError, match="buys lacks required columns: trade_ts"):
        open_lots(example["buys"].drop("trade_ts"), example["sells"])
    with pytest.raises(SchemaError, match="asset"):
        attach_tickers(example["buys"].drop("asset"), example["tickers"])
