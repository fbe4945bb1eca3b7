"""Small test cases with hand-calculated expected results. All names and figures are synthetic."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from lotfolio.cli import main
from lotfolio.jobs.cleanup import get_cleaned_ledger_table, get_rejected_trades_table
from lotfolio.jobs.directory import get_directory_table
from lotfolio.plans.catalog import QUERIES
from tests.comparison import plan
from tests.tables import collect_sorted, write_tables

TRADES = "trade_id,account_id,asset,trade_ts,quantity,unit_price,fee,booked_on\n"
QUOTES = "seq,ticker,quote_date,close_price,currency\n"
FUTURES = "seq,ticker,quote_date,close_price\n"
RATES = "seq,pair,quote_date,rate\n"
TICKERS = "seq,asset,ticker\n1,Acme,ACM\n2,Bolt,BLT\n3,Crux,\n4,Dune,DUN"
GOLD = "metal,ticker,unit_divisor\ngold,GC=F,1"
ACTIONS = """
    seq,ticker,ex_date,kind,new_shares,old_shares,dividend_per_share
    1,ACM,2023-03-01,split,1,3,
    2,ACM,2023-03-01,dividend,,,2
    3,ACM,2023-05-01,dividend,,,9
    4,ACM,2023-05-01,dividend,,,1
    5,ACM,2023-06-01,split,5,1,
    6,ACM,2023-06-01,split,,,
    7,ACM,2023-07-01,dividend,,,4
"""
SPLIT_LEDGERS = {
    "buys": TRADES
    + "1,1,Acme,2023-01-01,10,2\n2,1,Acme,2023-02-01,20,3\n3,1,Acme,2023-03-01,5,9\n4,2,Acme,2023-01-01,3,1",
    "sells": TRADES + "1,1,Acme,2023-05-01,4\n2,2,Acme,2023-04-01,1",
    "corporate_actions": ACTIONS,
}
TWO_DOWNLOADS = [
    {
        "download_id": download_id,
        "fetched_at": datetime(2024, 1, 30, 20 - download_id),
        "bar_times": [
            datetime(2024, 1, 29),
            datetime(2024, 1, 30, 15),
            datetime(2024, 1, 30),
        ],
        "series": [
            {"ticker": "ACM", "field_name": "Open", "cells": [1.0, 1.0, 1.0]},
            {"ticker": "ACM", "field_name": "Close", "cells": close_prices},
        ],
    }
    for download_id, close_prices in [(1, [11.0]), (2, [float("nan"), 13.0, 12.0])]
]
ALTERNATING_QUOTES = QUOTES + "\n".join(
    f"{2 * day + ticker_index},{ticker},2024-01-{day:02},{100 + (day + ticker_index) % 2}"
    for day in range(1, 26)
    for ticker_index, ticker in enumerate(["ACM", "BLT"])
)
FIVE_HOLDERS = TRADES + "\n".join(
    f"{n},{n // 2},{['Acme', 'Bolt'][n % 2]},,1" for n in range(10)
)

# Query name -> (input tables, columns to compare, expected rows).
CASES = {
    "account_monthly_statement": (
        {
            "buys": TRADES + "1,1,Acme,2023-10-05,10,5\n2,1,Bolt,2023-12-01,1,7",
            "sells": TRADES + "1,1,Acme,2023-12-20,4,8",
            "share_quotes": QUOTES + "1,ACM,2023-10-30,6\n2,ACM,2023-12-29,9",
        },
        "month_end bought sold closing_value unpriced",
        [
            (date(2023, 10, 31), 50, 0, 60, 0),
            (date(2023, 11, 30), 0, 0, 60, 0),
            (date(2023, 12, 31), 7, 32, 54, 1),
        ],
    ),
    "time_weighted_return": (
        {
            "buys": TRADES + "1,1,Acme,2023-11-05,10,5\n2,1,Acme,2023-12-05,10,6",
            "share_quotes": QUOTES + "1,ACM,2023-11-30,6\n2,ACM,2023-12-29,9",
        },
        "return_year months_counted return_pct",
        [(2023, 2, 100 * (60 / 50 * 180 / 120 - 1))],
    ),
    "oversold_positions": (
        {
            "buys": TRADES
            + "1,1,Acme,2023-02-01,9\n2,1,Bolt,2023-01-01,2\n3,1,Dune,2023-01-01,2",
            "sells": TRADES
            + "1,1,Acme,2023-01-01,4\n2,1,Bolt,2023-03-01,3\n3,1,Crux,,1\n4,1,Dune,2023-01-01,2",
        },
        "asset kind first_sell_id lowest_balance final_balance",
        [
            ("Acme", "sold_early", 1, -4, 5),
            ("Bolt", "oversold", 2, -1, -1),
            ("Crux", "never_bought", 3, -1, -1),
        ],
    ),
    "account_value_eur": (
        {
            "buys": TRADES + "1,1,Acme,,10\n2,1,Bolt,,5\n3,1,Dune,,1",
            "share_quotes": QUOTES
            + "1,ACM,2024-01-29,6,USD\n2,BLT,2024-01-29,2,EUR\n3,DUN,2024-01-29,7,NZD",
            "fx_rates": RATES + "1,EURUSD=X,2023-12-01,2\n2,EURUSD=X,2024-01-31,9",
        },
        "currency local_value eur_value weight",
        [("EUR", 10, 10, 0.25), ("NZD", 7, None, None), ("USD", 60, 30, 0.75)],
    ),
    "metal_prices_filled": (
        {
            "instruments": GOLD,
            "metal_quotes": FUTURES + "1,GC=F,2024-01-28,3000",
            "fx_rates": RATES + "1,EURUSD=X,2024-01-22,2\n2,EURUSD=X,2024-01-30,1.5",
        },
        "quote_date price",
        [
            (date(2024, 1, 28), 1500),
            (date(2024, 1, 29), None),
            (date(2024, 1, 30), 2000),
        ],
    ),
    "metal_conversion_losses": (
        {
            "instruments": GOLD,
            "metal_quotes": FUTURES
            + "1,GC=F,2024-01-08,5\n2,GC=F,2024-01-09,\n3,GC=F,2024-01-10,5",
            "fx_rates": RATES + "1,EURUSD=X,2024-01-08,2\n2,EURUSD=X,2024-01-10,0",
        },
        "quoted_days priced_days days_without_close days_without_rate last_priced_on",
        [(3, 1, 1, 1, date(2024, 1, 8))],
    ),
    "late_booking_restatement": (
        {
            "buys": TRADES
            + "1,1,Acme,2023-06-01,10,5\n2,1,Acme,2023-01-01,4,2,,2024-01-08\n3,2,Acme,2024-01-02,1,1,,2024-01-09",
            "sells": TRADES + "1,1,Acme,2023-07-01,6",
        },
        "account_id reported_quantity restated_quantity reported_cost restated_cost",
        [(1, 4, 8, 20, 40)],
    ),
    "holding_periods": (
        {
            "buys": TRADES
            + "1,1,Acme,2023-01-02,5\n2,1,Acme,2023-01-09,3\n3,1,Acme,2023-03-01,1",
            "sells": TRADES + "1,1,Acme,2023-02-01,8",
        },
        "opened_on closed_on peak_quantity",
        [(date(2023, 1, 2), date(2023, 2, 1), 8), (date(2023, 3, 1), None, 1)],
    ),
    "held_pair_correlations": (
        {"buys": FIVE_HOLDERS, "share_quotes": ALTERNATING_QUOTES},
        "asset_a asset_b common_days correlation",
        [("Acme", "Bolt", 24, -1)],
    ),
    "normalize_bars": (
        {"bar_downloads": TWO_DOWNLOADS},
        "download_id quote_date close_price",
        [(1, date(2024, 1, 29), 11), (2, date(2024, 1, 30), 13)],
    ),
    "valuation_from_downloads": (
        {
            "buys": TRADES + "1,1,Acme,,10,8,5\n2,1,Bolt,,1,4,0\n3,1,Crux,,1,4,0",
            "share_quotes": QUOTES + "1,ACM,2024-01-30,99\n2,BLT,2024-01-24,6",
            "bar_downloads": TWO_DOWNLOADS,
        },
        "asset last_price price_date download_id pnl",
        [
            ("Acme", 13, date(2024, 1, 30), 2, 45),
            ("Bolt", 6, date(2024, 1, 24), None, 2),
            ("Crux", None, None, None, None),
        ],
    ),
    "unpriced_positions": (
        {
            "buys": TRADES
            + "1,1,Acme,,1\n2,1,Bolt,,1\n3,1,Crux,,1\n4,1,Dune,,1\n5,1,Echo,,1",
            "share_quotes": QUOTES + "1,ACM,2024-01-24,5\n2,BLT,2024-01-23,6",
        },
        "asset reason last_price",
        [
            ("Bolt", "stale", 6),
            ("Crux", "no_ticker", None),
            ("Dune", "never_quoted", None),
            ("Echo", "unknown_name", None),
        ],
    ),
    "weekly_value_changes": (
        {
            "buys": TRADES
            + "1,1,Acme,2024-01-02,10\n2,1,Acme,2024-01-25,5\n3,1,Bolt,,2\n4,1,Crux,,1",
            "share_quotes": QUOTES
            + "1,ACM,2024-01-22,4\n2,ACM,2024-01-29,6\n3,BLT,2024-01-29,7",
        },
        "asset opening_value price_effect trade_effect closing_value reason",
        [
            ("Acme", 40, 20, 30, 90, None),
            ("Bolt", None, None, 0, 14, "no_opening_price"),
            ("Crux", None, None, None, None, "no_ticker"),
        ],
    ),
    "split_adjusted_lots": (
        SPLIT_LEDGERS,
        "trade_id split_factor quantity unit_price",
        [(2, 1 / 3, 6, 9), (3, 1, 5, 9)],
    ),
    "dividend_income": (
        SPLIT_LEDGERS,
        "account_id ex_date shares_held income",
        [
            (1, date(2023, 3, 1), 10, 20),
            (1, date(2023, 5, 1), 15, 15),
            (1, date(2023, 7, 1), 11, 44),
            (2, date(2023, 3, 1), 1, 2),
        ],
    ),
    "metal_benchmark": (
        {
            "buys": TRADES + "1,1,Acme,2023-02-01,10,10,2",
            "sells": TRADES + "1,1,Acme,2024-01-20,5,12,1",
            "share_quotes": QUOTES + "1,ACM,2024-01-30,20",
            "instruments": GOLD,
            "metal_prices": "quote_date,metal,price\n2020-01-01,gold,1000\n2023-06-01,silver,20",
            "metal_quotes": FUTURES + "1,GC=F,2024-01-10,3000",
            "fx_rates": RATES + "1,EURUSD=X,2024-01-10,2",
        },
        "metal net_paid unpriced_trades metal_value advantage",
        [
            ("copper", 43, 2, None, None),
            ("gold", 43, 0, 94, 6),
            ("silver", 43, 1, None, None),
        ],
    ),
}


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    def run_query(name, input_dir):
        return QUERIES[name](
            spark, write_tables(input_dir, {"tickers": TICKERS, **CASES[name][0]})
        ).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
            for name in CASES
        }


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(outcomes, name):
    _, columns, expected = CASES[name]
    assert collect_sorted(outcomes[name].result(), *columns.split()) == [
        pytest.approx(row) for row in expected
    ]


def test_normalize_bars_does_not_shuffle(spark, sample_dir):
    assert "Exchange" not in plan(QUERIES["normalize_bars"](spark, sample_dir))


def test_cleanup_normalizes_asset_names_and_quarantines_rejected_trades(
    spark, tmp_path
):
    tables = {
        "tickers": "seq,asset,ticker\n1,Acme,ACM\n2,Acme Group,ACM",
        "buys": TRADES
        + "1,1, ACME,2023-01-02,5,,3\n2,1, ACME,2023-01-02,5\n3,1,Acne,,1\n4,1, ,,1\n5,1,Acme,,-1",
        "sells": TRADES + "1,1,Acme,,-1",
    }
    assert (
        QUERIES["ledger_cleanup"](
            spark, write_tables(tmp_path, tables), output=tmp_path
        ).count()
        == 6
    )
    buys, sells = (
        get_cleaned_ledger_table(spark, tmp_path, side).read()
        for side in ("buy", "sell")
    )
    assert collect_sorted(buys, "trade_id", "asset", "fee") == [
        (1, "Acme Group", 3),
        (3, "Acne", None),
    ]
    assert collect_sorted(sells, "asset", "quantity") == [("Acme Group", -1)]
    quarantined = collect_sorted(
        get_rejected_trades_table(spark, tmp_path).read(), "trade_id", "asset", "status"
    )
    assert quarantined == [
        (2, " ACME", "duplicate"),
        (4, " ", "no_asset"),
        (5, "Acme", "bad_quantity"),
    ]


def test_cli_loads_mapping_files_in_numeric_order(spark, tmp_path):
    mapping_dir = tmp_path / "new files+"
    output_dir = tmp_path / "output"
    command = [
        "directory",
        "--input",
        write_tables(tmp_path, {"tickers": TICKERS}),
        "--files",
        str(mapping_dir),
    ]
    with pytest.raises(AnalysisException, match="new files"):
        main([*command, "--output", str(output_dir)])
    assert not output_dir.exists()

    mapping_dir.mkdir()
    (mapping_dir / "9.json").write_text(
        '{"Acme": "OTHER", "Crux": "OLD", "Echo": null}'
    )
    (mapping_dir / "10.json").write_text('{"Crux": " CRX "}')
    (mapping_dir / "2.csv").write_text("name;page\nBolt;https://example.com/b")
    (mapping_dir / "3.csv").write_text("")
    main([*command, "--output", str(output_dir)])
    assert collect_sorted(get_directory_table(spark, output_dir).read()) == [
        ("Acme", "ACM", "table", None),
        ("Bolt", "BLT", "table", "https://example.com/b"),
        ("Crux", "CRX", "file", None),
        ("Dune", "DUN", "table", None),
        ("Echo", None, None, None),
    ]
    assert collect_sorted(
        pq.read_table(output_dir / "reports/refused_mapping_files")
    ) == [("3.csv", "empty file")]
