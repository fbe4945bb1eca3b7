"""Closing a year: what is archived and carried, and that it takes effect only when it adds up."""

from datetime import datetime
from decimal import Decimal

import pytest

from lotfolio.jobs import year_end
from lotfolio.jobs.year_end import ReconciliationError, close_year, closed_books
from lotfolio.operators.closing import carried_sales, mark_settled
from tests.tables import make_dataframe, collect_sorted

BUYS = """
    trade_id,account_id,asset,trade_ts,quantity,unit_price
    1,1,PARTLY,2023-01-01,4,10
    2,1,PARTLY,2023-02-01,4,10
    3,1,PARTLY,2023-03-01,-1,10
    4,1,REOPENED,2023-01-01,5,10
    5,1,,2023-01-01,5,10
"""
SELLS = """
    trade_id,account_id,asset,trade_ts,quantity
    1,1,PARTLY,2023-12-31 23:59:59,6
    2,1,REOPENED,2023-06-01,5
    3,1,REOPENED,2024-01-01,-1
    4,1,UNDONE,2023-06-01,-2
    5,1,VAST,2023-06-01,900000000000
    6,1,VAST,2023-06-01,900000000000
"""


@pytest.fixture
def ledgers(spark):
    return make_dataframe(spark, "buys", BUYS), make_dataframe(spark, "sells", SELLS)


def test_settled_lots_go_and_the_rest_of_their_sales_is_carried(ledgers, tmp_path):
    books = close_year(*ledgers, tmp_path, 2023)
    new_years_eve = datetime(2023, 12, 31)
    assert collect_sorted(books.balances.drop("account_id")) == [
        ("PARTLY", 2, 1, 1, 2, 40),
        ("REOPENED", 0, 1, 1, 5, 0),
        ("UNDONE", 0, 1, 0, -2, 0),
        ("VAST", 0, 2, 0, 1_800_000_000_000, 0),
    ]
    assert collect_sorted(books.archives[0], "trade_id") == [(1,), (3,)]
    assert collect_sorted(
        books.live[1], "trade_id", "asset", "trade_ts", "quantity"
    ) == [
        (3, "REOPENED", datetime(2024, 1, 1), -1),
        (7, "PARTLY", new_years_eve, 2),
        (8, "REOPENED", new_years_eve, 5),
        (9, "UNDONE", new_years_eve, -2),
        (10, "VAST", new_years_eve, Decimal("999999999999.999999")),
        (11, "VAST", new_years_eve, Decimal("800000000000.000001")),
    ]
    assert close_year(*ledgers, tmp_path, 2023) == books


@pytest.mark.parametrize(
    "step, faulty, complaint",
    [
        (
            "mark_settled",
            lambda *given: [
                rows.dropna(subset="asset") for rows in mark_settled(*given)
            ],
            "every trade",
        ),
        (
            "carried_sales",
            lambda *given: carried_sales(*given).filter("asset != 'PARTLY'"),
            "other open lots",
        ),
    ],
)
def test_books_that_do_not_reconcile_never_take_effect(
    spark, ledgers, tmp_path, monkeypatch, step, faulty, complaint
):
    monkeypatch.setattr(year_end, step, faulty)
    with pytest.raises(ReconciliationError, match=complaint):
        close_year(*ledgers, tmp_path, 2023)
    assert closed_books(spark, tmp_path, 2023) is None and not list(
        tmp_path.rglob("*.parquet")
    )
