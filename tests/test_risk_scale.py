"""Test value at risk when the returns table is too large to broadcast."""

from datetime import date

import pytest

from lotfolio.operators import relational
from lotfolio.operators.risk import value_at_risk
from tests.costs import measure_shuffles
from tests.tables import collect_sorted


def test_return_history_is_not_shuffled_per_holding(spark, monkeypatch):
    monkeypatch.setattr(relational, "BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    # Even accounts hold asset 0 and odd accounts hold asset 1; both drop 10% every other day. Asset 2 has no returns.
    asset_expr = "explode(array(string(id % 2), '2', 'unlisted')) AS asset"
    holdings = session.range(1, 2001).selectExpr(
        "id AS account_id", asset_expr, "id AS quantity"
    )
    tickers = session.range(3).selectExpr(
        "id AS seq", "string(id) AS asset", "string(id) AS ticker"
    )
    quotes = session.range(260).selectExpr(
        "id AS seq",
        "explode(if(id = 0, array('0', '1', '2'), array('0', '1'))) AS ticker",
        "date_sub(DATE '2024-01-30', int(id)) AS quote_date",
        "10D - id % 2 AS close_price",
    )
    risk_df = value_at_risk(holdings, tickers, quotes, date(2024, 1, 30))
    assert measure_shuffles(risk_df).size < 2000 * 250 * 8 / 2
    assert collect_sorted(risk_df) == [
        pytest.approx((quantity, 20 * quantity, quantity, quantity))
        for quantity in range(1, 2001)
    ]
