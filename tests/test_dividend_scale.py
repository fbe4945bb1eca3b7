"""Tests for dividend income when trades are skewed to one asset and corporate actions are too large to broadcast."""

from datetime import date

from lotfolio.operators import relational
from lotfolio.operators.corporate_actions import dividend_income
from tests.comparison import plan
from tests.tables import make_dataframe, collect_sorted


def test_skewed_asset_trades_are_not_sorted_in_single_task(strained, monkeypatch):
    monkeypatch.setattr(relational, "BROADCAST_BYTES", 0)
    trade_exprs = (
        "'Acme' AS asset",
        "TIMESTAMP_NTZ '2023-01-02 10:00:00' AS trade_ts",
        "5::decimal(18,6) AS quantity",
    )
    buys = strained.range(4800).selectExpr("id AS account_id", *trade_exprs)
    tickers = make_dataframe(strained, "tickers", "seq,asset,ticker\n1,Acme,ACM")
    header = "seq,ticker,ex_date,kind,new_shares,old_shares,dividend_per_share"
    rows = f"{header}\n1,ACM,2023-02-01,split,2,1,\n2,ACM,2023-03-01,dividend,,,3"
    actions = make_dataframe(strained, "corporate_actions", rows)
    income = dividend_income(buys, buys.limit(0), tickers, actions, date(2024, 1, 30))
    n_partitions = max(20, strained.sparkContext.defaultParallelism)
    assert "SortMergeJoin" not in plan(
        income
    ) and f", {n_partitions}), REPARTITION_BY_NUM" in plan(income)
    assert collect_sorted(income, "account_id", "shares_held", "income") == [
        (account_id, 10, 30) for account_id in range(4800)
    ]
