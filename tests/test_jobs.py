"""End-to-end tests for job output, failure handling and restarts."""

import logging
from dataclasses import replace
from datetime import date, datetime
from random import Random

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from lotfolio.cli import main
from lotfolio.jobs.bookings import (
    LedgerView,
    import_trades,
    get_imported_table,
    get_quarantine_table,
)
from lotfolio.operators.trades import union_trades
from lotfolio.plans.ledgers import ledger_quality_report, trade_import
from lotfolio.plans.lots import incremental_open_lots
from lotfolio.plans.metals import metal_refresh
from lotfolio.plans.portfolio import account_valuation, portfolio_valuation
from lotfolio.schemas import INPUT_SCHEMAS, SchemaError
from lotfolio.sinks.folder_table import FolderTable
from lotfolio.sources.database import get_session_database
from tests.comparison import assert_same_table
from tests.odd_tables import generate_edge_case_rows
from tests.tables import (
    add_file,
    arrow_table,
    make_dataframe,
    stop,
    collect_sorted,
    write_tables,
)
from tests.worked_examples import PORTFOLIO

AS_OF = date(2024, 1, 30)


@pytest.mark.parametrize("query", [portfolio_valuation, account_valuation])
@pytest.mark.parametrize("flaw", ["absent", "corrupt", "column"])
def test_valuation_fails_before_writing_when_ledger_is_invalid(
    spark, example, tmp_path, query, flaw
):
    for name in PORTFOLIO.keys() - {"sells"}:
        add_file(tmp_path, name, PORTFOLIO[name])
    if flaw == "corrupt":
        (tmp_path / "sells.parquet").write_text("made-up text that is not Parquet")
    if flaw == "column":
        example["sells"].drop("quantity").write.parquet(f"{tmp_path}/sells.parquet")
    with pytest.raises(
        SchemaError if flaw == "column" else (PySparkException, Py4JJavaError),
        match="sells",
    ):
        query(spark, tmp_path, output=tmp_path / "output")
    assert not (tmp_path / "output").exists()


@pytest.mark.parametrize(
    "query, table, column",
    [
        (portfolio_valuation, "sells", "quantity"),
        (account_valuation, "buys", "trade_ts"),
        (ledger_quality_report, "sells", "booked_on"),
        (trade_import, "trade_imports", "side"),
    ],
)
def test_job_fails_when_one_file_is_missing_required_column(
    spark, tmp_path, query, table, column
):
    rows_by_table = generate_edge_case_rows(seed=1)
    write_tables(tmp_path, rows_by_table)
    invalid_table = arrow_table(
        INPUT_SCHEMAS[table], rows_by_table[table]
    ).drop_columns(column)
    pq.write_table(invalid_table, tmp_path / f"{table}.parquet" / "part-1b.parquet")
    add_file(tmp_path, table, ())
    with pytest.raises(
        SchemaError, match=f"part-1b.parquet lacks required columns: {column}"
    ):
        query(
            spark,
            tmp_path,
            **(
                {}
                if query is ledger_quality_report
                else {"output": tmp_path / "output"}
            ),
        )
    assert not (tmp_path / "output").exists()


def test_pooled_valuation_needs_only_required_ledger_columns(spark, example, tmp_path):
    for name in PORTFOLIO.keys() - {"buys", "sells"}:
        add_file(tmp_path, name, PORTFOLIO[name])
    example["buys"].drop("account_id", "booked_on", "note").write.parquet(
        f"{tmp_path}/buys.parquet"
    )
    example["sells"].select("asset", "trade_ts", "quantity").write.parquet(
        f"{tmp_path}/sells.parquet"
    )
    assert_same_table(
        portfolio_valuation(spark, tmp_path), portfolio_valuation(spark, example.folder)
    )


def test_import_is_idempotent_and_quarantines_raw_values(spark, tmp_path):
    uploads = """
        import_id,account_id,side,asset,quantity
        1,7, BUY,Acme,1e2
        1,7, BUY,Acme,1e2
        2,7,sell,Acme,.5
        3,7,buy,Acme,"1,5"
    """
    for _ in range(2):
        import_trades(make_dataframe(spark, "trade_imports", uploads), tmp_path)
    assert collect_sorted(
        get_imported_table(spark, tmp_path, "buys").read(),
        "import_id",
        "quantity",
        "fee",
    ) == [(1, 100, 0)]
    assert collect_sorted(
        get_imported_table(spark, tmp_path, "sells").read(), "import_id", "quantity"
    ) == [(2, 0.5)]
    assert collect_sorted(
        get_quarantine_table(spark, tmp_path).read(), "quantity", "reason"
    ) == [("1,5", "no positive quantity")]
    with pytest.raises(SchemaError, match="side"):
        import_trades(
            make_dataframe(spark, "trade_imports", uploads).drop("side"), tmp_path
        )


def test_backdated_purchase_reopens_lot_after_restart(spark, tmp_path, monkeypatch):
    header = "trade_id,account_id,asset,trade_ts,quantity,booked_on\n"
    buys = make_dataframe(
        spark,
        "buys",
        header
        + "1,1,A,2023-06-01,5,\n2,1,B,2023-06-01,9,\n3,1,A,2023-01-01,2,2024-01-09",
    )
    trades = union_trades(
        buys, make_dataframe(spark, "sells", header + "1,1,A,2023-07-01,5,2023-07-01")
    )
    view = LedgerView.of_lots(spark, tmp_path)
    cutoffs = [date(2023, 12, 31), date(2024, 1, 15)]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FolderTable, "replace_matching", stop)
        view.catch_up(trades, cutoffs)
    assert collect_sorted(view.table.read(), "trade_id", "quantity") == [(2, 9)]

    view.catch_up(trades, cutoffs)
    assert collect_sorted(view.table.read(), "trade_id", "quantity") == [(1, 2), (2, 9)]
    view.book(trades)
    assert collect_sorted(view.table.read(), "trade_id", "quantity") == [(1, 2), (2, 9)]
    assert len(list(tmp_path.glob("open_lots/*"))) == 2


def reference_lots(buys, sells):
    unmatched_sales = {}
    for sale in sells:
        position = sale["account_id"], sale["asset"]
        unmatched_sales[position] = unmatched_sales.get(position, 0) + (
            sale["quantity"] or 0
        )
    for lot in sorted(
        buys, key=lambda lot: (lot["trade_ts"] or datetime.max, lot["trade_id"])
    ):
        position = (lot["account_id"], lot["asset"])
        quantity = lot["quantity"] or 0
        if lot["asset"] is not None and quantity > 0:
            matched_quantity = min(quantity, max(unmatched_sales.get(position, 0), 0))
            unmatched_sales[position] = (
                unmatched_sales.get(position, 0) - matched_quantity
            )
            if matched_quantity < quantity:
                yield lot["trade_id"], quantity - matched_quantity


def test_incremental_runs_ingest_new_trades_regardless_of_booking_date(spark, tmp_path):
    rows_by_table = generate_edge_case_rows(seed=2)
    rng = Random(0)
    booked_trades = {"buys": [], "sells": []}
    for day in (2, 3, 4):
        for name, ledger in booked_trades.items():
            booking_dates = [
                None,
                date(2023, 5, 1),
                date(2024, 1, day),
                date(2024, 1, 10),
                date(2024, 3, 1),
            ]
            new_trades = [
                row | {"booked_on": rng.choice(booking_dates)}
                for row in rows_by_table[name][day - 2 :: 3]
            ]
            add_file(tmp_path, name, new_trades)
            ledger += new_trades
        lots = incremental_open_lots(
            spark, tmp_path, date(2024, 1, day), output=tmp_path / "output"
        )
        assert collect_sorted(lots, "trade_id", "quantity") == sorted(
            reference_lots(**booked_trades)
        )


def test_cli_lists_queries_and_saves_results(spark, example, tmp_path, capsys):
    main(["list"])
    assert "fifo_open_lots" in capsys.readouterr().out
    main(
        [
            "query",
            "metal_history",
            "--input",
            example.folder,
            "--as-of",
            "2020-06-01",
            "--save",
            f"{tmp_path}/saved",
        ]
    )
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/saved")) == [
        ("gold", "GC=F", 1, date(2020, 1, 2), 1500)
    ]


def test_nightly_run_uses_configured_table_and_column_mappings(
    spark, example, tmp_path
):
    database = get_session_database(spark)
    with database.transaction() as statement:
        statement.execute(
            "CREATE TABLE names (line INT, company VARCHAR(40), symbol VARCHAR(10))"
        )
        statement.execute("INSERT INTO names VALUES (1, 'FERN', 'JAD')")
        statement.execute(
            "CREATE TABLE ounces (d DATE, m VARCHAR(9), p DOUBLE, c CHAR(3), u VARCHAR(9), l DATE)"
        )
    (tmp_path / "database.toml").write_text(f"""
        url = "{database.url}"
        [inputs.tickers]
        table = "names"
        columns = {{ seq = "line", asset = "company", ticker = "symbol" }}
        [outputs.snapshot]
        table = "positions"
        [outputs.metal_history]
        table = "ounces"
        columns = {{ quote_date = "D", metal = "M", price = "P", currency = "C", unit = "U", load_date = "L" }}
    """)
    path_args = [
        "--input",
        example.folder,
        "--output",
        str(tmp_path),
        "--database",
        f"{tmp_path}/database.toml",
    ]
    main(["nightly", "--as-of", "2024-01-30", *path_args])

    assert collect_sorted(
        database.query("SELECT * FROM positions").dropna(), "asset", "market_value"
    ) == [("FERN", 50)]
    assert collect_sorted(
        database.query("SELECT p, c, u FROM ounces WHERE m = 'silver'")
    ) == [(20, "EUR", "oz_troy")]
