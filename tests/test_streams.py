"""Test that streams match batch results regardless of batching, row order, failures and replays."""

from concurrent.futures import ThreadPoolExecutor
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from lotfolio.jobs.bookings import get_quarantine_table
from lotfolio.plans.catalog import QUERIES
from lotfolio.plans.streams import (
    stream_account_value,
    stream_metal_upsert,
    stream_trade_import,
)
from lotfolio.runtime import BATCH_BYTES_KEY, PARTITION_BYTES_KEY
from lotfolio.sinks.folder_table import FolderLog, FolderTable
from lotfolio.sources.tables import ParquetTables
from lotfolio.streaming.quotes import live_price_alerts
from tests.odd_tables import generate_edge_case_rows
from tests.tables import add_file, collect_sorted, write_tables
from tests.worked_examples import METALS

STREAMING_INPUTS = {
    "stream_metal_upsert": ["metal_quotes"],
    "stream_open_positions": ["buys", "sells"],
    "stream_daily_turnover": ["buys", "sells"],
    "stream_trade_import": ["trade_imports"],
    "stream_trade_slippage": ["buys", "share_quotes"],
    "stream_latest_close": ["share_quotes"],
    "stream_price_alerts": ["share_quotes"],
    "stream_account_value": ["share_quotes"],
}


@pytest.fixture(scope="module")
def piecemeal_results(spark, tmp_path_factory):
    """Run each stream on three shuffled batches, injecting a failure after the second batch's first write."""
    failing_outputs, original_write, spark = (
        set(),
        FolderTable._write,
        spark.newSession(),
    )
    spark.conf.set(PARTITION_BYTES_KEY, "20000")

    def write_then_fail(table, *args, **kwargs):
        write_result = original_write(table, *args, **kwargs)
        if table.path.rpartition("/")[0] in failing_outputs:
            raise InterruptedError("stopped by the test")
        return write_result

    def run_in_batches(query_name, data_dir):
        rows = generate_edge_case_rows(seed=1)
        output = f"{data_dir}/output"
        write_tables(data_dir, rows | dict.fromkeys(STREAMING_INPUTS[query_name], ()))
        for batch_index in range(3):
            for table in STREAMING_INPUTS[query_name]:
                add_file(
                    data_dir,
                    table,
                    Random(0).sample(rows[table], len(rows[table]))[batch_index::3],
                )
            if batch_index == 1:
                failing_outputs.add(output)
                with pytest.raises(
                    StreamingQueryException, match="stopped by the test"
                ):
                    QUERIES[query_name](spark, data_dir, output=output)
                failing_outputs.remove(output)
            table = QUERIES[query_name](spark, data_dir, output=output)
        return table.toArrow()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        len(STREAMING_INPUTS)
    ) as pool:
        for table_cls in (FolderTable, FolderLog):
            patch.setattr(table_cls, "_write", write_then_fail)
        return {
            name: pool.submit(run_in_batches, name, tmp_path_factory.mktemp(name))
            for name in STREAMING_INPUTS
        }


def test_running_stream_emits_alert_and_retracts_it_on_correction(spark, tmp_path):
    header = "seq,ticker,quote_date,close_price\n"
    (tmp_path / "share_quotes.parquet").mkdir()
    alerts = live_price_alerts(
        ParquetTables(spark, tmp_path).stream("share_quotes"), tmp_path
    )
    query = alerts.start(every="100 milliseconds")
    try:
        add_file(
            tmp_path,
            "share_quotes",
            header + "1,ACM,2024-01-02,100\n3,ACM,2024-01-03,120",
        )
        query.processAllAvailable()
        assert collect_sorted(alerts.table.read(), "price_ratio") == [(1.2,)]
        add_file(
            tmp_path,
            "share_quotes",
            header + "4,ACM,2024-01-03,102\n2,ACM,2024-01-03,500",
        )
        query.processAllAvailable()
        assert collect_sorted(alerts.table.read()) == []
    finally:
        query.stop()


def test_batch_with_no_output_still_advances_checkpoint(spark, tmp_path):
    write_tables(tmp_path, METALS | {"instruments": (), "metal_prices": ()})
    assert (
        collect_sorted(stream_metal_upsert(spark, tmp_path, output=tmp_path / "output"))
        == []
    )

    add_file(tmp_path, "instruments", METALS["instruments"])
    add_file(
        tmp_path,
        "metal_quotes",
        "seq,ticker,quote_date,close_price\n0,GC=F,2024-01-02,1",
    )
    assert collect_sorted(
        stream_metal_upsert(spark, tmp_path, output=tmp_path / "output"), "price"
    ) == [(1600,)]


def test_backlog_is_split_into_batches_and_rejected_import_is_quarantined_once(
    spark, tmp_path
):
    for _ in range(2):
        add_file(
            tmp_path,
            "trade_imports",
            "import_id,account_id,side,asset,quantity\n1,7,gift,Acme, 5",
        )
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_KEY, "1")
    assert collect_sorted(stream_trade_import(session, tmp_path, output=tmp_path)) == []
    assert collect_sorted(
        get_quarantine_table(spark, tmp_path).read(), "side", "quantity"
    ) == [("gift", " 5")]
    assert len(list(tmp_path.glob("*_progress/commits/[0-9]"))) == 2


def test_new_quote_scans_only_holdings_for_affected_ticker_and_accounts(
    fine_grained, tmp_path, monkeypatch
):
    buys = "trade_id,account_id,asset,quantity\n" + "\n".join(
        f"{n},{n},A{n},2" for n in range(200)
    )
    tickers = [{"seq": n, "asset": f"A{n}", "ticker": f"T{n}"} for n in range(200)]
    write_tables(tmp_path, {"buys": buys, "tickers": tickers})
    stream_account_value(fine_grained, tmp_path, output=tmp_path / "output")

    def scan_spy(table, folders):
        scanned_folders.extend(folders := list(folders))
        return original_scan(table, folders)

    scanned_folders = []
    original_scan = FolderTable._scan
    monkeypatch.setattr(FolderTable, "_scan", scan_spy)
    add_file(
        tmp_path,
        "share_quotes",
        "seq,ticker,quote_date,close_price\n1,T7,2024-01-02,21",
    )
    account_values = stream_account_value(
        fine_grained, tmp_path, output=tmp_path / "output"
    )
    assert collect_sorted(
        account_values.filter("unpriced = 0"), "account_id", "current_value"
    ) == [(7, 42)]
    assert len([folder for folder in scanned_folders if "holdings_by" in folder]) == 2
