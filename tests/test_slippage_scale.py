"""Test that a micro-batch joins purchases to closing prices without rereading its own writes."""

import pytest
from pyspark.errors import StreamingQueryException

from lotfolio.plans.streams import stream_trade_slippage
from lotfolio.runtime import RETAINED_VERSIONS_KEY
from lotfolio.sinks.folder_table import FolderLog, FolderTable
from tests.costs import scanned_paths
from tests.tables import add_file, collect_sorted, write_tables

BUYS = "trade_id,account_id,asset,trade_ts,quantity,unit_price\n"
QUOTES = "seq,ticker,quote_date,close_price\n"
TICKERS = "seq,asset,ticker\n1,Acme,ACM\n2,Blank,\n3,,ACM"
# Synthetic rows covering null keys, duplicates, a redelivered trade ID, and corrected and stale closing prices.
FIRST_BATCH = {
    "buys": """
        trade_id,account_id,asset,trade_ts,quantity,unit_price
        1,1,Acme,2024-01-02,2,11
        1,1,Acme,2024-01-02,2,11
        2,1,Acme,2024-01-03,1,25
        3,1,Acme,2024-01-04,1,35
        ,1,Acme,2024-01-02,1,11
        4,1,,2024-01-02,1,11
        5,1,Blank,2024-01-02,1,11
        6,1,Acme,,1,11
    """,
    "share_quotes": QUOTES
    + "1,ACM,2024-01-02,10\n5,ACM,2024-01-03,20\n6,,2024-01-02,7\n7,ACM,,7\n,ACM,2024-01-04,7",
}
SECOND_BATCH = {
    "buys": BUYS + "2,1,Acme,2024-01-03,9,99\n7,1,Acme,2024-01-03,3,21",
    "share_quotes": QUOTES
    + "8,ACM,2024-01-02,8\n4,ACM,2024-01-03,19\n9,ACM,2024-01-04,30",
}


def write_batch(data_dir, batch):
    for table_name, rows in batch.items():
        add_file(data_dir, table_name, rows)


def read_slippage(spark, data_dir):
    slippage = stream_trade_slippage(spark, data_dir, output=data_dir / "output")
    return collect_sorted(slippage, "trade_id", "close_price", "slippage")


def test_batch_scans_tickers_once_and_does_not_reread_own_writes(spark, tmp_path):
    write_tables(tmp_path, {"tickers": TICKERS})
    scan_counts = []
    for batch in (FIRST_BATCH, SECOND_BATCH):
        write_batch(tmp_path, batch)
        with scanned_paths(spark) as paths:
            stream_trade_slippage(spark, tmp_path, output=tmp_path / "output")
        scan_counts.append(
            [
                sum(fragment in path for path in paths)
                for fragment in ("/tickers.", "_purchases/", "_closes/")
            ]
        )
    # Stored purchases are scanned for ID and date lookups; stored closing prices for a date lookup and a rewrite.
    assert scan_counts == [[1, 0, 0], [1, 2, 2]]


@pytest.mark.parametrize(
    "stop_after", ["slippage", "slippage_purchases", "slippage_closes"]
)
def test_edge_case_results_are_independent_of_failure_point(
    spark, tmp_path, monkeypatch, stop_after
):
    spark = spark.newSession()
    original_write = FolderTable._write
    spark.conf.set(RETAINED_VERSIONS_KEY, "1")
    write_tables(tmp_path, {"tickers": TICKERS})

    def write_then_fail(table, *args):
        write_result = original_write(table, *args)
        if table.path.endswith(stop_after):
            raise InterruptedError("stopped by the test")
        return write_result

    results = []
    for batch in (FIRST_BATCH, SECOND_BATCH):
        write_batch(tmp_path, batch)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            for table_cls in (FolderTable, FolderLog):
                patch.setattr(table_cls, "_write", write_then_fail)
            read_slippage(spark, tmp_path)
        results.append(read_slippage(spark, tmp_path))
    assert results[0] == [(1, 10, 2), (1, 10, 2), (2, 20, 5)]
    assert results[1] == [(1, 8, 6), (1, 8, 6), (2, 20, 5), (3, 30, 5), (7, 20, 3)]


def test_batch_without_usable_rows_produces_no_matches(spark, tmp_path):
    write_tables(
        tmp_path, {"tickers": TICKERS, "buys": BUYS + "4,1,Unlisted,2024-01-02,1,11"}
    )
    assert read_slippage(spark, tmp_path) == []
