"""Tests that a booking backfill avoids rescanning its input per batch and still handles edge-case trades."""

from datetime import date

from lotfolio.plans.lots import incremental_open_lots
from lotfolio.sinks.folder_table import FolderLog
from tests.costs import scanned_paths, measure_shuffles
from tests.tables import collect_sorted, write_tables

# All trades in this module are synthetic test data.
HEADER = "trade_id,account_id,asset,quantity,booked_on\n"


def test_later_batches_share_one_ledger_scan_and_each_scan_booked_ids_once(
    spark, tmp_path
):
    days = [date(2024, 1, day) for day in (1, 2, 3)]
    buys, sells = (
        HEADER + "\n".join(f"{4 - day.day},1,A,{quantity},{day}" for day in days)
        for quantity in (5, 2)
    )
    write_tables(tmp_path, {"buys": buys, "sells": sells})
    with scanned_paths(spark) as paths:
        lots = incremental_open_lots(
            spark, tmp_path, output=tmp_path / "output", cutoffs=days[:2]
        )
    assert collect_sorted(lots, "trade_id", "quantity") == [(2, 4), (3, 5)]
    scan_counts = [
        sum(table in path for path in paths)
        for table in ("/buys.", "/sells.", "/open_lots_trades/")
    ]
    assert scan_counts == [2, 2, 4]


def test_booked_ids_below_min_pending_id_are_not_shuffled(
    strained, tmp_path, monkeypatch
):
    def unseen_spy(log, *args):
        new_trades = original_unseen(log, *args)
        if log.exists():
            shuffled_row_counts.append(measure_shuffles(new_trades).rows)
        return new_trades

    shuffled_row_counts = []
    original_unseen = FolderLog.unseen
    monkeypatch.setattr(FolderLog, "unseen", unseen_spy)
    initial_batch = "".join(f"{trade_id},1,A,1,\n" for trade_id in [*range(100), 500])
    write_tables(
        tmp_path,
        {"buys": HEADER + initial_batch + "99,1,A,7,2024-01-02\n100,1,A,1,2024-01-02"},
    )
    lots = incremental_open_lots(strained, tmp_path, cutoffs=[date(2024, 1, 1)])
    assert collect_sorted(lots, "trade_id", "quantity") == [
        (trade_id, 1) for trade_id in [*range(101), 500]
    ]
    assert shuffled_row_counts == [4]


def test_booked_ids_are_skipped_regardless_of_payload_and_null_keys_never_match(
    spark, tmp_path
):
    initial_batch = "1,1,A,5,\n2,1,,5,\n3,,A,5,2023-12-31\n"
    second_batch = "1,1,B,7,2024-01-02\n4,1,B,3,2024-01-02\n4,1,B,3,2024-01-02\n,1,C,1,2024-01-02\n"
    third_batch = (
        "4,1,B,9,2024-01-20\n,1,C,2,2024-01-20\n5,1,,1,2024-01-20\n6,1,A,,2024-01-20"
    )
    sells = "1,1,A,2,2024-01-20\n2,,A,1,2024-01-20"
    write_tables(
        tmp_path,
        {
            "buys": HEADER + initial_batch + second_batch + third_batch,
            "sells": HEADER + sells,
        },
    )
    lots = collect_sorted(
        incremental_open_lots(spark, tmp_path), "trade_id", "asset", "quantity"
    )
    assert lots == [
        (None, "C", 1),
        (None, "C", 2),
        (1, "A", 3),
        (3, "A", 5),
        (4, "B", 3),
        (4, "B", 3),
    ]
