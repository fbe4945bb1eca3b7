"""Test per-batch I/O, partition splitting and version retention in stored tables."""

from functools import partial
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from lotfolio import files
from lotfolio.cli import main
from lotfolio.jobs.bookings import LedgerView
from lotfolio.runtime import PARTITION_BYTES_KEY, release, written_out
from lotfolio.sinks.folder_table import FolderLog, FolderTable
from tests.comparison import plan
from tests.tables import make_dataframe, collect_sorted

SCHEMA = {"id": "bigint", "team": "string", "score": "double"}


def scores(spark, *range_args):
    return spark.range(*range_args).selectExpr(
        "id", "if(id % 3 = 0, 'hot', string(id DIV 9)) AS team", "sin(id) AS score"
    )


def data_files(*directories):
    return [
        file for directory in directories for file in Path(directory).rglob("*.parquet")
    ]


def measure_io_bytes(monkeypatch, base_dir, operation):
    """Run ``operation`` and return the total sizes in bytes of the files it scans and the files it writes."""
    scanned_sizes = {}
    original_scan = FolderTable._scan
    existing_files = set(data_files(base_dir))

    def scan_spy(table, folders):
        scanned_sizes.update(
            {file: file.stat().st_size for file in data_files(*folders)}
        )
        return original_scan(table, folders)

    with monkeypatch.context() as patch:
        for table_cls in (FolderTable, FolderLog):
            patch.setattr(table_cls, "_scan", scan_spy)
        operation()
    return sum(scanned_sizes.values()), sum(
        file.stat().st_size for file in set(data_files(base_dir)) - existing_files
    )


def test_upsert_io_is_stable_when_table_grows_10x(spark, tmp_path, monkeypatch):
    io_bytes = []
    for size in (200_000, 2_000_000):
        table = FolderTable(
            spark, f"{tmp_path}/{size}", SCHEMA, ["id"], partitioned_by="id"
        )
        table.replace(scores(spark, size))
        batch = scores(spark, size // 4, size, size // 2).selectExpr(
            "id", "team", "7 AS score"
        )
        io_bytes.append(
            measure_io_bytes(monkeypatch, table.path, partial(table.upsert, batch))
        )
        assert collect_sorted(
            table.read().selectExpr("count(*)", "count_if(score = 7)")
        ) == [(size, 2)]
    assert io_bytes[1] == pytest.approx(io_bytes[0], rel=0.5)


def test_booking_io_is_stable_when_ledger_grows_10x(spark, tmp_path, monkeypatch):
    def make_purchases(*range_args):
        position_exprs = (
            "pmod(id, 1000000) DIV 20 AS account_id",
            "string(id % 4) AS asset",
            "NULL AS trade_ts",
        )
        amount_exprs = (
            f"1 + pmod(hash(id, '{name}'), 9999) AS {name}"
            for name in ("quantity", "unit_price", "fee")
        )
        return session.range(*range_args).selectExpr(
            "'buy' AS side", "id AS trade_id", *position_exprs, *amount_exprs
        )

    session, io_bytes = spark.newSession(), []
    session.conf.set(PARTITION_BYTES_KEY, "1000000")
    for size in (20_000, 200_000):
        view = LedgerView.of_lots(session, f"{tmp_path}/{size}")
        view.book(make_purchases(size))
        batch = make_purchases(1_000_000 + size // 4, 1_000_000 + size, size // 2)
        io_bytes.append(
            measure_io_bytes(
                monkeypatch, f"{tmp_path}/{size}", partial(view.book, batch)
            )
        )
        assert view.table.read().count() == size + 2
    assert io_bytes[1] == pytest.approx(io_bytes[0], rel=0.5)


def test_growing_partitions_are_split_even_within_a_hot_key(fine_grained, tmp_path):
    table = FolderTable(
        fine_grained, str(tmp_path), SCHEMA, ["id"], partitioned_by="team"
    )
    rng, expected = Random(0), {}
    for size in (20, 60, 150, 300):
        ids = rng.sample(range(-300, 300), size)
        batch = [
            (row_id, "hot" if row_id % 3 == 0 else str(row_id // 9), rng.random())
            for row_id in ids
        ]
        table.upsert(
            make_dataframe(
                fine_grained, SCHEMA, [dict(zip(SCHEMA, row)) for row in batch]
            )
        )
        expected |= {row[0]: row for row in batch}
        assert collect_sorted(table.read()) == sorted(expected.values())
    hot_key_df = table.read(fine_grained.sql("SELECT 'hot' AS team"))
    assert collect_sorted(hot_key_df) == sorted(
        row for row in expected.values() if row[1] == "hot"
    )
    assert 2 < len(hot_key_df.inputFiles()) < len(table.read().inputFiles())
    assert (
        max(pq.read_metadata(file).num_rows for file in table.read().inputFiles()) < 90
    )


def test_log_prunes_files_for_new_ids_and_bounds_directory_count(
    fine_grained, tmp_path
):
    log = FolderLog(fine_grained, str(tmp_path), SCHEMA, ["id"], partitioned_by="id")
    log.add(scores(fine_grained, 300))
    unseen_df = log.unseen(scores(fine_grained, 299, 310))
    assert len(unseen_df.inputFiles()) == 1 and "GreaterThanOrEqual(id,299)" in plan(
        unseen_df
    )
    for first_id in range(300, 340, 4):
        log.append(scores(fine_grained, first_id, first_id + 4))
    assert collect_sorted(log.read(), "id") == [(row_id,) for row_id in range(340)]
    assert len(list(tmp_path.iterdir())) <= 4


@pytest.mark.parametrize("write", ["replace", "upsert"])
def test_repeated_writes_retain_two_versions_and_keep_previous_readable(
    fine_grained, tmp_path, write
):
    table = FolderTable(
        fine_grained, str(tmp_path), SCHEMA, ["id"], partitioned_by="id"
    )
    table.replace(scores(fine_grained, 100))
    for _ in range(3):
        snapshot = table.read()
        getattr(table, write)(scores(fine_grained, 100 if write == "replace" else 50))
        assert snapshot.count() == 100
    assert (
        100
        < sum(pq.read_metadata(file).num_rows for file in data_files(tmp_path))
        <= 200
    )
    assert table.superseded() == []


def test_directories_from_previous_runs_are_listed_but_not_deleted(
    spark, tmp_path, monkeypatch, capsys
):
    table = FolderTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.replace(scores(spark, 1))
    (previous_run_dir,) = tmp_path.iterdir()
    monkeypatch.setattr(files, "_own_folders", set())
    for size in (2, 3, 4):
        table.replace(scores(spark, size))
    main(["superseded", str(tmp_path)])
    assert (
        capsys.readouterr().out.split() == table.superseded() == [str(previous_run_dir)]
    )
    assert data_files(previous_run_dir) and len(list(tmp_path.iterdir())) == 3


def test_cleanup_deletes_only_directories_owned_by_current_run(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/given")
    owned_dir = files.create_temp_directory(spark, f"{tmp_path}/own")
    materialized_df = written_out(spark.range(3))
    (materialized_dir,) = {
        file.rpartition("/")[0] for file in materialized_df.inputFiles()
    }
    files.remove_own(spark, f"{tmp_path}/given")
    files.remove_own(spark, owned_dir, only=["../given", ".."])
    release(spark.read.parquet(f"{tmp_path}/given"), materialized_df)
    assert data_files(tmp_path / "given") and not files.exists(spark, materialized_dir)
