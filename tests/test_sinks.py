"""Test atomic writes to file-based and database tables."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lotfolio.functions.dates import Period
from lotfolio.sinks.editions import ConcurrentWriteError
from lotfolio.sinks.folder_table import FolderLog, FolderTable
from lotfolio.sources.database import get_session_database
from tests.tables import make_dataframe, collect_sorted

SCHEMA = {"id": "bigint", "team": "string", "score": "double"}
INITIAL_ROWS = [(1, "a", 1.0), (2, "a", 2.0), (3, "b", None)]


@pytest.fixture(scope="module")
def database(spark):
    return get_session_database(spark)


@pytest.fixture
def rows(spark):
    return lambda *values: make_dataframe(
        spark, SCHEMA, [dict(zip(SCHEMA, row)) for row in values]
    )


@pytest.fixture
def folder_table(spark, tmp_path, rows):
    table = FolderTable(
        spark, str(tmp_path / "scores [new]"), SCHEMA, ["id"], partitioned_by="id"
    )
    table.replace(rows(*INITIAL_ROWS))
    return table


@pytest.fixture(params=["folder_table", "database_table"])
def table(request):
    return request.getfixturevalue(request.param)


def test_replace_matching_can_empty_a_partition(fine_grained, tmp_path):
    def make_team_df(name, first_id, count):
        return fine_grained.range(first_id, first_id + count).selectExpr(
            "id", f"'{name}' AS team", "id AS score"
        )

    table = FolderTable(
        fine_grained, str(tmp_path), SCHEMA, ["id"], partitioned_by="team"
    )
    table.replace(make_team_df("a", 0, 200).union(make_team_df("b", 200, 200)))
    team_a, team_b = (make_team_df(name, 0, 1).select("team") for name in "ab")
    table.replace_matching(make_team_df("a", 999, 2), team_a)
    assert collect_sorted(table.read(), "id") == [
        (row_id,) for row_id in (*range(200, 400), 999, 1000)
    ]
    assert collect_sorted(table.read(team_a)) == [(999, "a", 999), (1000, "a", 1000)]
    table.replace_matching(make_team_df("b", 0, 0), team_b)
    assert collect_sorted(table.read(), "id") == [(999,), (1000,)]
    assert any(
        not list(partition.glob("*.parquet"))
        for partition in tmp_path.glob("*3-parts-*/from=*")
    )


def test_small_upsert_does_not_read_or_rewrite_unrelated_partitions(
    fine_grained, tmp_path
):
    table = FolderTable(
        fine_grained,
        str(tmp_path),
        {"day": "date", "score": "double"},
        ["day"],
        partitioned_by="day",
    )
    daily_scores = fine_grained.range(730).selectExpr(
        "date_add(DATE '2023-01-01', int(id)) AS day", "0 AS score"
    )
    table.replace(daily_scores)
    target_dates = {date(2023, 3, 8), date(2023, 3, 9)}
    dates_by_file = {
        file: pq.read_table(file)["day"].to_pylist()
        for file in tmp_path.glob("*/*/*.parquet")
    }
    unrelated_files = {
        file: file.read_bytes()
        for file, dates in dates_by_file.items()
        if target_dates.isdisjoint(dates)
    }
    for file in unrelated_files:
        file.write_text("made-up damage, which any read would stumble over")

    table.upsert(
        daily_scores.filter("day = '2023-03-09'").selectExpr("day", "1 AS score")
    )
    assert collect_sorted(
        table.read(during=Period(min(target_dates), max(target_dates))), "score"
    ) == [(0,), (1,)]
    assert (
        len(unrelated_files) >= 11 and len(list(tmp_path.glob("*-parts-*/from=*"))) == 1
    )
    assert all(dates == sorted(dates) for dates in dates_by_file.values())
    for file, content in unrelated_files.items():
        file.write_bytes(content)
    assert collect_sorted(table.read().groupBy("score").count()) == [(0, 729), (1, 1)]


def test_existing_partitions_remain_valid_after_config_change(strained, folder_table):
    table = FolderTable(
        strained, folder_table.path, SCHEMA, ["id"], partitioned_by="id"
    )
    table.upsert(strained.range(1, 4).selectExpr("id", "'z' AS team", "0 AS score"))
    assert collect_sorted(folder_table.read()) == [
        (row_id, "z", 0) for row_id in (1, 2, 3)
    ]


def test_stale_writer_raises_concurrent_write_error(folder_table, rows, monkeypatch):
    def write_after_concurrent_commit(table, *args):
        monkeypatch.undo()
        table.replace(rows((8, "y", 8.0)))
        table._write(*args)

    monkeypatch.setattr(FolderTable, "_write", write_after_concurrent_commit)
    with pytest.raises(ConcurrentWriteError):
        folder_table.upsert(rows((9, "z", 9.0)))
    assert collect_sorted(folder_table.read()) == [(8, "y", 8)]


def test_log_skips_existing_keys_without_rewriting_files(spark, tmp_path, rows):
    log = FolderLog(spark, str(tmp_path), SCHEMA, ["id"], partitioned_by="team")
    assert [
        log.add(rows(*batch))
        for batch in (INITIAL_ROWS[:2], INITIAL_ROWS, INITIAL_ROWS)
    ] == [2, 1, 0]
    assert (
        collect_sorted(log.read()) == INITIAL_ROWS
        and len(list(Path(log.path).rglob("*.parquet"))) == 2
    )


def test_overwriting_table_from_itself_preserves_reader_snapshot(folder_table):
    snapshot = folder_table.read()
    folder_table.replace(snapshot.filter("id = 1"))
    assert (
        collect_sorted(snapshot) == INITIAL_ROWS
        and collect_sorted(folder_table.read()) == INITIAL_ROWS[:1]
    )
