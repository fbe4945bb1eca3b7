"""Test snapshot retention, and that repeated or interrupted runs neither lose nor duplicate data."""

from datetime import date

import pytest
from pyspark.errors import PySparkException

from lotfolio import files
from lotfolio.jobs.snapshots import SnapshotHistory
from lotfolio.operators.valuation import VALUATION_SCHEMA
from tests.tables import make_dataframe, stop, collect_sorted


def publish(history, day, *costs):
    rows = [
        {"account_id": 1, "asset": f"A{cost}", "cost_basis": float(cost)}
        for cost in costs
    ]
    history.publish(
        date(2024, 1, day),
        make_dataframe(
            history.spark, {"account_id": "bigint", **VALUATION_SCHEMA}, rows
        ),
    )


def read_snapshots(history):
    return [
        (as_of.day, *rest)
        for as_of, *rest in collect_sorted(
            history.read(), "as_of", "grain", "positions", "cost_basis"
        )
    ]


def days_on_disk(base_dir):
    return sorted(
        int(path.name[19:21])
        for path in base_dir.glob("snapshots/*")
        if list(path.glob("*.parquet"))
    )


def test_expired_snapshots_are_rolled_up_and_their_files_deleted(spark, tmp_path):
    history = SnapshotHistory(spark, tmp_path)
    for day, costs in [(1, (10, 20)), (2, (30,)), (3, ()), (4, (40,)), (4, (40,))]:
        publish(history, day, *costs)
    assert read_snapshots(history) == [
        (1, "account", 2, 30),
        (2, "account", 1, 30),
        (4, "position", 1, 40),
    ]
    assert days_on_disk(tmp_path) == [3, 4] and history.superseded() == []


def test_current_snapshot_remains_readable_after_next_publish(spark, tmp_path):
    history = SnapshotHistory(spark, tmp_path, keep=1)
    publish(history, 1, 10)
    for day, cost, previous_cost in [(1, 11, 10), (2, 20, 11)]:
        snapshot = history.current()
        publish(history, day, cost)
        assert (
            collect_sorted(snapshot, "cost_basis") == [(previous_cost,)]
            and len(days_on_disk(tmp_path)) == 2
        )
    assert read_snapshots(history) == [(1, "account", 1, 11), (2, "position", 1, 20)]


@pytest.mark.parametrize(
    "step", ["FolderTable.replace_matching", "make_marker", "remove_own"]
)
def test_interrupted_snapshot_expiration_completes_on_retry(
    spark, tmp_path, monkeypatch, step
):
    history = SnapshotHistory(spark, tmp_path)
    publish(history, 1, 10)
    publish(history, 2, 20)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(f"lotfolio.jobs.snapshots.{step}", stop)
        publish(history, 3, 30)
    assert [row[-1] for row in read_snapshots(history)] == [10, 20, 30]
    publish(history, 3, 30)
    assert read_snapshots(history) == [
        (1, "account", 1, 10),
        (2, "position", 1, 20),
        (3, "position", 1, 30),
    ]
    assert days_on_disk(tmp_path) == [2, 3]


def test_failed_valuation_keeps_current_snapshot_and_leaves_no_partial_output(
    spark, tmp_path
):
    history = SnapshotHistory(spark, tmp_path)
    publish(history, 1, 10)
    with pytest.raises(PySparkException, match="stopped"):
        history.publish(
            date(2024, 1, 2),
            history.current().filter(
                "if(cost_basis > 0, raise_error('stopped'), true)"
            ),
        )
    assert (
        history.last_day() == date(2024, 1, 1)
        and len(list(tmp_path.glob("snapshots/*"))) == 1
    )


def test_snapshots_from_previous_runs_expire_but_are_not_deleted(
    spark, tmp_path, monkeypatch
):
    history = SnapshotHistory(spark, tmp_path)
    publish(history, 1, 10)
    (previous_run_dir,) = tmp_path.glob("snapshots/*")
    monkeypatch.setattr(files, "_own_folders", set())
    for day in (1, 2, 3):
        publish(history, day, 11 * day)
    assert read_snapshots(history) == [
        (1, "account", 1, 11),
        (2, "position", 1, 22),
        (3, "position", 1, 33),
    ]
    assert history.superseded()[0] == str(previous_run_dir) and days_on_disk(
        tmp_path
    ) == [1, 2, 3]
