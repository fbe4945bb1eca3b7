"""Tests for loading the company directory from many small synthetic files."""

from lotfolio.jobs.directory import export_mapping_files
from lotfolio.sources import json_files
from lotfolio.sources.mapping_files import read_ticker_map
from tests.costs import record_step_task_counts
from tests.tables import collect_sorted


def test_many_small_mapping_files_use_few_tasks_and_latest_takes_precedence(
    spark, tmp_path, monkeypatch
):
    parallelism = spark.sparkContext.defaultParallelism
    file_text_expr = "to_json(map('Acme', 'A' || id)) AS file_text"
    files = spark.range(100 * parallelism).selectExpr(
        "id AS file_id", "'tickers.json' AS file_name", file_text_expr
    )
    export_mapping_files(files, str(tmp_path))
    task_counts = record_step_task_counts(monkeypatch, json_files)
    assert collect_sorted(
        read_ticker_map(spark, str(tmp_path)).entries, "asset", "ticker"
    ) == [("Acme", f"A{100 * parallelism - 1}")]
    assert max(task_counts) <= 2 * parallelism
