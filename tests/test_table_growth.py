"""Test how a stored table's partition count scales with its size."""

from lotfolio import runtime
from lotfolio.sinks.folder_table import FolderTable
from tests.tables import collect_sorted


def test_partition_count_scales_with_square_root_of_row_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runtime, "_PARTITION_BYTES_PER_TASK", 400)
    file_sets = []
    for num_rows in (800, 12_800):
        table = FolderTable(
            spark,
            f"{tmp_path}/{num_rows}",
            {"id": "bigint", "value": "bigint"},
            ["id"],
            "id",
        )
        table.replace(spark.range(num_rows).selectExpr("id", "0L AS value"))
        file_sets.append(set(table.read().inputFiles()))
    assert 2 * len(file_sets[0]) < len(file_sets[1]) < 8 * len(file_sets[0])

    table.upsert(spark.range(77, 78).selectExpr("id", "1L AS value"))
    assert len(file_sets[1].difference(table.read().inputFiles())) == 1
    assert collect_sorted(table.read()) == [
        (key, int(key == 77)) for key in range(12_800)
    ]
