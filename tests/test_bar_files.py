"""Tests for wide-format price files with varying columns. All files, including malformed ones, are synthetic."""

from datetime import date

import pytest

from lotfolio.cli import main
from lotfolio.jobs.bars import get_bars_table, load_bars
from lotfolio.schemas import SchemaError
from lotfolio.sinks import text_files
from lotfolio.sinks.folder_table import FolderTable
from lotfolio.sinks.text_files import write_text_files
from lotfolio.sources import csv_files
from tests.costs import record_step_task_counts
from tests.tables import make_dataframe, collect_sorted

MONDAY = date(2024, 1, 29)
TUESDAY = date(2024, 1, 30)
FILES = {
    "9_2024-01-30T17-00-00.csv": "Date,ACM.XA,GC=F\n2024-01-29,3.5,NaN\n2024-01-30,3.6,2030\n2024-01-30 15:00:00,3.7,",
    "2_2024-01-30T18-00-00.csv": 'Open|GC=F,Date,Close|GC=F,"Close|B,""x""",Volume|ACM.XA\r\n1,2024-01-30,0,-2,7\r\n',
    "3_2024-01-30T19-00-00.csv": "Date,Open|GC=F,Close|GC=F\n2024-01-30,5,",
    "4_2024-01-30T19-00-00.5.csv": "Date",
}


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "files").mkdir()
    for name, text in FILES.items():
        (tmp_path / "files" / name).write_text(text)
    return tmp_path / "files"


def test_entire_daily_bar_comes_from_latest_file_with_close_price(
    spark, folder, tmp_path
):
    main(["bars", "--files", str(folder), "--output", str(tmp_path)])
    bars = get_bars_table(spark, tmp_path).read()
    assert collect_sorted(
        bars,
        "ticker",
        "quote_date",
        "open_price",
        "close_price",
        "volume",
        "download_id",
        "file_count",
    ) == [
        ("ACM.XA", MONDAY, None, 3.5, None, 9, 1),
        ("ACM.XA", TUESDAY, None, 3.7, None, 9, 1),
        ('B,"x"', TUESDAY, None, -2, None, 2, 1),
        ("GC=F", TUESDAY, 1, 0, None, 2, 2),
    ]
    skipped_files = FolderTable(
        spark,
        f"{tmp_path}/reports/files_without_bars",
        {"file_name": "string"},
        ["file_name"],
    )
    assert collect_sorted(skipped_files.read()) == [(name,) for name in list(FILES)[2:]]


@pytest.mark.parametrize(
    "name, text, complaint",
    [
        ("5_2024-01-30T19-00-00.csv", "Close|A\n3.5", "lacks required columns: Date"),
        ("5_2024-01-30T19-00-00.csv", "", "lacks required columns: Date"),
        (
            "5_2024-01-30T19-00-00.csv",
            "Date,Open|A,Close|A\n2024-01-30,3.",
            "has a row that is not as wide",
        ),
        (
            "5_2024-01-30T19-00-00.csv",
            "Date,Close|A\n2024-01-30,3 EUR",
            "has a time or a number that cannot be read",
        ),
        ("prices.csv", "Date,Close|A\n2024-01-30,3", "is not named by its download"),
    ],
)
def test_malformed_file_fails_load_before_writing(
    spark, folder, tmp_path, name, text, complaint
):
    (folder / name).write_text(text)
    with pytest.raises(SchemaError, match=f"{name} {complaint}"):
        load_bars(spark, str(folder), f"{tmp_path}/output")
    assert not (tmp_path / "output").exists()


def test_writes_one_text_file_per_row_without_overwriting(spark, tmp_path):
    (tmp_path / "kept.csv").write_text("as it was")
    rows = "file_name,file_text\na=b 50%.csv,ñ\nempty.csv,\nkept.csv,new"
    write_text_files(make_dataframe(spark, "mapping_files", rows), str(tmp_path))
    contents = {file.name: file.read_text() for file in tmp_path.glob("[!.]*")}
    assert contents == {"a=b 50%.csv": "ñ\n", "empty.csv": "", "kept.csv": "as it was"}
    with pytest.raises(ValueError, match="not a plain file name"):
        write_text_files(
            make_dataframe(
                spark, "mapping_files", "file_name,file_text\n../outside.csv,x"
            ),
            f"{tmp_path}/inside",
        )


@pytest.mark.parametrize("has_arrow", [True, False])
def test_per_file_io_falls_back_to_driver_only_without_arrow_support(
    spark, tmp_path, monkeypatch, has_arrow
):
    if has_arrow:
        for func_name in ("exists", "move", "make_marker"):
            monkeypatch.setattr(
                text_files,
                func_name,
                lambda *_: pytest.fail("A file was handled outside the tasks."),
            )
    else:
        monkeypatch.setattr(text_files, "arrow_can_open", lambda _: False)
    (output_dir := tmp_path / "año 50%").mkdir()
    (output_dir / "3.gz").write_text("as it was")
    files = spark.range(4).selectExpr(
        "id || '.gz' AS file_name", "repeat('ñ', int(id)) AS file_text"
    )
    write_text_files(files, str(output_dir))
    contents = {file.name: file.read_text() for file in output_dir.glob("[!.]*")}
    assert contents == {"0.gz": "", "1.gz": "ñ\n", "2.gz": "ññ\n", "3.gz": "as it was"}


def test_many_small_files_are_read_by_few_tasks(spark, tmp_path, monkeypatch):
    parallelism = spark.sparkContext.defaultParallelism
    original_conf = spark.conf.getAll
    for index in range(100 * parallelism):
        (tmp_path / f"{index}.csv").write_text("Date,A\n2024-01-30,3")
    task_counts = record_step_task_counts(monkeypatch, csv_files)
    assert (
        csv_files.CsvFormat(",").read(spark, str(tmp_path)).records.count()
        == 200 * parallelism
    )
    assert max(task_counts) <= 2 * parallelism and spark.conf.getAll == original_conf
