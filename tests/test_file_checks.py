"""Test that a file with a missing column or nested field fails a batch or streaming job before it writes."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lotfolio.plans.shares import quote_history_merge
from lotfolio.schemas import INPUT_SCHEMAS, SchemaError
from lotfolio.sources import parquet_checks
from lotfolio.sources.tables import ParquetTables
from lotfolio.streaming.trades import live_turnover
from tests.odd_tables import generate_edge_case_rows
from tests.tables import arrow_table, collect_sorted, write_tables


@pytest.fixture(params=["footers", "only Spark can open the files"], autouse=True)
def file_system(request, monkeypatch):
    if request.param != "footers":
        monkeypatch.setattr(parquet_checks, "_footer_columns", {}.get)
        monkeypatch.setattr(parquet_checks, "_arrow_can_open", lambda _: False)


@pytest.mark.parametrize("missing", ["series", "series.cells", "fetched_at"])
def test_merge_fails_when_one_file_is_missing_column_or_nested_field(
    spark, tmp_path, missing
):
    rows = generate_edge_case_rows(seed=1)["bar_downloads"]
    input_dir = write_tables(tmp_path / "new tables", {"bar_downloads": rows})
    invalid_table = arrow_table(INPUT_SCHEMAS["bar_downloads"], rows).drop_columns(
        missing.partition(".")[0]
    )
    if missing == "series.cells":
        invalid_table = invalid_table.append_column(
            "series", pa.array([[{"ticker": "A", "field_name": "Close"}]] * len(rows))
        )
    pq.write_table(invalid_table, f"{input_dir}/bar_downloads.parquet/part-9.parquet")
    with pytest.raises(
        SchemaError, match=f"part-9.parquet lacks required columns: {missing}"
    ):
        quote_history_merge(spark, input_dir, output=tmp_path / "output")
    assert not (tmp_path / "output").exists()


def test_stream_fails_without_writing_when_new_file_is_missing_column(spark, tmp_path):
    trade_csv = "trade_id,account_id,asset,trade_ts,quantity\n1,1,A,2024-01-02,5"
    tables = ParquetTables(spark, write_tables(tmp_path, {"buys": trade_csv}))
    turnover = live_turnover(tables.stream("buys"), tables.stream("sells"), tmp_path)
    query = turnover.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        rows_before = collect_sorted(turnover.table.read())
        pq.write_table(
            arrow_table(INPUT_SCHEMAS["sells"], trade_csv).drop_columns("quantity"),
            tmp_path / "arriving",
        )
        (tmp_path / "arriving").rename(tmp_path / "sells.parquet/late.parquet")
        with pytest.raises(
            StreamingQueryException,
            match="late.parquet lacks required columns: quantity",
        ):
            query.processAllAvailable()
    finally:
        query.stop()
    assert (
        len(rows_before) == 1 and collect_sorted(turnover.table.read()) == rows_before
    )
