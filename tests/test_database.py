"""Tests for evenly partitioned ledger reads and portfolio valuation against an embedded database."""

from datetime import datetime

import pytest
from pyspark.sql.functions import spark_partition_id
from lotfolio.operators.valuation import SNAPSHOT_SCHEMA
from lotfolio.schemas import LEDGER_SCHEMA
from lotfolio.sources.database import get_session_database
from tests.tables import collect_sorted

SALE = {name: LEDGER_SCHEMA[name] for name in ("asset", "trade_ts", "quantity")}
EVENING = datetime(2024, 1, 30, 18)


@pytest.fixture(scope="module")
def database(spark):
    return get_session_database(spark)


def rows_per_task(df):
    return [
        count for _, count in collect_sorted(df.groupBy(spark_partition_id()).count())
    ]


@pytest.fixture(scope="module")
def keyless(database):
    def format_sql_row(n):
        day = f"2023-{1 + n // 20:02d}-{1 + n % 20:02d}"
        name = f"N{n:03d}" + "''" * (n == 80)
        return (
            f"(1, {n if n % 2 else 'NULL'}, '{day}', '{day} 12:30:00', {n}.5, '{name}')"
        )

    with database.transaction() as statement:
        columns = "same BIGINT, sparse INT, booked DATE, moment TIMESTAMP, amount DECIMAL(9, 2), name VARCHAR(9)"
        statement.execute(f"CREATE TABLE keyless ({columns})")
        statement.execute(
            f"INSERT INTO keyless VALUES {', '.join(map(format_sql_row, range(160)))}"
        )
    return lambda split_by: database.read(
        "keyless", {"quantity": "double"}, {"quantity": "amount"}, split_by
    )


@pytest.mark.parametrize(
    "split_by, sizes",
    [
        (None, [20] * 8),
        ("moment", [20] * 8),
        ("amount", [20] * 8),
        ("name", [20, 20, 20, 40, 20, 20, 20]),
        ("sparse", [80, 20, 20, 20, 20]),
        ("same", [160]),
    ],
)
def test_any_partition_column_reads_each_row_once_and_default_is_balanced(
    keyless, split_by, sizes
):
    df = keyless(split_by)
    assert rows_per_task(df) == sizes and collect_sorted(df) == [
        (n + 0.5,) for n in range(160)
    ]
