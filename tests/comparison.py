"""Helpers for running SQL in DuckDB and comparing tables regardless of row order."""

from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from lotfolio.plans.sql import build_statement
from lotfolio.schemas import INPUT_SCHEMAS


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run ``sql`` in DuckDB against the input tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return pa.table(connection.sql(sql))


def run_reference_query(name: str, data_dir: str | Path) -> pa.Table:
    """Run the reference SQL for the named query."""
    return run_sql(build_statement(name), data_dir)


def recent_returns(data_dir: str | Path) -> pd.DataFrame:
    """Pivot clipped returns to one row per ticker and one column for each of the last 60 quote dates."""
    dates_sql = "SELECT DISTINCT quote_date FROM share_quotes WHERE quote_date <= '2024-01-30' ORDER BY 1 DESC LIMIT 60"
    returns = (
        run_reference_query("share_returns", data_dir)
        .to_pandas()
        .set_index(["ticker", "quote_date"])
        .daily_return
    )
    return returns.unstack().reindex(
        columns=run_sql(dates_sql, data_dir)["quote_date"].to_pylist()
    )


def plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def assert_same_table(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both tables have the same columns, types and rows, comparing floats with a tolerance."""
    actual, expected = (_normalize_string_types(table) for table in (actual, expected))
    assert actual.column_names == expected.column_names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_cols.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if name in float_cols:
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=tolerance,
                atol=100 * tolerance,
                equal_nan=True,
            )
            matches &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        elif actual_col.equals(expected_col):
            continue
        else:
            matches = np.array(
                [
                    left == right
                    for left, right in zip(
                        actual_col.to_pylist(), expected_col.to_pylist()
                    )
                ]
            )
        mismatches = np.flatnonzero(~matches)
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows:\n"
            f"{actual.take(mismatches[:3]).to_pylist()}\n{expected.take(mismatches[:3]).to_pylist()}"
        )


def _normalize_string_types(table: DataFrame | pa.Table) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    string_types = (pa.large_string(), pa.string_view())
    return table.cast(
        pa.schema(
            (f.name, pa.string() if f.type in string_types else f.type)
            for f in table.schema
        )
    )
