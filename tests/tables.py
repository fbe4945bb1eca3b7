"""Helpers for building small test tables."""

import csv
import textwrap
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lotfolio.schemas import INPUT_SCHEMAS, Schema, to_ddl

_SERIES = pa.struct(
    {"ticker": pa.string(), "field_name": pa.string(), "cells": pa.list_(pa.float64())}
)
_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,6)": pa.decimal128(18, 6),
    "decimal(28,6)": pa.decimal128(28, 6),
    "array<timestamp_ntz>": pa.list_(pa.timestamp("us")),
    INPUT_SCHEMAS["bar_downloads"]["series"]: pa.list_(_SERIES),
}

Rows = str | Sequence[Mapping[str, object]]
"""Rows as dictionaries or as CSV text with a header. Empty CSV fields and omitted columns are null."""


def arrow_table(schema: Schema, rows: Rows) -> pa.Table:
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in schema.items()}
    )
    if not isinstance(rows, str):
        return pa.Table.from_pylist(list(rows), arrow_schema)
    reader = csv.DictReader(textwrap.dedent(rows).strip("\n").splitlines())
    records = [
        {name: value or None for name, value in record.items()} for record in reader
    ]
    return pa.Table.from_pylist(
        records, pa.schema(dict.fromkeys(schema, pa.string()))
    ).cast(arrow_schema)


def make_dataframe(
    spark: SparkSession, schema: str | Schema, rows: Rows = ()
) -> DataFrame:
    """Create a DataFrame with the given schema, or with the schema of the named input table."""
    schema = INPUT_SCHEMAS[schema] if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(schema, rows), to_ddl(schema))


def add_file(input_dir: str | Path, table_name: str, rows: Rows) -> None:
    """Atomically add a Parquet file to an input table, so a running stream never reads a partial file."""
    table_dir = Path(input_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    staging_path = table_dir / "_arriving"
    pq.write_table(arrow_table(INPUT_SCHEMAS[table_name], rows), staging_path)
    staging_path.rename(table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def write_tables(input_dir: str | Path, tables: Mapping[str, Rows]) -> str:
    """Write all input tables and return the directory path. Tables missing from ``tables`` are written empty."""
    for table_name in INPUT_SCHEMAS:
        add_file(input_dir, table_name, tables.get(table_name, ()))
    return str(input_dir)


def collect_sorted(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as row tuples, sorted with nulls first."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    rows = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def stop(*_arguments: object) -> None:
    """Raise ``InterruptedError`` to simulate a job interruption at the patched step."""
    raise InterruptedError
