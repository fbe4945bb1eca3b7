"""Input table schemas, and helpers to validate and enforce them."""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

Schema = Mapping[str, str]
"""An ordered mapping of column names to Spark SQL types."""

TRADE_DECIMAL = "decimal(18,6)"
TOTAL_DECIMAL = "decimal(28,6)"

LEDGER_SCHEMA: Schema = {
    "trade_id": "bigint",
    "account_id": "bigint",
    "asset": "string",
    "trade_ts": "timestamp_ntz",
    "quantity": TRADE_DECIMAL,
    "unit_price": TRADE_DECIMAL,
    "fee": TRADE_DECIMAL,
    "booked_on": "date",
    "note": "string",
}

INPUT_SCHEMAS: Mapping[str, Schema] = {
    "buys": LEDGER_SCHEMA,
    "sells": LEDGER_SCHEMA,
    "trade_imports": {
        "import_id": "bigint",
        "account_id": "bigint",
        "side": "string",
        "asset": "string",
        "trade_time": "string",
        "quantity": "string",
        "unit_price": "string",
        "fee": "string",
    },
    "tickers": {"seq": "bigint", "asset": "string", "ticker": "string"},
    "excluded_assets": {"asset": "string"},
    "mapping_files": {
        "file_id": "bigint",
        "file_name": "string",
        "file_text": "string",
    },
    "share_quotes": {
        "seq": "bigint",
        "ticker": "string",
        "quote_date": "date",
        "open_price": "double",
        "high_price": "double",
        "low_price": "double",
        "close_price": "double",
        "volume": "bigint",
        "currency": "string",
    },
    "bar_downloads": {
        "download_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "bar_times": "array<timestamp_ntz>",
        "series": "array<struct<ticker:string,field_name:string,cells:array<double>>>",
    },
    "instruments": {"metal": "string", "ticker": "string", "unit_divisor": "double"},
    "metal_quotes": {
        "seq": "bigint",
        "ticker": "string",
        "quote_date": "date",
        "close_price": "double",
    },
    "fx_rates": {
        "seq": "bigint",
        "pair": "string",
        "quote_date": "date",
        "rate": "double",
    },
    "metal_prices": {
        "quote_date": "date",
        "metal": "string",
        "price": "double",
        "currency": "string",
        "unit": "string",
        "load_date": "date",
    },
    "corporate_actions": {
        "seq": "bigint",
        "ticker": "string",
        "ex_date": "date",
        "kind": "string",
        "new_shares": "int",
        "old_shares": "int",
        "dividend_per_share": TRADE_DECIMAL,
        "currency": "string",
    },
}


class SchemaError(ValueError):
    """Raised when a table is missing required columns."""


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def require_columns(
    df: DataFrame, required_columns: Iterable[str], table_name: str
) -> None:
    """Raise ``SchemaError`` if ``df`` is missing a required column. No data is read."""
    require_column_names(df.columns, required_columns, table_name)


def require_column_names(
    actual_columns: Collection[str], required_columns: Iterable[str], table_name: str
) -> None:
    """Raise ``SchemaError`` if a required column is missing from ``actual_columns``."""
    missing = [name for name in required_columns if name not in actual_columns]
    if missing:
        raise SchemaError(f"{table_name} lacks required columns: {', '.join(missing)}")


def conform_to_schema(df: DataFrame, schema: Schema, table_name: str) -> DataFrame:
    """Select only the schema's columns, in order, and cast them to their declared types."""
    require_columns(df, schema, table_name)
    return df.selectExpr(
        *(f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in schema.items())
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    return (
        spark.range(0)
        .selectExpr(
            *(f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items())
        )
        .limit(0)
    )
