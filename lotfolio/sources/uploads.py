"""Lenient parsing of trades uploaded as text into ledger types."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower, struct, when

from lotfolio.functions.numbers import null_to_zero
from lotfolio.functions.text import parse_decimal, parse_timestamp, strip, strip_to_null
from lotfolio.schemas import INPUT_SCHEMAS, TRADE_DECIMAL, Schema, require_columns

UPLOAD = INPUT_SCHEMAS["trade_imports"]
TYPED_UPLOAD: Schema = {
    "import_id": "bigint",
    "account_id": "bigint",
    "side": "string",
    "asset": "string",
    "trade_ts": "timestamp_ntz",
    "quantity": TRADE_DECIMAL,
    "unit_price": TRADE_DECIMAL,
    "fee": TRADE_DECIMAL,
}
REJECTED_UPLOAD: Schema = {**UPLOAD, "reason": "string"}


def convert_uploads(uploads: DataFrame) -> DataFrame:
    """Parse and validate uploaded rows. Supports both batch and streaming DataFrames.

    Unparseable values become null, and a null fee defaults to 0. A row is ``accepted`` if it has an
    account, a side, an asset and a positive quantity; otherwise ``reason`` gives the first failed check.
    ``original`` holds the raw row.
    """
    require_columns(uploads, UPLOAD, "trade_imports")
    stripped = uploads.withColumn("original", struct(*UPLOAD)).withColumns(
        {
            name: strip(name)
            for name in ("side", "trade_time", "quantity", "unit_price", "fee")
        }
    )
    side = lower("side")
    parsed = stripped.select(
        "import_id",
        "account_id",
        when(side.isin("buy", "sell"), side).alias("side"),
        "asset",
        parse_timestamp(col("trade_time")).alias("trade_ts"),
        parse_decimal(col("quantity")).alias("quantity"),
        parse_decimal(col("unit_price")).alias("unit_price"),
        null_to_zero(parse_decimal(col("fee"))).alias("fee"),
        "original",
    )
    rejection_reason = (
        when(col("account_id").isNull(), "no account")
        .when(col("side").isNull(), "neither a purchase nor a sale")
        .when(strip_to_null("asset").isNull(), "no asset")
        .when(null_to_zero("quantity") <= 0, "no positive quantity")
    )
    return parsed.withColumn("reason", rejection_reason).withColumn(
        "accepted", col("reason").isNull()
    )


def get_accepted_trades(converted: DataFrame) -> DataFrame:
    """Return the parsed rows that passed validation."""
    return converted.filter("accepted").select(*TYPED_UPLOAD)


def get_rejected_uploads(converted: DataFrame) -> DataFrame:
    """Return the raw rows that failed validation, with the rejection reason."""
    return converted.filter(~col("accepted")).select("original.*", "reason")
