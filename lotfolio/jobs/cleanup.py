"""Clean the ledgers for valuation and produce an audit trail covering every input row."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from lotfolio.functions.text import strip_to_null
from lotfolio.operators.audits import duplicate_trades
from lotfolio.operators.identity import current_names
from lotfolio.operators.relational import broadcast_if_small, lookup_join
from lotfolio.operators.trades import union_trades
from lotfolio.runtime import written_out
from lotfolio.schemas import LEDGER_SCHEMA
from lotfolio.sinks.folder_table import FolderTable
from lotfolio.sources.tables import Tables

log = logging.getLogger(__name__)

_TRADE_KEYS = ["side", "trade_id"]


def get_cleaned_ledger_table(
    spark: SparkSession, output_dir: str, side: str
) -> FolderTable:
    """Return the table of valid trades for one side, ``buy`` or ``sell``."""
    return FolderTable(
        spark, f"{output_dir}/cleaned_{side}s", LEDGER_SCHEMA, ["trade_id"]
    )


def get_rejected_trades_table(spark: SparkSession, output_dir: str) -> FolderTable:
    """Return the quarantine table, which stores rejected trades with all ledger columns and their ``status``."""
    return FolderTable(
        spark,
        f"{output_dir}/quarantined_trades",
        {"side": "string", **LEDGER_SCHEMA, "status": "string"},
        _TRADE_KEYS,
    )


def validate_trades(buys: DataFrame, sells: DataFrame, tickers: DataFrame) -> DataFrame:
    """Add a validation ``status`` to each trade and, for ``kept`` trades, the current company name as ``clean_asset``.

    The rejection statuses, in order of precedence, are ``no_asset``, ``bad_quantity`` and
    ``duplicate``. Sells with a negative quantity are valid because they reverse earlier sells.
    """
    trades = union_trades(buys, sells)
    quantity = col("quantity")
    duplicates = broadcast_if_small(
        duplicate_trades(buys, sells).select(*_TRADE_KEYS, "original_id")
    )
    name_lookup = broadcast_if_small(current_names(trades, tickers))
    status = (
        when(strip_to_null("asset").isNull(), "no_asset")
        .when(
            quantity.isNull()
            | (quantity == 0)
            | ((quantity < 0) & (col("side") == "buy")),
            "bad_quantity",
        )
        .when(col("original_id").isNotNull(), "duplicate")
        .otherwise("kept")
    )
    clean_asset = when(status == "kept", coalesce("current_name", "asset"))
    enriched_trades = lookup_join(
        trades.join(duplicates, _TRADE_KEYS, "left"), name_lookup, "asset"
    )
    return enriched_trades.select(
        *trades.columns, clean_asset.alias("clean_asset"), status.alias("status")
    )


def clean_ledgers(tables: Tables, output_dir: str) -> DataFrame:
    """Write valid trades with their cleaned asset names, quarantine the rest, and return the audit trail."""
    trades_with_status = written_out(
        validate_trades(*tables.ledgers, tables["tickers"])
    )
    valid_trades = trades_with_status.filter("status = 'kept'").withColumn(
        "asset", col("clean_asset")
    )
    ledgers = {
        side: get_cleaned_ledger_table(tables.spark, output_dir, side)
        for side in ("buy", "sell")
    }
    valid_counts = [
        ledger.replace(valid_trades.filter(col("side") == side))
        for side, ledger in ledgers.items()
    ]
    rejected_count = get_rejected_trades_table(tables.spark, output_dir).replace(
        trades_with_status.filter("status != 'kept'")
    )
    log.info(
        "Kept %d purchases and %d sales, quarantined %d trades",
        *valid_counts,
        rejected_count,
    )
    return trades_with_status.selectExpr(
        *_TRADE_KEYS, "account_id", "asset AS original_asset", "clean_asset", "status"
    )
