"""Tables updated incrementally from trade streams. Results are independent of batching and arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lotfolio.functions.numbers import is_positive
from lotfolio.jobs.bookings import LedgerView, get_imported_table, get_quarantine_table
from lotfolio.operators.activity import DAILY_TURNOVER_SCHEMA, daily_turnover
from lotfolio.operators.quotes import SYMBOL_DAY_KEYS
from lotfolio.operators.relational import (
    broadcast_if_small,
    latest_per_key,
    lookup_join,
)
from lotfolio.operators.tickers import listed_assets
from lotfolio.operators.trades import union_trades, filter_dated_trades
from lotfolio.runtime import checkpoint
from lotfolio.schemas import TRADE_DECIMAL, Schema, conform_to_schema
from lotfolio.sinks.folder_table import FolderLog, FolderTable
from lotfolio.sources.uploads import (
    get_accepted_trades,
    convert_uploads,
    get_rejected_uploads,
)
from lotfolio.streaming.live_table import LiveTable

_ASSET_DAY = ("asset", "trade_date")
_MARKET_DAY: Schema = {"ticker": "string", "quote_date": "date"}
_PURCHASE: Schema = {
    "trade_id": "bigint",
    **_MARKET_DAY,
    "quantity": TRADE_DECIMAL,
    "unit_price": TRADE_DECIMAL,
}
_CLOSE: Schema = {**_MARKET_DAY, "seq": "bigint", "close_price": "double"}
SLIPPAGE: Schema = {
    "trade_id": "bigint",
    **_MARKET_DAY,
    "close_price": "double",
    "slippage": "double",
}


def live_positions(buys: DataFrame, sells: DataFrame, output_dir: str) -> LiveTable:
    """Maintain each account's FIFO positions. Closed positions are deleted."""
    view = LedgerView.of_positions(buys.sparkSession, output_dir)
    return LiveTable(
        union_trades(buys, sells).select(*view.trades.schema), view.book, view.table
    )


def live_turnover(buys: DataFrame, sells: DataFrame, output_dir: str) -> LiveTable:
    """Maintain daily turnover per asset. A late-arriving trade updates the totals for its trade date."""
    table = FolderTable(
        buys.sparkSession,
        f"{output_dir}/daily_turnover",
        DAILY_TURNOVER_SCHEMA,
        _ASSET_DAY,
        "trade_date",
    )
    return LiveTable(daily_turnover(buys, sells), table.upsert, table)


def live_imports(uploads: DataFrame, output_dir: str) -> LiveTable:
    """Import valid uploads, deduplicating redelivered rows, and quarantine invalid ones."""
    spark = uploads.sparkSession
    imported = get_imported_table(spark, output_dir, "trades")
    quarantine = get_quarantine_table(spark, output_dir)

    def import_batch(batch: DataFrame) -> None:
        converted = convert_uploads(batch.distinct())
        imported.add(get_accepted_trades(converted))
        quarantine.add(get_rejected_uploads(converted))

    return LiveTable(uploads, import_batch, imported)


def live_slippage(
    buys: DataFrame, quotes: DataFrame, tickers: DataFrame, output_dir: str
) -> LiveTable:
    """Maintain each purchase's slippage, the amount paid above the same-day close. ``tickers`` is static.

    Either side may arrive arbitrarily late, and a stream-stream join cannot retract results when a
    close is revised. Both sides are therefore stored, and each batch rejoins the affected dates.
    """
    spark = buys.sparkSession
    table = FolderTable(
        spark,
        f"{output_dir}/slippage",
        SLIPPAGE,
        ["trade_id"],
        partitioned_by="quote_date",
    )
    purchases = FolderLog(
        spark,
        f"{table.path}_purchases",
        _PURCHASE,
        ["trade_id"],
        partitioned_by="quote_date",
    )
    closes = FolderTable(
        spark,
        f"{table.path}_closes",
        _CLOSE,
        SYMBOL_DAY_KEYS,
        partitioned_by="quote_date",
    )

    def update_slippage(batch: DataFrame) -> None:
        new_closes = batch.filter(col("seq").isNotNull()).select(*_CLOSE)
        new_buys = batch.filter(col("trade_id").isNotNull()).drop("ticker")
        listed_buys = lookup_join(new_buys, listed_assets(tickers), "asset", "inner")
        new_purchases = checkpoint(
            conform_to_schema(listed_buys, _PURCHASE, "purchases")
        )
        batch_keys = (
            new_purchases.select(*SYMBOL_DAY_KEYS)
            .union(new_closes.select(*SYMBOL_DAY_KEYS))
            .distinct()
        )
        # Until the table exists, there are no dates to look up and no trade IDs to deduplicate against.
        if purchases.exists():
            batch_keys = broadcast_if_small(batch_keys)
            new_purchases = checkpoint(purchases.unseen(new_purchases))
        daily_closes = checkpoint(
            latest_per_key(
                closes.read(batch_keys).union(new_closes), SYMBOL_DAY_KEYS, ["seq"]
            )
        )
        joined = lookup_join(
            purchases.read(batch_keys).union(new_purchases),
            daily_closes,
            SYMBOL_DAY_KEYS,
            "inner",
        )
        slippage = col("quantity") * (col("unit_price") - col("close_price"))
        # Write the slippage first, because appending the purchases may delete files that the join reads.
        table.upsert(joined.withColumn("slippage", slippage))
        purchases.append(new_purchases)
        closes.upsert(daily_closes)

    priced_buys = (
        filter_dated_trades(buys)
        .filter(col("unit_price").isNotNull())
        .select(
            "trade_id",
            "asset",
            col("trade_date").alias("quote_date"),
            "quantity",
            "unit_price",
        )
    )
    valid_quotes = quotes.filter(is_positive("close_price")).select(*_CLOSE)
    return LiveTable(
        priced_buys.unionByName(valid_quotes, allowMissingColumns=True),
        update_slippage,
        table,
    )
