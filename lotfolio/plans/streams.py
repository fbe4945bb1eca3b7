"""Streaming jobs that process all currently available input files.

Each returns its output table. Rerunning with the same ``output`` processes only new files.
A backlog is processed in micro-batches of ``spark.lotfolio.batchBytes``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotfolio.jobs.market_data import metal_history_table
from lotfolio.operators.trades import holdings
from lotfolio.plans.defaults import AS_OF, resolve_output_folder
from lotfolio.sources.tables import ParquetTables
from lotfolio.streaming import quotes, trades


def stream_metal_upsert(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, output: str | None = None
) -> DataFrame:
    """Upsert incoming futures closes and their revisions into the metal price history."""
    tables = ParquetTables(spark, data_dir)
    history = metal_history_table(spark, resolve_output_folder(spark, output))
    history.seed(tables["metal_prices"])
    quote_stream = tables.stream("metal_quotes")
    return quotes.live_metal_history(
        quote_stream, tables["instruments"], tables["fx_rates"], history, as_of
    ).catch_up()


def stream_open_positions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each account's positions as buys and sells are booked, including late-arriving trades."""
    tables = ParquetTables(spark, data_dir)
    return trades.live_positions(
        tables.stream("buys"),
        tables.stream("sells"),
        resolve_output_folder(spark, output),
    ).catch_up()


def stream_daily_turnover(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each asset's daily quantity, turnover and fees as trades are booked."""
    tables = ParquetTables(spark, data_dir)
    return trades.live_turnover(
        tables.stream("buys"),
        tables.stream("sells"),
        resolve_output_folder(spark, output),
    ).catch_up()


def stream_trade_import(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each uploaded trade exactly once, and quarantine invalid records."""
    upload_stream = ParquetTables(spark, data_dir).stream("trade_imports")
    return trades.live_imports(
        upload_stream, resolve_output_folder(spark, output)
    ).catch_up()


def stream_trade_slippage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the buy and quote streams to compute each buy's slippage against the same day's close."""
    tables = ParquetTables(spark, data_dir)
    buy_stream = tables.stream("buys")
    quote_stream = tables.stream("share_quotes")
    return trades.live_slippage(
        buy_stream,
        quote_stream,
        tables["tickers"],
        resolve_output_folder(spark, output),
    ).catch_up()


def stream_latest_close(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of each ticker's latest and previous close."""
    quote_stream = ParquetTables(spark, data_dir).stream("share_quotes")
    closes = quotes.live_latest_closes(
        quote_stream, resolve_output_folder(spark, output)
    ).catch_up()
    return closes.select("ticker", "price_date", "last_price", "previous_price")


def stream_price_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert when a share price moves by 10% or more, and retract it if a correction undoes the move."""
    quote_stream = ParquetTables(spark, data_dir).stream("share_quotes")
    return quotes.live_price_alerts(
        quote_stream, resolve_output_folder(spark, output)
    ).catch_up()


def stream_account_value(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Mark every account to market as new quotes arrive."""
    tables = ParquetTables(spark, data_dir)
    quote_stream = tables.stream("share_quotes")
    holdings_df = holdings(*tables.ledgers)
    return quotes.live_account_values(
        quote_stream,
        holdings_df,
        tables["tickers"],
        resolve_output_folder(spark, output),
    ).catch_up()
