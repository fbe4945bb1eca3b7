"""Queries for the metal price refresh, its individual steps and price history reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from lotfolio.functions.dates import Period
from lotfolio.jobs import market_data
from lotfolio.models.forecasts import forecast_closes
from lotfolio.operators import metal_analytics, metals
from lotfolio.operators.metals import refresh_period
from lotfolio.plans.defaults import AS_OF, resolve_output_folder
from lotfolio.schemas import INPUT_SCHEMAS
from lotfolio.sinks.database_table import DatabaseTable
from lotfolio.sinks.target import Target
from lotfolio.sources.database import get_session_database
from lotfolio.sources.tables import ParquetTables, Tables


def metal_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output: str | None = None,
    use_defaults: bool = False,
) -> DataFrame:
    """Upsert three years of EUR prices into a stored copy of the metal price history and read it back.

    With ``use_defaults``, only quotes and FX rates are needed to initialise a history of the default metals.
    """
    tables = ParquetTables(spark, data_dir, use_defaults)
    output = resolve_output_folder(spark, output)
    return _refresh_history(
        tables, market_data.metal_history_table(spark, output), output, as_of
    )


def metal_refresh_database(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, output: str | None = None
) -> DataFrame:
    """Refresh the metal price history in a relational database in a single transaction and read it back."""
    history_table = DatabaseTable(
        get_session_database(spark),
        "metal_prices",
        INPUT_SCHEMAS["metal_prices"],
        metals.PRICE_KEYS,
    )
    return _refresh_history(
        ParquetTables(spark, data_dir),
        history_table,
        resolve_output_folder(spark, output),
        as_of,
    )


def metal_refresh_preview(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Dry-run the refresh, reporting inserts, updates and unchanged rows per metal."""
    tables = ParquetTables(spark, data_dir)
    return metals.preview_upsert(
        market_data.fresh_metal_prices(tables, as_of), tables["metal_prices"]
    )


def metal_history(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return three years of daily closing prices for each metal, in USD per quoted unit."""
    tables = ParquetTables(spark, data_dir)
    return metals.dollar_closes(
        tables["instruments"], tables["metal_quotes"], refresh_period(as_of)
    )


def metal_conversions(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each metal's daily close with the FX rate and divisor that convert it to EUR per troy ounce."""
    return metals.euro_prices(
        *_get_market_tables(ParquetTables(spark, data_dir)), refresh_period(as_of)
    )


def metal_conversion_losses(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count the quote dates per metal that a refresh skips because the close or FX rate is missing."""
    return metals.conversion_coverage(metal_conversions(spark, data_dir, as_of))


def missing_series(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the metals with no quotes in the refresh period."""
    tables = ParquetTables(spark, data_dir)
    return metals.instruments_without_quotes(
        tables["instruments"], tables["metal_quotes"], refresh_period(as_of)
    )


def metal_panel(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, output: str | None = None
) -> DataFrame:
    """Return three years of daily gold, silver and copper prices in EUR per troy ounce; report missing series."""
    tables = ParquetTables(spark, data_dir)
    panel = metals.price_panel(*_get_market_tables(tables), refresh_period(as_of))
    metal_names = spark.range(1, numPartitions=1).select(
        explode(lit(list(metals.PANEL_METALS))).alias("metal")
    )
    panel_instruments = metal_names.join(
        metals.filter_instruments(tables["instruments"], metals.PANEL_METALS),
        "metal",
        "left",
    )
    market_data.report_missing_series(
        panel_instruments,
        tables["metal_quotes"],
        resolve_output_folder(spark, output),
        as_of,
    )
    return panel


def metal_head_tail(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the first and last five dates of the metal panel, as a sanity check before writing."""
    return metals.panel_head_tail(
        metals.price_panel(
            *_get_market_tables(ParquetTables(spark, data_dir)), refresh_period(as_of)
        )
    )


def metal_prices_long(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Unpivot the metal panel into (date, metal, price) rows for storage."""
    panel = metals.price_panel(
        *_get_market_tables(ParquetTables(spark, data_dir)), refresh_period(as_of)
    )
    return metals.prepare_prices_for_storage(metals.unpivot_panel(panel), as_of)


def metal_prices_filled(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return EUR prices for each metal and calendar day, forward-filled over weekends and short gaps."""
    return metal_analytics.daily_filled_prices(
        *_get_market_tables(ParquetTables(spark, data_dir)), refresh_period(as_of)
    )


def metal_monthly_by_currency(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each metal's monthly mean, low, high and last price in EUR and every other quoted currency."""
    return metal_analytics.monthly_prices_by_currency(
        *_get_market_tables(ParquetTables(spark, data_dir)), refresh_period(as_of)
    )


def metal_return_attribution(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Decompose each metal's annual EUR return into USD price and FX effects."""
    return metal_analytics.yearly_return_attribution(
        *_get_market_tables(ParquetTables(spark, data_dir)), refresh_period(as_of)
    )


def metal_gold_ratio(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the per-ounce price ratio of gold to each metal and its deviation from the past year's levels."""
    tables = ParquetTables(spark, data_dir)
    return metal_analytics.gold_ratios(
        tables["instruments"], tables["metal_quotes"], refresh_period(as_of)
    )


def share_metal_sensitivity(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each share's sensitivity to gold, silver and copper prices."""
    tables = ParquetTables(spark, data_dir)
    return metal_analytics.share_sensitivities(
        tables["share_quotes"],
        tables["instruments"],
        tables["metal_quotes"],
        refresh_period(as_of),
    )


def metal_price_forecast(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Forecast each metal's next close with a 90% prediction interval, using this month as the test set."""
    tables = ParquetTables(spark, data_dir)
    return forecast_closes(
        tables["instruments"], tables["metal_quotes"], Period.month_to(as_of)
    )


def _get_market_tables(tables: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    return tables["instruments"], tables["metal_quotes"], tables["fx_rates"]


def _refresh_history(
    tables: Tables, history_table: Target, output: str, as_of: date
) -> DataFrame:
    market_data.run_metal_refresh(tables, history_table, output, as_of)
    return history_table.read()
