"""Share quote plans: ingestion, data quality checks, and return statistics and models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotfolio.functions.dates import Period
from lotfolio.jobs import market_data
from lotfolio.jobs.bars import load_bars
from lotfolio.models import factors, forecasts, peers
from lotfolio.operators import price_series
from lotfolio.operators.quotes import latest_quote_days
from lotfolio.operators.return_vectors import normalised_return_vectors
from lotfolio.plans.defaults import AS_OF, resolve_output_folder
from lotfolio.sinks.text_files import write_text_files
from lotfolio.sources.bar_files import to_wide_files
from lotfolio.sources.downloads import get_closes_per_download
from lotfolio.sources.tables import ParquetTables

_RECENT_DAYS, _MIN_RETURN_DAYS = 60, 40


def normalize_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the provider's nested downloads into rows of ticker, date and close."""
    return get_closes_per_download(ParquetTables(spark, data_dir)["bar_downloads"])


def wide_bar_files_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Add the downloads to ``files`` in wide format, then load that entire folder into one daily bars table."""
    output = resolve_output_folder(spark, output)
    files = str(files or f"{output}/bar_files")
    write_text_files(
        to_wide_files(ParquetTables(spark, data_dir)["bar_downloads"]), files
    )
    return load_bars(spark, files, output)


def quote_history_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Seed the history with one close per ticker and day, upsert the provider's downloads, and return the result."""
    tables = ParquetTables(spark, data_dir)
    quotes = tables["share_quotes"]
    downloads = tables["bar_downloads"]
    history = market_data.quote_history_table(
        spark, resolve_output_folder(spark, output)
    )
    market_data.start_quote_history(quotes, history)
    market_data.merge_downloads(downloads, history)
    return history.read().drop("fetched_at")


def returns_and_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each share's daily return, cumulative return and rolling volatility."""
    return price_series.returns_and_volatility(_read_share_quotes(spark, data_dir))


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each share's simple and exponential moving averages, and flag trend reversals."""
    return price_series.moving_averages(_read_share_quotes(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each share's maximum drawdown and its recovery date."""
    return price_series.max_drawdowns(_read_share_quotes(spark, data_dir))


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily bars into monthly bars with a volume-weighted average price."""
    return price_series.monthly_bars(_read_share_quotes(spark, data_dir))


def quote_gaps(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Find runs of consecutive trading days on which a share has no valid close, including stale series."""
    return price_series.quote_gaps(_read_share_quotes(spark, data_dir), as_of)


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect closes that are outliers relative to neighbouring closes, such as prices sent in the wrong unit."""
    return price_series.price_spikes(_read_share_quotes(spark, data_dir))


def correlated_peers(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find each share's five most correlated peers by recent returns, for use as proxies or hedges."""
    quotes = _read_share_quotes(spark, data_dir)
    days = latest_quote_days(quotes, as_of, _RECENT_DAYS)
    return peers.correlated_peers(
        normalised_return_vectors(quotes, days, _MIN_RETURN_DAYS)
    )


def return_factors(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each share's loadings on the three common factors that best explain recent returns."""
    quotes = _read_share_quotes(spark, data_dir)
    days = latest_quote_days(quotes, as_of, _RECENT_DAYS)
    return factors.factor_loadings(
        normalised_return_vectors(quotes, days, _MIN_RETURN_DAYS), len(days)
    )


def volatility_forecast(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Forecast each share's mean daily move this month from earlier data, and return it with the actual value."""
    return forecasts.forecast_moves(
        _read_share_quotes(spark, data_dir), Period.month_to(as_of)
    )


def _read_share_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetTables(spark, data_dir)["share_quotes"]
