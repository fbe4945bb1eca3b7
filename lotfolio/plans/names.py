"""Queries that map company names to tickers and quote page URLs."""

from pyspark.sql import DataFrame, SparkSession

from lotfolio.jobs.directory import export_mapping_files, load_directory
from lotfolio.jobs.reporting import report
from lotfolio.operators import identity, tickers
from lotfolio.operators.trades import union_trades
from lotfolio.plans.defaults import resolve_output_folder
from lotfolio.sources.mapping_files import load_company_urls, load_ticker_map
from lotfolio.sources.tables import ParquetTables


def ticker_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ticker table entries, including superseded ones."""
    return ParquetTables(spark, data_dir)["tickers"]


def tickers_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ticker entry for each asset name."""
    return tickers.get_latest_ticker_entries(ParquetTables(spark, data_dir)["tickers"])


def company_urls_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each company's quote page URL from the input CSV files and report rejected files."""
    urls, rejected_files = load_company_urls(
        ParquetTables(spark, data_dir)["mapping_files"]
    )
    report(rejected_files, resolve_output_folder(spark, output), "refused_csv_files")
    return urls


def ticker_map_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each company's ticker from the input JSON files and report rejected files."""
    mapping, rejected_files = load_ticker_map(
        ParquetTables(spark, data_dir)["mapping_files"]
    )
    report(rejected_files, resolve_output_folder(spark, output), "refused_json_files")
    return mapping


def company_directory_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Export the input mapping files to the ``files`` folder, then load the whole folder into the company directory."""
    tables = ParquetTables(spark, data_dir)
    output = resolve_output_folder(spark, output)
    ticker_mapping = tables["tickers"]
    files = str(files or f"{output}/mapping_files")
    export_mapping_files(tables["mapping_files"], files)
    return load_directory(ticker_mapping, files, output)


def ticker_map_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's ticker history, with the current version flagged."""
    return tickers.ticker_versions(ParquetTables(spark, data_dir)["tickers"])


def ticker_map_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the asset names whose mappings differ between the JSON files and the ticker table."""
    tables = ParquetTables(spark, data_dir)
    return tickers.reconcile_ticker_mappings(
        load_ticker_map(tables["mapping_files"]).entries, tables["tickers"]
    )


def ticker_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a company and ticker for ledger asset names that have no exact match."""
    tables = ParquetTables(spark, data_dir)
    return identity.suggest_tickers(union_trades(*tables.ledgers), tables["tickers"])


def asset_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group asset names that resolve to the same company through chains of renames and ticker changes."""
    return identity.identity_groups(ParquetTables(spark, data_dir)["tickers"])
