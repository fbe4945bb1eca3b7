"""Build the company directory (ticker and quote page URL per company) from the ticker table and mapping files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, regexp_extract, when

from lotfolio.functions.text import strip_to_null
from lotfolio.jobs.reporting import report
from lotfolio.operators.tickers import get_latest_ticker_entries
from lotfolio.runtime import temporary_steps
from lotfolio.schemas import Schema
from lotfolio.sinks.folder_table import FolderTable
from lotfolio.sinks.text_files import write_text_files
from lotfolio.sources.mapping_files import read_company_urls, read_ticker_map

log = logging.getLogger(__name__)

DIRECTORY_SCHEMA: Schema = {
    "company": "string",
    "ticker": "string",
    "ticker_source": "string",
    "url": "string",
}


def get_directory_table(spark: SparkSession, output_dir: str) -> FolderTable:
    """Return the company directory table."""
    return FolderTable(
        spark, f"{output_dir}/company_directory", DIRECTORY_SCHEMA, ["company"]
    )


def build_company_directory(
    tickers: DataFrame, file_tickers: DataFrame, urls: DataFrame
) -> DataFrame:
    """Return one row per company in any source. Non-blank ticker table entries take precedence over the files."""
    table_entries, file_entries = (
        source.select(
            col("asset").alias("company"), strip_to_null("ticker").alias(name)
        )
        for name, source in (
            ("table", get_latest_ticker_entries(tickers)),
            ("file", file_tickers),
        )
    )
    ticker_source = when(col("table").isNotNull(), "table").when(
        col("file").isNotNull(), "file"
    )
    companies = table_entries.join(file_entries, "company", "full").join(
        urls, "company", "full"
    )
    return companies.select(
        "company",
        coalesce("table", "file").alias("ticker"),
        ticker_source.alias("ticker_source"),
        "url",
    )


def export_mapping_files(files: DataFrame, mapping_dir: str) -> None:
    """Write each ``.csv`` and ``.json`` row of ``files`` to ``mapping_dir`` as a file named by its ``file_id``."""
    extension = regexp_extract("file_name", r"\.(csv|json)\z", 0)
    renamed_files = files.filter(extension != "").withColumn(
        "file_name", concat(col("file_id").cast("string"), extension)
    )
    write_text_files(renamed_files, mapping_dir)


def load_directory(tickers: DataFrame, mapping_dir: str, output_dir: str) -> DataFrame:
    """Overwrite the company directory table using the ``.csv`` and ``.json`` mapping files and return its contents.

    Rejected files are reported with a reason. If ``mapping_dir`` cannot be read, nothing is written.
    """
    spark = tickers.sparkSession
    table = get_directory_table(spark, output_dir)
    with temporary_steps(spark):
        urls = read_company_urls(spark, mapping_dir)
        file_tickers = read_ticker_map(spark, mapping_dir)
        report(
            urls.refused.union(file_tickers.refused).drop("file_id"),
            output_dir,
            "refused_mapping_files",
        )
        log.info(
            "Stored %d companies",
            table.replace(
                build_company_directory(tickers, file_tickers.entries, urls.entries)
            ),
        )
    return table.read()
