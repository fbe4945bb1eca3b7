"""Load the daily bars table from a directory of the provider's wide-format files."""

import logging

from pyspark.sql import DataFrame, SparkSession

from lotfolio.jobs.reporting import report
from lotfolio.operators.quotes import SYMBOL_DAY_KEYS
from lotfolio.runtime import temporary_steps
from lotfolio.sinks.folder_table import FolderTable
from lotfolio.sources.bar_files import DAILY_BAR, get_latest_daily_bars, read_bar_files

log = logging.getLogger(__name__)


def get_bars_table(spark: SparkSession, output_dir: str) -> FolderTable:
    """Return the daily bars table, keyed by ticker and date."""
    return FolderTable(
        spark,
        f"{output_dir}/daily_bars",
        DAILY_BAR,
        SYMBOL_DAY_KEYS,
        partitioned_by="quote_date",
    )


def load_bars(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Overwrite the daily bars table from the wide-format files in ``input_dir`` and return its contents.

    Files with no bars are reported and skipped. If any file is corrupt, nothing is written.
    """
    table = get_bars_table(spark, output_dir)
    with temporary_steps(spark):
        bars, files_without_bars = read_bar_files(spark, input_dir)
        report(files_without_bars, output_dir, "files_without_bars")
        log.info("Stored %d daily bars", table.replace(get_latest_daily_bars(bars)))
    return table.read()
