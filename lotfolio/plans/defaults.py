"""Default values for query parameters."""

from datetime import date

from pyspark.sql import SparkSession

from lotfolio.runtime import unique_folder_path

AS_OF = date(2024, 1, 30)
"""Default valuation date. Queries never read the system clock, so runs are reproducible."""


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the directory for tables and reports: ``output`` if given, otherwise a unique path in shared storage."""
    return str(output).rstrip("/") if output else unique_folder_path(spark, "run")
