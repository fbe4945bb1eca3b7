"""File listing and metadata helpers for Spark file scans."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
)

_OPEN_COST = "spark.sql.files.openCostInBytes"
_TEXT_OPEN_COST = "64k"
_open_cost_lock = RLock()


@contextmanager
def packing_small_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily lower the file open cost, unless already configured, so a task can scan thousands of small files.

    Spark's default open cost is 4 MB, which produces one task and one output file for every 32 small files.
    """
    with _open_cost_lock:
        if is_default := spark.conf.get(_OPEN_COST, None) is None:
            spark.conf.set(_OPEN_COST, _TEXT_OPEN_COST)
        try:
            yield
        finally:
            if is_default:
                spark.conf.unset(_OPEN_COST)


def listed_files(scan: DataFrame) -> DataFrame:
    """Return the ``uri`` of every input file of ``scan``, including empty files, which produce no rows in the scan.

    The DataFrame is built from Spark's file listing inside the JVM, so the listing never passes through Python.
    """
    spark = scan.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    dataset = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(dataset.toDF(), spark).toDF("uri")


def count_files(scan: DataFrame) -> int:
    """Return the number of input files that Spark listed for ``scan``."""
    return len(scan._jdf.inputFiles())


def normalize_location(uri: str) -> Column:
    """Normalize a file URI to a ``location``: a decoded path that does not depend on Spark's URI format."""
    path = regexp_replace(uri, "^[^:/]+:/+", "/")
    return url_decode(replace(path, lit("+"), lit("%2B"))).alias("location")


def file_position_columns() -> list[Column]:
    """Return a text scan's file ``location``, plus ``block`` and ``row`` columns that sort rows in file order."""
    block = col("_metadata.file_block_start")
    row = monotonically_increasing_id()
    return [
        normalize_location("_metadata.file_path"),
        block.alias("block"),
        row.alias("row"),
    ]


def file_name() -> Column:
    """Return the last path segment of ``location``."""
    return substring_index("location", "/", -1)
