"""A sink that writes each DataFrame row as a separate text file."""

import uuid
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, regexp_replace, when

from lotfolio.files import (
    arrow_can_open,
    to_uri,
    exists,
    literal_pattern,
    make_marker,
    create_temp_directory,
    move,
    glob_paths,
    remove_own,
)
from lotfolio.runtime import parallelism


def write_text_files(files: DataFrame, output_dir: str) -> None:
    """Write each row's ``file_text`` to ``output_dir`` as UTF-8, under its unique ``file_name``.

    Executors write to a staging directory first, so partial files are never visible. Files end with a newline,
    except that null or empty text produces an empty file. Existing files are not overwritten.
    """
    spark = files.sparkSession
    text = coalesce("file_text", lit(""))
    lines = files.select(
        (text == "").alias("empty"),
        "file_name",
        regexp_replace(text, r"\n\z", "").alias("lines"),
    )
    repartitioned = lines.dropna(subset="file_name").repartition(
        parallelism(spark), "file_name"
    )
    staging_dir = create_temp_directory(spark, f"{output_dir}/_staging")
    try:
        if arrow_can_open(uri := to_uri(spark, staging_dir)):
            _write_with_arrow(repartitioned, uri)
        else:
            _write_with_spark(repartitioned, staging_dir, output_dir)
    finally:
        remove_own(spark, staging_dir)


def _write_with_arrow(files: DataFrame, staging_uri: str) -> None:
    """Stage files and move them to the parent directory within each task, avoiding per-file work on the driver."""

    def write_partition(batches):
        file_system, staging_dir = FileSystem.from_uri(staging_uri)
        output_dir = staging_dir.rpartition("/")[0]
        temp_path = f"{staging_dir}/{uuid.uuid4().hex}"
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for name, file_rows in groupby(rows, itemgetter(0)):
            if "/" in name:
                yield pa.record_batch({"refused": [name]})
            elif (
                file_system.get_file_info(target := f"{output_dir}/{name}").type
                == FileType.NotFound
            ):
                with file_system.open_output_stream(
                    temp_path, compression=None
                ) as file:
                    file.writelines(text for _, text in file_rows)
                file_system.move(temp_path, target)

    content = (
        when(col("empty"), "").otherwise(concat("lines", lit("\n"))).cast("binary")
    )
    sorted_files = files.select(
        "file_name", content.alias("content")
    ).sortWithinPartitions("file_name")
    if (
        invalid_name := sorted_files.mapInArrow(write_partition, "refused string")
        .agg(F.min("refused"))
        .first()[0]
    ):
        raise _invalid_file_name_error(invalid_name)


def _write_with_spark(files: DataFrame, staging_dir: str, output_dir: str) -> None:
    """Write to a file system that only Spark supports. Spark cannot set file names, so the driver renames each file."""
    spark = files.sparkSession
    files.write.mode("append").partitionBy("empty", "file_name").text(
        staging_dir, compression="none"
    )
    for path in glob_paths(spark, f"{literal_pattern(staging_dir)}/empty=*/*/part-*"):
        empty, name = (
            unquote(segment.partition("=")[2]) for segment in path.split("/")[-3:-1]
        )
        if "/" in name:
            raise _invalid_file_name_error(name)
        if exists(spark, target := f"{output_dir}/{name}"):
            continue
        if empty == "true":
            make_marker(spark, target)
        else:
            move(spark, path, target)


def _invalid_file_name_error(name: str) -> ValueError:
    return ValueError(f"{name!r} is not a plain file name.")
