"""Lookup tables delivered as text files: company URLs in CSV and tickers in JSON.

The ``load_`` functions take one row per file (``file_id``, ``file_name``, ``file_text``); the ``read_`` functions
take a folder of files of any size. Files are parsed in parallel, and each is accepted or rejected as a whole.
``file_id`` defines the delivery order, and the latest entry for each name is kept. Files read from a folder are
ordered by the numeric prefix of the file name, then by path.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    exists,
    get,
    posexplode,
    regexp_extract,
    regexp_replace,
    struct,
    when,
)

from lotfolio.functions.text import strip_to_null
from lotfolio.operators.relational import (
    broadcast_if_small,
    latest_per_key,
    lookup_join,
)
from lotfolio.sources.csv_files import CsvFormat, header_record, unquoted
from lotfolio.sources.json_files import parse_members, read_objects, rejection_reason
from lotfolio.sources.listing import file_name

_CSV = CsvFormat(";")
_TRAILING_CR = r"\r(?![^\n])"
_BOM_OR_TRAILING_CR = rf"^\x{{FEFF}}|{_TRAILING_CR}"
_TWO_FIELDS = rf"^{_CSV.field};"
_THREE_FIELDS = rf"^{_CSV.field};{_CSV.field};"
_COMPANY_AND_URL = rf"^({_CSV.field});?({_CSV.field})"


class LoadResult(NamedTuple):
    """The entries from the accepted files, and the rejected files with a ``reason`` for each."""

    entries: DataFrame
    refused: DataFrame


def read_company_urls(spark: SparkSession, path: str) -> LoadResult:
    """Like ``load_company_urls``, but read the ``.csv`` files under ``path``, splitting large files across tasks."""
    files, records = _CSV.read(spark, path)
    has_extra_fields = bool_or(col("record").rlike(_THREE_FIELDS)).alias(
        "has_wide_line"
    )
    layouts = records.groupBy("location").agg(
        header_record().alias("header"), has_extra_fields
    )
    reason = _csv_rejection_reason(col("header.record"), col("has_wide_line")).alias(
        "reason"
    )
    statuses = files.join(layouts, "location", "left").select(
        "location", col("header.position").alias("header"), reason
    )
    validated = broadcast_if_small(_add_file_metadata(statuses))
    lines = lookup_join(
        records, validated.filter("reason IS NULL"), "location", "inner"
    ).filter("position > header")
    return LoadResult(
        _get_latest_urls(
            lines.withColumn("line", regexp_replace("record", _TRAILING_CR, ""))
        ),
        _get_rejected_files(validated),
    )


def read_ticker_map(spark: SparkSession, path: str) -> LoadResult:
    """Like ``load_ticker_map``, but read the ``.json`` files under ``path``, splitting large files across tasks."""
    files, members = read_objects(spark, path)
    return LoadResult(
        _get_latest_tickers(
            lookup_join(members, _add_file_metadata(files), "location", "inner")
        ),
        _get_rejected_files(_add_file_metadata(files)),
    )


def load_company_urls(files: DataFrame) -> LoadResult:
    """Load ``company``, ``url`` and ``file_id`` from ``.csv`` files with two ``;``-separated columns.

    The first line is a header, whose column names are ignored. A file is rejected if it is empty, its header does
    not have exactly two fields, or any line has more than two. Lines without a company are skipped.
    """
    text = regexp_replace("file_text", _BOM_OR_TRAILING_CR, "")
    validated = (
        files.filter(col("file_name").endswith(".csv"))
        .withColumn("lines", _CSV.records_in(text))
        .withColumn(
            "reason",
            _csv_rejection_reason(
                get("lines", 0), exists("lines", lambda line: line.rlike(_THREE_FIELDS))
            ),
        )
    )
    lines = validated.select(
        "file_id", posexplode(_if_accepted("lines")).alias("position", "line")
    )
    return LoadResult(
        _get_latest_urls(lines.filter(col("position") > 0)),
        _get_rejected_files(validated),
    )


def load_ticker_map(files: DataFrame) -> LoadResult:
    """Load ``asset``, ``ticker`` and ``file_id`` from ``.json`` files, each a single object mapping names to tickers.

    Names and tickers are kept exactly as written. Files with any other content are rejected.
    """
    validated = (
        files.filter(col("file_name").endswith(".json"))
        .withColumn("members", parse_members("file_text"))
        .withColumn("reason", rejection_reason("file_text", "members"))
    )
    members = validated.select(
        "file_id", posexplode(_if_accepted("members")).alias("position", "member")
    )
    return LoadResult(
        _get_latest_tickers(members.select("file_id", "position", "member.*")),
        _get_rejected_files(validated),
    )


def _add_file_metadata(files: DataFrame) -> DataFrame:
    numeric_prefix = (
        regexp_extract(file_name(), "^-?[0-9]+", 0)
        .try_cast("decimal(38,0)")
        .alias("number")
    )
    return files.withColumns(
        {"file_id": struct(numeric_prefix, "location"), "file_name": file_name()}
    )


def _csv_rejection_reason(header: Column, has_extra_fields: Column) -> Column:
    return (
        when(header.isNull(), "empty file")
        .when(
            ~header.rlike(_TWO_FIELDS) | header.rlike(_THREE_FIELDS),
            "header is not two fields wide",
        )
        .when(has_extra_fields, "a line has more than two fields")
    )


def _get_latest_urls(lines: DataFrame) -> DataFrame:
    company, url = (
        strip_to_null(unquoted(regexp_extract("line", _COMPANY_AND_URL, group)))
        for group in (1, 2)
    )
    entries = lines.select(
        "file_id", "position", company.alias("company"), url.alias("url")
    )
    return _get_latest_entries(entries.dropna(subset="company"), "company", "url")


def _get_latest_tickers(members: DataFrame) -> DataFrame:
    entries = members.selectExpr(
        "file_id", "position", "key AS asset", "value AS ticker"
    )
    return _get_latest_entries(entries, "asset", "ticker")


def _if_accepted(content_col: str) -> Column:
    return when(col("reason").isNull(), col(content_col))


def _get_rejected_files(validated: DataFrame) -> DataFrame:
    return validated.select("file_id", "file_name", "reason").dropna(subset="reason")


def _get_latest_entries(entries: DataFrame, key_col: str, value_col: str) -> DataFrame:
    return latest_per_key(entries, [key_col], ["file_id", "position"]).select(
        key_col, value_col, "file_id"
    )
