"""A price provider's wide-format files, with one row per bar time and one column per ticker and field.

Each file is a CSV named ``<download_id>_<fetched_at>.csv``, such as ``17_2024-01-30T18-05-00.csv``. Its header has
``Date`` and labels like ``Close|ACM``; a label without ``|`` is a ticker whose column holds close prices. Tickers
vary by file, so a merged schema would need columns for every ticker in the market. Instead, each row is parsed
using its own file's header, and no DataFrame is ever wider than one bar.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    col,
    collect_list,
    concat,
    concat_ws,
    count_distinct,
    element_at,
    explode,
    format_string,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from lotfolio.functions.dates import to_calendar_date
from lotfolio.functions.numbers import to_number
from lotfolio.operators.quotes import SYMBOL_DAY_KEYS
from lotfolio.operators.relational import lookup_join
from lotfolio.runtime import checkpoint
from lotfolio.schemas import Schema, SchemaError
from lotfolio.sources.csv_files import CsvFormat, header_record
from lotfolio.sources.listing import file_name

_FIELDS = {
    "Open": "open_price",
    "High": "high_price",
    "Low": "low_price",
    "Close": "close_price",
    "Volume": "volume",
}
DAILY_BAR: Schema = {
    "ticker": "string",
    "quote_date": "date",
    **dict.fromkeys(_FIELDS.values(), "double"),
    "download_id": "bigint",
    "file_count": "bigint",
}

_CSV = CsvFormat(",")
_TIME_COLUMN = "Date"
_FILE_NAME_PATTERN = r"^(-?\d+)_(.+)T(\d\d)-(\d\d)-([\d.]+)\.csv$"
_LABELLED_SERIES = """
    coalesce(sort_array(filter(
        transform(series, (column, entry) ->
            struct(url_encode(column.field_name) || '|' || column.ticker AS label, entry)),
        column -> column.label IS NOT NULL)), array())
"""
_LAST_COLUMN_PER_LABEL = "filter(columns, (column, place) -> NOT column.label <=> get(columns, place + 1).label)"


class BarFiles(NamedTuple):
    """The ``bars`` parsed from all files, and the ``file_name`` of each file with no bars."""

    bars: DataFrame
    without_bars: DataFrame


def to_wide_files(downloads: DataFrame) -> DataFrame:
    """Serialize each nested download to a ``file_name`` and ``file_text``, with columns for its own tickers only.

    Series without a ticker or field and rows without a timestamp are dropped. For duplicate series, the last is kept.
    """

    def format_row(bar_time: Column, index: Column) -> Column:
        def format_cell(column: Column) -> Column:
            value = to_number(get(get("series", column["entry"])["cells"], index))
            return concat_ws("", lit(","), value.cast("string"))

        return concat(
            bar_time.cast("string"), array_join(transform("columns", format_cell), "")
        )

    labels = transform(
        "columns.label",
        lambda label: format_string('"%s"', regexp_replace(label, '"', '""')),
    )
    text = concat_ws(
        "\n",
        concat_ws(",", lit(_TIME_COLUMN), labels),
        transform("bar_times", format_row),
    )
    name = format_string(
        "%d_%s.csv",
        "download_id",
        translate(col("fetched_at").cast("string"), " :", "T-"),
    )
    for columns_sql in (_LABELLED_SERIES, _LAST_COLUMN_PER_LABEL):
        downloads = downloads.withColumn(
            "columns", _prevent_inlining(F.expr(columns_sql))
        )
    return downloads.select(name.alias("file_name"), text.alias("file_text"))


def read_bar_files(
    spark: SparkSession, folder: str, time_column: str = _TIME_COLUMN
) -> BarFiles:
    """Read every bar that has a close price from the wide files in ``folder``, with its timestamp and source metadata.

    Empty and NaN cells become null. Validation is eager: ``SchemaError`` is raised if any file has an invalid name,
    lacks the time column, or contains a row with the wrong field count or an unparsable value.
    """
    files, records = _CSV.read(spark, folder)
    layouts = checkpoint(_parse_file_layouts(records, time_column))
    rows = lookup_join(records, layouts, "location", "inner").filter(
        "position > header"
    )
    rows = rows.withColumn("cells", _prevent_inlining(_CSV.fields_of("record")))
    rows = rows.withColumns(
        {
            "bar_time": get("cells", "time_place").try_cast("timestamp_ntz"),
            "bars": _parse_bars(),
        }
    )

    stats = rows.groupBy("location").agg(
        F.min(_row_error()).alias("flaw"), F.max(array_size("bars")).alias("most")
    )
    files = files.join(
        layouts.select("location", "time_place"), "location", "left"
    ).join(stats, "location", "left")
    error = (
        when(
            isnull(_download_id()) | isnull(_fetched_at()),
            "is not named by its download and fetch time",
        )
        .when(isnull("time_place"), f"lacks required columns: {time_column}")
        .otherwise(col("flaw"))
    )
    files = checkpoint(
        files.select(file_name().alias("file_name"), error.alias("flaw"), "most")
    )
    if invalid_file := files.dropna(subset="flaw").orderBy("file_name").first():
        raise SchemaError(f"{folder}/{invalid_file.file_name} {invalid_file.flaw}")

    source_cols = (
        "location",
        "position",
        _download_id().alias("download_id"),
        _fetched_at().alias("fetched_at"),
    )
    bars = (
        rows.select(*source_cols, "bar_time", "bars")
        .select(col("*"), inline("bars"))
        .drop("bars")
    )
    return BarFiles(bars, files.filter("coalesce(most, 0) = 0").select("file_name"))


def get_latest_daily_bars(bars: DataFrame) -> DataFrame:
    """Return the latest bar per ticker and date, with the ``file_count`` of files that have a bar for that key.

    Bars are ranked by fetch time, then download ID, bar time and row position. All fields come from the same bar.
    """
    latest_bar = F.max(
        struct("fetched_at", "download_id", "bar_time", "position", *_FIELDS.values())
    )
    grouped = bars.withColumn("quote_date", to_calendar_date("bar_time")).groupBy(
        *SYMBOL_DAY_KEYS
    )
    daily_bars = grouped.agg(
        latest_bar.alias("bar"), count_distinct("location").alias("file_count")
    )
    return daily_bars.select(*SYMBOL_DAY_KEYS, "bar.*", "file_count").select(*DAILY_BAR)


def _parse_file_layouts(records: DataFrame, time_column: str) -> DataFrame:
    """Return each file's ``header`` position, column count (``width``), and time and ticker field indices."""
    headers = (
        records.groupBy("location")
        .agg(header_record().alias("first"))
        .select("location", "first.*")
    )
    labels = headers.select(
        "location",
        "position",
        posexplode(_CSV.fields_of("record")).alias("place", "label"),
    )
    is_time = col("label") == time_column
    parts = split("label", r"\|", 2)
    field = when(size(parts) == 1, "Close").otherwise(parts[0])
    field_indices = [
        F.max(when(field == label, col("place"))).alias(name)
        for label, name in _FIELDS.items()
    ]
    ticker = when(~is_time, element_at(parts, -1)).alias("ticker")
    columns = labels.groupBy("location", "position", ticker).agg(
        F.max("place").alias("last"), *field_indices
    )
    return columns.groupBy("location", col("position").alias("header")).agg(
        (F.max("last") + 1).alias("width"),
        F.max(when(isnull("ticker"), col("last"))).alias("time_place"),
        collect_list(
            when(isnotnull("ticker"), struct("ticker", *_FIELDS.values()))
        ).alias("tickers"),
    )


def _parse_bars() -> Column:
    def parse_bar(ticker_layout: Column) -> Column:
        values = (
            to_number(get("cells", ticker_layout[name])).alias(name)
            for name in _FIELDS.values()
        )
        return struct(ticker_layout["ticker"].alias("ticker"), *values)

    bars_with_close = F.filter(
        transform("tickers", parse_bar), lambda bar: bar["close_price"].isNotNull()
    )
    return when(isnotnull("bar_time"), bars_with_close)


def _row_error() -> Column:
    def is_malformed(cell: Column, index: Column) -> Column:
        parse_failed = when(index == col("time_place"), isnull("bar_time"))
        return (cell != "") & parse_failed.otherwise(cell.try_cast("double").isNull())

    return when(
        size("cells") != col("width"), "has a row that is not as wide as its header"
    ).when(
        size(F.filter("cells", is_malformed)) > 0,
        "has a time or a number that cannot be read",
    )


def _download_id() -> Column:
    return regexp_extract(file_name(), _FILE_NAME_PATTERN, 1).try_cast("bigint")


def _fetched_at() -> Column:
    return regexp_replace(file_name(), _FILE_NAME_PATTERN, "$2 $3:$4:$5").try_cast(
        "timestamp_ntz"
    )


def _prevent_inlining(expr: Column) -> Column:
    """Prevent the optimizer from inlining an expression into the higher-order functions that reference it."""
    return explode(array(expr))
