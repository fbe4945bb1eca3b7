"""Flatten a market data provider's nested downloads to one close price per row."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    explode,
    expr,
    inline,
    posexplode,
)

from lotfolio.functions.dates import to_calendar_date
from lotfolio.functions.numbers import is_present
from lotfolio.operators.relational import latest_per_key

_CELL_ORDER = ("bar_time", "entry", "cell")
_SORTED_CELLS = """
    sort_array(filter(
        flatten(transform(
            filter(series, column ->
                column.field_name = 'Close' AND column.ticker IS NOT NULL AND column.cells IS NOT NULL),
            (column, entry) -> transform(column.cells, (close_price, cell) ->
                struct(column.ticker AS ticker, get(bar_times, cell) AS bar_time, entry, cell, close_price)))),
        bar -> bar.bar_time IS NOT NULL AND bar.close_price IS NOT NULL AND NOT isnan(bar.close_price)))
"""
_LAST_BAR_PER_DAY = """
    filter(cells, (bar, place) -> place = size(cells) - 1
        OR bar.ticker != cells[place + 1].ticker OR date(bar.bar_time) != date(cells[place + 1].bar_time))
"""


def get_closes_per_download(downloads: DataFrame) -> DataFrame:
    """Return the ``close_price`` of the latest bar for each download, ticker and date.

    All of a download's bars are in one row, so they are deduplicated with array functions to avoid a shuffle.
    """
    cells = downloads.select(
        "download_id", explode(array(expr(_SORTED_CELLS))).alias("cells")
    )
    latest = cells.select("download_id", inline(expr(_LAST_BAR_PER_DAY)))
    return latest.select(
        "download_id",
        "ticker",
        to_calendar_date("bar_time").alias("quote_date"),
        "close_price",
    )


def get_latest_closes(downloads: DataFrame) -> DataFrame:
    """Return one ``close_price`` per ticker and date, from the most recently fetched download that has one."""
    keys = ["ticker", "quote_date"]
    latest = latest_per_key(
        _extract_close_cells(downloads),
        keys,
        ["fetched_at", "download_id", *_CELL_ORDER],
    )
    return latest.select(*keys, "close_price", "download_id", "fetched_at")


def _extract_close_cells(downloads: DataFrame) -> DataFrame:
    """Explode each ticker's ``Close`` series, keeping the cells that have both a timestamp and a value."""
    download_cols = ["download_id", "fetched_at"]
    return (
        downloads.select(
            *download_cols, "bar_times", posexplode("series").alias("entry", "column")
        )
        .select(*download_cols, "bar_times", "entry", "column.*")
        .filter((col("field_name") == "Close") & col("ticker").isNotNull())
        .select(
            *download_cols,
            "ticker",
            "entry",
            posexplode(arrays_zip("bar_times", "cells")).alias("cell", "bar")
        )
        .withColumns(
            {"bar_time": col("bar.bar_times"), "close_price": col("bar.cells")}
        )
        .filter(col("bar_time").isNotNull() & is_present("close_price"))
        .select(
            *download_cols,
            "ticker",
            to_calendar_date("bar_time").alias("quote_date"),
            "close_price",
            *_CELL_ORDER
        )
    )
