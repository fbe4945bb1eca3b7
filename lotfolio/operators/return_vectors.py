"""Per-ticker vectors of clipped daily returns, aligned to a fixed list of dates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    flatten,
    get,
    lit,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    zip_with,
)

from lotfolio.functions.dates import Period
from lotfolio.operators.quotes import clipped_returns


def return_vectors(
    quotes: DataFrame, days: Sequence[date], missing: float | None = 0.0
) -> DataFrame:
    """Build a ``returns`` array per ticker with a return on any of the sorted ``days``, filling gaps with ``missing``.

    ``return_days``, ``lowest`` and ``highest`` are the count, min and max of the observed returns only.
    """
    calendar = split(lit(",".join(map(date.isoformat, days))), ",").try_cast(
        "array<date>"
    )
    fill_value = lit(missing).cast("double")

    def left_pad_entry(entry: Column, index: Column) -> Column:
        gap_length = (
            entry["slot"] - coalesce(get("entries", index - 1)["slot"], lit(0)) - 1
        )
        return concat(
            array_repeat(fill_value, gap_length), array(entry["daily_return"])
        )

    right_padding = array_repeat(
        fill_value, len(days) - element_at("entries", -1)["slot"]
    )
    return (
        clipped_returns(
            quotes, Period(min(days, default=date.min), max(days, default=date.min))
        )
        .withColumn("slot", array_position(calendar, col("quote_date")).cast("int"))
        .filter(col("slot") > 0)
        .groupBy("ticker")
        .agg(sort_array(collect_list(struct("slot", "daily_return"))).alias("entries"))
        .select(
            "ticker",
            concat(flatten(transform("entries", left_pad_entry)), right_padding).alias(
                "returns"
            ),
            size("entries").alias("return_days"),
            array_min("entries.daily_return").alias("lowest"),
            array_max("entries.daily_return").alias("highest"),
        )
    )


def normalised_return_vectors(
    quotes: DataFrame, days: Sequence[date], min_days: int
) -> DataFrame:
    """Compute ``shape``, each ticker's return vector mean-centred and scaled to unit length.

    Tickers with constant returns or fewer than ``min_days`` returns are excluded.
    The dot product of two such vectors is the Pearson correlation of the tickers.
    """
    return (
        return_vectors(quotes, days)
        .filter((col("lowest") < col("highest")) & (col("return_days") >= min_days))
        .select("ticker", "return_days", _standardise(col("returns")).alias("shape"))
    )


def array_sum(values: Column | str) -> Column:
    """Return the sum of an array of doubles."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two arrays of doubles."""
    return array_sum(zip_with(left, right, lambda x, y: x * y))


def _standardise(values: Column) -> Column:
    """Mean-centre and L2-normalise an array, using ``finish`` to avoid recomputing each sum per element."""
    centred = aggregate(
        values,
        lit(0.0),
        lambda acc, x: acc + x,
        finish=lambda total: transform(values, lambda x: x - total / size(values)),
    )
    return aggregate(
        centred,
        lit(0.0),
        lambda acc, x: acc + x * x,
        finish=lambda sum_squares: transform(centred, lambda x: x / sqrt(sum_squares)),
    )
