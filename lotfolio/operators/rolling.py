"""Rolling statistics of daily series at a constant cost per row, built from running aggregates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    collect_list,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sqrt,
    struct,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from lotfolio.functions.numbers import null_to_zero
from lotfolio.operators.quotes import date_ordered_window
from lotfolio.runtime import required_task_count

_SMOOTHING_BLOCK_SIZE = 256


def with_smoothed_close(closes: DataFrame, span: int) -> DataFrame:
    """Add ``smoothed``, the exponential moving average over the ticker's full history.

    Dividing each term by the cumulative decay since a fixed day turns the recurrence into a running sum.
    That divisor would underflow over a long history, so the sum restarts in each block, and the
    accumulated result of the preceding blocks is carried forward.
    """
    decay = 1 - 2 / (span + 1)
    offset = F.col("index") % _SMOOTHING_BLOCK_SIZE
    cum_decay = F.pow(decay, offset)
    weight = when(F.col("index") == 0, 1.0).otherwise(1 - decay)
    block_window = Window.partitionBy("ticker", F.col("index") - offset).orderBy(
        "quote_date"
    )
    block_totals = collect_list(
        when(offset == _SMOOTHING_BLOCK_SIZE - 1, F.col("in_block"))
    )
    prior_ema = aggregate(
        "earlier_blocks",
        lit(0.0),
        lambda acc, x: acc * decay**_SMOOTHING_BLOCK_SIZE + x,
    )
    return (
        closes.withColumn("index", row_number().over(date_ordered_window()) - 1)
        .withColumn(
            "in_block",
            F.sum(weight * F.col("close_price") / cum_decay).over(block_window)
            * cum_decay,
        )
        .withColumn(
            "earlier_blocks",
            block_totals.over(
                date_ordered_window().rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .select(
            *closes.columns,
            (F.col("in_block") + prior_ema * cum_decay * decay).alias("smoothed")
        )
    )


def with_trailing_moments(
    df: DataFrame, key_col: str, value_col: str, days: int, rows: int | None = None
) -> DataFrame:
    """Add ``trailing``: the ``count``, ``mean`` and sample standard ``deviation`` over the last ``days`` calendar days.

    Spark recomputes a sliding frame for every row, and subtracting running sums would lose precision
    after an outlier. Instead, dates are bucketed into blocks of ``days`` days. Each window consists of
    the head of one block and the tail of the previous block, and their moments are merged.
    ``rows`` is the approximate row count of ``df``, used to size the partitions. If omitted, ``df`` is counted.
    """
    num_partitions = required_task_count(
        df.sparkSession, 2 * (df.count() if rows is None else rows)
    )  # Head and tail copies.
    epoch_day = unix_date("quote_date")
    is_head = F.col("is_head")
    block_window = Window.partitionBy(
        key_col, floor(epoch_day / days) - is_head.cast("int")
    )

    def compute_moments(condition: Column, order: list[Column]) -> Column:
        value = when(condition, F.col(value_col))
        window = block_window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        aggregations = {
            "count": F.count,
            "mean": avg,
            "variance": var_pop,
            "least": F.min,
        }
        return struct(
            *(
                agg_func(value).over(window).alias(name)
                for name, agg_func in aggregations.items()
            )
        )

    order = [pmod(epoch_day, days), is_head]
    head, tail = F.col("head"), F.col("tail")
    count = head["count"] + tail["count"]
    # Use the min as the mean of constant values, so rounding error cannot produce a non-zero standard deviation.
    head_mean, tail_mean = (
        when(stats["variance"] == 0, stats["least"]).otherwise(stats["mean"])
        for stats in (head, tail)
    )
    mean_delta = null_to_zero(tail_mean - head_mean)
    sum_squares_within = head["count"] * head["variance"] + tail[
        "count"
    ] * null_to_zero(tail["variance"])
    sum_squares_between = (
        mean_delta * mean_delta * head["count"] * tail["count"] / count
    )
    trailing = struct(
        count.alias("count"),
        (head_mean + mean_delta * tail["count"] / count).alias("mean"),
        sqrt(try_divide(sum_squares_within + sum_squares_between, count - 1)).alias(
            "deviation"
        ),
    )
    return (
        df.repartition(num_partitions, key_col)
        .withColumn("is_head", explode(lit([True, False])))
        .withColumns(
            {
                "head": compute_moments(is_head, order),
                "tail": compute_moments(~is_head, [col.desc() for col in order]),
            }
        )
        .filter(is_head)
        .select(*df.columns, trailing.alias("trailing"))
    )
