"""Joins and per-key selections that tolerate data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from lotfolio.runtime import checkpoint, group_rows, parallelism
from lotfolio.schemas import Schema

BROADCAST_BYTES = 64 << 20
_HASH_JOIN_BYTES_PER_TASK = 512 << 20
_PAIRS_PER_GROUP_ROW = 20


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup table with one or a few rows per key.

    AQE broadcasts the lookup table if it is small, and otherwise splits the skewed partitions of
    ``rows``. Splitting requires both sides to come directly from a shuffle, which is not the case for
    a table just grouped by the join key. Wrapping the key in a no-op expression forces that shuffle.
    """
    on = [on] if isinstance(on, str) else list(on)
    wrapped_keys = {key: when(col(key).isNotNull(), col(key)) for key in on}
    return rows.join(lookup_df.withColumns(wrapped_keys), on, how)


def measured(df: DataFrame) -> tuple[DataFrame, bool]:
    """Materialise ``df`` and return it with a flag indicating whether it is small enough to broadcast."""
    df, size_bytes = _materialise_with_size(df)
    return df, size_bytes <= BROADCAST_BYTES


def _materialise_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    observation = Observation()
    df = checkpoint(
        df.observe(
            observation, F.sum(estimate_row_bytes(dict(df.dtypes))).alias("bytes")
        )
    )
    return df, observation.get["bytes"] or 0


def estimate_row_bytes(schema: Schema) -> Column:
    """Estimate the in-memory size in bytes of a row with the given schema."""
    return expr(
        " + ".join(
            _size_estimate_sql(f"`{name}`", dtype) for name, dtype in schema.items()
        )
    )


def _size_estimate_sql(column: str, kind: str) -> str:
    """Build a SQL expression estimating a value's size in bytes: fixed overhead plus any variable-length payload."""
    if kind in ("string", "binary"):
        payload_size = f"octet_length({column})"
    elif kind == "array<double>":
        payload_size = f"8 * size({column})"
    else:
        payload_size = f"8 * octet_length(to_json({column}))" if "<" in kind else "0"
    return f"16L + coalesce({payload_size}, 0)"


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialise ``df`` and add a broadcast hint if its measured size is within the threshold.

    Deciding before the join is planned avoids shuffling the large side. A DataFrame above the
    threshold is returned without a hint and uses a shuffle join.
    """
    df, is_small = measured(df)
    return broadcast(df) if is_small else df


def hint_broadcast_or_hash_join(df: DataFrame) -> DataFrame:
    """Like ``broadcast_if_small``, but fall back to a shuffle hash join hint if each partition fits in task memory.

    The probe side is then streamed without sorting, so skewed keys on that side need no extra memory.
    """
    df, size_bytes = _materialise_with_size(df)
    if size_bytes <= BROADCAST_BYTES:
        return broadcast(df)
    return (
        df.hint("shuffle_hash")
        if size_bytes <= _HASH_JOIN_BYTES_PER_TASK * parallelism(df.sparkSession)
        else df
    )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``. Rows that tie on ``order`` must be exact duplicates.

    Using an aggregate lets Spark reduce hot keys map-side, before the shuffle.
    """
    sort_key = order[0] if len(order) == 1 else struct(*order)
    value_columns = [name for name in rows.columns if name not in keys]
    return rows.groupBy(*keys).agg(
        *(max_by(name, sort_key).alias(name) for name in value_columns)
    )


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order``, with their 1-based rank in ``place``.

    Spark applies the limit in every task before the shuffle, so only the top rows of a hot key are shuffled.
    """
    row_num = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_num).filter(col("place") <= limit)


def tile(
    left: DataFrame, right: DataFrame, on: Sequence[str], block_rows: int | None = None
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys of a many-to-many join, and return both sides along with the salted join keys.

    A key that is hot on both sides produces more output rows than input rows. Spark sizes tasks by
    input, so it would process them all in one task. Instead, each side of a hot key is hashed into
    blocks of about ``block_rows`` rows, and each pair of blocks gets its own join key, so every match
    is produced exactly once. Both inputs are read twice.
    """
    spark = left.sparkSession
    block_rows = block_rows or int((group_rows(spark) * _PAIRS_PER_GROUP_ROW) ** 0.5)
    tagged_keys = left.select(*on, lit(True).alias("is_left")).union(
        right.select(*on, lit(False))
    )
    hot_keys = broadcast_if_small(
        tagged_keys.groupBy(*on)
        .agg(
            ceil(count_if("is_left") / block_rows).alias("_left_blocks"),
            ceil(count_if(~col("is_left")) / block_rows).alias("_right_blocks"),
        )
        .filter(greatest("_left_blocks", "_right_blocks") > 1)
    )
    salted_keys = [*on, "_left", "_right"]

    def add_salt(rows: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        num_blocks, num_other_blocks = (
            coalesce(f"{side}_blocks", lit(1)) for side in (salt_col, other_salt_col)
        )
        return (
            lookup_join(rows, hot_keys, on)
            .select(
                *rows.columns,
                pmod(xxhash64(*rows.columns), num_blocks).alias(salt_col),
                explode(
                    when(num_other_blocks > 0, sequence(lit(0), num_other_blocks - 1))
                ).alias(other_salt_col),
            )
            .repartition(parallelism(spark), *salted_keys)
        )

    return (
        add_salt(left, "_left", "_right"),
        add_salt(right, "_right", "_left"),
        salted_keys,
    )


def tiled_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join on salted keys to distribute the output evenly across tasks; see ``tile``."""
    left, right, salted_keys = tile(left, right, on)
    return left.join(right.hint("merge"), salted_keys).drop(*salted_keys[len(on) :])


def add_column_suffix(rows: DataFrame, suffix: str, *exclude: str) -> DataFrame:
    """Rename every column not in ``exclude`` to ``<name>_<suffix>`` to disambiguate one side of a self-join."""
    return rows.toDF(
        *(name if name in exclude else f"{name}_{suffix}" for name in rows.columns)
    )


def fingerprint(rows: DataFrame) -> tuple[int, int]:
    """Return the row count and an order-independent checksum (the sum of 64-bit row hashes).

    Use this to check, without shuffling rows, whether DataFrames with the same columns contain the same data.
    """
    # xxhash64 skips nulls, so also hash each column's null flag.
    row_hash = xxhash64(*rows.columns, *map(isnull, rows.columns))
    row_count, checksum = rows.agg(
        count("*"), F.sum(row_hash.cast("decimal(28,0)"))
    ).first()
    return row_count, int(checksum or 0)
