"""Range partitioning on a table's sort key, with boundaries chosen to give partitions a similar size in bytes.

With a fixed number of buckets, bucket size and rewrite cost grow with the table. A range is instead split
when it exceeds its target size, so updating a few keys has a bounded cost regardless of table size. The
sort key ends with the table's unique key, so even a single very large account or day can be split.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from itertools import takewhile
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    from_json,
    get,
    lit,
    pmod,
    transform,
    unix_date,
    when,
    xxhash64,
)

from lotfolio.functions.dates import Period
from lotfolio.operators.relational import estimate_row_bytes
from lotfolio.schemas import Schema

Position = tuple[int, ...]
"""A sort key encoded as one integer per column. Integers and dates keep their order; other types are hashed."""

MIN_POSITION: Position = ()
SAMPLES_PER_RANGE = 32
_ORDERED_TYPES = ("int", "bigint", "date")
_MAX_BIGINT = 2**63 - 1
_MAX_FILTER_SPANS = 32


@dataclass(frozen=True)
class KeyRanges:
    """Key ranges over the sort ``columns``, defined by the ascending lower bounds in ``starts``."""

    columns: Schema
    starts: Sequence[Position] = (MIN_POSITION,)

    def number(self) -> Column:
        """Return the index of the range that contains each row."""
        return self._search(self._position(self.columns))

    def probe(self, schema: Schema, range_bytes: int) -> Column:
        """Return the position of sampled rows, else null. Each sample represents an equal share of a full range.

        Sampling is weighted by row size. It is also deterministic, so a replaced row is not counted twice.
        """
        sample_hash = pmod(xxhash64(lit("probe"), *self.columns), range_bytes)
        return when(
            sample_hash < SAMPLES_PER_RANGE * estimate_row_bytes(schema),
            self._position(self.columns),
        )

    def cuts(self, samples: Iterable[Position]) -> dict[Position, list[Position]]:
        """Return split points that divide each sampled range into half-full ranges; empty if it is under capacity."""
        samples, split_points = sorted(set(samples)), {}
        offsets = [
            *(bisect_left(samples, start) for start in self.starts),
            len(samples),
        ]
        for start, first, end in zip(self.starts, offsets, offsets[1:]):
            if count := end - first:
                num_parts = 2 * count // SAMPLES_PER_RANGE
                split_points[start] = [
                    samples[first + part * count // num_parts]
                    for part in range(1, num_parts)
                ]
        return split_points

    def holding(self, df: DataFrame) -> tuple[set[Position], Column]:
        """Return the ranges that may contain rows matching ``df`` on its leading sort columns, and a pruning filter.

        The filter bounds the first sort column, so Spark can skip files and pages using their min/max statistics.
        """
        key_prefix = list(takewhile(df.columns.__contains__, self.columns))
        first_col, dtype = next(iter(self.columns.items()), (None, None))
        if not key_prefix or (len(self.starts) == 1 and dtype not in _ORDERED_TYPES):
            return set(self.starts), lit(True)
        min_position = self._position(key_prefix)
        max_position = self._position(key_prefix, _MAX_BIGINT)
        bounds = (agg_func(first_col).cast("string") for agg_func in (F.min, F.max))
        range_indices = self._search(min_position).alias("first"), self._search(
            max_position
        ).alias("last")
        spans = (
            df.select(*range_indices, col(first_col).cast(dtype))
            .groupBy("first", "last")
            .agg(*bounds)
            .collect()
        )
        starts = {
            start
            for first, last, _, _ in spans
            for start in self.starts[first : last + 1]
        }
        if dtype not in _ORDERED_TYPES or not 0 < len(spans) <= _MAX_FILTER_SPANS:
            return starts, lit(True)
        filters = (
            col(first_col).between(lit(low).cast(dtype), lit(high).cast(dtype))
            for _, _, low, high in spans
        )
        return starts, reduce(or_, filters)

    def during(self, period: Period) -> set[Position]:
        """Return the ranges that overlap ``period``. The first sort column must be a date."""
        first, last = (
            (day - date(1970, 1, 1)).days for day in (period.first, period.last)
        )
        return set(
            self.starts[
                bisect_right(self.starts, (first,))
                - 1 : bisect_left(self.starts, (last + 1,))
            ]
        )

    def _position(self, names: Iterable[str], pad_value: int | None = None) -> Column:
        encoded = [_as_bigint(name, self.columns[name]) for name in names]
        padding = (
            []
            if pad_value is None
            else [lit(pad_value)] * (len(self.columns) - len(encoded))
        )
        return array(*encoded, *padding)

    def _search(self, position: Column) -> Column:
        """Return the index of the last start at or before ``position``, using binary search."""
        if len(self.starts) == 1:
            return lit(0)
        starts = array_literal(self.starts, "array<bigint>")
        strides = lit(
            [1 << bit for bit in reversed(range((len(self.starts) - 1).bit_length()))]
        )

        def binary_search(target: Column) -> Column:
            def step(index: Column, stride: Column) -> Column:
                return when(
                    get(starts, index + stride) <= target, index + stride
                ).otherwise(index)

            return aggregate(strides, lit(0), step)

        return transform(array(position), binary_search)[0]


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array from a single literal, so query planning cost does not depend on its length."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def _as_bigint(name: str, dtype: str) -> Column:
    value = col(name).cast(dtype)
    if dtype not in _ORDERED_TYPES:
        return xxhash64(value)
    return coalesce(
        (unix_date(value) if dtype == "date" else value).cast("bigint"),
        lit(_MAX_BIGINT),
    )
