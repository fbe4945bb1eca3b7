"""Skew-tolerant running aggregates over groups of any size.

A window processes each group in a single task, which adaptive query execution cannot split.
``OrderedGroups`` range-partitions skewed groups into slices, runs the window within each slice,
and merges in the partial aggregates of the preceding slices. Slice boundaries are sampled from the
data, so they can also split rows that share a date or timestamp. The boundaries affect only how
the work is distributed, never the result.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    from_json,
    get,
    greatest,
    least,
    lit,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)

from lotfolio.runtime import checkpoint, group_rows, parallelism

_SLICE_COLUMN = "_slice"
_SAMPLES_PER_SLICE = 32
_SLICES_PER_TASK = 8
_TIMESTAMP_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

_SortDirection = Callable[[str], Column]


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate of ``value`` whose partial results can be merged."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column | str) -> MergeableAggregate:
    """Return a mergeable sum of the non-null values."""
    return MergeableAggregate(value, F.sum, operator.add)


def product(value: Column | str) -> MergeableAggregate:
    """Return a mergeable product of the non-null values."""
    return MergeableAggregate(value, F.product, operator.mul)


def lowest(value: Column | str) -> MergeableAggregate:
    """Return a mergeable minimum of the non-null values."""
    return MergeableAggregate(value, F.min, least)


def highest(value: Column | str) -> MergeableAggregate:
    """Return a mergeable maximum, ignoring nulls. For structs that start with the sort key, this is the latest."""
    return MergeableAggregate(value, F.max, greatest)


@dataclass(frozen=True)
class _Cuts:
    """Slice boundaries for skewed groups. ``points`` holds sorted, JSON-encoded values of the sort key ``place``."""

    points: Sequence[str]
    place: Column
    place_type: str
    in_cut_group: Column

    @classmethod
    def choose(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        rows_per_slice: int,
    ) -> "_Cuts":
        """Sample the data to choose a boundary approximately every ``rows_per_slice`` rows.

        The slice size grows with the data, so the sample size and boundary count are limited to a
        fixed multiple of the number of shuffle partitions.
        """
        group_hash = xxhash64(*keys)
        fraction = _sample_fraction(rows_per_slice)
        sort_key = struct(group_hash.alias("_group"), *order_by)
        samples = rows.sample(fraction, seed=0).select(sort_key.alias("place"))
        boundaries = (
            samples.withColumn(
                "rank",
                row_number().over(Window.partitionBy("place._group").orderBy("place")),
            )
            .filter(col("rank") % round(rows_per_slice * fraction) == 0)
            .select("place._group", "rank", to_json("place", _TIMESTAMP_FORMAT_OPTIONS))
            .collect()
        )
        points = [point for _, _, point in sorted(boundaries)]
        skewed_hashes = sorted({row[0] for row in boundaries})
        return cls(
            points, sort_key, samples.dtypes[0][1], group_hash.isin(skewed_hashes)
        )

    def number_slices(self, rows: DataFrame) -> DataFrame:
        """Add each row's slice index: the number of boundaries before it, or null if its group is not split.

        This is a binary search with one tree level per step. Each step uses a single-element
        ``explode``, which keeps it in generated code and prevents the optimizer from inlining the
        steps into one another.
        """
        node = col(_SLICE_COLUMN)
        sort_key = self.place.cast(self.place_type)
        rows = rows.withColumns(
            {_SLICE_COLUMN: when(self.in_cut_group, 0), "_place": sort_key}
        )
        for stride in (
            1 << bit for bit in reversed(range(len(self.points).bit_length()))
        ):
            level_json = f"[{','.join(self.points[stride - 1 :: 2 * stride])}]"
            level_points = from_json(
                lit(level_json), f"array<{self.place_type}>", _TIMESTAMP_FORMAT_OPTIONS
            )
            child = when(
                get(level_points, node) < col("_place"), 2 * node + 1
            ).otherwise(2 * node)
            rows = rows.withColumn(_SLICE_COLUMN, explode(array(child)))
        return rows.drop("_place")


@dataclass(frozen=True)
class OrderedGroups:
    """Groups of rows with equal, non-null ``keys``, each sorted by ``order`` with nulls first.

    ``fit`` computes the slice boundaries in ``cuts``. Without them, aggregates use a plain window.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: _Cuts | None = None

    @classmethod
    def fit(
        cls, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "OrderedGroups":
        """Detect groups in ``rows`` that are too large for one task and choose their slice boundaries.

        Like ``repartitionByRange``, this runs a small sampling job. A second job runs only if a
        group needs to be split.
        """
        spark = rows.sparkSession
        total_rows, max_group_size = _estimate_sizes(rows, keys)
        rows_per_task = total_rows // parallelism(spark)
        if max_group_size <= max(group_rows(spark), rows_per_task):
            return cls(keys, order_by)
        rows_per_slice = max(group_rows(spark), rows_per_task // _SLICES_PER_TASK)
        return cls(keys, order_by, _Cuts.choose(rows, keys, order_by, rows_per_slice))

    def separately(
        self,
        rows: DataFrame,
        transform: Callable[["OrderedGroups", DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply ``transform`` to split and unsplit groups separately, so only split groups incur ``refit`` costs."""
        if self.cuts is None:
            return transform(self, rows)
        unsplit_result = transform(
            replace(self, cuts=None), rows.filter(~self.cuts.in_cut_group)
        )
        return unsplit_result.unionByName(
            transform(self, rows.filter(self.cuts.in_cut_group))
        )

    def refit(
        self, rows: DataFrame, order_by: Sequence[str]
    ) -> tuple["OrderedGroups", DataFrame]:
        """Return the same groups with a new sort order, and the DataFrame to use with them.

        This has no cost if no group is split. Otherwise the rows are checkpointed and will be reshuffled.
        """
        if self.cuts is None:
            return replace(self, order=order_by), rows
        rows = checkpoint(rows.drop(_SLICE_COLUMN))
        return self.fit(rows, self.keys, order_by), rows

    def gather(self, rows: DataFrame) -> tuple[DataFrame, list[str]]:
        """Repartition by group, or by slice for split groups, and return the rows and partition keys.

        Rows that fan out after this step can be aggregated per group without being reshuffled.
        """
        partition_keys = [*self.keys, _SLICE_COLUMN] if self.cuts else list(self.keys)
        rows = self.cuts.number_slices(rows) if self.cuts else rows
        return (
            rows.repartition(parallelism(rows.sparkSession), *partition_keys),
            partition_keys,
        )

    def through(self, rows: DataFrame, **aggs: MergeableAggregate) -> DataFrame:
        """Add a column per aggregate, computed over the group's rows up to and including the current row."""
        return self._scan(rows, aggs, asc, Window.currentRow)

    def before(self, rows: DataFrame, **aggs: MergeableAggregate) -> DataFrame:
        """Add a column per aggregate, computed over the group's preceding rows; null for its first row."""
        return self._scan(rows, aggs, asc, -1)

    def after(self, rows: DataFrame, **aggs: MergeableAggregate) -> DataFrame:
        """Add a column per aggregate, computed over the group's following rows; null for its last row."""
        return self._scan(rows, aggs, desc, -1)

    def _scan(
        self,
        rows: DataFrame,
        aggs: Mapping[str, MergeableAggregate],
        direction: _SortDirection,
        frame_end: int,
    ) -> DataFrame:
        window = Window.orderBy(*map(direction, self.order)).rowsBetween(
            Window.unboundedPreceding, frame_end
        )

        def build_window_columns(*keys: str) -> dict[str, Column]:
            return {
                name: agg.aggregate(agg.value).over(window.partitionBy(*keys))
                for name, agg in aggs.items()
            }

        if self.cuts is None:
            return rows.withColumns(build_window_columns(*self.keys))

        partitioned = rows
        if _SLICE_COLUMN not in rows.columns:
            rows = self.cuts.number_slices(rows)
            # Force a shuffle: input bucketed by the keys would otherwise keep all of a group's slices in one task.
            partitioned = rows.repartition(*self.keys, _SLICE_COLUMN)
        partial = partitioned.withColumns(
            build_window_columns(*self.keys, _SLICE_COLUMN)
        )
        combined = {}
        for name, agg in aggs.items():
            slice_value = col(name)
            prefix_value = col(f"_carried_{name}")
            combined[name] = coalesce(
                agg.combine(prefix_value, slice_value), prefix_value, slice_value
            )
        # Safe to broadcast: one row per slice, and only a few slices per shuffle partition at any data size.
        prefix_aggs = broadcast(
            self._carries(rows.filter(self.cuts.in_cut_group), aggs, direction)
        )
        return (
            partial.join(prefix_aggs, [*self.keys, _SLICE_COLUMN], "left")
            .withColumns(combined)
            .select(partial.columns)
        )

    def _carries(
        self,
        rows: DataFrame,
        aggs: Mapping[str, MergeableAggregate],
        direction: _SortDirection,
    ) -> DataFrame:
        """For each slice, compute the aggregates over all preceding slices in its group."""
        window = (
            Window.partitionBy(*self.keys)
            .orderBy(direction(_SLICE_COLUMN))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_columns = [
            agg.aggregate(name).over(window).alias(f"_carried_{name}")
            for name, agg in aggs.items()
        ]
        return (
            rows.groupBy(*self.keys, _SLICE_COLUMN)
            .agg(*(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()))
            .select(*self.keys, _SLICE_COLUMN, *prefix_columns)
        )


def add_row_number(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return (
        OrderedGroups.fit(rows, keys, order_by)
        .through(rows, **{output_col: total(lit(1))})
        .select(*rows.columns, output_col)
    )


def add_global_rank(
    rows: DataFrame, score_col: str, tiebreakers: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based rank across all rows, ordered by descending ``score_col`` and then by ``tiebreakers``."""
    single_group = rows.withColumns({"_all": lit(0), "_descending": -col(score_col)})
    return add_row_number(
        single_group, ["_all"], ["_descending", *tiebreakers], output_col
    ).drop("_all", "_descending")


def _sample_fraction(rows_per_slice: int) -> float:
    return min(1.0, _SAMPLES_PER_SLICE / rows_per_slice)


def _estimate_sizes(rows: DataFrame, keys: Sequence[str]) -> tuple[int, int]:
    """Estimate the total row count and the size of the largest group from a sample."""
    fraction = _sample_fraction(group_rows(rows.sparkSession))
    group_sizes = rows.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    total_rows, max_group_size = group_sizes.agg(F.sum("count"), F.max("count")).first()
    return int((total_rows or 0) / fraction), int((max_group_size or 0) / fraction)
