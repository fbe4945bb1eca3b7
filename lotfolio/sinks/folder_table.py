"""Range-partitioned Parquet tables with atomic writes.

Each write is a new commit containing the partitions it changed, and readers use the latest copy of each
partition. A partition is a key range of bounded size, so write cost scales with the partitions a batch affects.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_list, collect_set, count, get, lit

from lotfolio.files import create_directory, list_directory, remove_own
from lotfolio.functions.dates import Period
from lotfolio.operators.relational import lookup_join
from lotfolio.runtime import (
    checkpoint,
    is_materialised,
    retained_versions,
    partition_bytes,
)
from lotfolio.schemas import Schema, conform_to_schema
from lotfolio.sinks.editions import Commit, CommitLog, staging_writer, read_folders
from lotfolio.sinks.key_ranges import MIN_POSITION, KeyRanges, Position, array_literal

_WHOLE, _PARTS = "whole", "parts"
_PARTITION, _ADDED = "from", "-added"
_MAX_FOLDERS_PER_PARTITION = 8


class _Version(NamedTuple):
    """A table snapshot: the commits back to the last full rewrite, and each partition's folders by lower bound."""

    editions: Sequence[Commit]
    folders: Mapping[Position, Sequence[str]]

    def folders_of(self, starts: Iterable[Position]) -> list[str]:
        return [folder for start in sorted(starts) for folder in self.folders[start]]


class _Batch(NamedTuple):
    """Rows to write, the partitions they affect (``touched``), and key samples for estimating size (``probes``).

    ``size`` returns the row count, which may not be available until the rows are written.
    """

    rows: DataFrame
    size: Callable[[], int]
    touched: set[Position]
    probes: list[Position]


@dataclass(frozen=True)
class _BaseFolderTable:
    """Base class for tables stored under ``path`` with non-null ``keys``.

    ``partitioned_by`` names one or more columns that are immutable per key. Rows are sorted by these columns,
    then by key, and split into partitions of at most ``spark.lotfolio.partitionBytes``. After each write, this
    run's folders are deleted unless one of the last ``spark.lotfolio.keptVersions`` versions references them.
    """

    spark: SparkSession = field(repr=False)
    path: str
    schema: Schema
    keys: Sequence[str]
    partitioned_by: str | Sequence[str] = ()

    def exists(self) -> bool:
        """Return whether the table has a completed commit."""
        return self._editions.newest() is not None

    def read(
        self, filter_df: DataFrame | None = None, during: Period | None = None
    ) -> DataFrame:
        """Read committed rows, optionally filtered by a semi join with ``filter_df`` and by the period ``during``.

        Partitions that cannot contain matching rows are pruned.
        """
        version = self._version()
        starts = (
            self._ranges(version).during(during) if during else set(version.folders)
        )
        if filter_df is None:
            rows = self._scan(version.folders_of(starts))
        else:
            candidates_df = self._near(filter_df, version, starts)
            rows = lookup_join(
                candidates_df, filter_df, filter_df.columns, "left_semi"
            ).select(*self.schema)
        return rows.filter(during.holds(next(iter(self._order)))) if during else rows

    def superseded(self) -> list[str]:
        """Return the folders that no retained version references. Left by other runs, they are never auto-deleted."""
        unused = ((commit.folder, names) for commit, names in self._unused())
        return [
            path
            for folder, names in unused
            for path in [f"{folder}/{name}" for name in names] or [folder]
        ]

    @cached_property
    def _editions(self) -> CommitLog:
        return CommitLog(self.spark, self.path)

    @cached_property
    def _order(self) -> Schema:
        partition_columns = (
            [self.partitioned_by]
            if isinstance(self.partitioned_by, str)
            else self.partitioned_by
        )
        return (
            {name: self.schema[name] for name in (*partition_columns, *self.keys)}
            if partition_columns
            else {}
        )

    def _ranges(self, version: _Version) -> KeyRanges:
        return KeyRanges(self._order, sorted(version.folders))

    def _version(self, versions_back: int = 0) -> _Version:
        commits, folders = [], {MIN_POSITION: []}
        for commit in islice(self._editions.finished(), versions_back, None):
            commits.append(commit)
            if commit.label == _WHOLE:
                break
        for commit in reversed(commits):
            for start, folder, is_append in self._partitions(commit):
                folders[start] = (
                    [*folders.get(start, ()), folder] if is_append else [folder]
                )
        return _Version(commits, folders)

    def _partitions(self, commit: Commit) -> Iterator[tuple[Position, str, bool]]:
        """Yield each partition's lower bound, its data folder, and whether it is an append or an overwrite."""
        names = [
            name
            for name in self._editions.contents(commit)
            if name.startswith(f"{_PARTITION}=")
        ]
        for name in names:
            start = name.partition("=")[2].removesuffix(_ADDED)
            yield _position(start), f"{commit.folder}/{name}", name.endswith(_ADDED)
        if not names:
            yield MIN_POSITION, commit.folder, commit.label == _PARTS

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        return read_folders(self.spark, self.schema, *folders)

    def _near(
        self, rows: DataFrame, version: _Version, starts: set[Position]
    ) -> DataFrame:
        """Scan the given partitions for candidate matches of ``rows``, pruning by sort key range."""
        if not version.editions:
            return self._scan(())
        candidate_partitions, range_filter = self._ranges(version).holding(rows)
        return self._scan(version.folders_of(starts & candidate_partitions)).filter(
            range_filter
        )

    def _batch(self, rows: DataFrame, version: _Version) -> _Batch:
        materialised = is_materialised(rows)
        rows = conform_to_schema(rows, self.schema, self.path)
        observation = Observation()
        ranges = self._ranges(version)
        metric_exprs = [count("*").alias("rows")]
        if not self._order:
            return _Batch(
                rows.observe(observation, *metric_exprs),
                lambda: observation.get["rows"],
                {MIN_POSITION},
                [],
            )
        sample_expr = ranges.probe(
            self.schema, partition_bytes(self.spark, len(ranges.starts))
        )
        metric_exprs.append(collect_list(sample_expr).alias("probes"))
        metric_exprs.append(collect_set(ranges.number()).alias("ranges"))
        if not materialised:
            rows = checkpoint(rows.observe(observation, *metric_exprs))
        metrics = rows.agg(*metric_exprs).first() if materialised else observation.get
        affected_partitions = {ranges.starts[index] for index in metrics["ranges"]}
        return _Batch(
            rows,
            lambda: metrics["rows"],
            affected_partitions,
            list(map(tuple, metrics["probes"])),
        )

    def _replace(self, rows: DataFrame, after: Commit | None) -> int:
        empty_version = _Version([after] if after else [], {MIN_POSITION: []})
        return self._write(
            self._batch(rows, empty_version), empty_version, {MIN_POSITION}
        )

    def _write(
        self,
        batch: _Batch,
        version: _Version,
        to_rewrite: set[Position],
        delete_keys: DataFrame | None = None,
    ) -> int:
        """Commit the next version after ``version``, and return the batch's row count.

        Partitions in ``to_rewrite`` are fully rewritten, dropping existing rows that match ``delete_keys``.
        New rows for other partitions are appended.
        """
        rows = batch.rows
        starts = [*to_rewrite, *self._cuts(batch, version, to_rewrite)]
        if folders := version.folders_of(to_rewrite):
            existing_df = self._scan(folders)
            retained_df = (
                existing_df
                if delete_keys is None
                else lookup_join(
                    existing_df, delete_keys, delete_keys.columns, "left_anti"
                )
            )
            rows = rows.unionByName(retained_df)
        names = {start: _partition_name(start) + _ADDED for start in batch.touched} | {
            start: _partition_name(start) for start in starts
        }
        commit_label = _WHOLE if to_rewrite.issuperset(version.folders) else _PARTS
        with self._editions.writing(
            commit_label, after=next(iter(version.editions), None)
        ) as folder:
            if self._order:
                self._write_partitions(rows, folder, dict(sorted(names.items())))
            else:
                staging_writer(rows).parquet(folder)
        if version.editions:
            for commit, partitions in list(self._unused()):
                remove_own(self.spark, commit.folder, partitions or None)
        return batch.size()

    def _cuts(
        self, batch: _Batch, version: _Version, to_rewrite: set[Position]
    ) -> list[Position]:
        """Compute split points for rewritten partitions. Only those with a new key sample can exceed the size limit."""
        ranges, samples = self._ranges(version), list(batch.probes)
        max_bytes = partition_bytes(self.spark, len(ranges.starts))
        if folders_to_sample := version.folders_of(
            to_rewrite.intersection(ranges.cuts(samples))
        ):
            sample_expr = ranges.probe(self.schema, max_bytes).alias("probe")
            samples += (
                tuple(row.probe)
                for row in self._scan(folders_to_sample)
                .select(sample_expr)
                .dropna()
                .collect()
            )
        split_points = [
            point
            for start, points in ranges.cuts(samples).items()
            if start in to_rewrite
            for point in points
        ]
        # The size limit scales with the partition count, so a write that greatly expands the table needs fewer splits.
        stride = 1
        while (stride + 1) * max_bytes <= partition_bytes(
            self.spark, len(ranges.starts) + len(split_points) // (stride + 1)
        ):
            stride += 1
        return split_points[stride - 1 :: stride]

    def _write_partitions(
        self, rows: DataFrame, folder: str, names: Mapping[Position, str]
    ) -> None:
        """Write one folder of sorted rows per partition. Empty partitions need one too, to supersede the older copy."""
        partition_expr = get(
            array_literal(list(names.values()), "string"),
            KeyRanges(self._order, list(names)).number(),
        )
        rebalanced_df = rows.withColumn(_PARTITION, partition_expr).hint(
            "rebalance", _PARTITION
        )
        staging_writer(
            rebalanced_df.sortWithinPartitions(_PARTITION, *self._order)
        ).parquet(folder, partitionBy=_PARTITION)
        for empty_partition in {
            f"{_PARTITION}={name}" for name in names.values()
        }.difference(list_directory(self.spark, folder)):
            create_directory(self.spark, f"{folder}/{empty_partition}")

    def _unused(self) -> Iterator[tuple[Commit, list[str]]]:
        """Yield commits with the partition folders no retained version uses. An empty list means the entire commit."""
        versions = [
            self._version(versions_back)
            for versions_back in range(retained_versions(self.spark))
        ]
        referenced = {
            folder
            for version in versions
            for folder in version.folders_of(version.folders)
        }
        # A full-rewrite commit marks where log replay starts, so keep it even after all its partitions are replaced.
        boundary_folders = {
            version.editions[index].folder
            for version in versions
            if version.editions
            for index in (0, -1)
        }
        retained = (
            boundary_folders
            | referenced
            | {folder.rpartition("/")[0] for folder in referenced}
        )
        latest = versions[0].editions[:1]
        for commit in reversed(self._editions.attempts()):
            if [commit] >= latest:
                break
            if commit.folder not in retained:
                yield commit, []
            elif (
                stale := {folder for _, folder, _ in self._partitions(commit)}
                - referenced
            ):
                entries = list_directory(self.spark, commit.folder)
                if names := [
                    name for name in entries if f"{commit.folder}/{name}" in stale
                ]:
                    yield commit, names


class FolderTable(_BaseFolderTable):
    """A copy-on-write table with one row per key. Each change rewrites the affected partitions."""

    def seed(self, rows: DataFrame) -> None:
        """Create the table from ``rows`` if it does not exist."""
        if not self.exists():
            self._replace(rows, after=None)

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the table with ``rows``, and return the row count."""
        return self._replace(rows, self._editions.newest())

    def upsert(self, rows: DataFrame) -> int:
        """Upsert ``rows``, which must be unique by key, and return the number of rows upserted."""
        if not (version := self._version()).editions:
            return self._replace(rows, after=None)
        batch = self._batch(rows, version)
        if not self._order:
            batch = batch._replace(rows=checkpoint(batch.rows))
        return (
            self._write(batch, version, batch.touched, batch.rows.select(*self.keys))
            if batch.touched
            else 0
        )

    def replace_matching(self, rows: DataFrame, filter_df: DataFrame) -> None:
        """Replace the rows that ``read(filter_df)`` returns with ``rows``."""
        if not (version := self._version()).editions:
            self._replace(rows, after=None)
            return
        batch = self._batch(rows, version)
        if to_rewrite := batch.touched | self._ranges(version).holding(filter_df)[0]:
            self._write(batch, version, to_rewrite, filter_df)


class FolderLog(_BaseFolderTable):
    """An append-only table. Each batch adds a folder to every affected partition.

    A partition is rewritten instead if it has too many folders or a single batch would exceed its size limit.
    """

    def unseen(self, rows: DataFrame, dedup_filter: Column | bool = True) -> DataFrame:
        """Return the ``rows`` with new keys, checking only against existing rows that satisfy ``dedup_filter``."""
        rows = conform_to_schema(rows, self.schema, self.path)
        if not (version := self._version()).editions:
            return rows
        existing_df = self._near(rows, version, set(version.folders)).filter(
            lit(dedup_filter)
        )
        # Reverse the join keys: the last is the most selective, and sorting by it first is fastest.
        return rows.join(existing_df, list(reversed(self.keys)), "left_anti").select(
            *self.schema
        )

    def append(self, rows: DataFrame) -> int:
        """Append rows that are known to be new, and return the number appended."""
        return self._append(self._version(), rows)

    def add(self, rows: DataFrame) -> int:
        """Append only the ``rows`` with new keys, and return the number appended. Input must be unique by key."""
        return self._append(self._version(), self.unseen(rows))

    def _append(self, version: _Version, rows: DataFrame) -> int:
        if not version.editions:
            return self._replace(rows, after=None)
        batch = self._batch(rows, version)
        fragmented = {
            start
            for start in batch.touched
            if len(version.folders[start]) >= _MAX_FOLDERS_PER_PARTITION
        }
        oversized = {
            start
            for start, split_points in self._ranges(version).cuts(batch.probes).items()
            if split_points
        }
        return (
            self._write(batch, version, fragmented | oversized) if batch.touched else 0
        )


def superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the superseded folders of the table or log under ``path``, without requiring its schema."""
    if any(
        commit.label not in (_WHOLE, _PARTS)
        for commit in CommitLog(spark, path).attempts()
    ):
        raise ValueError(f"{path} is not a stored table.")
    return _BaseFolderTable(spark, path, {}, ()).superseded()


def _partition_name(start: Position) -> str:
    return "_".join(map(str, start)) or "first"


def _position(name: str) -> Position:
    return (
        MIN_POSITION
        if name == _partition_name(MIN_POSITION)
        else tuple(map(int, name.split("_")))
    )
