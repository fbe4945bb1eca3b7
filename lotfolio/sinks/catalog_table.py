"""A bucketed, sorted Parquet table registered in the session catalog.

Spark knows the table's layout, so aggregations and joins on its bucket columns avoid a shuffle.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from lotfolio.files import remove_own, size_in_bytes
from lotfolio.runtime import retained_versions, parallelism
from lotfolio.schemas import Schema, conform_to_schema, to_ddl
from lotfolio.sinks.editions import (
    ConcurrentWriteError,
    Commit,
    CommitLog,
    staging_writer,
)

_BUCKET_COLUMN = "_bucket"


@dataclass(frozen=True)
class CatalogTable:
    """The external table ``name`` under ``path``. Its bucket count is the shuffle partition count at first write.

    The files outlive the session. If the table is missing from the catalog, it is re-registered from them.
    """

    spark: SparkSession = field(repr=False)
    name: str
    path: str
    schema: Schema
    bucketed_by: Sequence[str]
    sorted_by: Sequence[str]

    def seed(self, df: DataFrame) -> None:
        """Create the table from ``df`` if it does not exist. It is registered only after the write commits."""
        if self._is_named():
            return
        num_buckets = parallelism(self.spark)
        with self._editions.writing(str(num_buckets), after=None) as folder:
            self._write(df, folder, num_buckets)
        self._is_named()

    def read(self) -> DataFrame:
        """Read the full table through the catalog."""
        self._is_named()
        return conform_to_schema(
            self.spark.read.table(self.name), self.schema, self.name
        )

    def append(self, df: DataFrame) -> None:
        """Add a file to each affected bucket without rewriting any. An interruption can leave a partial append."""
        self._is_named()
        rebalanced_df = self._dealt(df, int(self._current().label))
        rebalanced_df.select(self.spark.read.table(self.name).columns).write.insertInto(
            self.name
        )

    def compact(self) -> None:
        """Compact the small files left by appends, by rewriting the table and updating its catalog location.

        An interruption leaves the data unchanged. The last ``spark.lotfolio.keptVersions`` versions are retained
        for active readers, and older ones are deleted if this run wrote them.
        """
        current = self._current()
        initial_size = size_in_bytes(self.spark, current.folder)
        df = self.read()
        with self._editions.writing(current.label, after=current) as folder:
            self._write(df, folder, int(current.label))
            if size_in_bytes(self.spark, current.folder) != initial_size:
                raise ConcurrentWriteError(
                    f"Rows were added to {self.name} meanwhile; it was not compacted."
                )
        self._is_named()
        for folder in self.superseded():
            remove_own(self.spark, folder)

    def superseded(self) -> list[str]:
        """Return the folders of earlier commits that are incomplete or no longer retained."""
        retained = list(
            islice(self._editions.finished(), retained_versions(self.spark))
        )
        return [
            commit.folder
            for commit in self._editions.attempts()
            if [commit] < retained[:1] and commit not in retained
        ]

    @property
    def _editions(self) -> CommitLog:
        return CommitLog(self.spark, self.path)

    def _current(self) -> Commit:
        if not (commit := self._editions.newest()):
            raise ValueError(f"{self.name} was not seeded under {self.path}.")
        return commit

    def _write(self, df: DataFrame, folder: str, num_buckets: int) -> None:
        staging_table = f"{self.name}_{uuid.uuid4().hex}"
        writer = (
            staging_writer(self._dealt(df, num_buckets))
            .bucketBy(num_buckets, *self.bucketed_by)
            .sortBy(*self.sorted_by)
        )
        # Bucketed writes require a catalog table. The staging table is external, so dropping it keeps its files.
        writer.saveAsTable(staging_table, "parquet", path=f"{folder}/rows")
        self.spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": staging_table})

    def _dealt(self, df: DataFrame, num_buckets: int) -> DataFrame:
        """Rebalance so that one task writes each bucket regardless of parallelism, and several write a skewed one."""
        bucket_id = pmod(F.hash(*self.bucketed_by), num_buckets)
        bucketed_df = conform_to_schema(df, self.schema, self.name).withColumn(
            _BUCKET_COLUMN, bucket_id
        )
        return bucketed_df.hint("rebalance", _BUCKET_COLUMN).drop(_BUCKET_COLUMN)

    def _is_named(self) -> bool:
        """Sync the catalog entry with the latest commit, if any, and return whether the table is registered."""
        latest_commit, *older_commits = list(self._editions.finished()) or [None]
        if self.spark.catalog.tableExists(self.name):
            if older_commits and self._lies_in(older_commits):
                self.spark.sql(
                    f"ALTER TABLE {self.name} SET LOCATION {_location_literal(latest_commit)}"
                )
            self.spark.catalog.refreshTable(self.name)
            return True
        if latest_commit:
            self.spark.sql(
                f"CREATE TABLE {self.name} ({to_ddl(self.schema)}) USING parquet "
                f"CLUSTERED BY ({', '.join(self.bucketed_by)}) SORTED BY ({', '.join(self.sorted_by)}) "
                f"INTO {int(latest_commit.label)} BUCKETS LOCATION {_location_literal(latest_commit)}"
            )
        return latest_commit is not None

    def _lies_in(self, commits: Sequence[Commit]) -> bool:
        table_metadata = self.spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name)", {"name": self.name}
        ).collect()
        location = {row.col_name: row.data_type for row in table_metadata}["Location"]
        return any(
            location.endswith(f"/{commit.folder.rpartition('/')[2]}/rows")
            for commit in commits
        )


def _location_literal(commit: Commit) -> str:
    """Return the commit's data folder as an escaped SQL string literal."""
    return "'" + f"{commit.folder}/rows".replace("\\", "\\\\").replace("'", "\\'") + "'"
