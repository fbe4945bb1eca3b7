"""A commit log of numbered folders under one path, each visible to readers only once it has a success marker.

Overwriting Parquet in place deletes the old rows before the new ones exist. Writing each commit to a new
folder publishes any number of files atomically, without affecting readers of the previous commit.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from lotfolio.files import (
    literal_pattern,
    make_marker,
    create_temp_directory,
    list_directory,
    remove_own,
)
from lotfolio.schemas import Schema, to_ddl, create_empty_df

_SUCCESS_MARKER = "_SUCCESS"
_COMMIT_PREFIX_PATTERN = re.compile(r"\d{10}-")
_COMMIT_NAME_PATTERN = re.compile(r"(\d{10})-(.+)-[0-9a-f]{16}")


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer modifies the table between this writer's read and its commit."""


class Commit(NamedTuple):
    """A write attempt, with its sequence ``number``, writer-assigned ``label`` and ``folder``."""

    number: int
    label: str
    folder: str


class CommitLog:
    """The log of commits stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._contents: dict[Commit, list[str]] = {}

    def attempts(self) -> list[Commit]:
        """List all commits, including incomplete ones, newest first."""
        commits = []
        for name in filter(
            _COMMIT_PREFIX_PATTERN.match,
            reversed(list_directory(self.spark, self.path)),
        ):
            if not (name_match := _COMMIT_NAME_PATTERN.fullmatch(name)):
                raise ValueError(
                    f"{self.path}/{name} was not written by this version of lotfolio."
                )
            commits.append(
                Commit(int(name_match[1]), name_match[2], f"{self.path}/{name}")
            )
        self._contents = {
            commit: self._contents[commit]
            for commit in commits
            if commit in self._contents
        }
        return commits

    def finished(self) -> Iterator[Commit]:
        """Iterate over completed commits, newest first, listing each folder lazily."""
        return (
            commit
            for commit in self.attempts()
            if _SUCCESS_MARKER in self.contents(commit)
        )

    def newest(self) -> Commit | None:
        """Return the latest completed commit, if any."""
        return next(self.finished(), None)

    def contents(self, commit: Commit) -> list[str]:
        """List a commit's folder. Completed commits gain no data, so their listings are cached."""
        names = self._contents.get(commit) or list_directory(self.spark, commit.folder)
        if _SUCCESS_MARKER in names:
            self._contents[commit] = names
        return names

    @contextmanager
    def writing(self, label: str, after: Commit | None) -> Iterator[str]:
        """Yield a new folder, and commit it if the block succeeds and ``after`` is still the latest commit."""
        number = max((commit.number for commit in self.attempts()), default=0) + 1
        folder = create_temp_directory(self.spark, f"{self.path}/{number:010d}-{label}")
        try:
            yield folder
            if self.newest() != after:
                raise ConcurrentWriteError(
                    f"{self.path} was written by someone else meanwhile; nothing was changed."
                )
        except Exception:
            remove_own(self.spark, folder)
            raise
        make_marker(self.spark, f"{folder}/{_SUCCESS_MARKER}")


def staging_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that appends files to a commit folder without writing the success marker."""
    return df.write.mode("append").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )


def read_folders(spark: SparkSession, schema: Schema, *folders: str) -> DataFrame:
    """Read Parquet from exactly these folders, or return an empty DataFrame if none are given."""
    return (
        spark.read.schema(to_ddl(schema)).parquet(*map(literal_pattern, folders))
        if folders
        else create_empty_df(spark, schema)
    )
