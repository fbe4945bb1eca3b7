"""Helpers for the Hadoop file system used by Spark: local, HDFS or an object store.

All deletes in this library go through ``remove_own``, which is restricted to directories created by
``create_temp_directory`` in the current run. No argument, setting or stored name can bypass this restriction.
"""

import re
import uuid
from collections.abc import Collection
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyarrow import ArrowException
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import SparkSession

_own_folders: set[str] = set()


def literal_pattern(path: str) -> str:
    """Escape glob characters in ``path``. Spark treats write paths as literals but read paths as globs."""
    return re.sub(r"[][{}*?]", r"\\\g<0>", path)


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as a percent-encoded URI."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return f"{uri.getScheme()}://{uri.getRawAuthority() or ''}{quote(uri.getPath())}"


def arrow_can_open(folder: str) -> bool:
    """Return whether Arrow resolves the URI to a directory, so Python tasks can access it without Spark."""
    try:
        fs, path = FileSystem.from_uri(folder)
        return fs.get_file_info(path).type == FileType.Directory
    except (OSError, ArrowException):
        return False


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(
        path.rpartition("/")[2]
        for path in _extract_paths(spark, fs.listStatus(hadoop_path))
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return _extract_paths(spark, fs.globStatus(hadoop_path))


def _extract_paths(spark: SparkSession, statuses: JavaObject) -> list[str]:
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    # Concatenate the paths in the JVM to avoid a Py4J round trip per entry.
    joined_paths = (
        getattr(spark._jvm, "scala.collection.mutable.ArraySeq")
        .make(paths)
        .mkString("\0")
    )
    return [path for path in joined_paths.split("\0") if path]


def create_directory(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def create_temp_directory(spark: SparkSession, stem: str) -> str:
    """Create a directory at ``stem`` plus a random suffix and register it as deletable by this run."""
    folder = f"{stem}-{uuid.uuid4().hex[:16]}"
    create_directory(spark, folder)
    _own_folders.add(folder)
    return folder


def remove_own(
    spark: SparkSession, folder: str, only: Collection[str] | None = None
) -> None:
    """Delete ``folder``, or just the children listed in ``only``. No-op unless this run created the directory."""
    if folder in _own_folders:
        children = (
            []
            if only is None
            else set(only).intersection(list_directory(spark, folder))
        )
        for path in (
            [folder] if only is None else [f"{folder}/{name}" for name in children]
        ):
            fs, hadoop_path = _get_filesystem_and_path(spark, path)
            fs.delete(hadoop_path, True)


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file to ``target`` on the same file system."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.rename(hadoop_path, _get_filesystem_and_path(spark, target)[1]):
        raise OSError(f"Could not move {path} to {target}")


def make_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files under ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()
