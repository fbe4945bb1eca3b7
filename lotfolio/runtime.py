"""Spark session configuration and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from math import ceil
from weakref import WeakKeyDictionary, WeakSet

from pyspark.sql import DataFrame, SparkSession

from lotfolio.files import create_temp_directory, remove_own

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
GROUP_ROWS_KEY = "spark.lotfolio.groupRows"
DEFAULT_GROUP_ROWS = 50_000
_GROUPS_PER_TASK = 20
BATCH_BYTES_KEY = "spark.lotfolio.batchBytes"
_BATCH_BYTES_PER_TASK = 32 << 20
PARTITION_BYTES_KEY = "spark.lotfolio.partitionBytes"
_PARTITION_BYTES_PER_TASK = 512 << 10
_MOST_PARTITION_BYTES = 512 << 20
_BASE_PARTITION_COUNT = 16
RETAINED_VERSIONS_KEY = "spark.lotfolio.keptVersions"

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

_step_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_checkpoints: WeakSet[DataFrame] = WeakSet()
_temporary_folders: ContextVar[list[str]] = ContextVar("temporary_folders")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with the project defaults, overridden by ``settings``."""
    builder = SparkSession.builder.appName("lotfolio").config(
        map={**_SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def parallelism(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def group_rows(spark: SparkSession) -> int:
    """Return the row count up to which a group is never split across tasks."""
    return int(spark.conf.get(GROUP_ROWS_KEY, str(DEFAULT_GROUP_ROWS)))


def required_task_count(spark: SparkSession, rows: int) -> int:
    """Return the task count needed to sort or aggregate ``rows`` in bounded memory (a million per task by default).

    Adaptive execution never adds partitions, and it coalesces them by their compressed size before any ``explode``.
    """
    return max(
        spark.sparkContext.defaultParallelism,
        ceil(rows / (_GROUPS_PER_TASK * group_rows(spark))),
    )


def batch_bytes(spark: SparkSession) -> int:
    """Return the number of bytes of new files that a stream reads per micro-batch."""
    return int(
        spark.conf.get(BATCH_BYTES_KEY, str(_BATCH_BYTES_PER_TASK * parallelism(spark)))
    )


def partition_bytes(spark: SparkSession, partitions: int = 1) -> int:
    """Return the uncompressed size at which to split a partition, given the table's number of ``partitions``.

    The default scales with both parallelism and partition count. Each folder adds write, commit and listing
    overhead, and with this scaling 100x the rows need only 10x the folders.
    """
    scaled_bytes = (
        _PARTITION_BYTES_PER_TASK
        * parallelism(spark)
        * max(partitions, _BASE_PARTITION_COUNT)
        // _BASE_PARTITION_COUNT
    )
    default = min(scaled_bytes, _MOST_PARTITION_BYTES)
    return int(spark.conf.get(PARTITION_BYTES_KEY, str(default)))


def retained_versions(spark: SparkSession) -> int:
    """Return the number of table versions to retain, including the current one."""
    return max(int(spark.conf.get(RETAINED_VERSIONS_KEY, "2")), 1)


def shared_folder(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` folder, which must be accessible to every executor.

    Local mode falls back to a temporary folder. On a cluster, the folder must be configured.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="lotfolio-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def unique_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    _checkpoints.add(checkpointed_df := rows.checkpoint())
    return checkpointed_df


def is_materialised(rows: DataFrame) -> bool:
    """Return whether ``rows`` came directly from ``checkpoint`` or ``written_out``, and so is cheap to reread."""
    return rows in _checkpoints or rows in _step_folders


def written_out(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` like ``checkpoint``, but as Parquet, so the optimizer sees the actual size.

    A checkpoint inherits its plan's size estimate. In iterative joins those estimates multiply
    until just computing them stalls the job.
    """
    spark = rows.sparkSession
    folder = create_temp_directory(spark, f"{shared_folder(spark)}/step")
    _temporary_folders.get([]).append(folder)
    rows.write.parquet(folder, mode="append")
    materialised_df = spark.read.schema(rows.schema).parquet(folder)
    _step_folders[materialised_df] = folder
    return materialised_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing ``written_out`` results that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _step_folders.pop(df, None):
            remove_own(df.sparkSession, folder)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[list[DataFrame]]:
    """Delete the block's ``written_out`` results on exit, except for DataFrames added to the yielded list."""
    folders, retained_dfs = [], []
    token = _temporary_folders.set(folders)
    try:
        yield retained_dfs
    finally:
        _temporary_folders.reset(token)
        for folder in set(folders).difference(map(_step_folders.get, retained_dfs)):
            remove_own(spark, folder)
