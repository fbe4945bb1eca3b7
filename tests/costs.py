"""Helpers for measuring a job's tasks, scans and shuffles."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lotfolio.runtime import written_out


class ShuffleMetrics(NamedTuple):
    """The number of ``rows`` shuffled by a plan and their uncompressed ``size`` in bytes."""

    rows: int
    size: int


def measure_shuffles(df: DataFrame) -> ShuffleMetrics:
    """Execute ``df`` and sum the shuffle metrics of its physical plan."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    total_rows = 0
    total_bytes = 0
    while nodes:
        node = nodes.pop()
        nodes += map(node.children().apply, range(node.children().size()))
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName() == "Exchange":
            total_rows += node.metrics().apply("shuffleRecordsWritten").value()
            total_bytes += node.metrics().apply("dataSize").value()
    return ShuffleMetrics(total_rows, total_bytes)


def record_step_task_counts(monkeypatch, module) -> list[int]:
    """Patch ``module.written_out`` to record each call's task count in the returned list."""
    task_counts = []

    def written_out_spy(df: DataFrame) -> DataFrame:
        task_counts.append(df.rdd.getNumPartitions())
        return written_out(df)

    monkeypatch.setattr(module, "written_out", written_out_spy)
    return task_counts


@contextmanager
def scanned_paths(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the first path of each Parquet scan in the block's final plans."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    paths = []

    def get_last_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    baseline_id = get_last_execution_id()
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        yield paths
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    for execution_id in range(baseline_id + 1, get_last_execution_id() + 1):
        nodes = status_store.planGraph(execution_id).allNodes()
        for node in map(nodes.apply, range(nodes.size())):
            paths += re.findall(r"^FileScan parquet .*? paths\)\[([^],]+)", node.desc())
