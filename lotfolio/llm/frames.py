"""DataFrame helpers shared by the corpus operators."""

import os
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    crc32,
    spark_partition_id,
    xxhash64,
)

from lotfolio.llm.arrays import split_by_weight
from lotfolio.llm.texts import Texts
from lotfolio.runtime import checkpoint, parallelism, written_out

BATCH_BYTES = 4 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

TextMetricsFn = Callable[[Texts], Mapping[str, np.ndarray | pa.Array]]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def is_held_out(folds: int) -> Column:
    """Return whether the CRC-32 of the decimal ``doc_id`` is a multiple of ``folds``; false for a null id."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(0)


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    classes: Sequence[int],
    max_docs: int,
) -> DataFrame:
    """Return ``text`` and ``label`` for at most ``max_docs`` ids per class, sampled by a hash of the id.

    Null labels are ignored, and an id with multiple labels takes the highest.
    """
    doc_labels = (
        labels.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(F.max(col(label_col).cast("int")).alias("label"))
    )
    class_samples = (
        doc_labels.filter(col("label") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_docs)
        for label in classes
    )
    sampled_labels = broadcast(reduce(DataFrame.union, class_samples))
    return (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select("text", "label")
    )


def slice_by_bytes(
    column: pa.Array, target_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Split a column into slices that exceed ``target_bytes`` by at most one value."""
    return split_by_weight(
        pc.binary_length(column).fill_null(0).to_numpy(), target_bytes
    )


def with_text_metrics(
    df: DataFrame,
    make_metrics_fn: Callable[[], TextMetricsFn],
    schema: str,
    source: str = "text",
) -> DataFrame:
    """Add the columns of ``schema``, computed from bounded batches of the ``source`` column without a shuffle.

    Each task calls ``make_metrics_fn`` once and applies the returned function to every batch.
    """

    @arrow_udf(schema)
    def metrics_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute_metrics = make_metrics_fn()
        for batch in batches:
            for chunk in slice_by_bytes(batch):
                yield pa.record_batch(
                    compute_metrics(Texts.of(batch[chunk]))
                ).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer does not inline it into a filter and evaluate it twice.
    metrics = metrics_udf.asNondeterministic()(col(source).cast("binary"))
    temp_col = make_unique_column_name(df, "measures")
    fields = {name: col(temp_col)[name] for name in metrics_udf.returnType.names}
    return df.withColumn(temp_col, metrics).withColumns(fields).drop(temp_col)


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any special characters."""
    return col("`" + name.replace("`", "``") + "`")


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with the columns of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def stage_to_storage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and clean up its upstream shuffle files."""
    with freeing_shuffles(df.sparkSession):
        return written_out(df)


def with_prefix_sum(
    df: DataFrame, order_by: Sequence[Column | str], weight: Column
) -> DataFrame:
    """Add ``total_before``, the exclusive prefix sum of ``weight``, using range partitions to distribute the work.

    ``order_by`` must uniquely identify each row, so that skewed values are spread across partitions.
    """
    partitioned = df.repartitionByRange(parallelism(df.sparkSession), *order_by)
    partitioned = checkpoint(partitioned.withColumn("stretch", spark_partition_id()))
    partition_totals = partitioned.groupBy("stretch").agg(F.sum(weight).alias("total"))
    offset_window = Window.orderBy("stretch").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets = partition_totals.select(
        "stretch",
        (F.sum("total").over(offset_window) - col("total")).alias("total_before"),
    )
    partition_window = (
        Window.partitionBy("stretch")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Safe to broadcast: there is only one offset per shuffle partition.
    with_offsets = partitioned.join(broadcast(offsets), "stretch")
    total_before = col("total_before") + F.sum(weight).over(partition_window) - weight
    return with_offsets.withColumn("total_before", total_before).drop("stretch")
