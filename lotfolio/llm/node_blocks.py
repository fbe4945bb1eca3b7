"""Represent distinct vectors as graph nodes, partitioned into blocks that exchange data through Spark joins.

A graph has dozens of small records per node. All records of one kind sent from one block to another are
packed into a single message row (``parcel``), so a join shuffles a few large rows instead of many small ones.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first

from lotfolio.functions.matrices import to_matrix
from lotfolio.llm.arrays import (
    to_binary_array,
    from_binary_array,
    mix64,
    find_run_offsets,
)
from lotfolio.llm.frames import stage_to_storage
from lotfolio.llm.vectors import deduplicate_by_vec_id
from lotfolio.operators.relational import lookup_join
from lotfolio.runtime import release

BLOCK_KEYS = "width", "blocks", "block"
"""Columns that identify a block: the vector ``width``, the number of ``blocks`` for it, and the ``block`` id."""

_MESSAGE_SCHEMA = (
    "width int, blocks long, block long, kind string, records long, parcel binary"
)


class Block:
    """The input ``rows`` of one block, with helpers to decode incoming messages and build outgoing ones."""

    def __init__(self, key: tuple[pa.Scalar, ...], rows: pa.Table):
        self.width, self.blocks, self.number = (part.as_py() for part in key)
        self.rows = rows

    def received(self, kind: str, dtype: np.dtype) -> np.ndarray:
        """Decode the records in all messages of the given kind, in an order independent of arrival order."""
        payloads = self.rows["parcel"].filter(pc.equal(self.rows["kind"], kind))
        return np.frombuffer(bytearray().join(sorted(payloads.to_pylist())), dtype)

    def parcels(
        self, kind: str, records: np.ndarray, target_blocks: np.ndarray | None = None
    ) -> pa.Table:
        """Build messages that route each record to its entry in ``target_blocks``, or to this block by default."""
        target_blocks = (
            np.full(len(records), self.number)
            if target_blocks is None
            else target_blocks
        )
        order = np.argsort(target_blocks, kind="stable")
        offsets = find_run_offsets(target_blocks[order])
        n_messages = len(offsets) - 1
        return pa.table(
            {
                "width": np.full(n_messages, self.width, np.int32),
                "blocks": np.full(n_messages, self.blocks),
                "block": target_blocks[order[offsets[:-1]]],
                "kind": pa.repeat(kind, n_messages),
                "records": np.diff(offsets),
                "parcel": to_binary_array(
                    records.take(order).view(np.uint8), offsets * records.itemsize
                ),
            }
        )


def get_block_ids(node_ids: np.ndarray, n_blocks: np.ndarray | int) -> np.ndarray:
    """Hash each node id to its block id."""
    return mix64(node_ids.astype(np.uint64)).view(np.int64) % n_blocks


def map_blocks(
    rows: DataFrame, block_fn: Callable[[Block], Iterable[pa.Table]]
) -> DataFrame:
    """Group ``rows`` by ``BLOCK_KEYS`` and return the messages that ``block_fn`` emits for each block."""
    return rows.groupBy(*BLOCK_KEYS).applyInArrow(
        lambda key, group: pa.concat_tables(block_fn(Block(key, group))),
        _MESSAGE_SCHEMA,
    )


def join_blocks(
    left: DataFrame, right: DataFrame, block_fn: Callable[[Block], Iterable[pa.Table]]
) -> DataFrame:
    """Cogroup two message tables by ``BLOCK_KEYS`` and return the messages that ``block_fn`` emits for each block."""

    def process_cogroup(key, left_rows, right_rows):
        return pa.concat_tables(
            block_fn(
                Block(
                    key,
                    pa.concat_tables(
                        [left_rows, right_rows], promote_options="default"
                    ),
                )
            )
        )

    return (
        left.groupBy(*BLOCK_KEYS)
        .cogroup(right.groupBy(*BLOCK_KEYS))
        .applyInArrow(process_cogroup, _MESSAGE_SCHEMA)
    )


def deduplicate_vectors(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate ``vec_id`` and ``embedding`` rows into a node table and an id-to-node mapping, both materialized.

    Each ``node`` is identified by its smallest id and has a ``width``, a ``fingerprint`` and a binary ``vector``.
    Rows are dropped if the id is null, or if the vector is null, empty, all zeros, or contains a null or
    non-finite value. For a repeated id, one vector is chosen deterministically. Other columns are ignored.
    """
    embedding_type = (
        "array<float>" if get_component_dtype(vectors) == "f4" else "array<double>"
    )
    rows = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast(embedding_type)
    )
    rows = stage_to_storage(
        deduplicate_by_vec_id(
            rows.mapInArrow(
                _pack_vectors,
                "vec_id long, fingerprint binary, width int, vector binary",
            )
        )
    )
    node_aggs = F.min("vec_id").alias("node"), first("vector").alias("vector")
    nodes = stage_to_storage(rows.groupBy("fingerprint", "width").agg(*node_aggs))
    members = stage_to_storage(
        lookup_join(
            rows, nodes.select("fingerprint", "node"), "fingerprint", "inner"
        ).select("vec_id", "node")
    )
    release(rows)
    return nodes, members


def get_component_dtype(vectors: DataFrame) -> str:
    """Return the NumPy dtype that stores the components of ``embedding`` losslessly."""
    return "f4" if vectors.select("embedding").dtypes[0][1] == "array<float>" else "f8"


def unpack_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Decode the ``vector`` column into a matrix. Requires one or more rows, all of the same ``width``."""
    width, (values, _) = rows["width"][0].as_py(), from_binary_array(rows["vector"])
    return values.view(f"f{len(values) // (len(rows) * width)}").reshape(
        len(rows), width
    )


def _pack_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        widths = pc.list_value_length(batch["embedding"]).fill_null(0).to_numpy()
        for width in np.unique(widths[widths > 0]).tolist():
            same_width_rows = batch.filter(widths == width)
            # Adding zero normalizes -0.0 to 0.0, so that equal vectors have identical bytes.
            values = to_matrix(same_width_rows["embedding"], width) + 0
            is_valid = np.isfinite(values).all(axis=1) & values.any(axis=1)
            values = values[is_valid]
            yield pa.record_batch(
                {
                    "vec_id": same_width_rows["vec_id"].filter(is_valid),
                    "fingerprint": pa.array(
                        map(xxhash.xxh3_128_digest, values.astype(np.float64)),
                        pa.binary(),
                    ),
                    "width": np.full(len(values), width, np.int32),
                    "vector": to_binary_array(
                        values.ravel(), width * np.arange(len(values) + 1)
                    ),
                }
            )
