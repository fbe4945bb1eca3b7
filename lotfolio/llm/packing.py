"""Pack documents into training sequences, ordered along a space-filling curve to keep similar documents together."""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
)
from tokenizers import Tokenizer

from lotfolio.llm.arrays import (
    to_binary_array,
    from_binary_array,
    split_by_weight,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from lotfolio.llm.frames import (
    BATCH_BYTES,
    TextMetricsFn,
    with_text_metrics,
    with_prefix_sum,
)
from lotfolio.llm.hilbert import compute_hilbert_keys
from lotfolio.llm.texts import Texts
from lotfolio.llm.tokenizing import make_text_encoder
from lotfolio.llm.word_cache import ID_TYPE
from lotfolio.runtime import written_out

_DIMENSIONS, _BITS = 6, 10
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_documents(
    docs: DataFrame, tokenizer_path: str, sequence_length: int = 2048, eos_id: int = 1
) -> DataFrame:
    """Tokenize documents and split them into pieces that fill sequences of ``sequence_length`` without gaps.

    Each document's token counts are reduced to six dimensions by a hash-based random projection, and the
    direction of the result is mapped to a Hilbert key. Documents are concatenated in key order, with ties
    broken by ``doc_id``, so only the last sequence can be short.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the ``doc_tokens``, its
    ``sequence_id`` and ``offset`` in that sequence, and its ``ids`` as little-endian unsigned 32-bit integers.
    Every document ends with ``eos_id``, the only token of a null or empty document. Duplicate rows and
    rows with a null id are packed like any other. ``tokenizer_path`` points to a ``tokenizers`` JSON file.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    vocab_size = (
        max(*Tokenizer.from_str(tokenizer_json).get_vocab().values(), eos_id) + 1
    )
    storage_dtype = "<u2" if vocab_size <= 1 << 16 else ID_TYPE
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast((tokenizer_json, {}))

    def make_metrics_fn() -> TextMetricsFn:
        tokenize = make_text_encoder(
            Tokenizer.from_str(tokenizer_broadcast.value[0]),
            tokenizer_broadcast.value[1],
        )
        projection = (
            mix64(np.arange(1, _DIMENSIONS * vocab_size + 1, dtype=np.uint64))
            .astype(np.int8)
            .reshape(_DIMENSIONS, vocab_size)
        )

        def compute_metrics(texts: Texts) -> dict:
            ids, offsets = tokenize(texts)
            ids, offsets = np.insert(ids, offsets[1:], eos_id).astype(
                np.intp
            ), offsets + np.arange(len(offsets))
            points = np.column_stack(
                [segment_sums(axis[ids], offsets) for axis in projection]
            )
            serialized_ids = to_binary_array(ids.astype(storage_dtype), offsets)
            return {
                "place": compute_direction_keys(points),
                "doc_tokens": np.diff(offsets),
                "ids": serialized_ids,
            }

        return compute_metrics

    def split_documents(batches):
        for batch in batches:
            for batch_slice in split_by_weight(
                batch["doc_tokens"].to_numpy(), BATCH_BYTES // 4
            ):
                yield _split_at_sequence_boundaries(
                    batch[batch_slice], storage_dtype, sequence_length
                )

    tokenized = with_text_metrics(
        docs.select("doc_id", "text"),
        make_metrics_fn,
        "place long, doc_tokens long, ids binary",
    )
    tokenized = written_out(
        tokenized.drop("text").withColumn("row_key", monotonically_increasing_id())
    )
    ordered = with_prefix_sum(
        tokenized.drop("ids"), ["place", "doc_id", "row_key"], col("doc_tokens")
    )
    docs_with_offsets = ordered.hint("shuffle_hash").join(
        tokenized.select("row_key", "ids"), "row_key"
    )
    return docs_with_offsets.select(
        col("doc_id").cast("long"), "doc_tokens", "total_before", "ids"
    ).mapInArrow(split_documents, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``.

    Each row has ``n_tokens``, the padded binary ``ids``, and the pieces' ``doc_ids`` and ``offsets``.
    A short sequence is padded to ``sequence_length``, unless its length is a power of two.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts
    )
    n_padding = when(bit_count("n_tokens") == 1, 0).otherwise(
        sequence_length - col("n_tokens")
    )
    padding = unhex(
        repeat(lit(pad_id.to_bytes(4, "little").hex()), n_padding.cast("int"))
    )

    def concat_ids(acc: Column, piece_ids: Column) -> Column:
        return concat(acc, piece_ids)

    ids = concat(aggregate("parts.ids", lit(b""), concat_ids), padding).alias("ids")
    piece_columns = col("parts.doc_id").alias("doc_ids"), col("parts.offset").alias(
        "offsets"
    )
    return sequences.select("sequence_id", "n_tokens", ids, *piece_columns)


def compute_direction_keys(points: np.ndarray) -> np.ndarray:
    """Return the Hilbert key of each point's direction from the origin."""
    directions = points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1)
    return compute_hilbert_keys(
        np.minimum((directions + 1) * 2 ** (_BITS - 1), 2**_BITS - 1), _BITS
    )


def _split_at_sequence_boundaries(
    docs: pa.RecordBatch, storage_dtype: str, sequence_length: int
) -> pa.RecordBatch:
    """Split documents at sequence boundaries. ``total_before`` is each document's token offset in the corpus."""
    doc_starts = docs["total_before"].to_numpy()
    doc_lengths = docs["doc_tokens"].to_numpy()
    n_pieces = (
        (doc_starts + doc_lengths - 1) // sequence_length
        - doc_starts // sequence_length
        + 1
    )
    doc_indices = np.repeat(np.arange(len(docs)), n_pieces)
    sequence_ids = concat_ranges(doc_starts // sequence_length, n_pieces)
    starts = np.maximum(sequence_ids * sequence_length, doc_starts[doc_indices])
    lengths = (
        np.minimum(
            (sequence_ids + 1) * sequence_length,
            (doc_starts + doc_lengths)[doc_indices],
        )
        - starts
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "start": starts - doc_starts[doc_indices],
            "length": lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "sequence_id": sequence_ids,
            "offset": starts % sequence_length,
            "ids": to_binary_array(
                from_binary_array(docs["ids"], storage_dtype)[0].astype(ID_TYPE),
                lengths_to_offsets(lengths),
            ),
        }
    )
