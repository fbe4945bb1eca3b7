"""Select documents that resemble a target corpus.

Based on Xie et al., "Data selection for language models via importance resampling": fit generative
hashed n-gram models of the target and raw corpora, then weight each raw document by their likelihood ratio.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    log,
    monotonically_increasing_id,
    shiftrightunsigned,
    xxhash64,
)

from lotfolio.llm.arrays import GOLDEN_RATIO_64, mix64, segment_sums
from lotfolio.llm.frames import (
    TextMetricsFn,
    slice_by_bytes,
    with_text_metrics,
    with_prefix_sum,
)
from lotfolio.llm.texts import Texts
from lotfolio.runtime import written_out


def importance_resample(
    raw_docs: DataFrame,
    target_docs: DataFrame,
    share: float,
    bucket_bits: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Draw a weighted sample without replacement of a fraction ``share`` of ``raw_docs``, rounded to whole rows.

    Returns one row per input row with ``doc_id``, ``log_weight`` (the natural log of the likelihood ratio
    of the ``target_docs`` model to the model of all ``raw_docs``), ``rank`` (1-based, by log weight plus
    Gumbel noise) and ``kept`` (true for the top-ranked rows).

    Features are unigrams and bigrams of words, punctuation marks and the end-of-text token, hashed into
    ``2 ** bucket_bits`` buckets; an empty or null text has only the end token. The noise is a hash of the
    seed, id and text, so sampling is deterministic and duplicate rows get consecutive ranks. If the
    target corpus is empty, all weights are equal.
    """
    if not 0 <= share <= 1 or not 1 <= bucket_bits <= 24:
        raise ValueError(
            "share must lie between 0 and 1, and bucket_bits between 1 and 24"
        )
    raw_model = _smooth_with_prior(
        count_feature_buckets(raw_docs, bucket_bits),
        np.full(1 << bucket_bits, 0.5**bucket_bits),
    )
    target_model = _smooth_with_prior(
        count_feature_buckets(target_docs, bucket_bits), raw_model
    )
    log_ratios = raw_docs.sparkSession.sparkContext.broadcast(
        np.log(target_model / raw_model)
    )

    def make_metrics_fn() -> TextMetricsFn:
        def compute_log_weights(texts: Texts) -> dict:
            buckets, offsets = _hash_ngram_features(texts, bucket_bits)
            return {
                "log_weight": segment_sums(
                    log_ratios.value[buckets].sum(axis=0), offsets
                )
            }

        return compute_log_weights

    docs_with_noise = raw_docs.select(
        "doc_id",
        "text",
        _gumbel_noise(xxhash64(lit(seed), "doc_id", "text")).alias("noise"),
    )
    weighted_docs = with_text_metrics(
        docs_with_noise, make_metrics_fn, "log_weight double"
    ).drop("text")
    weighted_docs = written_out(
        weighted_docs.withColumn("row_key", monotonically_increasing_id())
    )
    sort_keys = [(col("log_weight") + col("noise")).desc(), "doc_id", "row_key"]
    ranked_docs = with_prefix_sum(weighted_docs, sort_keys, lit(1)).selectExpr(
        "doc_id", "log_weight", "total_before + 1 AS rank"
    )
    return ranked_docs.withColumn(
        "kept", col("rank") <= round(share * weighted_docs.count())
    )


def count_feature_buckets(docs: DataFrame, bucket_bits: int) -> np.ndarray:
    """Count the features in each hash bucket across all texts. Each task pre-aggregates to one count per bucket."""

    def count_partition(batches):
        counts = np.zeros(1 << bucket_bits, np.int64)
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                buckets, _ = _hash_ngram_features(
                    Texts.of(batch["text"][row_slice]), bucket_bits
                )
                counts += np.bincount(buckets.ravel(), minlength=len(counts))
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = docs.select(col("text").cast("binary")).mapInArrow(
        count_partition, "bucket long, count long"
    )
    buckets, totals = partial_counts.groupBy("bucket").sum("count").toArrow().columns
    return np.bincount(buckets.to_numpy(), totals.to_numpy(), 1 << bucket_bits)


def _hash_ngram_features(
    texts: Texts, bucket_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets of the unigram and bigram ending at each token, and the per-text offsets."""
    tokens, offsets = texts.lowered().words(split_punctuation=True).tokens()
    hashes = np.stack([tokens, mix64(np.roll(tokens, 1) * GOLDEN_RATIO_64 + tokens)])
    return (hashes >> (64 - bucket_bits)).view(np.int64), offsets


def _smooth_with_prior(counts: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Return bucket probabilities smoothed with ``len(counts)`` pseudocounts distributed according to ``prior``."""
    return (counts + len(counts) * prior) / (counts.sum() + len(counts))


def _gumbel_noise(hash_value: Column) -> Column:
    uniform = (shiftrightunsigned(hash_value, 12) + 0.5) / 2.0**52
    return -log(-log(uniform))
