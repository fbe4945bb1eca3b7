"""Interpolated Kneser-Ney bigram models of ordinary and toxic text, with shared backoff counts.

The ordinary model backs off from its bigrams to continuation counts (the number of distinct words
that precede a word), which both classes share. The toxic model backs off from its bigrams to its own
continuation counts, then to those of word stems, and finally to the ordinary model, since toxic text
is mostly ordinary text.

At each level, the toxic model discounts the part of a count that ordinary usage could explain, and
redistributes it to the next lower level and the shared counts. Rare expressions and those common to
both classes therefore get similar probabilities in both models, and add no noise when comparing them.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit

from lotfolio.llm.arrays import GOLDEN_RATIO_64
from lotfolio.llm.frames import slice_by_bytes
from lotfolio.llm.texts import END_TOKEN_HASH, Texts

CLASSES = ["ordinary", "toxic"]
_STEM_PREFIX_BYTES = 4
_DISCOUNT = 1.0
_TOLERATED_RATIO = 4.0
_UNSEEN = 0.5


class LanguageModelPair(NamedTuple):
    """Lookup tables indexed by hash, with one column per class. The last row of each is the default for missing keys.

    ``pairs`` holds the discounted bigram probabilities and ``contexts`` the backoff weights. ``words``
    holds the lower-order probabilities, and ``stems`` those for out-of-vocabulary words.
    ``ordinary_share`` is the weight with which the toxic model's lower orders back off to the ordinary model.
    """

    pairs: pd.DataFrame
    contexts: pd.DataFrame
    words: pd.DataFrame
    stems: pd.DataFrame
    ordinary_share: float

    def chances(
        self, contexts: np.ndarray, words: np.ndarray, stems: np.ndarray
    ) -> np.ndarray:
        """Return the probability of each word given its context, per class."""
        word_indices = self.words.index.get_indexer(words)
        lower_order_probs = self.words.to_numpy()[word_indices]
        lower_order_probs[word_indices < 0] = _lookup_rows(
            self.stems, stems[word_indices < 0]
        )
        backoff = _lookup_rows(self.contexts, contexts)
        probs = (
            _lookup_rows(self.pairs, _hash_bigrams(contexts, words))
            + backoff * lower_order_probs
        )
        probs[:, 1] += backoff[:, 1] * self.ordinary_share * probs[:, 0]
        return probs

    def log_chances(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the natural log probability of each token per class, and the per-text offsets."""
        *token_hashes, offsets = extract_bigrams(texts)
        return np.log(self.chances(*token_hashes)), offsets


def extract_bigrams(
    texts: Texts,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the context (previous token), word and stem hashes of each token, and the per-text offsets.

    Tokens are the ASCII-lowercased words plus an end-of-text token. Punctuation is only a delimiter,
    so padding a text with symbols cannot dilute its score.
    """
    spans = texts.lowered().without_punctuation().words()
    words, offsets = spans.tokens()
    stems, _ = spans._replace(
        lengths=np.minimum(spans.lengths, _STEM_PREFIX_BYTES)
    ).tokens()
    return (
        np.roll(words, 1).view(np.int64),
        words.view(np.int64),
        stems.view(np.int64),
        offsets,
    )


def extract_trigrams(examples: DataFrame) -> DataFrame:
    """Return one row per ``text`` token with ``before``, ``context``, ``word``, ``stem``, ``label`` and ``fold``."""

    def tokenize_partition(batches):
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                contexts, words, stems, offsets = extract_bigrams(
                    Texts.of(batch["text"][row_slice])
                )
                prev_contexts = np.where(
                    contexts == END_TOKEN_HASH.view(np.int64), 0, np.roll(contexts, 1)
                ).astype(np.int32)
                metadata = {
                    name: np.repeat(batch[name][row_slice].to_numpy(), np.diff(offsets))
                    for name in ("label", "fold")
                }
                yield pa.record_batch(
                    {
                        "before": prev_contexts,
                        "context": contexts,
                        "word": words,
                        "stem": stems,
                        **metadata,
                    }
                )

    labelled_texts = examples.select(
        col("text").cast("binary"), col("label").cast("int"), col("fold").cast("int")
    )
    return labelled_texts.mapInArrow(
        tokenize_partition,
        "before int, context long, word long, stem long, label int, fold int",
    )


def fit_model_pair(bigrams: DataFrame) -> LanguageModelPair:
    """Estimate both models from a bounded table of distinct bigrams with their ``ordinary`` and ``toxic`` counts."""
    by_word = bigrams.where("ordinary + toxic > 0").groupBy("word", "stem")
    continuation_counts = (count_if(col(name) > 0).alias(name) for name in CLASSES)
    vocabulary = _collect_to_pandas(
        by_word.agg(
            *continuation_counts,
            *(F.sum(name).alias(f"{name}_tokens") for name in CLASSES),
        ),
        "word",
    )
    class_ratio = (vocabulary.toxic_tokens.sum() + 1) / (
        vocabulary.ordinary_tokens.sum() + 1
    )
    return LanguageModelPair(
        *_fit_bigram_level(bigrams, float(class_ratio)), *_fit_lower_orders(vocabulary)
    )


def _compute_toxic_discount(
    ordinary_count: Column | pd.Series, class_ratio: float
) -> Column | pd.Series:
    """Return the toxic model's discount, where ``class_ratio`` is the ratio of toxic to ordinary sample size."""
    return _DISCOUNT + _TOLERATED_RATIO * class_ratio * (ordinary_count + 1)


def _fit_bigram_level(
    bigrams: DataFrame, class_ratio: float
) -> tuple[pd.DataFrame, pd.DataFrame]:
    discounts = _DISCOUNT, _compute_toxic_discount(col("ordinary"), class_ratio)
    discounted_counts = [
        greatest(col(name) - discount, lit(0.0)).alias(name)
        for name, discount in zip(CLASSES, discounts)
    ]
    retained_bigrams = _collect_to_pandas(
        bigrams.select("context", "word", *discounted_counts).where(
            "ordinary + toxic > 0"
        ),
        "context",
    )
    class_sums = [F.sum(name).alias(name) for name in CLASSES]
    context_totals = bigrams.groupBy("context").agg(
        *class_sums, F.sum(sum(discounted_counts)).alias("own")
    )
    context_totals = _collect_to_pandas(
        context_totals.where("own > 0").drop("own"), "context"
    ).clip(lower=1)
    bigram_probs = (
        retained_bigrams[CLASSES]
        / context_totals.loc[retained_bigrams.index].to_numpy()
    )
    bigram_keys = _hash_bigrams(
        retained_bigrams.index.to_numpy(), retained_bigrams.word.to_numpy()
    )
    return _append_default_row(
        bigram_probs.set_axis(bigram_keys), 0
    ), _append_default_row(1 - bigram_probs.groupby("context").sum(), 1)


def _fit_lower_orders(
    vocabulary: pd.DataFrame,
) -> tuple[pd.DataFrame, pd.DataFrame, float]:
    """Estimate continuation probabilities, factored as P(stem) * P(word | stem)."""
    word_to_stem = vocabulary.stem
    toxic_word_probs, residual_word_counts = _apply_discount(vocabulary[CLASSES])
    toxic_stem_probs, residual_stem_counts = _apply_discount(
        residual_word_counts.groupby(word_to_stem).sum()
    )
    word_backoff = 1 - toxic_word_probs.sum()

    shared_word_counts, shared_stem_counts = (
        counts.sum(axis=1) + _UNSEEN
        for counts in (residual_word_counts, residual_stem_counts)
    )
    total_stem_count = shared_stem_counts.sum() + _UNSEEN
    stem_probs = pd.DataFrame(
        {
            "ordinary": shared_stem_counts / total_stem_count,
            "toxic": toxic_stem_probs * word_backoff,
        }
    )
    prob_per_count = stem_probs.div(
        shared_word_counts.groupby(word_to_stem).sum() + _UNSEEN, axis=0
    )
    word_probs = (
        prob_per_count.loc[word_to_stem]
        .set_axis(vocabulary.index)
        .mul(shared_word_counts, axis=0)
    )
    word_probs["toxic"] += toxic_word_probs
    oov_probs = _append_default_row(
        prob_per_count * _UNSEEN, np.array([_UNSEEN / total_stem_count, 0])
    )
    return (
        _append_default_row(word_probs, 0),
        oov_probs,
        float(word_backoff * (1 - toxic_stem_probs.sum())),
    )


def _apply_discount(counts: pd.DataFrame) -> tuple[pd.Series, pd.DataFrame]:
    """Return each row's discounted toxic probability, and the residual counts shared by both models."""
    ordinary_total, toxic_total = counts.sum()
    discount = np.minimum(
        counts.toxic,
        _compute_toxic_discount(
            counts.ordinary, (toxic_total + 1) / (ordinary_total + 1)
        ),
    )
    return (counts.toxic - discount) / max(toxic_total, 1), counts.assign(
        toxic=discount
    )


def _hash_bigrams(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return contexts * GOLDEN_RATIO_64.view(np.int64) + words


def _collect_to_pandas(df: DataFrame, index_col: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index(index_col).sort_index()


def _append_default_row(
    table: pd.DataFrame, default: float | np.ndarray
) -> pd.DataFrame:
    values = np.vstack([table.to_numpy(float), np.broadcast_to(default, len(CLASSES))])
    return pd.DataFrame(values, np.append(table.index.to_numpy(np.int64), 0), CLASSES)


def _lookup_rows(table: pd.DataFrame, keys: np.ndarray) -> np.ndarray:
    return table.to_numpy()[table.index.get_indexer(keys)]
