"""Score toxicity by a text's log-likelihood ratio under language models of toxic and ordinary text."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    col,
    count_if,
    exp,
    expr,
    octet_length,
    pmod,
    xxhash64,
)

from lotfolio.llm.arrays import max_rolling_means, segment_sums
from lotfolio.llm.frames import (
    sample_labelled_texts,
    stage_to_storage,
    with_text_metrics,
)
from lotfolio.llm.kneser_ney import (
    CLASSES,
    LanguageModelPair,
    fit_model_pair,
    extract_trigrams,
)
from lotfolio.llm.texts import Texts
from lotfolio.runtime import parallelism

WINDOW_TOKENS = 100
_FOLDS = 3
_GAP_SCALE = 0.05
_RIDGE_PENALTY = 0.01


class ToxicityModel(NamedTuple):
    """The two language models, and the logistic calibration that maps their log-likelihood ratio to a score."""

    pair: LanguageModelPair
    slope: float
    intercept: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_docs: int = 4000,
    sample_bytes: int = 8 << 20,
) -> ToxicityModel:
    """Fit a model on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    Each class contributes at most ``sample_docs`` documents and ``sample_bytes`` of whole, distinct
    texts, which bounds the model size. Null labels are ignored, and conflicting labels resolve to toxic.
    The calibration is fitted on out-of-fold log-likelihood ratios. If there are no toxic examples, every
    score is 0.
    """
    examples = stage_to_storage(
        _sample_training_examples(docs, labels, sample_docs, sample_bytes)
    )
    bigrams = stage_to_storage(_count_bigram_continuations(examples))

    def fit_excluding_fold(fold: int) -> LanguageModelPair:
        return fit_model_pair(
            bigrams.withColumnsRenamed(
                {f"{name}_without_{fold}": name for name in CLASSES}
            )
        )

    held_out_rows = []
    for fold in range(_FOLDS):
        scored = _add_log_likelihoods(
            examples.filter(col("fold") == fold), fit_excluding_fold(fold)
        )
        held_out_rows += scored.select(
            _compress_log_ratio(_log_likelihood_ratio()), "label"
        ).collect()
    return ToxicityModel(
        fit_excluding_fold(_FOLDS),
        *_fit_logistic_regression(
            *np.array(sorted(held_out_rows), float).reshape(-1, 2).T
        ),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, window_tokens: int = WINDOW_TOKENS
) -> DataFrame:
    """Add the per-token ``ordinary_log_likelihood`` and ``toxic_log_likelihood``, plus ``score`` and ``predicted``.

    The score is between 0 and 1 and depends only on the full text; ``predicted`` is 1 for scores of at least 0.5.
    A null or empty text is scored on its end token, and duplicate rows get the same score. No shuffle is needed.

    Log-likelihoods are averaged over the whole text, so a toxic passage in a long clean document is diluted.
    To detect these documents, ``worst_window_gap`` is the highest mean log-likelihood ratio over a sliding window of
    ``window_tokens`` tokens (or the whole text, if shorter), and ``worst_window_score`` is the corresponding score.
    Longer clean texts are more likely to have a high window by chance, so neither column affects ``predicted``.
    """
    if window_tokens < 1:
        raise ValueError("window_tokens must be positive")
    score, window_score = (
        _toxicity_score(log_ratio, model)
        for log_ratio in (_log_likelihood_ratio(), col("worst_window_gap"))
    )
    score_columns = {
        "score": score,
        "predicted": (score >= 0.5).cast("int"),
        "worst_window_score": window_score,
    }
    return _add_log_likelihoods(docs, model.pair, window_tokens).withColumns(
        score_columns
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, sample_docs: int, sample_bytes: int
) -> DataFrame:
    texts = sample_labelled_texts(
        docs, labels, "toxic", range(len(CLASSES)), sample_docs
    ).fillna({"text": ""})
    text_bytes = octet_length("text")
    text_hash = xxhash64("text")
    label_window = Window.partitionBy("label").orderBy(text_hash)
    candidates = (
        texts.filter(text_bytes <= sample_bytes)
        .distinct()
        .withColumn("so_far", F.sum(text_bytes).over(label_window))
    )
    sampled = candidates.filter(col("so_far") <= sample_bytes).select(
        "text", "label", pmod(text_hash, _FOLDS).alias("fold")
    )
    return sampled.repartition(
        min(parallelism(docs.sparkSession), sample_bytes // (2 << 20) + 1)
    )


def _count_bigram_continuations(examples: DataFrame) -> DataFrame:
    """Compute each bigram's continuation count per class, holding out each fold in turn.

    Holding out an extra, empty fold gives the counts for the full sample. Counting the distinct words
    that precede a bigram prevents a heavily duplicated passage from dominating its class.
    """
    bigram_keys = ("context", "word", "stem")
    fold_mask = expr("bit_or(shiftleft(1, fold)) AS folds")
    trigrams = (
        extract_trigrams(examples)
        .groupBy(*bigram_keys, "before", "label")
        .agg(fold_mask)
    )
    counts = (
        count_if((col("label") == label) & (col("folds") != 1 << fold)).alias(
            f"{name}_without_{fold}"
        )
        for label, name in enumerate(CLASSES)
        for fold in range(_FOLDS + 1)
    )
    return trigrams.groupBy(*bigram_keys).agg(*counts)


def _add_log_likelihoods(
    docs: DataFrame, model_pair: LanguageModelPair, window_tokens: int = WINDOW_TOKENS
) -> DataFrame:
    broadcast_models = docs.sparkSession.sparkContext.broadcast(tuple(model_pair))
    metric_names = [*(f"{name}_log_likelihood" for name in CLASSES), "worst_window_gap"]

    def compute_metrics(texts: Texts) -> dict[str, np.ndarray]:
        log_probs, offsets = LanguageModelPair(*broadcast_models.value).log_chances(
            texts
        )
        means = segment_sums(log_probs, offsets).T / np.diff(offsets)
        return dict(
            zip(
                metric_names,
                [
                    *means,
                    max_rolling_means(
                        log_probs[:, 1] - log_probs[:, 0], offsets, window_tokens
                    ),
                ],
            )
        )

    return with_text_metrics(
        docs,
        lambda: compute_metrics,
        ", ".join(f"{name} double" for name in metric_names),
    )


def _log_likelihood_ratio() -> Column:
    return col("toxic_log_likelihood") - col("ordinary_log_likelihood")


def _compress_log_ratio(log_ratio: Column) -> Column:
    """Apply an asinh transform to dampen the extreme log-likelihood ratios of memorised texts."""
    return asinh(log_ratio / _GAP_SCALE)


def _toxicity_score(log_ratio: Column, model: ToxicityModel) -> Column:
    return 1 / (
        1 + exp(-(model.slope * _compress_log_ratio(log_ratio) + model.intercept))
    )


def _fit_logistic_regression(
    log_ratios: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Fit a ridge logistic regression with damped Newton steps. Return the non-negative slope and the intercept."""
    if not labels.any():
        return 0.0, -np.inf
    features = np.column_stack([log_ratios, np.ones(len(log_ratios))])
    weights = np.zeros(2)
    for _ in range(100):
        probs = 0.5 + 0.5 * np.tanh(features @ weights / 2)
        hessian = features.T * (
            probs * (1 - probs)
        ) @ features + _RIDGE_PENALTY * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (labels - probs) - _RIDGE_PENALTY * weights
        )
        weights += step / max(1, np.abs(step).max())
    if weights[0] < 0:
        return 0.0, float(np.log(labels.sum() / (len(labels) - labels.sum() + 0.5)))
    return float(weights[0]), float(weights[1])
