"""Tests for toxicity scoring and importance resampling on held-out labels, synthetic corpora and edge cases."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lotfolio.llm.importance import importance_resample
from lotfolio.llm.queries import quality_resample, toxicity_scores
from lotfolio.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_multiset,
    make_documents,
    random_text,
    with_clashing_columns,
)

LABELS = "doc_id long, toxic int"


def held_out_rows(result, data_dir):
    return (
        result.where("held_out")
        .toPandas()
        .merge(pd.read_parquet(f"{data_dir}/labels.parquet"))
    )


def roc_auc(scores, labels):
    return (
        np.mean(
            np.sign(
                np.subtract.outer(
                    scores[labels == 1].to_numpy(), scores[labels == 0].to_numpy()
                )
            )
        )
        / 2
        + 0.5
    )


def random_toxic_text(rng, n_words):
    """Generate random text containing a few made-up insults."""
    words = random_text(rng, n_words).split()
    for _ in range(n_words // 30 + 1):
        words.insert(
            rng.randrange(len(words)),
            rng.choice(["blorgface", "Blorghead,", "snarfwit!"]),
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(9)
    texts = [
        random_toxic_text(rng, 80) if n % 5 == 0 else random_text(rng, 80)
        for n in range(400)
    ] + EDGE_CASE_TEXTS
    labels = [(n, int(n % 5 == 0 and n < 400)) for n in range(len(texts))] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9999, 1),
    ]
    docs = make_documents(spark, [*enumerate(texts), (5, texts[5]), (None, "no id")])
    return fit_toxicity(
        with_clashing_columns(docs), make_documents(spark, labels, LABELS)
    )


def test_toxicity_on_held_out_labels(spark, data_root):
    rows = held_out_rows(
        toxicity_scores(spark, data_root / "sf0.1"), data_root / "sf0.1"
    )
    assert (rows.predicted == rows.toxic).mean() > 0.98
    # Some low-quality documents are labelled toxic even though their text no longer contains an insult.
    rows = rows[(rows.quality == 1) | (rows.toxic == 0)]
    assert roc_auc(rows.score, rows.toxic) > 0.99
    assert (
        rows.predicted[rows.toxic == 1].mean() > 0.95
        and rows.predicted[rows.toxic == 0].mean() < 0.01
    )


def test_toxicity_scores_full_text_and_does_not_flag_edge_cases(spark, model):
    rng = random.Random(10)
    expected = [
        (text, 0)
        for text in [*EDGE_CASE_TEXTS, random_text(rng, 40), random_text(rng, 5000)]
    ]
    expected += [
        (text, 1)
        for text in [
            random_toxic_text(rng, 20),
            random_text(rng, 500) + " " + random_toxic_text(rng, 5000),
            "blorgling",
        ]
    ]
    docs = with_clashing_columns(
        make_documents(spark, [(None, text) for text, _ in expected])
    )
    scored = score_toxicity(docs, model).where(col("score").between(0, 1))
    assert row_multiset(scored, "text", "predicted") == Counter(expected)


def test_worst_window_score_detects_toxic_passage_anywhere_in_long_document(
    spark, model
):
    rng = random.Random(11)
    toxic = random_toxic_text(rng, 90)
    clean = random_text(rng, 8000)
    texts = [
        f"{toxic} {clean}",
        f"{clean} {toxic} {clean}",
        f"{clean} {toxic}",
        clean,
        toxic,
        None,
        "",
    ]
    rows = (
        score_toxicity(make_documents(spark, enumerate(texts)).coalesce(1), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.predicted for row in rows] == [0, 0, 0, 0, 1, 0, 0]
    assert [row.worst_window_score >= 0.5 for row in rows] == [
        True,
        True,
        True,
        False,
        True,
        False,
        False,
    ]
    assert [row.worst_window_score for row in rows[4:]] == pytest.approx(
        [row.score for row in rows[4:]]
    )


def test_conditional_probabilities_sum_to_one_in_both_models(spark):
    texts = [(f"a b {n} blorgface a b a c" + " c blorgface" * n, 1) for n in range(9)]
    texts += [(f"a b {n} a b c a" + " b" * n, 0) for n in range(9)]
    docs = make_documents(
        spark,
        [(n, *row) for n, row in enumerate(texts)],
        "doc_id long, text string, toxic int",
    )
    model_pair = fit_toxicity(docs, docs).pair
    known_words = model_pair.words.index[:-1].to_numpy()
    stems = model_pair.stems.index.to_numpy()
    # Cover every known word, plus one out-of-vocabulary word per stem (including the unknown stem).
    outcomes = np.append(known_words, np.ones_like(stems)), np.append(
        np.ones_like(known_words), stems
    )
    assert 0 < model_pair.ordinary_share < 1 and model_pair.pairs.any().all()
    for context in [*known_words, 1]:
        assert model_pair.chances(np.full_like(outcomes[0], context), *outcomes).sum(
            axis=0
        ) == pytest.approx([1, 1])


def test_sample_limits_bound_vocabulary_size(spark):
    docs = spark.range(2000).selectExpr(
        "id AS doc_id", "concat('word', id + 10000) AS text", "int(id % 2) AS toxic"
    )
    assert (
        len(fit_toxicity(docs, docs, sample_docs=500, sample_bytes=90).pair.words)
        == 2 * 10 + 2
    )


def test_model_fitted_without_labels_predicts_non_toxic(spark):
    model = fit_toxicity(make_documents(spark, []), make_documents(spark, [], LABELS))
    assert row_multiset(
        score_toxicity(make_documents(spark, [(1, "any text")]), model),
        "score",
        "predicted",
    ) == Counter([(0.0, 0)])
    assert score_toxicity(make_documents(spark, []), model).collect() == []


def test_resampling_keeps_held_out_high_quality_documents(spark, data_root):
    rows = held_out_rows(
        quality_resample(spark, data_root / "sf0.1"), data_root / "sf0.1"
    )
    assert roc_auc(rows.log_weight, rows.quality) > 0.85
    assert (
        rows.kept[rows.quality == 1].mean() > 0.95
        and rows.kept[rows.quality == 0].mean() < 0.3
    )


def test_weights_equal_target_to_raw_likelihood_ratio(spark):
    # Each text has four features: its word, the end-of-text marker, and the two bigrams they form.
    raw = make_documents(spark, [(1, "a"), (2, "B"), (3, "b"), (4, "b")])
    target = make_documents(spark, [(5, "A")])
    n_buckets = 1 << 20

    def log_ratio(raw_count, target_count):
        raw_prob = (raw_count + 1) / (16 + n_buckets)
        return np.log(
            (target_count + n_buckets * raw_prob) / (4 + n_buckets) / raw_prob
        )

    log_weights = dict(
        importance_resample(raw, target, 0.5, bucket_bits=20)
        .select("doc_id", "log_weight")
        .collect()
    )
    assert log_weights[1] == pytest.approx(3 * log_ratio(1, 1) + log_ratio(4, 1))
    assert log_weights[2] == pytest.approx(3 * log_ratio(3, 0) + log_ratio(4, 1))


def test_rows_are_sampled_in_proportion_to_weight(spark):
    raw = spark.range(60_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'a', 'b') AS text"
    )
    target = spark.range(60_000).selectExpr("if(id % 10 < 6, 'a', 'b') AS text")
    sampled = importance_resample(raw, target, 0.03, bucket_bits=12).where("kept")
    (low_log_weight, low_count), (high_log_weight, high_count) = (
        sampled.groupBy(F.round("log_weight", 6)).count().orderBy("count").collect()
    )
    assert low_count + high_count == 1800
    assert high_count / low_count == pytest.approx(
        np.exp(high_log_weight - low_log_weight), rel=0.15
    )


@pytest.mark.parametrize("targets", [[], [(1, "one")]])
def test_resampling_assigns_unique_ranks_to_edge_case_and_duplicate_rows(
    spark, targets
):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, "same")] * 30]
    result = importance_resample(
        with_clashing_columns(make_documents(spark, rows)),
        make_documents(spark, targets),
        0.5,
    )
    assert row_multiset(result, "rank", "kept") == Counter(
        (rank, rank <= 20) for rank in range(1, 41)
    )


def test_resampling_empty_table(spark):
    assert (
        importance_resample(
            make_documents(spark, []), make_documents(spark, []), 0.5
        ).collect()
        == []
    )
