"""Tests for the corpus pipeline, both per stage on synthetic cases and end to end."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lotfolio.files import list_directory
from lotfolio.runtime import shared_folder, written_out
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_multiset,
    make_documents,
    apply_random_edits,
    random_text,
    with_clashing_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_removes_only_its_target_cases(spark, sample_dir):
    rng = random.Random(11)
    clean_texts = {n: random_text(rng, 200) for n in range(12)}
    passage = random_text(rng, 60)
    texts = {
        n: f"{text}\nSubscribe to our newsletter" for n, text in clean_texts.items()
    }
    # Synthetic toxic document, built from words that the sample labels mark as toxic.
    texts[20] = " ".join(
        f"{random_text(rng, 9)} {insult}" for insult in ["idiot", "moron", "scum"] * 3
    )
    texts |= {21: clean_texts[0], 22: apply_random_edits(rng, clean_texts[1], 2)}
    texts |= {
        n: f"{random_text(rng, 100)}{separator}{passage}"
        for n, separator in [(23, ":"), (24, ";")]
    }
    texts |= dict(enumerate(EDGE_CASE_TEXTS, 30))
    rows = [
        (doc_id, text, None, "host", None)
        for doc_id, text in [*texts.items(), (2, texts[2])]
    ]
    docs = with_clashing_columns(make_documents(spark, rows, SCHEMA))
    results = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = written_out(stage(spark, docs, sample_dir))
        assert result.dtypes == docs.dtypes
        assert result.where(
            "NOT n_chars <=> length(text) OR kept != 'kept' OR score != 'score'"
        ).isEmpty()
        results.append(sorted(result.select("doc_id", "text").collect()))
        docs = result
    retained_ids = [
        [doc_id for doc_id, _ in result if doc_id >= 20 or doc_id == 2]
        for result in results
    ]
    assert retained_ids == [
        [2, 2, 20, 21, 22, 23, 24],
        [2, 2, 21, 22, 23, 24],
        [2, 23, 24],
        [2, 23, 24],
    ]
    assert dict(results[-1]) == clean_texts | {
        23: texts[23],
        24: texts[24].removesuffix(passage),
    }
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, sample_dir)
    assert {row.doc_id for row in pieces.collect()} == {*clean_texts, 23, 24}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[1:])
def test_downstream_stage_handles_edge_case_rows_in_isolation(
    spark, sample_dir, name, stage
):
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "one")]
    ]
    result = stage(
        spark, with_clashing_columns(make_documents(spark, rows, SCHEMA)), sample_dir
    )
    expected = Counter(row[:1] for row in rows) - Counter(
        [(3,)] if name == "ngram_jaccard_join" else []
    )
    assert (
        row_multiset(
            result.where("start = 0") if name == "packing" else result, "doc_id"
        )
        == expected
    )


def test_deduplicates_articles_and_drops_emptied_documents(spark, sample_dir):
    rng, rows = random.Random(12), []
    for host, count in [("few", 6), ("many", 1000)]:
        article = "\n".join(random_text(rng, 30) for _ in range(10))
        rows += [
            (len(rows) + n, f"{article} {random_text(rng, 1)}x", None, host, None)
            for n in range(count)
        ]
    full_text = random_text(rng, 200)
    rows += [
        (2000, full_text, None, "whole", None),
        (2001, full_text[: len(full_text) // 2], None, "excerpt", None),
    ]
    docs = make_documents(spark, rows, SCHEMA)
    for name in ("quality_rules", "ngram_jaccard_join", "suffix_array_dedup"):
        docs = written_out(dict(corpus_pipeline.STAGES)[name](spark, docs, sample_dir))
    word_counts = sorted((row.source, len(row.text.split())) for row in docs.collect())
    assert word_counts == [("few", 301), ("many", 301), ("whole", 200)]


@pytest.mark.parametrize("n_rows", [0, 300])
def test_pipeline_packs_most_documents_without_gaps(
    spark, sample_dir, tmp_path, n_rows
):
    for name in ("documents", "labels"):
        table: pa.Table = pq.read_table(f"{sample_dir}/{name}.parquet")
        pq.write_table(table[:n_rows], tmp_path / f"{name}.parquet")
    entries_before = list_directory(spark, shared_folder(spark))
    pieces = corpus_pipeline.run_pipeline(spark, str(tmp_path)).toPandas()
    assert (
        len(
            [
                name
                for name in list_directory(spark, shared_folder(spark))
                if "step" in name and name not in entries_before
            ]
        )
        == 1
    )
    assert 0.6 * n_rows <= pieces.doc_id.nunique() <= 0.9 * n_rows
    assert (pieces.groupby("sequence_id").length.sum()[:-1] == 2048).all()
