"""Tests for the suffix-tree language model against a dict-based reference and on held-out text."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from lotfolio.llm.blocks import Blocks
from lotfolio.llm.frames import is_held_out
from lotfolio.llm.queries import language_model_scores
from lotfolio.llm.suffix_tree_lm import _unique_with_inverse, score_with_suffix_tree
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    split_lowercase_words,
    with_clashing_columns,
)

END_TOKEN = " "


class ReferenceSuffixTree:
    def __init__(self, texts, depth=3, min_count=8, min_divergence=2.0):
        self.depth = depth
        next_token_counts = defaultdict(Counter)
        for text in texts:
            for history, token in self.steps(text):
                for start in range(len(history) + 1):
                    next_token_counts[history[start:]][token] += 1
        self.followers = {
            key: counts
            for key, counts in next_token_counts.items()
            if counts.total() >= min_count or not key
        }
        self.totals = {
            context: counts.total() for context, counts in self.followers.items()
        }
        self.surplus = defaultdict(float)
        for context in sorted(filter(None, self.followers), key=len, reverse=True):
            self.surplus[context] += -min_divergence + sum(
                count
                * math.log(
                    self.chance(context, token, 1) / self.chance(context[1:], token, 1)
                )
                for token, count in self.followers[context].items()
            )
            self.surplus[context[1:]] += max(self.surplus[context], 0)

    def steps(self, text):
        tokens = [END_TOKEN, *split_lowercase_words(text), END_TOKEN]
        return [
            (tuple(tokens[max(0, i - self.depth) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    def chance(self, context, token, n_excluded=0):
        counts = self.followers[context]
        total = self.totals[context] - n_excluded
        count = counts[token] - n_excluded
        if not context:
            return (count + 0.1) / (total + 0.1 * (len(counts) + 1))
        n_distinct = len(counts) - (n_excluded and not count)
        return (
            max(count - 1, 0) + n_distinct * self.chance(context[1:], token, n_excluded)
        ) / total

    def state(self, history):
        length = 0
        while (
            length < len(history) and self.surplus.get(history[-length - 1 :], -1) >= 0
        ):
            length += 1
        return history[len(history) - length :]

    def scores(self, text):
        ngrams = self.steps(text)
        return (
            len(ngrams),
            sum(token in self.followers[()] for _, token in ngrams),
            self.totals[()],
            sum(math.log10(self.chance((), token)) for _, token in ngrams),
            sum(
                math.log10(self.chance(self.state(history), token))
                for history, token in ngrams
            ),
            sum(len(self.state(history)) for history, _ in ngrams) / len(ngrams),
        )


def assert_matches_reference_tree(result, rows):
    expected_held_out = {
        doc_id: doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10 == 0
        for doc_id, _ in rows
    }
    tree = ReferenceSuffixTree(
        text for doc_id, text in rows if not expected_held_out[doc_id]
    )
    texts = dict(rows)
    assert Counter(row.doc_id for row in result) == Counter(
        doc_id for doc_id, _ in rows
    )
    for doc_id, held_out, *scores in result:
        assert held_out == expected_held_out[doc_id]
        assert scores == pytest.approx(tree.scores(texts[doc_id]), rel=1e-9)
    return tree


def test_scores_match_reference_and_reference_probabilities_sum_to_one(spark):
    rng = random.Random(8)
    phrases = [
        "the cat sat down",
        "The dog sat up",
        "a cat ran",
        "so a dog ran off",
        "sat",
    ]
    texts = [
        " ".join(rng.choice([*phrases, f"w{rng.randrange(200)}"]) for _ in range(12))
        for _ in range(150)
    ]
    rows = [*enumerate(texts + EDGE_CASE_TEXTS), (3, texts[3]), (None, "the cat")]
    docs = with_clashing_columns(make_documents(spark, rows))
    result = score_with_suffix_tree(docs, is_held_out(10), block_bytes=8000).collect()
    tree = assert_matches_reference_tree(result, rows)
    context = tree.state(("the", "cat", "sat"))
    assert len(context) >= 2
    assert sum(
        tree.chance(context, token) for token in [*tree.followers[()], "unknown"]
    ) == pytest.approx(1)


def test_query_matches_reference_and_beats_unigram_baseline_on_held_out_text(
    spark, sample_dir
):
    table = pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    result = language_model_scores(spark, sample_dir).collect()
    assert_matches_reference_tree(result, list(zip(*table.to_pydict().values())))
    beats_baseline = [row.score > row.base_score for row in result if row.held_out]
    assert sum(beats_baseline) > 0.9 * len(beats_baseline)


def test_context_min_count_is_independent_of_corpus_size(spark):
    # Add ten million synthetic filler tokens so that eight occurrences are a frequency below one in a million.
    filler = spark.range(100, 1100, numPartitions=4).selectExpr(
        "id AS doc_id", "repeat('a ', 10000) AS text"
    )
    rows = [(n, f"w{n} zebra crossing x{n}") for n in range(8)]
    rows += [(n, f"w{n} okapi stripes x{n}") for n in range(8, 15)]
    rows += [
        (-1, "new zebra unseen"),
        (-2, "new okapi unseen"),
        (-3, "new zebra crossing"),
        (-4, "new okapi stripes"),
    ]
    result = score_with_suffix_tree(
        filler.union(make_documents(spark, rows)), col("doc_id") < 0
    )
    scores_by_doc = {row.doc_id: row for row in result.filter("held_out").collect()}
    assert scores_by_doc[-1].train_tokens > 10_000_000
    assert scores_by_doc[-1].mean_depth - scores_by_doc[-2].mean_depth == pytest.approx(
        1 / 4
    )
    assert scores_by_doc[-3].score > scores_by_doc[-4].score + 5


@pytest.mark.parametrize("depth", [0, 1, 5])
def test_custom_depth_handles_blocks_without_training_text_or_context(spark, depth):
    texts = ["a b c d e f", "x b c d e g", "y z c d h"] * 4 + [
        "q" * 200,
        "a b c d e g",
        "",
        None,
    ]
    docs = make_documents(spark, enumerate(texts))
    result = score_with_suffix_tree(
        docs, col("doc_id") >= 12, max_depth=depth, min_count=2, block_bytes=40
    ).collect()
    tree = ReferenceSuffixTree(texts[:12], depth, min_count=2)
    assert len(result) == len(texts)
    for doc_id, _, *scores in result:
        assert scores == pytest.approx(tree.scores(texts[doc_id]), rel=1e-9)


def test_stored_blocks_are_not_retokenized(spark, monkeypatch):
    original_map_with = Blocks.map_with

    def map_without_text(blocks, side_input, func, schema):
        def call_without_text(block, docs, side_rows):
            return func(
                block,
                docs.select([name for name in docs.column_names if name != "text"]),
                side_rows,
            )

        return original_map_with(blocks, side_input, call_without_text, schema)

    monkeypatch.setattr(Blocks, "map_with", map_without_text)
    rows = list(enumerate(["The cat sat down", "a cat ran off", None] * 12))
    result = score_with_suffix_tree(
        make_documents(spark, rows), is_held_out(10)
    ).collect()
    assert_matches_reference_tree(result, rows)


def test_keys_differing_only_in_low_bits_remain_distinct():
    keys, inverse = _unique_with_inverse(np.uint64([3, 1 << 63, 1, 3, 2, 1]))
    assert (keys.tolist(), inverse.tolist()) == ([1, 2, 3, 1 << 63], [2, 3, 0, 2, 1, 0])


def test_empty_training_set(spark):
    (row,) = score_with_suffix_tree(
        make_documents(spark, [(1, "two words")]), lit(True)
    ).collect()
    assert tuple(row) == (1, True, 3, 0, 0, 0.0, 0.0, 0.0)


def test_empty_table(spark):
    assert score_with_suffix_tree(make_documents(spark, []), lit(False)).collect() == []
