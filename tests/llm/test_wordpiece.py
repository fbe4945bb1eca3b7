"""Tests for WordPiece token counts against full tokenization by the tokenizers library."""

import random
import re
import string
from collections import Counter

import pyarrow.parquet as pq
import pytest
from tokenizers.models import WordPiece

from lotfolio.llm.frames import resolve_tokenizer_path
from lotfolio.llm.queries import word_piece_counts
from lotfolio.llm.wordpiece import count_word_pieces, read_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_multiset,
    make_documents,
    with_clashing_columns,
)

COLUMNS = "doc_id", "n_words", "n_tokens", "n_unknown"
PUNCTUATION = re.escape(string.punctuation)


def reference_token_counts(rows, pieces):
    vocabulary = {
        piece: token_id
        for token_id, piece in enumerate(dict.fromkeys(["[UNK]", *pieces]))
    }
    model = WordPiece(vocabulary, max_input_chars_per_word=10**6)
    counts = Counter()
    for doc_id, text in rows:
        words = re.findall(
            rf"[{PUNCTUATION}]|[^\x20\x09-\x0D{PUNCTUATION}]+", text or ""
        )
        ids = [token.id for word in words for token in model.tokenize(word)]
        counts[doc_id, len(words), len(ids), ids.count(0)] += 1
    return counts


@pytest.mark.parametrize("seed", range(4))
def test_counts_match_greedy_reference_with_overlapping_pieces(spark, seed):
    rng = random.Random(seed)

    def random_word(max_length):
        return "".join(rng.choices("abé", k=rng.randint(1, max_length)))

    pieces = [
        "a",
        "##a",
        "##b",
        *(rng.choice(["", "##", "##"]) + random_word(6) for _ in range(60)),
    ]
    texts = [
        " ".join(random_word(14) for _ in range(rng.randint(1, 30))) for _ in range(100)
    ]
    rows = [
        *enumerate(
            texts + [text for text in EDGE_CASE_TEXTS if len(text or "") < 1000]
        ),
        (None, "a,b"),
        (0, texts[0]),
    ]
    result = count_word_pieces(
        with_clashing_columns(make_documents(spark, rows)), pieces
    )
    assert row_multiset(result, *COLUMNS) == reference_token_counts(rows, pieces)


def test_query_matches_greedy_reference_on_sample_data(spark, sample_dir):
    rows = zip(
        *pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
        .to_pydict()
        .values()
    )
    pieces = read_pieces(resolve_tokenizer_path("piece_bpe_32k.model"))
    assert row_multiset(
        word_piece_counts(spark, sample_dir), *COLUMNS
    ) == reference_token_counts(rows, pieces)


def test_long_word_is_tokenized_without_truncation(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("a\n##a\n##aaab\n")
    rows = [(1, "a" * 200_000 + "b"), (2, "a" * 200_000 + "c")]
    result = count_word_pieces(
        make_documents(spark, rows), read_pieces(str(tmp_path / "vocab.txt"))
    )
    assert row_multiset(result, *COLUMNS) == Counter([(1, 1, 199_998, 0), (2, 1, 1, 1)])


def test_empty_table(spark):
    assert count_word_pieces(make_documents(spark, []), ["a"]).collect() == []
