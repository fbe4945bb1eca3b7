"""Tests for text statistics against a SQL reference and for boilerplate removal on synthetic hosts."""

import random
import re
import time
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from lotfolio.llm.line_rules import apply_line_rules
from lotfolio.llm.queries import line_rule_verdicts
from lotfolio.llm.statements import TEXT_STATISTICS_SQL
from tests.comparison import assert_same_table, plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_multiset,
    make_documents,
    random_text,
    with_clashing_columns,
    split_words,
)

SCHEMA = "doc_id long, text string, source string"


def assert_statistics(result, table):
    expected = pa.table(
        duckdb.connect().register("documents", table).sql(TEXT_STATISTICS_SQL)
    )
    assert_same_table(result.select(*expected.column_names), expected)


def test_statistics_match_sql_on_sample_data(spark, sample_dir):
    result = line_rule_verdicts(spark, sample_dir)
    assert_statistics(result, pq.read_table(f"{sample_dir}/documents.parquet"))
    assert "Python" not in plan(result) and "Arrow" not in plan(result)
    flag_counts = row_multiset(result, "base_failed", "kept")
    assert (
        flag_counts[True, True] == 0
        and flag_counts[False, False] < 0.01 * flag_counts[False, True]
    )


def test_statistics_match_sql_on_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a b c a b c",
        "a b c d a b c e",
        "x\n\nx\n \n \nx \nx",
        "#*$%&|<> @!",
    ]
    rows = [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    docs = make_documents(spark, [*rows, rows[5], (None, "a b a b a", "host")], SCHEMA)
    assert_statistics(apply_line_rules(with_clashing_columns(docs)), docs.toArrow())


def test_removes_only_lines_with_high_document_frequency_per_host(spark):
    rng = random.Random(2)
    bodies = [random_text(rng, 60) for _ in range(30)]
    long_footer = random_text(rng, 70)
    rows = [
        (n, f"Page  {n} of 30\n{bodies[n]}\n\npage {n} OF 9 ", "busy") for n in range(6)
    ]
    rows += [(n, f"Page {n} of 30\n{bodies[n]}", "quiet") for n in range(6, 11)]
    rows += [(n, f"{bodies[n]}\n{long_footer}", None) for n in range(11, 17)]
    rows += [(n, bodies[17], "busy") for n in range(17, 30)] + [
        rows[0],
        (30, None, "busy"),
    ]
    expected = [(n, f"{bodies[n]}\n", 2, 8, True) for n in [0, *range(6)]]
    expected += [(n, text, 0, 0, True) for n, text, _ in rows[6:11] + rows[17:30]]
    expected += [(n, bodies[n], 1, 70, False) for n in range(11, 17)] + [
        (30, None, 0, 0, False)
    ]
    result = apply_line_rules(make_documents(spark, rows, SCHEMA))
    assert row_multiset(
        result, "doc_id", "text", "n_lines_removed", "n_words_removed", "kept"
    ) == Counter(expected)


def test_removes_short_line_only_above_max_share_of_host(spark):
    docs = spark.range(100).selectExpr(
        "id AS doc_id", "concat(if(id < 10, 'hi\n', ''), repeat('a', id + 1)) AS text"
    )
    docs = docs.selectExpr("*", "'host' AS source")
    removed_counts = [
        apply_line_rules(docs, max_share=share).filter("n_lines_removed = 1").count()
        for share in (0.09, 0.1)
    ]
    assert removed_counts == [10, 0]


def test_removes_long_repeated_line_regardless_of_host_size(spark):
    # Each synthetic footer appears in under 0.5% of the host's documents.
    footers = (
        ["all rights are reserved"] * 6
        + ["read our other stories"] * 5
        + ["see you soon"] * 6
    )
    rng = random.Random(3)
    bodies = [random_text(rng, 12) for _ in range(2000)]
    texts = [f"{body}\n{footer}" for body, footer in zip(bodies, footers)] + bodies[
        len(footers) :
    ]
    result = apply_line_rules(
        make_documents(
            spark, [(n, text, "large") for n, text in enumerate(texts)], SCHEMA
        )
    )
    expected = [(body, 4) for body in bodies[:6]] + [(text, 0) for text in texts[6:]]
    assert row_multiset(result, "text", "n_words_removed") == Counter(expected)


def reference_line_rules(rows):
    """Yield each distinct (host, text) pair with its cleaned text and a near-duplicate flag."""
    distinct_docs = {(host, text or "") for _, text, host in rows}
    line_keys = {
        text: [
            tuple(split_words(line))
            for line in re.sub("[0-9]+", "0", text.lower()).split("\n")
        ]
        for _, text in distinct_docs
    }
    docs_per_host = Counter(
        host for host, text in distinct_docs if any(line_keys[text])
    )
    doc_frequency = Counter(
        (host, key)
        for host, text in distinct_docs
        for key in set(line_keys[text])
        if key
    )
    for host, text in distinct_docs:
        boilerplate_mask = [
            doc_frequency[host, key]
            > max(5, 0.005 * docs_per_host[host] * (len(key) <= 3))
            for key in line_keys[text]
        ]
        cleaned = "\n".join(
            line
            for line, is_boilerplate in zip(text.split("\n"), boilerplate_mask)
            if not is_boilerplate
        )
        yield (host, text), (
            cleaned,
            any(boilerplate_mask)
            and len(split_words(cleaned)) <= 0.4 * len(split_words(text)),
        )


def test_cleaned_text_and_kept_flag_match_reference_on_sample_data(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").selectExpr(
        "doc_id", "text", "lang AS source"
    )
    expected = dict(reference_line_rules(docs.collect()))
    n_changed = 0
    for row in apply_line_rules(docs.selectExpr("*", "text AS original")).collect():
        cleaned, is_near_duplicate = expected[row.source, row.original or ""]
        assert (row.text or "") == cleaned or (
            is_near_duplicate and len(row.text) > len(cleaned)
        )
        assert row.n_words_removed == row.n_words - len(split_words(row.text))
        assert row.kept == (
            not row.base_failed and 2 * row.n_words_removed <= row.n_words
        )
        n_changed += row.text != row.original
    assert n_changed > 20


def test_keeps_one_near_duplicate_article_and_removes_its_footer(spark):
    rng = random.Random(4)
    article = "\n".join(random_text(rng, 30) for _ in range(9))
    footer = "Subscribe to our newsletter"
    near_duplicates = [f"{article}\n{random_text(rng, 30)}" for _ in range(6)]
    unique_texts = [random_text(rng, 60) for _ in range(6)]
    rows = [
        (n, f"{text}\n{footer}", "host")
        for n, text in enumerate(near_duplicates + unique_texts)
    ]
    retained_texts = {
        row.text
        for row in apply_line_rules(make_documents(spark, rows, SCHEMA))
        .filter("kept")
        .collect()
    }
    assert len(retained_texts) == 7 and set(unique_texts) < retained_texts < {
        *unique_texts,
        *near_duplicates,
    }


def test_document_with_many_lines_is_hashed_once(spark):
    # Rehashing this 10 MB document for every line would take many minutes.
    docs = spark.range(1).selectExpr(
        "repeat(concat(repeat('w', id + 33), '\n'), 300000) AS text", "'' AS source"
    )
    start = time.perf_counter()
    assert row_multiset(apply_line_rules(docs), "n_words", "n_dup_lines") == Counter(
        [(300_000, 299_999)]
    )
    assert time.perf_counter() - start < 120


def test_empty_table(spark):
    assert apply_line_rules(make_documents(spark, [], SCHEMA)).collect() == []
