"""Tests for the size-aware Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from lotfolio.llm import linking
from lotfolio.llm.jaccard_join import (
    choose_size_boundary,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from lotfolio.llm.queries import shingle_jaccard_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_multiset,
    make_documents,
    apply_random_edits,
    split_lowercase_words,
    random_text,
    reference_component_ids,
    with_clashing_columns,
)

COLUMNS = "doc_id", "n_shingles", "n_links", "component_id"


def reference_jaccard_join(rows, shingle_words, threshold_percent):
    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = []
    for _, text in rows:
        words = split_lowercase_words(text)
        shingle_sets.append(
            {
                tuple(words[start : start + shingle_words])
                for start in range(max(len(words) - shingle_words + 1, 1))
            }
            - {()}
        )
    adjacency = [set() for _ in rows]
    valid_indices = [
        i for i in range(len(rows)) if shingle_sets[i] and ids[i] is not None
    ]
    for position, i in enumerate(valid_indices):
        for j in valid_indices[:position]:
            overlap = len(shingle_sets[i] & shingle_sets[j])
            if 100 * overlap >= threshold_percent * (
                len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
            ):
                adjacency[i].add(j)
                adjacency[j].add(i)
    return Counter(
        zip(
            ids,
            map(len, shingle_sets),
            map(len, adjacency),
            reference_component_ids(ids, adjacency),
        )
    )


def make_near_duplicate_corpus():
    rng = random.Random(3)
    texts = 2 * EDGE_CASE_TEXTS + ["two words", "TWO\twords"]
    for n_words in [4, 7, 12, 13, 22, 30, 45, 80, 200, 600]:
        base = random_text(rng, n_words)
        texts += [
            base,
            base.upper(),
            f"{base} more",
            f"even {base} more",
            base.partition(" ")[2],
        ]
        texts += [apply_random_edits(rng, base, rng.randint(1, 4)) for _ in range(8)]
    template = random_text(rng, 100)
    chain_words = random_text(rng, 150).split()
    texts += [apply_random_edits(rng, template, rng.randint(0, 2)) for _ in range(90)]
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 90, 3)]
    texts += [
        f"{template} {' '.join(f'own{n}-{k}' for k in range(n % 15))}"
        for n in range(45)
    ]
    rows = list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))
    return [*rows, *rows[30:35], (None, template)]


@pytest.mark.parametrize(
    "width, percent, options",
    [
        (3, 90, {}),
        (3, 90, {"boundary": 0, "cell_members": 8, "block_bytes": 20_000}),
        (5, 80, {"boundary": 200, "cell_members": 2}),
        (2, 60, {"boundary": 12, "cell_members": 1}),
    ],
)
def test_links_and_groups_match_brute_force(spark, width, percent, options):
    rows = make_near_duplicate_corpus()
    result = find_near_duplicate_groups(
        make_documents(spark, rows), width, percent, **options
    )
    assert row_multiset(result, *COLUMNS) == reference_jaccard_join(
        rows, width, percent
    )


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    expected = reference_jaccard_join(list(zip(*table.to_pydict().values())), 3, 90)
    assert row_multiset(shingle_jaccard_groups(spark, sample_dir), *COLUMNS) == expected


def test_large_templated_group_avoids_pairwise_comparison(spark):
    template = random_text(random.Random(2), 60)
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id", f"if(id % 3 = 0, concat('{template} ', id), hex(id)) AS text"
    )
    groups = find_near_duplicate_groups(docs).selectExpr(
        "n_links", "component_id = 0 AS in_group"
    )
    assert row_multiset(groups, "*") == Counter(
        {(19_999, True): 20_000, (0, False): 40_000}
    )


def test_large_near_duplicate_group_is_compared_only_with_non_core_documents(
    spark, monkeypatch
):
    rng = random.Random(5)
    original_verified = linking._verified
    compared_tiles = set()

    def record_tiles(tiles, *args):
        compared_tiles.update(frozenset(tile) for tile in tiles.distinct().collect())
        return original_verified(tiles, *args)

    def make_near_duplicate(words):
        edits = {rng.randrange(len(words)): f"edit{rng.randrange(8)}" for _ in range(2)}
        return " ".join(
            edits.get(position, word) for position, word in enumerate(words)
        )

    monkeypatch.setattr(linking, "_verified", record_tiles)
    base = random_text(rng, 240)
    # The last text matches every near-duplicate, but is too far from the group's centre to be part of its core.
    texts = [make_near_duplicate(base.split()) for _ in range(12_000)] + [
        f"{base} {random_text(rng, 35)}"
    ]
    groups = find_near_duplicate_groups(
        make_documents(spark, enumerate(texts)), shingle_words=3
    )
    assert row_multiset(groups, "n_links", "component_id") == Counter(
        {(12_000, 0): 12_001}
    )
    assert len(compared_tiles) <= 12 and frozenset.intersection(*compared_tiles)


def test_size_boundary_increases_with_inverted_list_length(spark):
    def compute_boundary(list_length):
        cells = spark.range(120).selectExpr(
            "id AS cell", "if(id < 60, 2, 12) AS prefix"
        )
        postings = cells.selectExpr("*", "explode(sequence(1, prefix)) AS place")
        signature_expr = f"xxhash64(place, cell DIV {list_length}) AS signature"
        return choose_size_boundary(cells, postings.selectExpr("*", signature_expr))

    assert (compute_boundary(2), compute_boundary(30)) == (2, 12)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = random_text(random.Random(1), 80)
    rows = [
        (4, text),
        (4, text),
        (9, f"{text} more"),
        (7, text.replace(" ", "\n")),
        (5, None),
        (6, ""),
        (None, text),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert row_multiset(deduplicated, "doc_id", "text", "kept") == Counter(
        [(4, text, "kept"), (5, None, "kept"), (6, "", "kept"), (None, text, "kept")]
    )


def test_empty_table(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).count() == 0


def test_long_near_duplicates_are_linked_without_enumerating_their_subsets(spark):
    # Subsets are enumerated only for small sets; doing so for the two long texts would take billions of steps.
    rng = random.Random(5)
    long_text = random_text(rng, 380_000)
    texts = [
        long_text,
        long_text + " and a little more",
        *(" ".join(rng.choices("abcd", k=8)) for _ in range(300)),
    ]
    groups = find_near_duplicate_groups(
        make_documents(spark, enumerate(texts)), 3, 90, boundary=2, block_bytes=16 << 20
    )
    assert row_multiset(groups, *COLUMNS) == reference_jaccard_join(
        list(enumerate(texts)), 3, 90
    )
