"""Small synthetic corpora and helpers for brute-force reference implementations of the operators."""

import math
import random
import re
import string
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = ["ka", "lo", "mi", "ne", "ru", "ß", "tö", "vé", "za", "qui", "ph", "on"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "a a a a a a a a a a a a",
    "nul\x00byte no break em \x1cseparator\x85 İstanbul ΟΔΥΣΣΕΥΣ é ́alone",
    "日本語のテキスト 😀😀 it's we'll  two  spaces \n\n 12345 3.14 <|endoftext|>",
    "x" * 30_000,
    "ab " * 20_000,
]
INVALID_VECTORS = [
    None,
    [1.0, None, 0.0, 0.5],
    [math.nan, 0.0, 0.0, 1.0],
    [1.0, -math.inf, 0.0, 1.0],
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").translate(_LOWER))


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = random_text(rng, 1) + "x"
    return " ".join(words)


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return spark.createDataFrame(list(rows), schema).coalesce(3)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' output and intermediate columns."""
    names = [
        "block",
        "rest",
        "kept",
        "score",
        "measures",
        "row_key",
        "n_bytes",
        "n_words",
        "id",
        "host",
        "a.b `c`",
    ]
    names += [
        "document",
        "figures",
        "removed",
        "own",
        "vector",
        "cluster",
        "distance",
        "node",
        "width",
        "rank",
    ]
    return docs.withColumns({name: lit(name) for name in names})


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(tuple(row) for row in df.select(*columns).collect())


def reference_component_ids(ids: list, adjacency: list[set[int]]) -> list:
    """Return the smallest ID in each row's connected component; ``adjacency`` holds its neighbors' row indices."""
    labels = list(ids)
    while True:
        new_labels = [
            min([labels[i], *(labels[j] for j in neighbors)])
            for i, neighbors in enumerate(adjacency)
        ]
        if new_labels == labels:
            return labels
        labels = new_labels
