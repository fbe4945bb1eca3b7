"""Quality rules based on the document frequency of lines, using only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    explode,
    flatten,
    inline,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from lotfolio.llm.frames import stage_to_storage, make_unique_column_name
from lotfolio.operators.relational import lookup_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
_STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def apply_line_rules(
    docs: DataFrame,
    host_col: str = "source",
    max_documents: int = 5,
    max_share: float = 0.005,
    min_kept_share: float = 0.5,
    short_line_words: int = 3,
    near_duplicate_share: float = 0.6,
) -> DataFrame:
    """Remove boilerplate lines shared by many documents of a host, and flag each document's quality.

    Lines are compared by a hash of their words, lowercased and with every number normalized to 0. A line
    is removed if it appears in more than ``max_documents`` of the host's documents, regardless of host
    size. Lines of up to ``short_line_words`` words can repeat by chance, so they must also appear in more
    than ``max_share`` of those documents. Exact duplicate documents count once, since deduplication handles
    them separately. Documents with a null host are grouped as one host.

    A large group of near-duplicates would otherwise lose every copy of its main content. To prevent this,
    documents that would lose at least ``near_duplicate_share`` of their words are grouped by their longest
    removed line, and one per group is exempt: it loses only lines that are still frequent when such
    documents are excluded. Processing time is linear in the length of a text.

    Returns the input rows and columns with the cleaned ``text`` (nulls are preserved), plus:

    * the ``compute_text_statistics`` counts for the original text;
    * ``base_failed``: the text has fewer than 50 words, or over half of them are in repeated trigrams;
    * ``n_lines_removed`` and ``n_words_removed``;
    * ``kept``: ``base_failed`` is false, and at least ``min_kept_share`` of the words remain.
    """
    text = coalesce("text", lit(""))
    host_key = xxhash64(host_col)
    doc_key = struct(
        host_key.alias("host"),
        xxhash64(text).alias("content"),
        octet_length(text).alias("size"),
    )
    key_col, stats_col, removed_col = (
        make_unique_column_name(docs, name)
        for name in ("document", "figures", "removed")
    )
    lines = stage_to_storage(_explode_lines(docs, doc_key, text))
    removals = _find_boilerplate_lines(
        lines, max_documents, max_share, short_line_words, near_duplicate_share
    ).toDF(key_col, removed_col)
    # Explode a one-element array so that pushing down a filter on the quality flags does not recompute the statistics.
    docs_with_stats = docs.withColumn(key_col, doc_key).withColumn(
        stats_col, explode(array(compute_text_statistics(text)))
    )
    joined = lookup_join(docs_with_stats, removals, key_col)

    statistics = {name: col(stats_col)[name] for name in _STATISTIC_COLUMNS}
    n_words = statistics["n_words"]
    removed_positions = col(removed_col)["places"]
    words_removed = coalesce(col(removed_col)["words"], lit(0))
    base_failed = (n_words < MIN_WORDS) | (
        100 * statistics["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )
    result_columns = {
        "text": when(removed_positions.isNull(), col("text")).otherwise(
            _remove_lines(text, removed_positions)
        ),
        "base_failed": base_failed,
        "kept": ~base_failed & (n_words - words_removed >= min_kept_share * n_words),
        "n_lines_removed": coalesce(array_size(removed_positions), lit(0)).cast("long"),
        "n_words_removed": words_removed,
    }
    return joined.withColumns(statistics | result_columns).drop(
        key_col, stats_col, removed_col
    )


def compute_text_statistics(text: Column) -> Column:
    """Return a struct of five counts for a non-null text.

    The fields count words, code points within words, symbols, non-blank lines that duplicate an earlier
    line, and words covered by a trigram that occurs more than once.
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_stats_struct(words: Column) -> Column:
        values = (
            size(words),
            length(concat_ws("", words)),
            regexp_count(text, lit(SYMBOL_PATTERN)),
            _evaluate_once(
                lines,
                lambda line_array: size(line_array) - size(array_distinct(line_array)),
            ),
            when(size(words) > 3, _count_repeated_words(words)).otherwise(0),
        )
        return struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(_STATISTIC_COLUMNS, values)
            )
        )

    return _evaluate_once(_extract_words(text), build_stats_struct)


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once even if it is referenced for every array element."""
    return transform(array(value), func)[0]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting by hash so that duplicates are adjacent."""

    def build_trigram(i: Column) -> Column:
        return struct(
            xxhash64(words[i], words[i + 1], words[i + 2]).alias("hash"),
            i.alias("start"),
        )

    def count_covered_words(trigrams: Column) -> Column:
        duplicate_indices = F.filter(
            sequence(lit(1), size(trigrams) - 1),
            lambda i: trigrams[i].hash == trigrams[i - 1].hash,
        )
        starts = flatten(
            transform(
                duplicate_indices,
                lambda i: array(trigrams[i - 1].start, trigrams[i].start),
            )
        )
        positions = transform(starts, lambda start: array(start, start + 1, start + 2))
        return size(array_distinct(flatten(positions)))

    return _evaluate_once(
        sort_array(transform(sequence(lit(0), size(words) - 3), build_trigram)),
        count_covered_words,
    )


def _explode_lines(docs: DataFrame, doc_key: Column, text: Column) -> DataFrame:
    # Compute the key before the explode; in the same projection, the full text would be rehashed for every line.
    keyed_docs = docs.select(doc_key.alias("document"), text.alias("text"))
    lines = keyed_docs.select(
        "document", posexplode(split("text", "\n")).alias("place", "line")
    )
    words = _extract_words(regexp_replace(lower("line"), "[0-9]+", "0"))
    hash_and_size = transform(
        array(words), lambda word_array: struct(xxhash64(word_array), size(word_array))
    )
    hashed_lines = lines.select(
        "document",
        "document.host",
        "place",
        inline(hash_and_size).alias("line", "words"),
    )
    return hashed_lines.filter("words > 0")


def _find_boilerplate_lines(
    lines: DataFrame,
    max_documents: int,
    max_share: float,
    short_line_words: int,
    near_duplicate_share: float,
) -> DataFrame:
    """Return the positions (``places``) and word count (``words``) of lines to remove, per distinct affected document."""
    doc_count = count_distinct("document.content")
    host_thresholds = lines.groupBy("host").agg((doc_count * max_share).alias("limit"))
    doc_freqs = lines.groupBy("host", "line", "words").agg(doc_count.alias("documents"))
    frequent_lines = lookup_join(
        doc_freqs.filter(col("documents") > max_documents),
        host_thresholds,
        "host",
        "inner",
    )
    is_boilerplate = (col("words") > short_line_words) | (
        col("documents") > col("limit")
    )
    boilerplate = frequent_lines.filter(is_boilerplate).select("host", "line")
    flagged_lines = stage_to_storage(
        lookup_join(lines, boilerplate, ["host", "line"], "left_semi")
    )
    exempt_lines = _find_exempt_lines(
        lines, flagged_lines, max_documents, near_duplicate_share
    ).withColumn("spared", lit(True))
    # Partial aggregation collapses the lines of exact duplicates within each task; an anti join would shuffle them all.
    grouped_lines = flagged_lines.unionByName(
        exempt_lines, allowMissingColumns=True
    ).groupBy("document", "place", "words")
    removed_lines = grouped_lines.agg(count("spared").alias("times_spared")).filter(
        "times_spared = 0"
    )
    removal_summary = struct(
        collect_list("place").alias("places"), F.sum("words").alias("words")
    )
    return removed_lines.groupBy("document").agg(removal_summary)


def _find_exempt_lines(
    lines: DataFrame,
    flagged_lines: DataFrame,
    max_documents: int,
    near_duplicate_share: float,
) -> DataFrame:
    """Return the ``flagged_lines`` to retain in one representative document per near-duplicate group."""
    # Pack the word count into the high 32 bits and part of the line hash into the low 32 bits.
    longest_line_key = F.max(
        shiftleft(col("words").cast("long"), 32) + shiftrightunsigned("line", 32)
    ).alias("longest")
    removal_stats = flagged_lines.groupBy("document").agg(
        F.sum("words").alias("lost"), longest_line_key
    )
    doc_sizes = lines.groupBy("document").agg(F.sum("words").alias("size"))
    near_duplicates = stage_to_storage(
        removal_stats.join(doc_sizes, "document").filter(
            col("lost") >= near_duplicate_share * col("size")
        )
    )
    representatives = near_duplicates.groupBy("document.host", "longest").agg(
        F.min("document").alias("document")
    )
    other_docs_by_line = lookup_join(
        flagged_lines, near_duplicates, "document", "left_anti"
    ).groupBy("host", "line")
    frequent_lines = other_docs_by_line.agg(
        count_distinct("document.content").alias("held")
    ).filter(col("held") > max_documents)
    return lookup_join(
        lookup_join(flagged_lines, representatives, "document", "left_semi"),
        frequent_lines,
        ["host", "line"],
        "left_anti",
    )


def _remove_lines(text: Column, positions: Column) -> Column:
    def select_remaining_lines(lines: Column) -> Column:
        return transform(
            array_except(sequence(lit(0), size(lines) - 1), positions),
            lambda i: lines[i],
        )

    return array_join(_evaluate_once(split(text, "\n"), select_remaining_lines), "\n")
