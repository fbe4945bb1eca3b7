"""Five-stage pipeline, built on ``lotfolio.llm``, that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Every stage
except the last preserves the input columns and recomputes ``n_chars``, if present, from the output text.
Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, struct

from lotfolio.llm.frames import named, stage_to_storage, resolve_tokenizer_path
from lotfolio.llm.jaccard_join import drop_near_duplicates
from lotfolio.llm.line_rules import WORD_PATTERN, apply_line_rules
from lotfolio.llm.packing import pack_documents
from lotfolio.llm.passage_dedup import remove_repeated_passages
from lotfolio.llm.queries import PACKING_TOKENIZER, read_table, read_training_labels
from lotfolio.llm.toxicity import fit_toxicity, score_toxicity
from lotfolio.runtime import release, temporary_steps


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-host boilerplate lines and drop null, empty, short, repetitive or heavily stripped documents.

    Article text shared by many near-duplicates is preserved. Duplicate rows get the same result,
    and a null source is treated as its own host.
    """
    return _restore_input_columns(
        apply_line_rules(_pack_input_columns(docs, "source")).filter("kept"), docs
    )


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents in ``sf_dir`` and drop documents predicted to be toxic.

    Null or empty text is scored on the end token only, long text is scored in full, and duplicate rows
    get the same score.
    """
    model = fit_toxicity(
        read_table(spark, sf_dir, "documents"), read_training_labels(spark, sf_dir)
    )
    return _restore_input_columns(
        score_toxicity(_pack_input_columns(docs), model).filter("predicted = 0"), docs
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% Jaccard similarity of five-word shingles and keep the lowest id per cluster.

    Duplicate rows are reduced to one. Rows with a null id or no words (including null or empty text) are all kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def remove_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of at least 50 bytes that also appear in a document with a lower id.

    Documents left with no words after removal are dropped. Rows with null or empty text or a null id are
    unchanged, and duplicate rows are not deduplicated against each other.
    """
    deduped = remove_repeated_passages(_pack_input_columns(docs))
    return _restore_input_columns(
        deduped.filter((size("removed_spans") == 0) | col("text").rlike(WORD_PATTERN)),
        docs,
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and split them into chunks of token ids that fill 2,048-token sequences.

    Null or empty text yields a single end token, long text spans sequences, and duplicate rows are each packed.
    """
    return pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER)).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_rules", remove_boilerplate),
    ("toxicity", remove_toxic),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("suffix_array_dedup", remove_passages),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, keeping each result in shared storage until the next is written."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with temporary_steps(spark) as retained:
            previous_docs, docs = docs, stage_to_storage(stage(spark, docs, sf_dir))
            retained.append(docs)
        release(previous_docs)
    return docs


def _pack_input_columns(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Nest the input columns in a struct so that columns added by an operator cannot overwrite them."""
    return docs.select(
        "doc_id",
        "text",
        *required_columns,
        struct(*map(named, docs.drop("text").columns)).alias("own")
    )


def _restore_input_columns(result: DataFrame, docs: DataFrame) -> DataFrame:
    overrides = {"text": col("text"), "n_chars": length("text").cast("long")}
    return result.select(
        *(overrides.get(name, col("own")[name]).alias(name) for name in docs.columns)
    )
