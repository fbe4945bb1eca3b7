"""Queries that run each corpus operator on a full table and summarize the result as metrics and digests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    avg,
    broadcast,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    try_sum,
)

from lotfolio.llm import byte_bpe
from lotfolio.llm.clustering import cluster_vectors
from lotfolio.llm.embedding_dedup import find_near_duplicate_vectors
from lotfolio.llm.frames import (
    is_held_out,
    sample_labelled_texts,
    resolve_tokenizer_path,
)
from lotfolio.llm.graph_search import find_nearest_neighbours
from lotfolio.llm.importance import importance_resample
from lotfolio.llm.jaccard_join import find_near_duplicate_groups
from lotfolio.llm.line_rules import apply_line_rules
from lotfolio.llm.neighbour_graph import build_graph
from lotfolio.llm.packing import pack_documents
from lotfolio.llm.passage_dedup import remove_repeated_passages
from lotfolio.llm.suffix_tree_lm import score_with_suffix_tree
from lotfolio.llm.toxicity import fit_toxicity, score_toxicity
from lotfolio.llm.wordpiece import count_word_pieces, read_pieces

LABEL_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10
PACKING_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training split of the labels (four of the five folds)."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out(LABEL_FOLDS))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of embeddings connected by a cosine similarity of at least 0.95."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def line_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, and whether it is kept after per-host boilerplate removal."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return apply_line_rules(docs).drop("text", "source")


def shingle_jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of documents whose three-word shingle sets have a Jaccard similarity of at least 90%."""
    return find_near_duplicate_groups(
        _read_texts(spark, data_dir), shingle_words=3, min_percent=90
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences, and return each piece's position and token id checksum."""
    pieces_df = pack_documents(
        _read_texts(spark, data_dir),
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizers),
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def quality_resample(
    spark: SparkSession, data_dir: str, max_target_docs: int = 200_000
) -> DataFrame:
    """Select documents similar to those labelled high quality, using importance resampling.

    The sampling fraction is the fraction of high-quality training labels, and the target model is fitted
    on at most ``max_target_docs`` of those documents. If there are no labels, all documents are kept.
    """
    docs = _read_texts(spark, data_dir)
    labels = read_training_labels(spark, data_dir)
    (sample_fraction,) = labels.agg(
        coalesce(avg((col("quality") == 1).cast("int")), lit(1.0))
    ).first()
    resampled_df = importance_resample(
        docs,
        sample_labelled_texts(docs, labels, "quality", [1], max_target_docs),
        sample_fraction,
    )
    return resampled_df.withColumn("held_out", is_held_out(LABEL_FOLDS))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with models trained without the labels of the held-out fold."""
    docs = _read_texts(spark, data_dir)
    scored_df = score_toxicity(
        docs, fit_toxicity(docs, read_training_labels(spark, data_dir))
    )
    held_out = is_held_out(LABEL_FOLDS).alias("held_out")
    detail_columns = (
        "toxic_log_likelihood",
        "ordinary_log_likelihood",
        "worst_window_gap",
        "worst_window_score",
    )
    return scored_df.select("doc_id", held_out, "score", "predicted", *detail_columns)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 50 bytes or more, and return per-document removal counts and a digest of the kept bytes."""
    return remove_repeated_passages(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Count each document's tokens using greedy WordPiece tokenization with a 32,000-token vocabulary."""
    vocabulary = read_pieces(resolve_tokenizer_path("piece_bpe_32k.model", tokenizers))
    return count_word_pieces(_read_texts(spark, data_dir), vocabulary).drop("text")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree model trained on 90% of the documents."""
    return score_with_suffix_tree(
        _read_texts(spark, data_dir), is_held_out(LANGUAGE_MODEL_FOLDS)
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, and digests of its token ids and decoded text."""
    ranks = byte_bpe.read_ranks(
        resolve_tokenizer_path("byte_bpe_50k.tiktoken", tokenizers)
    )
    decoded_df = byte_bpe.encode_and_decode(_read_texts(spark, data_dir), ranks)
    digests = (sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return decoded_df.select("doc_id", "n_tokens", *digests)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to one of 40 clusters, with per-cluster and total inertia and a centroid digest."""
    assignments_df, clusters_df = cluster_vectors(
        read_table(spark, data_dir, "embeddings"), dimensions=64, clusters=40, seed=2
    )
    (inertia,) = assignments_df.agg(try_sum("distance")).first()
    digest = sha2(array_join(col("centroid").cast("array<string>"), ","), 256)
    cluster_stats_df = clusters_df.withColumns(
        {"inertia": lit(inertia).cast("long"), "centroid_sha256": digest}
    )
    joined_df = assignments_df.join(broadcast(cluster_stats_df), "cluster")
    return joined_df.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search a graph of all embeddings for the ten nearest neighbours of each row whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_graph(vectors), vectors.filter("vec_id % 100 = 0")
    ).found


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
