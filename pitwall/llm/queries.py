"""Queries that run each operator with its production settings over the full tables in a data directory.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``), ``labels`` (``doc_id``,
``quality``, ``toxic``), ``benchmark`` (``item_id``, ``text``) and ``conversations`` (``conv_id``, ``turn``, ``role``,
``text``), each stored as ``NAME.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from pitwall.llm.chat import (
    digest_conversations,
    format_conversations,
    build_delimited_chat_format,
)
from pitwall.llm.cross_entropy import cross_entropy_difference
from pitwall.llm.decontamination import find_contamination
from pitwall.llm.encoding import resolve_tokenizer_path
from pitwall.llm.language import fit_language_model, identify_language
from pitwall.llm.line_dedup import deduplicate_lines
from pitwall.llm.near_dedup import find_near_duplicates
from pitwall.llm.packing import pack_documents
from pitwall.llm.quality import evaluate_quality
from pitwall.llm.sampling import held_out
from pitwall.llm.token_counts import count_tokens
from pitwall.llm.toxicity import THRESHOLD, fit_toxicity_model, score_toxicity
from pitwall.operators.joins import broadcast_if_small
from pitwall.sources.tables import table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 512
END_OF_DOCUMENT_ID = 1


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def compute_chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations with turn delimiters, parse them back, and compute digests of their turns and loss spans."""
    chat_format = build_delimited_chat_format()
    return digest_conversations(
        format_conversations(conversations, chat_format), chat_format
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap with benchmark items, and which items match."""
    contamination_df = find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the training split of the labels and score every document."""
    docs = read_corpus_table(spark, data_dir)
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "n_sentences",
        size("offending").cast("long").alias("n_offending"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed ``TOKEN_LIMIT``."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes")
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text", n_bytes)
    counts_df = count_tokens(docs, resolve_tokenizer_path(BYTE_TOKENIZER))
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def likeness_to_good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by cross-entropy difference, using the high-quality training documents as the target."""
    docs = read_corpus_table(spark, data_dir)
    positive_labels_df = read_corpus_table(spark, data_dir, "labels").filter(
        ~held_out() & (col("quality") == 1)
    )
    target_df = docs.join(broadcast_if_small(positive_labels_df), "doc_id", "left_semi")
    scores_df = cross_entropy_difference(
        docs, target_df, resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    return scores_df.withColumn("held_out", held_out())


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of at most 2048 tokens and add a checksum of each piece's token IDs."""
    pieces_df = pack_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), END_OF_DOCUMENT_ID
    )
    layout_cols = [
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    return pieces_df.select(*layout_cols, "tier", "step_id", "rank", "ids")


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents and return the position of each piece, without its token IDs."""
    return build_training_pieces(read_corpus_table(spark, data_dir)).drop("ids")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the base rules and the thresholds for its language and source."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    outliers = array_join("outliers", ",").alias("outliers")
    return evaluate_quality(read_corpus_table(spark, data_dir)).select(
        "doc_id", *metric_cols, "base_failed", "kept", outliers
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document after removing lines within edit distance 1 of an earlier line in the corpus."""
    deduplicated_df = deduplicate_lines(read_corpus_table(spark, data_dir))
    return deduplicated_df.select(
        "doc_id",
        "n_lines",
        size("removed_lines").cast("long").alias("n_removed"),
        "text",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a near-duplicate group and flag one document per group to keep."""
    return find_near_duplicates(read_corpus_table(spark, data_dir))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language classifier on the training split and predict the language of every document."""
    docs = read_corpus_table(spark, data_dir)
    predictions_df = identify_language(
        docs, fit_language_model(docs.filter(~held_out()))
    )
    return predictions_df.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )
