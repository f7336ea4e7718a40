"""Five-stage pipeline from raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data folder, and processes the full output of the
previous stage. All stages except the last preserve their input columns. Nulls, duplicate rows and empty tables are
handled as documented by each stage's operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from pitwall.llm.decontamination import drop_contaminated
from pitwall.llm.language import fit_language_model, filter_known_languages
from pitwall.llm.line_dedup import drop_repeated_lines
from pitwall.llm.near_dedup import drop_near_duplicates
from pitwall.llm.queries import read_corpus_table, build_training_pieces
from pitwall.llm.sampling import held_out
from pitwall.workspace import new_folder, save


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the corpus and drop documents with null, empty or unknown-language text."""
    return filter_known_languages(docs, fit_language_model(docs.filter(~held_out())))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, then drop emptied documents and recompute ``n_chars``."""
    return drop_repeated_lines(docs).withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents and return each piece with its token ids and its position in a sequence and training step."""
    return build_training_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared folder for the next stage to read."""
    output_dir = new_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
