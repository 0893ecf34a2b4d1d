"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
return the ``documents`` schema. The first stage drops texts that are null, empty or contain no letters, and the
third drops rows with a null id and duplicate rows. Texts are never truncated, deduplication keeps the text or
passage with the smallest id, and extra columns are dropped. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from stockloom.llm.language_id import filter_by_language, train_language_model
from stockloom.llm.line_dedup import remove_repeated_lines
from stockloom.llm.minhash import drop_near_duplicates
from stockloom.llm.packing import pack_sequences
from stockloom.llm.queries import SEQUENCE_LENGTH, read_documents, load_word_encoder
from stockloom.llm.substring_dedup import remove_repeated_passages
from stockloom.runtime import self_cleaning

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

MIN_UNIQUE_RATIO = 0.5


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents it cannot classify confidently.

    Unlabelled documents are classified like the rest. If no document has a label, the result is empty.
    """
    return filter_by_language(docs, train_language_model(docs)).select(
        *DOCUMENT_COLUMNS
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line windows, keeping the first occurrence.

    Documents left with no words, or less than ``MIN_UNIQUE_RATIO`` of their characters, are dropped. They are mostly
    copies, and their few remaining lines would be too different from the original for the next stage to detect.
    """
    with_lengths = docs.select(*DOCUMENT_COLUMNS).withColumn("n_chars", length("text"))
    return _refresh_char_counts(
        remove_repeated_lines(with_lengths).filter(
            length("text") >= MIN_UNIQUE_RATIO * col("n_chars")
        )
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (five-word shingles, similarity of at least 0.8)."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=5, threshold=0.8
    )


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document. Drop documents left with no words."""
    return _refresh_char_counts(remove_repeated_passages(docs, min_words=50))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning sequence segments with their token ids and a checksum of the ids."""
    return pack_sequences(docs, load_word_encoder(), SEQUENCE_LENGTH).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is kept as Parquet until the next one is written."""
    return _after(read_documents(spark, sf_dir), STAGES, sf_dir)


@self_cleaning
def _after(docs: DataFrame, stages: list, sf_dir: str) -> DataFrame:
    *upstream_stages, (_, last_stage) = stages
    return last_stage(
        docs.sparkSession,
        _after(docs, upstream_stages, sf_dir) if upstream_stages else docs,
        sf_dir,
    )


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    non_blank_docs = docs.filter(col("text").rlike(r"[^\x20\x09-\x0D]"))
    return non_blank_docs.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )
