"""Corpus operators with production settings, exposed as queries of the form ``query(spark, data_dir)``.

``data_dir`` contains ``documents.parquet``, ``embeddings.parquet`` and ``conversations.parquet``. Vocabulary files
are loaded from ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, expr, regexp_replace, sha2, trim

from stockloom.llm import packing, sentence_pieces
from stockloom.llm.edit_classes import edit_classes
from stockloom.llm.edit_fingerprints import fingerprint
from stockloom.llm.fragments import get_tokenizer_path
from stockloom.llm.frames import total_span_length
from stockloom.llm.language_id import identify_languages, train_language_model
from stockloom.llm.lattice_dedup import near_duplicate_vectors
from stockloom.llm.line_dedup import remove_repeated_lines
from stockloom.llm.minhash import cluster_near_duplicates
from stockloom.llm.periodic_runs import collapse_periodic_runs
from stockloom.llm.prefix_trie import build_prefix_trie
from stockloom.llm.sharding import assign_shards
from stockloom.llm.substring_dedup import remove_repeated_passages
from stockloom.llm.token_shards import write_token_shards
from stockloom.llm.token_stream import Encoder
from stockloom.llm.top_k import nearest_neighbours
from stockloom.runtime import materialize, new_scratch_path
from stockloom.sources.tables import table_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
EOS_TOKEN_ID = 2
SEQUENCE_LENGTH = 4096
NUM_SHARDS = 24


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id, text, lang, source, n_chars``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def load_word_encoder() -> Encoder:
    """Load the tokenizer used for training sequences."""
    return Encoder.from_file(get_tokenizer_path(WORD_TOKENIZER), EOS_TOKEN_ID)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line windows across the corpus, keeping the first occurrence."""
    deduplicated = remove_repeated_lines(read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_lines",
        total_span_length("removed_lines").alias("n_removed"),
        "text",
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to its text. Null text is treated as empty."""
    model = sentence_pieces.SentencePieceModel.from_file(
        get_tokenizer_path(PIECE_MODEL)
    )
    texts = read_documents(spark, data_dir).selectExpr(
        "doc_id", "coalesce(text, '') AS text"
    )
    encoded = sentence_pieces.encode_with_round_trip_check(texts, model)
    return encoded.selectExpr(
        "doc_id", "bigint(size(ids)) AS n_tokens", "ids", "round_trips"
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document and cluster texts of n characters within an edit distance of sqrt(n) / 4."""
    docs = read_documents(spark, data_dir)
    fingerprints = materialize(
        docs.select("doc_id", fingerprint().alias("fingerprint"))
    )
    return fingerprints.join(edit_classes(fingerprints, docs), "doc_id", "left")


def wavelet_token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token shards, then read back each document's position and checksum."""
    shards = write_token_shards(
        read_documents(spark, data_dir),
        new_scratch_path(spark, "tokens"),
        load_word_encoder(),
    )
    return shards.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 4,096-token sequences and return each piece's position and checksum."""
    pieces = packing.split_into_pieces(
        read_documents(spark, data_dir), load_word_encoder(), SEQUENCE_LENGTH
    )
    packed = packing.assign_sequence_ids(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )
    return packed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and cluster at a cosine similarity threshold of 0.9."""
    return near_duplicate_vectors(
        spark.read.parquet(table_path(data_dir, "embeddings")), threshold=0.9
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the two thirds of the corpus that are not held out."""
    docs = read_documents(spark, data_dir).withColumn(
        "held_out", expr("crc32(string(doc_id)) % 3 <=> 1")
    )
    predictions = identify_languages(
        docs, train_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.85 over three-word shingles."""
    return cluster_near_duplicates(
        read_documents(spark, data_dir), shingle_words=3, threshold=0.85
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans seen in earlier documents. Return word counts and a digest of the remaining words."""
    deduplicated = remove_repeated_passages(
        read_documents(spark, data_dir), min_words=13
    ).fillna("", "text")
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    n_removed = total_span_length("removed_words").alias("n_removed")
    return deduplicated.select(
        "doc_id", "n_words", n_removed, sha2(normalized_text, 256).alias("kept_sha256")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in 24 shards of roughly equal byte size. Adding a shard would move every boundary."""
    docs = read_documents(spark, data_dir).withColumn(
        "text_crc32", expr("crc32(coalesce(text, ''))")
    )
    return assign_shards(docs, NUM_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def collapsed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's periodic runs of at least 12 words and its text with each run collapsed to one period."""
    return collapse_periodic_runs(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "runs", "text"
    )


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation prefix with its conversation count and the characters saved in its subtree."""
    return build_prefix_trie(
        spark.read.parquet(table_path(data_dir, "conversations"))
    ).nodes.drop("node", "parent")


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other vectors by inner product for each id divisible by 20, with components quantized to 1/64."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return nearest_neighbours(
        vectors.filter("vec_id % 20 = 0"), vectors, k=20, scale=64
    )
