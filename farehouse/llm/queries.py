"""Predefined queries that apply a text operator to a whole table and summarize the result per row.

Each takes a Spark session and a directory of input tables. Tokenizer files are loaded from
``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from farehouse.llm import bpe
from farehouse.llm.columns import sanitize_text
from farehouse.llm.corpus import read_documents
from farehouse.llm.language_model import score_documents
from farehouse.llm.near_duplicates import find_near_duplicate_clusters
from farehouse.llm.ngram_counts import count_ngrams
from farehouse.llm.packing import pack_documents
from farehouse.llm.pii.kinds import ENTITY_TYPES
from farehouse.llm.pii.redaction import find_personal_data
from farehouse.llm.quality import assess_quality
from farehouse.llm.sharding import assign_shards, shard_for_key
from farehouse.llm.token_files import write_token_files
from farehouse.llm.tokenizing import token_ids_to_bytes, with_token_counts
from farehouse.storage.scratch import create_scratch_folder

WORD_TOKENIZER = "word_bpe_49k.json"
TRAINING_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
NUM_SHARDS = 16


def bpe_round_trip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 hashes of its token IDs and decoded text."""
    encoded_df = bpe.encode(_read_texts(spark, input_dir), WORD_TOKENIZER).drop("text")
    token_bytes = token_ids_to_bytes(spark, "ids")
    return bpe.decode(encoded_df, WORD_TOKENIZER).select(
        "doc_id",
        (length(token_bytes) / 4).cast("long").alias("n_tokens"),
        sha2(token_bytes, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_contents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    path = create_scratch_folder(spark, "token-files")
    token_files = write_token_files(
        _read_texts(spark, input_dir), path, TRAINING_TOKENIZER, END_ID
    )
    return token_files.documents().select(
        "doc_id",
        "start",
        "n_tokens",
        crc32(token_ids_to_bytes(spark, "ids")).alias("ids_crc32"),
    )


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score all documents with an n-gram model trained on 80% of them. The rest are ``held_out``."""
    fold = crc32(col("doc_id").cast("string")) % 5
    docs = _read_texts(spark, input_dir).withColumn("held_out", fold.eqNullSafe(1))
    return score_documents(docs, count_ngrams(docs.where(~col("held_out")))).drop(
        "text"
    )


def near_duplicate_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates."""
    return find_near_duplicate_clusters(read_documents(spark, input_dir))


def document_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot, and its shard after adding one more."""
    text = sanitize_text("text")
    metadata_df = read_documents(spark, input_dir).select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded_df = assign_shards(metadata_df, NUM_SHARDS)
    return sharded_df.withColumn("grown_shard", shard_for_key("doc_id", NUM_SHARDS + 1))


def document_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed line counts and pass/fail flag."""
    return assess_quality(_read_texts(spark, input_dir)).drop("text", "cleaned_text")


def personal_data_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return counts and a hash of each document's strict PII matches, plus all detected spans."""

    def count_spans(entity_name: str) -> Column:
        entity_spans = F.filter(
            "certain_spans", lambda span: span["kind"] == entity_name
        )
        return size(entity_spans).cast("long").alias(f"n_{entity_name}")

    def serialize_spans(spans_col: str) -> Column:
        fields = "kind", "start", "end"
        span_strings = transform(
            spans_col, lambda span: concat_ws(":", *(span[name] for name in fields))
        )
        return array_join(span_strings, ",")

    return find_personal_data(_read_texts(spark, input_dir)).select(
        "doc_id",
        *(count_spans(entity.name) for entity in ENTITY_TYPES if entity.certain),
        sha2(serialize_spans("certain_spans"), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def packed_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the training sequence and offset of every chunk of each tokenized document."""
    return pack_documents(
        with_token_counts(_read_texts(spark, input_dir), TRAINING_TOKENIZER, END_ID)
    )


def _read_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_documents(spark, input_dir).select("doc_id", "text")
