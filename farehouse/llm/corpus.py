"""Readers for the text corpus tables in a source data directory."""

from pyspark.sql import DataFrame, SparkSession


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per conversation turn: ``conv_id``, ``turn``, ``role`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/conversations.parquet")
