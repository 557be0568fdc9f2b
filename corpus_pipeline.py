"""From raw documents to packed training sequences: clean, de-duplicate, redact, pack.

    spark-submit corpus_pipeline.py TABLES OUTPUT

Each stage takes the Spark session, the previous stage's output, and the source table directory.
Every stage except the last returns a DataFrame of documents.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from farehouse.llm.corpus import read_documents
from farehouse.llm.near_duplicates import drop_near_duplicates
from farehouse.llm.packing import pack_documents
from farehouse.llm.pii.redaction import redact
from farehouse.llm.quality import filter_and_clean
from farehouse.llm.queries import END_ID, TRAINING_TOKENIZER
from farehouse.llm.tokenizing import with_token_counts
from farehouse.session import build_session
from farehouse.storage.scratch import create_scratch_folder


def apply_quality_rules(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Strip boilerplate and noise, and drop documents that lose too much content."""
    return filter_and_clean(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near-duplicates."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII and secrets with placeholders that name the entity type."""
    return redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into training sequences, returning one row per document chunk."""
    return pack_documents(with_token_counts(docs, TRAINING_TOKENIZER, END_ID))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", remove_near_duplicates),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run_pipeline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final result.

    Each result is written to a new subdirectory of ``output_dir``, named after its stage, and read
    back for the next stage. The default is shared scratch space that lasts until the session ends.
    """
    output_dir = output_dir or create_scratch_folder(spark, "corpus")
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        result = stage(spark, docs, data_dir)
        result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="folder to write each stage's result under")
    args = parser.parse_args()
    run_pipeline(build_session("corpus pipeline"), args.tables, args.output)
