"""Synthetic texts and DataFrame helpers for the LLM tests."""

import os
import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "one",
    "  two  spaces\r\n\r\nand\x0bother\x0cgaps ",
    "It's  I'LL we'Re 'tis 1234 3.14 don't!!",
    "no\xa0break \N{EM SPACE} em\x85next \N{IDEOGRAPHIC SPACE} wide \x1c\x1f end",
    "e\N{COMBINING ACUTE ACCENT} \N{COMBINING DIAERESIS}x İstanbul ΟΔΟΣ Straße ﬁn",
    "日本語のテキスト。 😀👍🏽 عربي \x00 nul",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext|><|endoftext|>",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa ........... -------------=====",
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random synthetic words with little repetition."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ne",
        "ru",
        "sha",
        "té",
        "vo",
        "wu",
        "zi",
        "on",
        "er",
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]
    return (
        " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words)).rstrip(".")
        + "."
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return documents(spark, enumerate(texts))


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    return df.toArrow().sort_by("doc_id").to_pylist()


def read_sample_texts(data_dir: str) -> list[str]:
    return (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def encode_with_reference(
    tokenizer: Tokenizer, texts: Iterable[str | None]
) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("EvalPython|InArrow|InPandas", get_physical_plan(df)))


def count_shuffles(df: DataFrame) -> int:
    """Count shuffles in the physical plan, excluding the round-robin repartition of test input."""
    return len(re.findall(r"Exchange (?!RoundRobin)", get_physical_plan(df)))
