"""Store a tokenized corpus as Parquet files that support selective reads.

::

    corpus/tokens/part-00000-....parquet   doc_id, part, offset, n_tokens, ids
    corpus/parts/part-....parquet          part, base, n_tokens: one row per token file

Documents are sorted by ``doc_id`` across the files, in file name order. A document's global offset
is its file's ``base`` plus its own ``offset``, so all files are written in one parallel pass.
Both ``doc_id`` and ``offset`` are sorted, which lets row-group statistics and page indexes prune a
read by document or token position to a few pages. ``parts`` is written last: a corpus
without it is incomplete.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from farehouse.llm.arrays import flatten_list_array
from farehouse.llm.columns import sanitize_text
from farehouse.llm.tokenizing import library_encoder, broadcast_tokenizer
from farehouse.llm.workers import SLICE_BYTES, prepare_workers, slice_columns

_TOKENS_SCHEMA = "doc_id long, part int, offset long, n_tokens long, ids array<int>"
_PARTS_SCHEMA = "part int, base long, n_tokens long"


@dataclass(frozen=True)
class ParquetLayout:
    """Parquet settings for token ids. Row groups are the unit of parallelism, pages of skipping.

    Dictionary encoding bit-packs each id to the width the vocabulary needs. Delta encoding has no
    dictionary page, so single-page reads are cheaper, but natural text takes slightly more space.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    compression: str = "zstd"

    def __post_init__(self):
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"the encoding is dictionary or delta, not {self.encoding!r}"
            )

    def options(self) -> dict[str, str | int | bool]:
        return {
            "compression": self.compression,
            # Version 2 delta-encodes every integer column that has no dictionary.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            # These rows are large, and by default page size is only checked every 100+ rows.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


class TokenFiles:
    """Reader for a corpus written by ``write_token_files``."""

    def __init__(self, spark: SparkSession, path: str):
        self._tokens = spark.read.schema(_TOKENS_SCHEMA).parquet(f"{path}/tokens")
        self._parts = spark.read.schema(_PARTS_SCHEMA).parquet(f"{path}/parts")

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``.

        A filter on ``doc_id`` skips files, row groups and pages. Token pages are only read if
        ``ids`` is selected.
        """
        return self._placed(self._tokens)

    def span(self, start: int, end: int) -> DataFrame:
        """Return ``documents`` restricted to the global token range ``[start, end)``.

        Documents that cross either boundary are trimmed to the range.
        """
        overlapping_parts = self._parts.where(
            (col("base") < end) & (col("base") + col("n_tokens") > start)
        )
        part_and_base = struct("part", "base")
        first, last = overlapping_parts.agg(
            F.min(part_and_base), F.max(part_and_base)
        ).first()
        if first is None or start >= end:
            return self.documents().limit(0)
        part, offset = col("part"), col("offset")
        leading = self._tokens.where(
            (part == first.part) & (offset <= max(start - first.base, 0))
        )
        (first_offset,) = leading.agg(F.max(offset)).first()
        overlapping_docs = self._tokens.where(
            ((part > first.part) | ((part == first.part) & (offset >= first_offset)))
            & ((part < last.part) | ((part == last.part) & (offset < end - last.base)))
        )
        begin = greatest("start", lit(start))
        length = least(col("start") + col("n_tokens"), lit(end)) - begin
        ids = F.slice("ids", (begin - col("start") + 1).cast("int"), length.cast("int"))
        return self._placed(overlapping_docs).select(
            "doc_id", begin.alias("start"), length.alias("n_tokens"), ids.alias("ids")
        )

    def _placed(self, tokens: DataFrame) -> DataFrame:
        return tokens.join(self._parts.select("part", "base"), "part").select(
            "doc_id", (col("base") + col("offset")).alias("start"), "n_tokens", "ids"
        )


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    layout: ParquetLayout = ParquetLayout(),
    files: int | None = None,
) -> TokenFiles:
    """Tokenize each ``text``, append ``end_id`` and write the token ids to a new directory.

    The texts, which are smaller than their ids, are range-partitioned by ``doc_id`` into ``files``
    partitions in one shuffle; by default Spark picks the count. A null text encodes to just
    ``end_id``. Null doc ids sort last, and duplicates are all kept, ordered by text hash. Other
    columns are dropped. Empty input produces an empty corpus.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    tokenizer_bc = broadcast_tokenizer(spark, tokenizer_path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        tokens_written = 0
        for batch in batches:
            for doc_ids, texts in slice_columns(SLICE_BYTES, *batch.columns):
                ids = library_encoder(tokenizer_bc.value).encode(texts, end_id)
                offsets = tokens_written + flatten_list_array(ids)[1]
                tokens_written = offsets[-1]
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "part": np.full(len(ids), partition_id, np.int32),
                        "offset": offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": ids,
                    }
                )

    sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
    (
        docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))
        .repartitionByRange(*([files] if files else []), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(encode_partition, _TOKENS_SCHEMA)
        .write.options(**layout.options())
        .parquet(f"{path}/tokens")
    )
    tokens = spark.read.schema(_TOKENS_SCHEMA).parquet(f"{path}/tokens")
    parts = tokens.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    base_offset = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
    parts.select("part", base_offset.alias("base"), "n_tokens").write.parquet(
        f"{path}/parts"
    )
    return TokenFiles(spark, path)
