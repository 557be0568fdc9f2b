"""N-gram counts for a corpus, stored in a sharded log-frequency Bloom filter.

A text is tokenized into words with A-Z lowercased, followed by an end token that also serves as the
start token. Each n-gram is keyed by a 62-bit hash. Shards are range-partitioned by key, and their
number grows with the corpus, so every n-gram is counted and each shard fits in one task. Each shard
stores exact unigram counts alongside its filter.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from farehouse.llm.arrays import (
    GOLDEN_GAMMA,
    lookup_sorted,
    mix64,
    lengths_to_offsets,
    positions_in_row,
    hash_words,
)
from farehouse.llm.bloom import build_filter, estimate_counts
from farehouse.llm.columns import sanitize_text
from farehouse.llm.key_counts import (
    PACKED_COUNTS_SCHEMA,
    pack_counts,
    shard_width,
    sum_counts,
)
from farehouse.llm.workers import BATCH_BYTES, prepare_workers, slice_columns
from farehouse.storage.scratch import materialize

TEXT_BYTES_PER_SHARD = 2 << 20

# Sentinel key for an n-gram that would begin before the start of its text. It is never counted.
NO_KEY = -1

_END_TOKEN_HASH = 0
_SHARD_SCHEMA = (
    "shard long, bits binary, token_keys binary, token_counts binary, n_tokens long"
)
_ARRAY_COLUMNS = ("bits", "token_keys", "token_counts")
_SHARD_OVERHEAD_BYTES = 256


@dataclass(frozen=True)
class NgramCounts:
    """Counts of n-grams up to ``order``, materialized as ``shards`` spanning ``shard_width`` keys each."""

    shards: DataFrame
    order: int
    shard_width: int
    text_bytes: int
    n_tokens: int
    n_distinct_tokens: int
    size_bytes: int

    def load(self) -> "LoadedShards":
        """Collect all shards to the driver, one partition at a time. Check ``size_bytes`` first."""
        sizes = self.shards.select(
            "shard", F.length("bits"), F.length("token_keys")
        ).collect()
        return LoadedShards(
            self.shard_width,
            sizes,
            self.shards.select("shard", *_ARRAY_COLUMNS).toLocalIterator(),
        )


class LoadedShards:
    """In-memory shards, concatenated so that one lookup can cover keys from all of them.

    ``sizes`` holds (shard id, filter bytes, token key bytes) tuples, and ``shards`` holds
    (shard id, filter bits, token keys, token counts) tuples.
    """

    def __init__(self, width: int, sizes: Sequence[tuple], shards: Iterable[tuple]):
        self._width = width
        self._numbers, filter_bytes, key_bytes = (
            np.array(sorted(sizes), np.int64).reshape(-1, 3).T
        )
        self._bit_offsets = lengths_to_offsets(filter_bytes // 8)
        key_offsets = lengths_to_offsets(key_bytes // 8)
        self._bits = np.empty(self._bit_offsets[-1], np.uint64)
        self._token_keys = np.empty(key_offsets[-1], np.int64)
        self._token_counts = np.empty(key_offsets[-1], np.int64)
        for shard_id, bits, token_keys, token_counts in shards:
            index = self._numbers.searchsorted(shard_id)
            self._bits[slice(*self._bit_offsets[index : index + 2])] = np.frombuffer(
                bits, np.uint64
            )
            key_slice = slice(*key_offsets[index : index + 2])
            self._token_keys[key_slice] = np.frombuffer(token_keys, np.int64)
            self._token_counts[key_slice] = np.frombuffer(token_counts, np.int64)

    @classmethod
    def of(cls, width: int, shards: pa.Table) -> "LoadedShards":
        rows = list(
            zip(*shards.select(["shard", *_ARRAY_COLUMNS]).to_pydict().values())
        )
        return cls(
            width,
            [(shard_id, len(bits), len(keys)) for shard_id, bits, keys, _ in rows],
            rows,
        )

    def estimated(self, keys: np.ndarray) -> np.ndarray:
        """Estimate quantized counts for n-grams of any order by repeatedly probing the filter."""
        shard_index = lookup_sorted(
            self._numbers, np.arange(len(self._numbers)), keys // self._width, -1
        )
        is_loaded = shard_index >= 0
        start = self._bit_offsets[shard_index[is_loaded]]
        end = self._bit_offsets[shard_index[is_loaded] + 1]
        counts = np.zeros(len(keys))
        counts[is_loaded] = estimate_counts(
            self._bits, keys[is_loaded], start, end - start
        )
        return counts

    def exact(self, keys: np.ndarray) -> np.ndarray:
        """Return exact unigram counts."""
        return lookup_sorted(self._token_keys, self._token_counts, keys, 0)


def compute_ngram_keys(
    texts: pa.Array, order: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the keys of the n-grams ending at each token (n = 1 to ``order``) and token offsets."""
    words, offsets = hash_words(pc.ascii_lower(texts))
    tokens = np.insert(words, offsets[1:], _END_TOKEN_HASH)
    offsets = offsets + np.arange(len(offsets))
    positions = positions_in_row(offsets)
    keys, hashes = [], np.zeros_like(tokens)
    for context_length in range(order):
        hashes = mix64(np.roll(hashes, 1) * GOLDEN_GAMMA + tokens)
        keys.append(
            np.where(
                context_length <= positions + 1, (hashes >> 2).view(np.int64), NO_KEY
            )
        )
    return keys, offsets


def count_text_bytes(docs: DataFrame, text: str) -> int:
    return docs.agg(F.sum(octet_length(sanitize_text(text)) + 1)).first()[0] or 0


def count_ngrams(docs: DataFrame, order: int = 2, text: str = "text") -> NgramCounts:
    """Count every n-gram of up to ``order`` tokens in every text.

    Null text counts as a single end token, duplicate rows are each counted, and empty input
    produces counts with an empty vocabulary.
    """
    if order < 1:
        raise ValueError(f"the order is at least 1, not {order}")
    prepare_workers(docs.sparkSession)
    text_bytes = count_text_bytes(docs, text)
    width = shard_width(order * text_bytes / TEXT_BYTES_PER_SHARD)

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (texts,) in slice_columns(BATCH_BYTES, batch[0]):
                for length, keys in enumerate(compute_ngram_keys(texts, order)[0], 1):
                    packed = pack_counts(keys[keys != NO_KEY], width)
                    yield packed.append_column("length", pa.repeat(length, len(packed)))

    partial_counts = docs.select(sanitize_text(text).alias("text")).mapInArrow(
        count_batches, f"{PACKED_COUNTS_SCHEMA}, length long"
    )
    shards = materialize(
        partial_counts.groupBy("shard").applyInArrow(_build_shard, _SHARD_SCHEMA),
        "ngrams",
    )
    shard_bytes = sum(map(F.length, _ARRAY_COLUMNS)) + _SHARD_OVERHEAD_BYTES
    totals = shards.agg(
        F.sum("n_tokens"), F.sum(F.length("token_keys")), F.sum(shard_bytes)
    ).first()
    n_tokens, key_bytes, size_bytes = (total or 0 for total in totals)
    return NgramCounts(
        shards, order, width, text_bytes, n_tokens, key_bytes // 8, size_bytes
    )


def _build_shard(partial_counts: pa.Table) -> pa.Table:
    token_keys, token_counts = sum_counts(
        partial_counts.filter(pc.equal(partial_counts["length"], 1))
    )
    return pa.table(
        {
            "shard": partial_counts["shard"][:1],
            "bits": [build_filter(*sum_counts(partial_counts)).tobytes()],
            "token_keys": [token_keys.tobytes()],
            "token_counts": [token_counts.tobytes()],
            "n_tokens": [token_counts.sum()],
        }
    )
