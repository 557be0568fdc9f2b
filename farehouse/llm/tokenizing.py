"""Tokenize text using a tokenizer file, with a cost that scales with the number of distinct words.

Texts are split into chunks at word boundaries that no token can cross. Each worker encodes a chunk
only on a cache miss, and assembles each text's token ids from a size-bounded cache.
"""

import itertools
import os
import string
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from tokenizers import Tokenizer

from farehouse.llm.arrays import (
    flatten_list_array,
    lengths_to_offsets,
    pack_binary,
    to_list_array,
    unpack_binary,
)
from farehouse.llm.columns import sanitize_text
from farehouse.llm.workers import make_arrow_udf

CACHE_BYTES = 48 << 20

_CHUNK_BATCH_SIZE = 10_000

# One character from each class that pre-tokenizer patterns distinguish.
_PROBE_CHARACTERS = "sZé7.' \n\xa0"

ChunkEncoder = Callable[[list[str]], pa.ListArray]


def broadcast_tokenizer(spark: SparkSession, tokenizer_path: str) -> Broadcast:
    """Broadcast a tokenizer file. Relative paths resolve against ``TOKENIZER_DIR``, if set.

    Its size depends only on the vocabulary, and the file only needs to exist on the driver.
    """
    path = Path(os.environ.get("TOKENIZER_DIR", ""), tokenizer_path)
    return spark.sparkContext.broadcast(path.read_text(encoding="utf-8"))


def with_token_ids(
    docs: DataFrame, tokenizer_path: str, end_id: int | None = None, text: str = "text"
) -> DataFrame:
    """Add ``ids``: the token ids from the tokenizers library, followed by ``end_id`` if given.

    No other special tokens, truncation or padding are applied. Null text is treated as empty.
    """
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def encode(texts: pa.Array) -> pa.Array:
        return library_encoder(tokenizer_bc.value).encode(texts, end_id)

    encode_udf = make_arrow_udf(docs.sparkSession, encode, "array<int>")
    return docs.withColumn("ids", encode_udf(sanitize_text(text)))


def with_token_counts(
    docs: DataFrame, tokenizer_path: str, end_id: int | None = None, text: str = "text"
) -> DataFrame:
    """Add ``n_tokens``: the number of ids from ``with_token_ids``, without sending them to Spark."""
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def count_tokens(texts: pa.Array) -> pa.Array:
        return (
            library_encoder(tokenizer_bc.value)
            .encode(texts, end_id)
            .value_lengths()
            .cast(pa.int64())
        )

    return docs.withColumn(
        "n_tokens",
        make_arrow_udf(docs.sparkSession, count_tokens, "long")(sanitize_text(text)),
    )


def token_ids_to_bytes(spark: SparkSession, ids: str) -> Column:
    """Serialize a column of token id arrays as little-endian uint32 bytes, for checksums."""
    return make_arrow_udf(spark, _pack_little_endian, "binary")(ids)


def _pack_little_endian(id_lists: pa.Array) -> pa.Array:
    ids, offsets = flatten_list_array(id_lists)
    return pack_binary(ids.to_numpy().astype("<u4"), offsets)


class CachingEncoder:
    """Encodes batches of texts chunk by chunk, calling ``encode_chunks`` only for cache misses.

    If the tokenizer's words can span chunk boundaries, each text is treated as a single chunk.
    """

    def __init__(self, tokenizer: Tokenizer, encode_chunks: ChunkEncoder):
        self._encode_chunks = encode_chunks
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))
        self._idle_batches = np.zeros(0, np.int32)
        added_tokens = list(tokenizer.get_added_tokens_decoder().values())
        added_token_chars = set("".join(token.content for token in added_tokens))
        self._spaces = _build_byte_mask(set(string.whitespace) - added_token_chars)
        self._marks = _build_byte_mask(set(string.punctuation) - added_token_chars)
        self._letters = _build_byte_mask(set(string.ascii_letters))
        needs_context = any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        if needs_context or not self._cuts_keep_words(tokenizer):
            self._spaces = self._marks = _build_byte_mask(set())

    def encode(self, texts: pa.Array, end_id: int | None = None) -> pa.ListArray:
        chunks, chunk_offsets = self._cut(texts)
        ids, id_offsets = flatten_list_array(self._ids_of(chunks))
        offsets = id_offsets[chunk_offsets]
        if end_id is None:
            return to_list_array(ids, offsets)
        terminated_ids = np.insert(ids.to_numpy(), offsets[1:], end_id)
        return to_list_array(terminated_ids, offsets + np.arange(len(offsets)))

    def _ids_of(self, chunks: pa.Array) -> pa.ListArray:
        dict_encoded = chunks.dictionary_encode()
        # Probe the batch's few distinct chunks with the cache to avoid a cache-sized hash table.
        batch_idx = (
            pc.index_in(self._known, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_idx = np.full(len(dict_encoded.dictionary), -1, np.int32)
        cache_idx[batch_idx[batch_idx >= 0]] = np.flatnonzero(batch_idx >= 0)
        misses = dict_encoded.dictionary.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._known) + np.arange(len(misses))
        new_ids = [
            self._encode_chunks(
                misses[start : start + _CHUNK_BATCH_SIZE].to_numpy(False).tolist()
            )
            for start in range(0, len(misses), _CHUNK_BATCH_SIZE)
        ]
        self._known = pa.concat_arrays([self._known, misses])
        self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        self._idle_batches = np.pad(self._idle_batches + 1, (0, len(misses)))
        self._idle_batches[cache_idx] = 0
        ids = self._known_ids.take(cache_idx[dict_encoded.indices.to_numpy()])
        while self._known.nbytes + self._known_ids.nbytes > CACHE_BYTES:
            self._forget_longest_idle()
        return ids

    def _forget_longest_idle(self) -> None:
        keep_idx = np.argsort(self._idle_batches, kind="stable")[
            : len(self._known) * 3 // 4
        ]
        self._known, self._known_ids = self._known.take(keep_idx), self._known_ids.take(
            keep_idx
        )
        self._idle_batches = self._idle_batches[keep_idx]

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split before each run of whitespace, and before punctuation that follows a letter."""
        data, offsets = unpack_binary(texts, np.uint8)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[offsets] = True
        punct_idx = np.flatnonzero(self._marks[data])
        space_idx = np.flatnonzero(self._spaces[data])
        is_split[punct_idx[self._letters[data[punct_idx - 1]]]] = True
        prev1, prev2, prev3 = (
            data.take(space_idx - lag, mode="clip") for lag in (1, 2, 3)
        )
        # Non-ASCII whitespace in UTF-8 is two bytes starting with C2, or three starting with E1-E3.
        after_space = (
            (prev1 <= 0x20) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
        )
        is_split[space_idx[~after_space]] = True
        splits = np.flatnonzero(is_split)
        buffers = pa.py_buffer(splits), pa.py_buffer(data)
        return pa.LargeStringArray.from_buffers(
            len(splits) - 1, *buffers
        ), splits.searchsorted(offsets)

    def _cuts_keep_words(self, tokenizer: Tokenizer) -> bool:
        probe = "".join(map("".join, itertools.product(_PROBE_CHARACTERS, repeat=3)))
        pre_tokenize = make_pre_tokenizer(tokenizer)
        chunks = self._cut(pa.array([probe]))[0].to_pylist()
        return [
            word for chunk in chunks for word in pre_tokenize(chunk)
        ] == pre_tokenize(probe)


def make_pre_tokenizer(tokenizer: Tokenizer) -> Callable[[str], list[str]]:
    """Return a function that normalizes a text and splits it into words as the tokenizer does."""
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer

    def pre_tokenize(text: str) -> list[str]:
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        if pre_tokenizer is None:
            return [text]
        return [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]

    return pre_tokenize


@lru_cache(maxsize=1)
def library_encoder(tokenizer_json: str) -> CachingEncoder:
    """Return this worker's encoder, which delegates cache misses to the tokenizers library."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_chunks(chunks: list[str]) -> pa.ListArray:
        encoded = [
            enc.ids
            for enc in tokenizer.encode_batch_fast(chunks, add_special_tokens=False)
        ]
        ids = np.fromiter(itertools.chain.from_iterable(encoded), np.int32)
        return to_list_array(
            ids, lengths_to_offsets([len(chunk_ids) for chunk_ids in encoded])
        )

    return CachingEncoder(tokenizer, encode_chunks)


def _build_byte_mask(characters: set[str]) -> np.ndarray:
    return np.array([chr(byte) in characters for byte in range(256)])
