"""Speculative byte-pair encoding (BPE) with verification, and the corresponding decoder.

A token sequence is the BPE encoding of a word if and only if each token is the encoding of its own
text and no merge would cross the boundary between adjacent tokens (Berglund and van der Merwe,
2023). Greedy longest match therefore proposes tokens for a whole batch of words, all adjacent pairs
are verified at once, and only words with an invalid pair fall back to sequential merging. Neither
encoding nor decoding requires a shuffle.
"""

import heapq
import json
import re
from collections.abc import Mapping, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from farehouse.llm.arrays import (
    to_code_points,
    flatten_list_array,
    lengths_to_offsets,
    parent_indices,
    to_list_array,
)
from farehouse.llm.columns import sanitize_text
from farehouse.llm.tokenizing import (
    CachingEncoder,
    broadcast_tokenizer,
    make_pre_tokenizer,
)
from farehouse.llm.workers import make_arrow_udf

_NO_MERGE_RANK = np.iinfo(np.int32).max

# Added tokens are encoded as single-symbol words, using code points outside the byte alphabet.
_ADDED_TOKEN_SYMBOL_OFFSET = 0x10000

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode(
    docs: DataFrame, tokenizer: str, text_col: str = "text", output_col: str = "ids"
) -> DataFrame:
    """Add a column of token ids using a byte-level BPE file from the ``tokenizers`` library.

    The ids match the library's output without special-token insertion, truncation or padding. The
    library handles normalization and pre-tokenization, but not merging. Null or empty text yields
    an empty array.
    """
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer)
    _validate_tokenizer_config(json.loads(tokenizer_bc.value))

    def encode_batch(texts: pa.Array) -> pa.Array:
        return _load_codec(tokenizer_bc.value).encode(texts)

    encode_udf = make_arrow_udf(docs.sparkSession, encode_batch, "array<int>")
    return docs.withColumn(output_col, encode_udf(sanitize_text(text_col)))


def decode(
    df: DataFrame, tokenizer: str, ids_col: str = "ids", output_col: str = "decoded"
) -> DataFrame:
    """Add a column of decoded text, including special tokens, matching the ``tokenizers`` library.

    If the tokenizer file has no decoder, tokens are joined with spaces. Null lists are treated as
    empty, and null or unknown ids are skipped.
    """
    tokenizer_bc = broadcast_tokenizer(df.sparkSession, tokenizer)
    _validate_tokenizer_config(json.loads(tokenizer_bc.value))

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return _load_codec(tokenizer_bc.value).decode(id_lists)

    decode_udf = make_arrow_udf(df.sparkSession, decode_batch, "string")
    return df.withColumn(output_col, decode_udf(ids_col))


class _PairTable:
    """A lookup table keyed by integer pairs, with vectorized access."""

    def __init__(self, values: Mapping[tuple[int, int], int], default: int):
        self._pairs = pd.Index(
            [left << 32 | right for left, right in values], dtype=np.int64
        )
        self._values = np.array([*values.values(), default])

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._values[self._pairs.get_indexer(left << 32 | right)]


class SpeculativeMerger:
    """Merges words, given as sequences of base symbol ids, into BPE tokens.

    ``merges`` lists the ``(left, right, merged)`` ids of each merge, highest priority first.
    """

    def __init__(self, alphabet: Sequence[int], merges: Sequence[tuple[int, int, int]]):
        self._rank_of = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._result_of = [merged for _, _, merged in merges]
        self._ranks = _PairTable(self._rank_of, _NO_MERGE_RANK)
        vocab_size = max([*alphabet, *self._result_of]) + 1
        self._made_at, self._head, self._tail = np.full((3, vocab_size), -1)

        # Only tokens with a unique, known merge history can be verified, so only propose those.
        merge_counts = np.bincount(self._result_of, minlength=vocab_size)
        token_symbols = {symbol: [symbol] for symbol in alphabet}
        for rank, (left, right, merged) in enumerate(merges):
            if (
                merge_counts[merged] == 1
                and left in token_symbols
                and right in token_symbols
            ):
                symbols = token_symbols[left] + token_symbols[right]
                if self.merge_exactly(symbols) == [merged]:
                    token_symbols[merged] = symbols
                    self._made_at[merged] = rank
                    self._head[merged], self._tail[merged] = left, right
        self._trie, self._token_at = _build_trie(token_symbols)

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-word offsets for a batch of words."""
        tokens, word_ids = self.propose(symbols, offsets)
        pairs = np.flatnonzero(word_ids[:-1] == word_ids[1:])
        failed = np.unique(
            word_ids[pairs[~self.compatible(tokens[pairs], tokens[pairs + 1])]]
        )
        corrected = [
            self.merge_exactly(symbols[start:end].tolist())
            for start, end in zip(
                offsets[failed].tolist(), offsets[failed + 1].tolist()
            )
        ]
        valid = ~np.isin(word_ids, failed)
        tokens = np.append(
            tokens[valid], np.array([t for word in corrected for t in word], int)
        )
        word_ids = np.append(
            word_ids[valid], failed.repeat([len(word) for word in corrected])
        )
        counts = np.bincount(word_ids, minlength=len(offsets) - 1)
        return tokens[np.argsort(word_ids, kind="stable")], lengths_to_offsets(counts)

    def propose(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the greedy longest-match tokens and the word index of each token."""
        word_ids = parent_indices(offsets)
        word_end = offsets[word_ids + 1]
        longest_match = symbols.copy()
        next_pos = np.arange(len(symbols) + 1)
        start = pos = np.arange(len(symbols))
        node = np.zeros_like(start)
        while len(start):
            node = self._trie.get(node, symbols[pos])
            pos = pos + 1
            token = self._token_at[node]
            found = token >= 0
            longest_match[start[found]], next_pos[start[found]] = (
                token[found],
                pos[found],
            )
            active = (node >= 0) & (pos < word_end[start])
            start = start[active]
            pos = pos[active]
            node = node[active]

        # Pointer jumping traverses even a very long word in O(log n) steps.
        is_boundary = np.zeros(len(next_pos), bool)
        is_boundary[offsets] = True
        while not is_boundary[reached := next_pos[is_boundary]].all():
            is_boundary[reached] = True
            next_pos = next_pos[next_pos]
        return longest_match[is_boundary[:-1]], word_ids[is_boundary[:-1]]

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether the text of each adjacent token pair encodes to exactly that pair.

        Undoing their merges in reverse order yields every pair that was adjacent at the boundary
        and the ranks at which its two sides were consumed. Rank ties go to the leftmost merge.
        """
        is_compatible = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        left_consumed_at = right_consumed_at = np.full(len(left), _NO_MERGE_RANK)
        while len(pair_idx):
            rank = self._ranks.get(left, right)
            crosses_boundary = (rank < left_consumed_at) & (rank <= right_consumed_at)
            is_compatible[pair_idx[crosses_boundary]] = False
            left_created_at = self._made_at[left]
            right_created_at = self._made_at[right]
            active = ~crosses_boundary & (
                np.maximum(left_created_at, right_created_at) >= 0
            )
            pair_idx, left, left_consumed_at, right, right_consumed_at = np.where(
                left_created_at > right_created_at,
                [pair_idx, self._tail[left], left_created_at, right, right_consumed_at],
                [pair_idx, left, left_consumed_at, self._head[right], right_created_at],
            )[:, active]
        return is_compatible

    def merge_exactly(self, symbols: list[int]) -> list[int]:
        """Repeatedly apply the highest-priority merge, leftmost first, until none applies."""
        get_rank = self._rank_of.get
        tokens = [*symbols, None]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 2))
        ranks = enumerate(map(get_rank, zip(symbols, symbols[1:])))
        heap = sorted((rank, pos) for pos, rank in ranks if rank is not None)
        while heap:
            rank, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if get_rank((tokens[pos], tokens[right_pos])) != rank:
                continue
            tokens[pos], tokens[right_pos] = self._result_of[rank], None
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for first, second in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if (rank := get_rank((tokens[first], tokens[second]))) is not None:
                    heapq.heappush(heap, (rank, first))
        return [token for token in tokens if token is not None]


def _build_trie(
    token_symbols: Mapping[int, list[int]],
) -> tuple[_PairTable, np.ndarray]:
    """Return the ``(node, symbol)`` transition table and each node's token, with -1 for missing."""
    edges: dict[tuple[int, int], int] = {}
    terminal_nodes = []
    for symbols in token_symbols.values():
        node = 0
        for symbol in symbols:
            node = edges.setdefault((node, symbol), len(edges) + 1)
        terminal_nodes.append(node)
    token_by_node = np.full(len(edges) + 2, -1)
    token_by_node[terminal_nodes] = list(token_symbols)
    return _PairTable(edges, -1), token_by_node


class _Codec:
    """Encoder and decoder backed by lookup tables built from a tokenizer file."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        model = config["model"]
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        added = {token["content"]: token["id"] for token in config["added_tokens"]}
        self._split = make_pre_tokenizer(tokenizer)
        self._added_letter = {
            text: chr(_ADDED_TOKEN_SYMBOL_OFFSET + n) for n, text in enumerate(added)
        }
        added_pattern = "|".join(map(re.escape, sorted(added, key=len, reverse=True)))
        self._added = re.compile(f"({added_pattern or '(?!)'})")

        # Token id of each symbol within a word (row 0) and at the end of a word (row 1).
        self._letter_ids = np.full((2, _ADDED_TOKEN_SYMBOL_OFFSET + len(added)), -1)
        symbol_to_byte = _build_byte_alphabet()
        for symbol in symbol_to_byte:
            self._letter_ids[:, ord(symbol)] = (
                vocabulary[symbol],
                vocabulary[symbol + suffix],
            )
        self._letter_ids[:, _ADDED_TOKEN_SYMBOL_OFFSET:] = list(added.values())
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merger = SpeculativeMerger(
            np.unique(self._letter_ids[self._letter_ids >= 0]).tolist(),
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs],
        )
        self.encode = CachingEncoder(tokenizer, self._encode_chunks).encode

        pieces = {}
        for text, token_id in (vocabulary | added).items():
            is_bytes = config["decoder"] and symbol_to_byte.keys() >= set(text)
            pieces[token_id] = (
                bytes(map(symbol_to_byte.get, text)) if is_bytes else text.encode()
            )
        self._pieces = pa.array(map(pieces.get, range(max(pieces) + 2)), pa.binary())
        self._separator = b"" if config["decoder"] else b" "

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = flatten_list_array(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        unknown_id = len(self._pieces) - 1
        pieces = self._pieces.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        if pieces.null_count:
            offsets = lengths_to_offsets(pieces.is_valid().to_numpy(False))[offsets]
        joined = pc.binary_join(
            to_list_array(pieces.drop_null(), offsets), self._separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_chunks(self, chunks: list[str]) -> pa.ListArray:
        words = [self._words(chunk) for chunk in chunks]
        code_points, offsets = to_code_points(
            [word for chunk_words in words for word in chunk_words]
        )
        is_last = np.zeros(len(code_points), np.intp)
        is_last[offsets[1:] - 1] = 1
        tokens, token_offsets = self._merger.merge(
            self._letter_ids[is_last, code_points], offsets
        )
        return to_list_array(
            tokens.astype(np.int32),
            token_offsets[lengths_to_offsets(list(map(len, words)))],
        )

    def _words(self, chunk: str) -> list[str]:
        words = []
        for i, part in enumerate(self._added.split(chunk)):
            words += [self._added_letter[part]] if i % 2 else self._split(part)
        return words


@lru_cache(maxsize=1)
def _load_codec(tokenizer_json: str) -> _Codec:
    return _Codec(tokenizer_json)


def _build_byte_alphabet() -> dict[str, int]:
    """Map symbols to bytes. Visible bytes represent themselves; the rest start at U+0100."""
    visible = [byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + n): b for n, b in enumerate(remapped)
    }


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    steps = [
        step.get("type") for step in pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    ]
    errors = [option for option in _UNSUPPORTED_OPTIONS if model.get(option)]
    for token in config["added_tokens"]:
        errors += [
            f"{option} tokens" for option in _UNSUPPORTED_TOKEN_OPTIONS if token[option]
        ]
    if model.get("type") != "BPE" or "ByteLevel" not in steps:
        errors.append("a model other than byte-level BPE")
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        errors.append(f"the decoder {config['decoder']['type']}")
    if errors:
        raise ValueError(
            f"the tokenizer uses what is not supported: {', '.join(errors)}"
        )
