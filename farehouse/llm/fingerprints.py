"""Fingerprints of texts and substrings, computed from polynomial prefix hashes.

The prefix array is built in one pass over a text. After that, any substring can be hashed in
constant time, and the longest common extension of two positions is found by binary search.
Positions (0-based) and lengths are in code points. The collision probability is about 1 in 2**64,
but the bases are fixed, so the hashes are not safe against adversarial input. No function in this
module triggers a shuffle.
"""

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from farehouse.llm.arrays import to_code_points, to_struct_array
from farehouse.llm.columns import sanitize_text
from farehouse.llm.workers import make_arrow_udf

# The two largest primes below 2**32, each with a base larger than any code point.
_BASE_BY_MODULUS = {4_294_967_291: 2_654_435_761, 4_294_967_279: 3_266_489_917}

_SLICE_BYTES = 1 << 19

_COMPARISON_TYPE = """struct<fingerprint: string, other_fingerprint: string,
    common_prefix: long, common_suffix: long, likeness: double>"""


def with_fingerprint(
    df: DataFrame,
    text: str = "text",
    start: Column | int = 0,
    length: Column | int | None = None,
    output: str = "fingerprint",
) -> DataFrame:
    """Add a fingerprint (hex-encoded length and hashes) of each text or substring.

    Equal substrings have equal fingerprints regardless of position. Null text is treated as empty,
    and the range is clamped to the text. A null start means 0, and a null length extends to the end.
    """
    fingerprint_udf = make_arrow_udf(
        df.sparkSession, _span_fingerprints, "string", _SLICE_BYTES
    )
    return df.withColumn(
        output,
        fingerprint_udf(
            sanitize_text(text), _to_long_column(start), _to_long_column(length)
        ),
    )


def with_common_extension(
    df: DataFrame,
    text: str,
    start: Column | int,
    other: str,
    other_start: Column | int,
    output: str = "extension",
) -> DataFrame:
    """Add the length, in code points, of two texts' longest common extension from given positions.

    Two substrings of length n are equal if the result is at least n. Null text is treated as empty,
    a null position means 0, and out-of-range positions are clamped to the text.
    """
    extension_udf = make_arrow_udf(
        df.sparkSession, _common_extensions, "long", _SLICE_BYTES
    )
    inputs = (
        sanitize_text(text),
        _to_long_column(start),
        sanitize_text(other),
        _to_long_column(other_start),
    )
    return df.withColumn(output, extension_udf(*inputs))


def with_comparison(
    df: DataFrame, text: str, other: str, output: str = "comparison"
) -> DataFrame:
    """Add a struct comparing two text columns, such as two versions of a page.

    The struct holds both fingerprints, the ``common_prefix`` length, the ``common_suffix`` length
    (excluding the prefix), and ``likeness``, the fraction of the longer text that the two cover.
    ``likeness`` is 1 only for equal texts, including two empty or null texts.
    """
    comparison_udf = make_arrow_udf(
        df.sparkSession, _comparisons, _COMPARISON_TYPE, _SLICE_BYTES
    )
    return df.withColumn(
        output, comparison_udf(sanitize_text(text), sanitize_text(other))
    )


class PrefixHashes:
    """Prefix hash arrays for a batch of texts. Methods take and return one value per text."""

    def __init__(self, texts: pa.Array):
        code_points, offsets = to_code_points(texts.to_pylist())
        self.lengths = np.diff(offsets)
        self._origins = offsets[:-1]
        self._table_size = 1 << max(len(code_points), _SLICE_BYTES).bit_length()
        self._prefixes = {}
        for modulus, base in _BASE_BY_MODULUS.items():
            terms = _modular_powers(base, modulus, self._table_size)[
                : len(code_points)
            ] * (code_points + 1)
            self._prefixes[modulus] = prefix = np.zeros(len(code_points) + 1, np.uint64)
            np.cumsum(terms - terms // modulus * modulus, out=prefix[1:])

    def span(self, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Return both 32-bit hashes of each substring, packed into one 64-bit value."""
        start_offsets = self._origins + start
        hashes = np.zeros(len(start_offsets), np.uint64)
        for modulus, prefix in self._prefixes.items():
            inverse = pow(_BASE_BY_MODULUS[modulus], -1, modulus)
            shifted = (prefix[start_offsets + length] - prefix[start_offsets]) % modulus
            inverse_powers = _modular_powers(inverse, modulus, self._table_size)[
                start_offsets
            ]
            hashes = hashes << 32 | shifted * inverse_powers % modulus
        return hashes

    def fingerprints(self, start: np.ndarray | int, length: np.ndarray) -> pa.Array:
        pairs = zip(length.tolist(), self.span(start, length).tolist())
        return pa.array(
            [f"{size:08x}{hashes:016x}" for size, hashes in pairs], pa.string()
        )

    def within(self, position: pa.Array) -> np.ndarray:
        return np.clip(position.fill_null(0).to_numpy(), 0, self.lengths)


@lru_cache(maxsize=2 * len(_BASE_BY_MODULUS))
def _modular_powers(base: int, modulus: int, size: int) -> np.ndarray:
    powers = np.ones(1, np.uint64)
    while len(powers) < size:
        powers = np.concatenate(
            [powers, powers * pow(base, len(powers), modulus) % modulus]
        )
    return powers


def _find_longest_match(
    matches: Callable[[np.ndarray], np.ndarray], high: np.ndarray
) -> np.ndarray:
    """Find each row's longest matching length, up to ``high``, by vectorized binary search."""
    low = np.zeros_like(high)
    while (low < high).any():
        mid = (low + high + 1) // 2
        is_match = matches(mid)
        low = np.where(is_match, mid, low)
        high = np.where(is_match, high, mid - 1)
    return low


def _span_fingerprints(texts: pa.Array, start: pa.Array, length: pa.Array) -> pa.Array:
    hashes = PrefixHashes(texts)
    clamped_start = hashes.within(start)
    requested_length = length.fill_null(np.iinfo(np.int64).max).to_numpy()
    return hashes.fingerprints(
        clamped_start, np.clip(requested_length, 0, hashes.lengths - clamped_start)
    )


def _common_extensions(
    texts: pa.Array, start: pa.Array, other_texts: pa.Array, other_start: pa.Array
) -> pa.Array:
    left = PrefixHashes(texts)
    right = PrefixHashes(other_texts)
    left_start = left.within(start)
    right_start = right.within(other_start)
    max_length = np.minimum(left.lengths - left_start, right.lengths - right_start)
    return pa.array(
        _find_longest_match(
            lambda n: left.span(left_start, n) == right.span(right_start, n), max_length
        )
    )


def _comparisons(texts: pa.Array, other_texts: pa.Array) -> pa.Array:
    left = PrefixHashes(texts)
    right = PrefixHashes(other_texts)
    min_length, max_length = np.sort([left.lengths, right.lengths], axis=0)
    prefix = _find_longest_match(
        lambda n: left.span(0, n) == right.span(0, n), min_length
    )
    suffix = _find_longest_match(
        lambda n: left.span(left.lengths - n, n) == right.span(right.lengths - n, n),
        min_length - prefix,
    )
    return to_struct_array(
        fingerprint=left.fingerprints(0, left.lengths),
        other_fingerprint=right.fingerprints(0, right.lengths),
        common_prefix=prefix,
        common_suffix=suffix,
        likeness=np.where(
            max_length > 0, (prefix + suffix) / np.maximum(max_length, 1), 1.0
        ),
    )


def _to_long_column(value: Column | int | None) -> Column:
    return lit(value).cast("long")
