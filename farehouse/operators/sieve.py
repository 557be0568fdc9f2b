"""Bloom filtering to find rows that cannot match a large key set, without shuffling the rows.

The filter is stored as a table of 64-bit words. Its size is fixed, so it can always be broadcast.
Adding keys raises the false positive rate but never causes false negatives.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

SIEVE_WORDS = 2**20

_BITS_PER_KEY = 4


class BloomSplit(NamedTuple):
    """Rows split into possible matches (``doubtful``) and definite non-matches (``clear``)."""

    doubtful: DataFrame
    clear: DataFrame


def split_by_bloom_filter(rows: DataFrame, keys: DataFrame) -> BloomSplit:
    """Split rows by whether they may have a null-safe match in ``keys`` on all key columns."""
    key_hash = xxhash64(
        *(col(name).cast(rows.schema[name].dataType) for name in keys.columns)
    )
    word_index = shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % SIEVE_WORDS
    offsets = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("bigint"), offset) for offset in offsets
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom = broadcast(
        keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    may_match = (word_index == col("_word")) & _has_all_bits(col("_bits"), mask)
    return BloomSplit(
        rows.join(bloom, may_match, "left_semi"),
        rows.join(bloom, may_match, "left_anti"),
    )


def _has_all_bits(bits: Column, mask: Column) -> Column:
    return bitwise_not(bits).bitwiseAND(mask) == 0
