"""Log-frequency Bloom filter: approximate counts without storing keys (Talbot and Osborne, 2007).

Each count is quantized to a level on a logarithmic scale, and its key is inserted once for every
level up to that one. A lookup probes successive levels until the first miss, so it never
underestimates the level and overestimates it about 1% of the time. All bits of an entry are stored
in one 64-bit word, so each probe is a single memory access.
"""

import math

import numpy as np

from farehouse.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    positions_in_row,
)

LEVEL_RATIO = 1.5
BITS_PER_ENTRY = 12

_NUM_HASHES = 5


def _compute_level_lower_bounds() -> np.ndarray:
    lower_bounds = [1]
    while lower_bounds[-1] < 2**60:
        lower_bounds.append(math.ceil(lower_bounds[-1] * LEVEL_RATIO))
    return np.array(lower_bounds)


# Minimum counts for levels 1, 2, ..., and estimates (geometric midpoints) for levels 0, 1, ...
_LEVEL_LOWER_BOUNDS = _compute_level_lower_bounds()
_COUNT_BY_LEVEL = np.sqrt(
    np.concatenate([[0], _LEVEL_LOWER_BOUNDS[:-1] * (_LEVEL_LOWER_BOUNDS[1:] - 1.0)])
)


def build_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a filter sized for the given distinct keys and counts, and return its 64-bit words."""
    levels = np.searchsorted(_LEVEL_LOWER_BOUNDS, counts, side="right")
    words = np.zeros(1 + int(levels.sum()) * BITS_PER_ENTRY // 64, np.uint64)
    hashes = _hash_entries(
        keys.repeat(levels), positions_in_row(lengths_to_offsets(levels))
    )
    np.bitwise_or.at(words, _word_index(hashes, len(words)), _bit_mask(hashes))
    return words


def estimate_counts(
    words: np.ndarray, keys: np.ndarray, start: np.ndarray, size: np.ndarray
) -> np.ndarray:
    """Estimate each key's count from the filter at its ``start`` and ``size`` in ``words``."""
    levels = np.zeros(len(keys), np.int64)
    active = np.arange(len(keys))
    while len(active) and levels[active[0]] < len(_COUNT_BY_LEVEL) - 1:
        hashes = _hash_entries(keys[active], levels[active])
        mask = _bit_mask(hashes)
        active = active[
            words[start[active] + _word_index(hashes, size[active])] & mask == mask
        ]
        levels[active] += 1
    return _COUNT_BY_LEVEL[levels]


def _hash_entries(keys: np.ndarray, levels: np.ndarray) -> np.ndarray:
    return mix64(keys.astype(np.uint64) + levels.astype(np.uint64) * GOLDEN_GAMMA)


def _word_index(hashes: np.ndarray, num_words: np.ndarray | int) -> np.ndarray:
    return (hashes >> 32).astype(np.int64) * num_words >> 32


def _bit_mask(hashes: np.ndarray) -> np.ndarray:
    mask = np.zeros_like(hashes)
    for i in range(_NUM_HASHES):
        mask |= np.uint64(1) << (hashes >> 6 * i & 63)
    return mask
