"""Bags (multisets) of word shingles and their BagMinHash signatures (Ertl, 2018).

A shingle's weight is its count. Each unit of weight is a level that generates points from a Poisson
process seeded by the shingle. Every point is assigned to a random slot, and the signature stores
the minimum arrival time per slot. The probability that two signatures match in a slot therefore
equals the weighted Jaccard similarity of their bags.

Levels are not enumerated individually. A range of levels is modeled as one process with their
combined rate, and is bisected only when a point arrives early enough to affect the signature. The
cost per shingle is therefore logarithmic in its count.
"""

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from farehouse.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    parent_indices,
    positions_in_row,
    hash_words,
)

# The low bits of a random draw select the slot; the remaining bits set the inter-arrival time.
_SLOT_BITS = 20


class Bags(NamedTuple):
    """A batch of bags, stored as distinct elements, their weights and per-bag offsets."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(lengths_to_offsets(self.weights)[self.offsets])

    def occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Expand bags into sets by numbering repeated elements, preserving intersection sizes."""
        offsets = lengths_to_offsets(self.weights)
        numbered = self.elements.repeat(self.weights) + positions_in_row(
            offsets
        ).astype(np.uint64)
        return numbered.view(np.int64), offsets[self.offsets]


class _Processes(NamedTuple):
    """Poisson processes over an element's levels in ``(low, high]``, each with its next point."""

    element: np.ndarray
    low: np.ndarray
    high: np.ndarray
    time: np.ndarray
    draw: np.ndarray

    def where(self, mask: np.ndarray) -> "_Processes":
        return _Processes(*(values[mask] for values in self))


def build_shingle_bags(texts: pa.Array, words_per_shingle: int) -> Bags:
    """Build a bag of shingles per text. An empty or too-short text yields one shorter shingle."""
    word_hashes, word_offsets = hash_words(texts)
    offsets = lengths_to_offsets(
        np.maximum(np.diff(word_offsets) - words_per_shingle + 1, 1)
    )
    # Zero-pad each text so that shingles do not cross text boundaries.
    padded = np.insert(word_hashes, word_offsets[1:].repeat(words_per_shingle), 0)
    text_starts = word_offsets[:-1] + words_per_shingle * np.arange(len(texts))
    window_hashes = np.zeros(len(padded) - words_per_shingle + 1, np.uint64)
    for step in range(words_per_shingle):
        window_hashes = mix64(window_hashes ^ padded[step : step + len(window_hashes)])
    shingles = window_hashes[
        text_starts[parent_indices(offsets)] + positions_in_row(offsets)
    ]

    for start, end in itertools.pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_run_start = np.concatenate([[True], shingles[1:] != shingles[:-1], [True]])
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return Bags(
        shingles[run_starts[:-1]], np.diff(run_starts), run_starts.searchsorted(offsets)
    )


def compute_signatures(bags: Bags, num_slots: int) -> np.ndarray:
    """Return a signature of ``num_slots`` 32-bit values for each bag. Bags must be non-empty."""
    min_times = np.full((len(bags.sizes), num_slots), np.inf)
    elements = bags.elements
    weights = bags.weights
    bag_idx = parent_indices(bags.offsets)
    # 95% of bags fill every slot within this horizon. The rest are retried with it doubled.
    horizon = num_slots * (np.log(num_slots) + 3) / bags.sizes
    while len(elements):
        for element, time, draw in _generate_points(
            elements, weights, horizon[bag_idx]
        ):
            slot = (draw & (1 << _SLOT_BITS) - 1).view(
                np.int64
            ) * num_slots >> _SLOT_BITS
            np.minimum.at(
                min_times.reshape(-1), bag_idx[element] * num_slots + slot, time
            )
        unfinished = np.isinf(min_times).any(axis=1)[bag_idx]
        elements = elements[unfinished]
        weights = weights[unfinished]
        bag_idx = bag_idx[unfinished]
        horizon = 2 * horizon
    # Round to float32 to mask last-bit differences in logarithms across CPUs.
    return min_times.astype(np.float32).view(np.uint32)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return a 64-bit key for each LSH band of each signature."""
    keys = mix64(np.arange(num_bands, dtype=np.uint64))
    for row in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        keys = mix64(keys ^ row)
    return keys.view(np.int64)


def _generate_points(
    elements: np.ndarray, weights: np.ndarray, horizon: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the element index, time and draw of all points before their element's horizon."""
    element, _, _, time, draw = _find_first_points(elements, weights, horizon)
    yield element, time, draw
    count = 1
    while len(element):
        draws = mix64(
            draw + np.arange(count, 2 * count, dtype=np.uint64)[:, None] * GOLDEN_GAMMA
        )
        times = time + np.cumsum(_to_exponential(draws), axis=0)
        in_range = times < horizon[element]
        yield np.broadcast_to(element, in_range.shape)[in_range], times[
            in_range
        ], draws[in_range]
        active = in_range[-1]
        element = element[active]
        time = times[-1, active]
        draw = draw[active]
        count = 2 * count


def _find_first_points(
    elements: np.ndarray, weights: np.ndarray, horizon: np.ndarray
) -> _Processes:
    """Bisect (0, 1], (1, 2], (2, 4], ... down to the levels with a point before the horizon."""

    def start_processes(
        element: np.ndarray, low: np.ndarray, high: np.ndarray, t0
    ) -> _Processes:
        draw = mix64(
            elements[element] + (low << 32 | high).view(np.uint64) * GOLDEN_GAMMA
        )
        return _Processes(
            element, low, high, t0 + _to_exponential(draw) / (high - low), draw
        )

    range_offsets = lengths_to_offsets(1 + np.frexp(weights - 1)[1])
    high = 1 << positions_in_row(range_offsets)
    active = start_processes(parent_indices(range_offsets), high // 2, high, 0.0)
    leaves = []
    while len(active.element):
        relevant = (active.low < weights[active.element]) & (
            active.time < horizon[active.element]
        )
        is_leaf = active.high - active.low == 1
        leaves.append(active.where(relevant & is_leaf))
        element, low, high, time, draw = active.where(relevant & ~is_leaf)
        # A random half inherits the point. The other is memoryless, so it restarts at that time.
        half = (high - low) // 2
        random_bit = (mix64(draw ^ half.view(np.uint64)) & 1).view(np.int64)
        child_low = low + random_bit * half
        sibling_low = low + (1 - random_bit) * half
        child = _Processes(element, child_low, child_low + half, time, draw)
        active = _concat_processes(
            [child, start_processes(element, sibling_low, sibling_low + half, time)]
        )
    return _concat_processes(leaves)


def _concat_processes(batches: list[_Processes]) -> _Processes:
    return _Processes(*map(np.concatenate, zip(*batches)))


def _to_exponential(draws: np.ndarray) -> np.ndarray:
    return -np.log(
        ((draws >> _SLOT_BITS).view(np.int64) + 0.5) * 2.0 ** (_SLOT_BITS - 64)
    )
