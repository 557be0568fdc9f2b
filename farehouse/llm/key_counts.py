"""Count hashed keys across a corpus, using eight bytes per key instead of one row per key.

Each batch is pre-aggregated locally and shuffled as one pair of packed arrays per key range
(shard), so a hot key costs only one entry per batch.
"""

import math

import numpy as np
import pyarrow as pa

from farehouse.llm.arrays import pack_binary, unpack_binary

PACKED_COUNTS_SCHEMA = "shard long, keys binary, counts binary"


def shard_width(num_shards: float) -> int:
    """Return the range width that partitions 62-bit keys into at least ``num_shards`` shards."""
    return (1 << 62) // max(1, math.ceil(num_shards)) + 1


def pack_counts(keys: np.ndarray, width: int) -> pa.RecordBatch:
    keys, counts = np.unique(keys, return_counts=True)
    shard_ids, starts = np.unique(keys // width, return_index=True)
    offsets = np.append(starts, len(keys))
    packed = {
        "keys": pack_binary(keys, offsets),
        "counts": pack_binary(counts.astype(np.uint32), offsets),
    }
    return pa.record_batch({"shard": shard_ids, **packed})


def sum_counts(partial_counts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Merge rows from ``pack_counts`` into sorted distinct keys and their total counts."""
    unique_keys, inverse = np.unique(
        unpack_binary(partial_counts["keys"], np.int64)[0], return_inverse=True
    )
    return unique_keys, np.bincount(
        inverse, unpack_binary(partial_counts["counts"], np.uint32)[0]
    ).astype(np.int64)
