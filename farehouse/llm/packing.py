"""Pack documents into training sequences of several allowed lengths using best-fit decreasing.

A document is split only if it exceeds the maximum sequence length. The pieces are hash-partitioned
into groups of bounded size, and each group is packed independently, longest piece first. A piece
goes into the open sequence with the least remaining capacity that fits it, or else into a new
sequence of the length with the lowest cost per token. Each sequence is then downsized to the
cheapest length that fits its contents. Longer sequences can be cheaper overall if they pack more
tightly, so packing is tried with each length as the minimum for new sequences, and the lowest-cost
solution is kept (Kang and Park, 2003).
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from farehouse.llm.columns import text_digest
from farehouse.llm.workers import prepare_workers
from farehouse.storage.scratch import materialize

# Each group leaves about one sequence partly filled, roughly 0.1% of capacity at this group size.
PIECES_PER_GROUP = 4096

# Maps each allowed sequence length to the cost of one sequence.
Costs = Mapping[int, float]


def estimate_training_costs(
    lengths: Iterable[int] = (512, 1024, 2048, 4096, 8192),
    hidden_size: int = 4096,
    overhead: int = 64,
) -> dict[int, float]:
    """Estimate transformer costs in tokens: fixed overhead, dense layers and causal attention."""
    return {
        length: overhead + length + length**2 / (12 * hidden_size) for length in lengths
    }


def pack_documents(
    docs: DataFrame,
    costs: Costs | None = None,
    key: Sequence[str] = ("doc_id",),
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Assign every token to exactly one sequence, given documents with ``key`` and ``n_tokens``.

    Returns one row per piece: the key, ``copy`` (a 0-based index among rows with the same key and
    length), ``token_start`` within the document, ``n_tokens``, ``sequence_id``, the sequence's
    ``capacity``, and the ``offset`` within the sequence. Null keys are treated like any other key.
    Documents with a null or zero token count produce no pieces, and other columns are not read.
    The result does not depend on row order or partitioning.
    """
    costs = dict(estimate_training_costs() if costs is None else costs)
    if not costs or min(costs) < 1:
        raise ValueError(f"sequence lengths must be positive: {list(costs)}")
    prepare_workers(docs.sparkSession)
    pieces = materialize(_pieces(docs, key, max(costs)), "pieces")
    num_groups = max(1, math.ceil(pieces.count() / pieces_per_group))
    sort_keys = [("n_tokens", "descending"), ("draw", "ascending")]

    def pack_group(group_key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(sort_keys)
        sequence_ids, offsets, capacities = best_fit_decreasing(
            rows["n_tokens"].to_pylist(), costs
        )
        return pa.table(
            {
                **{
                    name: rows[name]
                    for name in ("key", "copy", "token_start", "n_tokens")
                },
                "sequence_id": sequence_ids * num_groups + group_key[0].as_py(),
                "capacity": capacities[sequence_ids],
                "offset": offsets,
            }
        )

    output_schema = f"{pieces.drop('draw').schema.toDDL()}, sequence_id long, capacity long, offset long"
    grouped = pieces.withColumn("group", pmod("draw", lit(num_groups))).groupBy("group")
    packed = grouped.applyInArrow(pack_group, output_schema.replace(" NOT NULL", ""))
    return packed.select("key.*", *packed.columns[1:])


def pack_token_ids(
    docs: DataFrame, pad_id: int, costs: Costs | None = None
) -> DataFrame:
    """Build packed token sequences from documents with ``doc_id`` and ``ids``.

    Returns ``sequence_id``, ``capacity``, ``ids`` padded to capacity, and the ordered ``doc_ids``
    and ``lengths`` of the pieces, from which attention masks can be derived. A null ``ids`` array
    is treated as empty.
    """
    content_digest = text_digest(col("ids").cast("string")).alias("content")
    encoded = materialize(docs.select("doc_id", "ids", content_digest), "ids")
    sizes = encoded.select("doc_id", "content", F.size("ids").alias("n_tokens"))
    token_slice = F.slice(
        "ids", (col("token_start") + 1).cast("int"), col("n_tokens").cast("int")
    )
    piece = struct("offset", "doc_id", "n_tokens", token_slice.alias("ids"))
    padding = array_repeat(lit(pad_id), (col("capacity") - col("filled")).cast("int"))
    return (
        pack_documents(sizes, costs, key=["doc_id", "content"])
        .join(encoded.drop("doc_id").dropDuplicates(["content"]), "content")
        .select("sequence_id", "capacity", piece.alias("piece"))
        .groupBy("sequence_id", "capacity")
        .agg(
            sort_array(collect_list("piece")).alias("pieces"),
            F.sum("piece.n_tokens").alias("filled"),
        )
        .select(
            "sequence_id",
            "capacity",
            concat(flatten("pieces.ids"), padding).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.n_tokens").alias("lengths"),
        )
    )


def best_fit_decreasing(
    sizes: Sequence[int], costs: Costs
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each piece's sequence id and offset, and each sequence's capacity.

    ``sizes`` must be sorted in descending order.
    """
    lengths = sorted(costs)
    suffixes = [lengths[i:] for i in range(len(lengths))]
    cheapest_per_token = [
        min(suffix, key=lambda length: costs[length] / length) for suffix in suffixes
    ]
    cheapest_per_sequence = np.array(
        [min(suffix, key=costs.get) for suffix in suffixes]
    )

    solutions = []
    for min_capacity in sorted(set(cheapest_per_token)):
        initial_capacities = [
            max(min_capacity, cheapest_per_token[bisect_left(lengths, size)])
            for size in sizes
        ]
        sequence_ids, offsets, used_tokens = _place_pieces(sizes, initial_capacities)
        solutions.append(
            (
                sequence_ids,
                offsets,
                cheapest_per_sequence[np.searchsorted(lengths, used_tokens)],
            )
        )
    return min(
        solutions, key=lambda solution: sum(map(costs.get, solution[2].tolist()))
    )


def _place_pieces(
    sizes: Sequence[int], initial_capacities: Sequence[int]
) -> tuple[np.ndarray, np.ndarray, list[int]]:
    open_sequences: list[tuple[int, int]] = []
    sequence_ids, offsets, used_tokens = [], [], []
    for size, capacity in zip(sizes, initial_capacities):
        best_fit_index = bisect_left(open_sequences, (size, 0))
        if best_fit_index < len(open_sequences):
            remaining, sequence_id = open_sequences.pop(best_fit_index)
        else:
            remaining = capacity
            sequence_id = len(used_tokens)
            used_tokens.append(0)
        sequence_ids.append(sequence_id)
        offsets.append(used_tokens[sequence_id])
        used_tokens[sequence_id] += size
        insort(open_sequences, (remaining - size, sequence_id))
    return np.array(sequence_ids), np.array(offsets), used_tokens


def _pieces(docs: DataFrame, key: Sequence[str], max_length: int) -> DataFrame:
    """Split documents into pieces of at most ``max_length`` tokens.

    Duplicate rows are numbered so that each piece gets its own hash and copies spread across groups.
    """
    total = col("total")
    # Avoid a filter here: predicate pushdown would evaluate the upstream length expression twice.
    starts = when(total > 0, sequence(lit(0), total - 1, lit(max_length)))
    return (
        docs.select(
            struct(*key).alias("key"), col("n_tokens").cast("long").alias("total")
        )
        .groupBy("key", "total")
        .count()
        .withColumn("copy", explode(sequence(lit(0), col("count") - 1)))
        .withColumn("token_start", explode(starts))
        .select(
            "key",
            "copy",
            "token_start",
            least(total - col("token_start"), lit(max_length)).alias("n_tokens"),
            xxhash64("key", "total", "copy", "token_start").alias("draw"),
        )
    )
