"""Score texts with an n-gram language model backed by a log-frequency Bloom filter.

Each token's probability is interpolated from its shortest to its longest n-gram, as in Witten-Bell
smoothing. Witten-Bell weights a context by its number of distinct successors. The filter does not
store that number, so it is estimated from the context's count using Heaps' law. An n-gram's count
is capped by the counts of its prefix and suffix, which removes many of the filter's false positives.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, pmod, sequence, struct, xxhash64

from farehouse.llm.arrays import pack_binary, to_struct_array, unpack_binary
from farehouse.llm.columns import (
    text_digest,
    columns_except,
    sanitize_text,
    with_struct_fields,
)
from farehouse.llm.key_counts import pack_counts
from farehouse.llm.ngram_counts import (
    NO_KEY,
    LoadedShards,
    NgramCounts,
    compute_ngram_keys,
    count_text_bytes,
)
from farehouse.llm.workers import SLICE_BYTES, prepare_workers, make_arrow_udf

MAX_BROADCAST_BYTES = 192 << 20

# For a context with count c, the lower-order model gets a pseudocount of SCALE * c ** EXPONENT.
BACKOFF_SCALE = 8.0
BACKOFF_EXPONENT = 0.7

_SLICE_BYTES = 2 << 20
_SCORE_FIELDS = {
    "n_tokens": "long",
    "n_known": "long",
    "train_tokens": "long",
    "base_score": "double",
    "score": "double",
}
_SCORES_TYPE = (
    f"struct<{', '.join(f'{name}: {dtype}' for name, dtype in _SCORE_FIELDS.items())}>"
)


class _FetchedCounts:
    """Counts fetched for a batch's sorted keys, with the lookup interface of ``LoadedShards``."""

    def __init__(self, keys: np.ndarray, responses: pa.Table):
        responses = responses.sort_by("shard")
        self._keys = keys
        self._estimated = unpack_binary(responses["estimated"], np.float64)[0]
        self._exact = unpack_binary(responses["exact"], np.int64)[0]

    def estimated(self, keys: np.ndarray) -> np.ndarray:
        return self._estimated[self._keys.searchsorted(keys)]

    def exact(self, keys: np.ndarray) -> np.ndarray:
        return self._exact[self._keys.searchsorted(keys)]


def score_documents(
    docs: DataFrame,
    counts: NgramCounts,
    text: str = "text",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``score``, each text's log10 probability under the counts from ``count_ngrams``.

    Also adds ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and
    ``base_score``, a baseline from exact unigram counts with add-0.5 smoothing.

    Counts of up to ``max_broadcast_bytes`` are broadcast, which avoids shuffling the texts. Above
    that, n-grams are looked up in their shards through a shuffle, giving the same scores. Null or
    empty text is scored as a single end token. Counts from an empty corpus score every text as 0.
    """
    if counts.size_bytes > max_broadcast_bytes:
        return _score_by_shuffle(docs, counts, text)
    spark = docs.sparkSession
    scorer = _make_scorer(counts)
    broadcast_counts = spark.sparkContext.broadcast(counts.load())
    score_udf = make_arrow_udf(
        spark,
        lambda texts: scorer(texts, broadcast_counts.value),
        _SCORES_TYPE,
        _SLICE_BYTES,
    )
    return with_struct_fields(docs, score_udf(sanitize_text(text)))


def _make_scorer(
    counts: NgramCounts,
) -> Callable[[pa.Array, LoadedShards | _FetchedCounts], pa.Array]:
    order = counts.order
    total_tokens = counts.n_tokens
    smoothed_total = total_tokens + 0.5 * (counts.n_distinct_tokens + 1)

    def score_texts(texts: pa.Array, lookup: LoadedShards | _FetchedCounts) -> pa.Array:
        (unigram_keys, *higher_order_keys), offsets = compute_ngram_keys(texts, order)
        unique_keys, inverse = np.unique(unigram_keys, return_inverse=True)
        exact_counts = lookup.exact(unique_keys)[inverse]
        ngram_counts = np.minimum(lookup.estimated(unique_keys)[inverse], total_tokens)
        probability = (ngram_counts + 0.5) / smoothed_total
        for keys in higher_order_keys:
            unique_keys, inverse = np.unique(keys, return_inverse=True)
            context_counts = np.where(keys != NO_KEY, np.roll(ngram_counts, 1), 0)
            ngram_counts = np.minimum(
                lookup.estimated(unique_keys)[inverse],
                np.minimum(ngram_counts, context_counts),
            )
            backoff = BACKOFF_SCALE * np.maximum(context_counts, 1) ** BACKOFF_EXPONENT
            probability = (ngram_counts + backoff * probability) / (
                context_counts + backoff
            )
        starts = offsets[:-1]
        return to_struct_array(
            n_tokens=np.diff(offsets),
            n_known=np.add.reduceat(exact_counts > 0, starts, dtype=np.int64),
            train_tokens=np.full(len(texts), total_tokens),
            base_score=np.add.reduceat(
                np.log10((exact_counts + 0.5) / smoothed_total), starts
            ),
            score=np.add.reduceat(np.log10(probability), starts),
        )

    return score_texts


def _score_by_shuffle(docs: DataFrame, counts: NgramCounts, text: str) -> DataFrame:
    """Score distinct texts in hash-partitioned batches, looking up each n-gram once per batch."""
    prepare_workers(docs.sparkSession)
    scorer = _make_scorer(counts)
    order = counts.order
    width = counts.shard_width

    def compute_batch_keys(batch: pa.Table) -> np.ndarray:
        return np.concatenate(
            compute_ngram_keys(batch["text"].combine_chunks(), order)[0]
        )

    def build_requests(batch: pa.Table) -> pa.Table:
        requests = pa.table(pack_counts(compute_batch_keys(batch), width)).drop_columns(
            "counts"
        )
        return requests.append_column(
            "batch", pa.repeat(batch["batch"][0], len(requests))
        )

    def score_batch(batch: pa.Table, responses: pa.Table) -> pa.Table:
        keys, _ = np.unique(compute_batch_keys(batch), return_counts=True)
        scores = scorer(batch["text"].combine_chunks(), _FetchedCounts(keys, responses))
        return pa.table({"digest": batch["digest"], "scores": scores})

    text_bytes = count_text_bytes(docs, text)
    digest = text_digest(sanitize_text(text)).alias("digest")
    batches = (
        docs.select(digest, sanitize_text(text).alias("text"))
        .dropDuplicates(["digest"])
        .withColumn(
            "batch", pmod(xxhash64("digest"), lit(1 + text_bytes // SLICE_BYTES))
        )
    )
    requests = batches.groupBy("batch").applyInArrow(
        build_requests, "shard long, keys binary, batch long"
    )
    # Lookups per shard grow with the ratio of corpus size to training size, so replicate to match.
    responses = _fetch_counts(
        requests, counts, replicas=max(1, text_bytes // max(counts.text_bytes, 1))
    )
    cogrouped = batches.groupBy("batch").cogroup(responses.groupBy("batch"))
    scores_by_digest = cogrouped.applyInArrow(
        score_batch, f"digest binary, scores {_SCORES_TYPE}"
    )
    keyed_docs = docs.select(
        digest, struct(*columns_except(docs, list(_SCORE_FIELDS))).alias("row")
    )
    return keyed_docs.join(scores_by_digest, "digest").select("row.*", "scores.*")


def _fetch_counts(requests: DataFrame, counts: NgramCounts, replicas: int) -> DataFrame:
    """Look up ``estimated`` and ``exact`` counts for the keys requested per batch and shard."""
    width = counts.shard_width

    def probe_shard(shard_requests: pa.Table, shard: pa.Table) -> pa.Table:
        lookup, (keys, offsets) = LoadedShards.of(width, shard), unpack_binary(
            shard_requests["keys"], np.int64
        )
        return pa.table(
            {
                "batch": shard_requests["batch"],
                "shard": shard_requests["shard"],
                "estimated": pack_binary(lookup.estimated(keys), offsets),
                "exact": pack_binary(lookup.exact(keys), offsets),
            }
        )

    salted_requests = requests.withColumn(
        "replica", pmod("batch", lit(replicas)).cast("int")
    )
    replica_ids = explode(sequence(lit(0), lit(replicas - 1)))
    replicated_shards = counts.shards.withColumn("replica", replica_ids)
    cogrouped = salted_requests.groupBy("shard", "replica").cogroup(
        replicated_shards.groupBy("shard", "replica")
    )
    return cogrouped.applyInArrow(
        probe_shard, "batch long, shard long, estimated binary, exact binary"
    )
