"""Cluster near-duplicate documents using BagMinHash LSH banding and exact verification.

Two texts are near duplicates if the weighted Jaccard similarity (multiset intersection over union)
of their word shingles meets the threshold. Unlike with set similarity, a text is therefore not a
duplicate of itself repeated ten times. A cluster is a connected component of such pairs.

Exact duplicates are first collapsed into one node. Nodes that match in a signature band become
candidates, and only their texts are reread for verification, so there are no false-positive edges.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    isnull,
    min_by,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from farehouse.llm.arrays import to_list_array, to_struct_array
from farehouse.llm.bag_minhash import (
    compute_band_keys,
    build_shingle_bags,
    compute_signatures,
)
from farehouse.llm.columns import text_digest, sanitize_text
from farehouse.llm.overlap import (
    SHINGLES_PER_BLOCK,
    build_candidate_groups,
    materialize_for_join,
    verify_clusters,
)
from farehouse.llm.workers import make_arrow_udf
from farehouse.storage.scratch import materialize

_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s is missed with probability (1 - s ** rows_per_band) ** bands. With the
    defaults, that is three in a million at the threshold and falls steeply above it. A lower
    threshold needs more or shorter bands. ``block_shingles`` limits the work per task and does not
    affect results.
    """

    threshold: float = 0.8
    words_per_shingle: int = 5
    bands: int = 32
    rows_per_band: int = 5
    block_shingles: int = SHINGLES_PER_BLOCK

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"the threshold is above 0 and at most 1, not {self.threshold}"
            )


def find_near_duplicate_clusters(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (its cluster's minimum id) and ``class_size``.

    Texts without words, including nulls, form one cluster. A text shorter than a shingle matches
    only texts with the same words. Duplicate rows are kept and counted. ``class_id`` is null only
    if every id in the cluster is null. Only the ``doc_id`` and ``text`` columns are read.
    """
    doc_digests, texts = _cluster_documents(docs, config)
    clusters = texts.groupBy("label").agg(
        F.min("doc_id").alias("class_id"), F.sum("copies").alias("class_size")
    )
    assignments = texts.join(materialize(clusters, "classes"), "label").drop("doc_id")
    return doc_digests.join(assignments, "digest").select(
        "doc_id", "class_id", "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each cluster from ``find_near_duplicate_clusters``.

    Rows are returned unchanged. Null ids sort last, and ties are broken by a content hash.
    """
    _, texts = _cluster_documents(docs, config)
    id_order = isnull("doc_id"), "doc_id"
    representatives = texts.groupBy("label").agg(
        F.min(struct(*id_order, "digest"))["digest"].alias("digest")
    )
    row = struct("*")
    ranked = docs.select(
        text_digest(sanitize_text("text")).alias("digest"),
        struct(*id_order, xxhash64(row.cast("string"))).alias("rank"),
        row.alias("row"),
    )
    deduplicated = ranked.groupBy("digest").agg(min_by("row", "rank").alias("row"))
    return deduplicated.join(representatives, "digest", "semi").select("row.*")


def _cluster_documents(
    docs: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return (id, digest) per row, and (digest, minimum id, row count, label) per distinct text."""
    spark = docs.sparkSession

    def compute_sketches(texts: pa.Array) -> pa.Array:
        bags = build_shingle_bags(texts, config.words_per_shingle)
        signatures = compute_signatures(bags, config.bands * config.rows_per_band)
        keys = compute_band_keys(signatures, config.bands)
        offsets = config.bands * np.arange(len(texts) + 1)
        return to_struct_array(
            size=bags.sizes, keys=to_list_array(keys.ravel(), offsets)
        )

    def compute_shingles(texts: pa.Array) -> pa.Array:
        return to_list_array(
            *build_shingle_bags(texts, config.words_per_shingle).occurrences()
        )

    sketch_udf = make_arrow_udf(
        spark, compute_sketches, "struct<size: long, keys: array<long>>", _SLICE_BYTES
    )
    shingles_udf = make_arrow_udf(spark, compute_shingles, "array<long>", _SLICE_BYTES)
    corpus = docs.select("doc_id", sanitize_text("text").alias("text"))
    corpus = corpus.withColumn("digest", text_digest(col("text")))

    sketches = materialize(
        corpus.select("doc_id", "digest", sketch_udf("text").alias("sketch")),
        "sketches",
    )
    distinct_texts = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("copies"),
        first("sketch").alias("sketch"),
    )
    texts = materialize(
        distinct_texts.withColumn("node", monotonically_increasing_id()), "texts"
    )
    band_keys = texts.select("node", "sketch.size", explode("sketch.keys").alias("key"))
    groups = materialize(build_candidate_groups(band_keys), "candidates")

    candidate_ids = materialize_for_join(
        texts.select("digest", "node").join(groups, "node", "semi"), "wanted"
    )
    candidates = (
        corpus.join(candidate_ids, "digest")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    shingle_sets = materialize(
        candidates.select("node", shingles_udf("text").alias("shingles")), "shingles"
    )

    labels = verify_clusters(
        groups, shingle_sets, config.threshold, config.block_shingles
    )
    labeled_texts = texts.join(labels, "node", "left").select(
        "digest", "doc_id", "copies", coalesce("label", "node").alias("label")
    )
    return sketches.select("doc_id", "digest"), labeled_texts
