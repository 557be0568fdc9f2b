import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from farehouse.llm import overlap
from farehouse.llm.arrays import mix64, lengths_to_offsets
from farehouse.llm.bag_minhash import Bags, compute_signatures
from farehouse.llm.components import connected_components
from farehouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from farehouse.llm.queries import near_duplicate_documents
from tests.comparing import values
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    create_documents_df,
    generate_text,
    read_sample_texts,
    words_of,
)


def cluster_by_brute_force(texts: list[str | None]) -> list[int]:
    bags = [
        Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        for words in map(words_of, texts)
    ]
    sizes, labels = [bag.total() for bag in bags], list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        shared = sum(
            min(bags[a][key], bags[b][key]) for key in bags[a].keys() & bags[b].keys()
        )
        if 5 * shared >= 4 * (sizes[a] + sizes[b] - shared):
            low, high = sorted([labels[a], labels[b]])
            labels = [low if label == high else label for label in labels]
    return labels


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words = text.split()
    for i in random.Random(seed).sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize(
    "one, other",
    [
        ([1, 1, 1, 0], [0, 1, 1, 1]),
        ([1], [2]),
        ([3, 20], [30, 7]),
        ([5, 6, 7], [7, 6, 5]),
        ([100_000, 1], [70_001, 300]),
        ([1] * 3000, [1] * 2000 + [2] * 500 + [0] * 500),
    ],
)
def test_minhash_match_rate_estimates_weighted_jaccard_similarity(one, other):
    trials, n_hashes = 200, 64
    weights = np.tile([one, other], (trials, 1))
    elements = (
        mix64(np.arange(trials * len(one), dtype=np.uint64))
        .reshape(trials, -1)
        .repeat(2, 0)
    )
    bags = Bags(
        elements[weights > 0],
        weights[weights > 0],
        lengths_to_offsets((weights > 0).sum(axis=1)),
    )
    signatures = compute_signatures(bags, n_hashes)
    match_rates = (signatures[0::2] == signatures[1::2]).mean(axis=1)
    similarity = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    variance = similarity * (1 - similarity) / n_hashes
    assert match_rates.mean() == pytest.approx(
        similarity, abs=4 * (variance / trials) ** 0.5
    )
    assert match_rates.var() == pytest.approx(variance, rel=0.35)


def test_clusters_match_brute_force(spark):
    words = generate_text(1, 104).split()
    long_text = generate_text(2, 60_000)
    at_threshold = [" ".join(words), " ".join(words[:84])]
    below_threshold = [
        generate_text(3, 104),
        " ".join(generate_text(3, 104).split()[:83]),
    ]
    chain = [
        " ".join(generate_text(4, 400).split()[shift : shift + 200])
        for shift in range(0, 200, 15)
    ]
    repeats = ["a b c d e " * count for count in (10, 11, 40)]
    texts = [
        *at_threshold,
        *below_threshold,
        *chain,
        *repeats,
        long_text,
        apply_random_edits(long_text, 1, 500),
    ]
    texts += EDGE_CASE_TEXTS * 2
    rows = collect_sorted_by_id(
        find_near_duplicate_clusters(create_documents_df(spark, texts))
    )
    expected = cluster_by_brute_force(texts)
    assert expected[:4] == [0, 0, 2, 3]
    assert [row["class_id"] for row in rows] == expected
    assert [row["class_size"] for row in rows] == list(map(expected.count, expected))


def test_connected_components_finds_chain_and_star_across_partitions(spark):
    chain = [(n, n + 1) for n in range(300)]
    star = [(1000, 1000 + n) for n in range(1, 300)]
    edges_df = spark.createDataFrame(
        [*chain, *star, (-1, -2), (-1, -2)], "src long, dst long"
    )
    grouped = connected_components(edges_df, links_per_part=100).groupBy("component")
    summary_df = grouped.agg(F.min("node"), F.max("node"), F.count("*")).drop(
        "component"
    )
    assert values(summary_df) == [(-2, -1, 2), (0, 300, 301), (1000, 1299, 300)]


@pytest.mark.parametrize("beyond_broadcast", [False, True])
def test_large_candidate_groups_miss_no_matches(spark, monkeypatch, beyond_broadcast):
    if beyond_broadcast:
        monkeypatch.setattr(overlap, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(overlap, "MAX_RANKED_SHINGLES", 300)
    variants = [
        apply_random_edits(generate_text(1, 150), seed, 1 + seed % 4)
        for seed in range(120)
    ]
    same_prefix_texts = [
        f"{generate_text(2, 100)} {generate_text(100 + seed, 14 + seed % 20)}"
        for seed in range(80)
    ]
    texts = (
        variants
        + same_prefix_texts
        + [apply_random_edits(text, 7, 1) for text in same_prefix_texts[::3]]
        + [variants[5]] * 100
    )
    random.Random(1).shuffle(texts)
    rows = collect_sorted_by_id(
        find_near_duplicate_clusters(
            create_documents_df(spark, texts), SimilarityConfig(block_shingles=700)
        )
    )
    assert [row["class_id"] for row in rows] == cluster_by_brute_force(texts)


def test_deduplication_keeps_one_unmodified_row_per_cluster(spark):
    first, second, third = (generate_text(seed, 100) for seed in range(3))
    rows = [
        (4, first),
        (3, apply_random_edits(first, 1, 1)),
        (None, first),
        (5, second),
        (5, second),
    ]
    rows += [(5, third), (None, "only here"), (9, None), (8, " ")]
    docs_df = documents(spark, rows).withColumns(
        {name: lit(name) for name in ("digest", "row", "label")}
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(values(deduped_df, "doc_id", "text")) == Counter(
        rows[i] for i in (1, 3, 5, 6, 8)
    )


def test_empty_input_produces_no_clusters(spark):
    assert find_near_duplicate_clusters(create_documents_df(spark, [])).collect() == []


def test_sample_document_clusters_match_brute_force(spark, small_dir):
    rows = collect_sorted_by_id(near_duplicate_documents(spark, small_dir))
    expected = cluster_by_brute_force(read_sample_texts(small_dir))
    assert [row["class_id"] for row in rows] == [rows[i]["doc_id"] for i in expected]
