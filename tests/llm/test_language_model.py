import math
import string
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from farehouse.llm import ngram_counts
from farehouse.llm.bloom import build_filter, estimate_counts
from farehouse.llm.language_model import (
    BACKOFF_EXPONENT,
    BACKOFF_SCALE,
    score_documents,
)
from farehouse.llm.ngram_counts import count_ngrams
from farehouse.llm.queries import language_model_scores
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
    read_sample_texts,
    count_shuffles,
    words_of,
)

END_TOKEN = None
TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokens_of(text: str | None) -> tuple:
    return END_TOKEN, *words_of((text or "").translate(TO_LOWER)), END_TOKEN


def compute_exact_scores(train_texts: list, texts: list, order: int) -> list[dict]:
    """Score texts with a reference implementation that uses exact in-memory n-gram counts."""
    counts = Counter(
        tokens[start : end + 1]
        for tokens in map(tokens_of, train_texts)
        for end in range(1, len(tokens))
        for start in range(max(end - order + 1, 0), end + 1)
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    total, scores = sum(unigram_counts), []
    for tokens in map(tokens_of, texts):
        stats = dict(
            n_tokens=len(tokens) - 1,
            n_known=0,
            train_tokens=total,
            base_score=0,
            score=0,
        )
        for end in range(1, len(tokens)):
            stats["n_known"] += counts[tokens[end : end + 1]] > 0
            prob = (counts[tokens[end : end + 1]] + 0.5) / (
                total + 0.5 * (len(unigram_counts) + 1)
            )
            stats["base_score"] += math.log10(prob)
            for start in reversed(range(max(end - order + 1, 0), end)):
                context_count = counts[tokens[start:end]]
                weight = BACKOFF_SCALE * max(context_count, 1) ** BACKOFF_EXPONENT
                prob = (counts[tokens[start : end + 1]] + weight * prob) / (
                    context_count + weight
                )
            stats["score"] += math.log10(prob)
        scores.append(stats)
    return scores


def assert_close_to_exact_scores(rows: list[dict], expected: list[dict]) -> None:
    for name in ("n_tokens", "n_known", "train_tokens", "base_score"):
        assert [row[name] for row in rows] == pytest.approx(
            [stats[name] for stats in expected], rel=1e-9
        )
    # Quantising two counts shifts a token's score by up to 0.18; a Bloom filter false positive
    # can add a few more points of error.
    errors = np.array(
        [abs(row["score"] - stats["score"]) for row, stats in zip(rows, expected)]
    )
    token_counts = np.array([row["n_tokens"] for row in rows])
    assert (
        errors < 0.18 * token_counts + 4
    ).all() and errors.sum() < 0.05 * token_counts.sum()


def test_bloom_filter_never_underestimates_and_rarely_overestimates_count_level():
    keys = np.random.default_rng(1).integers(0, 2**62, 40_000)
    counts = np.random.default_rng(2).zipf(1.8, 20_000)
    bloom = build_filter(keys[:20_000], counts)
    estimates = estimate_counts(
        bloom, keys, np.zeros(40_000, int), np.full(40_000, len(bloom))
    )
    assert (estimates[:20_000] / counts).min() > 0.8
    assert np.mean(estimates[:20_000] / counts > 1.25) < 0.02
    assert np.mean(estimates[20_000:] > 0) < 0.02


@pytest.mark.parametrize("order", [1, 3])
def test_broadcast_and_shuffle_scores_approximate_exact_scores(
    spark, order, monkeypatch
):
    monkeypatch.setattr(ngram_counts, "TEXT_BYTES_PER_SHARD", 5000)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed % 5, 300) for seed in range(12)),
        "The THE the É é",
    ]
    texts = [*train_texts, "é the The", generate_text(9, 50_000)]
    docs_df = create_documents_df(spark, texts).withColumns(
        {"score": lit("x"), "digest": lit(1)}
    )
    counts = count_ngrams(create_documents_df(spark, train_texts), order)
    scored_df = score_documents(docs_df, counts)
    assert counts.shards.count() > 3 and count_shuffles(scored_df) == 0
    assert_close_to_exact_scores(
        collect_sorted_by_id(scored_df), compute_exact_scores(train_texts, texts, order)
    )
    assert collect_sorted_by_id(
        score_documents(docs_df, counts, max_broadcast_bytes=0)
    ) == collect_sorted_by_id(scored_df)


def test_empty_training_set_gives_zero_scores(spark):
    counts = count_ngrams(create_documents_df(spark, []))
    rows = collect_sorted_by_id(
        score_documents(create_documents_df(spark, [None, "a b"]), counts).drop("text")
    )
    assert [tuple(row.values()) for row in rows] == [
        (0, 1, 0, 0, 0, 0),
        (1, 3, 0, 0, 0, 0),
    ]
    assert score_documents(create_documents_df(spark, []), counts).collect() == []


def test_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    texts = read_sample_texts(sample_dir)
    rows = collect_sorted_by_id(language_model_scores(spark, sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 1) for row in rows
    )
    train_texts = [text for text, row in zip(texts, rows) if not row["held_out"]]
    assert_close_to_exact_scores(rows, compute_exact_scores(train_texts, texts, 2))
    assert (
        np.mean([row["score"] > row["base_score"] for row in rows if row["held_out"]])
        > 0.8
    )
