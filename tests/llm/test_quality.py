import random
import re
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import col, lit

from farehouse.llm.quality import (
    assess_quality,
    filter_and_clean,
    first_failed_line_rule,
)
from farehouse.llm.queries import document_quality
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
    uses_python_udf,
    count_shuffles,
    words_of,
)


def statistics(text: str | None) -> dict:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    }


def test_statistics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "a\n", "#", "😀\t", "\r\n", "\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(300)]
    texts += [f"a b c d e {generate_text(1, n)} a b c d e" for n in (39, 40)] + [
        generate_text(1, 9),
        generate_text(1, 10),
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(2, 50_000) * 2,
        "same " * 50_000,
        "line.\n" * 20_000,
    ]
    rows = collect_sorted_by_id(assess_quality(create_documents_df(spark, texts)))
    actual = [{name: row[name] for name in statistics("")} for row in rows]
    assert actual == list(map(statistics, texts))
    assert not any(row["kept"] and row["base_failed"] for row in rows)


def test_reports_first_failed_rule_per_line(spark):
    expected_rules = {
        "A plain sentence, with a comma.": None,
        'She said "stop." and then some more': None,
        "これは文です。そして": None,
        "It costs $5 or 10% more than it did last year.": None,
        "Write a | b to pipe the output of the first command into the second.": None,
        " \t": None,
        "A heading without an end": "punctuation",
        "example.com": "punctuation",
        "BUY!! NOW!! CHEAP!!": "punctuation",
        "Win*** big$$$ today.": "punctuation",
        "Home | About us | Contact.": "navigation",
        "Shop > Shoes > Sale": "navigation",
        "« Read more...": "navigation",
        "Copyright 2024. All Rights Reserved.": "boilerplate",
        "Tous droits RÉSERVÉS.": "boilerplate",
        f"{generate_text(1, 40)} They argued about the privacy policy.": None,
    }
    rows = collect_sorted_by_id(
        create_documents_df(spark, expected_rules).withColumn(
            "fault", first_failed_line_rule(col("text"))
        )
    )
    assert {row["text"]: row["fault"] for row in rows} == expected_rules


def test_removes_failed_lines_and_drops_documents_losing_over_half_their_text(spark):
    body = generate_text(1, 30)
    texts = [body, f"Home | News\n{body}\n\nAll rights reserved.\nEnd."]
    texts += [
        f"{body}\n{'x' * (len(body) + extra_chars)}" for extra_chars in (0, 1)
    ] + [None]
    docs_df = create_documents_df(spark, texts).withColumns(
        {name: lit(0) for name in ("n_chars", "kept", "row")}
    )
    cleaned_df = filter_and_clean(docs_df)
    assert cleaned_df.columns == docs_df.columns
    expected = [body, f"{body}\n\nEnd.", body]
    assert [
        (row["text"], row["n_chars"]) for row in collect_sorted_by_id(cleaned_df)
    ] == [(t, len(t)) for t in expected]
    assert not uses_python_udf(cleaned_df) and count_shuffles(cleaned_df) == 0
    stats = collect_sorted_by_id(assess_quality(docs_df))[1]
    assert (
        stats["kept"]
        and stats["n_navigation_lines"] == stats["n_boilerplate_lines"] == 1
    )


def test_empty_input_produces_no_rows(spark):
    assert filter_and_clean(create_documents_df(spark, [])).collect() == []


def test_quality_filter_agrees_with_labels(spark, sample_dir):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pydict()
    label_by_id = dict(zip(labels["doc_id"], labels["quality"]))
    rows = collect_sorted_by_id(
        document_quality(spark, sample_dir).where("NOT base_failed")
    )
    confusion_matrix = Counter(
        (label_by_id.get(row["doc_id"]), row["kept"]) for row in rows
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
