import itertools
import random
from os.path import commonprefix

from pyspark.sql.functions import col, expr, lit

from farehouse.llm.fingerprints import (
    with_common_extension,
    with_comparison,
    with_fingerprint,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
    count_shuffles,
)

PAIRS_SCHEMA = "doc_id long, a string, b string"


def test_fingerprints_match_iff_texts_match(spark):
    # A Thue-Morse word and its complement collide under every base modulo 2**64.
    thue_morse = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    long_text = generate_text(1, 150_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "\x00",
        "\x00\x00",
        thue_morse,
        thue_morse.translate({97: 98, 98: 97}),
        long_text,
        long_text[:-1] + "!",
    ]
    rows = collect_sorted_by_id(with_fingerprint(create_documents_df(spark, texts * 2)))
    for left, right in itertools.combinations(rows, 2):
        same_text = (left["text"] or "") == (right["text"] or "")
        assert (left["fingerprint"] == right["fingerprint"]) == same_text


def test_span_fingerprint_matches_substring_fingerprint(spark):
    spans = [
        (0, 3),
        (4, 5),
        (2, 99),
        (99, 1),
        (3, 0),
        (None, 2),
        (5, None),
        (-4, 2),
        (1, -1),
    ]
    rows = [("ab😀déf ab😀", start, length) for start, length in spans]
    docs_df = spark.createDataFrame(
        rows, "text string, start int, length int"
    ).withColumn(
        "span", expr("substr(text, greatest(start, 0) + 1, coalesce(length, 99))")
    )
    hashed_df = with_fingerprint(docs_df, "text", col("start"), col("length"))
    results = with_fingerprint(hashed_df, "span", output="own").collect()
    assert all(row.fingerprint == row.own for row in results)


def test_common_extensions_match_brute_force(spark):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("a😀", [9, 1], k=rng.randint(0, 60))) for _ in range(400)
    ]
    pairs = [*zip(range(200), texts, texts[200:]), (200, None, "a"), (201, None, None)]
    starts = col("doc_id") % 7, col("doc_id") % 11
    extensions_df = with_common_extension(
        spark.createDataFrame(pairs, PAIRS_SCHEMA), "a", starts[0], "b", starts[1]
    )
    expected = [
        len(commonprefix([(a or "")[n % 7 :], (b or "")[n % 11 :]]))
        for n, a, b in pairs
    ]
    assert [row["extension"] for row in collect_sorted_by_id(extensions_df)] == expected


def test_similarity_is_fraction_covered_by_common_prefix_and_suffix(spark):
    cases = [
        ("abcdefgh", "abcXYfgh", 3, 3, 0.75),
        ("aaaa", "aa", 2, 0, 0.5),
        ("same", "same", 4, 0, 1.0),
        (None, "", 0, 0, 1.0),
        ("text", None, 0, 0, 0.0),
        ("😀😀😀é", "é", 0, 1, 0.25),
    ]
    pairs_df = spark.createDataFrame(
        [(n, *case[:2]) for n, case in enumerate(cases)], PAIRS_SCHEMA
    )
    comparisons = [
        row["comparison"]
        for row in collect_sorted_by_id(with_comparison(pairs_df, "a", "b"))
    ]
    assert [tuple(actual.values())[2:] for actual in comparisons] == [
        case[2:] for case in cases
    ]


def test_fingerprint_overwrites_existing_column_and_handles_empty_input(spark):
    hashed_df = with_fingerprint(
        create_documents_df(spark, ["a"]).withColumn("fingerprint", lit(0))
    )
    assert hashed_df.dtypes == [
        ("doc_id", "bigint"),
        ("text", "string"),
        ("fingerprint", "string"),
    ]
    assert count_shuffles(hashed_df) == 0
    assert with_fingerprint(create_documents_df(spark, [])).collect() == []
