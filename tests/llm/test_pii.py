"""PII detection and redaction tests. All addresses, numbers and credentials are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import lit

from farehouse.llm.pii.examples import generate_examples
from farehouse.llm.pii.model import MAX_EXAMPLES, fit_span_model
from farehouse.llm.pii.redaction import find_personal_data, redact
from farehouse.llm.queries import personal_data_spans
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
    uses_python_udf,
    read_sample_texts,
    count_shuffles,
)


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def certain(text: str | None) -> list[dict]:
    spans = [
        {"kind": kind, "start": match.start(), "end": match.end()}
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span["start"])


def test_rule_based_spans_match_reference_and_are_always_retained(spark):
    rng = random.Random(1)
    fragments = [
        "a@b.c",
        "1.2.3.4",
        "255.",
        "256",
        "0007",
        "4111 1111 1111 1111",
        "+1 (555) 010-0199",
    ]
    fragments += [*"@.-+_ 😀é\n0", "order ", "30569309025904"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(1500)
    ] + EDGE_CASE_TEXTS
    for row in collect_sorted_by_id(
        find_personal_data(create_documents_df(spark, texts))
    ):
        assert row["certain_spans"] == certain(row["text"]), row["text"]
        retained_spans = [span for span in row["spans"] if span in row["certain_spans"]]
        assert retained_spans == row["certain_spans"]


def test_redacts_based_on_format_and_context(spark):
    key = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    expected_redactions = {
        "😀 Mail jo.doe@example.com, or 10.0.0.1.": "😀 Mail [EMAIL], or [IP].",
        "Reach me as jodoe [at] example [dot] org today": "Reach me as [EMAIL] today",
        "Ring (555) 010-0199 after six": "Ring [PHONE] after six",
        "so +1 (555) 010-0199 192.0.2.17 and": "so [PHONE] [IP] and",
        "Tel: 2025550143": "Tel: [PHONE]",
        "paid by 4111 1111 1111 1112 then": "paid by [CARD] then",
        "use 4111 1111 1111 1111 09/27 now": "use [CARD] 09/27 now",
        "Ring 202-555-0143 24 hours a day": "Ring [PHONE] 24 hours a day",
        f"with AKIA{'QWERTZUI' * 2} set": "with [SECRET] set",
        "so +1 (555) 010-0199 4111111111111111 and": "so [PHONE] [CARD] and",
        "set password=0123b434b15ae55e67 once": "set password=[SECRET] once",
        "My SSN is 219-09-9999.": "My SSN is [SSN].",
        "Pay to DE89 3704 0044 0532 0130 00 now": "Pay to [IBAN] now",
        "from 2001:db8:85a3::8a2e:34 came": "from [IP] came",
        f'token = "{key}" here': 'token = "[SECRET]" here',
        "\N{ZERO WIDTH NO-BREAK SPACE}x 1.2.3.4@b.co": "\N{ZERO WIDTH NO-BREAK SPACE}x [EMAIL]",
    }
    non_pii_texts = [
        f"Fixed in commit {key}.",
        "Your order 2025550143 has left.",
        "Tracking number 4111111111111112",
        "On 2024-03-15 at 12:30:45, or on 15.03.2024, pi was 3.14159265358979.",
        "From 1999-2004 it had 1 250 000 readers.",
        "Install leftpad@latest from docs/release_2024/notes.",
        "ISBN 978-3-161-48410-0",
        generate_text(1, 200),
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_sorted_by_id(
        redact(create_documents_df(spark, [*expected_redactions, *non_pii_texts]))
    )
    assert [row["text"] for row in rows] == [
        *expected_redactions.values(),
        *non_pii_texts,
    ]


def test_model_generalizes_to_held_out_examples(spark):
    held_out_df = generate_examples(spark, MAX_EXAMPLES + 2000).offset(MAX_EXAMPLES)
    rows = find_personal_data(held_out_df.withColumnRenamed("spans", "true")).collect()
    detected = [set(row.true) <= set(row.spans) for row in rows if row.true]
    unflagged = [row.spans == row.certain_spans for row in rows if not row.true]
    assert sum(detected) > 0.97 * len(detected) and sum(unflagged) > 0.95 * len(
        unflagged
    )


def test_redaction_avoids_quadratic_time_on_long_words_and_many_spans(spark):
    long_runs = ["a" * 300_000 + " 1", "7" * 300_000, "1." * 2 + "1" * 300_000]
    rows = collect_sorted_by_id(
        redact(
            create_documents_df(
                spark, [*long_runs, "a@" + "b." * 100_000, "at 10.0.0.1, " * 10_000]
            )
        )
    )
    assert [row["text"] for row in rows] == [
        *long_runs,
        "[EMAIL].",
        "at [IP], " * 10_000,
    ]


def test_redaction_preserves_rows_and_columns_without_udf_or_shuffle(spark):
    conflicting_cols = {name: lit(0) for name in ("n_chars", "spans", "row", "certain")}
    docs_df = create_documents_df(spark, ["to a@b.co", "to a@b.co", None]).withColumns(
        conflicting_cols
    )
    redacted_df = redact(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert not uses_python_udf(redacted_df) and count_shuffles(redacted_df) == 0
    assert [row["n_chars"] for row in collect_sorted_by_id(redacted_df)] == [
        10,
        10,
        None,
    ]
    assert find_personal_data(docs_df.limit(0)).collect() == []


def test_fit_raises_without_negative_examples(spark):
    with pytest.raises(ValueError, match="look-alikes"):
        fit_span_model(generate_examples(spark, 0))


def test_report_counts_rule_based_spans_and_does_not_flag_plain_text(spark, sample_dir):
    for text, row in zip(
        read_sample_texts(sample_dir),
        collect_sorted_by_id(personal_data_spans(spark, sample_dir)),
    ):
        spans = certain(text)
        assert all(
            row[f"n_{kind}"] == [span["kind"] for span in spans].count(kind)
            for kind in REFERENCE_RULES
        )
        expected_spans = {"{kind}:{start}:{end}".format(**span) for span in spans}
        assert expected_spans <= set(row["spans"].split(","))
        assert re.search("[0-9]{3}|@|[0-9.]{7}", text) or not row["spans"]
