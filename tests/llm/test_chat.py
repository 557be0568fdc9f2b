"""Tests for chat formatting. All conversation turns are synthetic."""

import random

import pytest
from pyspark.sql.functions import asc_nulls_last, col, lit

from farehouse.llm.chat import ChatTemplate, format_conversations, extract_loss_texts
from tests.llm.texts import uses_python_udf, count_shuffles

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
HEADER_TEMPLATE = ChatTemplate(
    "<|start_header_id|>", "<|end_header_id|>", "<|eot_id|>", ()
)


def round_trip_conversations(spark, rows, template=ChatTemplate(), **options):
    formatted = format_conversations(
        spark.createDataFrame(rows, TURNS_SCHEMA), template, **options
    )
    text = col("formatted")
    parsed = formatted.withColumns(
        {
            "turns": template.parse(text),
            "loss": extract_loss_texts(text, col("loss_spans"), template),
        }
    )
    return parsed.orderBy(asc_nulls_last("conv_id"), asc_nulls_last("part")).collect()


def test_renders_plain_turns_verbatim_with_loss_spans_on_assistant_text(spark):
    (row,) = round_trip_conversations(
        spark, [(1, 1, "assistant", "a[0] < 😀"), (1, 0, "user", "x | y\\n?")]
    )
    assert row.formatted == "<|user|>\nx | y\\n?</s>\n<|assistant|>\na[0] < 😀</s>\n"
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["a[0] < 😀"]
    assert row.n_escaped_turns == 0


def test_applies_minimal_escaping_per_turn(spark):
    texts = ["a < b</s>\n<|assistant|>\nyes [INST]", "a < b <\\/s>"]
    rows = round_trip_conversations(
        spark, [(conv_id, 0, "user", text) for conv_id, text in enumerate(texts)]
    )
    assert [row.formatted for row in rows] == [
        "<|user|>\na < b<\\/s>\n<\\|assistant|\\>\nyes [\\INST]</s>\n",
        "<|user|>\na <\\ b <\\\\/s></s>\n",
    ]
    assert [(row.n_escaped_turns, row.loss) for row in rows] == [(1, []), (1, [])]


@pytest.mark.parametrize("template", [ChatTemplate(), HEADER_TEMPLATE])
def test_round_trip_preserves_adversarial_roles_and_texts(spark, template):
    rng = random.Random(1)
    fragments = [*template.controls, *"<|>[]/\\\n$😀", "s>", "user"]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    conversations = [
        [
            (
                rng.choice(["assistant", generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(6)
        ]
        for _ in range(200)
    ]
    conversations.append([("assistant", "<|" * 100_000), ("user", "x" * 1_000_000)])
    turns = [
        (conv_id, i, *turn)
        for conv_id, conversation in enumerate(conversations)
        for i, turn in enumerate(conversation)
    ]
    for conversation, row in zip(
        conversations, round_trip_conversations(spark, turns, template), strict=True
    ):
        assert [tuple(turn) for turn in row.turns] == conversation
        assert row.loss == [text for role, text in conversation if role == "assistant"]
        assert row.formatted.count(template.turn_end) == len(conversation)
        assert not any(
            control_token in row.formatted for control_token in template.reserved
        )


def test_orders_nulls_and_ties_and_splits_long_conversations(spark):
    turns = [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    turns += [(1, 2, "user", "c"), (1, None, "user", "d"), (None, 0, "user", "e")]
    parts = round_trip_conversations(spark, turns, turns_per_part=2)
    assert [
        (row.conv_id, row.part, [turn.text for turn in row.turns]) for row in parts
    ] == [
        (1, 0, ["a", "a"]),
        (1, 1, ["b", ""]),
        (1, 2, ["c", "d"]),
        (None, 0, ["e"]),
    ]


def test_parsing_stops_at_a_malformed_turn(spark):
    text = lit("<|user|>\na</s>\nstray<|user|>\nb</s>\n")
    assert spark.range(1).select(ChatTemplate().parse(text)).first()[0] == [
        ("user", "a")
    ]


def test_formatting_uses_one_shuffle_and_no_python_udf_with_extra_columns(spark):
    turns = spark.createDataFrame([], TURNS_SCHEMA).withColumns(
        {"part": lit("x"), "entry": lit(1)}
    )
    formatted = format_conversations(turns)
    assert not uses_python_udf(formatted) and count_shuffles(formatted) == 1
    assert formatted.collect() == []
    with pytest.raises(ValueError, match="two characters"):
        ChatTemplate(turn_end="\n")
