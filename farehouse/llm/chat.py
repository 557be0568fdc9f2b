"""Rendering conversations as training text that parses back into the same turns.

A turn whose text holds a control string could end itself early and forge the next one. So each turn
is rendered, parsed again and compared with its source, and is escaped more heavily until the two
agree: not at all, then its control strings, then every character that could begin one. An escape
is a backslash after such a character. Ordinary turns thus stay exactly as they were written.
Everything is built-in expressions, and all but very long conversations are shuffled once.
"""

import operator
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    inline,
    isnull,
    length,
    lit,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    transform,
    when,
    zip_with,
)

from farehouse.llm.columns import let, make_struct, prefix_scan, sanitize_text
from farehouse.operators.frames import join_null_safe
from farehouse.operators.sequence import with_position_and_next
from farehouse.storage.scratch import materialize

TURNS_PER_PART = 256


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``turn_start role role_end``, a line feed, ``text turn_end`` and a line feed.

    ``reserved`` are further strings that a tokenizer would take for control tokens.
    """

    turn_start: str = "<|"
    role_end: str = "|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def header(self, role: Column) -> Column:
        return concat(lit(self.turn_start), role, lit(f"{self.role_end}\n"))

    def render(self, turn: Column) -> Column:
        """One turn, from a struct whose ``role`` and ``text`` are escaped as far as they need."""
        return concat(
            self.header(turn["role"]), turn["text"], lit(f"{self.turn_end}\n")
        )

    def parse(self, formatted: Column) -> Column:
        """The ``role`` and ``text`` of each turn, unescaped, up to the first that is malformed.

        Content runs to the next control string and is never given back, so there is one reading.
        """
        content = f"((?:[^{self._leads}]++|(?!{self._any_control})[{self._leads}])*+)"
        start, middle, end = map(
            re.escape, (self.turn_start, self.role_end, self.turn_end)
        )
        grammar = lit(rf"\G{start}{content}{middle}\n{content}{end}\n")
        return zip_with(
            regexp_extract_all(formatted, grammar, 1),
            regexp_extract_all(formatted, grammar, 2),
            lambda role, text: make_struct(
                role=self.unescape(role), text=self.unescape(text)
            ),
        )

    def unescape(self, content: Column) -> Column:
        return regexp_replace(content, rf"([{self._leads}])\\", "$1")

    def escape(self, turn: Column) -> Column:
        """A turn's ``role`` and ``text`` at the lowest ``level`` of escaping that parses back."""

        def attempt(level: int, pattern: str | None) -> Column:
            role, text = (
                regexp_replace(turn[name], pattern, r"$0\\") if pattern else turn[name]
                for name in ("role", "text")
            )
            return let(
                make_struct(role=role, text=text, level=lit(level)),
                lambda escaped: when(
                    self.parse(self.render(escaped)) == array(turn), escaped
                ),
            )

        ladder = None, f"(?={self._any_control})[{self._leads}]", f"[{self._leads}]"
        return coalesce(
            *(attempt(level, pattern) for level, pattern in enumerate(ladder))
        )

    @property
    def _leads(self) -> str:
        return re.escape("".join(sorted({control[0] for control in self.controls})))

    @property
    def _any_control(self) -> str:
        return "|".join(map(re.escape, self.controls))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, the ``formatted`` text, its ``loss_spans`` and
    ``n_escaped_turns``. The spans cover the texts of ``loss_role``, with ``start`` and exclusive
    ``end`` in code points. Each ``turns_per_part`` turns make a part, numbered from 0, so an
    endless conversation is spread over many rows and tasks; its text is that of its parts in order.

    A null role or text is empty. Rows with equal turn numbers all stay, ordered by role and text.
    Rows without a turn number come last, and rows without an id make one conversation. Other
    columns are not read.
    """
    source = make_struct(role=sanitize_text("role"), text=sanitize_text("text"))
    entry = make_struct(is_last=isnull("turn"), number=col("turn"), source=source)
    entries = _with_part(turns.select("conv_id", entry.alias("entry")), turns_per_part)
    parts = entries.groupBy("conv_id", "part").agg(
        collect_list("entry").alias("entries")
    )

    def assemble(sources: Column) -> Column:
        escaped = transform(sources, lambda turn: template.escape(turn))
        return let(
            escaped,
            lambda safe: _assemble_conversation(sources, safe, template, loss_role),
        )

    assembled = let(sort_array("entries")["source"], assemble)
    return parts.select("conv_id", "part", inline(array(assembled)))


def extract_loss_texts(
    formatted: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """What stands under each span of a loss mask, unescaped."""
    return transform(
        spans,
        lambda span: template.unescape(
            formatted.substr(span["start"] + 1, span["end"] - span["start"])
        ),
    )


def _with_part(entries: DataFrame, turns_per_part: int) -> DataFrame:
    """Only conversations of several parts need their turns numbered, which range slices do."""
    key = ["conv_id"]
    sizes = entries.groupBy(*key).count()
    long = materialize(sizes.where(col("count") > turns_per_part).select(*key), "long")
    if long.isEmpty():
        return entries.withColumn("part", lit(0).cast("long"))
    short = join_null_safe(entries, long, key, "left_anti").withColumn(
        "position", lit(1)
    )
    numbered = with_position_and_next(
        join_null_safe(entries, long, key, "semi"), key, ["entry"]
    )
    part = floor((col("position") - 1) / turns_per_part)
    return short.unionByName(numbered.drop("next")).withColumn("part", part)


def _assemble_conversation(
    sources: Column, escaped: Column, template: ChatTemplate, loss_role: str
) -> Column:
    def verified(formatted: Column) -> Column:
        failure = raise_error(
            lit("a conversation does not parse back under this template")
        )
        return when(template.parse(formatted) == sources, formatted).otherwise(failure)

    def text_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(f"{template.turn_end}\n")
        return make_struct(start=end - length(turn["text"]), end=end)

    def with_mask(rendered: Column) -> Column:
        ends = prefix_scan(transform(rendered, lambda turn: length(turn)), operator.add)
        spans = zip_with(escaped, ends, text_span)
        return make_struct(
            formatted=let(array_join(rendered, ""), verified),
            loss_spans=F.filter(spans, lambda _, at: sources[at]["role"] == loss_role),
            n_escaped_turns=size(array_remove(escaped["level"], 0)).cast("long"),
        )

    return let(transform(escaped, lambda turn: template.render(turn)), with_mask)
