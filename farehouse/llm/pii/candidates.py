"""Extract definite and candidate PII spans from text, and compute candidate features.

A span has a ``kind`` (an index into ``ENTITY_TYPES``), a ``start`` and an exclusive ``end``.
Offsets are in code points.
"""

import operator
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    transform,
    when,
)

from farehouse.llm.columns import let, make_struct, prefix_scan
from farehouse.llm.pii.kinds import NON_PII_CUES, ENTITY_TYPES, EntityType

CONTEXT_CHARS = 40

# Format features: the number of matches of each pattern in the candidate value.
_FORMAT_COUNT_PATTERNS = {
    "characters": "(?s).",
    "digits": "[0-9]",
    "lower_case": r"\p{Ll}",
    "upper_case": r"\p{Lu}",
    "digit_groups": "[0-9]+",
    "final_digits": "[0-9](?=[0-9]{0,7}$)",
    "lone_digits": r"(?<![0-9])[0-9](?![0-9])",
    "digits_after_letters": "[A-Za-z][0-9]",
    "words": "[a-z]{4,}",
    "dots": r"\.",
    "dashes": "-",
    "spaces": " ",
    "colons": ":",
    "slashes": "/",
    "dialling_prefix": "^[+(]|^0[^A-Za-z]*+$",
    "phone_ending": "(?:^|[^0-9])[0-9]{3}[ .-][0-9]{4}$",
    "date": r"^(?:19|20)[0-9]{2}[ ./-]|^[0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)[0-9]{2}",
    "ends_in_letter": r"\p{L}$",
}


def _build_cue_pattern(cues: Sequence[str]) -> str:
    """Build a regex matching any cue word near the end of the context, with no digit after it."""
    return rf"(?iu)(?<!\p{{L}})(?:{'|'.join(map(re.escape, cues))})(?!\p{{L}})[^0-9]{{0,24}}\z"


# Context features: whether each pattern matches the text before or after the candidate.
_LEFT_CONTEXT_PATTERNS = {
    "impersonal_cue": _build_cue_pattern(NON_PII_CUES),
    "assigned": r"""[=:] ?["']?\z""",
    "glued_before": r"(?:[\w$€£/]|\w[.,-])\z",
}
_RIGHT_CONTEXT_PATTERNS = {
    "glued_after": r"^[./:-]?\w",
    "number_after": r"^ [0-9]{1,4}(?![0-9.])",
}


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches with ``start``, ``end``, ``value`` and context.

    Spark does not report match offsets, so they come from a cumulative sum of the lengths of the
    matches and the gaps between them.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        lengths = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return transform(
            prefix_scan(lengths, operator.add),
            lambda end, i: make_struct(
                start=end - length(values[i]),
                end=end,
                value=values[i],
                before=right(gaps[i], lit(CONTEXT_CHARS)),
                after=left(gaps[i + 1], lit(CONTEXT_CHARS)),
            ),
        )

    def locate_matches(values: Column) -> Column:
        gaps = when(size(values) > 0, split(text, pattern))
        return let(gaps, lambda gaps: build_matches(values, gaps))

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def certain_spans(text: Column) -> Column:
    """Return the valid matches of each entity type's strict pattern, sorted by start and kind."""

    def find_entity_spans(type_index: int, entity: EntityType) -> Column:
        valid_matches = F.filter(
            find_matches(text, entity.certain),
            lambda match: entity.valid(match["value"]),
        )
        return transform(
            valid_matches,
            lambda match: span(match["start"], lit(type_index), match["end"]),
        )

    return sort_array(
        concat(
            *(
                find_entity_spans(i, entity)
                for i, entity in enumerate(ENTITY_TYPES)
                if entity.certain
            )
        )
    )


def extract_candidate_spans(text: Column) -> Column:
    """Return the ``span`` and ``features`` of all candidates of every type. Spans may overlap."""

    def find_candidates(type_index: int, entity: EntityType) -> Column:
        return transform(
            concat(*(find_matches(text, pattern) for pattern in entity.proposals)),
            lambda match: make_struct(
                match=match,
                kind=lit(type_index),
                valid=entity.valid(match["value"]),
                cued=match["before"].rlike(_build_cue_pattern(entity.cues)),
            ),
        )

    def featurize(candidate: Column) -> Column:
        match = candidate["match"]
        features = [
            *(candidate[name] for name in ("kind", "valid", "cued")),
            *(
                regexp_count(match["value"], lit(regex))
                for regex in _FORMAT_COUNT_PATTERNS.values()
            ),
            *map(match["before"].rlike, _LEFT_CONTEXT_PATTERNS.values()),
            *map(match["after"].rlike, _RIGHT_CONTEXT_PATTERNS.values()),
        ]
        return make_struct(
            span=span(match["start"], candidate["kind"], match["end"]),
            features=array(*(feature.cast("double") for feature in features)),
        )

    return transform(
        concat(*(find_candidates(i, entity) for i, entity in enumerate(ENTITY_TYPES))),
        featurize,
    )


def span(start: Column, kind: Column, end: Column) -> Column:
    return make_struct(start=start, kind=kind, end=end)
