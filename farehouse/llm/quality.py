"""Quality filtering: remove non-prose lines, then filter documents by how much was removed.

A page with a menu and a copyright line is cleaned and retained, while one made up mostly of such
lines is dropped. All logic uses built-in expressions within a row, so there is no shuffle. Lines
are split on line feeds and words on ASCII whitespace.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from farehouse.llm.columns import (
    let,
    make_struct,
    sanitize_text,
    with_struct_fields,
    unpack_row_with_text,
)

LINE_RULES = ("boilerplate", "navigation", "punctuation")
WINDOW_WORDS = 5

# Phrases from legal, cookie and JavaScript notices in English, German, French and Spanish.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "licensed under",
    "released under the",
    "privacy policy",
    "cookie policy",
    "terms of use",
    "terms of service",
    "uses cookies",
    "use cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
    "alle rechte vorbehalten",
    "datenschutzerklärung",
    "tous droits réservés",
    "politique de confidentialité",
    "todos los derechos reservados",
    "política de privacidad",
)

# Common link and button labels.
NAVIGATION_PHRASES = (
    "home",
    "menu",
    "search",
    "log in",
    "sign in",
    "sign up",
    "next page",
    "previous page",
    "read more",
    "share this",
    "back to top",
    "skip to content",
)

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_NOISE = rf"{_SYMBOL}|[!?](?=[!?])"
_SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]*+(?:\s|$)|[。！？]"""
_MENU_SEPARATOR = r"[|›•·]| > "


@dataclass(frozen=True)
class QualityRules:
    """Line and document quality thresholds. A line fails on the first matching rule below.

    ``boilerplate``: it has at most ``notice_chars`` characters and contains a boilerplate phrase.
    ``navigation``: it is a navigation phrase, or separators split it into items that average at
    most ``menu_item_words`` words.
    ``punctuation``: it has no sentence terminator, or more than ``noise_per_word`` symbols and
    repeated punctuation marks per word.
    """

    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    navigation_phrases: tuple[str, ...] = NAVIGATION_PHRASES
    notice_chars: int = 200
    menu_item_words: float = 3
    noise_per_word: float = 0.4
    min_words: int = 10
    max_repeated_percent: int = 20
    max_lost_share: float = 0.5


def assess_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Add quality metrics, the cleaned text and a pass/fail flag to each document.

    Metrics on the original text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words covered by a
    repeated 5-gram). ``base_failed`` is true if there are too few words or too many repeated words.

    Cleaning results: failed line counts per rule, such as ``n_navigation_lines``, ``lost_share``
    (the fraction of line characters removed) and ``cleaned_text``. Blank lines are preserved.
    ``kept`` is false if ``base_failed`` is true or too much was removed, so null or empty text,
    whose counts are all 0, is rejected.
    """
    return with_struct_fields(
        docs, let(sanitize_text(text_col), lambda text: _assess_text(text, rules))
    )


def filter_and_clean(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Return documents that pass ``assess_quality``, with their input columns and cleaned text."""
    assessed_df = assess_quality(
        docs.select(struct("*").alias("row"), col(text_col).alias("text")), rules
    )
    return unpack_row_with_text(
        assessed_df.where("kept"), text_col, col("cleaned_text")
    )


def first_failed_line_rule(
    line: Column, rules: QualityRules = QualityRules()
) -> Column:
    """Return the name of the first rule that a line fails, or null if it passes."""
    # The word count is evaluated only for the few lines that contain a separator or noise.
    n_words = regexp_count(line, lit(_WORD))
    is_menu = let(
        regexp_count(line, lit(_MENU_SEPARATOR)),
        lambda n_separators: (n_separators > 0)
        & (n_words - n_separators <= rules.menu_item_words * (n_separators + 1)),
    )
    is_noisy = let(
        regexp_count(line, lit(_NOISE)),
        lambda n_noise_chars: (n_noise_chars > 0)
        & (n_noise_chars > rules.noise_per_word * n_words),
    )
    is_short = length(line) <= rules.notice_chars
    has_boilerplate = line.rlike(
        rf"(?iu)\b(?:{_build_phrase_pattern(rules.boilerplate_phrases)})\b"
    )
    is_nav_label = line.rlike(
        rf"(?iuU)^\W*(?:{_build_phrase_pattern(rules.navigation_phrases)})\W*$"
    )
    return (
        when(~line.rlike(_WORD), lit(None))
        .when(is_short & has_boilerplate, "boilerplate")
        .when(is_menu | (is_short & is_nav_label), "navigation")
        .when(~line.rlike(_SENTENCE_END) | is_noisy, "punctuation")
    )


def _build_phrase_pattern(phrases: tuple[str, ...]) -> str:
    return "|".join(map(re.escape, phrases)) or "(?!)"


def _assess_text(text: Column, rules: QualityRules) -> Column:
    def build_assessment(counts: Column, lines: Column) -> Column:
        non_blank_lines = F.filter(lines["line"], lambda line: line.rlike(_WORD))
        valid_lines = F.filter(lines, lambda line: line["fault"].isNull())["line"]
        total_chars = _total_length(lines["line"])
        removed_fraction = (total_chars - _total_length(valid_lines)) / greatest(
            total_chars, lit(1)
        )
        base_failed = (counts["words"] < rules.min_words) | (
            100 * counts["repeated"] > rules.max_repeated_percent * counts["words"]
        )
        return make_struct(
            n_words=counts["words"],
            word_chars=counts["chars"],
            n_symbols=regexp_count(text, lit(_SYMBOL)).cast("long"),
            n_dup_lines=let(
                non_blank_lines,
                lambda values: _array_size(values)
                - _array_size(array_distinct(values)),
            ),
            n_repeat_words=counts["repeated"],
            base_failed=base_failed,
            kept=~base_failed & (removed_fraction <= rules.max_lost_share),
            **{
                f"n_{rule}_lines": _count_occurrences(lines["fault"], rule)
                for rule in LINE_RULES
            },
            lost_share=removed_fraction,
            cleaned_text=array_join(valid_lines, "\n"),
        )

    word_counts = let(
        regexp_extract_all(text, lit(_WORD), 0),
        lambda words: make_struct(
            words=_array_size(words),
            chars=_total_length(words),
            repeated=_count_repeated_words(words),
        ),
    )
    checked_lines = transform(
        split(text, "\n"),
        lambda line: make_struct(line=line, fault=first_failed_line_rule(line, rules)),
    )
    return let(
        word_counts,
        lambda counts: let(
            checked_lines, lambda lines: build_assessment(counts, lines)
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. Sorting finds duplicates in O(n log n) instead of O(n^2)."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_ngram, next_ngram = (
                get(sorted_ngrams, i + offset)["window"] for offset in (-1, 1)
            )
            return (entry["window"] == prev_ngram) | (entry["window"] == next_ngram)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(WINDOW_WORDS)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_from_ngrams(ngrams: Column) -> Column:
        sorted_ngrams = sort_array(
            transform(ngrams, lambda ngram, i: make_struct(window=ngram, start=i))
        )
        has_duplicates = size(array_distinct(ngrams)) < size(ngrams)
        return when(
            has_duplicates,
            let(let(sorted_ngrams, find_duplicate_starts), count_covered_words),
        )

    ngrams = transform(
        sequence(lit(0), size(words) - WINDOW_WORDS),
        lambda i: concat_ws(
            " ", *(words[i + offset] for offset in range(WINDOW_WORDS))
        ),
    )
    n_repeated = when(size(words) > WINDOW_WORDS, let(ngrams, count_from_ngrams))
    return coalesce(n_repeated, lit(0)).cast("long")


def _array_size(values: Column) -> Column:
    return size(values).cast("long")


def _count_occurrences(values: Column, target: str) -> Column:
    return _array_size(F.filter(values, lambda value: value == target))


def _total_length(texts: Column) -> Column:
    return length(array_join(texts, "")).cast("long")
