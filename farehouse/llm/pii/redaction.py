"""Detect and redact PII within each row, without a shuffle."""

import codecs

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    decode,
    encode,
    explode,
    expr,
    get,
    greatest,
    inline,
    length,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from farehouse.llm.columns import (
    let,
    columns_except,
    make_struct,
    prefix_scan,
    sanitize_text,
    unpack_row_with_text,
)
from farehouse.llm.pii.candidates import certain_spans, extract_candidate_spans
from farehouse.llm.pii.kinds import PREFILTER_PATTERN, ENTITY_TYPES
from farehouse.llm.pii.model import SpanModel, default_model


def find_personal_data(
    docs: DataFrame, model: SpanModel | None = None, text_col: str = "text"
) -> DataFrame:
    """Add ``certain_spans`` (strict matches) and ``spans`` (those plus model-selected candidates).

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Both arrays are
    sorted by start, then in ``ENTITY_TYPES`` order. Spans may overlap, but a model-selected span is
    never contained in another span. Null or empty text yields no spans.
    """
    detected_df = _detect_spans(
        docs, columns_except(docs, ["certain_spans", "spans"]), model, text_col
    )
    return detected_df.select(
        "row.*",
        _with_entity_names("certain").alias("certain_spans"),
        _with_entity_names("spans").alias("spans"),
    )


def redact(
    docs: DataFrame, model: SpanModel | None = None, text_col: str = "text"
) -> DataFrame:
    """Replace each span from ``find_personal_data`` with a type placeholder such as ``[EMAIL]``.

    All rows are returned. Overlapping spans are merged and take the entity type of the first. Null
    text and text without PII are unchanged. ``n_chars`` is recomputed if the column exists.
    """
    detected_df = _detect_spans(docs, columns_except(docs, []), model, text_col)
    original_text = col("row")[text_col]
    spans = col("spans")
    redacted_text = when(
        size(spans) > 0, _redact_spans(make_valid_utf8(original_text), spans)
    )
    redacted_df = detected_df.select(
        "row", coalesce(redacted_text, original_text).alias("redacted")
    )
    return unpack_row_with_text(redacted_df, text_col, col("redacted"))


def _detect_spans(
    docs: DataFrame,
    passthrough_cols: list[Column],
    model: SpanModel | None,
    text_col: str,
) -> DataFrame:
    model = model or default_model(docs.sparkSession)
    prefiltered_text = let(
        sanitize_text(text_col),
        lambda text: when(text.rlike(PREFILTER_PATTERN), text).otherwise(""),
    )
    matches = let(
        prefiltered_text,
        lambda text: make_struct(
            certain=certain_spans(text), proposed=extract_candidate_spans(text)
        ),
    )
    thresholds = ", ".join(f"{threshold!r}D" for threshold in model.thresholds)
    selected = expr(
        f"filter(proposed, candidate -> {model.probability}"
        f" >= array({thresholds})[candidate.span.kind]).span"
    )
    spans = _combine_spans(col("certain"), selected)
    matches_df = docs.select(
        struct(*passthrough_cols).alias("row"), inline(array(matches))
    )
    return matches_df.select("row", "certain", explode(array(spans)).alias("spans"))


def _with_previous_max_end(spans: Column) -> Column:
    """Pair each ``span`` in a start-sorted array with ``reach``, the max end of preceding spans."""
    return let(
        prefix_scan(spans["end"], greatest),
        lambda max_ends: transform(
            spans,
            lambda span, i: make_struct(
                span=span, reach=zeroifnull(get(max_ends, i - 1))
            ),
        ),
    )


def _combine_spans(certain: Column, selected: Column) -> Column:
    """Return certain spans plus selected spans not nested in another, sorted by start and kind."""
    keyed_spans = transform(
        concat(certain, selected),
        lambda span, i: make_struct(
            start=span["start"], back=-span["end"], at=i, end=span["end"], own=span
        ),
    )
    retained = F.filter(
        let(sort_array(keyed_spans), _with_previous_max_end),
        lambda entry: (entry["span"]["at"] < size(certain))
        | (entry["span"]["end"] > entry["reach"]),
    )
    return sort_array(retained["span"]["own"])


def _redact_spans(text: Column, spans: Column) -> Column:
    # Fixed-width UTF-32 allows slicing by offset; in UTF-8 each slice would scan from the start.
    def slice_text(utf32_bytes: Column, start: Column, end: Column) -> Column:
        segment = utf32_bytes.substr(4 * start + 1, 4 * (end - start))
        return decode(concat(lit(codecs.BOM_UTF32_BE), segment), "UTF-32")

    def build_redacted_text(utf32_bytes: Column) -> Column:
        leading_spans = F.filter(
            _with_previous_max_end(spans),
            lambda entry: entry["span"]["start"] >= entry["reach"],
        )
        segments = transform(
            leading_spans,
            lambda entry: concat(
                slice_text(utf32_bytes, entry["reach"], entry["span"]["start"]),
                lit([f"[{entity.name.upper()}]" for entity in ENTITY_TYPES])[
                    entry["span"]["kind"]
                ],
            ),
        )
        trailing_text = slice_text(utf32_bytes, array_max(spans["end"]), length(text))
        return concat(array_join(segments, ""), trailing_text)

    return let(encode(text, "UTF-32"), build_redacted_text)


def _with_entity_names(spans: str) -> Column:
    names = lit([entity.name for entity in ENTITY_TYPES])
    return transform(
        spans,
        lambda span: make_struct(
            kind=names[span["kind"]], start=span["start"], end=span["end"]
        ),
    )
