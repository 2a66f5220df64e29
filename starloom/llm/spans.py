"""Find, list and mask text spans using only built-in SQL functions.

A span is the half-open interval [``start``, ``end``), in zero-based code point offsets.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from starloom.llm.arrays import let, prefix_scan

# Builds extra span fields from the matched value and the text before and after it, up to the adjacent matches.
SpanDescriber = Callable[[Column, Column, Column], list[Column]]

_BLOCK_CHARS = 256


@dataclass(frozen=True)
class Detector:
    """A Java regex, which must not match the empty string, and an optional validator for the matched values.

    The value is capture group ``group``, which must end the match. A span covers the value, or the entire match if
    ``whole_match`` is set. ``hint`` is a cheaper prefilter regex that must match every text containing an accepted
    value. Other texts skip the full search.
    """

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] | None = None
    group: int = 0
    hint: str | None = None
    whole_match: bool = False


def _run_detector(
    text: Column, detector: Detector, rank: int, describe: SpanDescriber
) -> Column:
    def extract_group(group: int) -> Column:
        return regexp_extract_all(text, lit(detector.pattern), group)

    def build_spans(
        matches: Column, values: Column, gaps: Column, ends: Column
    ) -> Column:
        def build_span(value: Column, i: Column) -> Column:
            fields = struct(
                (
                    ends[i] - F.length(matches[i] if detector.whole_match else value)
                ).alias("start"),
                lit(rank).alias("rank"),
                ends[i].alias("end"),
                lit(detector.kind).alias("kind"),
                *describe(value, gaps[i], gaps[i + 1]),
            )
            return when(detector.accepts(value), fields) if detector.accepts else fields

        return F.filter(transform(values, build_span), lambda span: span.isNotNull())

    def locate_matches(matches: Column, gaps: Column) -> Column:
        # No built-in returns all match offsets, so derive them from a prefix sum of the match and gap lengths.
        segment_lengths = transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        values = extract_group(detector.group) if detector.group else matches
        return let(
            prefix_scan(segment_lengths, operator.add),
            lambda ends: build_spans(matches, values, gaps, ends),
        )

    def locate_if_matched(matches: Column) -> Column:
        return when(
            size(matches) > 0,
            let(
                split(text, detector.pattern),
                lambda gaps: locate_matches(matches, gaps),
            ),
        )

    spans = let(extract_group(0), locate_if_matched)
    return coalesce(
        when(text.rlike(detector.hint), spans) if detector.hint else spans, array()
    )


def find_spans(
    text: Column, detectors: Sequence[Detector], describe: SpanDescriber
) -> Column:
    """Return each detector's leftmost non-overlapping matches that pass validation, sorted by start, then detector.

    Each span is a struct of ``start``, ``rank`` (the detector's index), ``end``, ``kind`` and the ``describe`` fields.
    """
    return sort_array(
        concat(
            *(
                _run_detector(text, detector, rank, describe)
                for rank, detector in enumerate(detectors)
            )
        )
    )


def _substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    """Extract a substring from text blocks. ``substring`` on the full text would scan from the start on every call."""
    first_block, last_block = (
        (offset / _BLOCK_CHARS).cast("int") for offset in (start, end)
    )
    block_text = array_join(
        transform(sequence(first_block, last_block), lambda i: get(blocks, i)), ""
    )
    return substr(block_text, start % _BLOCK_CHARS + 1, end - start)


def _mask_text(
    text: Column, spans: Column, tag_fn: Callable[[Column], Column]
) -> Column:
    """Replace each span with a tag. Spans must be sorted by start; overlapping spans merge under the first tag."""

    def replace_spans(sorted_spans: Column, max_ends: Column, blocks: Column) -> Column:
        def mask_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            return when(
                span["start"] >= prev_end,
                concat(
                    _substring_from_blocks(blocks, prev_end, span["start"]),
                    tag_fn(span),
                ),
            )

        return concat(
            array_join(transform(sorted_spans, mask_segment), ""),
            substr(text, array_max(max_ends) + 1),
        )

    def build_masked_text(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(
            transform(sorted_spans, lambda span: span["end"]), greatest
        )
        blocks = regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0)
        return let(
            max_ends,
            lambda ends: let(
                blocks,
                lambda text_blocks: replace_spans(sorted_spans, ends, text_blocks),
            ),
        )

    return let(spans, build_masked_text)


def mask_documents(
    df: DataFrame, spans: Column, tag_fn: Callable[[Column], Column]
) -> DataFrame:
    """Unpack the ``carried`` struct, masking the spans in its text and updating ``n_chars`` if present.

    Span offsets refer to the text after invalid UTF-8 is replaced, so text with spans is sanitized before masking.
    """
    original_text = col("carried.text")
    masked_text = when(
        size(spans) > 0, _mask_text(make_valid_utf8(original_text), spans, tag_fn)
    ).otherwise(original_text)
    row_schema = df.schema["carried"].dataType
    updated_row = col("carried").withField("text", col("text"))
    if "n_chars" in row_schema.names:
        length = F.length("text").try_cast(row_schema["n_chars"].dataType)
        text_changed = col("text") != col("carried.text")
        updated_row = updated_row.withField(
            "n_chars", when(text_changed, length).otherwise(col("carried.n_chars"))
        )
    return (
        df.select("carried", masked_text.alias("text"))
        .select(updated_row.alias("carried"))
        .select("carried.*")
    )


def count_where(spans: Column, field: str, value: str) -> Column:
    return size(F.filter(spans, lambda span: span[field] == value)).cast("long")


def span_summary(
    base_spans: Column, spans: Column, detectors: Sequence[Detector]
) -> list[Column]:
    """Return per-kind counts and a checksum of ``base_spans``, plus all ``spans`` formatted as ``kind:start:end``."""

    def format_spans(span_array: Column) -> Column:
        return array_join(
            transform(
                span_array, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    counts = (
        count_where(base_spans, "kind", detector.kind).alias(f"n_{detector.kind}")
        for detector in detectors
    )
    return [
        *counts,
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
