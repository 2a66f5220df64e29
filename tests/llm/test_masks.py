"""Tests for span masking against a reference implementation, on synthetic text with 1- to 4-byte UTF-8 characters."""

import random

from pyspark.sql.functions import col, format_string

from starloom.llm.spans import mask_documents
from tests.llm.made_up import collect_sorted_by_id


def reference_mask(text: str, spans: list[tuple[int, int]]) -> str:
    parts, cursor = [], 0
    for start, end in spans:
        if start >= cursor:
            parts += text[cursor:start], f"<{start}>"
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def test_masking_matches_reference_for_any_span_length_position_and_overlap(spark):
    rng, cases = random.Random(1), []
    for length in (1, 255, 256, 257, 512, 3000, 200_000):
        text = "".join(rng.choices("a é漢\U0001f600\r\n\x00\u2028", k=length))
        starts = rng.choices(range(length), k=1 + length // 200)
        random_spans = sorted(
            (start, min(start + rng.choice([1, 9, 300]), length)) for start in starts
        )
        adjacent_spans = [
            (start, min(start + 128, length)) for start in range(0, length, 128)
        ]
        cases += [
            (text, spans)
            for spans in (
                [],
                [(0, 1)],
                [(0, length)],
                [(length - 1, length)],
                random_spans,
                adjacent_spans,
            )
        ]
    docs = spark.createDataFrame(
        [((doc_id, text), spans) for doc_id, (text, spans) in enumerate(cases)],
        "carried struct<doc_id: long, text: string>, spans array<struct<start: int, end: int>>",
    )
    masked = mask_documents(
        docs, col("spans"), lambda span: format_string("<%d>", span["start"])
    )
    assert [row["text"] for row in collect_sorted_by_id(masked)] == [
        reference_mask(*case) for case in cases
    ]
