"""Tests for the containment search, checked against brute force over all documents and benchmark items."""

import random

import pyarrow.parquet as pq
import pytest

from starloom.llm import decontamination
from starloom.llm.decontamination import (
    DecontaminationSettings,
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from tests.comparing import get_plan_string
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    replace_words,
    generate_text,
    table,
)

ITEMS = [
    generate_text(seed, size)
    for seed, size in enumerate([5, 6, 9, 12, 13, 20, 21, 36, 37, 60, 200, 700] * 2)
]


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = "".join(
        char for char in (text or "").lower() if char.isalnum() or char.isspace()
    ).split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def brute_force_containment(
    texts: list[str | None], items: dict[int, str], threshold: float
) -> list[list[dict]]:
    shingles_by_item = {item_id: shingles(item) for item_id, item in items.items()}
    return [
        [
            {
                "item_id": item_id,
                "containment": len(item_shingles & doc_shingles) / len(item_shingles),
            }
            for item_id, item_shingles in shingles_by_item.items()
            if len(item_shingles & doc_shingles) / len(item_shingles) >= threshold
        ]
        for doc_shingles in map(shingles, texts)
    ]


@pytest.mark.parametrize(
    "settings",
    [
        DecontaminationSettings(),
        DecontaminationSettings(threshold=0.8, block_bytes=15_000),
    ],
)
def test_leaks_match_brute_force(spark, settings):
    rng = random.Random(1)
    texts = list(EDGE_CASE_TEXTS)
    for seed, item in enumerate(ITEMS * 3, 100):
        words = item.split()
        prefix = " ".join(words[: rng.randint(len(words) // 3, len(words))])
        for leak in (
            item,
            prefix,
            replace_words(item, seed, len(words) // 15),
            "!! ".join(words).upper(),
        ):
            texts.append(
                f"{generate_text(seed, rng.randint(0, 300))} {leak} {generate_text(-seed - 999, rng.choice([0, 50]))}"
            )
    texts.append(f"{ITEMS[0]} {generate_text(99, 100_000)} {ITEMS[3]}")
    actual = collect_sorted_by_id(
        find_leaks(
            documents(spark, texts), table(spark, enumerate(ITEMS), "item_id"), settings
        )
    )
    assert [row["leaks"] for row in actual] == brute_force_containment(
        texts, dict(enumerate(ITEMS)), settings.threshold
    )


def test_sample_corpus_report_matches_brute_force_without_shuffle(
    spark, small_dir, sample_texts
):
    items = dict(
        zip(*pq.read_table(f"{small_dir}/benchmark.parquet").to_pydict().values())
    )
    expected = [
        [leak["item_id"] for leak in leaks]
        for leaks in brute_force_containment(sample_texts, items, 0.5)
    ]
    report = contamination_report(spark, small_dir)
    assert (
        any(expected)
        and [row["item_ids"] for row in collect_sorted_by_id(report)] == expected
    )
    assert (
        "Exchange" not in get_plan_string(report)
        and get_plan_string(report).count("ArrowEvalPython") == 1
    )


def test_blocks_respect_size_limit_and_cover_all_items(spark):
    settings = DecontaminationSettings(block_bytes=15_000)
    blocks = list(
        decontamination._iter_item_blocks(
            table(spark, enumerate(ITEMS), "item_id"), settings
        )
    )
    assert len(blocks) > 1 and all(
        block.nbytes < settings.block_bytes for block in blocks
    )
    assert sorted(
        item_id for block in blocks for item_id in block["item_id"].to_pylist()
    ) == list(range(len(ITEMS)))


def test_invalid_items_are_ignored_and_duplicate_items_match_once(spark):
    items = [
        (1, ITEMS[5]),
        (1, ITEMS[5]),
        (None, ITEMS[6]),
        (2, None),
        (3, ""),
        (4, "too short to count"),
    ]
    docs = documents(spark, [ITEMS[5], ITEMS[6], "too short to count", ""])
    benchmark = table(spark, items, "item_id")
    assert [
        len(row["leaks"]) for row in collect_sorted_by_id(find_leaks(docs, benchmark))
    ] == [1, 0, 0, 0]
    assert [
        row["doc_id"]
        for row in collect_sorted_by_id(drop_contaminated(docs, benchmark))
    ] == [1, 2, 3]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 4
