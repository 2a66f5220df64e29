"""Tests for near-duplicate grouping, checked against a brute-force comparison of all pairs."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from starloom.llm import near_duplicates
from starloom.llm.minhash import SIGNATURE_LENGTH, SignatureTest, compute_minhashes
from starloom.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    duplicate_report,
    find_near_duplicate_groups,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    replace_words,
    generate_text,
    table,
)


def shingles(text: str | None) -> set[tuple[bytes, ...]]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_near_duplicates(
    texts: list[str | None], threshold_percent: int
) -> list[dict]:
    shingle_sets = [shingles(text) for text in texts]
    component_ids = np.arange(len(texts))
    for (a, first), (b, second) in combinations(enumerate(shingle_sets), 2):
        if (n_shared := len(first & second)) and 100 * n_shared >= threshold_percent * (
            len(first) + len(second) - n_shared
        ):
            component_ids[np.isin(component_ids, component_ids[[a, b]])] = (
                component_ids[[a, b]].min()
            )
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingle_sets[doc_id]),
            "component_id": component_id,
            "kept": doc_id == component_id,
        }
        for doc_id, component_id in enumerate(component_ids.tolist())
    ]


def test_groups_match_brute_force(spark, corpus_of, sample_texts):
    words = [f"w{n}" for n in range(300)]
    long_text = generate_text(9, 100_000)
    boundary_texts = [
        " ".join(words[:104]),
        " ".join(words[:89]),
        " ".join(words[16:104]),
    ]
    transitive_chain = [
        " ".join(reversed(words[start : start + 104])) for start in range(0, 190, 7)
    ]
    short_variants = [
        "a b c",
        "A\tB  C\n",
        "a b c d",
        "Ä b",
        "ä b",
        "x x x x x",
        "x x x x x x x",
        "x x x x",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *transitive_chain,
        *short_variants,
        long_text,
        replace_words(long_text, 1, 50),
    ]
    texts += sample_texts
    assert collect_sorted_by_id(
        duplicate_report(spark, corpus_of(texts))
    ) == brute_force_near_duplicates(texts, 85)


@pytest.fixture(scope="module")
def ragged_family() -> list[str]:
    """Return edited copies of one text, and edits of those, with many on either side of the similarity threshold."""
    rng = random.Random(1)
    original = generate_text(1, 150)
    variants = [
        replace_words(original, seed, rng.choice([0, 1, 2, 3, 4, 5]))
        for seed in range(300)
    ]
    texts = variants + [
        replace_words(variant, 1000 + seed, 2)
        for seed, variant in enumerate(variants[::3])
    ]
    return rng.sample(texts, len(texts))


def test_large_cluster_near_threshold_matches_brute_force(spark, ragged_family):
    groups = find_near_duplicate_groups(
        documents(spark, ragged_family), SimilaritySettings(block_words=30_000)
    )
    assert collect_sorted_by_id(groups) == brute_force_near_duplicates(
        ragged_family, 80
    )


def test_bucket_unresolved_by_pivot_is_fully_searched(
    spread_spark, ragged_family, monkeypatch
):
    edge_counts = []
    original_connected_components = near_duplicates.connected_components
    pivot = ragged_family.index(max(ragged_family, key=ragged_family.count))

    def assign_single_bucket(classes):
        return classes.selectExpr(
            "doc_id", "weight", "0L as bucket", f"{pivot}L as pivot"
        ).filter("doc_id != pivot")

    def spy_connected_components(edges):
        edge_counts.append(edges.count())
        return original_connected_components(edges)

    monkeypatch.setattr(near_duplicates, "_bucket_members", assign_single_bucket)
    monkeypatch.setattr(
        near_duplicates, "connected_components", spy_connected_components
    )
    groups = find_near_duplicate_groups(
        documents(spread_spark, ragged_family), SimilaritySettings(block_words=30_000)
    )
    assert collect_sorted_by_id(groups) == brute_force_near_duplicates(
        ragged_family, 80
    )
    n_similar_pairs = sum(
        5 * len(a & b) >= 4 * len(a | b)
        for a, b in combinations(map(shingles, set(ragged_family)), 2)
    )
    assert all(edge_counts) and sum(edge_counts) < n_similar_pairs / 5


def test_deduplication_keeps_one_row_per_group(spark):
    first = generate_text(1, 100)
    second = generate_text(2, 100)
    rows = [
        (7, first),
        (3, replace_words(first, 1, 1)),
        (7, first),
        (-5, second),
        (-5, second),
        (None, first),
        (8, None),
    ]
    deduplicated = drop_near_duplicates(table(spark, rows))
    assert [tuple(row.values()) for row in collect_sorted_by_id(deduplicated)] == [
        rows[3],
        rows[1],
        rows[6],
        rows[5],
    ]


@pytest.mark.parametrize("sources", ["abc", "cba"])
def test_tie_break_for_same_id_and_text_is_independent_of_row_order(spark, sources):
    rows = [(1, generate_text(1, 30), {"source": source}) for source in sources]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, tags map<string, string>"
    ).coalesce(1)
    assert [row.tags for row in drop_near_duplicates(docs).collect()] == [
        {"source": "a"}
    ]


def test_minhash_agreement_estimates_jaccard_similarity():
    values = np.random.default_rng(1).integers(2**64, size=(500, 100), dtype=np.uint64)
    first, second = (
        compute_minhashes(subset.ravel(), np.arange(500) * 90, SIGNATURE_LENGTH)
        for subset in (values[:, :90], values[:, 10:])
    )
    agreement = (first == second).mean(axis=0)
    assert agreement.mean() == pytest.approx(0.8, abs=0.005)
    assert agreement.std() == pytest.approx(
        (0.8 * 0.2 / SIGNATURE_LENGTH) ** 0.5, rel=0.15
    )


@pytest.mark.parametrize("miss_probability", [0.1, 1e-5])
def test_pruning_respects_miss_probability_and_removes_dissimilar_pairs(
    miss_probability,
):
    def estimate_pass_rate(similarity: float) -> float:
        rng = np.random.default_rng(1)
        shape = (20_001, SIGNATURE_LENGTH)
        signatures = rng.integers(256, size=shape) * (rng.random(shape) >= similarity)
        signatures[0] = 0
        return len(
            signature_test.survivors(signatures, 0, np.arange(1, len(signatures)))
        ) / (len(signatures) - 1)

    signature_test = SignatureTest.design(0.85, miss_probability)
    assert (
        1 - 0.85**signature_test.band_length
    ) ** signature_test.bands <= miss_probability / 2
    assert estimate_pass_rate(0.85) >= 1 - miss_probability / 2
    assert estimate_pass_rate(0.6) < 0.001
