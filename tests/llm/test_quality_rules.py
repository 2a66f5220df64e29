"""Tests for quality metrics against brute force, and for policies and ablations on stored rule results."""

import random
import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from starloom.llm import quality_rules as rules
from tests.comparing import get_plan_string
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)

CLEAN_TEXT = generate_text(1, 120)
# Synthetic low-quality texts, keyed by the rule each one fails.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(2, 19),
    "repeated_passages": f"{generate_text(3, 40)} " * 3,
    "symbol_heavy": CLEAN_TEXT.replace(" ", "# "),
    "shouting": CLEAN_TEXT.upper(),
    "few_letters": " ".join(
        f"{word}{n:06d}" for n, word in enumerate(CLEAN_TEXT.split())
    ),
    "repeated_lines": "\nmenu\n".join(generate_text(n, 20) for n in range(10)),
    "odd_word_length": " ".join(word * 5 for word in CLEAN_TEXT.split()),
    "short_lines": "\n".join(sorted(set(CLEAN_TEXT.split()))),
    "unpunctuated": generate_text(4, 300).replace(".", ""),
}


def measured(text: str | None) -> dict:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


@pytest.fixture(scope="module")
def ledger(spark):
    two_warning_text = LOW_QUALITY_TEXTS["few_letters"].replace(" ", "\n")
    return rules.write_rule_results(
        documents(
            spark,
            [
                CLEAN_TEXT,
                *LOW_QUALITY_TEXTS.values(),
                two_warning_text,
                LOW_QUALITY_TEXTS["symbol_heavy"].upper(),
            ],
        )
    )


def test_metrics_match_brute_force(spark, corpus_of, sample_texts):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b ",
        "A\n",
        "a\r\n",
        "\n",
        "#|",
        "\x0b",
        "\U0001f600",
    ]
    random_texts = [
        "".join(rng.choices(fragments[: rng.randint(4, 10)], k=rng.randint(0, 70)))
        for _ in range(300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *sample_texts,
        generate_text(5, 100_000) + f" {CLEAN_TEXT}" * 2,
        "echo " * 100_000,
    ]
    actual = collect_sorted_by_id(rules.rule_verdicts(spark, corpus_of(texts)))
    for row, expected in zip(actual, map(measured, texts), strict=True):
        assert {name: row[name] for name in expected} == expected
        assert not (row["base_failed"] and row["kept"])


def test_each_rule_sets_its_own_bit_and_policy_determines_retention(ledger):
    verdicts = collect_sorted_by_id(rules.apply_policy(ledger))
    assert [row["failures"] for row in verdicts[:-2]] == [
        [],
        *([rule] for rule in LOW_QUALITY_TEXTS),
    ]
    assert [row["kept"] for row in verdicts] == [True] + [False] * 4 + [True] * 5 + [
        False
    ] * 2
    assert [
        row["kept"]
        for row in collect_sorted_by_id(rules.apply_policy(ledger, rules.BASE_POLICY))
    ].count(False) == 2
    comparison = rules.compare_policies(
        ledger, rules.BASE_POLICY, rules.CURRENT_POLICY
    ).drop("n_words")
    assert set(comparison.collect()) == {
        (True, True, 6),
        (True, False, 4),
        (False, False, 2),
    }


def test_ablation_matches_policy_with_rule_removed(ledger):
    def count_retained(policy: rules.Policy) -> int:
        return rules.apply_policy(ledger, policy).filter("kept").count()

    policy = rules.CURRENT_POLICY
    ablations = {
        row.rule: row for row in rules.compute_rule_ablations(ledger).collect()
    }
    assert ablations.keys() == rules.RULES.keys()
    for rule in ("shouting", "few_letters", "unpunctuated"):
        vetoes, warnings = (
            tuple(set(names) - {rule}) for names in (policy.vetoes, policy.warnings)
        )
        assert ablations[rule].docs_regained == count_retained(
            replace(policy, vetoes=vetoes, warnings=warnings)
        ) - count_retained(policy)
    shouting_row = ablations["shouting"]
    assert (
        shouting_row.n_failed,
        shouting_row.always_with,
        shouting_row.ever_with,
    ) == (2, [], ["symbol_heavy"])


def test_apply_policy_rejects_stale_results_missing_a_rule(ledger):
    stale_results = ledger.withColumn(
        "evaluated_rules", col("evaluated_rules").bitwiseAND(3)
    )
    assert rules.apply_policy(stale_results, rules.BASE_POLICY).collect()
    with pytest.raises(Exception, match="lacks a rule"):
        rules.apply_policy(stale_results).collect()


def test_filter_computes_metrics_once_without_shuffle(spark, small_dir):
    plan = get_plan_string(
        rules.filter_by_policy(spark.read.parquet(f"{small_dir}/documents.parquet"))
    )
    assert "Exchange" not in plan and plan.count(r"\p{Lu}") == 1
