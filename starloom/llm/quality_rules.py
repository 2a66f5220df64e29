"""Quality rules, evaluated once into a results table of metrics and failure bitmasks.

Scanning the text is the expensive step, so it is kept separate from filtering decisions. Policies and ablations are
bitwise operations on the stored results. Only built-in SQL functions are used, and the text is never shuffled.

Null text has zero words. Rows are evaluated independently, so duplicate rows and null ids are preserved, and empty
input produces an empty results table.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bit_and,
    bit_count,
    bit_or,
    col,
    concat_ws,
    count,
    flatten,
    greatest,
    inline,
    inline_outer,
    least,
    length,
    lit,
    raise_error,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from starloom.llm.arrays import let, drop_first, total
from starloom.llm.corpus import doc_id, read_table, pack_row, sanitize_text
from starloom.sources.scratch import new_scratch_path

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WINDOW_WORDS = 8

# Failure condition for each rule. A rule's index is its bit position in stored results, so new rules go at the end.
RULES = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbol_heavy": "100 * n_symbols > 20 * n_words",
    "shouting": "100 * n_capitals > 50 * n_letters",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars < 3 * n_words or word_chars > 12 * n_words",
    "short_lines": "n_words < 3 * n_lines",
    "unpunctuated": "n_words > 200 * (n_sentence_ends + 1)",
}


def rule_mask(rules: Iterable[str]) -> int:
    """Return the bitmask for the named rules. Raises ``ValueError`` for an unknown name."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class Policy:
    """Rejects a document that fails any rule in ``vetoes``, or more than ``tolerated`` rules in ``warnings``."""

    version: str
    vetoes: tuple[str, ...]
    warnings: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failed_mask: Column) -> Column:
        n_warnings = bit_count(failed_mask.bitwiseAND(rule_mask(self.warnings)))
        return (failed_mask.bitwiseAND(rule_mask(self.vetoes)) == 0) & (
            n_warnings <= self.tolerated
        )


BASE_POLICY = Policy("v1", vetoes=("too_short", "repeated_passages"))
CURRENT_POLICY = Policy(
    "v2",
    vetoes=(*BASE_POLICY.vetoes, "symbol_heavy", "shouting"),
    warnings=(
        "few_letters",
        "repeated_lines",
        "odd_word_length",
        "short_lines",
        "unpunctuated",
    ),
    tolerated=1,
)


def _window_hashes(words: Column) -> Column:
    """Return a 64-bit hash for each sliding window of words, built from the hashes of its two halves."""

    def double_window(half_hashes: Column, width: int) -> Column:
        return let(
            half_hashes,
            lambda halves: zip_with(
                halves, drop_first(halves, width), lambda a, b: xxhash64(a, b)
            ),
        )

    hashes, width = words, 1
    while width < _WINDOW_WORDS:
        hashes, width = double_window(hashes, width), 2 * width
    return F.slice(hashes, 1, greatest(size(words) - _WINDOW_WORDS + 1, lit(0)))


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by windows that occur more than once."""

    def find_duplicate_starts(entries: Column) -> Column:
        duplicate_pairs = zip_with(
            entries,
            drop_first(entries),
            lambda a, b: when(a["hash"] == b["hash"], array(a["at"], b["at"])),
        )
        return sort_array(
            array_distinct(
                flatten(F.filter(duplicate_pairs, lambda pair: pair.isNotNull()))
            )
        )

    def count_covered_words(starts: Column) -> Column:
        return total(
            zip_with(
                starts,
                drop_first(starts),
                lambda start, next_start: least(next_start - start, lit(_WINDOW_WORDS)),
            )
        )

    sorted_windows = sort_array(
        transform(windows, lambda value, i: struct(value.alias("hash"), i.alias("at")))
    )
    has_duplicates = size(array_distinct(windows)) < size(windows)
    return when(
        has_duplicates,
        let(let(sorted_windows, find_duplicate_starts), count_covered_words),
    ).otherwise(0)


def _compute_metrics(text: Column, words: Column, lines: Column) -> Column:
    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def build_metrics(word_chars: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": word_chars,
            "n_symbols": count_matches(r"[#*$%&|<>]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": let(_window_hashes(words), _count_words_in_repeats),
            "n_lines": size(lines),
            "n_letters": word_chars - count_matches(r"[^\p{L}\x20\x09-\x0D\p{M}]"),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_sentence_ends": count_matches("[.!?。！？]"),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    return let(length(concat_ws("", words)), build_metrics)


def _evaluate_rules(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    input_df = docs.select(passthrough_col, sanitize_text())
    text = col("text")
    words = regexp_extract_all(text, lit(_WORD_PATTERN), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    metrics = let(
        words,
        lambda all_words: let(
            lines, lambda all_lines: _compute_metrics(text, all_words, all_lines)
        ),
    )
    failed_mask_sql = " | ".join(
        f"if({condition}, {1 << bit}L, 0L)"
        for bit, condition in enumerate(RULES.values())
    )
    # The generator blocks predicate pushdown. With a plain projection, a filter would recompute the metrics per rule.
    return input_df.select(
        input_df.columns[0], inline_outer(array(metrics))
    ).selectExpr(
        "*",
        f"{failed_mask_sql} as failed_rules",
        f"{rule_mask(RULES)}L as evaluated_rules",
    )


def write_rule_results(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write the rule results to a new directory (a scratch path by default) and read them back.

    There is one row per document: ``doc_id``, the metrics, and the ``failed_rules`` and ``evaluated_rules`` bitmasks.
    """
    spark = docs.sparkSession
    results_df = _evaluate_rules(docs, doc_id())
    path = path or new_scratch_path(spark, "ledger")
    results_df.write.parquet(path)
    return spark.read.schema(results_df.schema).parquet(path)


def _failed_rules(policies: Sequence[Policy]) -> Column:
    """Return the failure bitmask column. Fails the query if a row predates a rule that the policies require."""
    required_mask = rule_mask(
        rule for policy in policies for rule in (*policy.vetoes, *policy.warnings)
    )
    stale_error = raise_error(
        "The ledger lacks a rule of this policy; evaluate the documents again."
    )
    return when(
        col("evaluated_rules").bitwiseAND(required_mask) == required_mask,
        col("failed_rules"),
    ).otherwise(stale_error)


def _rule_names(mask: Column) -> Column:
    return array_compact(
        array(*(when(mask.bitwiseAND(rule_mask([rule])) != 0, rule) for rule in RULES))
    )


def apply_policy(results_df: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add ``kept``, ``policy_version`` and ``failures`` (the failed rule names) to the rule results."""
    return results_df.withColumns(
        {
            "kept": policy.keeps(_failed_rules([policy])),
            "policy_version": lit(policy.version),
            "failures": _rule_names(col("failed_rules")),
        }
    )


def _count_failure_combinations(results_df: DataFrame, *policies: Policy) -> DataFrame:
    """Count documents and words per failure bitmask. Returns at most a few hundred rows regardless of corpus size."""
    return results_df.groupBy(_failed_rules(policies).alias("failed")).agg(
        count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )


def compute_rule_ablations(
    results_df: DataFrame, policy: Policy = CURRENT_POLICY
) -> DataFrame:
    """Return one row per rule with failures: ``n_failed``, and the documents and words regained by disabling it.

    ``always_with`` lists the other rules failed by all of its failing documents, ``ever_with`` those failed by any.
    """
    failed_mask, bit = col("failed"), col("bit")
    rules = (
        struct(
            lit(rule).alias("rule"), lit(rule_mask([rule])).cast("long").alias("bit")
        )
        for rule in RULES
    )
    failures_df = (
        _count_failure_combinations(results_df, policy)
        .select("*", inline(array(*rules)))
        .filter(failed_mask.bitwiseAND(bit) != 0)
    )
    other_failures = failed_mask.bitwiseXOR(bit)
    regained = (policy.keeps(other_failures) & ~policy.keeps(failed_mask)).cast("long")
    return failures_df.groupBy("rule").agg(
        F.sum("n_docs").alias("n_failed"),
        F.sum(regained * col("n_docs")).alias("docs_regained"),
        F.sum(regained * col("n_words")).alias("words_regained"),
        _rule_names(bit_and(other_failures)).alias("always_with"),
        _rule_names(bit_or(other_failures)).alias("ever_with"),
    )


def compare_policies(
    results_df: DataFrame, old_policy: Policy, new_policy: Policy
) -> DataFrame:
    """Count documents and words by their verdicts under two policies, ``kept_before`` and ``kept_after``."""
    verdicts = old_policy.keeps(col("failed")).alias("kept_before"), new_policy.keeps(
        col("failed")
    ).alias("kept_after")
    sums = F.sum("n_docs").alias("n_docs"), F.sum("n_words").alias("n_words")
    return (
        _count_failure_combinations(results_df, old_policy, new_policy)
        .groupBy(*verdicts)
        .agg(*sums)
    )


def filter_by_policy(docs: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Return the documents that pass the policy, with all their columns, in a single scan without a shuffle."""
    return (
        _evaluate_rules(docs, pack_row())
        .filter(policy.keeps(col("failed_rules")))
        .select("carried.*")
    )


def rule_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's main metrics and its verdicts under the base and current policies."""
    verdicts_df = apply_policy(
        write_rule_results(read_table(spark, corpus_dir, "documents"))
    )
    return verdicts_df.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~BASE_POLICY.keeps(col("failed_rules"))).alias("base_failed"),
        *("kept", "failed_rules", "policy_version"),
    )
