"""Detect personal data (PII) by format, then by context patterns learned from the corpus.

Well-formed addresses and numbers are the seeds. Every identifier-like token is an instance, with an edge to each
lexical pattern it occurs in, such as ``call me _``. Confidence is propagated over this bipartite graph, as in Snowball
(Agichtein and Gravano, 2000): a pattern is trusted if most of its instances are of one kind, and its other instances
are then labeled with that kind. Only Spark SQL functions are used, and values are stored as hashes.

Null text is treated as empty. Each input row produces one output row, even if its id is null. Edges are deduplicated,
so duplicate rows and copied passages do not increase confidence. An empty input produces no rows.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    forall,
    format_string,
    get,
    inline,
    inline_outer,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    upper,
    when,
)

from starloom.llm.arrays import let, total
from starloom.llm.corpus import doc_id, read_table, pack_row, sanitize_text
from starloom.llm.spans import Detector, find_spans, span_summary, mask_documents
from starloom.operators.joins import hot_keys, salted_join
from starloom.sources.scratch import materialize

_CONTEXT_CHARS = 48


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: octet.rlike(r"^0*+(25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        product = digit.cast("int") * (1 + position % 2)
        return when(product > 9, product - 9).otherwise(product)

    def is_valid(digits: Column) -> Column:
        checksum = total(transform(split(reverse(digits), ""), luhn_term))
        return length(digits).between(14, 19) & (checksum % 10 == 0)

    return let(_extract_digits(value), is_valid)


# Lookbehinds and possessive quantifiers don't change the matches. They keep matching linear and stack-safe on long runs.
BASE_DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
    ),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ipv4_address,
        hint=r"[0-9]\.[0-9]",
    ),
    Detector("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(10, 15),
    ),
)
# Matches a token with an @ or at least four digits, including any digit groups that follow it.
_IDENTIFIER = Detector(
    "identifier",
    r"(?<![A-Za-z0-9._%+@-])[+(@]?(?=[A-Za-z._%+-]*+[0-9@]|(?<=@))[A-Za-z0-9]++"
    r"(?:[._%+@/-]++[A-Za-z0-9]++|(?<=[0-9])(?:\)\x20?|\x20\(?)[0-9]++)*+",
    lambda value: (length(value) >= 5)
    & (value.contains("@") | (length(_extract_digits(value)) >= 4)),
    hint="[0-9@]",
)


@dataclass(frozen=True)
class BootstrapSettings:
    """Settings for propagating confidence from the seeds.

    A pattern's confidence for a kind is the sum of its instances' confidences divided by (instance count + ``prior``).
    It is trusted at ``min_confidence`` or above. An instance's confidence is ``decay`` times the noisy-OR of its
    trusted patterns. The highest-scoring kind is chosen, with ties going to the name that sorts last. Propagation
    stops ``steps`` pattern hops from a seed to limit semantic drift.
    """

    min_confidence: float = 0.6
    prior: float = 2.0
    decay: float = 0.9
    steps: int = 3

    def __post_init__(self):
        if self.steps < 1:
            raise ValueError("The bootstrap needs at least one step.")


class PersonalDataResult(NamedTuple):
    """Detections per document (``doc_id``, ``spans``) and trusted patterns (``pattern``, ``kind``, ``confidence``)."""

    documents: DataFrame
    patterns: DataFrame


def _hash_instance(value: Column) -> Column:
    return unhex(sha2(lower(value), 256)).alias("instance")


def _extract_context_patterns(
    value: Column, before: Column, after: Column
) -> list[Column]:
    """Return a match's instance hash and patterns: previous word, previous two, one on each side, and next two."""

    def tokenize(text: Column) -> Column:
        return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)

    def build_patterns(left: Column, right: Column) -> Column:
        prev_word = get(left, 0)
        space = lit(" ")
        next_word = get(right, 0)
        candidates = array(
            concat(prev_word, lit(" _")),
            concat(get(left, 1), space, prev_word, lit(" _")),
            concat(prev_word, lit(" _ "), next_word),
            concat(lit("_ "), next_word, space, get(right, 1)),
        )
        return F.filter(candidates, lambda pattern: pattern.isNotNull())

    context_chars = lit(_CONTEXT_CHARS)
    reversed_left_words = reverse(tokenize(F.right(before, context_chars)))
    patterns = let(
        reversed_left_words,
        lambda left: let(
            tokenize(F.left(after, context_chars)),
            lambda right: build_patterns(left, right),
        ),
    )
    return [_hash_instance(value), patterns.alias("patterns")]


def _select_best_kinds(kind_scores: DataFrame) -> DataFrame:
    best = F.max(struct("confidence", "kind")).alias("best")
    return materialize(
        kind_scores.groupBy("instance")
        .agg(best)
        .select("instance", "best.kind", "best.confidence")
    )


def _propagate_confidence(
    edges: DataFrame, seeds: DataFrame, settings: BootstrapSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the labeled instances and the trusted patterns, each with a kind and a confidence."""
    hot_instances = hot_keys(edges, "instance")
    hot_patterns = hot_keys(edges, "pattern")
    labeled_instances = seeds = _select_best_kinds(seeds)
    n_trusted = 0
    for _ in range(settings.steps):
        by_kind = salted_join(
            edges, labeled_instances, "instance", "left", hot=hot_instances
        ).groupBy("pattern", "kind")
        votes = by_kind.agg(
            F.sum("confidence").alias("support"), count("*").alias("instances")
        )
        pattern_scores = votes.groupBy("pattern").agg(
            F.max(struct("support", "kind"))["kind"].alias("kind"),
            (F.max("support") / (F.sum("instances") + settings.prior)).alias(
                "confidence"
            ),
        )
        trusted_patterns = materialize(
            pattern_scores.filter(F.round("confidence", 9) >= settings.min_confidence)
        )
        prev_n_trusted = n_trusted
        n_trusted = trusted_patterns.count()
        if n_trusted == prev_n_trusted:
            break
        noisy_or = F.round(
            settings.decay * (1 - F.product(1 - col("confidence"))), 9
        ).alias("confidence")
        instance_scores = (
            salted_join(edges, trusted_patterns, "pattern", hot=hot_patterns)
            .groupBy("instance", "kind")
            .agg(noisy_or)
        )
        labeled_instances = _select_best_kinds(seeds.unionByName(instance_scores))
    return labeled_instances, trusted_patterns


def _with_candidates(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    """Return the passthrough column (``carried``), format-matched spans (``base``) and identifier-like ``tokens``."""
    text = col("text")
    candidates = struct(
        find_spans(
            text, BASE_DETECTORS, lambda value, _before, _after: [_hash_instance(value)]
        ).alias("base"),
        find_spans(text, [_IDENTIFIER], _extract_context_patterns).alias("tokens"),
    )
    # Wrap the search in a generator so that a downstream filter on its result does not re-evaluate it.
    return docs.select(passthrough_col, sanitize_text()).select(
        "carried", inline_outer(array(candidates))
    )


def _bootstrap_spans(
    scanned_docs: DataFrame, seeds: DataFrame | None, settings: BootstrapSettings
) -> tuple[DataFrame, DataFrame]:
    """Return ``carried`` and ``spans`` for each scanned document, along with the trusted patterns."""
    rows = materialize(scanned_docs.withColumn("row", monotonically_increasing_id()))
    tokens = rows.select("row", inline("tokens"))
    edges = materialize(
        tokens.select("instance", explode("patterns").alias("pattern")).distinct()
    )
    seed_instances = rows.select(inline("base")).select("instance", "kind")
    if seeds is not None:
        seed_instances = seed_instances.union(
            seeds.select(_hash_instance(col("value")), "kind").dropna()
        )
    labeled_instances, patterns = _propagate_confidence(
        edges, seed_instances.withColumn("confidence", lit(1.0)), settings
    )

    format_spans = rows.select("row", inline("base")).withColumn("confidence", lit(1.0))
    context_spans = salted_join(
        tokens.select("row", "start", "end", "instance"), labeled_instances, "instance"
    )
    spans_by_row = (
        format_spans.unionByName(
            context_spans.withColumn("rank", lit(len(BASE_DETECTORS)))
        )
        .groupBy("row", "start", "end", "kind")
        .agg(F.min("rank").alias("rank"), F.max("confidence").alias("confidence"))
        .groupBy("row")
        .agg(
            sort_array(
                collect_list(struct("start", "rank", "end", "kind", "confidence"))
            ).alias("spans")
        )
    )
    return (
        rows.join(spans_by_row, "row", "left").select(
            "carried", coalesce("spans", array()).alias("spans")
        ),
        patterns,
    )


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> PersonalDataResult:
    """Return each document's spans (with ``kind`` and ``confidence``, sorted by start) and the learned patterns.

    ``seeds`` optionally supplies extra ``kind`` and ``value`` rows, including new kinds such as employee ids; rows
    containing a null are ignored. Format-matched spans take their detector's ``rank``, and all other spans take the
    rank after the last detector.
    """
    rows, patterns = _bootstrap_spans(
        _with_candidates(docs, struct(doc_id()).alias("carried")), seeds, settings
    )
    return PersonalDataResult(rows.select("carried.doc_id", "spans"), patterns)


def redact_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Replace each detected span with a tag such as ``[EMAIL]``, preserving all rows and columns.

    Overlapping spans are merged under the first span's tag, and null text stays null. ``docs`` is read twice, and
    only documents that contain a candidate are shuffled.
    """
    scanned_docs = _with_candidates(docs, pack_row())
    has_candidates = expr("size(base) + size(tokens) > 0")
    candidate_docs, _ = _bootstrap_spans(
        scanned_docs.filter(has_candidates), seeds, settings
    )
    redacted = mask_documents(
        candidate_docs,
        col("spans"),
        lambda span: format_string("[%s]", upper(span["kind"])),
    )
    return scanned_docs.filter(~has_candidates).select("carried.*").union(redacted)


def personal_data_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Summarize the personal data in each document, including the number of spans detected by context alone."""
    spans = col("spans")
    format_spans = F.filter(spans, lambda span: span["rank"] < len(BASE_DETECTORS))
    return find_personal_data(
        read_table(spark, corpus_dir, "documents")
    ).documents.select(
        "doc_id",
        *span_summary(format_spans, spans, BASE_DETECTORS),
        (size(spans) - size(format_spans)).cast("long").alias("n_discovered"),
    )
