"""Secret scanning that uses owner counts to distinguish live credentials from examples.

A regex cannot distinguish a key copied from documentation from a leaked one, but corpus frequency can: example keys
appear under many owners, leaked keys under one. Candidates are counted by SHA-256 hash, so findings never contain a
plaintext secret. Only built-in SQL functions are used.

Null text is treated as empty. Null owners count as one owner, and an owner's null repositories as one repository.
Each input row produces one output row, even with a null id. Duplicate rows do not inflate owner or repository counts.
Empty input produces empty output.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    inline,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from starloom.llm.corpus import doc_id, read_table, pack_row, sanitize_text
from starloom.llm.spans import (
    Detector,
    count_where,
    find_spans,
    span_summary,
    mask_documents,
)
from starloom.operators.joins import salted_join
from starloom.sources.scratch import materialize


def _entropy(value: Column) -> Column:
    """Return the Shannon entropy in bits per character."""
    probabilities = transform(
        array_distinct(split(value, "")),
        lambda char: 1 - length(replace(value, char)) / length(value),
    )
    return aggregate(probabilities, lit(0.0), lambda acc, p: acc - p * log2(p))


def _looks_generated(value: Column) -> Column:
    return (
        value.rlike("[0-9]")
        & value.rlike("[a-z]")
        & value.rlike("[A-Z]")
        & (_entropy(value) >= 4)
    )


# Matches from these detectors are always reported, with a verdict. An assignment span covers both name and value.
BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        accepts=lambda value: length(value) >= 6,
        group=2,
        hint="[:=]",
        whole_match=True,
    ),
    Detector("access", "AKIA[A-Z0-9]{16,}"),
    Detector("hex", "[0-9a-f]{24,}"),
)
# These detectors produce many false positives, so their matches are reported only if they may be live.
BROAD_DETECTORS = (
    Detector("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", group=1, hint="://"),
    Detector("bearer", r"Bearer\x20([A-Za-z0-9+/_.~=-]{16,})", group=1),
    Detector(
        "opaque",
        "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}+=*",
        accepts=_looks_generated,
        hint="[0-9]",
    ),
)
# Keywords that indicate a placeholder value.
_PLACEHOLDER = "(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxxx"
_MAY_BE_LIVE = ("live", "uncertain")


@dataclass(frozen=True)
class OwnershipSettings:
    """Document ownership columns and the thresholds for each verdict.

    ``example``: appears under at least ``example_owners`` owners and ``example_repositories`` repositories.
    ``placeholder``: any other value that contains a placeholder keyword or has very low entropy.
    ``live``: has a single owner, in any number of repositories, and at least ``live_entropy`` bits per character.
    ``uncertain``: everything else, such as a weak password or a key shared by a few forks.
    """

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 5
    example_repositories: int = 10
    live_entropy: float = 3.0

    def verdict(self) -> Column:
        is_example = (col("n_owners") >= self.example_owners) & (
            col("n_repositories") >= self.example_repositories
        )
        return (
            when(is_example, "example")
            .when(col("placeholder") | (col("entropy") < 1), "placeholder")
            .when(
                (col("n_owners") == 1) & (col("entropy") >= self.live_entropy), "live"
            )
            .otherwise("uncertain")
        )


def _with_candidates(
    docs: DataFrame, passthrough_col: Column, ownership: OwnershipSettings
) -> DataFrame:
    def describe_candidate(
        value: Column, _before: Column, _after: Column
    ) -> list[Column]:
        return [
            sha2(value, 256).alias("secret_hash"),
            length(value).alias("value_length"),
            _entropy(value).alias("entropy"),
            value.rlike(_PLACEHOLDER).alias("placeholder"),
        ]

    ownership_cols = col(ownership.owner).alias("owner"), col(
        ownership.repository
    ).alias("repository")
    candidates = find_spans(
        col("text"), BASE_DETECTORS + BROAD_DETECTORS, describe_candidate
    )
    # The generator blocks predicate pushdown, so filtering on the candidates does not rerun the search.
    return docs.select(passthrough_col, *ownership_cols, sanitize_text()).select(
        "carried",
        "owner",
        "repository",
        explode_outer(array(candidates)).alias("candidates"),
    )


def _count_owners_and_repositories(candidates_df: DataFrame) -> DataFrame:
    """Count distinct owners and repositories per secret. Partial aggregation at each step avoids skew from hot keys."""
    repositories_df = candidates_df.select(
        "secret_hash", "owner", "repository"
    ).distinct()
    owners_df = repositories_df.groupBy("secret_hash", "owner").count()
    return owners_df.groupBy("secret_hash").agg(
        count("*").alias("n_owners"), F.sum("count").alias("n_repositories")
    )


def _classify_candidates(
    scanned_df: DataFrame, ownership: OwnershipSettings
) -> DataFrame:
    indexed_df = materialize(
        scanned_df.withColumn("row", monotonically_increasing_id())
    )
    candidates_df = indexed_df.select(
        "row", "owner", "repository", inline("candidates")
    )
    with_counts_df = salted_join(
        candidates_df.drop("owner", "repository"),
        _count_owners_and_repositories(candidates_df),
        "secret_hash",
    )
    span_cols = (
        "start",
        "rank",
        "end",
        "kind",
        (col("end") - col("value_length")).alias("value_start"),
    )
    finding = struct(*span_cols, "secret_hash", "n_owners", "n_repositories", "verdict")
    findings_df = (
        with_counts_df.withColumn("verdict", ownership.verdict())
        .filter(
            (col("rank") < len(BASE_DETECTORS)) | col("verdict").isin(*_MAY_BE_LIVE)
        )
        .groupBy("row")
        .agg(sort_array(collect_list(finding)).alias("findings"))
    )
    return indexed_df.join(findings_df, "row", "left").select(
        "carried", coalesce("findings", array()).alias("findings")
    )


def scan_secrets(
    docs: DataFrame, ownership: OwnershipSettings = OwnershipSettings()
) -> DataFrame:
    """Return ``doc_id`` and ``findings``: spans with ``secret_hash``, ``n_owners``, ``n_repositories`` and ``verdict``.

    The secret value runs from ``value_start`` to the end of the span.
    """
    scanned_df = _with_candidates(docs, struct(doc_id()).alias("carried"), ownership)
    return _classify_candidates(scanned_df, ownership).select(
        "carried.doc_id", "findings"
    )


def redact_secrets(
    docs: DataFrame,
    ownership: OwnershipSettings = OwnershipSettings(),
    replacement: str = "[SECRET]",
) -> DataFrame:
    """Return all documents with potentially live secrets redacted. Examples and placeholders are left unchanged.

    Only documents that contain a candidate are shuffled.
    """
    scanned_df = _with_candidates(docs, pack_row(), ownership)
    classified_df = _classify_candidates(
        scanned_df.filter("size(candidates) > 0"), ownership
    )
    possibly_live = F.filter(
        "findings", lambda finding: finding["verdict"].isin(*_MAY_BE_LIVE)
    )
    value_spans = sort_array(
        transform(
            possibly_live,
            lambda finding: finding.withField("start", finding["value_start"]),
        )
    )
    redacted_df = mask_documents(classified_df, value_spans, lambda _: lit(replacement))
    return (
        scanned_df.filter("size(candidates) = 0").select("carried.*").union(redacted_df)
    )


def secret_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Summarise the findings per document, using ``source`` as the owner and ``doc_id`` as the repository."""
    findings = col("findings")
    base_findings = F.filter(
        findings, lambda finding: finding["rank"] < len(BASE_DETECTORS)
    )
    verdicts = ("live", "uncertain", "placeholder", "example")
    return scan_secrets(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        *span_summary(base_findings, findings, BASE_DETECTORS),
        *(
            count_where(findings, "verdict", verdict).alias(f"n_{verdict}")
            for verdict in verdicts
        ),
    )
