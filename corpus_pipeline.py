"""Corpus pipeline from raw documents to token IDs: filter, deduplicate, decontaminate, redact and encode.

Each stage consumes the full output of the previous one, and all but the last preserve the input columns, regardless of
their names. Text is never truncated, nulls in other columns pass through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from starloom.llm.corpus import read_table
from starloom.llm.decontamination import drop_contaminated
from starloom.llm.near_duplicates import drop_near_duplicates
from starloom.llm.quality_rules import filter_by_policy
from starloom.llm.secret_scan import redact_secrets
from starloom.llm.sentence_pieces import load_default_codec, encode
from starloom.sources.scratch import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current policy, including null and blank ones. Duplicates get the same verdict."""
    return filter_by_policy(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster (five-word shingle similarity >= 0.8).

    Exact duplicate rows are reduced to one. Rows with a null ID, or with null or blank text, are not clustered.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of any item in the ``benchmark`` table under ``sf_dir``.

    Rows with null or blank text are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact potentially live credentials. All rows are kept, including nulls and duplicates."""
    return redact_secrets(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece IDs with merge dropout, and verify that they decode to the original text.

    Null text yields null IDs, empty text yields no IDs, and duplicate rows yield identical IDs.
    """
    return encode(docs, load_default_codec())


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
