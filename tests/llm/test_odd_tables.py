"""Tests for every report and pipeline stage on nulls, duplicate rows, conflicting column names and empty tables.

The credential in the pipeline's input documents is fake.
"""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starloom.llm.decontamination import contamination_report
from starloom.llm.near_duplicates import duplicate_report
from starloom.llm.personal_data import personal_data_report
from starloom.llm.quality_model import quality_report
from starloom.llm.quality_rules import rule_verdicts
from starloom.llm.secret_scan import secret_report
from starloom.llm.sentence_pieces import decode, load_default_codec, encoded_documents
from starloom.llm.token_counts import token_report
from starloom.llm.toxicity import toxicity_report
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    replace_words,
    generate_text,
)

REPORTS = (
    secret_report,
    duplicate_report,
    quality_report,
    token_report,
    encoded_documents,
    toxicity_report,
    rule_verdicts,
    personal_data_report,
    contamination_report,
)
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "carried",
    "row",
    "key",
    "label",
    "kept",
    "score",
    "n_words",
    "leaks",
    "spans",
    "ids",
    "owner",
    "a.b",
)

ITEM = generate_text(1, 30)
SECRET = "token = 8f14e45fceea167a5a36dedd4bea2543"
RETAINED_DOCS = {
    1: generate_text(2, 200),
    4: f"{generate_text(3, 50)} {SECRET}",
    6: generate_text(4, 60_000),
    None: generate_text(5, 40),
}
ROWS = [
    *RETAINED_DOCS.items(),
    (1, RETAINED_DOCS[1]),
    (2, replace_words(RETAINED_DOCS[1], 1, 2)),
    (3, f"{generate_text(6, 300)} {ITEM}"),
    (5, generate_text(7, 80).upper()),
    *enumerate(EDGE_CASE_TEXTS, 10),
]
DROPPED_IDS_BY_STAGE = {
    "quality_rules": [5, *range(10, 16)],
    "near_duplicates": [1, 2],
    "decontamination": [3],
    "secret_scan": [],
}


def write_corpus(corpus_dir: Path, max_rows: int | None) -> str:
    ids, texts = zip(*ROWS)
    nulls = pa.nulls(len(ROWS), pa.string())
    labels = [1, 0, 0, 1, None, 1, 1]
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "lang": nulls,
            "source": nulls,
            "n_chars": nulls.cast(pa.int64()),
        },
        "labels": {
            "doc_id": [1, 1, 5, 10, 3, None, 99],
            "quality": labels,
            "toxic": labels,
        },
        "benchmark": {
            "item_id": [1, 1, 2, None],
            "text": [ITEM, ITEM, None, RETAINED_DOCS[1]],
        },
    }
    for name, columns in tables.items():
        table = pa.table(columns)
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(column, pa.repeat(column, len(table)))
        pq.write_table(table.slice(0, max_rows), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module", params=[None, 0], ids=["odd", "empty"])
def corpus(request, tmp_path_factory) -> tuple[str, list]:
    return (
        write_corpus(tmp_path_factory.mktemp("corpus"), request.param),
        ROWS[: request.param],
    )


@pytest.mark.parametrize("report", REPORTS)
def test_report_returns_one_result_per_input_row(spark, corpus, report):
    corpus_dir, rows = corpus
    results = collect_sorted_by_id(report(spark, corpus_dir))
    assert Counter(row["doc_id"] for row in results) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert results[:1] == results[1:2]
    columns_with_nulls = {
        name for row in results for name, value in row.items() if value is None
    }
    assert columns_with_nulls <= {"doc_id", "component_id", "ids"}


@pytest.mark.parametrize(("stage", "dropped"), DROPPED_IDS_BY_STAGE.items())
def test_stage_drops_only_expected_rows_and_preserves_all_columns(
    spark, corpus, stage, dropped
):
    corpus_dir, rows = corpus
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    result = dict(corpus_pipeline.STAGES)[stage](spark, docs, corpus_dir)
    retained_rows = collect_sorted_by_id(result)
    assert result.dtypes == docs.dtypes and all(
        row[column] == column for row in retained_rows for column in CONFLICTING_COLUMNS
    )
    assert Counter(row["doc_id"] for row in retained_rows) == Counter(
        doc_id for doc_id, _ in rows
    ) - Counter(dropped)
    assert all(
        row["text"] == dict(rows)[row["doc_id"]]
        for row in retained_rows
        if row["doc_id"] != 4
    )


def test_pipeline_outputs_cleaned_documents_as_token_ids(spark, corpus):
    corpus_dir, rows = corpus
    decoded = decode(
        corpus_pipeline.run(spark, corpus_dir), load_default_codec()
    ).collect()
    expected = {
        doc_id: text.replace(SECRET, "token = [SECRET]")
        for doc_id, text in RETAINED_DOCS.items()
        if rows
    }
    assert len(decoded) == len(expected) and dict(decoded) == expected
