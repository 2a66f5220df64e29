"""Tests for the quality and toxicity classifiers: numerical correctness and held-out accuracy."""

import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from starloom.llm.quality_model import (
    FactorisationMachine,
    Features,
    fit_quality_model,
    quality_report,
    score_quality,
)
from starloom.llm.toxicity import fit_toxicity_model, score_toxicity, toxicity_report
from starloom.llm.training import SampleBound, sample_training_data
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)


def test_factorisation_machine_matches_pairwise_sum_and_numerical_gradients():
    def compute_loss() -> float:
        logits = model.logits(features)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    rng = np.random.default_rng(1)
    model = FactorisationMachine(
        rng.normal(size=1), rng.normal(size=6), rng.normal(size=(6, 3))
    )
    features = Features(
        np.array([0, 2, 3, 5, 2]), rng.normal(size=5), np.array([0, 4, 4, 5])
    )
    labels = np.array([1, 0, 0])
    first_row = list(zip(features.ids[:4], features.values))
    pairwise_term = sum(
        model.factors[i] @ model.factors[j] * x * y
        for (i, x), (j, y) in combinations(first_row, 2)
    )
    linear_term = sum(model.weights[i] * x for i, x in first_row)
    assert model.logits(features)[:2] == pytest.approx(
        [model.bias[0] + linear_term + pairwise_term, model.bias[0]]
    )
    for params, gradient in zip(
        (model.bias, model.weights, model.factors), model.gradients(features, labels)
    ):
        for index in np.ndindex(params.shape):
            base_loss = compute_loss()
            params[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_quality_model_learns_word_metadata_interactions(spark):
    cases = [
        ("verse", "book", 1),
        ("verse", None, 0),
        ("table", "book", 0),
        ("table", None, 1),
    ] * 50
    rows = [
        (n, f"{word} {word} n{n}", kind, quality)
        for n, (word, kind, quality) in enumerate(cases)
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, kind string, quality int"
    )
    model = fit_quality_model(docs, docs.where("doc_id < 160"), metadata=["kind"])
    assert [
        round(row["score"]) for row in collect_sorted_by_id(score_quality(docs, model))
    ] == [row[-1] for row in rows]


def test_toxicity_model_locates_toxic_sentences_from_document_labels(spark):
    # Nonsense words stand in for real insults.
    insults = ["You grubnik! ", "What a ZORFLE. "]
    texts = [
        f"{generate_text(n, 27)} {'' if n % 4 else insults[n // 4 % 2]}{generate_text(-n, 45)}"
        for n in range(1, 241)
    ]
    docs = documents(spark, texts)
    model = fit_toxicity_model(
        docs, docs.selectExpr("doc_id", "int(doc_id % 4 = 3) as toxic")
    )
    unseen_texts = [
        f"\U0001f600 {generate_text(500, 9)} {insults[0]}{generate_text(501, 18_000)}\n{insults[1]}",
        generate_text(502, 200),
        *EDGE_CASE_TEXTS,
    ]
    toxic_row, *clean_rows = collect_sorted_by_id(
        score_toxicity(documents(spark, unseen_texts), model)
    )
    assert [
        unseen_texts[0][span["start"] : span["end"]] for span in toxic_row["offending"]
    ] == insults
    assert toxic_row["score"] > 0.9 and all(
        row["score"] < 0.1 and not row["offending"] for row in clean_rows
    )
    assert [row["score"] for row in clean_rows[1:4]] == [0, 0, 0]
    [unfiltered_row] = collect_sorted_by_id(
        score_toxicity(documents(spark, texts[3:4]), model, sentence_cutoff=0)
    )
    assert unfiltered_row["score"] == pytest.approx(
        1 - np.prod([1 - span["score"] for span in unfiltered_row["offending"]])
    )


@pytest.mark.parametrize(
    ("report", "label", "cutoff", "least_recalls"),
    [
        (quality_report, "quality", 0.5, (0.95, 0.99)),
        (toxicity_report, "toxic", 0.7, (0.99, 0.8)),
    ],
)
def test_held_out_accuracy(
    spark, large_dir, tmp_path, report, label, cutoff, least_recalls
):
    labels = (
        pq.read_table(f"{large_dir}/labels.parquet")
        .to_pandas()
        .set_index("doc_id")[label]
    )
    is_held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in labels.index]
    )
    # Invert the held-out labels to detect leakage: a model trained on them would score worse.
    flipped_labels = pa.table(
        {"doc_id": labels.index, label: np.where(is_held_out, 1 - labels, labels)}
    )
    pq.write_table(flipped_labels, tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{large_dir}/documents.parquet")
    scored = report(spark, str(tmp_path)).toArrow().to_pandas().set_index("doc_id")
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= cutoff)).all()
    )
    assert (scored.held_out[labels.index] == is_held_out).all()
    for class_label, min_recall in enumerate(least_recalls):
        assert (
            scored.predicted[labels.index[is_held_out & (labels == class_label)]]
            == class_label
        ).mean() >= min_recall


def test_training_sample_respects_row_and_char_limits_without_truncating_texts(spark):
    texts = [f"{i:03d}" * 10 for i in range(100)]
    docs = documents(spark, texts).withColumn("mark", lit(1))
    for bound, expected_size in [
        (SampleBound(rows=20), 20),
        (SampleBound(chars=310), 10),
    ]:
        sample = sample_training_data(docs.union(docs), docs, "mark", bound).collect()
        assert len(sample) == expected_size and {row.text for row in sample} < set(
            texts
        )
