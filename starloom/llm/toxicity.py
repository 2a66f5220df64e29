"""Detect toxic sentences from document-level labels using multiple-instance learning.

A logistic model scores each sentence from its hashed words and word stems, and a document is toxic if any of its
sentences is (noisy-OR; Viola et al., 2005). Training attributes each document label to the sentences that explain
it. Weights are non-negative, so benign words cannot offset toxic ones.

The model is fitted on a bounded sample and then scores every document without a shuffle. Null or blank text has no
sentences and scores 0, as does all text if no document was labelled toxic. Each input row produces one output row,
even with a null id; empty input produces empty output.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.chunks import (
    Columns,
    to_list_array,
    counts_to_offsets,
    flatten_lists,
    map_chunks,
    offsets_to_row_indices,
    row_sums,
)
from starloom.llm.corpus import doc_id, read_table, sanitize_text
from starloom.llm.training import (
    Adam,
    SampleBound,
    held_out,
    sigmoid,
    sample_training_data,
    with_prediction,
)
from starloom.llm.words import (
    Words,
    normalize_words,
    hash_strings,
    sorted_unique_per_row,
)

_STEM_LENGTHS = (4, 6)


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters for the toxicity model.

    A feature is selected only if it occurs in at least ``min_documents`` toxic documents, and in ``min_lift`` times
    as many as expected from its rate in non-toxic ones. ``penalty`` is the L1 penalty on the log-likelihood.
    ``dropout`` is the fraction of sentences masked at each step of the second training phase.
    """

    buckets: int = 1 << 22
    min_documents: int = 3
    min_lift: float = 3.0
    penalty: float = 0.2
    dropout: float = 0.7
    steps: int = 300
    learning_rate: float = 0.3
    sample: SampleBound = SampleBound(rows=40_000, chars=150_000_000)


@dataclass(frozen=True)
class ToxicityModel:
    """Sentence-level logistic model: the logit is ``bias`` plus the ``weights`` of the matching hashed ``features``."""

    buckets: int
    features: np.ndarray
    weights: np.ndarray
    bias: float


@dataclass(frozen=True)
class _Sentences:
    """Sentence ``texts`` and word hash ``buckets`` for a batch, with per-document offsets in ``bounds``.

    A sentence ends after a newline, or after the whitespace that follows ``.``, ``!`` or ``?``.
    ``buckets`` has one row for the full word and one per stem length, with one column per vocabulary entry.
    """

    texts: pa.Array
    bounds: np.ndarray
    words: Words
    buckets: np.ndarray

    @classmethod
    def of(cls, documents: pa.Array, n_buckets: int) -> "_Sentences":
        buffer = b"".join(documents.cast(pa.binary()).to_pylist())
        data = np.frombuffer(buffer, np.uint8)
        doc_offsets = counts_to_offsets(pc.binary_length(documents).to_numpy())
        spaces = np.flatnonzero(data <= ord(" "))
        ends = spaces[
            (data[spaces] == ord("\n"))
            | np.isin(data[spaces - 1], list(b".!?")) & ~np.isin(spaces, doc_offsets)
        ]
        offsets = np.union1d(ends + 1, doc_offsets)
        texts = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(buffer)
        )
        words = Words.of(texts)
        words = words.spelt(normalize_words(words.vocabulary))
        forms = [
            words.vocabulary,
            *(pc.utf8_slice_codeunits(words.vocabulary, 0, n) for n in _STEM_LENGTHS),
        ]
        hashes = np.array(
            [
                hash_strings(form) + np.uint64(form_idx)
                for form_idx, form in enumerate(forms)
            ]
        )
        return cls(
            texts,
            offsets.searchsorted(doc_offsets),
            words,
            (hashes % np.uint64(n_buckets)).astype(np.int32),
        )


def _select_features(
    sample: DataFrame, settings: ToxicitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets overrepresented in toxic documents and a mask of the statistically significant ones."""

    def count_buckets(batch: pa.RecordBatch) -> Columns:
        sentences = _Sentences.of(batch["text"], settings.buckets)
        buckets = sentences.buckets
        words = sentences.words
        doc_features = sorted_unique_per_row(
            buckets.T[words.codes].ravel(),
            len(buckets) * words.bounds[sentences.bounds],
        )
        labels = np.repeat(
            batch["label"].to_numpy(), [len(features) for features in doc_features]
        )
        keys, doc_counts = np.unique(
            2 * np.concatenate(doc_features) + labels, return_counts=True
        )
        return {
            "bucket": keys // 2,
            "toxic": doc_counts * (keys % 2),
            "clean": doc_counts * (1 - keys % 2),
        }

    sums = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    counts = (
        map_chunks(sample, count_buckets, "bucket int, toxic long, clean long")
        .groupBy("bucket")
        .agg(*sums)
        .toArrow()
    )
    bucket_ids, n_toxic, n_clean = (
        column.to_numpy() for column in counts.sort_by("bucket").columns
    )
    toxic_rate = (n_toxic.sum() + 1) / (n_toxic.sum() + n_clean.sum() + 2)
    selected = (n_toxic >= settings.min_documents) & (
        n_toxic >= settings.min_lift * toxic_rate * (n_clean + 1)
    )
    # Log-likelihood ratio test: the maximum over n uninformative buckets reaches about log n by chance.
    class_stats = (n_toxic, toxic_rate), (n_clean, 1 - toxic_rate)
    llr = sum(
        observed * np.log(np.maximum(observed, 1) / ((n_toxic + n_clean) * rate))
        for observed, rate in class_stats
    )
    return bucket_ids[selected], llr[selected] > np.log1p(len(bucket_ids))


def _build_feature_bags(
    sample: DataFrame, features: np.ndarray, n_buckets: int
) -> pa.Table:
    """Collect each document's ``label``, ``n_sentences`` and parallel ``sentence`` and ``feature`` index arrays."""

    def extract_features(batch: pa.RecordBatch) -> Columns:
        sentences = _Sentences.of(batch["text"], n_buckets)
        feature_ids = _lookup(
            features, np.arange(len(features), dtype=np.int32), sentences.buckets.T, -1
        )
        feature_ids = feature_ids[sentences.words.codes]
        word_idx, form_idx = np.nonzero(feature_ids >= 0)
        sentence_idx = offsets_to_row_indices(sentences.words.bounds)[word_idx]
        offsets = sentence_idx.searchsorted(sentences.bounds)
        return {
            **{name: batch[name] for name in ("key", "label")},
            "n_sentences": row_sums(sentences.words.counts > 0, sentences.bounds),
            "sentence": to_list_array(sentence_idx.astype(np.int32), offsets),
            "feature": to_list_array(feature_ids[word_idx, form_idx], offsets),
        }

    schema = (
        "key long, label int, n_sentences long, sentence array<int>, feature array<int>"
    )
    return (
        map_chunks(sample, extract_features, schema)
        .filter("n_sentences > 0")
        .toArrow()
        .sort_by("key")
    )


def _lookup(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    indices = (
        pc.index_in(query_keys.ravel(), pa.array(keys, pa.int32()))
        .fill_null(len(keys))
        .to_numpy()
    )
    return np.append(values, values.dtype.type(default))[indices].reshape(
        query_keys.shape
    )


def _fit_noisy_or(
    bags: pa.Table, is_significant: np.ndarray, settings: ToxicitySettings
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias by penalized maximum likelihood.

    A sentence's hazard is -log(1 - p). A document's hazard is the sum over its sentences plus a leak term that
    absorbs label noise during training. Sentences without features share the bias hazard, so they are only counted.

    The first phase learns just enough features to explain the labels. The second applies sentence dropout, so that
    significant features that always co-occur with those also receive weight.
    """
    is_toxic = bags["label"].to_numpy() == 1
    (sentence_idx, offsets), (feature_ids, _) = flatten_lists(
        bags["sentence"]
    ), flatten_lists(bags["feature"])
    sentence_keys, inverse_idx = np.unique(
        (offsets_to_row_indices(offsets) << 32) | sentence_idx, return_inverse=True
    )
    doc_idx = sentence_keys >> 32
    n_featureless = bags["n_sentences"].to_numpy() - np.bincount(
        doc_idx, minlength=len(is_toxic)
    )

    weights = np.zeros(len(is_significant))
    bias = np.log([is_toxic.sum() / bags["n_sentences"].to_numpy().sum()])
    leak, rng = bias.copy(), np.random.default_rng(0)

    def compute_gradients(dropout: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        logits = bias + np.bincount(
            inverse_idx, weights[feature_ids], len(sentence_keys)
        )
        logits[rng.random(len(sentence_keys)) < dropout] = -np.inf
        base_hazards = n_featureless * np.logaddexp(0, bias) + np.exp(leak)
        hazards = (
            np.bincount(doc_idx, np.logaddexp(0, logits), len(is_toxic)) + base_hazards
        )
        hazard_grad = np.where(is_toxic, np.exp(-hazards) / np.expm1(-hazards), 1)
        logit_grad = hazard_grad[doc_idx] * sigmoid(logits)
        weight_grad = (
            np.bincount(feature_ids, logit_grad[inverse_idx], len(weights))
            + settings.penalty
        )
        return (
            weight_grad,
            logit_grad.sum() + hazard_grad @ n_featureless * sigmoid(bias),
            hazard_grad.sum() * np.exp(leak),
        )

    for dropout, trainable_masks in (0, (True, True, True)), (
        settings.dropout,
        (is_significant, False, True),
    ):
        optimizers = Adam(weights), Adam(bias), Adam(leak)
        for step in range(settings.steps):
            for optimizer, gradient, mask in zip(
                optimizers, compute_gradients(dropout), trainable_masks
            ):
                optimizer.step(
                    gradient * mask,
                    settings.learning_rate * (1 - step / settings.steps),
                )
            np.maximum(weights, 0, out=weights)
    return weights, bias.item()


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train a toxicity model on document-level ``labels`` (``doc_id``, ``toxic``)."""
    sample = sample_training_data(docs, labels, "toxic", settings.sample)
    features, is_significant = _select_features(sample, settings)
    bags = _build_feature_bags(sample, features, settings.buckets)
    if not bags["label"].to_numpy().any():
        return ToxicityModel(settings.buckets, features[:0], np.zeros(0), -np.inf)
    weights, bias = _fit_noisy_or(bags, is_significant, settings)
    return ToxicityModel(
        settings.buckets, features[weights > 0], weights[weights > 0], bias
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, sentence_cutoff: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, the toxicity ``score`` and the ``offending`` sentence spans for each document.

    Spans hold the ``start``, ``end`` and ``score`` of sentences scoring at least ``sentence_cutoff``. Offsets are
    zero-based code point positions, and ``end`` is exclusive.
    """

    def score_batch(batch: pa.RecordBatch) -> Columns:
        sentences = _Sentences.of(batch["text"], model.buckets)
        words, offsets = sentences.words, sentences.bounds
        word_weights = _lookup(model.features, model.weights, sentences.buckets, 0).sum(
            axis=0
        )
        logits = np.where(
            words.counts > 0, model.bias + words.totals(word_weights), -np.inf
        )
        is_toxic = (sigmoid(logits) >= sentence_cutoff) & (words.counts > 0)
        char_offsets = counts_to_offsets(pc.utf8_length(sentences.texts).to_numpy())
        doc_starts = char_offsets[offsets[offsets_to_row_indices(offsets)]]
        spans = (
            char_offsets[:-1] - doc_starts,
            char_offsets[1:] - doc_starts,
            sigmoid(logits),
        )
        toxic_spans = pa.StructArray.from_arrays(
            [field[is_toxic] for field in spans], ["start", "end", "score"]
        )
        return {
            "doc_id": batch["doc_id"],
            "score": np.abs(np.expm1(-row_sums(np.logaddexp(0, logits), offsets))),
            "offending": to_list_array(
                toxic_spans, counts_to_offsets(row_sums(is_toxic, offsets))
            ),
        }

    schema = "doc_id long, score double, offending array<struct<start: long, end: long, score: double>>"
    return map_chunks(docs.select(doc_id(), sanitize_text()), score_batch, schema)


def toxicity_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Train without the held-out labels, then return every document's toxicity score and offending sentences."""
    docs, labels = (
        read_table(spark, corpus_dir, table) for table in ("documents", "labels")
    )
    model = fit_toxicity_model(docs, labels.filter(~held_out()))
    return with_prediction(score_toxicity(docs, model), cutoff=0.7)
