"""Document quality scoring with a factorisation machine (Rendle, 2010).

The features are hashed words, structural text statistics and hashed metadata. Each has a weight and a latent factor
vector, and each pairwise interaction is the dot product of two such vectors. The sum over all pairs equals
(square of the sum - sum of the squares) / 2, so scoring is linear in the text length.

The model is trained on a bounded sample, then scores every document without a shuffle. Null text is treated as empty
and null metadata as a regular category. Each input row produces one output row, even with a null id, and empty input
produces empty output. If there are no labelled documents, every score is 0.5.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr, lit, xxhash64

from starloom.llm.chunks import (
    Columns,
    to_list_array,
    counts_to_offsets,
    flatten_lists,
    map_chunks,
    offsets_to_row_indices,
    concat_ranges,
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
from starloom.llm.words import Words, hash_strings, sorted_unique_per_row

# Word patterns whose match ratio is a feature: contains a symbol, contains a digit, contains ! or ?, ends a sentence.
_WORD_PATTERNS = (r"[#*$%&|<>{}\[\]=_~^\\]", r"[0-9]", r"[!?]", r"[.!?]$")
_N_STATISTICS = len(_WORD_PATTERNS) + 8
_METADATA_BUCKETS = 1 << 10


@dataclass(frozen=True)
class QualityModelSettings:
    """Model size and training hyperparameters. The penalties set the L2 regularisation of weights and factors."""

    word_buckets: int = 1 << 16
    rank: int = 8
    steps: int = 600
    batch_rows: int = 64
    learning_rate: float = 0.03
    weight_penalty: float = 1e-3
    factor_penalty: float = 3e-3
    sample: SampleBound = SampleBound()


@dataclass(frozen=True)
class Features:
    """A sparse feature matrix in CSR format: feature ``ids``, their ``values``, and row offsets in ``bounds``."""

    ids: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, row_indices: np.ndarray) -> "Features":
        counts = np.diff(self.bounds)[row_indices]
        value_indices = concat_ranges(self.bounds[row_indices], counts)
        return Features(
            self.ids[value_indices],
            self.values[value_indices],
            counts_to_offsets(counts),
        )


def _compute_text_statistics(texts: pa.Array, words: Words) -> np.ndarray:
    """Return one row of statistics per text, scaled to small non-negative values."""
    vocabulary = words.vocabulary
    n_words = np.maximum(words.counts, 1)
    trigrams, offsets = words.shingle_hashes(3)
    raw_counts = [
        *(
            words.totals(pc.match_substring_regex(vocabulary, pattern).to_numpy(False))
            for pattern in _WORD_PATTERNS
        ),
        words.totals(pc.utf8_is_upper(vocabulary).to_numpy(False)),
        words.totals(pc.utf8_is_title(vocabulary).to_numpy(False)),
        np.diff(offsets)
        - [
            len(unique_trigrams)
            for unique_trigrams in sorted_unique_per_row(trigrams, offsets)
        ],
        np.minimum(pc.count_substring(texts, "\n").to_numpy(), n_words),
    ]
    mean_length = words.totals(pc.utf8_length(vocabulary).to_numpy()) / n_words
    n_unique = np.array(
        [len(codes) for codes in sorted_unique_per_row(words.codes, words.bounds)]
    )
    size_features = (
        np.log1p(mean_length),
        np.log10(n_words) / 2,
        2 / np.sqrt(n_words),
        np.log1p(n_unique) / np.log1p(n_words),
    )
    return np.column_stack(
        [*(4 * count / n_words for count in raw_counts), *size_features]
    )


def _extract_features(chunk: pa.RecordBatch, word_buckets: int) -> Features:
    """Build statistic, metadata and word features, indexed in that order. Word values are sqrt(relative frequency)."""
    words = Words.of(chunk["text"])
    buckets = (
        hash_strings(pc.utf8_lower(words.vocabulary)) % np.uint64(word_buckets)
    ).astype(np.int64)
    flat_indices, counts = np.unique(
        offsets_to_row_indices(words.bounds) * word_buckets + buckets[words.codes],
        return_counts=True,
    )
    word_rows, word_ids = np.divmod(flat_indices, word_buckets)
    metadata_hashes, metadata_offsets = flatten_lists(chunk["metadata"])
    statistic_rows, statistic_ids = np.divmod(
        np.arange(len(chunk) * _N_STATISTICS), _N_STATISTICS
    )

    row_indices = np.concatenate(
        (statistic_rows, offsets_to_row_indices(metadata_offsets), word_rows)
    )
    ids = (
        statistic_ids,
        _N_STATISTICS + metadata_hashes % _METADATA_BUCKETS,
        _N_STATISTICS + _METADATA_BUCKETS + word_ids,
    )
    values = (
        _compute_text_statistics(chunk["text"], words).ravel(),
        np.ones(len(metadata_hashes)),
        np.sqrt(counts / words.counts[word_rows]),
    )
    order = np.argsort(row_indices, kind="stable")
    ids = np.concatenate(ids).astype(np.int32)[order]
    values = np.concatenate(values).astype(np.float32)[order]
    return Features(ids, values, counts_to_offsets(np.bincount(row_indices)))


@dataclass(frozen=True)
class FactorisationMachine:
    """Model parameters: a single-element ``bias``, plus one weight and one row of ``factors`` per feature."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, features: Features) -> np.ndarray:
        terms = self.factors[features.ids] * features.values[:, None]
        unary_terms = (
            self.weights[features.ids] * features.values
            - np.einsum("ij,ij->i", terms, terms) / 2
        )
        return (
            self.bias
            + row_sums(unary_terms, features.bounds)
            + (row_sums(terms, features.bounds) ** 2).sum(axis=1) / 2
        )

    def gradients(
        self, features: Features, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the gradients of the mean log loss with respect to the bias, weights and factors."""
        errors = (sigmoid(self.logits(features)) - labels) / len(labels)
        row_indices = offsets_to_row_indices(features.bounds)
        weighted_errors = errors[row_indices] * features.values
        terms = self.factors[features.ids] * features.values[:, None]
        other_terms = row_sums(terms, features.bounds)[row_indices] - terms
        weight_grad, *factor_grads = (
            np.bincount(features.ids, weighted_errors * coef, len(self.weights))
            for coef in (1, *other_terms.T)
        )
        return errors.sum(keepdims=True), weight_grad, np.column_stack(factor_grads)

    @classmethod
    def fit(
        cls,
        features: Features,
        labels: np.ndarray,
        n_features: int,
        settings: QualityModelSettings,
    ) -> Self:
        rng = np.random.default_rng(0)
        factors = rng.normal(
            0, 0.02 if len(labels) else 0, (n_features, settings.rank)
        ).astype(np.float32)
        parameters = np.zeros(1, np.float32), np.zeros(n_features, np.float32), factors
        model = cls(*parameters)
        optimisers = [Adam(param) for param in parameters]
        penalties = 0, settings.weight_penalty, settings.factor_penalty
        for step in range(settings.steps if len(labels) else 0):
            batch = rng.integers(len(labels), size=settings.batch_rows)
            gradients = model.gradients(features.take(batch), labels[batch])
            learning_rate = settings.learning_rate * (1 - step / settings.steps)
            for optimiser, param, gradient, penalty in zip(
                optimisers, parameters, gradients, penalties
            ):
                optimiser.step(
                    gradient.astype(np.float32) + penalty * param, learning_rate
                )
        return model


@dataclass(frozen=True)
class QualityModel:
    """A trained factorisation machine and its feature extraction settings."""

    machine: FactorisationMachine
    metadata: tuple[str, ...]
    word_buckets: int


def _hash_metadata(metadata: Sequence[str]) -> Column:
    hashes = (
        xxhash64(lit(expression), expr(expression).cast("string"))
        for expression in metadata
    )
    return array(*hashes).cast("array<long>").alias("metadata")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    settings: QualityModelSettings = QualityModelSettings(),
) -> QualityModel:
    """Train on ``labels`` (``doc_id``, ``quality``). ``metadata`` lists SQL expressions for categorical features."""
    word_buckets = settings.word_buckets

    def featurise(chunk: pa.RecordBatch) -> Columns:
        features = _extract_features(chunk, word_buckets)
        feature_columns = {
            "ids": to_list_array(features.ids, features.bounds),
            "values": to_list_array(features.values, features.bounds),
        }
        return {"key": chunk["key"], "label": chunk["label"], **feature_columns}

    sample_df = sample_training_data(
        docs, labels, "quality", settings.sample, _hash_metadata(metadata)
    )
    table = map_chunks(
        sample_df, featurise, "key long, label int, ids array<int>, values array<float>"
    ).toArrow()
    table = table.sort_by("key")
    features = Features(flatten_lists(table["ids"])[0], *flatten_lists(table["values"]))
    n_features = _N_STATISTICS + _METADATA_BUCKETS + word_buckets
    machine = FactorisationMachine.fit(
        features, table["label"].to_numpy(), n_features, settings
    )
    return QualityModel(machine, tuple(metadata), word_buckets)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability that the document is of good quality."""

    def score_chunk(chunk: pa.RecordBatch) -> Columns:
        logits = model.machine.logits(_extract_features(chunk, model.word_buckets))
        return {"doc_id": chunk["doc_id"], "score": sigmoid(logits.astype(np.float64))}

    input_df = docs.select(doc_id(), sanitize_text(), _hash_metadata(model.metadata))
    return map_chunks(input_df, score_chunk, "doc_id long, score double")


def quality_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every document with a model trained without the held-out labels.

    The only metadata feature is the bucketed ``n_chars``, so scores do not depend on language or source names.
    """
    docs, labels = (
        read_table(spark, corpus_dir, table) for table in ("documents", "labels")
    )
    model = fit_quality_model(
        docs, labels.filter(~held_out()), metadata=["floor(log2(n_chars))"]
    )
    return with_prediction(score_quality(docs, model), cutoff=0.5)
