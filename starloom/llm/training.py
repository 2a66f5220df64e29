"""Shared training utilities for the document classifiers: bounded sampling, a held-out split and an optimizer."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, length, xxhash64

from starloom.llm.corpus import doc_id, sanitize_text
from starloom.sources.scratch import materialize


@dataclass(frozen=True)
class SampleBound:
    """Limits on the number of labelled documents and total characters in a training sample."""

    rows: int = 20_000
    chars: int = 100_000_000


def sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    limits: SampleBound,
    *extra_cols: Column,
) -> DataFrame:
    """Sample whole labelled documents by hash, returning a stable sort ``key``, ``text``, ``label`` and ``extra_cols``.

    Labels that are null, not 0 or 1, or have no matching document are ignored. Exact duplicates are removed, keeping
    the highest label on conflict. The sampled ids are small enough to broadcast, which avoids shuffling the corpus.
    """
    valid_labels = (
        labels.select(doc_id(), col(label_col).try_cast("int").alias("label"))
        .filter("label in (0, 1)")
        .dropna()
    )
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(limits.rows)
    )
    labelled = (
        docs.select(doc_id(), sanitize_text(), *extra_cols)
        .join(broadcast(sampled_labels), "doc_id")
        .drop("doc_id")
    )
    content_cols = labelled.drop("label").columns
    sample = materialize(
        labelled.groupBy(*content_cols)
        .agg(F.max("label").alias("label"))
        .withColumn("key", xxhash64(*content_cols))
    )
    sizes = (
        sample.select("key", length("text").alias("chars"))
        .orderBy("key")
        .limit(limits.rows)
        .toArrow()
    )
    keys_within_limit = sizes["key"].to_numpy()[
        np.cumsum(sizes["chars"].to_numpy(), dtype=np.int64) <= limits.chars
    ]
    return (
        sample.filter(col("key") <= int(keys_within_limit[-1]))
        if len(keys_within_limit)
        else sample.limit(0)
    )


def held_out() -> Column:
    """Flag the third of documents held out from training. Null ids are not flagged, but have no label anyway."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")


def with_prediction(scored: DataFrame, cutoff: float) -> DataFrame:
    """Return ``doc_id``, ``held_out``, ``score``, ``predicted`` (1 if score >= cutoff), then the remaining columns."""
    predicted = (col("score") >= cutoff).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        held_out(),
        "score",
        predicted,
        *scored.drop("doc_id", "score").columns,
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


class Adam:
    """Adam optimizer that updates a parameter array in place (Kingma and Ba, 2015)."""

    def __init__(self, parameters: np.ndarray):
        self._parameters, self._steps = parameters, 0
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient**2 - self._square)
        bias_correction = (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        self._parameters -= (
            learning_rate
            * bias_correction
            * self._mean
            / (np.sqrt(self._square) + 1e-8)
        )
