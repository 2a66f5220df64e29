"""Predict product categories using Gaussian naive Bayes on log-transformed product measurements.

Products are assigned to folds by a hash of their id and predicted out of fold, which prevents label
leakage. Training aggregates sufficient statistics per fold and category, so one scan covers all
folds. Missing or zero measurements are omitted from the likelihood.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, count, expr

from starloom.operators.joins import balanced_join
from starloom.sources.extracts import Sources
from starloom.sources.schemas import PRODUCT_MEASURE_FIELDS

FOLDS = 5

# Pseudo-count, in products, of the pooled within-category variance. Stabilizes estimates for small categories.
POOLED_WEIGHT = 10
MIN_VARIANCE = 0.001

_FOLD = f"pmod(xxhash64(product_id), {FOLDS})"
_LOGS = tuple(
    f"if({measure} > 0, log1p({measure}), null)" for measure in PRODUCT_MEASURE_FIELDS
)


def _out_of_fold_sums(fold_sums: np.ndarray) -> np.ndarray:
    return np.stack(
        [np.delete(fold_sums, fold, axis=0).sum(axis=0) for fold in range(FOLDS)]
    )


class CategoryModel(NamedTuple):
    """Out-of-fold Gaussian naive Bayes parameters.

    ``sizes`` is indexed by fold and category; ``means`` and ``variances`` by fold, category and feature.
    """

    names: list[str]
    sizes: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    @classmethod
    def fit(cls, train_df: DataFrame) -> "CategoryModel":
        """Fit on products with a ``known_category``. Only one row per fold and category is collected."""
        moments_sql = ", ".join(
            f"coalesce(sum(pow({log}, {power})), 0)"
            for power in range(3)
            for log in _LOGS
        )
        stats = train_df.groupBy(expr(_FOLD), "known_category").agg(
            count("*"), expr(f"array({moments_sql})")
        )
        stats = stats.collect()
        names = sorted({row.known_category for row in stats})
        sizes = np.zeros((FOLDS, len(names)))
        moments = np.zeros((FOLDS, len(names), 3 * len(_LOGS)))
        for fold, name, size, sums in stats:
            sizes[fold, names.index(name)], moments[fold, names.index(name)] = (
                size,
                sums,
            )

        def pooled_mean(totals: np.ndarray, counts: np.ndarray) -> np.ndarray:
            return totals.sum(axis=1, keepdims=True) / counts.sum(
                axis=1, keepdims=True
            ).clip(min=1)

        counts, totals, sum_squares = np.split(_out_of_fold_sums(moments), 3, axis=2)
        means = np.where(
            counts > 0, totals / counts.clip(min=1), pooled_mean(totals, counts)
        )
        squared_deviations = sum_squares - totals * means
        dof = (counts - 1).clip(min=0)
        variances = (
            squared_deviations + POOLED_WEIGHT * pooled_mean(squared_deviations, dof)
        ) / (dof + POOLED_WEIGHT)
        return cls(
            names, _out_of_fold_sums(sizes), means, variances.clip(min=MIN_VARIANCE)
        )

    def suggestion(self) -> Column:
        """Return a struct of ``predicted_category`` and ``confidence``, both null if the other folds had no labels."""
        names, sizes, means, variances = self

        @arrow_udf("predicted_category string, confidence double")
        def predict_category(folds: pa.Array, log_features: pa.Array) -> pa.Array:
            folds = folds.to_numpy()
            features = (
                log_features.flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(folds), means.shape[2])
            )
            predicted_idx = np.zeros(len(folds), dtype=int)
            confidence = np.full(len(folds), np.nan)
            for fold in np.flatnonzero(sizes.any(axis=1)):
                in_fold = folds == fold
                category_idx = np.flatnonzero(sizes[fold])
                mean = means[fold, category_idx]
                variance = variances[fold, category_idx]
                deviance = np.nansum(
                    (features[in_fold, None] - mean) ** 2 / variance + np.log(variance),
                    axis=2,
                )
                scores = np.log(sizes[fold, category_idx]) - deviance / 2
                predicted_idx[in_fold] = category_idx[scores.argmax(axis=1)]
                confidence[in_fold] = 1 / np.exp(
                    scores - scores.max(axis=1, keepdims=True)
                ).sum(axis=1)
            null_mask = np.isnan(confidence)
            categories = pa.array(names, pa.string()).take(
                pa.array(predicted_idx, mask=null_mask)
            )
            columns = [categories, pa.array(confidence, mask=null_mask)]
            return pa.StructArray.from_arrays(
                columns, ["predicted_category", "confidence"]
            )

        return predict_category(expr(_FOLD), expr(f"array({', '.join(_LOGS)})"))


def product_category_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict every product's category, to recover products dropped in staging and validate existing labels."""
    sources = Sources.parquet(spark, source_dir)
    known_categories = sources["category_translation"].withColumn(
        "known_category", col("product_category_name")
    )
    products = balanced_join(
        sources["products"], known_categories, "product_category_name", "left"
    )
    model = CategoryModel.fit(products.filter("known_category is not null"))
    return products.withColumn("suggestion", model.suggestion()).select(
        "product_id", "known_category", "suggestion.*"
    )
