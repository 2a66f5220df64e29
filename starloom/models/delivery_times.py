"""Predict an order's delivery time in days from information available at purchase.

Ridge regression on log duration estimates the median, which suits an absolute error metric. Features
are the marketplace's delivery estimate, the target-encoded destination state, the order's item count
and freight, and whether it ships interstate. Item shipping deadlines are excluded to avoid data
leakage: they are set on approval, after the purchase.
"""

from datetime import date
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    log1p,
    when,
)

from starloom.functions.dates import truncate_to_day, elapsed_days
from starloom.operators.joins import balanced_join
from starloom.reports.sales import (
    DELIVERY_DATE_COL,
    ESTIMATED_DELIVERY_COL,
    PURCHASE_TIME_COL,
    with_account,
    with_seller,
)
from starloom.sources.extracts import Sources
from starloom.sources.scratch import materialize

# Missing inputs are imputed as 0; a missing-value indicator lets the regression learn a replacement value.
FEATURES = (
    "log1p(greatest(promised_days, 0))",
    "promised_days is null",
    "log1p(greatest(items, 0))",
    "log1p(greatest(mean_freight, 0))",
    "coalesce(distant_items > 0, false)",
    "coalesce(distant_items / items, 0)",
    "coalesce(state_effect, 0)",
)

# Pseudo-count, in orders, that shrinks each state's mean towards the global mean.
STATE_PRIOR_ORDERS = 5
# Regularize towards using the delivery estimate alone, with a prior strength of about one order.
PRIOR_WEIGHTS = (1, 0, 0, 0, 0, 0, 0)
RIDGE = 1.0


def build_order_features(sources: Sources) -> DataFrame:
    """Return one row per order with its purchase-time features and, if delivered, ``actual_days``."""
    orders = sources.distinct(
        "shop_orders",
        "customer_id",
        PURCHASE_TIME_COL,
        DELIVERY_DATE_COL,
        ESTIMATED_DELIVERY_COL,
    )
    orders = with_account(
        orders.filter(f"{PURCHASE_TIME_COL} is not null"),
        sources,
        "customer_state",
        how="left",
    )
    items = sources.distinct("order_items", "seller_id", "freight_value")
    items = with_seller(items, sources, "seller_state", how="left")
    item_stats = (
        sources.join(
            items,
            orders.select("order_id", "customer_state"),
            "order_id",
            origin="order_items",
        )
        .groupBy("order_id")
        .agg(
            count("*").alias("items"),
            expr("count_if(seller_state != customer_state) as distant_items"),
            avg("freight_value").alias("mean_freight"),
        )
    )
    duration = elapsed_days(PURCHASE_TIME_COL, DELIVERY_DATE_COL)
    return orders.join(item_stats, "order_id", "left").withColumns(
        {
            "actual_days": when(duration >= 0, duration),
            "promised_days": elapsed_days(PURCHASE_TIME_COL, ESTIMATED_DELIVERY_COL),
        }
    )


def _fit_ridge(train_df: DataFrame) -> list[float]:
    """Solve the ridge normal equations for the intercept and weights, computing the Gram matrix in one pass."""
    terms = train_df.selectExpr(
        *(f"double({term}) as x{n}" for n, term in enumerate(("1", *FEATURES, "label")))
    )
    pairs = list(combinations_with_replacement(range(len(terms.columns)), 2))
    gram = np.zeros((len(terms.columns),) * 2)
    for (i, j), total in zip(
        pairs,
        terms.selectExpr(*(f"zeroifnull(sum(x{i} * x{j}))" for i, j in pairs)).first(),
    ):
        gram[i, j] = gram[j, i] = total
    # A negligible intercept penalty keeps the system solvable when there are no training rows.
    penalties = np.array([1e-9, *[RIDGE] * len(FEATURES)])
    prior_term = penalties * (0, *PRIOR_WEIGHTS)
    return np.linalg.solve(
        gram[:-1, :-1] + np.diag(penalties), gram[-1, :-1] + prior_term
    ).tolist()


class DeliveryModel(NamedTuple):
    """Per-state effects, regression coefficients and the maximum log duration seen in training."""

    states: DataFrame
    intercept: float
    weights: tuple[float, ...]
    ceiling: float | None

    @classmethod
    def fit(cls, orders: DataFrame) -> "DeliveryModel":
        """Fit on ``build_order_features`` rows with ``actual_days``, or fall back to the delivery estimate if empty."""
        orders = orders.withColumn("label", log1p("actual_days"))
        mean_label, max_label = orders.agg(avg("label"), F.max("label")).first()
        effect = F.sum(col("label") - (mean_label or 0.0)) / (
            count("*") + STATE_PRIOR_ORDERS
        )
        state_effects = materialize(
            orders.groupBy("customer_state").agg(effect.alias("state_effect"))
        )
        intercept, *weights = _fit_ridge(
            balanced_join(orders, state_effects, "customer_state", nulls_match=True)
        )
        return cls(state_effects, intercept, tuple(weights), max_label)

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add ``predicted_days``, clipped between zero and the longest delivery time seen in training."""
        terms = (
            expr(f"double({feature})") * weight
            for feature, weight in zip(FEATURES, self.weights)
        )
        log_days = greatest(
            lit(0.0), least(sum(terms, lit(self.intercept)), lit(self.ceiling))
        )
        enriched_orders = balanced_join(
            orders, self.states, "customer_state", "left", nulls_match=True
        )
        return enriched_orders.select(
            *orders.columns, expm1(log_days).alias("predicted_days")
        )


def delivery_time_model(
    spark: SparkSession, source_dir: str, cutoff: date = date(2018, 7, 1)
) -> DataFrame:
    """Train on orders delivered before ``cutoff`` and predict delivery times for orders placed on or after it."""
    orders = materialize(build_order_features(Sources.parquet(spark, source_dir)))
    model = DeliveryModel.fit(
        orders.filter(
            isnotnull("actual_days") & (truncate_to_day(DELIVERY_DATE_COL) < cutoff)
        )
    )
    return model.predict(
        orders.filter(truncate_to_day(PURCHASE_TIME_COL) >= cutoff)
    ).select("order_id", "actual_days", "predicted_days")
