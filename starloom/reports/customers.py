"""Customer reports: cohort retention and RFM (recency, frequency, monetary) scoring."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, expr, first

from starloom.functions.dates import (
    calendar_months_between,
    truncate_to_day,
    truncate_to_month,
)
from starloom.operators.joins import lookup_join
from starloom.operators.ordering import compute_value_positions
from starloom.reports.sales import (
    PURCHASE_TIME_COL,
    get_dated_delivered_orders,
    with_buyer,
    with_order_cents,
)
from starloom.session import run_in_parallel
from starloom.sources.extracts import Sources
from starloom.sources.scratch import materialize

SCORE_LEVELS = 5

# Maps each score column to the measure it ranks. Higher values are better.
SCORED_MEASURES = {
    "recency_score": "-recency_days",
    "frequency_score": "order_count",
    "monetary_score": "spent_cents",
}


def compute_buyer_rfm(sources: Sources) -> DataFrame:
    """Compute ``recency_days``, ``order_count`` and ``spent_cents`` per buyer, as of the latest purchase overall."""
    orders = with_buyer(
        with_order_cents(get_dated_delivered_orders(sources, "customer_id"), sources),
        sources,
    )
    buyers = materialize(
        orders.groupBy("customer_unique_id").agg(
            F.max(truncate_to_day(PURCHASE_TIME_COL)).alias("last_purchase"),
            count("*").alias("order_count"),
            F.sum("order_cents").alias("spent_cents"),
        )
    )
    recency = datediff(buyers.select(F.max("last_purchase")).scalar(), "last_purchase")
    return buyers.select(
        "customer_unique_id",
        recency.alias("recency_days"),
        "order_count",
        "spent_cents",
    )


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly retention, grouping buyers into cohorts by the month of their first delivered order."""
    sources = Sources.parquet(spark, source_dir)
    # Partitions of both windows stay small: at most one row per calendar month.
    buyer_months = (
        with_buyer(get_dated_delivered_orders(sources, "customer_id"), sources)
        .groupBy(
            "customer_unique_id", truncate_to_month(PURCHASE_TIME_COL).alias("month")
        )
        .agg(count("*").alias("orders"))
        .withColumn(
            "cohort_month",
            F.min("month").over(Window.partitionBy("customer_unique_id")),
        )
    )
    cohorts = buyer_months.groupBy(
        "cohort_month",
        calendar_months_between("cohort_month", "month").alias("months_since"),
    ).agg(count("*").alias("active_buyers"), F.sum("orders").alias("order_count"))
    cohort_size = first("active_buyers").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return cohorts.withColumn("cohort_size", cohort_size).withColumn(
        "retention", expr("active_buyers / cohort_size")
    )


def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value, by the share of buyers ranked lower."""
    buyers = compute_buyer_rfm(Sources.parquet(spark, source_dir))
    stack_args = ", ".join(
        f"'{score}', bigint({measure})" for score, measure in SCORED_MEASURES.items()
    )
    unpivoted = buyers.selectExpr(
        f"stack({len(SCORED_MEASURES)}, {stack_args}) as (score, value)"
    )
    positions = compute_value_positions(unpivoted, ["score"], "value")

    def build_score_lookup(score: str) -> DataFrame:
        score_sql = (
            f"int(1 + {SCORE_LEVELS} * rows_before div rows_in_group) as {score}"
        )
        return materialize(
            positions.filter(f"score = '{score}'").selectExpr("value", score_sql)
        )

    score_lookups = run_in_parallel(
        spark, [partial(build_score_lookup, score) for score in SCORED_MEASURES]
    )
    scored = buyers
    for measure, lookup in zip(SCORED_MEASURES.values(), score_lookups):
        value_sql = f"bigint({measure}) as value"
        scored = lookup_join(
            scored.selectExpr("*", value_sql),
            lookup,
            "value",
            like=buyers.selectExpr(value_sql),
        ).drop("value")
    return scored
