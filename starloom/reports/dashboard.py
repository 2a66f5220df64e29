"""Summary tables for the business dashboard, all built from a single warehouse snapshot.

The order fact has one row per item and payment. To avoid double counting, payment amounts are summed
over its distinct payments and prices over its distinct items, never over the fact table directly.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, expr, lit

from starloom.functions.dates import truncate_to_day, elapsed_days, truncate_to_month
from starloom.functions.money import sum_cents, sum_money
from starloom.operators.profiling import row_counts
from starloom.plans import model
from starloom.plans.build import warehouse_build
from starloom.plans.facts import with_dimension_attributes
from starloom.reports.sales import (
    DELIVERY_DATE_COL,
    ESTIMATED_DELIVERY_COL,
    PURCHASE_TIME_COL,
)
from starloom.session import run_in_parallel
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Snapshot, Warehouse

_PLACE = ("customer_state", "customer_city")
_PAYMENT = ("payment_sequential", "payment_type", "payment_value")


def _build_order_extracts(orders: DataFrame) -> dict[str, DataFrame]:
    sales_metrics = [
        count("*").alias("order_count"),
        expr("sum(cents) / 100 as revenue"),
        expr("avg(cents) / 100 as avg_order_value"),
    ]
    buyer_count = count_distinct("customer_unique_id").alias("buyer_count")
    last_purchase = F.max(PURCHASE_TIME_COL).alias("last_purchase")
    delivery_metrics = [
        avg(elapsed_days(PURCHASE_TIME_COL, DELIVERY_DATE_COL)).alias(
            "avg_delivery_days"
        ),
        count_if(
            truncate_to_day(DELIVERY_DATE_COL) > truncate_to_day(ESTIMATED_DELIVERY_COL)
        ).alias("late_count"),
    ]
    return {
        "dashboard_months": orders.groupBy("purchase_month").agg(
            *sales_metrics, buyer_count, *delivery_metrics
        ),
        "dashboard_cities": orders.groupBy(*_PLACE).agg(
            *sales_metrics, buyer_count, *delivery_metrics
        ),
        "dashboard_buyers": orders.groupBy("customer_unique_id", *_PLACE).agg(
            *sales_metrics, last_purchase
        ),
    }


def _deduplicate_per_order(
    snapshot: Snapshot, delivered: DataFrame, *columns: str
) -> DataFrame:
    """Deduplicate ``columns`` per order and add ``purchase_month``, dropping the long order id before the join."""
    deduplicated = (
        delivered.select("order_id", model.DIM_TIME.key, *columns)
        .distinct()
        .drop("order_id")
    )
    enriched = with_dimension_attributes(
        deduplicated, snapshot, {model.DIM_TIME: [PURCHASE_TIME_COL]}, like=delivered
    )
    return enriched.select(
        truncate_to_month(PURCHASE_TIME_COL).alias("purchase_month"), *columns
    )


def _build_payment_extract(snapshot: Snapshot, delivered: DataFrame) -> DataFrame:
    return (
        _deduplicate_per_order(snapshot, delivered, *_PAYMENT)
        .groupBy("purchase_month", "payment_type")
        .agg(
            count("*").alias("payment_count"),
            sum_money("payment_value").alias("revenue"),
        )
    )


def _build_category_extract(snapshot: Snapshot, delivered: DataFrame) -> DataFrame:
    items = _deduplicate_per_order(
        snapshot,
        delivered,
        "order_item_id",
        model.DIM_PRODUCTS.key,
        "price",
        "freight_value",
    )
    return (
        with_dimension_attributes(
            items,
            snapshot,
            {model.DIM_PRODUCTS: ["product_category_name_english"]},
            like=delivered,
        )
        .groupBy(
            "purchase_month", col("product_category_name_english").alias("category")
        )
        .agg(
            count("*").alias("item_count"),
            sum_money("price").alias("item_revenue"),
            sum_money("freight_value").alias("freight_total"),
        )
    )


def _build_lead_extract(snapshot: Snapshot) -> DataFrame:
    won_leads = snapshot.read(model.FACT_MARKETING.name).select(
        "mql_id", "deal_id", "declared_monthly_revenue"
    )
    return (
        snapshot.read(model.DIM_LEADS.name)
        .join(won_leads, "mql_id", "left")
        .groupBy(
            truncate_to_month("first_contact_date").alias("contact_month"), "origin"
        )
        .agg(
            count("*").alias("lead_count"),
            count("deal_id").alias("selling_count"),
            sum_money("declared_monthly_revenue").alias("declared_monthly_revenue"),
        )
    )


def build_dashboard_tables(snapshot: Snapshot) -> dict[str, DataFrame]:
    """Aggregate delivered sales by month, city, buyer, payment type and category, and leads by month and origin."""
    dimension_attributes = {
        model.DIM_TIME: [PURCHASE_TIME_COL, DELIVERY_DATE_COL, ESTIMATED_DELIVERY_COL],
        model.DIM_CUSTOMER: ["customer_unique_id"],
        model.DIM_CUSTOMER_LOCATION: _PLACE,
    }
    order_keys = ["order_id", *(dimension.key for dimension in dimension_attributes)]
    delivered = snapshot.read(model.FACT_ORDER.name).filter(
        "order_status = 'delivered'"
    )
    payments = delivered.select(*order_keys, *_PAYMENT).distinct()
    orders = payments.groupBy(*order_keys).agg(
        sum_cents("payment_value").alias("cents")
    )
    orders = with_dimension_attributes(
        orders, snapshot, dimension_attributes, like=delivered
    )
    orders = materialize(
        orders.withColumn("purchase_month", truncate_to_month(PURCHASE_TIME_COL))
    )
    return {
        **_build_order_extracts(orders),
        "dashboard_payments": _build_payment_extract(snapshot, delivered),
        "dashboard_categories": _build_category_extract(snapshot, delivered),
        "dashboard_leads": _build_lead_extract(snapshot),
    }


def publish_dashboard(warehouse: Warehouse) -> DataFrame:
    """Atomically replace all dashboard tables and return their row counts with the source warehouse version."""
    with warehouse.change() as draft:
        source_version = draft.version - 1
        tables = build_dashboard_tables(draft)
        run_in_parallel(
            draft.spark,
            [partial(draft.replace, name, df) for name, df in tables.items()],
        )
        draft.notes["dashboard_describes_version"] = source_version
    counts = row_counts({name: draft.read(name) for name in tables})
    return counts.withColumn("warehouse_version", lit(source_version))


def dashboard_extracts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the dashboard's summary tables, building the warehouse first if any model table is missing."""
    warehouse = Warehouse(spark, warehouse_dir)
    if not set(model.TABLES) <= set(warehouse.snapshot()):
        warehouse_build(spark, source_dir, warehouse.root)
    return publish_dashboard(warehouse)
