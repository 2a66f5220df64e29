"""Shared report definitions of delivered orders and their values, items and buyers.

Rows are deduplicated, and payments are summed per order before any join. Skewed account, order, product
and seller keys are distributed across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import zeroifnull

from starloom.functions.money import sum_cents
from starloom.plans.staging import build_product_staging
from starloom.sources.extracts import Sources

PURCHASE_TIME_COL = "order_purchase_timestamp"
DELIVERY_DATE_COL = "order_delivered_customer_date"
ESTIMATED_DELIVERY_COL = "order_estimated_delivery_date"


def get_delivered_orders(sources: Sources, *columns: str) -> DataFrame:
    """Return one row per delivered order, with ``order_id`` and ``columns``."""
    return (
        sources["shop_orders"]
        .filter("order_status = 'delivered'")
        .select("order_id", *columns)
        .distinct()
    )


def get_dated_delivered_orders(sources: Sources, *columns: str) -> DataFrame:
    """Return delivered orders with their purchase timestamp, excluding those where it is null."""
    return get_delivered_orders(sources, PURCHASE_TIME_COL, *columns).filter(
        f"{PURCHASE_TIME_COL} is not null"
    )


def with_order_cents(orders: DataFrame, sources: Sources) -> DataFrame:
    """Add ``order_cents``, the sum of each order's payments, or 0 if it has none."""
    payments = sources.distinct("order_payments", "payment_value")
    order_totals = payments.groupBy("order_id").agg(
        sum_cents("payment_value").alias("order_cents")
    )
    return orders.join(order_totals, "order_id", "left").withColumn(
        "order_cents", zeroifnull("order_cents")
    )


def with_account(
    orders: DataFrame, sources: Sources, *columns: str, how: str = "inner"
) -> DataFrame:
    """Add the given customer account columns to each order, joining on ``customer_id``."""
    return sources.join(
        orders,
        sources.distinct("shop_customers", *columns),
        "customer_id",
        how,
        origin="shop_orders",
    )


def with_buyer(orders: DataFrame, sources: Sources) -> DataFrame:
    """Add ``customer_unique_id``, dropping orders that have none."""
    return with_account(orders, sources, "customer_unique_id").filter(
        "customer_unique_id is not null"
    )


def with_seller(
    items: DataFrame, sources: Sources, *columns: str, how: str = "inner"
) -> DataFrame:
    """Add the given seller columns to each item, joining on ``seller_id``."""
    return sources.join(
        items,
        sources.distinct("sellers", *columns),
        "seller_id",
        how,
        origin="order_items",
    )


def get_product_categories(sources: Sources) -> DataFrame:
    """Return ``product_id`` and ``category`` for products whose category has an English name."""
    return build_product_staging(sources).selectExpr(
        "product_id", "product_category_name_english as category"
    )


def with_category(items: DataFrame, sources: Sources, how: str = "inner") -> DataFrame:
    """Add ``category``, the English category name of each item's product."""
    return sources.join(
        items, get_product_categories(sources), "product_id", how, origin="order_items"
    )


def items_of(orders: DataFrame, sources: Sources, *columns: str) -> DataFrame:
    """Return the deduplicated items of ``orders``, with the given item columns and all order columns."""
    return sources.join(
        sources.distinct("order_items", *columns),
        orders,
        "order_id",
        origin="order_items",
    )
