"""Filters and projections on a single extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc

from starloom.functions.dates import END_OF_TIME
from starloom.operators.tables import drop_columns_strict
from starloom.sources.extracts import Sources
from starloom.sources.schemas import CUSTOMER_LOCATION_FIELDS, SPARSE_DEAL_COLUMNS


def account_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every account with its buyer ID, city and state, using short column aliases."""
    accounts = Sources.parquet(spark, source_dir)["shop_customers"]
    return accounts.selectExpr(
        "customer_id as account",
        "customer_unique_id as buyer",
        "customer_city as city",
        "customer_state as state",
    )


def payments_on_terms(
    spark: SparkSession,
    source_dir: str,
    payment_type: str = "credit_card",
    installments: int = 1,
) -> DataFrame:
    """Filter payments by payment type and number of installments."""
    payments = Sources.parquet(spark, source_dir)["order_payments"]
    return payments.filter(
        (col("payment_type") == payment_type)
        & (col("payment_installments") == installments)
    )


def items_missing_an_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order items with a null product ID or seller ID."""
    return Sources.parquet(spark, source_dir)["order_items"].filter(
        "product_id is null or seller_id is null"
    )


def dated_product_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return product change feed rows whose change date is neither null nor the ``END_OF_TIME`` sentinel."""
    return Sources.parquet(spark, source_dir)["product_changes"].filter(
        col("change_date") != END_OF_TIME
    )


def deals_without_sparse_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop the four sparse columns from closed deals, failing if any of them is missing."""
    return drop_columns_strict(
        Sources.checked(spark, source_dir, ("closed_deals",))["closed_deals"],
        SPARSE_DEAL_COLUMNS,
    )


def customer_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the distinct locations of all accounts, including those without orders. Nulls compare as equal."""
    return (
        Sources.parquet(spark, source_dir)["shop_customers"]
        .select(*CUSTOMER_LOCATION_FIELDS)
        .distinct()
    )


def amounts_paid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the distinct payment amounts for each order."""
    return (
        Sources.parquet(spark, source_dir)["order_payments"]
        .select("order_id", "payment_value")
        .distinct()
    )


def first_orders(spark: SparkSession, source_dir: str, count: int = 5) -> DataFrame:
    """Return the earliest orders by purchase time, as a deterministic preview."""
    orders = Sources.parquet(spark, source_dir)["shop_orders"]
    return orders.orderBy(asc_nulls_last("order_purchase_timestamp"), "order_id").limit(
        count
    )


def dearest_items(spark: SparkSession, source_dir: str, count: int = 5) -> DataFrame:
    """Return the highest-priced order items. Useful for spotting misplaced decimal points."""
    items = Sources.parquet(spark, source_dir)["order_items"].filter(
        "price is not null"
    )
    return items.orderBy(desc("price"), "order_id", "order_item_id").limit(count)
