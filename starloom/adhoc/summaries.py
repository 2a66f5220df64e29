"""Aggregations on a single extract: counts, sums and means."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from starloom.functions.money import mean_money, sum_money
from starloom.operators.profiling import row_counts
from starloom.sources.extracts import Sources
from starloom.sources.schemas import EXTRACTS


def extract_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the row count of every extract and feed."""
    sources = Sources.parquet(spark, source_dir)
    return row_counts({table: sources[table] for table in EXTRACTS})


def deliveries_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count orders per status, along with how many have a delivery timestamp."""
    orders = Sources.parquet(spark, source_dir).distinct(
        "shop_orders", "order_status", "order_delivered_customer_date"
    )
    return orders.groupBy("order_status").agg(
        count("*").alias("order_count"),
        count("order_delivered_customer_date").alias("arrived_count"),
    )


def buyers_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the exact distinct count of buyers with an account in each state."""
    accounts = Sources.parquet(spark, source_dir)["shop_customers"]
    return accounts.groupBy("customer_state").agg(
        count_distinct("customer_unique_id").alias("buyer_count")
    )


def paid_by_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the exact payment total for each order."""
    payments = Sources.parquet(spark, source_dir).distinct(
        "order_payments", "payment_value"
    )
    return payments.groupBy("order_id").agg(
        sum_money("payment_value").alias("paid_total")
    )


def due_by_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the item count and the exact price and freight totals for each order."""
    items = Sources.parquet(spark, source_dir).distinct(
        "order_items", "price", "freight_value"
    )
    return items.groupBy("order_id").agg(
        count("*").alias("item_count"),
        sum_money("price").alias("price_total"),
        sum_money("freight_value").alias("freight_total"),
    )


def mean_prices_by_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the mean price and freight for each seller, ignoring null amounts."""
    items = Sources.parquet(spark, source_dir).distinct(
        "order_items", "seller_id", "price", "freight_value"
    )
    return items.groupBy("seller_id").agg(
        mean_money("price").alias("avg_price"),
        mean_money("freight_value").alias("avg_freight_value"),
    )
