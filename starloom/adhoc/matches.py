"""Ad hoc joins between extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from starloom.adhoc.summaries import due_by_order, paid_by_order
from starloom.operators.joins import lookup_join, tagged_join
from starloom.reports.sales import items_of, with_account, with_category, with_seller
from starloom.sources.extracts import Sources
from starloom.sources.schemas import CUSTOMER_LOCATION_FIELDS, SELLER_LOCATION_FIELDS


def items_with_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join order items to orders. Duplicate join keys fan out."""
    sources = Sources.parquet(spark, source_dir)
    return sources.join(
        sources["order_items"], sources["shop_orders"], "order_id", origin="order_items"
    )


def accounts_near_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return accounts that match sellers on zip prefix, city and state, with the seller count. Nulls never match."""
    sources = Sources.parquet(spark, source_dir)
    seller_counts = (
        sources["sellers"]
        .groupBy(*SELLER_LOCATION_FIELDS)
        .count()
        .toDF(*CUSTOMER_LOCATION_FIELDS, "seller_count")
    )
    accounts = sources.distinct("shop_customers", *CUSTOMER_LOCATION_FIELDS)
    return lookup_join(
        accounts,
        seller_counts,
        [*CUSTOMER_LOCATION_FIELDS],
        like=sources["shop_customers"],
    )


def leads_with_wins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Left join leads to closed deals, returning one row per lead with its seller ID, won date and match tag."""
    sources = Sources.parquet(spark, source_dir)
    deals = sources.distinct("closed_deals", "seller_id", "won_date")
    return tagged_join(sources["marketing_leads"], deals, "mql_id", "left")


def units_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count units sold for every catalog product, with a match tag showing whether it has any sales."""
    sources = Sources.parquet(spark, source_dir)
    units_sold = (
        sources.distinct("order_items", "product_id")
        .groupBy("product_id")
        .agg(count("*").alias("units"))
    )
    catalog = sources["products"].select("product_id", "product_category_name")
    return tagged_join(units_sold, catalog, "product_id", "right").fillna({"units": 0})


def described_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrich order items with order status, seller state, customer state and category, dropping unmatched items."""
    sources = Sources.parquet(spark, source_dir)
    orders = with_account(
        sources.distinct("shop_orders", "customer_id", "order_status"),
        sources,
        "customer_state",
    )
    items = items_of(orders, sources, "seller_id", "product_id", "price")
    return with_category(with_seller(items, sources, "seller_state"), sources).select(
        "order_id",
        "order_item_id",
        "order_status",
        "seller_state",
        "customer_state",
        "category",
        "price",
    )


def due_and_paid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join item totals to payment totals, keeping only orders that have both."""
    return due_by_order(spark, source_dir).join(
        paid_by_order(spark, source_dir), "order_id"
    )
