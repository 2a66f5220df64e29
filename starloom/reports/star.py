"""Star schema reports on the order fact and its dimensions: customer order value and top cities by revenue."""

from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc

from starloom.functions.money import sum_cents
from starloom.operators.joins import semi_join, lookup_join
from starloom.plans import model
from starloom.plans.dimensions import load_dimensions
from starloom.plans.facts import with_surrogate_key
from starloom.plans.staging import get_translated_product_ids
from starloom.reports.sales import DELIVERY_DATE_COL
from starloom.sources.extracts import Sources
from starloom.sources.schemas import PAYMENT_FIELDS, SELLER_LOCATION_FIELDS
from starloom.sources.warehouse import Snapshot, Warehouse

# Deduplication grain within an order: one row per distinct amount paid, or one row per payment.
Grain = Literal["amount", "payment"]
_GRAIN_COLUMNS = {
    "amount": ["payment_value"],
    "payment": ["payment_value", "payment_sequential"],
}


class OrderStar(NamedTuple):
    """The order fact table and the warehouse snapshot that holds its dimensions."""

    fact: DataFrame
    dimensions: Snapshot

    @classmethod
    def published(cls, warehouse: Warehouse) -> "OrderStar":
        snapshot = warehouse.snapshot()
        return cls(snapshot.read(model.FACT_ORDER.name), snapshot)

    @classmethod
    def from_sources(
        cls, spark: SparkSession, sources: Sources, *extra: model.Dimension
    ) -> "OrderStar":
        """Build a star schema for one payment query, loading the required dimensions into scratch storage.

        The fact is a view, so predicate pushdown and column pruning apply to the extracts. It is at payment grain:
        items only determine whether an order is included, and never fan out the payment rows.
        """
        with Warehouse(spark).change() as draft:
            load_dimensions(
                draft, [model.DIM_TIME, model.DIM_CUSTOMER_LOCATION, *extra], sources
            )
        sellers = (
            sources["sellers"]
            .dropna(subset=[*SELLER_LOCATION_FIELDS])
            .select("seller_id")
        )
        source_items = sources["order_items"].select(
            "order_id", "product_id", "seller_id"
        )
        valid_items = lookup_join(source_items, sellers, "seller_id", "left_semi")
        valid_items = lookup_join(
            valid_items,
            get_translated_product_ids(sources),
            "product_id",
            "left_semi",
            like=source_items,
        )
        accounts = with_surrogate_key(
            sources["shop_customers"], draft, model.DIM_CUSTOMER_LOCATION
        )
        orders_with_time_key = with_surrogate_key(
            sources["shop_orders"], draft, model.DIM_TIME
        )
        orders = sources.join(
            orders_with_time_key, accounts, "customer_id", origin="shop_orders"
        )
        payments = sources["order_payments"].dropna(subset=[*PAYMENT_FIELDS])
        valid_orders = semi_join(orders, valid_items, "order_id")
        return cls(
            sources.join(payments, valid_orders, "order_id", origin="order_payments"),
            draft,
        )

    def delivered_payments(self, dimension: model.Dimension, grain: Grain) -> DataFrame:
        """Aggregate delivered ``orders``, their ``payments`` and the ``cents`` paid per dimension member.

        The stored fact repeats a payment for every item in its order, so it is deduplicated to ``grain`` first.
        Orders without a delivery timestamp are excluded regardless of status.
        """
        order_key_cols = ["order_id", "time_id", dimension.key]
        payments = (
            self.fact.filter("order_status = 'delivered'")
            .select(*order_key_cols, *_GRAIN_COLUMNS[grain])
            .distinct()
        )
        order_totals = payments.groupBy(*order_key_cols).agg(
            F.count("*").alias("payments"), sum_cents("payment_value").alias("cents")
        )
        delivered_time_dim = self.dimensions.read(model.DIM_TIME.name).filter(
            f"{DELIVERY_DATE_COL} is not null"
        )
        member_totals = (
            semi_join(order_totals, delivered_time_dim, "time_id", unique=True)
            .groupBy(dimension.key)
            .agg(
                F.count("*").alias("orders"),
                F.sum("payments").alias("payments"),
                F.sum("cents").alias("cents"),
            )
        )
        return member_totals.join(self.dimensions.read(dimension.name), dimension.key)

    def order_value_by_buyer(self, grain: Grain = "amount") -> DataFrame:
        """Return the count and average value of payments for delivered orders per buyer and city, sorted by buyer."""
        return (
            self.delivered_payments(model.DIM_CUSTOMER, grain)
            .groupBy("customer_unique_id", "customer_city", "customer_state")
            .agg(F.sum("payments").alias("payments"), F.sum("cents").alias("cents"))
            .selectExpr(
                "customer_unique_id",
                "payments as total_orders_by_customers",
                "cents / (100 * payments) as total_payment_by_customers",
                "customer_city",
                "customer_state",
            )
            .orderBy(
                asc_nulls_last("customer_unique_id"), "customer_city", "customer_state"
            )
        )

    def top_cities(self, count: int = 5, grain: Grain = "amount") -> DataFrame:
        """Return the top ``count`` cities by delivered revenue, breaking ties by city, then state, ascending."""
        return (
            self.delivered_payments(model.DIM_CUSTOMER_LOCATION, grain)
            .groupBy("customer_city", "customer_state")
            .agg(F.sum("orders").alias("total_orders"), F.sum("cents").alias("cents"))
            .orderBy(desc("cents"), "customer_city", "customer_state")
            .limit(count)
            .selectExpr(
                "customer_city",
                "customer_state",
                "total_orders",
                "cents / 100 as total_customers_payment",
            )
        )


def customer_order_value(
    spark: SparkSession, source_dir: str, grain: Grain = "amount"
) -> DataFrame:
    """Report the count and average value of payments for delivered orders per buyer and city.

    Despite their names, ``total_orders_by_customers`` counts payments and ``total_payment_by_customers``
    is their mean. Payments of the same amount within an order are deduplicated unless ``grain`` is ``payment``.
    """
    star = OrderStar.from_sources(
        spark, Sources.parquet(spark, source_dir), model.DIM_CUSTOMER
    )
    return star.order_value_by_buyer(grain)


def top_cities_by_revenue(
    spark: SparkSession, source_dir: str, count: int = 5, grain: Grain = "amount"
) -> DataFrame:
    """Report the top ``count`` cities by revenue from delivered orders.

    Payments of the same amount within an order are deduplicated unless ``grain`` is ``payment``.
    """
    return OrderStar.from_sources(spark, Sources.parquet(spark, source_dir)).top_cities(
        count, grain
    )


def published_order_value(
    spark: SparkSession, warehouse_dir: str, grain: Grain = "amount"
) -> DataFrame:
    """Compute the ``customer_order_value`` report from a published warehouse."""
    return OrderStar.published(Warehouse(spark, warehouse_dir)).order_value_by_buyer(
        grain
    )


def published_top_cities(
    spark: SparkSession, warehouse_dir: str, count: int = 5, grain: Grain = "amount"
) -> DataFrame:
    """Compute the ``top_cities_by_revenue`` report from a published warehouse."""
    return OrderStar.published(Warehouse(spark, warehouse_dir)).top_cities(count, grain)
