"""Audits of rows dropped by the staging joins and of inconsistent order data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    struct,
    when,
)

from starloom.functions.dates import elapsed_seconds
from starloom.functions.money import sum_cents, sum_money
from starloom.operators.joins import balanced_join, count_join_matches
from starloom.operators.tables import union_all
from starloom.plans.staging import join_items_with_sellers
from starloom.sources.extracts import Sources
from starloom.sources.schemas import (
    CUSTOMER_LOCATION_FIELDS,
    PAYMENT_FIELDS,
    SELLER_LOCATION_FIELDS,
)

# Order status findings, mapped to the SQL condition that triggers each.
STATUS_FINDINGS = {
    "no_purchase_time": "order_purchase_timestamp is null",
    "delivered_without_time": "order_status = 'delivered' and order_delivered_customer_date is null",
    "time_without_delivered": "order_delivered_customer_date is not null and not order_status <=> 'delivered'",
}
# Out-of-order timestamp findings, mapped to the expected (earlier, later) columns.
SEQUENCE_FINDINGS = {
    "approved_before_purchase": ("order_purchase_timestamp", "order_approved_at"),
    "carrier_before_approval": ("order_approved_at", "order_delivered_carrier_date"),
    "delivered_before_carrier": (
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
    ),
}


def _count_by(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.groupBy(*columns).agg(count("*").alias("row_count"))


def _propagate_join_counts(
    left_counts: DataFrame, right: DataFrame, key: str
) -> DataFrame:
    """Return the row counts that an inner join to ``right`` would produce."""
    joined = balanced_join(
        left_counts, right.groupBy(key).agg(count("*").alias("partners")), key
    )
    return joined.withColumn("row_count", expr("row_count * partners")).drop("partners")


def join_indicator(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the matched, left-only and right-only rows of each of the six staging joins.

    The steps join orders with items, then customers, sellers and payments; products with their
    translation; and leads with deals. Matches are propagated between steps as per-key counts, not as rows.
    """
    sources = Sources.parquet(spark, source_dir)
    items = sources["order_items"].select("order_id", "seller_id")
    customers = sources["shop_customers"]
    order_counts = _count_by(sources["shop_orders"], "order_id", "customer_id")
    order_customer_counts = _propagate_join_counts(
        order_counts, customers, "customer_id"
    )
    steps = [
        (order_counts, items, "order_id"),
        (
            _propagate_join_counts(order_counts, items, "order_id"),
            customers,
            "customer_id",
        ),
        (
            sources.join(
                items, order_customer_counts, "order_id", origin="order_items"
            ),
            sources["sellers"],
            "seller_id",
        ),
        (
            _propagate_join_counts(
                order_customer_counts, join_items_with_sellers(sources), "order_id"
            ),
            sources["order_payments"],
            "order_id",
        ),
        (sources["products"], sources["category_translation"], "product_category_name"),
        (sources["marketing_leads"], sources["closed_deals"], "mql_id"),
    ]
    return union_all(
        count_join_matches(*join).selectExpr(f"{step} as step", "*")
        for step, join in enumerate(steps, 1)
    )


def _all_not_null_sql(columns: dict) -> str:
    return " and ".join(f"{column} is not null" for column in columns)


def classify_item_outcomes(sources: Sources) -> DataFrame:
    """Label each distinct item with the first reason it is excluded from the order fact, or ``loaded``."""
    customers = sources["shop_customers"].selectExpr(
        "customer_id",
        f"{_all_not_null_sql(CUSTOMER_LOCATION_FIELDS)} as customer_located",
    )
    sellers = sources["sellers"].selectExpr(
        "seller_id", f"{_all_not_null_sql(SELLER_LOCATION_FIELDS)} as seller_located"
    )
    payments = (
        sources["order_payments"]
        .groupBy("order_id")
        .agg(expr(f"any({_all_not_null_sql(PAYMENT_FIELDS)}) as paid"))
    )
    translations = sources["category_translation"].selectExpr(
        "product_category_name", "true as translated"
    )
    products = balanced_join(
        sources["products"], translations, "product_category_name", "left"
    )
    products = products.selectExpr("product_id", "true as listed", "translated")
    orders = sources.distinct("shop_orders", "customer_id")
    orders = sources.join(
        orders, customers.distinct(), "customer_id", "left", origin="shop_orders"
    )
    orders = orders.join(payments, "order_id", "left")

    items = sources.distinct("order_items", "product_id", "seller_id", "price")
    items = sources.join(items, sellers, "seller_id", "left", origin="order_items")
    items = sources.join(items, products, "product_id", "left", origin="order_items")
    items = sources.join(
        items,
        orders.selectExpr("*", "true as ordered"),
        "order_id",
        "left",
        origin="order_items",
    )
    outcome_sql = """case
        when ordered is null then 'no_order'
        when customer_located is null then 'no_customer'
        when seller_located is null then 'no_seller'
        when paid is null then 'no_payment'
        when listed is null then 'no_product'
        when translated is null then 'no_translation'
        when not (customer_located and seller_located) then 'null_location'
        when not paid then 'null_payment'
        else 'loaded'
    end as outcome"""
    return items.selectExpr("order_id", "order_item_id", "price", outcome_sql)


def staging_loss_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize item counts, order counts and total price by outcome: loaded, or the reason for exclusion."""
    return (
        classify_item_outcomes(Sources.parquet(spark, source_dir))
        .groupBy("outcome")
        .agg(
            count("*").alias("item_count"),
            count_distinct("order_id").alias("order_count"),
            sum_money("price").alias("price_total"),
        )
    )


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find orders whose payments do not match their item prices plus freight to the cent."""
    sources = Sources.parquet(spark, source_dir)
    items_and_payments = sources.distinct(
        "order_items", "price", "freight_value"
    ).unionByName(
        sources.distinct("order_payments", "payment_value"), allowMissingColumns=True
    )
    order_totals = items_and_payments.groupBy("order_id").agg(
        (sum_cents("price") + sum_cents("freight_value")).alias("due_cents"),
        sum_cents("payment_value").alias("paid_cents"),
        count("order_item_id").alias("items"),
        count("payment_sequential").alias("payments"),
    )
    finding_sql = """case
        when items = 0 then 'no_items'
        when payments = 0 then 'no_payments'
        when paid_cents > due_cents then 'overpaid'
        when paid_cents < due_cents then 'underpaid'
    end as finding"""
    balances = order_totals.selectExpr(
        "order_id",
        "due_cents",
        "paid_cents",
        "paid_cents - due_cents as difference_cents",
        finding_sql,
    )
    return balances.filter("finding is not null")


def order_timeline_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find orders whose timestamps are out of sequence or inconsistent with their status."""

    def build_finding(name: str, condition: Column, gap: Column) -> Column:
        return when(
            condition,
            struct(lit(name).alias("finding"), gap.cast("long").alias("gap_seconds")),
        )

    findings = [
        build_finding(name, expr(condition), lit(None))
        for name, condition in STATUS_FINDINGS.items()
    ]
    findings += [
        build_finding(name, expr(f"{second} < {first}"), elapsed_seconds(second, first))
        for name, (first, second) in SEQUENCE_FINDINGS.items()
    ]
    orders = Sources.parquet(spark, source_dir)["shop_orders"]
    exploded = orders.select("order_id", explode(array(*findings)).alias("found"))
    return exploded.filter("found is not null").select("order_id", "found.*").distinct()
