"""Product reports: category sales, top products and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count_distinct,
    desc,
    expr,
    quarter,
    sort_array,
    year,
)

from starloom.functions.money import sum_cents, sum_money
from starloom.operators.cooccurrence import build_cooccurrence_graph
from starloom.operators.graph import with_connected_component
from starloom.operators.joins import balanced_join, lookup_join
from starloom.operators.tables import top_n_per_group
from starloom.reports.sales import (
    PURCHASE_TIME_COL,
    get_dated_delivered_orders,
    get_delivered_orders,
    items_of,
    get_product_categories,
    with_category,
)
from starloom.sources.extracts import Sources
from starloom.sources.scratch import materialize


def category_sales_by_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each category's delivered sales, freight and share of revenue per quarter."""
    sources = Sources.parquet(spark, source_dir)
    items = with_category(
        sources.distinct("order_items", "product_id", "price", "freight_value"),
        sources,
        "left",
    )
    quarter_cols = [
        year(PURCHASE_TIME_COL).alias("purchase_year"),
        quarter(PURCHASE_TIME_COL).alias("purchase_quarter"),
    ]
    sales = (
        sources.join(
            items, get_dated_delivered_orders(sources), "order_id", origin="order_items"
        )
        .groupBy(*quarter_cols, "category")
        .agg(
            F.count("*").alias("item_count"),
            count_distinct("order_id").alias("order_count"),
            sum_cents("price").alias("cents"),
            sum_money("freight_value").alias("freight_total"),
        )
    )
    return sales.selectExpr(
        "purchase_year",
        "purchase_quarter",
        "category",
        "item_count",
        "order_count",
        "cents / 100 as item_revenue",
        "freight_total",
        "try_divide(cents, sum(cents) over (partition by purchase_year, purchase_quarter)) as revenue_share",
    )


def top_products_per_category(
    spark: SparkSession, source_dir: str, count: int = 5
) -> DataFrame:
    """Report the top ``count`` products in each category by delivered revenue."""
    sources = Sources.parquet(spark, source_dir)
    sales = (
        items_of(get_delivered_orders(sources), sources, "product_id", "price")
        .groupBy("product_id")
        .agg(F.count("*").alias("item_count"), sum_cents("price").alias("cents"))
    )
    sort_cols = [desc("cents"), "product_id"]
    sales = balanced_join(sales, get_product_categories(sources), "product_id")
    top_products = top_n_per_group(sales, ["category"], sort_cols, count, "sales_rank")
    return top_products.selectExpr(
        "category",
        "sales_rank",
        "product_id",
        "item_count",
        "cents / 100 as item_revenue",
    )


def category_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report co-occurrence counts and lift for pairs of categories bought together.

    Basket size is bounded by the number of English category names in the translation table, regardless of
    the order's item count. Identical baskets are aggregated before category pairs are generated.
    """
    sources = Sources.parquet(spark, source_dir)
    baskets = (
        with_category(sources["order_items"].select("order_id", "product_id"), sources)
        .groupBy("order_id")
        .agg(sort_array(collect_set("category")).alias("basket"))
        .groupBy("basket")
        .agg(F.count("*").alias("orders"))
    )
    # Self-pairs give per-category order counts; those at position 0 count each order once for the overall total.
    pair_counts = (
        baskets.selectExpr("*", "posexplode(basket) as (position, category_a)")
        .selectExpr(
            "*", "explode(slice(basket, position + 1, size(basket))) as category_b"
        )
        .groupBy("category_a", "category_b")
        .agg(
            F.sum("orders").alias("orders_both"),
            expr("sum(if(category_a = category_b, orders, 0)) as own_orders"),
            expr(
                "sum(if(category_a = category_b and position = 0, orders, 0)) as led_orders"
            ),
        )
    )
    totals = pair_counts.selectExpr(
        "category_a",
        "category_b",
        "orders_both",
        "sum(own_orders) over (partition by category_a) as orders_a",
        "sum(own_orders) over (partition by category_b) as orders_b",
        "sum(led_orders) over () as all_orders",
    )
    lift = expr("(orders_both / orders_a) * (all_orders / orders_b)")
    return (
        totals.filter("category_a != category_b")
        .withColumn("lift", lift)
        .drop("all_orders")
    )


def product_bundle_groups(
    spark: SparkSession, source_dir: str, min_orders: int = 3
) -> DataFrame:
    """Group products into connected components, linking those bought together in at least ``min_orders`` orders."""
    items = Sources.parquet(spark, source_dir)["order_items"].filter(
        "product_id is not null"
    )
    graph = build_cooccurrence_graph(items.select("order_id", "product_id"), min_orders)
    product_ids = items.select("product_id").distinct()
    components = materialize(
        with_connected_component(product_ids, "product_id", graph.spanning, "group_id")
    )
    component_sizes = materialize(
        components.groupBy("group_id").agg(F.count("*").alias("group_size"))
    )
    products = components.join(
        graph.degrees.withColumnRenamed("item", "product_id"), "product_id", "left"
    )
    return lookup_join(
        products, component_sizes, "group_id", like=components
    ).selectExpr(
        "product_id", "coalesce(link_count, 0) as link_count", "group_id", "group_size"
    )
