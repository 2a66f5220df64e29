"""Approximate reports built on mergeable sketches, whose size does not grow with the data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from starloom.functions.dates import truncate_to_month
from starloom.reports.sales import PURCHASE_TIME_COL, with_account, with_category
from starloom.sources.extracts import Sources

# 2^13 HyperLogLog registers give a standard error of about 1.2%.
DISTINCT_SKETCH_BITS = 13

PERCENTILES = (25, 50, 75, 90, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# A frequent-items sketch of this size overcounts by less than 0.05% of the rows.
TRACKED_KEYS = 6000
# Low enough that no key with 0.5% of the rows is missed, high enough that none under 0.25% is reported.
HOT_SHARE = 0.004
# Number of tasks that merge the per-partition sketches before the final merge.
SKETCH_MERGERS = 256


def approx_distinct_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct buyers by month and state; subtotals merge the sketches instead of re-aggregating orders."""
    sources = Sources.parquet(spark, source_dir)
    orders = sources["shop_orders"].select("customer_id", PURCHASE_TIME_COL)
    orders = with_account(orders, sources, "customer_unique_id", "customer_state")
    # Hash the IDs first: the sketch ignores empty strings, which are valid buyer IDs.
    sketch = hll_sketch_agg(xxhash64("customer_unique_id"), DISTINCT_SKETCH_BITS)
    group_cols = ["purchase_month", "customer_state"]
    return (
        orders.dropna(subset=[PURCHASE_TIME_COL, "customer_unique_id"])
        .withColumn("purchase_month", truncate_to_month(PURCHASE_TIME_COL))
        .groupBy(*group_cols)
        .agg(sketch.alias("buyers"))
        .cube(*group_cols)
        .agg(
            expr(
                "elt(int(grouping_id()) + 1, 'month_state', 'month', 'state', 'total') as rollup_level"
            ),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("buyer_estimate"),
        )
        .select("rollup_level", *group_cols, "buyer_estimate")
    )


def approx_price_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate item price percentiles per category to show typical prices and outliers."""
    sources = Sources.parquet(spark, source_dir)
    fractions = [percentile / 100 for percentile in PERCENTILES]
    return (
        with_category(
            sources["order_items"]
            .select("product_id", "price")
            .filter("price is not null"),
            sources,
            "left",
        )
        .groupBy("category")
        .agg(
            count("*").alias("item_count"),
            percentile_approx("price", fractions, QUANTILE_ACCURACY).alias("prices"),
        )
        .selectExpr("*", f"posexplode(array{PERCENTILES}) as (position, percentile)")
        .selectExpr(
            "category", "percentile", "item_count", "prices[position] as price_estimate"
        )
    )


def approx_hot_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find hot seller and product keys in the order items, in a single scan that shuffles only sketches."""
    items = Sources.parquet(spark, source_dir)["order_items"]
    keys = items.selectExpr(
        f"spark_partition_id() % {SKETCH_MERGERS} as merger",
        "stack(2, 'seller_id', seller_id, 'product_id', product_id) as (column_name, key_value)",
    )
    max_hot_keys = int(2 / HOT_SHARE)
    return (
        keys.filter("key_value is not null")
        .groupBy("column_name", "merger")
        .agg(
            count("*").alias("keys"),
            expr(f"approx_top_k_accumulate(key_value, {TRACKED_KEYS}) as sketch"),
        )
        .groupBy("column_name")
        .agg(
            F.sum("keys").alias("total_count"),
            expr(f"approx_top_k_combine(sketch, {TRACKED_KEYS}) as sketch"),
        )
        .selectExpr(
            "*",
            f"inline(approx_top_k_estimate(sketch, {max_hot_keys})) as (key_value, count_estimate)",
        )
        .filter(f"count_estimate >= {HOT_SHARE} * total_count")
        .select("column_name", "key_value", "count_estimate", "total_count")
    )
