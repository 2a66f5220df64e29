"""Marketing reports: lead conversion, sales team performance and revenue attribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, expr, lit

from starloom.functions.dates import (
    calendar_days_between,
    calendar_months_between,
    truncate_to_month,
)
from starloom.functions.money import total, sum_cents, sum_money
from starloom.operators.joins import balanced_join
from starloom.operators.tables import top_n_per_group
from starloom.reports.sales import (
    PURCHASE_TIME_COL,
    get_dated_delivered_orders,
    get_delivered_orders,
    items_of,
)
from starloom.sources.extracts import Sources


def lead_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report lead conversion to won deals and active sellers, by origin and month of first contact."""
    sources = Sources.parquet(spark, source_dir)
    active_sellers = (
        sources["order_items"]
        .select("seller_id")
        .distinct()
        .withColumn("selling", lit(True))
    )
    deals = sources.distinct("closed_deals", "seller_id", "won_date")
    deals = sources.join(
        deals, active_sellers, "seller_id", "left", origin="closed_deals"
    )
    return (
        sources["marketing_leads"]
        .join(deals.withColumn("won", lit(True)), "mql_id", "left")
        .groupBy(
            "origin", truncate_to_month("first_contact_date").alias("contact_month")
        )
        .agg(
            count("*").alias("lead_count"),
            count("won").alias("won_count"),
            count("selling").alias("selling_count"),
            expr("count(won) / count(*) as win_rate"),
            avg(calendar_days_between("first_contact_date", "won_date")).alias(
                "avg_days_to_win"
            ),
        )
    )


def deal_team_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare pairs of sales representatives by deals won, declared revenue and their sellers' actual revenue."""
    sources = Sources.parquet(spark, source_dir)
    team_cols = ["sdr_id", "sr_id"]
    won_deals = (
        sources.distinct(
            "closed_deals", *team_cols, "seller_id", "declared_monthly_revenue"
        )
        .groupBy(*team_cols, "seller_id")
        .agg(
            count("*").alias("deals"),
            sum_cents("declared_monthly_revenue").alias("declared_cents"),
        )
    )
    sales = (
        items_of(get_delivered_orders(sources), sources, "seller_id", "price")
        .groupBy("seller_id")
        .agg(sum_cents("price").alias("sold_cents"))
    )
    return (
        balanced_join(won_deals, sales, "seller_id", "left")
        .groupBy(*team_cols)
        .agg(
            F.sum("deals").alias("deal_count"),
            expr("sum(declared_cents) / 100 as declared_total"),
            count("seller_id").alias("seller_count"),
            count("sold_cents").alias("selling_count"),
            (total("sold_cents") / 100).alias("item_revenue"),
        )
    )


def lead_origin_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute each seller's revenue since its first won deal to that deal's lead origin, by months elapsed."""
    sources = Sources.parquet(spark, source_dir)
    deals = sources["closed_deals"].dropna(subset=["seller_id", "won_date"])
    deals = balanced_join(deals, sources["marketing_leads"], "mql_id")
    first_deals = top_n_per_group(deals, ["seller_id"], ["won_date", "mql_id"]).select(
        "seller_id", "won_date", "origin"
    )
    items = sources.distinct("order_items", "seller_id", "price")
    items = sources.join(items, first_deals, "seller_id", origin="order_items")
    return (
        sources.join(
            items, get_dated_delivered_orders(sources), "order_id", origin="order_items"
        )
        .filter(f"{PURCHASE_TIME_COL} >= won_date")
        .groupBy(
            "origin",
            calendar_months_between("won_date", PURCHASE_TIME_COL).alias(
                "months_since_win"
            ),
        )
        .agg(
            count_distinct("seller_id").alias("seller_count"),
            count_distinct("order_id").alias("order_count"),
            sum_money("price").alias("item_revenue"),
        )
    )
