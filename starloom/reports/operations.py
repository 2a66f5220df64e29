"""Operational reports: seller performance, delivery times, peak hours and order backlog."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    hour,
    lead,
    year,
)

from starloom.functions.dates import (
    SECONDS_PER_DAY,
    truncate_to_day,
    day_of_week,
    elapsed_seconds,
)
from starloom.functions.money import sum_cents
from starloom.operators.joins import balanced_join
from starloom.operators.ordering import (
    group_sum,
    window_over_groups,
    sum_before,
    with_rank,
)
from starloom.reports.sales import (
    DELIVERY_DATE_COL,
    ESTIMATED_DELIVERY_COL,
    PURCHASE_TIME_COL,
    get_dated_delivered_orders,
    get_delivered_orders,
    items_of,
    with_account,
    with_seller,
)
from starloom.sources.extracts import Sources
from starloom.sources.scratch import checkpoint

WEEKDAYS = ("sun", "mon", "tue", "wed", "thu", "fri", "sat")


def seller_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each seller's delivered sales, buyers and late shipment rate, ranked by revenue within its state."""
    sources = Sources.parquet(spark, source_dir)
    orders = get_delivered_orders(
        sources, "customer_id", "order_delivered_carrier_date"
    )
    orders = with_account(orders, sources, "customer_unique_id", how="left")
    is_late = expr("order_delivered_carrier_date > shipping_limit_date")
    sales = (
        items_of(orders, sources, "seller_id", "shipping_limit_date", "price")
        .groupBy("seller_id", "order_id", "customer_unique_id")
        .agg(
            count("*").alias("items"),
            sum_cents("price").alias("cents"),
            count(is_late).alias("timed"),
            count_if(is_late).alias("late"),
        )
        .groupBy("seller_id")
        .agg(
            F.sum("items").alias("item_count"),
            count("*").alias("order_count"),
            count_distinct("customer_unique_id").alias("buyer_count"),
            F.sum("cents").alias("cents"),
            expr("try_divide(sum(late), sum(timed)) as late_share"),
        )
    )
    count_cols = ["item_count", "order_count", "buyer_count"]
    sellers = sources["sellers"].select("seller_id", "seller_state")
    seller_metrics = checkpoint(
        sellers.join(sales, "seller_id", "left").fillna(0, [*count_cols, "cents"])
    )
    return with_rank(
        seller_metrics, ["seller_state"], "cents", "state_rank"
    ).selectExpr(
        *sellers.columns,
        *count_cols,
        "cents / 100 as item_revenue",
        "late_share",
        "state_rank",
    )


def delivery_by_route(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report delivery times, with exact quantiles, and late deliveries by seller state and customer state."""
    sources = Sources.parquet(spark, source_dir)
    route_cols = ["seller_state", "customer_state"]
    orders = get_dated_delivered_orders(
        sources, "customer_id", DELIVERY_DATE_COL, ESTIMATED_DELIVERY_COL
    ).filter(f"{DELIVERY_DATE_COL} is not null")
    items = sources["order_items"].select("order_id", "seller_id")
    origins = with_seller(items, sources, "seller_state").drop("seller_id")
    duration_counts = (
        balanced_join(
            origins.distinct(),
            with_account(orders, sources, "customer_state"),
            "order_id",
        )
        .groupBy(
            *route_cols,
            elapsed_seconds(PURCHASE_TIME_COL, DELIVERY_DATE_COL).alias("seconds"),
        )
        .agg(
            count("*").alias("orders"),
            count_if(
                truncate_to_day(DELIVERY_DATE_COL)
                > truncate_to_day(ESTIMATED_DELIVERY_COL)
            ).alias("late"),
        )
    )
    cumulative_counts = window_over_groups(
        duration_counts,
        route_cols,
        ["seconds"],
        faster=sum_before(col("orders")),
        total=group_sum(col("orders")),
    )
    return cumulative_counts.groupBy(*route_cols).agg(
        F.sum("orders").alias("order_count"),
        expr(
            f"double(sum(seconds * orders)) / sum(orders) / {SECONDS_PER_DAY} as avg_days"
        ),
        expr(
            f"double(max(seconds) filter (where 2 * faster < total)) / {SECONDS_PER_DAY} as median_days"
        ),
        expr(
            f"double(max(seconds) filter (where 10 * faster < 9 * total)) / {SECONDS_PER_DAY} as p90_days"
        ),
        F.sum("late").alias("late_count"),
    )


def orders_by_weekday_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cross-tabulate orders by hour of day and day of week, including all 24 hours for each year."""
    orders = (
        Sources.parquet(spark, source_dir)
        .distinct("shop_orders", PURCHASE_TIME_COL)
        .filter(f"{PURCHASE_TIME_COL} is not null")
    )
    hourly_counts = orders.groupBy(
        year(PURCHASE_TIME_COL).alias("purchase_year"),
        hour(PURCHASE_TIME_COL).alias("hour"),
        day_of_week(PURCHASE_TIME_COL).alias("dow"),
    ).agg(count("*").alias("orders"))
    weekday_aggs = [
        expr(f"sum(if(hour = purchase_hour and dow = {dow}, orders, 0))").alias(day)
        for dow, day in enumerate(WEEKDAYS)
    ]
    return (
        hourly_counts.selectExpr("*", "explode(sequence(0, 23)) as purchase_hour")
        .groupBy("purchase_year", "purchase_hour")
        .agg(*weekday_aggs)
    )


def order_backlog_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a daily snapshot of undelivered and overdue order counts.

    Each order contributes a delta of +1 on the day it opens or becomes overdue, and -1 on delivery.
    The snapshot is the running sum of these deltas, aggregated to one row per calendar day.
    """
    orders = (
        Sources.parquet(spark, source_dir)["shop_orders"]
        .filter(f"{PURCHASE_TIME_COL} is not null and not order_status <=> 'canceled'")
        .filter(f"{DELIVERY_DATE_COL} is not null or not order_status <=> 'delivered'")
        .select(
            "order_id",
            truncate_to_day(PURCHASE_TIME_COL).alias("bought"),
            truncate_to_day(DELIVERY_DATE_COL).alias("arrived"),
            truncate_to_day(ESTIMATED_DELIVERY_COL).alias("due"),
        )
        .distinct()
        .selectExpr("*", "if(due is null, null, greatest(bought, due + 1)) as overdue")
    )
    deltas = orders.selectExpr("""stack(4,
        bought, 1, 1, 0,
        if(arrived is null, null, greatest(arrived, bought)), 0, -1, 0,
        overdue, 0, 0, 1,
        if(arrived is null or overdue is null, null, greatest(arrived, overdue)), 0, 0, -1
    ) as (day, new, opened, fell_overdue)""")
    daily_deltas = (
        deltas.filter("day is not null")
        .groupBy("day")
        .agg(*(F.sum(column).alias(column) for column in deltas.columns[1:]))
    )
    running_totals = daily_deltas.select(
        "day",
        "new",
        F.sum("opened").over(Window.orderBy("day")).alias("open_orders"),
        F.sum("fell_overdue").over(Window.orderBy("day")).alias("overdue_orders"),
        lead("day").over(Window.orderBy("day")).alias("next_day"),
        expr("max(if(new > 0, day, null)) over () as last_day"),
    )
    return (
        running_totals.filter("day <= last_day")
        .selectExpr(
            "*",
            "explode(sequence(0, datediff(least(next_day - 1, last_day), day))) as quiet_days",
        )
        .selectExpr(
            "day + quiet_days as snapshot_date",
            "if(quiet_days = 0, new, 0) as new_orders",
            "open_orders",
            "overdue_orders",
        )
    )
