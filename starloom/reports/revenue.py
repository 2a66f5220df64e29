"""Revenue reports for delivered orders, by period, location and payment type."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    expr,
    try_divide,
    year,
)

from starloom.functions.dates import truncate_to_month
from starloom.functions.money import sum_cents
from starloom.operators.history import get_latest_changes
from starloom.operators.tables import update_from
from starloom.reports.sales import (
    PURCHASE_TIME_COL,
    get_dated_delivered_orders,
    get_delivered_orders,
    with_account,
    with_order_cents,
)
from starloom.sources.extracts import Sources


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report delivered revenue by purchase month, with the year-to-date total and month-over-month ratio."""
    sources = Sources.parquet(spark, source_dir)
    monthly_totals = (
        with_order_cents(get_dated_delivered_orders(sources), sources)
        .groupBy(truncate_to_month(PURCHASE_TIME_COL).alias("purchase_month"))
        .agg(count("*").alias("order_count"), F.sum("order_cents").alias("cents"))
    )
    # Both windows process only one row per calendar month.
    ytd_window = Window.partitionBy(year("purchase_month")).orderBy("purchase_month")
    prev_month_window = Window.orderBy(
        expr("year(purchase_month) * 12 + month(purchase_month)")
    ).rangeBetween(-1, -1)
    return monthly_totals.select(
        "purchase_month",
        "order_count",
        expr("cents / 100 as revenue"),
        expr("cents / (100 * order_count) as avg_order_value"),
        (F.sum("cents").over(ytd_window) / 100).alias("year_to_date_revenue"),
        try_divide("cents", F.sum("cents").over(prev_month_window)).alias(
            "ratio_to_previous"
        ),
    )


def revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate delivered revenue, orders and buyers by year, state and city, with subtotals at each level."""
    sources = Sources.parquet(spark, source_dir)
    location_cols = ["customer_state", "customer_city"]
    orders = with_order_cents(
        get_delivered_orders(sources, "customer_id", PURCHASE_TIME_COL), sources
    )
    orders = with_account(
        orders, sources, "customer_unique_id", *location_cols, how="left"
    )
    rollup_totals = (
        orders.withColumn("purchase_year", year(PURCHASE_TIME_COL))
        .rollup("purchase_year", *location_cols)
        .agg(
            expr(
                "elt(bit_count(grouping_id()) + 1, 'city', 'state', 'year', 'total') as rollup_level"
            ),
            count("*").alias("orders"),
            count_distinct("customer_unique_id").alias("buyers"),
            F.sum("order_cents").alias("cents"),
        )
    )
    # A rollup of empty input has no grand total row, so union in a row of zeros.
    zero_total = spark.sql(
        "select 'total' as rollup_level, 0L as orders, 0L as buyers, 0L as cents"
    )
    return (
        rollup_totals.unionByName(zero_total, allowMissingColumns=True)
        .groupBy("rollup_level", "purchase_year", *location_cols)
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("buyers").alias("buyer_count"),
            expr("sum(cents) / 100 as revenue"),
        )
    )


def payment_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report monthly delivered revenue, revenue share and average installments by payment type."""
    sources = Sources.parquet(spark, source_dir)
    payments = sources.distinct(
        "order_payments", "payment_type", "payment_installments", "payment_value"
    )
    totals_by_type = (
        sources.join(
            payments,
            get_dated_delivered_orders(sources),
            "order_id",
            origin="order_payments",
        )
        .groupBy(
            truncate_to_month(PURCHASE_TIME_COL).alias("purchase_month"), "payment_type"
        )
        .agg(
            count("*").alias("payment_count"),
            count_distinct("order_id").alias("order_count"),
            sum_cents("payment_value").alias("cents"),
            avg("payment_installments").alias("avg_installments"),
        )
    )
    return totals_by_type.selectExpr(
        "purchase_month",
        "payment_type",
        "payment_count",
        "order_count",
        "cents / 100 as paid_total",
        "try_divide(cents, sum(cents) over (partition by purchase_month)) as paid_share",
        "avg_installments",
    )


def city_revenue_restated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare delivered revenue per city using each account's originally loaded city versus its current city."""
    sources = Sources.parquet(spark, source_dir)
    account_totals = (
        with_order_cents(get_delivered_orders(sources, "customer_id"), sources)
        .groupBy("customer_id")
        .agg(count("*").alias("orders"), F.sum("order_cents").alias("cents"))
    )
    accounts = account_totals.join(
        sources.distinct("shop_customers", "customer_city"), "customer_id"
    )
    latest_moves = get_latest_changes(sources["customer_moves"], "customer_id").select(
        "customer_id", "customer_city"
    )
    updated_accounts = update_from(
        accounts.withColumn("loaded_city", col("customer_city")),
        latest_moves,
        "customer_id",
    )
    unpivoted = updated_accounts.selectExpr(
        "stack(2, loaded_city, true, customer_city, false) as (city, as_loaded)",
        "orders",
        "cents",
    )
    return unpivoted.groupBy("city").agg(
        expr("sum(if(as_loaded, orders, 0)) as orders_as_loaded"),
        expr("sum(if(as_loaded, cents, 0)) / 100 as revenue_as_loaded"),
        expr("sum(if(as_loaded, 0, orders)) as orders_as_present"),
        expr("sum(if(as_loaded, 0, cents)) / 100 as revenue_as_present"),
    )
