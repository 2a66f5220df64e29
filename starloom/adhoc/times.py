"""Order counts by purchase date, and date formatting and parsing for external systems."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, current_date, date_format, lit, to_date

from starloom.functions.dates import calendar_attributes, truncate_to_day
from starloom.plans.model import FIRST_LOAD_DATE
from starloom.reports.sales import PURCHASE_TIME_COL
from starloom.sources.extracts import Sources

MONTH_FIRST = "MM/dd/yyyy"


def count_orders_by_calendar(sources: Sources, *date_parts: str) -> DataFrame:
    """Count orders by the given parts of the purchase date. Orders with no purchase date form a null group."""
    attributes = calendar_attributes(PURCHASE_TIME_COL)
    orders = sources.distinct("shop_orders", PURCHASE_TIME_COL)
    group_cols = [attributes[part].alias(f"purchase_{part}") for part in date_parts]
    return orders.groupBy(*group_cols).agg(count("*").alias("order_count"))


def orders_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count orders by year, quarter, month and day of month."""
    return count_orders_by_calendar(
        Sources.parquet(spark, source_dir), "year", "quarter", "month", "day"
    )


def orders_by_weekday_number(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count orders by year and day of week (Sunday = 0, Saturday = 6)."""
    return count_orders_by_calendar(Sources.parquet(spark, source_dir), "year", "dow")


def orders_by_month_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count orders by month of year (``Jan`` to ``Dec``)."""
    return count_orders_by_calendar(
        Sources.parquet(spark, source_dir), "month", "month_name"
    )


def orders_by_day_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count orders by day of week (``Sun`` to ``Sat``)."""
    return count_orders_by_calendar(Sources.parquet(spark, source_dir), "day_name")


def shipping_deadlines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each item's shipping deadline as a date, an MM/dd/yyyy string, and a date parsed from that string."""
    deadline = truncate_to_day("shipping_limit_date")
    deadline_text = date_format(deadline, MONTH_FIRST)
    return Sources.parquet(spark, source_dir)["order_items"].select(
        "order_id",
        col("order_item_id").cast("string").alias("item_label"),
        deadline.alias("deadline"),
        deadline_text.alias("deadline_text"),
        to_date(deadline_text, MONTH_FIRST).alias("deadline_parsed"),
    )


def stamped_sellers(
    spark: SparkSession, source_dir: str, load_date: date | None = FIRST_LOAD_DATE
) -> DataFrame:
    """Add a load date column to sellers, using the current date if ``load_date`` is ``None``."""
    loaded_on = lit(load_date) if load_date else current_date()
    return Sources.parquet(spark, source_dir)["sellers"].withColumn(
        "loaded_on", loaded_on
    )
