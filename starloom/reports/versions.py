"""Product history reports: SCD Type 2 change tracking and point-in-time queries."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    element_at,
    explode,
    expr,
    lead,
    lit,
    sequence,
    size,
)

from starloom.functions.dates import format_dates, truncate_to_day
from starloom.operators.history import compact_versions, with_version_metadata
from starloom.operators.ordering import as_of_join
from starloom.operators.tables import top_n_per_group
from starloom.plans.product_history import product_versions
from starloom.reports.sales import PURCHASE_TIME_COL, items_of
from starloom.sources.extracts import Sources
from starloom.sources.schemas import TRANSLATED_PRODUCT_FIELDS

ATTRIBUTES = tuple(TRANSLATED_PRODUCT_FIELDS)
CATEGORY = "product_category_name_english"


def get_month_ends(first_year: int, last_year: int) -> tuple[date, ...]:
    """Return the last day of every month from ``first_year`` to ``last_year``, inclusive."""
    months = range(first_year * 12 + 1, last_year * 12 + 13)
    return tuple(
        date(month // 12, month % 12 + 1, 1) - timedelta(days=1) for month in months
    )


REPORT_DATES = get_month_ends(2016, 2018)


def scd2_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """List every version of each changed product, with its validity in days and its changed columns."""
    versions = with_version_metadata(
        product_versions(Sources.parquet(spark, source_dir)), "product_id", ATTRIBUTES
    )
    changed_columns_sql = ", ".join(
        f"if({column} <=> previous.{column}, null, '{column}')" for column in ATTRIBUTES
    )
    return versions.filter("version_total > 1").selectExpr(
        "product_id",
        "cast(version_no as int) as version_no",
        "change_seq",
        "rowstartdate",
        "datediff(next_start, rowstartdate) as days_valid",
        f"if(version_no = 1, null, concat_ws(',', {changed_columns_sql})) as changed_columns",
    )


def scd2_compact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compact the product history by merging consecutive versions with identical attributes."""
    compacted = compact_versions(
        product_versions(Sources.parquet(spark, source_dir)), "product_id", ATTRIBUTES
    )
    validity_cols = ["current_flag", "rowstartdate", "rowenddate"]
    compacted = compacted.select(
        "product_id", "change_seq", *ATTRIBUTES, *validity_cols, "version_count"
    )
    return compacted.withColumns(format_dates("rowstartdate", "rowenddate"))


def sales_by_product_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each order item to the product version that was valid on its purchase date."""
    sources = Sources.parquet(spark, source_dir)
    orders = (
        sources["shop_orders"]
        .select("order_id", truncate_to_day(PURCHASE_TIME_COL).alias("purchase_date"))
        .distinct()
    )
    versions = product_versions(sources).select(
        "product_id", "rowstartdate", "change_seq", CATEGORY, "product_weight_g"
    )
    items = items_of(orders, sources, "product_id", "price")
    return as_of_join(
        items,
        versions,
        "product_id",
        "purchase_date",
        "rowstartdate",
        tie_break="change_seq",
    )


def catalog_month_end(
    spark: SparkSession, source_dir: str, report_dates: Sequence[date] = REPORT_DATES
) -> DataFrame:
    """Compute the product count and average weight per category as of each report date.

    Each version covers a range of report dates. Versions are pre-aggregated by range, so only the
    aggregates are exploded to one row per date.
    """
    sorted_dates = sorted(set(report_dates))
    dates_array = lit(sorted_dates)
    first_report_index = (
        size(F.filter(dates_array, lambda day: day < col("rowstartdate"))) + 1
    )
    versions = product_versions(Sources.parquet(spark, source_dir)).filter(
        col("rowstartdate") <= sorted_dates[-1]
    )
    versions = versions.withColumn("first_report", first_report_index)
    # Keep at most one version per product and report date, which bounds the window partition size below.
    latest_versions = top_n_per_group(
        versions,
        ["product_id", "first_report"],
        [desc("rowstartdate"), desc("change_seq")],
    )
    product_window = Window.partitionBy("product_id").orderBy("first_report")
    next_first_report = lead("first_report", default=len(sorted_dates) + 1).over(
        product_window
    )
    range_totals = (
        latest_versions.withColumn("last_report", next_first_report - 1)
        .groupBy(CATEGORY, "first_report", "last_report")
        .agg(
            count("*").alias("products"),
            count("product_weight_g").alias("weighed"),
            F.sum("product_weight_g").alias("grams"),
        )
    )
    return (
        range_totals.withColumn(
            "report", explode(sequence("first_report", "last_report"))
        )
        .groupBy(element_at(dates_array, col("report")).alias("month_end"), CATEGORY)
        .agg(
            F.sum("products").alias("product_count"),
            expr("try_divide(sum(grams), sum(weighed)) as avg_weight_g"),
        )
    )
