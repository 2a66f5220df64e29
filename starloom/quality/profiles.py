"""Data profiling for the extracts: table shapes, null counts and categorical value frequencies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from starloom.operators.ordering import window_over_groups, sum_before
from starloom.operators.profiling import (
    column_figures,
    distinct_profile,
    profile,
    value_frequencies,
)
from starloom.sources.extracts import Sources, read_raw_extracts
from starloom.sources.schemas import BASE_TABLES

LABEL_COLUMNS = {
    "shop_orders": ["order_status"],
    "order_payments": ["payment_type"],
    "shop_customers": ["customer_state", "customer_city"],
    "products": ["product_category_name"],
    "marketing_leads": ["origin"],
}


def profile_sources(
    spark: SparkSession, source_dir: str, tables: tuple[str, ...] = BASE_TABLES
) -> DataFrame:
    """Profile every column of every extract: position, type, table shape and null count.

    ``tables`` may name any Parquet tables in ``source_dir``, including ones the warehouse does not load.
    """
    return profile(read_raw_extracts(spark, source_dir, tables))


def profile_shape(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rows and columns of every extract without reading column data."""
    shapes = column_figures(read_raw_extracts(spark, source_dir), row_count="count(*)")
    return shapes.filter("column_position = 1").select(
        "table_name", "row_count", "column_count"
    )


def profile_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each column's position, type and distinct count, to distinguish keys from categorical columns."""
    return distinct_profile(read_raw_extracts(spark, source_dir)).drop("null_count")


def profile_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the columns that contain nulls, with their null rates, to identify those too sparse to keep."""
    null_stats = profile_sources(spark, source_dir).filter("null_count > 0")
    return null_stats.selectExpr(
        "table_name",
        "column_name",
        "null_count",
        "null_count / row_count as null_share",
    )


def value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank the values of each categorical column by frequency to reveal rare spellings."""
    sources = Sources.parquet(spark, source_dir)
    categorical_tables = {
        table: sources[table].select(*columns)
        for table, columns in LABEL_COLUMNS.items()
    }
    counts = (
        value_frequencies(categorical_tables)
        .filter("column_value is not null")
        .drop("table_name")
    )
    ranked = window_over_groups(
        counts,
        ["column_name"],
        [desc("row_count"), "column_value"],
        ahead=sum_before(lit(1)),
    )
    return ranked.selectExpr(*counts.columns, "ahead + 1 as frequency_rank")
