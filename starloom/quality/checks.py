"""Constraint checks for the extracts. Violations are reported as rows and do not fail the job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starloom.operators.constraints import count_key_usage, find_duplicate_or_null_keys
from starloom.operators.profiling import column_figures
from starloom.operators.tables import union_all
from starloom.sources.extracts import Sources
from starloom.sources.schemas import (
    BASE_TABLES,
    EXTRACTS,
    MAX_ID_LENGTH,
    MAX_TEXT_LENGTH,
    TEXT,
)

# Each extract's primary key, plus seller_id as a candidate key of closed_deals.
KEYS = (
    *((table, EXTRACTS[table].key) for table in BASE_TABLES),
    ("closed_deals", ("seller_id",)),
)

# The parent table of each key column, and the foreign key columns of each child table.
KEY_OWNERS = {
    "order_id": "shop_orders",
    "customer_id": "shop_customers",
    "product_id": "products",
    "seller_id": "sellers",
    "product_category_name": "category_translation",
    "mql_id": "marketing_leads",
}
FOREIGN_KEYS = {
    "shop_orders": ("customer_id",),
    "order_items": ("order_id", "product_id", "seller_id"),
    "order_payments": ("order_id",),
    "products": ("product_category_name",),
    "closed_deals": ("seller_id", "mql_id"),
}


def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """List duplicate or null values of each primary or candidate key."""
    sources = Sources.parquet(spark, source_dir)
    return union_all(
        find_duplicate_or_null_keys(sources[table], key).selectExpr(
            f"'{table}' as table_name", f"'{','.join(key)}' as key_columns", "*"
        )
        for table, key in KEYS
    )


def check_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """List orphaned non-null foreign key values with their row counts."""
    sources = Sources.parquet(spark, source_dir)
    key_usage = count_key_usage(
        {column: sources[table] for column, table in KEY_OWNERS.items()},
        {table: (sources[table], columns) for table, columns in FOREIGN_KEYS.items()},
    )
    return (
        key_usage.filter("owner_rows = 0 and key_value is not null")
        .unpivot(
            ["column_name", "key_value"], [*FOREIGN_KEYS], "table_name", "row_count"
        )
        .filter("row_count > 0")
        .selectExpr(
            "table_name", "column_name", "key_value as missing_value", "row_count"
        )
    )


def check_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check text columns against the warehouse's length limits, and ids for nulls. Raise if a column is missing."""
    sources = Sources.checked(spark, source_dir)
    text_tables = {
        table: sources[table].select(
            *(field.name for field in EXTRACTS[table].schema if field.dataType == TEXT)
        )
        for table in BASE_TABLES
    }
    max_length_sql = (
        f"if(endswith({{name}}, '_id'), {MAX_ID_LENGTH}, {MAX_TEXT_LENGTH})"
    )
    metrics = {
        "max_length": max_length_sql,
        "longest": "max(length({column}))",
        "too_long_count": f"count_if(length({{column}}) > {max_length_sql})",
        "null_count": "count(*) - count({column})",
    }
    is_valid = expr(
        "too_long_count = 0 and (null_count = 0 or not endswith(column_name, '_id')) as ok"
    )
    return column_figures(text_tables, **metrics).select(
        "table_name", "column_name", *metrics, is_valid
    )
