"""Publish a globally sorted table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_first

from starloom.operators.ordering import number_in_order
from starloom.sources.extracts import Sources
from starloom.sources.warehouse import Warehouse

PREVIEW_ROWS = 5


def sort_rows(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish all order items, numbered by seller and descending price, and the first five as a preview.

    Nulls sort as the highest value. The row index in the source file breaks ties between duplicate rows,
    which spreads them across tasks to avoid skew and keeps partitioning deterministic on task retries.
    """
    items = Sources.parquet(spark, source_dir)["order_items"].withColumn(
        "_copy", col("_metadata.row_index")
    )
    order_by = [
        asc_nulls_last("seller_id"),
        desc_nulls_first("price"),
        "order_id",
        "order_item_id",
        "_copy",
    ]
    with Warehouse(spark, warehouse_dir).change() as draft:
        sorted_items = draft.replace(
            "sorted_order_items",
            number_in_order(items, order_by, "sort_position").drop("_copy"),
        )
        draft.replace(
            "sorted_order_items_preview",
            sorted_items.filter(f"sort_position <= {PREVIEW_ROWS}"),
        )
    return sorted_items
