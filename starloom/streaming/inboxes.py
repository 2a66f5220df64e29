"""Entry point for running the streaming jobs on landing directories."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.extracts import Sources
from starloom.sources.warehouse import Warehouse
from starloom.streaming import loads, totals
from starloom.streaming.journal import read_feed, read_file_names

Feed = Literal[
    "order_files",
    "order_csv_lines",
    "order_items",
    "order_payments",
    "shop_orders",
    "product_changes",
    "customer_moves",
    "marketing_leads",
]


def follow_inbox(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    inbox_dir: str,
    feed: Feed,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Merge the files added to ``<inbox_dir>/<feed>`` since the last run and return the updated result.

    ``source_dir`` holds the static extracts. The leads feed also reads the ``closed_deals`` directory.
    If ``every`` is set to a trigger interval, such as "1 minute", the job keeps running.

    ``order_files`` is a CSV feed; all others are Parquet. ``files_per_batch`` is ignored for
    ``order_csv_lines``, where one order file may span several Parquet files.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    sources = Sources.parquet(spark, source_dir)

    def read_stream(table: str) -> DataFrame:
        return read_feed(spark, table, f"{inbox_dir}/{table}", files_per_batch)

    match feed:
        case "order_files":
            paths_df = read_file_names(
                spark, f"{inbox_dir}/{feed}", "*.csv", files_per_batch
            )
            return loads.stream_order_files(warehouse, paths_df, every)
        case "order_csv_lines":
            return loads.stream_order_lines(
                warehouse, read_feed(spark, feed, f"{inbox_dir}/{feed}"), every
            )
        case "order_items":
            return loads.stream_order_items(
                warehouse, sources, read_stream(feed), every
            )
        case "product_changes":
            return loads.stream_product_changes(
                warehouse, sources, read_stream(feed), every
            )
        case "customer_moves":
            return loads.stream_customer_moves(
                warehouse, sources, read_stream(feed), every
            )
        case "order_payments":
            return totals.stream_payments(warehouse, sources, read_stream(feed), every)
        case "shop_orders":
            return totals.stream_orders(warehouse, read_stream(feed), every)
        case "marketing_leads":
            return totals.stream_leads(
                warehouse, read_stream(feed), read_stream("closed_deals"), every
            )
    raise ValueError(f"No stream follows {feed}")
