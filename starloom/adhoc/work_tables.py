"""Jobs that create, load and update work tables. Each job returns its table as read back from the warehouse."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower, trim
from pyspark.sql.types import StructType

from starloom.adhoc.summaries import due_by_order
from starloom.operators.history import get_latest_changes
from starloom.operators.tables import update_from, update_where
from starloom.sources.extracts import Sources
from starloom.sources.schemas import EXTRACTS, SELLER_LOCATION_FIELDS, TEXT, schema_of
from starloom.sources.warehouse import Warehouse


def insert_rows(
    warehouse: Warehouse, table: str, rows: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Append literal rows, which must all have the same columns. Omitted columns get their default values."""
    with warehouse.change() as txn:
        row_schema = StructType([txn.schema(table)[column] for column in rows[0]])
        txn.append(
            table, txn.spark.createDataFrame(pa.Table.from_pylist(rows), row_schema)
        )
    return txn.read(table)


def load_payments(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Create an empty payments table with an explicit schema, then load it. Mismatched types are rejected."""
    with Warehouse(spark, warehouse_dir).change() as txn:
        txn.create("work_payments", EXTRACTS["order_payments"].schema)
        return txn.append(
            "work_payments", spark.read.parquet(f"{source_dir}/order_payments.parquet")
        )


def store_order_totals(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each order's item totals to a table whose schema is derived from the query (CTAS)."""
    return Warehouse(spark, warehouse_dir).store(
        "work_order_totals", due_by_order(spark, source_dir)
    )


def keep_located_sellers(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write sellers to a work table, then overwrite it from itself, dropping rows with any null location field."""
    warehouse = Warehouse(spark, warehouse_dir)
    sellers = warehouse.store(
        "work_sellers", Sources.parquet(spark, source_dir)["sellers"]
    )
    return warehouse.store(
        "work_sellers", sellers.dropna(subset=[*SELLER_LOCATION_FIELDS])
    )


def queue_open_orders(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert undelivered orders into a follow-up table, with the default follow-up status and a null agent."""
    orders = Sources.parquet(spark, source_dir)["shop_orders"].filter(
        "order_delivered_customer_date is null"
    )
    with Warehouse(spark, warehouse_dir).change() as txn:
        txn.create(
            "work_follow_ups", schema_of(order_id=TEXT, order_status=TEXT, agent=TEXT)
        )
        txn.add_column("work_follow_ups", "follow_up", TEXT, "'pending'")
        return txn.append(
            "work_follow_ups", orders.select("order_id", "order_status").distinct()
        )


def add_lead_owner(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write leads to a work table, then add an owner column with a default value without rewriting data files."""
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.store("work_leads", Sources.parquet(spark, source_dir)["marketing_leads"])
    with warehouse.change() as txn:
        txn.add_column("work_leads", "owner", TEXT, "'Unknown'")
    return txn.read("work_leads")


def tidy_lead_origins(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write leads to a work table with ``origin`` trimmed and lowercased."""
    leads = Sources.parquet(spark, source_dir)["marketing_leads"]
    return Warehouse(spark, warehouse_dir).store(
        "work_leads", leads.withColumn("origin", lower(trim("origin")))
    )


def clear_canceled_deliveries(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write orders to a work table with both delivery timestamps set to null for canceled orders."""
    orders = Sources.parquet(spark, source_dir)["shop_orders"]
    assignments = {
        "order_delivered_carrier_date": None,
        "order_delivered_customer_date": None,
    }
    orders = update_where(orders, col("order_status") == "canceled", assignments)
    return Warehouse(spark, warehouse_dir).store("work_orders", orders)


def rehouse_accounts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write accounts to a work table with each city updated from the account's latest address change."""
    sources = Sources.parquet(spark, source_dir)
    latest_cities = get_latest_changes(sources["customer_moves"], "customer_id").select(
        "customer_id", "customer_city"
    )
    accounts = update_from(sources["shop_customers"], latest_cities, "customer_id")
    return Warehouse(spark, warehouse_dir).store("work_accounts", accounts)
