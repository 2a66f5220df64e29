"""Apply customer address changes to the SCD Type 3 dimension and to order staging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, isnotnull

from starloom.functions.dates import format_dates
from starloom.operators.history import filter_effective_changes, get_latest_changes
from starloom.operators.joins import balanced_join, semi_join
from starloom.operators.tables import update_from, update_where, top_n_per_group
from starloom.plans.dimensions import load_dimension
from starloom.plans.model import DIM_CUSTOMER
from starloom.plans.staging import (
    add_change_date,
    build_order_staging,
    filter_stageable_sources,
)
from starloom.sources.extracts import Sources
from starloom.sources.warehouse import Draft, Warehouse

# Stores each customer's latest address change, so that a late-arriving older change cannot overwrite it.
LATEST_MOVES = "customer_latest_move"


def load_initial_customers(warehouse: Warehouse, sources: Sources) -> None:
    """Publish the initial customer dimension, unless the warehouse already has one."""
    if DIM_CUSTOMER.name not in warehouse.snapshot():
        with warehouse.change() as draft:
            load_dimension(draft, DIM_CUSTOMER, filter_stageable_sources(sources))


def record_address_changes(draft: Draft, moves: DataFrame) -> DataFrame:
    """Upsert and return the latest known address change for each customer in ``moves``."""
    moves = filter_effective_changes(moves, "customer_id")
    customer_ids_df = moves.select("customer_id")
    if LATEST_MOVES not in draft:
        return draft.append(LATEST_MOVES, get_latest_changes(moves, "customer_id"))
    existing_df = semi_join(draft.read(LATEST_MOVES), customer_ids_df, "customer_id")
    return draft.upsert(
        LATEST_MOVES,
        get_latest_changes(moves.unionByName(existing_df), "customer_id"),
        customer_ids_df,
    )


def update_customer_cities(draft: Draft, latest_moves_df: DataFrame) -> None:
    """For customers who moved, set ``present_city`` to the new city and ``previous_city`` to the originally loaded one."""
    updates_df = latest_moves_df.selectExpr(
        "customer_id", "struct(customer_city) as _move"
    )
    assignments = {
        "previous_city": col("customer_city"),
        "present_city": col("_move.customer_city"),
    }

    def apply_city_updates(customers_df: DataFrame) -> DataFrame:
        joined_df = balanced_join(customers_df, updates_df, "customer_id", "left")
        return update_where(joined_df, isnotnull("_move"), assignments).drop("_move")

    draft.rewrite(
        DIM_CUSTOMER.name, apply_city_updates, latest_moves_df.select("customer_id")
    )


def merge_moves(draft: Draft, moves: DataFrame) -> None:
    """Merge a batch of address changes into the customer dimension. The merge is idempotent."""
    update_customer_cities(draft, record_address_changes(draft, moves))


def update_staged_order_cities(draft: Draft, latest_moves_df: DataFrame) -> None:
    """Update the city and change date on all order staging rows of customers who moved."""
    add_change_date(draft, "order_staging")
    updates_df = latest_moves_df.select("customer_id", "customer_city", "change_date")
    draft.rewrite(
        "order_staging",
        lambda df: update_from(df, updates_df, "customer_id"),
        latest_moves_df.select("customer_id"),
    )


def scd3_apply(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Atomically merge address changes into the SCD Type 3 customer dimension and return it."""
    sources = Sources.parquet(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    load_initial_customers(warehouse, sources)
    with warehouse.change() as draft:
        merge_moves(draft, sources["customer_moves"])
    return draft.read(DIM_CUSTOMER.name)


def order_staging_update(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write order staging, then update it with the latest city and change date of each customer who moved."""
    sources = Sources.parquet(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.store("order_staging", build_order_staging(sources))
    with warehouse.change() as draft:
        update_staged_order_cities(
            draft, get_latest_changes(sources["customer_moves"], "customer_id")
        )
    return draft.read("order_staging").withColumns(format_dates("change_date"))


def scd3_prior_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each customer who moved, return the city before and after their latest address change."""
    sources = Sources.parquet(spark, source_dir)
    moves = filter_effective_changes(
        sources["customer_moves"], "customer_id"
    ).distinct()
    move_counts_df = moves.groupBy("customer_id").agg(count("*").alias("move_count"))
    last_two_moves_df = top_n_per_group(
        moves, ["customer_id"], [desc("change_date"), desc("change_seq")], 2, "recency"
    )
    cities_df = last_two_moves_df.groupBy("customer_id").agg(
        expr("max(customer_city) filter (where recency = 1) as present_city"),
        expr("max(customer_city) filter (where recency = 2) as prior_city"),
        F.max("change_date").alias("moved_on"),
    )
    customers_df = sources.distinct("shop_customers", "customer_city")
    return (
        cities_df.join(move_counts_df, "customer_id")
        .join(customers_df, "customer_id")
        .selectExpr(
            "customer_id",
            "if(move_count = 1, customer_city, prior_city) as previous_city",
            "present_city",
            "moved_on",
            "move_count",
        )
    )
