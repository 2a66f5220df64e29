"""Load orders in incremental batches while preserving existing surrogate keys."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, lit

from starloom.functions.dates import truncate_to_day
from starloom.operators.joins import KeySample, semi_join
from starloom.operators.ordering import number_in_order
from starloom.plans import facts, model
from starloom.plans.dimensions import (
    get_surrogate_key_offset,
    load_dimensions,
    find_new_or_changed_members,
)
from starloom.plans.integrity import require_sound_keys
from starloom.plans.model import FACT_ORDER, Dimension
from starloom.plans.staging import (
    OrderSides,
    filter_sources_by_orders,
    filter_stageable_sources,
)
from starloom.sources.extracts import Sources
from starloom.sources.schemas import INT
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Draft, Snapshot, Warehouse

# Half-open range of purchase dates, [start, end). None means unbounded.
Period = tuple[date | None, date | None]

# History through 2017, then everything since. December is reloaded to pick up orders that were still open.
BACKFILL_PERIODS: tuple[Period, ...] = (
    (None, date(2018, 1, 1)),
    (date(2017, 12, 1), None),
)


def purchased_in(period: Period) -> Column:
    """Return a filter for orders purchased in ``period``. Null purchase dates match only periods with no end."""
    start, end = period
    purchase_date = truncate_to_day("order_purchase_timestamp")
    on_or_after_start = purchase_date >= start if start else lit(True)
    return (
        on_or_after_start & (purchase_date < end)
        if end
        else on_or_after_start | purchase_date.isNull()
    )


def load_batch(
    draft: Draft,
    batch: Sources,
    batch_number: int,
    load_date: date = model.FIRST_LOAD_DATE,
) -> None:
    """Add a batch's new dimension members and upsert its orders into the order fact table.

    Dimension members are never deleted, so only the newly written fact rows need their keys validated.
    """
    order_sides = OrderSides.staged(batch)
    staged = order_sides.as_extracts(filter_stageable_sources(batch))
    # Materialize distinct sellers so the seller dimension, its retired keys and the locations don't each scan the items.
    sellers_df = materialize(
        staged["sellers"].select(*model.DIM_SELLER.attributes).distinct()
    )
    load_dimensions(
        draft, FACT_ORDER.dimensions, staged.replacing(sellers=sellers_df), load_date
    )
    fact_df = facts.build_order_fact_rows(
        draft, order_sides, *facts.build_key_samples(order_sides)
    ).withColumn("last_delivery", lit(batch_number))
    if (
        FACT_ORDER.name in draft
        and "last_delivery" not in draft.schema(FACT_ORDER.name).names
    ):
        draft.add_column(FACT_ORDER.name, "last_delivery", INT, "NULL")
    written_df = facts.upsert_order_fact(
        draft, fact_df, batch["shop_orders"].select("order_id")
    )
    require_sound_keys(draft, FACT_ORDER.dimensions, {FACT_ORDER: written_df})


def read_order_lines(snapshot: Snapshot, *columns: str) -> DataFrame:
    """Read a subset of order fact columns, with purchase time, payment value and product ID from the dimensions."""
    attributes_by_dim = {
        model.DIM_TIME: ["order_purchase_timestamp"],
        model.DIM_PAYMENTS: ["payment_value"],
        model.DIM_PRODUCTS: ["product_id"],
    }
    line_cols = [
        "order_id",
        "order_item_id",
        "payment_sequential",
        "customer_id",
        "seller_id",
        "price",
        *columns,
    ]
    foreign_keys = [dimension.key for dimension in attributes_by_dim]
    fact_df = snapshot.read(FACT_ORDER.name).select(*line_cols, *foreign_keys)
    return facts.with_dimension_attributes(
        fact_df, snapshot, attributes_by_dim, like=KeySample(fact_df, foreign_keys)
    )


def append_in_key_order(
    draft: Draft, dimension: Dimension, rows: DataFrame, load_no: int
) -> None:
    """Append new members, continuing the surrogate key sequence in natural key order with nulls last."""
    order_by = [asc_nulls_last(column) for column in dimension.natural_key]
    numbered_df = number_in_order(
        find_new_or_changed_members(draft, dimension, rows),
        order_by,
        dimension.key,
        get_surrogate_key_offset(draft, dimension),
    )
    draft.append(dimension.name, numbered_df.withColumn("load_no", lit(load_no)))


def warehouse_incremental_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    periods: Sequence[Period] = BACKFILL_PERIODS,
) -> DataFrame:
    """Load orders in one batch per period. Reloading an order replaces its existing rows."""
    sources = Sources.parquet(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    for batch_number, period in enumerate(periods, 1):
        with warehouse.change() as draft:
            orders_df = sources["shop_orders"].filter(purchased_in(period))
            load_batch(
                draft, filter_sources_by_orders(sources, orders_df), batch_number
            )
    return read_order_lines(warehouse.snapshot(), "last_delivery")


def surrogate_keys(
    spark: SparkSession, source_dir: str, first_load_until: date = date(2018, 1, 1)
) -> DataFrame:
    """Assign payment surrogate keys in natural key order over two loads. The second load is append-only."""
    sources = Sources.parquet(spark, source_dir)
    warehouse = Warehouse(spark)
    payments_df = sources["order_payments"]
    initial_orders_df = sources["shop_orders"].filter(
        purchased_in((None, first_load_until))
    )
    for load_no, batch_df in enumerate(
        [semi_join(payments_df, initial_orders_df, "order_id"), payments_df], 1
    ):
        with warehouse.change() as draft:
            append_in_key_order(draft, model.DIM_PAYMENTS, batch_df, load_no)
    return warehouse.read(model.DIM_PAYMENTS.name)
