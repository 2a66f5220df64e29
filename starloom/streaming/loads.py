"""Streaming loads for order files, the order fact table and the SCD Type 2 and Type 3 dimensions."""

import re

from pyspark.sql import DataFrame

from starloom.functions.dates import truncate_to_day
from starloom.operators.history import filter_effective_changes
from starloom.plans import model
from starloom.plans.customer_history import load_initial_customers, merge_moves
from starloom.plans.deliveries import read_order_lines
from starloom.plans.dimensions import load_dimensions
from starloom.plans.facts import with_item_keys, with_payment_keys
from starloom.plans.model import FACT_ORDER
from starloom.plans.order_files import ORDER_FILES
from starloom.plans.product_history import (
    load_initial_versions,
    merge_product_changes,
    read_product_dimension,
)
from starloom.plans.staging import (
    OrderSides,
    get_staging_candidates,
    join_items_with_sellers,
)
from starloom.sources.csv_lines import read_records
from starloom.sources.extracts import Sources
from starloom.sources.schemas import EXTRACTS
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Draft, Snapshot, Warehouse
from starloom.streaming.journal import (
    MergeFn,
    deduplicate_across_batches,
    run_merge_stream,
)
from starloom.streaming.lookups import BucketedLookup

# One row per payment with all dimension keys derived from its order and account, precomputed once for all batches.
PAYMENTS_LOOKUP = BucketedLookup("stream_keyed_payments", "order_id")
SEEN_ITEMS_TABLE = "stream_seen_items"


def _load_lines(draft: Draft, lines: DataFrame) -> None:
    ORDER_FILES.load(draft, materialize(lines.distinct()), whole_seconds=True)


def _load_named_files(draft: Draft, names: DataFrame) -> None:
    escaped_paths = [
        re.sub(r"[][{}*?\\]", r"\\\g<0>", row.path) for row in names.collect()
    ]
    ORDER_FILES.load(draft, read_records(draft.spark, escaped_paths))


def _stream_files(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    load_fn: MergeFn,
    every: str | None,
) -> DataFrame:
    if ORDER_FILES.ledger not in warehouse.snapshot():
        with warehouse.change() as draft:
            ORDER_FILES.declare(draft)
    run_merge_stream(warehouse, name, stream, load_fn, every)
    return ORDER_FILES.read_ledger(warehouse.snapshot())


def stream_order_files(
    warehouse: Warehouse, paths_df: DataFrame, every: str | None = None
) -> DataFrame:
    """Load the CSV file at each streamed ``path`` atomically and exactly once, and return the file ledger."""
    return _stream_files(warehouse, "order_files", paths_df, _load_named_files, every)


def stream_order_lines(
    warehouse: Warehouse, lines: DataFrame, every: str | None = None
) -> DataFrame:
    """Like ``stream_order_files``, but for files already split into records, with second-precision timestamps.

    All lines of a file must arrive in one batch. Additional lines for an already loaded file fail the stream.
    """
    return _stream_files(warehouse, "order_lines", lines, _load_lines, every)


def stream_product_changes(
    warehouse: Warehouse, sources: Sources, changes: DataFrame, every: str | None = None
) -> DataFrame:
    """Update and return the SCD Type 2 product dimension, initializing it from ``sources`` if needed."""
    load_initial_versions(warehouse, sources)
    run_merge_stream(
        warehouse,
        "product_changes",
        filter_effective_changes(changes, "product_id"),
        merge_product_changes,
        every,
    )
    return read_product_dimension(warehouse.snapshot())


def stream_customer_moves(
    warehouse: Warehouse,
    sources: Sources,
    address_changes: DataFrame,
    every: str | None = None,
) -> DataFrame:
    """Update and return the SCD Type 3 customer dimension, initializing it from ``sources`` if needed."""
    load_initial_customers(warehouse, sources)
    run_merge_stream(
        warehouse,
        "customer_moves",
        filter_effective_changes(address_changes, "customer_id"),
        merge_moves,
        every,
    )
    return warehouse.read(model.DIM_CUSTOMER.name)


def _build_fact_rows(snapshot: Snapshot, items: DataFrame) -> DataFrame:
    items_with_sellers = join_items_with_sellers(
        Sources.of(order_items=items, sellers=snapshot.read(model.DIM_SELLER.name))
    )
    return PAYMENTS_LOOKUP.join(
        snapshot, with_item_keys(items_with_sellers, snapshot)
    ).select(*FACT_ORDER.columns)


def _initialize_item_stream(draft: Draft, sources: Sources) -> None:
    """Preload every dimension member an item could reference and create the empty fact table."""
    load_dimensions(draft, FACT_ORDER.dimensions, get_staging_candidates(sources))
    payments = with_payment_keys(
        OrderSides.of(sources, without_copies=True).payments, draft, like=sources
    )
    PAYMENTS_LOOKUP.store(
        draft, payments.drop(*set(payments.columns).difference(FACT_ORDER.columns))
    )
    empty_items = draft.spark.createDataFrame([], EXTRACTS["order_items"].schema)
    draft.create(FACT_ORDER.name, _build_fact_rows(draft, empty_items).schema)


def _append_items(draft: Draft, batch: DataFrame) -> None:
    new_items = deduplicate_across_batches(
        draft, SEEN_ITEMS_TABLE, batch, EXTRACTS["order_items"].key, "shipping_day"
    )
    draft.append(FACT_ORDER.name, _build_fact_rows(draft, new_items))


def stream_order_items(
    warehouse: Warehouse, sources: Sources, items: DataFrame, every: str | None = None
) -> DataFrame:
    """Append deduplicated order items to the order fact table and return a narrow view of it.

    The other extracts in ``sources`` must already be complete. The stream owns the fact table, so the
    warehouse must not contain one created by a batch load.
    """
    snapshot = warehouse.snapshot()
    if not PAYMENTS_LOOKUP.is_in(snapshot):
        if FACT_ORDER.name in snapshot:
            raise ValueError(
                f"{warehouse.root} already has an order fact from a batch load"
            )
        with warehouse.change() as draft:
            _initialize_item_stream(draft, sources)
    items_with_date = items.withColumn(
        "shipping_day", truncate_to_day("shipping_limit_date")
    )
    run_merge_stream(warehouse, "order_items", items_with_date, _append_items, every)
    return read_order_lines(warehouse.snapshot(), "freight_value")
