"""Full load: build all 19 tables from the raw extracts, validate them and publish them atomically."""

from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from starloom.plans import facts, integrity, model, staging
from starloom.plans.dimensions import load_dimensions
from starloom.plans.leads import (
    PENDING_DEALS_TABLE,
    write_marketing_fact,
    waiting_deals,
)
from starloom.session import run_in_parallel
from starloom.sources.extracts import Sources
from starloom.sources.warehouse import Draft, Warehouse


def _load_all_dimensions(draft: Draft, staged: Sources, load_date: date) -> None:
    """Load all dimensions, deriving locations from the newly loaded seller and customer dimensions.

    Those have one row per seller or customer rather than one per sale.
    """
    parent_dims = {
        model.DIM_SELLER_LOCATION: model.DIM_SELLER,
        model.DIM_CUSTOMER_LOCATION: model.DIM_CUSTOMER,
    }
    load_dimensions(
        draft,
        [dim for dim in model.DIMENSIONS if dim not in parent_dims],
        staged,
        load_date,
    )
    location_sources = Sources.of(
        **{parent.source: draft.read(parent.name) for parent in parent_dims.values()}
    )
    load_dimensions(draft, list(parent_dims), location_sources, load_date)


def build(
    draft: Draft, sources: Sources, load_date: date = model.FIRST_LOAD_DATE
) -> DataFrame:
    """Replace the contents of ``draft`` with the star schema built from ``sources`` and return its summary."""
    for table in draft:
        draft.drop(table)
    draft.notes.clear()
    staging_tasks = [
        lambda: staging.OrderSides.staged(sources),
        lambda: draft.replace(
            "product_staging", staging.build_product_staging(sources)
        ),
        lambda: draft.replace("mql_staging", staging.build_lead_staging(sources)),
        lambda: draft.replace(
            PENDING_DEALS_TABLE,
            waiting_deals(sources["closed_deals"], sources["marketing_leads"]),
        ),
    ]
    order_sides, products_df, *_ = run_in_parallel(draft.spark, staging_tasks)
    stored_sources = staging.read_staged_sources(draft)
    staged = order_sides.as_extracts(stored_sources)
    item_sample, payment_sample = facts.build_key_samples(order_sides)
    conform_tasks = [
        lambda: draft.replace("order_staging", order_sides.paired()),
        lambda: draft.replace(
            "temp_order", order_sides.with_products(products_df, item_sample).paired()
        ),
        lambda: draft.replace(
            facts.WAITING_ROWS,
            facts.find_rows_with_unmatched_product(
                order_sides, products_df, item_sample
            ),
        ),
        lambda: _load_all_dimensions(draft, staged, load_date),
    ]
    fact_tasks = [
        lambda: facts.write_order_fact(
            draft,
            facts.build_order_fact_rows(
                draft, order_sides, item_sample, payment_sample
            ),
        ),
        lambda: draft.replace(
            model.FACT_CUM_ORDER.name,
            facts.build_summary_fact_rows(draft, staged, item_sample, payment_sample),
        ),
        lambda: write_marketing_fact(draft),
        lambda: draft.replace("null_staging_ids", integrity.null_staging_ids(draft)),
        lambda: integrity.require_complete_dimensions(
            draft.replace("size_checks", integrity.size_checks(draft, stored_sources))
        ),
    ]
    for tasks in (conform_tasks, fact_tasks):
        run_in_parallel(draft.spark, tasks)
    return integrity.validate_and_summarize(draft)


def warehouse_build(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    load_date: date = model.FIRST_LOAD_DATE,
    run_id: str | None = None,
    source_format: Literal["parquet", "csv"] = "parquet",
) -> DataFrame:
    """Build, validate and publish the star schema, and return each table's row count and key violations.

    A source schema mismatch, a missing dimension member or a key violation fails the run, and a failed
    run publishes nothing. Rerunning with the same ``run_id`` reuses the tables that were already
    completed. The counts used for validation are published as ``null_staging_ids`` and
    ``size_checks``.
    """
    sources = (
        Sources.csv(spark, source_dir)
        if source_format == "csv"
        else Sources.checked(spark, source_dir)
    )
    with Warehouse(spark, warehouse_dir).change(run_id) as draft:
        return build(draft, sources, load_date)
