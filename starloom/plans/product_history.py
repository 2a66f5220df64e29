"""Apply product changes to the SCD Type 2 dimension, product staging and the current-state catalog."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starloom.functions.dates import format_dates
from starloom.operators import history
from starloom.operators.joins import balanced_join
from starloom.plans.dimensions import load_dimension
from starloom.plans.model import DIM_PRODUCTS, FIRST_LOAD_DATE
from starloom.plans.staging import (
    add_change_date,
    build_product_staging,
    filter_stageable_sources,
)
from starloom.sources.extracts import Sources
from starloom.sources.schemas import (
    DATE,
    LONG,
    PRODUCT_FIELDS,
    TEXT,
    TRANSLATED_PRODUCT_FIELDS,
)
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Draft, Snapshot, Warehouse

CATALOG = "product_catalog"


def product_versions(sources: Sources, load_date: date = FIRST_LOAD_DATE) -> DataFrame:
    """Build all product versions, with ``rowstartdate`` and ``change_seq``, directly from the extracts."""
    initial_columns = {
        "change_seq": lit(history.FIRST_LOAD_SEQ).cast("long"),
        "rowstartdate": lit(load_date),
    }
    changes = history.changes_to_versions(sources["product_changes"], "product_id")
    return (
        build_product_staging(sources).withColumns(initial_columns).unionByName(changes)
    )


def read_product_dimension(snapshot: Snapshot) -> DataFrame:
    """Read the product dimension with its validity dates formatted as strings."""
    return snapshot.read(DIM_PRODUCTS.name).withColumns(
        format_dates("rowstartdate", "rowenddate")
    )


def _add_change_seq(draft: Draft) -> None:
    if "change_seq" not in draft.schema(DIM_PRODUCTS.name).names:
        draft.add_column(
            DIM_PRODUCTS.name, "change_seq", LONG, f"{history.FIRST_LOAD_SEQ}L"
        )


def load_initial_versions(
    warehouse: Warehouse, sources: Sources, load_date: date = FIRST_LOAD_DATE
) -> None:
    """Publish the initial product dimension, with ``change_seq`` for later merges, unless it already exists."""
    if DIM_PRODUCTS.name not in warehouse.snapshot():
        with warehouse.change() as draft:
            load_dimension(
                draft, DIM_PRODUCTS, filter_stageable_sources(sources), load_date
            )
            _add_change_seq(draft)


def merge_product_changes(draft: Draft, changes: DataFrame) -> None:
    """Merge changes into the product dimension as SCD Type 2 versions. The merge is idempotent."""
    _add_change_seq(draft)
    versions = history.merge_versions(
        draft.read(DIM_PRODUCTS.name), changes, "product_id", DIM_PRODUCTS.key
    )
    draft.upsert(
        DIM_PRODUCTS.name,
        versions,
        history.filter_effective_changes(changes, "product_id").select("product_id"),
    )


def correct_product(
    warehouse: Warehouse,
    product_id: str,
    values: Mapping[str, object],
    start_date: date,
) -> None:
    """Atomically expire a product's current version on ``start_date`` and insert a new version with ``values``."""
    if unknown_fields := set(values) - set(TRANSLATED_PRODUCT_FIELDS):
        raise ValueError(f"Not product attributes: {sorted(unknown_fields)}")
    with warehouse.change() as draft:
        _add_change_seq(draft)
        dimension = draft.read(DIM_PRODUCTS.name)
        product_filter = col("product_id") == product_id
        current_version = dimension.filter(product_filter).filter(
            f"current_flag = 'Y' and rowstartdate <= date'{start_date}'"
        )
        if current_version.isEmpty():
            raise LookupError(
                f"Product {product_id} has no current version that began by {start_date}"
            )
        versions = history.apply_correction(
            dimension, product_filter, values, start_date, DIM_PRODUCTS.key
        )
        draft.upsert(
            DIM_PRODUCTS.name,
            versions,
            draft.spark.sql("select :id as product_id", {"id": product_id}),
        )


def stage_product_changes(draft: Draft, changes: DataFrame) -> None:
    """Append a change feed to product staging without filtering or deduplicating it."""
    add_change_date(draft, "product_staging")
    draft.append("product_staging", changes.drop("change_seq"))


def merge_into_catalog(draft: Draft, changes: DataFrame) -> None:
    """Upsert each product's latest change into the catalog if it is newer than the last one applied."""
    latest_changes = history.get_latest_changes(changes, "product_id")
    last_applied = draft.read(CATALOG).selectExpr(
        "product_id", "outcome", "struct(change_date, change_seq) as applied"
    )
    newer_changes = balanced_join(
        latest_changes, last_applied, "product_id", "left"
    ).filter("applied.change_seq is null or struct(change_date, change_seq) > applied")
    outcome_expr = (
        "if(outcome in ('kept', 'updated'), 'updated', 'inserted') as outcome"
    )
    rows = materialize(
        newer_changes.selectExpr(
            "product_id", *PRODUCT_FIELDS, outcome_expr, "change_date", "change_seq"
        )
    )
    draft.upsert(CATALOG, rows, rows.select("product_id"))


def scd2_apply(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    load_date: date = FIRST_LOAD_DATE,
) -> DataFrame:
    """Atomically merge the product changes into the SCD Type 2 dimension and return the dimension."""
    sources = Sources.parquet(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    load_initial_versions(warehouse, sources, load_date)
    with warehouse.change() as draft:
        merge_product_changes(draft, sources["product_changes"])
    return read_product_dimension(draft)


def product_staging_append(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write product staging, add its ``change_date`` column, and append the product changes."""
    sources = Sources.parquet(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.store("product_staging", build_product_staging(sources))
    with warehouse.change() as draft:
        stage_product_changes(draft, sources["product_changes"])
    return draft.read("product_staging").withColumns(format_dates("change_date"))


def product_latest_upsert(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert each product's latest change into a catalog that keeps no history (SCD Type 1).

    ``outcome`` is ``kept`` or ``updated`` for products from the initial load, and ``inserted`` for
    products added later.
    """
    sources = Sources.parquet(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    if CATALOG not in warehouse.snapshot():
        with warehouse.change() as draft:
            draft.replace(CATALOG, sources["products"])
            draft.add_column(CATALOG, "outcome", TEXT, "'kept'")
            draft.add_column(CATALOG, "change_date", DATE, "NULL")
            draft.add_column(CATALOG, "change_seq", LONG, "NULL")
    with warehouse.change() as draft:
        merge_into_catalog(draft, sources["product_changes"])
    return draft.read(CATALOG)
